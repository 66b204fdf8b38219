"""Analytics over the bar lake: returns and adjustment changes on the versioned table, listing coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.bars import nan_to_null
from barlake.operators import versioning as V
from barlake.operators.inspection import weekdays_between
from barlake.plans.lake import Lake
from barlake.plans.versions import ANCESTRY_SQL, STATES_SQL, _recursive, ref_state
from barlake.schema import MEASURE_COLUMNS


def _usable(c):
    return F.col(c).isNotNull() & ~F.isnan(c)


def returns(bars: DataFrame) -> DataFrame:
    """Close-to-close and adjusted close-to-close returns per symbol, from the previous bar.

    ``bars`` holds one row per (symbol, trade_date), so a symbol's window holds at most one
    row per calendar day of its history: the per-symbol partition is bounded by the
    calendar, not by the data volume. A return is null when either close is missing or
    NaN, or the previous close is zero.
    """
    w = Window.partitionBy("symbol").orderBy("trade_date")
    prev = bars.select(
        "symbol",
        "trade_date",
        "close",
        "adj_close",
        F.lag("trade_date").over(w).alias("prev_trade_date"),
        F.lag("close").over(w).alias("prev_close"),
        F.lag("adj_close").over(w).alias("prev_adj_close"),
    )

    def ratio(cur: str, before: str):
        ok = _usable(cur) & _usable(before) & (F.col(before) != 0)
        return F.when(ok, F.col(cur) / F.col(before) - 1)

    return prev.select(
        "symbol",
        "trade_date",
        "prev_trade_date",
        "close",
        "prev_close",
        ratio("close", "prev_close").alias("close_return"),
        ratio("adj_close", "prev_adj_close").alias("adj_return"),
    )


def weekly(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """One bar for each symbol and week, from Monday, out of the change log as seen by ``versions``.

    Missing values are skipped: ``open`` is the first one of the week that there is, ``close`` and ``adj_close`` the last.
    Changes are dealt out by symbol and week at once, which serves both finding the newest change of a day and
    adding up the week.
    """
    week = F.date_sub("trade_date", F.weekday("trade_date")).alias("week_start")
    log = V.changes_at(changes, versions).select("*", week).repartition("symbol", "week_start")
    newest = log.groupBy("symbol", "week_start", "trade_date").agg(F.max(F.struct("_version", "_op", *MEASURE_COLUMNS)).alias("bar"))
    days = newest.where(F.col("bar._op") != V.DELETE).select("symbol", "week_start", "trade_date", "bar.*")

    def at(pick, column: str):
        return pick(F.when(_usable(column), F.struct("trade_date", column)))[column].alias(column)

    return days.groupBy("symbol", "week_start").agg(
        F.count("*").alias("days"), at(F.min, "open"), F.max(nan_to_null("high")).alias("high"), F.min(nan_to_null("low")).alias("low"),
        at(F.max, "close"), at(F.max, "adj_close"), F.sum("volume").alias("volume"),
    )


def weekly_bars(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Main's daily bars rolled up to weeks, as charts and dashboards read them."""
    lake = Lake(spark, lake_dir)
    chain = V.ancestors(lake.commits, V.ref_starts(lake.refs, ["main"]))
    return weekly(lake.changes, chain.select(F.col("version").alias("_version")))


WEEKLY_BARS_SQL = _recursive(
    "starts AS (SELECT name, version FROM table_refs WHERE name = 'main')", ANCESTRY_SQL, STATES_SQL
) + """,
days AS (
  SELECT symbol, trade_date, CAST(date_trunc('week', trade_date) AS DATE) AS week_start, volume,
         CASE WHEN NOT isnan([open][1]) THEN open END AS open, CASE WHEN NOT isnan([high][1]) THEN high END AS high,
         CASE WHEN NOT isnan([low][1]) THEN low END AS low, CASE WHEN NOT isnan([close][1]) THEN close END AS close,
         CASE WHEN NOT isnan([adj_close][1]) THEN adj_close END AS adj_close
  FROM states)
SELECT symbol, week_start, count(*) AS days, arg_min(open, trade_date) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, trade_date) AS close, arg_max(adj_close, trade_date) AS adj_close, CAST(sum(volume) AS BIGINT) AS volume
FROM days GROUP BY symbol, week_start"""


def daily_returns(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily returns of every symbol on branch main of the versioned bar table."""
    return returns(ref_state(Lake(spark, lake_dir), "main"))


DAILY_RETURNS_SQL = _recursive(
    "starts AS (SELECT name, version FROM table_refs WHERE name = 'main')", ANCESTRY_SQL, STATES_SQL
) + """,
p AS (
  SELECT symbol, trade_date, close, adj_close,
         lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_trade_date,
         lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close,
         lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_adj_close
  FROM states)
SELECT symbol, trade_date, prev_trade_date, close, prev_close,
       CASE WHEN close IS NOT NULL AND NOT isnan([close][1]) AND prev_close IS NOT NULL
                 AND NOT isnan([prev_close][1]) AND prev_close <> 0 THEN close / prev_close - 1 END AS close_return,
       CASE WHEN adj_close IS NOT NULL AND NOT isnan([adj_close][1]) AND prev_adj_close IS NOT NULL
                 AND NOT isnan([prev_adj_close][1]) AND prev_adj_close <> 0 THEN adj_close / prev_adj_close - 1 END AS adj_return
FROM p"""


def coverage(listings: DataFrame, bars: DataFrame) -> DataFrame:
    """Per listing: the weekdays it traded within the table's span, and how many are stored.

    The span is the table's first and last stored day (one small aggregate). A listing's
    window is that span cut to its listing dates (``delisted_on`` is the first day without
    trading); weekdays are counted in closed form and stored days by a distinct count per
    symbol inside the window.
    """
    first, last = bars.agg(F.min("trade_date"), F.max("trade_date")).first()
    lo = F.greatest(F.lit(first), F.coalesce(F.col("listed_on"), F.lit(first)))
    hi = F.least(F.lit(last), F.coalesce(F.date_sub("delisted_on", 1), F.lit(last)))
    windows = listings.select("symbol", lo.alias("window_start"), hi.alias("window_end"))
    inside = bars.select("symbol", "trade_date").join(windows, "symbol").where(
        F.col("trade_date").between(F.col("window_start"), F.col("window_end"))
    )
    stored = inside.groupBy("symbol").agg(F.count_distinct("trade_date").alias("stored_days"))
    wd = F.when(
        F.col("window_start") <= F.col("window_end"), weekdays_between(F.col("window_start"), F.col("window_end"))
    ).otherwise(F.lit(0)).cast("bigint")
    out = windows.join(stored, "symbol", "left").select(
        "symbol", "window_start", "window_end", wd.alias("weekdays"),
        F.coalesce("stored_days", F.lit(0)).alias("stored_days"),
    )
    return out.withColumn(
        "coverage", F.when(F.col("weekdays") > 0, F.col("stored_days") / F.col("weekdays"))
    )


def listing_coverage(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Share of each listing's traded weekdays that the stored table holds."""
    lake = Lake(spark, lake_dir)
    return coverage(lake.listings, lake.stored)


LISTING_COVERAGE_SQL = """
WITH span AS (SELECT min(trade_date) AS f, max(trade_date) AS l FROM stored_bars),
w AS (
  SELECT symbol, greatest(span.f, coalesce(listed_on, span.f)) AS window_start,
         least(span.l, coalesce(CAST(delisted_on - INTERVAL 1 DAY AS DATE), span.l)) AS window_end
  FROM listings, span),
wd AS (
  SELECT symbol, count(*) AS weekdays FROM w, range(w.window_start, w.window_end + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
  WHERE dayofweek(d) BETWEEN 1 AND 5 GROUP BY symbol),
st AS (
  SELECT w.symbol, count(DISTINCT b.trade_date) AS stored_days
  FROM w JOIN stored_bars b ON b.symbol = w.symbol AND b.trade_date BETWEEN w.window_start AND w.window_end
  GROUP BY w.symbol)
SELECT w.symbol, w.window_start, w.window_end, coalesce(weekdays, 0) AS weekdays,
       coalesce(stored_days, 0) AS stored_days,
       CASE WHEN coalesce(weekdays, 0) > 0 THEN coalesce(stored_days, 0) / weekdays END AS coverage
FROM w LEFT JOIN wd USING (symbol) LEFT JOIN st USING (symbol)"""


def adjustment_events(bars: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Bars where a symbol's adjustment factor (adj_close / close) changes from its previous bar.

    A change of factor marks a split or dividend adjustment, or a revision of adjusted
    prices. Bars whose factor cannot be computed (missing, NaN or zero close) are skipped,
    so the comparison is with the previous bar that has one. One row per symbol and day
    in the input, so the per-symbol window is bounded by the calendar.
    """
    usable = _usable("close") & _usable("adj_close") & (F.col("close") != 0)
    factors = bars.where(usable).select("symbol", "trade_date", (F.col("adj_close") / F.col("close")).alias("factor"))
    w = Window.partitionBy("symbol").orderBy("trade_date")
    prev = factors.select(
        "symbol", "trade_date", "factor",
        F.lag("trade_date").over(w).alias("prev_trade_date"),
        F.lag("factor").over(w).alias("prev_factor"),
    )
    changed = F.abs(F.col("factor") - F.col("prev_factor")) > F.lit(tolerance) * F.abs(F.col("prev_factor"))
    return prev.where(F.col("prev_factor").isNotNull() & changed)


def adjustment_changes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Days on branch main where a symbol's adjustment factor changes."""
    return adjustment_events(ref_state(Lake(spark, lake_dir), "main"))


ADJUSTMENT_CHANGES_SQL = _recursive(
    "starts AS (SELECT name, version FROM table_refs WHERE name = 'main')", ANCESTRY_SQL, STATES_SQL
) + """,
f AS (
  SELECT symbol, trade_date, adj_close / close AS factor FROM states
  WHERE close IS NOT NULL AND NOT isnan([close][1]) AND adj_close IS NOT NULL AND NOT isnan([adj_close][1])
    AND close <> 0),
p AS (
  SELECT symbol, trade_date, factor,
         lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_trade_date,
         lag(factor) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_factor
  FROM f)
SELECT symbol, trade_date, factor, prev_trade_date, prev_factor FROM p
WHERE prev_factor IS NOT NULL AND abs(factor - prev_factor) > 1e-9 * abs(prev_factor)"""
