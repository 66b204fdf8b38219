"""Idempotent daily ingest of market bars into a partitioned table.

The job, for a DataFrame of requests (one or thousands):

1. parse and validate requests, keep those aimed at the chosen refs;
2. get the provider's answers (a table, or a live service called from executors);
3. label, locate, date and classify answer rows; quarantine the rejects with a reason;
4. keep each request's own date, one row per key from the earliest request;
5. anti-join the keys already in the table, then append with the row count observed
   during the write. A rerun finds every key stored and appends nothing.

With ``mode="batch"`` the original guard applies instead: a request is skipped whole when
any of its symbols is stored on its date, and the skipped requests are logged to a table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barlake.operators import guards, normalize
from barlake.operators import requests as req_ops
from barlake.plans.lake import Lake
from barlake.plans.oracle_sql import PARSED_REQUESTS_CTE, classified, with_ctes
from barlake.plans.tables import staged_table
from barlake.schema import BAR_COLUMNS, REJECTED_SCHEMA, REQUESTS_SCHEMA, SKIP_LOG_SCHEMA
from barlake.session import checkpoint_dir
from barlake.sources import tables

MAIN_REFS = ["main", None]
KEY_ORDER = ["requested_at", "request_id"]


@dataclass
class IngestResult:
    """What an ingest run did: rows appended, the appended rows read back, the rejects."""

    rows: int
    appended: DataFrame
    rejected: DataFrame
    skipped: DataFrame | None = None
    status: str = ""


def request_bars(requests: DataFrame, answers: DataFrame, listings: DataFrame, refs=MAIN_REFS):
    """Classified answer rows of the valid requests of ``refs``, and their conforming bars.

    Returns ``(classified, bars)``; bars are on each request's own date with request_id,
    requested_at and the table columns.
    """
    valid = req_ops.valid_requests(requests, refs)
    cls = normalize.classify(answers, valid, listings)
    bars = normalize.on_request_date(normalize.conform(cls.where(F.col("reason").isNull())))
    return cls, bars.select("request_id", "requested_at", *BAR_COLUMNS)


def within_request_dates(existing: DataFrame, valid: DataFrame) -> DataFrame:
    """The stored rows between the earliest and latest request date, and no others.

    Every bar an ingest keeps lies on its request's date, so older and newer partitions
    cannot hold a clash. The two bounds come from one small aggregate over the requests;
    as literal filters they prune the table's date partitions, which an anti-join alone
    would not.
    """
    lo, hi = valid.agg(F.min("date"), F.max("date")).first()
    if lo is None:
        return existing.where(F.lit(False))
    return existing.where(F.col("trade_date").between(F.lit(lo), F.lit(hi)))


def new_bars(requests, answers, listings, existing: DataFrame, refs=MAIN_REFS, mode: str = "key"):
    """The rows an ingest appends, and in batch mode the requests it skips.

    ``mode="key"`` drops stored and repeated keys; ``mode="batch"`` first drops every
    request with any stored symbol on its date.
    """
    cls, bars = request_bars(requests, answers, listings, refs)
    existing = within_request_dates(existing, req_ops.valid_requests(requests, refs))
    skipped = None
    if mode == "batch":
        guard = guards.batch_guard(req_ops.request_symbols(req_ops.valid_requests(requests, refs)), existing)
        skipped = guard.where("skipped")
        bars = bars.join(skipped.select("request_id"), "request_id", "left_anti")
        batch = normalize.first_per_key(bars, ["symbol", "trade_date"], KEY_ORDER)
    elif mode == "key":
        batch = guards.skip_existing(bars, existing, order=KEY_ORDER)
    else:
        raise ValueError(f"unknown guard mode: {mode}")
    return cls, batch.select(*BAR_COLUMNS), skipped


def ingest(
    spark: SparkSession,
    requests: DataFrame,
    answers: DataFrame,
    listings: DataFrame,
    target: tables.TableSpec,
    existing: DataFrame | None = None,
    refs=MAIN_REFS,
    mode: str = "key",
    quarantine: tables.TableSpec | None = None,
    skip_log: tables.TableSpec | None = None,
) -> IngestResult:
    """Run the ingest into ``target`` (created if needed) and report what it appended.

    ``existing`` is what the table already holds; by default the target itself. The
    batch's size is observed during the append; an empty batch writes nothing.
    """
    tables.ensure_table(spark, target)
    stored = existing if existing is not None else tables.read(spark, target)
    cls, batch, skipped = new_bars(requests, answers, listings, stored, refs, mode)
    # The classified answers feed both the quarantine and the batch; they depend only on
    # the inputs, never on the target, so a lost cached block is simply recomputed.
    cls.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if quarantine is not None:
            tables.ensure_table(spark, quarantine)
            rejects = normalize.rejected_rows(cls, [normalize.MISSING_SYMBOL, normalize.FRACTIONAL_VOLUME])
            tables.append(rejects.exceptAll(tables.read(spark, quarantine)), quarantine)
        if skip_log is not None and skipped is not None:
            tables.ensure_table(spark, skip_log)
            tables.append(skipped.exceptAll(tables.read(spark, skip_log).select(*skipped.columns)), skip_log)
        appended, rows = append_new(spark, batch, target)
    finally:
        cls.unpersist()
    rejected = tables.read(spark, quarantine) if quarantine is not None else normalize.rejected_rows(cls)
    return IngestResult(rows, appended, rejected, skipped)


def append_new(spark: SparkSession, batch: DataFrame, target: tables.TableSpec) -> tuple[DataFrame, int]:
    """Materialize a batch once, then append it unless empty; returns it and the rows written.

    The batch is computed from the table it is appended to, so it is checkpointed to the
    shared checkpoint folder first: re-reading it after the append must not re-run the
    guard. The row count is observed during the write itself.
    """
    checkpoint_dir(spark)
    fixed = batch.checkpoint(eager=True)
    if fixed.isEmpty():
        return fixed, 0
    obs = Observation("ingest_batch")
    tables.append(fixed, target, obs)
    return fixed, int(obs.get.get("rows", 0))


def daily_request(spark: SparkSession, trade_date: str, tickers: str, ref: str | None = None, request_id: int = 0):
    """A one-row request DataFrame, as a scheduler submits for one day and ticker list."""
    now = dt.datetime.now(dt.timezone.utc)
    return spark.createDataFrame([(request_id, now, trade_date, tickers, ref)], REQUESTS_SCHEMA)


def ingest_daily(
    spark: SparkSession,
    trade_date: str,
    tickers: str,
    provider,
    listings: DataFrame,
    target: tables.TableSpec,
    ref: str | None = None,
    mode: str = "key",
    quarantine: tables.TableSpec | None = None,
) -> IngestResult:
    """Entry point for one day and a comma-separated ticker list.

    That day's part of the stored table is checked first, and the provider is asked only for symbols without
    a bar: for none if all have one (with the batch guard, if any has). Its answers are fetched once
    and kept in the checkpoint folder. Rejected rows go to ``quarantine`` if given. The result's ``status`` is
    ``loaded``, ``already_loaded``, ``rejected`` if no answer for the day fits the table, or ``no_data``.

    ``provider`` maps a requests DataFrame to answer rows (see ``barlake.sources.provider``).
    An invalid date or an empty ticker list is an error, not a silent no-op.
    """
    request = daily_request(spark, trade_date, tickers, ref)
    problems = req_ops.request_validation(request).collect()
    if problems:
        raise ValueError(f"invalid request: {problems[0]['reason']}")
    refs = [ref] if ref else MAIN_REFS
    tables.ensure_table(spark, target)
    asked = req_ops.valid_requests(request, refs).select("date", "symbols").first()
    stored = tables.read(spark, target).where((F.col("trade_date") == F.lit(asked["date"])) & F.col("symbol").isin(asked["symbols"]))
    known = {r["symbol"] for r in stored.select("symbol").distinct().collect()}
    missing = [s for s in asked["symbols"] if s not in known]
    if not missing or (known and mode == "batch"):
        return IngestResult(0, stored.limit(0), spark.createDataFrame([], REJECTED_SCHEMA), status="already_loaded")
    if known:
        request = daily_request(spark, trade_date, ",".join(missing), ref)
    checkpoint_dir(spark)
    answers = provider(request).checkpoint()
    result = ingest(spark, request, answers, listings, target, refs=refs, mode=mode, quarantine=quarantine)
    if result.rows:
        result.status = "loaded"
    else:
        valid = req_ops.valid_requests(request, refs)
        refused = normalize.on_request_date(normalize.classify(answers, valid, listings).where(F.col("reason").isNotNull()))
        result.status = "no_data" if refused.isEmpty() else "rejected"
    return result


# ---------------------------------------------------------------------------
# Queries over a lake folder


def _staged_run(spark: SparkSession, lake_dir: str, name: str, mode: str = "key", refs=MAIN_REFS) -> IngestResult:
    """Ingest the lake's requests into a fresh table that extends the stored snapshot.

    The table's content is the stored bars plus what the run appends, so the guard sees
    both; rejected rows go to a quarantine table and, with the batch guard, skipped
    requests to a log table beside it.
    """
    lake = Lake(spark, lake_dir)
    target = staged_table(spark, name, ("trade_date",))
    quarantine = tables.TableSpec(f"{target.name}_rejected", target.path + "_rejected", REJECTED_SCHEMA, ())
    skip_log = (
        tables.TableSpec(f"{target.name}_skipped", target.path + "_skipped", SKIP_LOG_SCHEMA, ())
        if mode == "batch"
        else None
    )
    tables.ensure_table(spark, target)
    existing = lake.stored.unionByName(tables.read(spark, target))
    return ingest(
        spark, lake.requests, lake.responses, lake.listings, target, existing, refs, mode, quarantine, skip_log
    )


def ingest_daily_quotes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Ingest every main-ref request; the rows appended (the batch as written)."""
    return _staged_run(spark, lake_dir, "ingest_daily_quotes").appended


MAIN_VALID_CTE = "main_valid AS (SELECT * FROM valid WHERE ref = 'main' OR ref IS NULL)"

EARLIEST_MAIN_SQL = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY requested_at, request_id) AS rn
  FROM ok WHERE trade_date = date)"""

INGEST_DAILY_QUOTES_SQL = with_ctes(PARSED_REQUESTS_CTE, MAIN_VALID_CTE, classified("main_valid"), EARLIEST_MAIN_SQL) + """
SELECT trade_date, open, high, low, close, adj_close, volume, symbol FROM ranked r
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM stored_bars s WHERE s.symbol = r.symbol AND s.trade_date = r.trade_date)"""


def batch_row_count(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Size of the batch a daily ingest writes, counted during the write, and whether it is empty."""
    result = _staged_run(spark, lake_dir, "batch_row_count")
    return spark.createDataFrame([(result.rows, result.rows == 0)], "batch_rows bigint, is_empty boolean")


BATCH_ROW_COUNT_SQL = (
    "SELECT count(*) AS batch_rows, count(*) = 0 AS is_empty FROM ("
    + INGEST_DAILY_QUOTES_SQL
    + ")"
)


def ingest_daily_quotes_batch_guard(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Ingest with the original whole-request guard; skipped requests go to a log table."""
    return _staged_run(spark, lake_dir, "ingest_batch_guard", mode="batch").appended


INGEST_DAILY_QUOTES_BATCH_GUARD_SQL = with_ctes(PARSED_REQUESTS_CTE, MAIN_VALID_CTE) + """,
hit AS (
  SELECT DISTINCT v.request_id FROM main_valid v JOIN req_syms s USING (request_id)
  JOIN stored_bars b ON b.symbol = s.symbol AND b.trade_date = v.date),
kept AS (SELECT * FROM main_valid WHERE request_id NOT IN (SELECT request_id FROM hit)),
""" + classified("kept").strip() + """,
""" + EARLIEST_MAIN_SQL.strip() + """
SELECT trade_date, open, high, low, close, adj_close, volume, symbol FROM ranked WHERE rn = 1"""


def ingest_request_status(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per main-ref request: invalid, no data, already loaded or loaded, with row counts."""
    lake = Lake(spark, lake_dir)
    reqs = lake.requests.where(F.col("ref").isNull() | (F.col("ref") == "main"))
    parsed = req_ops.parsed_requests(reqs)
    valid = parsed.where(F.col("date").isNotNull() & (F.size("symbols") > 0))
    cls = normalize.with_trade_date(
        normalize.with_listing(normalize.label_symbol(normalize.drop_empty_bars(lake.responses), valid), lake.listings)
    ).withColumn("reason", normalize.reject_reason())
    own = normalize.on_request_date(cls)
    counts = own.groupBy("request_id").agg(
        F.count_distinct(F.when(F.col("reason").isNull(), F.struct("symbol", "trade_date"))).alias("bars_offered"),
        F.count_distinct(
            F.when(
                F.col("reason").isin(normalize.MISSING_SYMBOL, normalize.FRACTIONAL_VOLUME),
                F.struct("symbol", "bar_time", "traded_volume", "reason"),
            )
        ).alias("rows_rejected"),
    )
    bars = normalize.conform(own.where(F.col("reason").isNull())).select("request_id", "requested_at", *BAR_COLUMNS)
    written = guards.skip_existing(bars, lake.stored, order=KEY_ORDER)
    per_req = written.groupBy("request_id").agg(F.count(F.lit(1)).alias("rows_written"))
    out = (
        parsed.select("request_id", (F.col("date").isNotNull() & (F.size("symbols") > 0)).alias("is_valid"))
        .join(counts, "request_id", "left")
        .join(per_req, "request_id", "left")
        .fillna(0, ["bars_offered", "rows_rejected", "rows_written"])
    )
    status = (
        F.when(~F.col("is_valid"), "invalid_request")
        .when(F.col("bars_offered") == 0, "no_data")
        .when(F.col("rows_written") == 0, "already_loaded")
        .otherwise("loaded")
    )
    return out.select(
        "request_id",
        status.alias("status"),
        F.col("bars_offered").cast("bigint"),
        F.col("rows_rejected").cast("bigint"),
        F.col("rows_written").cast("bigint"),
    )


INGEST_REQUEST_STATUS_SQL = with_ctes(PARSED_REQUESTS_CTE, MAIN_VALID_CTE, classified("main_valid"), EARLIEST_MAIN_SQL) + """,
own AS (SELECT * FROM cls WHERE trade_date = date),
offered AS (
  SELECT request_id,
         count(DISTINCT (symbol, trade_date)) FILTER (WHERE reason IS NULL) AS bars_offered,
         count(DISTINCT (symbol, bar_time, traded_volume, reason))
           FILTER (WHERE reason IN ('missing_symbol', 'fractional_volume')) AS rows_rejected
  FROM own GROUP BY request_id),
written AS (
  SELECT request_id, count(*) AS rows_written FROM ranked r
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM stored_bars s WHERE s.symbol = r.symbol AND s.trade_date = r.trade_date)
  GROUP BY request_id),
reqs AS (SELECT p.request_id, p.date IS NOT NULL AND len(p.symbols) > 0 AS is_valid FROM parsed p
         WHERE p.ref = 'main' OR p.ref IS NULL)
SELECT reqs.request_id,
       CASE WHEN NOT is_valid THEN 'invalid_request'
            WHEN coalesce(bars_offered, 0) = 0 THEN 'no_data'
            WHEN coalesce(rows_written, 0) = 0 THEN 'already_loaded' ELSE 'loaded' END AS status,
       CAST(coalesce(bars_offered, 0) AS BIGINT) AS bars_offered,
       CAST(coalesce(rows_rejected, 0) AS BIGINT) AS rows_rejected,
       CAST(coalesce(rows_written, 0) AS BIGINT) AS rows_written
FROM reqs LEFT JOIN offered USING (request_id) LEFT JOIN written USING (request_id)"""


BACKFILL_START = dt.date(2024, 11, 1)
BACKFILL_END = dt.date(2024, 12, 31)


def backfill_bars(
    requests: DataFrame,
    answers: DataFrame,
    listings: DataFrame,
    existing: DataFrame,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Missing listed weekday bars in ``[start, end]`` filled from every answer ever returned.

    Answers are cut to the range on ``bar_time`` first (a day of slack each side covers
    every zone offset), which the Parquet scan applies to row groups. Each missing key
    takes its latest fetch (``fetched_at``, then request_id), found by a partially
    aggregated ``max``.
    """
    lo = dt.datetime.combine(start - dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(end + dt.timedelta(days=2), dt.time(), tzinfo=dt.timezone.utc)
    near = answers.where((F.col("bar_time") >= F.lit(lo)) & (F.col("bar_time") < F.lit(hi)))
    pool = normalize.conforming_bars(near, req_ops.parsed_requests(requests), listings)
    pool = pool.where(F.col("trade_date").between(F.lit(start), F.lit(end)))
    latest = normalize.first_per_key(
        pool.select("fetched_at", "request_id", *BAR_COLUMNS), ["symbol", "trade_date"], ["fetched_at", "request_id"], latest=True
    )
    missing = guards.missing_pairs(listings, existing, start, end)
    return latest.join(missing, ["symbol", "trade_date"], "left_semi").select(*BAR_COLUMNS)


def backfill_quotes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Backfill November and December 2024 into a table extending the stored snapshot."""
    lake = Lake(spark, lake_dir)
    target = staged_table(spark, "backfill_quotes", ("trade_date",))
    tables.ensure_table(spark, target)
    existing = lake.stored.unionByName(tables.read(spark, target))
    batch = backfill_bars(lake.requests, lake.responses, lake.listings, existing, BACKFILL_START, BACKFILL_END)
    return append_new(spark, batch, target)[0]


BACKFILL_QUOTES_SQL = with_ctes(
    PARSED_REQUESTS_CTE,
    classified("parsed"),
    """days AS (SELECT CAST(d AS DATE) AS trade_date
         FROM range(DATE '2024-11-01', DATE '2024-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
         WHERE dayofweek(d) BETWEEN 1 AND 5)""",
    """pairs AS (
  SELECT l.symbol, days.trade_date FROM listings l JOIN days
    ON (l.listed_on IS NULL OR l.listed_on <= days.trade_date)
   AND (l.delisted_on IS NULL OR l.delisted_on > days.trade_date)
  WHERE NOT EXISTS (SELECT 1 FROM stored_bars b WHERE b.symbol = l.symbol AND b.trade_date = days.trade_date))""",
    """latest AS (
  SELECT ok.*, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, request_id DESC) AS rn
  FROM ok)""",
) + """
SELECT l.trade_date, open, high, low, close, adj_close, volume, l.symbol
FROM latest l JOIN pairs p ON p.symbol = l.symbol AND p.trade_date = l.trade_date WHERE rn = 1"""


def ingest_quarantine(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The quarantine table a daily ingest leaves: rows without a symbol or with a fractional volume."""
    return _staged_run(spark, lake_dir, "ingest_quarantine").rejected


INGEST_QUARANTINE_SQL = with_ctes(PARSED_REQUESTS_CTE, MAIN_VALID_CTE, classified("main_valid")) + """
SELECT request_id, bar_time, symbol, traded_volume, reason FROM cls
WHERE reason IN ('missing_symbol', 'fractional_volume')"""
