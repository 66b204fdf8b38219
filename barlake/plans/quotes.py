"""Request and answer queries over a lake folder: parsing, normalizing and guarding bars.

Each public function takes ``(spark, lake_dir)``, reads the lake's tables with their
declared schemas and returns a lazy DataFrame. The ``*_SQL`` constants state the same
results in DuckDB SQL over the tables registered under their names; tests compare them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.bars import trade_date_of
from barlake.functions.requests import fetch_window as fetch_window_col
from barlake.operators import guards, normalize
from barlake.operators import requests as req_ops
from barlake.plans.lake import Lake
from barlake.plans.oracle_sql import PARSED_REQUESTS_CTE, classified, with_ctes
from barlake.schema import BAR_COLUMNS, PROVIDER_MEASURES

# ---------------------------------------------------------------------------
# Requests


def parse_tickers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each request's ticker text as a clean symbol list."""
    return Lake(spark, lake_dir).parsed_requests.select("request_id", "symbols")


PARSE_TICKERS_SQL = with_ctes(PARSED_REQUESTS_CTE) + "\nSELECT request_id, symbols FROM parsed"


def parse_trade_date(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each request's trade date text parsed as year-month-day, null when invalid."""
    return Lake(spark, lake_dir).parsed_requests.select("request_id", F.col("date").alias("trade_date"))


PARSE_TRADE_DATE_SQL = with_ctes(PARSED_REQUESTS_CTE) + "\nSELECT request_id, date AS trade_date FROM parsed"


def fetch_window(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each dated request's fetch range: its date to seven days later, end exclusive."""
    p = Lake(spark, lake_dir).parsed_requests.where(F.col("date").isNotNull())
    return p.select("request_id", fetch_window_col("date").alias("w")).select("request_id", "w.*")


FETCH_WINDOW_SQL = with_ctes(PARSED_REQUESTS_CTE) + """
SELECT request_id, strftime(date, '%Y-%m-%d') AS window_start,
       strftime(date + INTERVAL 7 DAY, '%Y-%m-%d') AS window_end
FROM parsed WHERE date IS NOT NULL"""


def request_symbols(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Valid requests expanded to one row per requested symbol."""
    return req_ops.request_symbols(Lake(spark, lake_dir).requests)


REQUEST_SYMBOLS_SQL = with_ctes(PARSED_REQUESTS_CTE) + """
SELECT v.request_id, v.date AS trade_date, s.symbol,
       CAST(row_number() OVER (PARTITION BY v.request_id ORDER BY s.pos) AS INTEGER) AS position,
       coalesce(v.ref, 'main') AS ref
FROM valid v JOIN req_syms s USING (request_id)"""


def request_validation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Requests that cannot run, with the first reason."""
    return req_ops.request_validation(Lake(spark, lake_dir).requests)


REQUEST_VALIDATION_SQL = with_ctes(PARSED_REQUESTS_CTE) + """
SELECT request_id, CASE WHEN date IS NULL THEN 'bad_date' ELSE 'no_symbols' END AS reason
FROM parsed WHERE date IS NULL OR len(symbols) = 0"""


def replayed_requests(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Valid requests that repeat an earlier one's date and symbol set."""
    return req_ops.replayed_requests(Lake(spark, lake_dir).requests)


REPLAYED_REQUESTS_SQL = with_ctes(PARSED_REQUESTS_CTE) + """,
keyed AS (SELECT request_id, requested_at, date, list_sort(symbols) AS s FROM valid),
ranked AS (
  SELECT request_id,
         first_value(request_id) OVER (PARTITION BY date, s ORDER BY requested_at, request_id) AS first_request_id
  FROM keyed)
SELECT request_id, first_request_id FROM ranked WHERE request_id <> first_request_id"""


# ---------------------------------------------------------------------------
# Provider answers


def quote_source(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Answer rows of every valid request inside its seven-day window, labelled by symbol.

    The provider here is a table keyed by request; the window is read as calendar dates
    in the listing's zone (UTC for unlisted symbols). Identical rows count once.
    """
    lake = Lake(spark, lake_dir)
    valid = req_ops.valid_requests(lake.requests).select("request_id", "date", "symbols")
    labelled = normalize.label_symbol(lake.responses, valid)
    located = normalize.with_listing(labelled, lake.listings)
    local_day = trade_date_of("bar_time", F.coalesce(F.col("tz"), F.lit("UTC")))
    in_window = (local_day >= F.col("date")) & (local_day < F.date_add("date", 7))
    cols = ["request_id", "symbol", "bar_time", "fetched_at", *PROVIDER_MEASURES]
    return normalize.distinct_answers(located.where(in_window).select(*cols))


QUOTE_SOURCE_SQL = with_ctes(PARSED_REQUESTS_CTE) + """
SELECT DISTINCT a.request_id,
       coalesce(a.ticker, CASE WHEN len(v.symbols) = 1 THEN v.symbols[1] END) AS symbol,
       a.bar_time, a.fetched_at, a.open_price, a.high_price, a.low_price, a.close_price,
       a.adj_close_price, a.traded_volume
FROM quote_responses a JOIN valid v USING (request_id)
LEFT JOIN listings l ON l.symbol = coalesce(a.ticker, CASE WHEN len(v.symbols) = 1 THEN v.symbols[1] END)
WHERE CAST(timezone(coalesce(l.tz, 'UTC'), a.bar_time) AS DATE) >= v.date
  AND CAST(timezone(coalesce(l.tz, 'UTC'), a.bar_time) AS DATE) < v.date + INTERVAL 7 DAY"""


def unpivot_quotes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Wide multi-symbol answers turned back into one row per date and symbol.

    The wide answer holds one bar per ticker for each (request, bar time); it is kept as a
    map so each request carries only its own tickers. Unpivoting drops empty bars.
    """
    rows = normalize.distinct_answers(Lake(spark, lake_dir).responses.where(F.col("ticker").isNotNull()))
    wide = normalize.pivot_to_bar_map(rows, ["request_id", "bar_time"])
    return normalize.unpivot_bar_map(wide, ["request_id", "bar_time"], "bars")


UNPIVOT_QUOTES_SQL = """
SELECT DISTINCT request_id, bar_time, ticker AS symbol, open_price, high_price, low_price, close_price,
       adj_close_price, traded_volume
FROM quote_responses
WHERE ticker IS NOT NULL
  AND NOT ((open_price IS NULL OR isnan([open_price][1])) AND (high_price IS NULL OR isnan([high_price][1]))
       AND (low_price IS NULL OR isnan([low_price][1])) AND (close_price IS NULL OR isnan([close_price][1]))
       AND (adj_close_price IS NULL OR isnan([adj_close_price][1])) AND (traded_volume IS NULL OR isnan([traded_volume][1])))"""


def label_single_symbol(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows of single-symbol answers given their request's one symbol."""
    lake = Lake(spark, lake_dir)
    return normalize.label_single_symbol(lake.responses, lake.parsed_requests)


LABEL_SINGLE_SYMBOL_SQL = with_ctes(PARSED_REQUESTS_CTE) + """
SELECT DISTINCT a.request_id, a.fetched_at, a.bar_time, p.symbols[1] AS symbol, a.open_price, a.high_price,
       a.low_price, a.close_price, a.adj_close_price, a.traded_volume
FROM quote_responses a JOIN parsed p USING (request_id)
WHERE a.ticker IS NULL AND len(p.symbols) = 1"""


def rename_columns(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Provider field names mapped to table names; every answer row once, repeats kept."""
    return normalize.rename_fields(Lake(spark, lake_dir).responses)


RENAME_COLUMNS_SQL = """
SELECT request_id, fetched_at, bar_time AS trade_date_ts, ticker, open_price AS open, high_price AS high,
       low_price AS low, close_price AS close, adj_close_price AS adj_close, traded_volume AS volume
FROM quote_responses"""


def project_columns(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every answer row renamed, dated and symbol-labelled, projected to the table columns.

    Types are kept (volume stays DOUBLE, NaN stays NaN); the date is null when unlisted.
    """
    lake = Lake(spark, lake_dir)
    labelled = normalize.label_symbol(lake.responses, lake.parsed_requests.select("request_id", "symbols"), "left")
    dated = normalize.with_trade_date(normalize.with_listing(labelled, lake.listings))
    return normalize.project(normalize.rename_fields(dated))


PROJECT_COLUMNS_SQL = with_ctes(PARSED_REQUESTS_CTE) + """,
lab AS (
  SELECT a.*, coalesce(a.ticker, CASE WHEN len(p.symbols) = 1 THEN p.symbols[1] END) AS symbol
  FROM quote_responses a LEFT JOIN parsed p USING (request_id))
SELECT CAST(timezone(l.tz, lab.bar_time) AS DATE) AS trade_date, open_price AS open, high_price AS high,
       low_price AS low, close_price AS close, adj_close_price AS adj_close, traded_volume AS volume, lab.symbol
FROM lab LEFT JOIN listings l ON l.symbol = lab.symbol"""


def enforce_schema(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Answer rows of valid requests that conform, in the declared table types."""
    lake = Lake(spark, lake_dir)
    valid = req_ops.valid_requests(lake.requests)
    return normalize.conforming_bars(lake.responses, valid, lake.listings).select(*BAR_COLUMNS)


ENFORCE_SCHEMA_SQL = with_ctes(PARSED_REQUESTS_CTE, classified("valid")) + """
SELECT trade_date, open, high, low, close, adj_close, volume, symbol FROM ok"""


def rejected_bars(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Answer rows of valid requests that cannot take the schema, with the first reason.

    The rows are written to a quarantine table and read back from it.
    """
    from barlake.plans.tables import quarantine_table
    from barlake.sources import tables

    lake = Lake(spark, lake_dir)
    valid = req_ops.valid_requests(lake.requests)
    rejected = normalize.rejected_rows(normalize.classify(lake.responses, valid, lake.listings))
    spec = quarantine_table(spark, "rejected_bars")
    tables.append(rejected, spec)
    return tables.read(spark, spec)


REJECTED_BARS_SQL = with_ctes(PARSED_REQUESTS_CTE, classified("valid")) + """
SELECT request_id, bar_time, symbol, traded_volume, reason FROM cls WHERE reason IS NOT NULL"""


def filter_trade_date(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Listed answer rows of valid requests whose local trade date is the request's date."""
    lake = Lake(spark, lake_dir)
    valid = req_ops.valid_requests(lake.requests).select("request_id", "date", "symbols")
    labelled = normalize.label_symbol(lake.responses, valid)
    located = normalize.with_trade_date(normalize.with_listing(labelled, lake.listings, "inner"))
    return normalize.on_request_date(located).select(
        "request_id", "symbol", "trade_date", *PROVIDER_MEASURES
    )


FILTER_TRADE_DATE_SQL = with_ctes(PARSED_REQUESTS_CTE) + """,
lab AS (
  SELECT a.*, v.date, coalesce(a.ticker, CASE WHEN len(v.symbols) = 1 THEN v.symbols[1] END) AS symbol
  FROM quote_responses a JOIN valid v USING (request_id))
SELECT lab.request_id, lab.symbol, CAST(timezone(l.tz, lab.bar_time) AS DATE) AS trade_date,
       open_price, high_price, low_price, close_price, adj_close_price, traded_volume
FROM lab JOIN listings l ON l.symbol = lab.symbol
WHERE CAST(timezone(l.tz, lab.bar_time) AS DATE) = lab.date"""


def timestamp_to_date(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each distinct listed (ticker, bar_time) with its calendar date in the exchange zone."""
    lake = Lake(spark, lake_dir)
    pairs = lake.responses.where(F.col("ticker").isNotNull()).select("ticker", "bar_time").distinct()
    zones = lake.listings.select(F.col("symbol").alias("ticker"), "tz")
    return pairs.join(zones, "ticker").select("ticker", "bar_time", trade_date_of("bar_time", "tz").alias("trade_date"))


TIMESTAMP_TO_DATE_SQL = """
SELECT DISTINCT a.ticker, a.bar_time, CAST(timezone(l.tz, a.bar_time) AS DATE) AS trade_date
FROM quote_responses a JOIN listings l ON l.symbol = a.ticker"""


# ---------------------------------------------------------------------------
# Normalized batches and guards


def own_date_bars(lake: Lake, refs: list[str | None] | None = None) -> DataFrame:
    """Conforming bars of valid requests (optionally of some refs) on each request's own date.

    Columns: request_id, requested_at, then the table columns.
    """
    valid = req_ops.valid_requests(lake.requests, refs)
    bars = normalize.on_request_date(normalize.conforming_bars(lake.responses, valid, lake.listings))
    return bars.select("request_id", "requested_at", *BAR_COLUMNS)


def normalize_responses(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Table-shaped bars of every valid request for its own date, one per request and key."""
    bars = own_date_bars(Lake(spark, lake_dir)).drop("requested_at")
    return normalize.first_per_key(bars, ["request_id", "symbol", "trade_date"], []).select(
        "request_id", *BAR_COLUMNS
    )


NORMALIZE_RESPONSES_SQL = with_ctes(PARSED_REQUESTS_CTE, classified("valid")) + """
SELECT DISTINCT request_id, trade_date, open, high, low, close, adj_close, volume, symbol
FROM ok WHERE trade_date = date"""


def dedupe_batch(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The normalized batch reduced to one row per key, from the earliest request."""
    bars = own_date_bars(Lake(spark, lake_dir))
    return normalize.first_per_key(bars, ["symbol", "trade_date"], ["requested_at", "request_id"]).select(
        *BAR_COLUMNS
    )


EARLIEST_PER_KEY_SQL = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY requested_at, request_id) AS rn
  FROM ok WHERE trade_date = date)"""

DEDUPE_BATCH_SQL = with_ctes(PARSED_REQUESTS_CTE, classified("valid"), EARLIEST_PER_KEY_SQL) + """
SELECT trade_date, open, high, low, close, adj_close, volume, symbol FROM ranked WHERE rn = 1"""


def skip_existing(spark: SparkSession, lake_dir: str) -> DataFrame:
    """New keys of the whole batch (any ref): earliest request per key, stored keys dropped."""
    lake = Lake(spark, lake_dir)
    return guards.skip_existing(own_date_bars(lake), lake.stored).select(*BAR_COLUMNS)


SKIP_EXISTING_SQL = with_ctes(PARSED_REQUESTS_CTE, classified("valid"), EARLIEST_PER_KEY_SQL) + """
SELECT trade_date, open, high, low, close, adj_close, volume, symbol FROM ranked r
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM stored_bars s WHERE s.symbol = r.symbol AND s.trade_date = r.trade_date)"""


def skip_existing_batch(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The original guard per valid request: skipped if any symbol is stored on its date."""
    lake = Lake(spark, lake_dir)
    return guards.batch_guard(req_ops.request_symbols(lake.requests), lake.stored)


STORED_HITS_SQL = """
hits AS (
  SELECT v.request_id, v.date AS trade_date, s.symbol,
         (SELECT count(*) FROM stored_bars b WHERE b.symbol = s.symbol AND b.trade_date = v.date) AS n
  FROM valid v JOIN req_syms s USING (request_id))"""

SKIP_EXISTING_BATCH_SQL = with_ctes(PARSED_REQUESTS_CTE, STORED_HITS_SQL) + """
SELECT request_id, count(*) FILTER (WHERE n > 0) > 0 AS skipped, count(*) FILTER (WHERE n > 0) AS stored_symbols
FROM hits GROUP BY request_id"""


def existing_count(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stored rows per valid request's date and symbols, and whether any exist."""
    lake = Lake(spark, lake_dir)
    counts = guards.existing_counts(req_ops.request_symbols(lake.requests), lake.stored)
    return counts.select("request_id", "trade_date", "stored_rows", "exists")


EXISTING_COUNT_SQL = with_ctes(PARSED_REQUESTS_CTE, STORED_HITS_SQL) + """
SELECT request_id, trade_date, CAST(sum(n) AS BIGINT) AS stored_rows, sum(n) > 0 AS "exists"
FROM hits GROUP BY request_id, trade_date"""


def filter_date_symbols(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stored bars of each valid request's date and symbols."""
    lake = Lake(spark, lake_dir)
    return guards.select_bars(req_ops.request_symbols(lake.requests), lake.stored)


FILTER_DATE_SYMBOLS_SQL = with_ctes(PARSED_REQUESTS_CTE) + """
SELECT v.request_id, b.trade_date, b.open, b.high, b.low, b.close, b.adj_close, b.volume, b.symbol
FROM valid v JOIN req_syms s USING (request_id)
JOIN stored_bars b ON b.symbol = s.symbol AND b.trade_date = v.date"""


def bar_revisions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bars the provider returned with different values in different fetches.

    All answers of all requests count. Variants are distinct value tuples (null equal to
    null); a distinct aggregate, which Spark plans with a partial step per key and value.
    """
    lake = Lake(spark, lake_dir)
    bars = normalize.conforming_bars(lake.responses, lake.parsed_requests, lake.listings)
    tuple_ = F.struct("open", "high", "low", "close", "adj_close", "volume")
    agg = bars.groupBy("symbol", "trade_date").agg(
        F.count_distinct("request_id").alias("fetches"),
        F.count_distinct(tuple_).alias("variants"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return agg.where(F.col("variants") >= 2)


BAR_REVISIONS_SQL = with_ctes(PARSED_REQUESTS_CTE, classified("parsed")) + """
SELECT symbol, trade_date, count(DISTINCT request_id) AS fetches,
       count(DISTINCT (open, high, low, close, adj_close, volume)) AS variants,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM ok GROUP BY symbol, trade_date
HAVING count(DISTINCT (open, high, low, close, adj_close, volume)) >= 2"""


# ---------------------------------------------------------------------------
# Missing bars and scheduling

PENDING_START = dt.date(2024, 12, 2)
PENDING_END = dt.date(2024, 12, 31)


def pending_requests(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Listed weekday and symbol pairs of December 2024 that the stored table lacks."""
    lake = Lake(spark, lake_dir)
    return guards.missing_pairs(lake.listings, lake.stored, PENDING_START, PENDING_END)


MISSING_PAIRS_CTE = """
days AS (SELECT CAST(d AS DATE) AS trade_date FROM range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
         WHERE dayofweek(d) BETWEEN 1 AND 5),
pairs AS (
  SELECT l.symbol, days.trade_date FROM listings l JOIN days
    ON (l.listed_on IS NULL OR l.listed_on <= days.trade_date)
   AND (l.delisted_on IS NULL OR l.delisted_on > days.trade_date)
  WHERE NOT EXISTS (SELECT 1 FROM stored_bars b WHERE b.symbol = l.symbol AND b.trade_date = days.trade_date))"""

PENDING_REQUESTS_SQL = with_ctes(MISSING_PAIRS_CTE.format(start=PENDING_START, end=PENDING_END)) + """
SELECT symbol, trade_date FROM pairs"""


def plan_requests(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The missing pairs of December 2024 grouped into one ingest request per date."""
    lake = Lake(spark, lake_dir)
    return guards.plan_requests(guards.missing_pairs(lake.listings, lake.stored, PENDING_START, PENDING_END))


PLAN_REQUESTS_SQL = with_ctes(MISSING_PAIRS_CTE.format(start=PENDING_START, end=PENDING_END)) + """
SELECT strftime(trade_date, '%Y-%m-%d') AS trade_date,
       string_agg(symbol, ',' ORDER BY CAST(symbol AS BLOB)) AS tickers, count(*) AS symbols
FROM pairs GROUP BY trade_date"""
