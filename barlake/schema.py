"""Declared schemas of the bar lake.

Every table is read with an explicit schema, so nothing is ever inferred from file
footers or partition paths (a symbol such as ``0700`` would otherwise become an integer).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The stored bar table, in its declared column order.
BAR_SCHEMA = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("symbol", T.StringType()),
    ]
)
BAR_COLUMNS = [f.name for f in BAR_SCHEMA.fields]
BAR_KEY = ["symbol", "trade_date"]
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
MEASURE_COLUMNS = PRICE_COLUMNS + ["volume"]

# Provider field names and the table columns they become.
PROVIDER_FIELDS = {
    "bar_time": "trade_date_ts",
    "open_price": "open",
    "high_price": "high",
    "low_price": "low",
    "close_price": "close",
    "adj_close_price": "adj_close",
    "traded_volume": "volume",
}
PROVIDER_MEASURES = [
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adj_close_price",
    "traded_volume",
]

LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("tz", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("trade_date", T.StringType()),
        T.StructField("tickers", T.StringType()),
        T.StructField("ref", T.StringType()),
    ]
)

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("bar_time", T.TimestampType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("adj_close_price", T.DoubleType()),
        T.StructField("traded_volume", T.DoubleType()),
    ]
)

CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("_version", T.LongType()),
        T.StructField("_op", T.StringType()),
    ]
)

COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("parent_version", T.LongType()),
        T.StructField("merged_version", T.LongType()),
        T.StructField("branch", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("message", T.StringType()),
    ]
)

REFS_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)

GEN1_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("px", T.DoubleType()),
        T.StructField("volume", T.IntegerType()),
    ]
)

GEN2_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("px", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("adj_close", T.DoubleType()),
    ]
)

# Answer rows that cannot take the bar schema, with the first reason that applies.
REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("bar_time", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("traded_volume", T.DoubleType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Requests a whole-request guard skipped, with the stored symbols that made it skip.
SKIP_LOG_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("skipped", T.BooleanType()),
        T.StructField("stored_symbols", T.LongType()),
    ]
)

METADATA_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# Declared schema of every table of the lake, by table name.
LAKE_SCHEMAS = {
    "stored_bars": BAR_SCHEMA,
    "listings": LISTINGS_SCHEMA,
    "quote_requests": REQUESTS_SCHEMA,
    "quote_responses": RESPONSES_SCHEMA,
    "bar_changes": CHANGES_SCHEMA,
    "table_commits": COMMITS_SCHEMA,
    "table_refs": REFS_SCHEMA,
    "bars_gen1": GEN1_SCHEMA,
    "bars_gen2": GEN2_SCHEMA,
    "metadata_files": METADATA_FILES_SCHEMA,
}
