"""Queries that scan, query, write and inspect the stored bar table of a lake folder.

Queries that write stage their table under the session's shared checkpoint folder and
return what they read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.operators import inspection
from barlake.plans.lake import Lake
from barlake.schema import BAR_COLUMNS, BAR_SCHEMA, REJECTED_SCHEMA
from barlake.session import scratch_path
from barlake.sources import tables
from barlake.sources.lake import scan, table_path

# Layout with one folder per day and, inside it, one per symbol.
SYMBOL_DAY_LAYOUT = ("trade_date", "symbol")


def table_scan(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every stored row and column with the declared schema and column order."""
    return Lake(spark, lake_dir).stored.select(*BAR_COLUMNS)


TABLE_SCAN_SQL = "SELECT trade_date, open, high, low, close, adj_close, volume, symbol FROM stored_bars"


def register(df: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame under a name for SQL; nothing is loaded."""
    df.createOrReplaceTempView(name)
    return df


def query(spark: SparkSession, sql: str, tables_by_name: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Register tables under names and run Spark SQL with bound parameters."""
    for name, df in tables_by_name.items():
        register(df, name)
    return spark.sql(sql, args=args or {})


def interactive_preview(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The stored table registered as ``stock_prices`` and the first ten rows of a plain select.

    The limit is pushed into the scan, so only the first file splits are read.
    """
    return query(spark, "SELECT * FROM stock_prices LIMIT 10", {"stock_prices": Lake(spark, lake_dir).stored})


SYMBOL_SUMMARY_QUERY = """
SELECT symbol, count(*) AS bars, min(trade_date) AS first_day, max(trade_date) AS last_day,
       sum(volume) AS total_volume
FROM stock_prices WHERE trade_date >= :start GROUP BY symbol"""


def sql_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """A parameterized per-symbol summary over the registered stored table."""
    return query(
        spark,
        SYMBOL_SUMMARY_QUERY,
        {"stock_prices": Lake(spark, lake_dir).stored},
        {"start": dt.date(2024, 1, 1)},
    )


SQL_QUERY_SQL = """
SELECT symbol, count(*) AS bars, min(trade_date) AS first_day, max(trade_date) AS last_day,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM stored_bars WHERE trade_date >= DATE '2024-01-01' GROUP BY symbol"""


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order, with a 1-based rank.

    ``orderBy().limit()`` plans as a top-k per partition and a merge of k rows, so no task
    sorts the whole table; the rank is numbered on the k rows only.
    """
    keys = order_by or df.columns
    top = df.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in keys])).cast("int")
    )
    return ranked.select("rank", *df.columns)


PREVIEW_ORDER = ["symbol", "trade_date", "open", "high", "low", "close", "adj_close", "volume"]


def preview_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The first ten stored rows ordered by symbol, date and then every measure."""
    return preview(Lake(spark, lake_dir).stored, 10, PREVIEW_ORDER)


PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY symbol NULLS FIRST, trade_date NULLS FIRST, open NULLS FIRST,
            high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, adj_close NULLS FIRST,
            volume NULLS FIRST) AS INTEGER) AS rank,
       trade_date, open, high, low, close, adj_close, volume, symbol
FROM stored_bars
ORDER BY rank LIMIT 10"""


def table_profile_columns(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each stored column with its type, row count, null count and NaN count."""
    return inspection.describe_columns(Lake(spark, lake_dir).stored)


TABLE_PROFILE_COLUMNS_SQL = """
SELECT 1 AS position, 'trade_date' AS column_name, 'date' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE trade_date IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM stored_bars
UNION ALL
SELECT 2 AS position, 'open' AS column_name, 'double' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE open IS NULL) AS nulls, count(*) FILTER (WHERE isnan([open][1])) AS nans FROM stored_bars
UNION ALL
SELECT 3 AS position, 'high' AS column_name, 'double' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE high IS NULL) AS nulls, count(*) FILTER (WHERE isnan([high][1])) AS nans FROM stored_bars
UNION ALL
SELECT 4 AS position, 'low' AS column_name, 'double' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE low IS NULL) AS nulls, count(*) FILTER (WHERE isnan([low][1])) AS nans FROM stored_bars
UNION ALL
SELECT 5 AS position, 'close' AS column_name, 'double' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE close IS NULL) AS nulls, count(*) FILTER (WHERE isnan([close][1])) AS nans FROM stored_bars
UNION ALL
SELECT 6 AS position, 'adj_close' AS column_name, 'double' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE adj_close IS NULL) AS nulls, count(*) FILTER (WHERE isnan([adj_close][1])) AS nans FROM stored_bars
UNION ALL
SELECT 7 AS position, 'volume' AS column_name, 'bigint' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE volume IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM stored_bars
UNION ALL
SELECT 8 AS position, 'symbol' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE symbol IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM stored_bars"""


def column_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Exact non-null counts and distinct estimates of every stored column."""
    return inspection.column_stats(Lake(spark, lake_dir).stored)


def duplicate_key_audit(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Keys stored more than once, with copies and distinct variants."""
    return inspection.duplicate_keys(Lake(spark, lake_dir).stored)


DUPLICATE_KEY_AUDIT_SQL = """
SELECT symbol, trade_date, count(*) AS copies,
       count(DISTINCT (trade_date, open, high, low, close, adj_close, volume, symbol)) AS variants
FROM stored_bars GROUP BY symbol, trade_date HAVING count(*) > 1"""


def coverage_gaps(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per stored symbol, the weekdays between its first and last bar that have none."""
    return inspection.coverage_gaps(Lake(spark, lake_dir).stored)


COVERAGE_GAPS_SQL = """
WITH per AS (SELECT symbol, min(trade_date) AS first_day, max(trade_date) AS last_day,
                    count(DISTINCT trade_date) AS stored_days FROM stored_bars GROUP BY symbol),
wd AS (SELECT symbol, count(*) AS weekdays FROM per,
         range(per.first_day, per.last_day + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
       WHERE dayofweek(d) BETWEEN 1 AND 5 GROUP BY symbol)
SELECT per.symbol, first_day, last_day, coalesce(weekdays, 0) AS weekdays, stored_days,
       coalesce(weekdays, 0) - stored_days AS missing_days
FROM per LEFT JOIN wd USING (symbol)"""


# ---------------------------------------------------------------------------
# Writes


def staged_table(spark: SparkSession, name: str, partition_by=SYMBOL_DAY_LAYOUT, fmt: str = "parquet") -> tables.TableSpec:
    """A new, empty bar table in the shared scratch folder, registered in the catalog."""
    path = scratch_path(spark, name)
    table_name = f"{name}_{path.rsplit('-', 1)[-1]}"
    spec = tables.TableSpec(f"lake.{table_name}", path, BAR_SCHEMA, tuple(partition_by), fmt)
    tables.ensure_table(spark, spec)
    return spec


def quarantine_table(spark: SparkSession, name: str) -> tables.TableSpec:
    """A new, empty quarantine table for rejected answer rows, with their reasons."""
    path = scratch_path(spark, name)
    spec = tables.TableSpec(f"lake.{name}_{path.rsplit('-', 1)[-1]}", path, REJECTED_SCHEMA, ())
    tables.ensure_table(spark, spec)
    return spec


def partitioned_append(spark: SparkSession, lake_dir: str, fmt: str = "parquet") -> DataFrame:
    """Append the stored rows, columns reordered, to an empty table partitioned by day and symbol.

    Binding is by name. The table is read back with its declared schema and order.
    """
    spec = staged_table(spark, "partitioned_append", SYMBOL_DAY_LAYOUT, fmt)
    batch = Lake(spark, lake_dir).stored.select("symbol", *[c for c in BAR_COLUMNS if c != "symbol"])
    tables.append(batch, spec)
    return tables.read(spark, spec)


def partition_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows, symbols, files and bytes per trade-date partition of the table as written."""
    spec = staged_table(spark, "partition_stats", SYMBOL_DAY_LAYOUT)
    tables.append(Lake(spark, lake_dir).stored, spec)
    written = scan(spark, spec.path, BAR_SCHEMA)
    return inspection.partition_stats(written)


def add_column(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Add a nullable ``currency`` column to the stored table; existing rows read it as null.

    The table's own files are named in the catalog where they lie, and only the catalog entry changes.
    """
    spec = tables.TableSpec(f"stored_bars_{uuid.uuid4().hex[:8]}", table_path(lake_dir, "stored_bars"), partition_by=())
    tables.ensure_table(spark, spec)
    tables.add_column(spark, spec, "currency", "STRING")
    return tables.read(spark, spec)


ADD_COLUMN_SQL = """
SELECT trade_date, open, high, low, close, adj_close, volume, symbol, CAST(NULL AS VARCHAR) AS currency
FROM stored_bars"""
