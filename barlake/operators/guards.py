"""Guards that keep an ingest idempotent: what is stored already, and what is missing.

All are joins on the bar key ``(symbol, trade_date)``. Stored rows are pre-aggregated per
key before a join whenever only their count matters, so repeated rows and hot symbols
shrink map-side instead of widening the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.requests import is_weekday
from barlake.operators.normalize import first_per_key
from barlake.schema import BAR_COLUMNS, BAR_KEY


def skip_existing(
    batch: DataFrame,
    existing: DataFrame,
    keys: list[str] = BAR_KEY,
    order: list[str] = ("requested_at", "request_id"),
) -> DataFrame:
    """Keep one row per new key: the earliest by ``order``, and only keys not in ``existing``.

    Repeats inside the batch collapse in a partially aggregated ``min``; the result then
    anti-joins the stored keys. Applying it twice changes nothing.
    """
    firsts = first_per_key(batch, list(keys), list(order))
    stored_keys = existing.select(*keys)
    return firsts.join(stored_keys, list(keys), "left_anti")


def stored_key_counts(existing: DataFrame, keys: list[str] = BAR_KEY) -> DataFrame:
    """Stored rows per key, repeats counted (an aggregate with a map-side step)."""
    return existing.groupBy(*keys).agg(F.count(F.lit(1)).alias("stored_rows"))


def existing_counts(request_symbols: DataFrame, existing: DataFrame) -> DataFrame:
    """Per request: stored rows on its date among its symbols, and whether any exist.

    ``request_symbols`` has one row per request and symbol (see ``request_symbols``).
    Columns: request_id, trade_date, stored_rows, stored_symbols, exists.
    """
    counts = stored_key_counts(existing)
    hits = request_symbols.join(counts, ["symbol", "trade_date"], "left")
    return hits.groupBy("request_id", "trade_date").agg(
        F.coalesce(F.sum("stored_rows"), F.lit(0)).cast("bigint").alias("stored_rows"),
        F.count("stored_rows").alias("stored_symbols"),
    ).withColumn("exists", F.col("stored_rows") > 0)


def batch_guard(request_symbols: DataFrame, existing: DataFrame) -> DataFrame:
    """The original guard, per request: skipped when any of its symbols is stored on its date."""
    counts = existing_counts(request_symbols, existing)
    return counts.select("request_id", F.col("exists").alias("skipped"), "stored_symbols")


def select_bars(request_symbols: DataFrame, existing: DataFrame) -> DataFrame:
    """Stored bars of each request's date and symbols; repeated stored rows stay repeated."""
    wanted = request_symbols.select("request_id", "symbol", "trade_date")
    return wanted.join(existing, ["symbol", "trade_date"]).select("request_id", *BAR_COLUMNS)


def listed_weekdays(listings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every listed symbol and Monday-to-Friday date in ``[start, end]`` inside its listing.

    Each listing explodes its own clipped date sequence, so the pairs grow with listings
    times days without a cross join. ``delisted_on`` is the first day without trading.
    """
    lo = F.greatest(F.lit(start), F.coalesce(F.col("listed_on"), F.lit(start)))
    hi = F.least(F.lit(end), F.coalesce(F.date_sub("delisted_on", 1), F.lit(end)))
    days = listings.where(lo <= hi).select("symbol", F.explode(F.sequence(lo, hi)).alias("trade_date"))
    return days.where(is_weekday("trade_date"))


def missing_pairs(listings: DataFrame, existing: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Listed weekday pairs in ``[start, end]`` with no stored bar; a one-day range is a daily run.

    The stored side is cut to the range first, which prunes a table partitioned by date.
    """
    stored = existing.where(F.col("trade_date").between(F.lit(start), F.lit(end))).select(*BAR_KEY)
    return listed_weekdays(listings, start, end).join(stored, BAR_KEY, "left_anti")


def plan_requests(pairs: DataFrame) -> DataFrame:
    """Group missing pairs into one request per date: sorted, comma-joined tickers and a count."""
    per_day = pairs.groupBy("trade_date").agg(F.array_sort(F.collect_set("symbol")).alias("s"))
    return per_day.select(
        F.date_format("trade_date", "yyyy-MM-dd").alias("trade_date"),
        F.array_join("s", ",").alias("tickers"),
        F.size("s").cast("bigint").alias("symbols"),
    )
