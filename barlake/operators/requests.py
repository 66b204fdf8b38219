"""Operators on ingest requests: parsing, validation, expansion and replay detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.requests import parse_tickers, parse_trade_date


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Add ``date`` (parsed trade date, null if invalid) and ``symbols`` (clean array)."""
    return requests.withColumns(
        {"date": parse_trade_date("trade_date"), "symbols": parse_tickers("tickers")}
    )


def valid_requests(requests: DataFrame, refs: list[str | None] | None = None) -> DataFrame:
    """Requests that can run: a real date and at least one symbol.

    ``refs`` keeps only requests aimed at those refs; ``None`` in the list stands for the
    default ref (a null ``ref``). Without ``refs`` every request counts.
    """
    df = parsed_requests(requests).where(F.col("date").isNotNull() & (F.size("symbols") > 0))
    if refs is not None:
        named = [r for r in refs if r is not None]
        cond = F.col("ref").isin(named) if named else F.lit(False)
        if None in refs:
            cond = cond | F.col("ref").isNull()
        df = df.where(cond)
    return df


def request_validation(requests: DataFrame) -> DataFrame:
    """Requests that cannot run, with the first reason: ``bad_date`` or ``no_symbols``."""
    p = parsed_requests(requests)
    reason = F.when(F.col("date").isNull(), F.lit("bad_date")).when(F.size("symbols") == 0, F.lit("no_symbols"))
    return p.select("request_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def request_symbols(requests: DataFrame, default_ref: str = "main") -> DataFrame:
    """One row per valid request and requested symbol, with its 1-based position."""
    return valid_requests(requests).select(
        "request_id",
        F.col("date").alias("trade_date"),
        F.posexplode("symbols").alias("pos", "symbol"),
        F.coalesce(F.col("ref"), F.lit(default_ref)).alias("ref"),
    ).select(
        "request_id",
        "trade_date",
        "symbol",
        (F.col("pos") + 1).cast("int").alias("position"),
        "ref",
    )


def joined_windows(requests: DataFrame, days: int = 7) -> DataFrame:
    """The fewest date ranges that cover what all valid requests need: ``symbol, window_start, window_end, requests``.

    A request needs each of its symbols for ``days`` days from its date. Ranges of a symbol that overlap or touch
    become one; its end is excluded. Requests are first counted by symbol and date, so a symbol
    that most of them ask for is at most one row a day.
    """
    needed = request_symbols(requests).groupBy("symbol", "trade_date").agg(F.count("*").alias("n"))
    order = Window.partitionBy("symbol").orderBy("trade_date")
    opens = F.coalesce(F.datediff("trade_date", F.lag("trade_date").over(order)) > days, F.lit(True))
    numbered = needed.withColumn("opens", opens.cast("int")).withColumn("window", F.sum("opens").over(order))
    return numbered.groupBy("symbol", "window").agg(
        F.min("trade_date").alias("window_start"), F.date_add(F.max("trade_date"), days).alias("window_end"), F.sum("n").alias("requests")
    ).drop("window")


def replayed_requests(requests: DataFrame) -> DataFrame:
    """Valid requests that repeat an earlier request's date and symbol set.

    The symbol set is sorted into a canonical array so equal sets group together; the
    earliest request of each group (by ``requested_at``, then ``request_id``) is found by a
    partially aggregated ``min`` and joined back, so no group is collected into one task.
    """
    v = valid_requests(requests).select(
        "request_id",
        "requested_at",
        "date",
        F.array_sort("symbols").alias("symbol_set"),
    )
    first = v.groupBy("date", "symbol_set").agg(
        F.min(F.struct("requested_at", "request_id")).alias("first"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") > 1)
    return (
        v.join(first, ["date", "symbol_set"])
        .where(F.col("request_id") != F.col("first.request_id"))
        .select("request_id", F.col("first.request_id").alias("first_request_id"))
    )
