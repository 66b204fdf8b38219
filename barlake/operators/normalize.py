"""Operators that turn provider answers into table-shaped bars.

The steps compose left to right: label each answer row with its symbol, attach the
listing's time zone, compute the bar's trade date in that zone, classify rows that cannot
take the table schema, and conform the rest to the declared types. Every step is a
built-in expression or an equi-join, so the whole chain stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions.bars import all_missing, is_fractional, nan_to_null, trade_date_of, whole_to_long
from barlake.schema import BAR_SCHEMA, PROVIDER_FIELDS, PROVIDER_MEASURES

MISSING_SYMBOL = "missing_symbol"
UNLISTED_SYMBOL = "unlisted_symbol"
FRACTIONAL_VOLUME = "fractional_volume"


def only_symbol(symbols) -> Column:
    """The single symbol of a request, or null when it names none or several."""
    s = F.col(symbols) if isinstance(symbols, str) else symbols
    return F.when(F.size(s) == 1, s.getItem(0))


def label_symbol(answers: DataFrame, requests: DataFrame, how: str = "inner") -> DataFrame:
    """Join answer rows to their parsed request and derive ``symbol``.

    ``requests`` must carry ``request_id`` and ``symbols`` (see ``parsed_requests``); its
    other columns come along. A row's symbol is its ticker, else the request's only symbol.
    """
    joined = answers.join(requests, "request_id", how)
    return joined.withColumn("symbol", F.coalesce(F.col("ticker"), only_symbol("symbols")))


def with_listing(df: DataFrame, listings: DataFrame, how: str = "left") -> DataFrame:
    """Attach the listing's time zone (``tz``) by exact symbol; null when unlisted."""
    zones = listings.select("symbol", "tz")
    return df.join(zones, "symbol", how)


def with_trade_date(df: DataFrame, time_col: str = "bar_time", zone_col: str = "tz") -> DataFrame:
    """Add ``trade_date``: the calendar date of the bar instant in the listing's zone."""
    return df.withColumn("trade_date", trade_date_of(time_col, zone_col))


def reject_reason(symbol: str = "symbol", zone: str = "tz", volume: str = "traded_volume") -> Column:
    """The first reason a row cannot take the table schema, or null when it can."""
    return (
        F.when(F.col(symbol).isNull(), F.lit(MISSING_SYMBOL))
        .when(F.col(zone).isNull(), F.lit(UNLISTED_SYMBOL))
        .when(is_fractional(volume), F.lit(FRACTIONAL_VOLUME))
    )


def drop_empty_bars(df: DataFrame, measures: list[str] = PROVIDER_MEASURES) -> DataFrame:
    """Drop rows whose measures are all null or NaN (holidays, unlisted days)."""
    return df.where(~all_missing(measures))


def classify(answers: DataFrame, requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Label, locate and classify answer rows.

    Adds ``symbol``, ``tz``, ``trade_date`` and ``reason`` (null for a conforming row).
    Empty bars are dropped first. Request columns (``requested_at``, ``date``,
    ``symbols``, ``ref``) come along for the guards.
    """
    labelled = label_symbol(drop_empty_bars(answers), requests)
    located = with_trade_date(with_listing(labelled, listings))
    return located.withColumn("reason", reject_reason())


def conform(df: DataFrame) -> DataFrame:
    """Cast conforming rows to the table types: NaN prices become null, volume BIGINT."""
    prices = {
        "open": nan_to_null("open_price"),
        "high": nan_to_null("high_price"),
        "low": nan_to_null("low_price"),
        "close": nan_to_null("close_price"),
        "adj_close": nan_to_null("adj_close_price"),
        "volume": whole_to_long("traded_volume"),
    }
    return df.withColumns(prices)


def conforming_bars(answers: DataFrame, requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Conforming rows of the given requests, typed, with request columns kept.

    Columns: the request's columns, ``fetched_at``, ``bar_time`` and the table columns.
    """
    c = classify(answers, requests, listings).where(F.col("reason").isNull())
    return conform(c)


def enforce(classified: DataFrame, on_error: str = "reject") -> DataFrame:
    """Conforming rows of classified answers, typed; ``on_error="fail"`` fails on any reject.

    In fail mode the check is an expression (``raise_error``) evaluated on the executors
    with the rows, so a bad row stops the job without a separate pass.
    """
    if on_error == "reject":
        return conform(classified.where(F.col("reason").isNull()))
    if on_error != "fail":
        raise ValueError(f"unknown on_error: {on_error}")
    checked = classified.withColumn(
        "reason",
        F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("row cannot take the table schema: "), F.col("reason"))),
        ),
    )
    return conform(checked)


def rejected_rows(classified: DataFrame, reasons: list[str] | None = None) -> DataFrame:
    """Rows that cannot take the schema, with request_id, bar_time, symbol, volume and reason."""
    r = classified.where(F.col("reason").isNotNull())
    if reasons is not None:
        r = r.where(F.col("reason").isin(reasons))
    return r.select("request_id", "bar_time", "symbol", "traded_volume", "reason")


def on_request_date(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Keep only bars whose trade date is the request's own date."""
    return df.where(F.col("trade_date") == F.col(date_col))


def first_per_key(df: DataFrame, key: list[str], order: list[str], latest: bool = False) -> DataFrame:
    """One row per key: the row with the smallest (or, with ``latest``, largest) ``order``.

    A ``min``/``max`` over a struct of the order columns followed by the payload is an
    ordinary aggregate with a partial (map-side) step, so repeated deliveries collapse
    before the shuffle and a hot key never lands whole in one task.
    """
    payload = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_p_{c}") for c in payload])
    agg = F.max(packed) if latest else F.min(packed)
    picked = df.groupBy(*key).agg(agg.alias("_pick"))
    return picked.select(*key, *[F.col(f"_pick._p_{c}").alias(c) for c in payload])


def unpivot_bars(
    wide: DataFrame, id_cols: list[str], symbol_cols: list[str], measures: list[str] = PROVIDER_MEASURES
) -> DataFrame:
    """Turn one struct column per symbol into one row per id and symbol.

    Symbols whose struct is null or whose measures are all missing give no row. This is a
    projection and a filter over ``unpivot``: no shuffle.
    """
    long = wide.unpivot(id_cols, symbol_cols, "symbol", "_bar")
    kept = long.where(F.col("_bar").isNotNull() & ~all_missing([F.col("_bar")[m] for m in measures]))
    return kept.select(*id_cols, "symbol", *[F.col("_bar")[m].alias(m) for m in measures])


def unpivot_bar_map(
    wide: DataFrame, id_cols: list[str], map_col: str, measures: list[str] = PROVIDER_MEASURES
) -> DataFrame:
    """Like ``unpivot_bars`` for a wide answer held as a map of symbol to bar struct.

    A map carries only the symbols each row asked for, so answers of different requests
    with different ticker sets share one schema.
    """
    long = wide.select(*id_cols, F.explode(map_col).alias("symbol", "_bar"))
    kept = long.where(F.col("_bar").isNotNull() & ~all_missing([F.col("_bar")[m] for m in measures]))
    return kept.select(*id_cols, "symbol", *[F.col("_bar")[m].alias(m) for m in measures])


def pivot_to_bar_map(long: DataFrame, id_cols: list[str], measures: list[str] = PROVIDER_MEASURES) -> DataFrame:
    """The wide, map-shaped answer of long rows: one row per id, one entry per ticker."""
    entry = F.struct(F.col("ticker").alias("key"), F.struct(*measures).alias("value"))
    return long.groupBy(*id_cols).agg(F.map_from_entries(F.collect_list(entry)).alias("bars"))


def distinct_answers(answers: DataFrame) -> DataFrame:
    """Every answer row once, however often it was delivered.

    Rows are dealt out by request and time before they are compared. Nearly all of them differ, so a
    first pass over each file split would hold the whole split in memory and save nothing.
    """
    return answers.repartition("request_id", "bar_time").distinct()


def label_single_symbol(answers: DataFrame, requests: DataFrame) -> DataFrame:
    """Give each row of a single-symbol answer (null ticker) its request's one symbol."""
    single = distinct_answers(answers.where(F.col("ticker").isNull()))
    reqs = requests.select("request_id", only_symbol("symbols").alias("symbol"))
    out = single.join(reqs, "request_id").where(F.col("symbol").isNotNull())
    return out.select("request_id", "fetched_at", "bar_time", "symbol", *PROVIDER_MEASURES)


def rename_fields(df: DataFrame, mapping: dict[str, str] = PROVIDER_FIELDS) -> DataFrame:
    """Rename provider fields to table names, matching case exactly; absent names are ignored."""
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def project(
    df: DataFrame,
    schema: T.StructType = BAR_SCHEMA,
    required: tuple[str, ...] = ("trade_date", "symbol"),
) -> DataFrame:
    """Keep the schema's columns in declared order, filling an absent one with typed nulls.

    Present columns keep their own type; casting is ``conform``'s job. A missing required
    column is an error naming it.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"required column(s) missing: {', '.join(missing)}")
    cols = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols)
