"""Quote providers: where answer rows for ingest requests come from.

A provider is a callable taking a requests DataFrame and returning answer rows in the
provider schema (``RESPONSES_SCHEMA``). Two kinds:

* ``table_provider``: answers already stored as a table keyed by request;
* ``service_provider``: a live quote service called from the executors. The windows of all
  requests are joined first, so that no day of a symbol is asked for twice. Symbols with the same range
  share a call, in batches of bounded size. The number of tasks caps the load on the service. Tasks can be
  retried, so the fetch function must be safe to call twice and picklable. Every request then gets
  the bars that its own window would have given.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions.bars import trade_date_of
from barlake.operators import requests as req_ops
from barlake.schema import PROVIDER_MEASURES, RESPONSES_SCHEMA

# fetch(symbols, start, end_exclusive) -> rows of (bar_time, ticker, six measures).
FetchFn = Callable[[list[str], dt.date, dt.date], list[tuple]]


def table_provider(answers: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A provider backed by a table of answers keyed by ``request_id``."""

    def provide(requests: DataFrame) -> DataFrame:
        return answers.join(requests.select("request_id"), "request_id", "left_semi")

    return provide


ROWS_PER_BATCH = 10_000
FETCHED_SCHEMA = T.StructType([f for f in RESPONSES_SCHEMA.fields if f.name != "request_id"])


def fetch_units(requests: DataFrame, batch_size: int = 50) -> DataFrame:
    """The calls for all valid requests: ``window_start, window_end, batch, symbols``.

    Each call is for one unbroken range of days and at most ``batch_size`` symbols that are needed for just this range.
    """
    window = ["window_start", "window_end"]
    place = F.row_number().over(Window.partitionBy(*window).orderBy("symbol"))
    batches = req_ops.joined_windows(requests).withColumn("batch", F.floor((place - 1) / batch_size).cast("int"))
    return batches.groupBy(*window, "batch").agg(F.array_sort(F.collect_list("symbol")).alias("symbols"))


def _fetch_partition(fetch: FetchFn) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    arrow_schema = pa.schema(
        [
            ("fetched_at", pa.timestamp("us", tz="UTC")),
            ("bar_time", pa.timestamp("us", tz="UTC")),
            ("ticker", pa.string()),
            *[(m, pa.float64()) for m in PROVIDER_MEASURES],
        ]
    )
    names = arrow_schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data: dict[str, list] = {n: [] for n in names}
        for rb in batches:
            for unit in rb.to_pylist():
                fetched_at = dt.datetime.now(dt.timezone.utc)
                rows = fetch(list(unit["symbols"]), unit["window_start"], unit["window_end"])
                for row in rows or ():
                    data["fetched_at"].append(fetched_at)
                    data["bar_time"].append(row[0])
                    data["ticker"].append(row[1])
                    for i, m in enumerate(PROVIDER_MEASURES):
                        v = row[2 + i]
                        data[m].append(None if v is None else float(v))
                if len(data["ticker"]) >= ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pydict(data, schema=arrow_schema)
                    data = {n: [] for n in names}
        if data["ticker"]:
            yield pa.RecordBatch.from_pydict(data, schema=arrow_schema)

    return run


def service_provider(
    fetch: FetchFn, batch_size: int = 50, tasks: int | None = None, listings: DataFrame | None = None, days: int = 7
) -> Callable[[DataFrame], DataFrame]:
    """A provider that calls a live service from the executors, with no day of a symbol in two calls.

    ``listings`` gives the time zone in which a symbol's bars are dated; without it, or for a symbol that it lacks, that is UTC.
    """

    def provide(requests: DataFrame) -> DataFrame:
        units = fetch_units(requests, batch_size)
        # A call list is a few bytes, so only a stated number of partitions keeps the calls apart.
        spread = units.repartition(tasks or units.sparkSession.sparkContext.defaultParallelism, "window_start", "window_end", "batch")
        fetched = spread.mapInArrow(_fetch_partition(fetch), FETCHED_SCHEMA)
        if listings is not None:
            fetched = fetched.join(listings.select(F.col("symbol").alias("ticker"), "tz"), "ticker", "left")
        zone = F.coalesce("tz", F.lit("UTC")) if listings is not None else F.lit("UTC")
        dated = fetched.withColumn("day", trade_date_of("bar_time", zone))
        window = F.sequence("trade_date", F.date_add("trade_date", days - 1))
        asked = req_ops.request_symbols(requests).select("request_id", F.col("symbol").alias("ticker"), F.explode(window).alias("day"))
        return asked.join(dated, ["ticker", "day"]).select(*RESPONSES_SCHEMA.names)

    return provide
