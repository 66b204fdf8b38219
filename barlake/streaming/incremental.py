"""Incremental ingest: provider answers loaded as they arrive, with Structured Streaming.

Answers are read as a file stream with a declared schema. Each micro-batch is normalized like a
daily ingest and appends the first arrival of each key in it (earliest ``fetched_at``, then
request id) to a table of arrivals. Once all available answers are processed, the first arrival of every key
that the stored table lacks is appended to it. The result is thus the same however the
answers fall into files and micro-batches. A replayed batch only repeats arrivals, and stored keys are looked up
afresh, so a restart with or without the checkpoint adds no key twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barlake.operators import normalize
from barlake.operators import requests as req_ops
from barlake.operators.normalize import first_per_key
from barlake.schema import BAR_COLUMNS, BAR_KEY, BAR_SCHEMA, RESPONSES_SCHEMA
from barlake.sources import tables

MAIN_REFS = ["main", None]
ARRIVAL_ORDER = ["fetched_at", "request_id"]
ARRIVALS_SCHEMA = T.StructType([*BAR_SCHEMA.fields, T.StructField("fetched_at", T.TimestampType()), T.StructField("request_id", T.LongType())])


def answer_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Provider answer files landing in ``folder`` (or matching it as a pattern) as a stream, with the declared schema."""
    reader = spark.readStream.schema(RESPONSES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def arrivals_table(target: tables.TableSpec) -> tables.TableSpec:
    """Where the arrivals for a table are kept: next to it."""
    return tables.TableSpec(f"{target.name}_arrivals", f"{target.path.rstrip('/')}_arrivals", ARRIVALS_SCHEMA, ())


def first_arrivals(answers: DataFrame, requests: DataFrame, listings: DataFrame, refs=MAIN_REFS) -> DataFrame:
    """Conforming bars on their request's date, one per key from the first arrival, with that arrival."""
    valid = req_ops.valid_requests(requests, refs)
    bars = normalize.on_request_date(normalize.conforming_bars(answers, valid, listings))
    return first_per_key(bars.select(*ARRIVAL_ORDER, *BAR_COLUMNS), BAR_KEY, ARRIVAL_ORDER).select(*ARRIVALS_SCHEMA.names)


def stage_arrivals(answers: DataFrame, requests: DataFrame, listings: DataFrame, arrivals: tables.TableSpec, checkpoint: str, refs=MAIN_REFS) -> StreamingQuery:
    """Start writing the first arrivals of every micro-batch to ``arrivals``; stops once all available answers are processed."""
    tables.ensure_table(answers.sparkSession, arrivals)

    def load(batch: DataFrame, epoch_id: int) -> None:
        tables.append(first_arrivals(batch, requests, listings, refs), arrivals)

    writer = answers.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return writer.queryName(f"ingest_{arrivals.name.replace('.', '_')}").start()


def ingest_available(
    answers: DataFrame, requests: DataFrame, listings: DataFrame, target: tables.TableSpec, checkpoint: str, refs=MAIN_REFS,
    also_stored: DataFrame | None = None,
) -> StreamingQuery:
    """Load everything that has arrived into ``target``, then stop; returns the finished query.

    ``also_stored`` holds rows that count as already stored besides the target's own
    (for a table whose older part lives elsewhere).
    """
    spark = answers.sparkSession
    tables.ensure_table(spark, target)
    arrivals = arrivals_table(target)
    query = stage_arrivals(answers, requests, listings, arrivals, checkpoint, refs)
    query.awaitTermination()
    stored = tables.read(spark, target).select(*BAR_KEY)
    if also_stored is not None:
        stored = stored.unionByName(also_stored.select(*BAR_KEY))
    first = first_per_key(tables.read(spark, arrivals), BAR_KEY, ARRIVAL_ORDER)
    tables.append(first.join(stored, BAR_KEY, "left_anti").select(*BAR_COLUMNS), target)
    return query
