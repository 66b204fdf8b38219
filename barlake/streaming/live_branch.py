"""Answers followed on a branch of the versioned table, one commit for each micro-batch.

Bars that the branch had at its start stay as they are. Any other key takes the latest answer that has
arrived so far, so the branch ends the same however the answers fall into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barlake.operators import versioning as V
from barlake.operators.normalize import first_per_key
from barlake.plans.branches import all_answers
from barlake.schema import BAR_KEY, MEASURE_COLUMNS
from barlake.session import scratch_path
from barlake.sources import tables
from barlake.sources.version_store import VersionStore

ORDER = ["fetched_at", "request_id", "bar_time"]
TAKEN_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()), T.StructField("trade_date", T.DateType()), T.StructField("fetched_at", T.TimestampType()),
        T.StructField("request_id", T.LongType()), T.StructField("bar_time", T.TimestampType()), T.StructField("batch", T.LongType()),
    ]
)


def latest_answers(answers: DataFrame, requests: DataFrame, listings: DataFrame) -> DataFrame:
    """The latest answer for every listed symbol and day that can be stored, with when it was fetched."""
    found = all_answers(requests, answers, listings).where("reason is null")
    return first_per_key(found.select(*BAR_KEY, *ORDER, *MEASURE_COLUMNS), BAR_KEY, ORDER, latest=True)


def follow_answers(
    answers: DataFrame, requests: DataFrame, listings: DataFrame, store: VersionStore, branch: str, source: str, checkpoint: str
) -> StreamingQuery:
    """Commit every micro-batch of a stream of answers to ``branch``, which starts at the head of ``source`` if it is new.

    A batch's number stands in its commit's message, and a batch that has its commit is not committed
    again. Which answer each key was taken from is kept in a table beside the store. Runs until all available answers
    are processed.
    """
    spark = answers.sparkSession
    if store.refs().where(F.col("name") == branch).isEmpty():
        store.create_branch(branch, source)
    taken = tables.TableSpec(f"{store.name}_{branch}_taken", f"{store.root}/taken_{branch}", TAKEN_SCHEMA, ())
    tables.ensure_table(spark, taken)

    def load(batch: DataFrame, number: int) -> None:
        message = f"answers, batch {number}"
        if not store.commits().where((F.col("branch") == branch) & (F.col("message") == message)).isEmpty():
            return
        before = tables.read(spark, taken).where(F.col("batch") != number)
        known = before.groupBy(*BAR_KEY).agg(F.max(F.struct(*ORDER)).alias("known"))
        given = store.state(branch).select(*BAR_KEY).join(known, BAR_KEY, "left_anti")
        new = latest_answers(batch, requests, listings).join(given, BAR_KEY, "left_anti").join(known, BAR_KEY, "left")
        path = scratch_path(spark, "live-batch")
        new.where(F.col("known").isNull() | (F.struct(*ORDER) > F.col("known"))).drop("known").write.parquet(path)
        rows = spark.read.parquet(path)
        if rows.isEmpty():
            return
        tables.append(rows.select(*BAR_KEY, *ORDER, F.lit(number).cast("long").alias("batch")), taken)
        store.commit(rows.select(*BAR_KEY, *MEASURE_COLUMNS, F.lit(V.UPSERT).alias("_op")), branch, message)

    writer = answers.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return writer.queryName(f"follow_{branch}_{store.name.replace('.', '_')}").start()
