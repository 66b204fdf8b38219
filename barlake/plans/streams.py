"""Streaming queries over a lake folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.plans.ingest import INGEST_DAILY_QUOTES_SQL
from barlake.plans.lake import Lake
from barlake.plans.tables import staged_table
from barlake.plans.versions import staged_store
from barlake.session import scratch_path
from barlake.sources import tables
from barlake.sources.lake import table_path
from barlake.streaming.incremental import answer_stream, ingest_available
from barlake.streaming.live_branch import follow_answers

FILES_PER_BATCH = 100


def lake_answers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The lake's provider answers as a stream."""
    # As a pattern, the path may be one file or a folder of files; a plain path must be a folder.
    return answer_stream(spark, table_path(lake_dir, "quote_responses")[:-1] + "[t]", max_files_per_trigger=FILES_PER_BATCH)


def incremental_ingest(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load the lake's provider answers as a stream into a table extending the stored bars; the rows it appended."""
    lake = Lake(spark, lake_dir)
    target = staged_table(spark, "incremental_ingest", ("trade_date",))
    checkpoint = scratch_path(spark, "incremental_ingest_checkpoint")
    ingest_available(lake_answers(spark, lake_dir), lake.requests, lake.listings, target, checkpoint, also_stored=lake.stored)
    return tables.read(spark, target)


# Each key comes from its first arrival: earliest fetch, then lowest request id.
INCREMENTAL_INGEST_SQL = INGEST_DAILY_QUOTES_SQL.replace(
    "ORDER BY requested_at, request_id", "ORDER BY fetched_at, request_id"
)


def live_branch(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Follow the provider's answers on a new branch ``live`` of main, a commit for each micro-batch; the branch's state."""
    lake = Lake(spark, lake_dir)
    store = staged_store(lake, "live_branch")
    checkpoint = scratch_path(spark, "live_branch_checkpoint")
    follow_answers(lake_answers(spark, lake_dir), lake.requests, lake.listings, store, "live", "main", checkpoint).awaitTermination()
    return store.state("live")
