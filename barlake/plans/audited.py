"""Ingest in three steps: write apart from main, audit, and merge only the requests that pass.

A request with one bad bar is held back whole, and its bars are kept for review with the checks
that they fail. Main's readers never see them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.operators import guards, normalize
from barlake.operators import requests as req_ops
from barlake.operators import versioning as V
from barlake.plans.ingest import KEY_ORDER, MAIN_REFS, request_bars
from barlake.plans.lake import Lake
from barlake.plans.versions import AUDIT_CHECKS, staged_store
from barlake.schema import BAR_COLUMNS, BAR_KEY, BAR_SCHEMA
from barlake.session import scratch_path
from barlake.sources import tables
from barlake.sources.version_store import VersionStore

HELD_SCHEMA = T.StructType(
    [T.StructField("request_id", T.LongType()), *BAR_SCHEMA.fields, T.StructField("failed_checks", T.StringType())]
)


def with_failed_checks(bars: DataFrame, checks: dict[str, str] = AUDIT_CHECKS) -> DataFrame:
    """Adds ``failed_checks``: the names of the checks that a bar fails, comma-joined, null if it passes."""
    failed = F.array_compact(F.array(*[F.when(F.expr(check), name) for name, check in checks.items()]))
    return bars.withColumn("failed_checks", F.when(F.size(failed) > 0, F.array_join(failed, ",")))


def ingest_audited(
    store: VersionStore, requests: DataFrame, answers: DataFrame, listings: DataFrame, held: tables.TableSpec, branch: str = "main", refs=MAIN_REFS
) -> DataFrame:
    """Load requests into a branch, but for those with a bar that fails a check; one row per valid request.

    ``bars`` are the request's keys, ``failed`` those that fail, and ``merged`` those it adds to the branch: keys that
    neither the branch nor an earlier passing request has. The ``status`` is ``no_data``, ``held`` or ``merged``. All
    additions are one commit. Every bar of a held request goes to the table ``held``, once however often this runs.
    """
    spark = store.spark
    tables.ensure_table(spark, held)
    _, bars = request_bars(requests, answers, listings, refs)
    once = normalize.first_per_key(bars, ["request_id", *BAR_KEY], ["requested_at"])
    path = scratch_path(spark, "apart-from-main")
    with_failed_checks(once).write.parquet(path)
    apart = spark.read.parquet(path)

    counts = apart.groupBy("request_id").agg(F.count("*").alias("bars"), F.count("failed_checks").alias("failed"))
    bad = counts.where("failed > 0").select("request_id")
    reviewed = apart.join(bad, "request_id", "left_semi").select(*[f.name for f in HELD_SCHEMA.fields])
    tables.append(reviewed.join(tables.read(spark, held).select("request_id", *BAR_KEY), ["request_id", *BAR_KEY], "left_anti"), held)

    passing = apart.join(bad, "request_id", "left_anti")
    path = scratch_path(spark, "passing")
    guards.skip_existing(passing, store.state(branch), order=KEY_ORDER).write.parquet(path)
    new = spark.read.parquet(path)
    if not new.isEmpty():
        store.commit(new.select(*BAR_COLUMNS, F.lit(V.UPSERT).alias("_op")), branch, "ingest audited requests")

    merged = new.groupBy("request_id").agg(F.count("*").alias("merged"))
    report = req_ops.valid_requests(requests, refs).select("request_id").join(counts, "request_id", "left").join(merged, "request_id", "left")
    report = report.fillna(0, ["bars", "failed", "merged"])
    return report.withColumn("status", F.when(F.col("bars") == 0, "no_data").when(F.col("failed") > 0, "held").otherwise("merged"))


def audited_ingest(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load every request for main, audited apart from it; what became of each valid request."""
    lake = Lake(spark, lake_dir)
    store = staged_store(lake, "audited_ingest")
    held = tables.TableSpec(f"{store.name}_held", f"{store.root}/held", HELD_SCHEMA, ())
    return ingest_audited(store, lake.requests, lake.responses, lake.listings, held).select("request_id", "bars", "failed", "merged", "status")
