"""Upkeep and explanation of a version history: where values came from, what can go, how a history begins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.operators import versioning as V
from barlake.operators.evolution import conform_generation
from barlake.plans.evolution import RENAMES
from barlake.plans.lake import Lake
from barlake.plans.versions import CHANGE_COLUMNS, UTC, staged_store
from barlake.schema import BAR_COLUMNS, BAR_KEY, BAR_SCHEMA, MEASURE_COLUMNS
from barlake.session import scratch_path
from barlake.sources import tables
from barlake.sources.version_store import VersionStore

KEEP_SINCE = dt.datetime(2024, 10, 1, tzinfo=UTC)


def bar_provenance(spark: SparkSession, lake_dir: str) -> DataFrame:
    """For every bar on main, the commit that first brought its present values, also through merges."""
    lake = Lake(spark, lake_dir)
    state = V.states(lake.changes, V.ancestors(lake.commits, V.ref_starts(lake.refs, ["main"])))
    found = V.origins(state, lake.changes, lake.commits)
    commits = lake.commits.select(F.col("version").alias("origin_version"), "branch", "committed_at", "message")
    return found.join(commits, "origin_version", "left").select(*BAR_KEY, "main_version", "origin_version", "branch", "committed_at", "message")


def bar_timeline(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Main's change log as periods: from which commit to which each bar had which values."""
    lake = Lake(spark, lake_dir)
    chain = V.ancestors(lake.commits, V.ref_starts(lake.refs, ["main"])).select(F.col("version").alias("_version"))
    order = Window.partitionBy(*BAR_KEY).orderBy("_version")
    row = F.struct("_op", *MEASURE_COLUMNS)
    log = lake.changes.join(chain, "_version").withColumn("_before", F.lag(row).over(order))
    same = V.all_same([(F.col(c), F.col(f"_before.{c}")) for c in ("_op", *MEASURE_COLUMNS)])
    turns = log.where(~(F.coalesce(F.col("_before").isNotNull() & same, F.lit(False))))
    periods = turns.withColumn("to_version", F.lead("_version").over(order)).where(F.col("_op") == V.UPSERT)
    times = lake.commits.select("version", "committed_at")
    begin = times.toDF("from_version", "valid_from")
    end = times.toDF("to_version", "valid_to")
    out = periods.withColumnRenamed("_version", "from_version").join(begin, "from_version", "left").join(end, "to_version", "left")
    return out.select(*BAR_COLUMNS, "from_version", "to_version", "valid_from", "valid_to")


def kept_versions(commits: DataFrame, refs: DataFrame, since: dt.datetime) -> DataFrame:
    """What stays readable: the version of every branch and tag, and every commit since a time."""
    return refs.select("version").union(commits.where(F.col("committed_at") >= F.lit(since)).select("version")).distinct()


def expire_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Remove the changes that no branch, tag or commit since October 2024 reads any more; what was removed."""
    store = staged_store(Lake(spark, lake_dir), "expire_history")
    return store.expire(kept_versions(store.commits(), store.refs(), KEEP_SINCE)).select(*BAR_KEY, "_version", "_op")


def import_generations(store: VersionStore, files: list[tuple[str, DataFrame]], quarantine: tables.TableSpec, branch: str = "main") -> None:
    """Commit bar files to an empty store, oldest first, each with a tag of its name.

    Rows that are equal in all columns count once. All rows of a key whose rows differ within a
    file go to the quarantine table with the file's name, and the commit has no change for it.
    """
    tables.ensure_table(store.spark, quarantine)
    for tag, bars in files:
        row = F.struct(*MEASURE_COLUMNS)
        keyed = bars.groupBy(*BAR_KEY).agg(F.min(row).alias("low"), F.max(row).alias("high"))
        agree = V.all_same([(F.col(f"low.{c}"), F.col(f"high.{c}")) for c in MEASURE_COLUMNS])
        store.commit(keyed.where(agree).select(*BAR_KEY, "low.*", F.lit(V.UPSERT).alias("_op")), branch, f"import {tag}")
        store.tag(tag, branch)
        unclear = bars.join(keyed.where(~agree).select(*BAR_KEY), BAR_KEY, "left_semi")
        tables.append(unclear.select(*BAR_COLUMNS, F.lit(tag).alias("file")), quarantine)


def import_bar_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Put three generations of bar files under version control in an empty store; its change log."""
    lake = Lake(spark, lake_dir)
    root = scratch_path(spark, "import_bar_history")
    name = f"lake.imported_{root.rsplit('-', 1)[-1]}"
    store = VersionStore(spark, root, name)
    quarantine = tables.TableSpec(f"{name}_unclear", f"{root}/unclear", T.StructType([*BAR_SCHEMA.fields, T.StructField("file", T.StringType())]), ())
    files = [("gen1", lake.table("bars_gen1")), ("gen2", lake.table("bars_gen2")), ("current", lake.stored)]
    import_generations(store, [(tag, conform_generation(df, BAR_SCHEMA, RENAMES)) for tag, df in files], quarantine)
    return store.changes().select(*CHANGE_COLUMNS)
