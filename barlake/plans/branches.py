"""Work on branches: create one, load, re-price and roll back by commits, and undo a merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.bars import same_value
from barlake.operators import normalize
from barlake.operators import versioning as V
from barlake.operators.requests import parsed_requests
from barlake.plans.lake import Lake
from barlake.plans.versions import CHANGE_COLUMNS, UTC, branch_changes, staged_store
from barlake.schema import BAR_KEY, MEASURE_COLUMNS
from barlake.session import scratch_path
from barlake.sources.version_store import VersionStore

RUN_TIME = dt.datetime(2025, 1, 31, 18, tzinfo=UTC)


def create_branch(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Create branch ``staging`` at dev's head; the refs afterwards. No data is copied."""
    store = staged_store(Lake(spark, lake_dir), "create_branch")
    store.create_branch("staging", "dev")
    return store.refs()


CREATE_BRANCH_SQL = """
SELECT name, kind, version FROM table_refs
UNION ALL SELECT 'staging', 'branch', version FROM table_refs WHERE name = 'dev'"""


def branch_ingest_commit(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load the requests aimed at dev as a commit on dev; all commits and refs afterwards. Nothing new gives no commit."""
    lake = Lake(spark, lake_dir)
    store = staged_store(lake, "branch_ingest_commit")
    path = scratch_path(spark, "branch-batch")
    branch_changes(lake, "dev").write.parquet(path)
    batch = spark.read.parquet(path)
    if not batch.isEmpty():
        store.commit(batch, "dev", "ingest dev", at=RUN_TIME)
    return store.log()


def rollback_commit(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Roll main back to tag ``eoy-2023`` by a new commit; all commits and refs afterwards."""
    lake = Lake(spark, lake_dir)
    store = staged_store(lake, "rollback_commit")
    chains = V.ancestors(lake.commits, V.ref_starts(lake.refs, ["main", "eoy-2023"]))
    both = V.side_by_side(lake.changes, chains, {"before": "main", "after": "eoy-2023"})
    store.commit(V.restoring_changes(both, F.lit(None)).drop("_version"), "main", "roll back to eoy-2023", at=RUN_TIME)
    return store.log()


def all_answers(requests: DataFrame, answers: DataFrame, listings: DataFrame) -> DataFrame:
    """Every answer with a listed symbol and any measure, typed and dated, with ``reason`` if it cannot be stored."""
    found = normalize.classify(answers, parsed_requests(requests).select("request_id", "symbols"), listings)
    return normalize.conform(found.where(F.col("tz").isNotNull()))


def revised_bars(state: DataFrame, answers: DataFrame, commits: DataFrame) -> DataFrame:
    """Upserts for the bars of a state whose latest answer, fetched after the bar was committed, has other values.

    Only finished bars count: those fetched after their trade date at the exchange. A measure that the
    answer lacks keeps its present value. Answers shrink to one for each key before the join.
    """
    fetched_on = F.to_date(F.from_utc_timestamp("fetched_at", F.col("tz")))
    usable = answers.where(F.col("reason").isNull() & (fetched_on > F.col("trade_date")))
    latest = normalize.first_per_key(usable.select(*BAR_KEY, "fetched_at", "request_id", *MEASURE_COLUMNS), BAR_KEY, ["fetched_at", "request_id"], latest=True)
    latest = latest.select(*BAR_KEY, "fetched_at", F.struct(*MEASURE_COLUMNS).alias("new"))
    times = commits.select(F.col("version").alias("_version"), "committed_at")
    both = state.join(latest, BAR_KEY).join(times, "_version").where(F.col("fetched_at") > F.col("committed_at"))
    changed = F.lit(False)
    for c in MEASURE_COLUMNS:
        changed = changed | (F.col(f"new.{c}").isNotNull() & ~same_value(F.col(f"new.{c}"), F.col(c)))
    return both.where(changed).select(*BAR_KEY, *[F.coalesce(F.col(f"new.{c}"), F.col(c)).alias(c) for c in MEASURE_COLUMNS], F.lit(V.UPSERT).alias("_op"))


def reprice_branch(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Commit the provider's revised values of main's bars to a new branch ``reprice``; the changes it wrote."""
    lake = Lake(spark, lake_dir)
    store = staged_store(lake, "reprice_branch")
    store.create_branch("reprice", "main")
    state = V.states(lake.changes, V.ancestors(lake.commits, V.ref_starts(lake.refs, ["main"])))
    revised = revised_bars(state, all_answers(lake.requests, lake.responses, lake.listings), lake.commits)
    version = store.commit(revised, "reprice", "revised provider values")
    return store.committed(version).select(*CHANGE_COLUMNS)


def undo_merge(store: VersionStore, branch: str = "main") -> tuple[int | None, DataFrame]:
    """Take the latest merge back out of a branch: the new version, None if there was nothing to undo, and the kept keys.

    Keys that later commits changed again keep their present value; they are the second result.
    """
    chain = V.ancestors(store.commits(), V.ref_starts(store.refs(), [branch]))
    merge = chain.join(store.commits(), "version").where("merged_version is not null").agg(F.max(F.struct("version", "depth"))).first()[0]
    nothing = store.changes().select(*BAR_KEY).limit(0)
    if merge is None:
        return None, nothing
    depth = merge["depth"]
    points = {"now": 0, "merged": depth, "before": depth + 1}
    chains = [chain.where(F.col("depth") >= d).select(F.lit(name).alias("name"), "version", "depth") for name, d in points.items()]
    three = V.side_by_side(store.changes(), chains[0].union(chains[1]).union(chains[2]), {n: n for n in points})
    brought = three.where(~V.same_side("before", "merged"))
    undone = brought.where(V.same_side("now", "merged")).select(*BAR_KEY, F.col("merged").alias("before"), F.col("before").alias("after"))
    path = scratch_path(store.spark, "undone")
    V.restoring_changes(undone, F.lit(None)).drop("_version").write.parquet(path)
    changes = store.spark.read.parquet(path)
    kept = brought.where(~V.same_side("now", "merged") & ~V.same_side("now", "before")).select(*BAR_KEY)
    version = None if changes.isEmpty() else store.commit(changes, branch, f"undo merge {merge['version']}")
    return version, kept


def revert_merge(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Take the latest merge back out of main by a new commit that keeps what main loaded since; its changes."""
    store = staged_store(Lake(spark, lake_dir), "revert_merge")
    version, _ = undo_merge(store)
    return store.committed(-1 if version is None else version).select(*CHANGE_COLUMNS)
