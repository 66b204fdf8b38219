"""A plain, day-partitioned copy of a version of the bar table, for engines that cannot read versions.

Each day of the copy is a partition registered in the catalog with a folder of its own. Publishing
writes the days that changed to new folders and then points the catalog to them, one step for each
day, so readers see a day either as it was or as it is. Files of other days are not touched. The
version that the copy holds is a property of the table, set last: a job that stops part-way is
simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import versioning as V
from barlake.plans.lake import Lake
from barlake.schema import BAR_COLUMNS
from barlake.session import scratch_path
from barlake.sources import tables

VERSION_PROPERTY = "barlake.published_version"


def changed_days(changes: DataFrame, chains: DataFrame) -> DataFrame:
    """The days on which the states ``before`` and ``after`` differ: ``trade_date, rows_before, rows_after, action``.

    ``chains`` holds the ancestors of both; without any for ``before``, every day is new.
    """
    both = V.side_by_side(changes, chains, {"before": "before", "after": "after"})
    days = both.groupBy("trade_date").agg(
        F.count_if(V.present("before")).alias("rows_before"),
        F.count_if(V.present("after")).alias("rows_after"),
        F.count_if(~V.same_side("before", "after")).alias("differing"),
    )
    action = F.when(F.col("rows_before") == 0, "add").when(F.col("rows_after") == 0, "drop").otherwise("replace")
    return days.where("differing > 0").select("trade_date", "rows_before", "rows_after", action.alias("action"))


def publish(changes: DataFrame, commits: DataFrame, version: int, copy: tables.TableSpec) -> DataFrame:
    """Bring a copy (made if it does not exist) to a version; the days that were added, replaced or dropped.

    A copy that holds the version already stays as it is. Replaced folders are left for readers that still use
    them. The days, of which there are as many as trading days, are the only rows that leave the executors.
    """
    spark = changes.sparkSession
    tables.ensure_table(spark, copy, registered=True)
    held = tables.get_property(spark, copy.name, VERSION_PROPERTY)
    starts = [("after", version), *([("before", int(held))] if held else [])]
    chains = V.ancestors(commits, spark.createDataFrame(starts, "name string, version bigint"))
    path = scratch_path(spark, "changed-days")
    changed_days(changes, chains).write.parquet(path)
    days = spark.read.parquet(path)
    actions = {r["trade_date"]: r["action"] for r in days.select("trade_date", "action").collect()}

    if actions:
        written = days.where("action != 'drop'").select("trade_date")
        state = V.states(changes, chains.where("name = 'after'")).select(*BAR_COLUMNS)
        folder = tables.write_partitions(state.join(F.broadcast(written), "trade_date", "left_semi"), copy)
        tables.switch_partitions(
            spark, copy, {day: None if action == "drop" else f"{folder}/trade_date={day}" for day, action in sorted(actions.items())}
        )
    tables.set_property(spark, copy.name, VERSION_PROPERTY, str(version))
    return days


def publish_main(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Publish tag ``audit-2024-09``, then bring the copy up to main's head; the days which that changed."""
    lake = Lake(spark, lake_dir)
    path = scratch_path(spark, "published")
    copy = tables.TableSpec(f"lake.published_{path.rsplit('-', 1)[-1]}", path)
    publish(lake.changes, lake.commits, V.resolve_ref(lake.refs, "audit-2024-09"), copy)
    return publish(lake.changes, lake.commits, V.resolve_ref(lake.refs, "main"), copy)
