"""A versioned table kept as three append-only tables: changes, commits and a ref log.

Committing writes, in order: the changes (partitioned by ``_version``, so one commit is
one folder), the commit row, then a ref-log row that moves the branch. Readers reach
changes only through a ref and the commit chain, so a job that stops part-way leaves
nothing visible; the next version number is taken above both the commits and the
changes, so orphaned changes of a failed commit are never adopted. Refs are an
append-only log whose newest row per name wins, so moving a ref rewrites nothing.

History can be expired: the change log is then written anew without what no kept version reads,
the ref log names the new one, and versions that were not kept can no longer be read.

An older part of the table (for example a change log written elsewhere) can be given as
read-only base DataFrames; the store then reads base and own rows together.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.operators import versioning as V
from barlake.schema import BAR_COLUMNS, BAR_KEY, CHANGES_SCHEMA, COMMITS_SCHEMA
from barlake.session import scratch_path
from barlake.sources import tables

CHANGE_LOG = "change log"  # the kind of ref-log rows that name the current change log
RETIRED_SCHEMA = T.StructType([T.StructField("version", T.LongType())])
REF_LOG_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("set_by", T.LongType()),
    ]
)


class VersionStore:
    """Changes, commits and refs of one versioned table under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        base_changes: DataFrame | None = None,
        base_commits: DataFrame | None = None,
        base_refs: DataFrame | None = None,
    ):
        self.spark = spark
        self.root, self.name = root, name
        self.commits_spec = tables.TableSpec(f"{name}_commits", os.path.join(root, "commits"), COMMITS_SCHEMA, ())
        self.refs_spec = tables.TableSpec(f"{name}_refs", os.path.join(root, "refs"), REF_LOG_SCHEMA, ())
        self.retired_spec = tables.TableSpec(f"{name}_retired", os.path.join(root, "retired"), RETIRED_SCHEMA, ())
        for spec in (self.commits_spec, self.refs_spec, self.retired_spec):
            tables.ensure_table(spark, spec)
        rewritten = tables.read(spark, self.refs_spec).where(F.col("kind") == CHANGE_LOG).agg(F.max("version")).first()[0]
        self.changes_spec = self._change_log(rewritten or 0)
        self.base_changes = base_changes
        self.base_commits = base_commits
        self.base_refs = base_refs

    def _change_log(self, number: int) -> tables.TableSpec:
        """The change log as it was first written (0), or after a number of rewrites."""
        end = f"_{number}" if number else ""
        spec = tables.TableSpec(f"{self.name}_changes{end}", os.path.join(self.root, f"changes{end}"), CHANGES_SCHEMA, ("_version",))
        tables.ensure_table(self.spark, spec)
        self.rewrites = number
        return spec

    def _with_base(self, base: DataFrame | None, own: DataFrame) -> DataFrame:
        return own if base is None else base.select(*own.columns).unionByName(own)

    def changes(self) -> DataFrame:
        """The whole change log; a rewritten one holds the older part as well."""
        return self._with_base(None if self.rewrites else self.base_changes, tables.read(self.spark, self.changes_spec))

    def commits(self) -> DataFrame:
        return self._with_base(self.base_commits, tables.read(self.spark, self.commits_spec))

    def refs(self) -> DataFrame:
        """Current refs: the newest log row per name."""
        log = tables.read(self.spark, self.refs_spec).where(F.col("kind") != CHANGE_LOG)
        if self.base_refs is not None:
            log = self.base_refs.select("name", "kind", "version", F.lit(-1).cast("bigint").alias("set_by")).unionByName(log)
        newest = log.groupBy("name").agg(F.max(F.struct("set_by", "kind", "version")).alias("r"))
        return newest.select("name", F.col("r.kind").alias("kind"), F.col("r.version").alias("version"))

    def set_ref(self, name: str, kind: str, version: int) -> None:
        """Create a branch or tag at a commit; it is stored, and an existing name is an error."""
        if self.refs().where(F.col("name") == name).count():
            raise ValueError(f"ref {name!r} already exists")
        if not self.commits().where(F.col("version") == version).count():
            raise ValueError(f"no commit {version}")
        self._log_ref(name, kind, version, version)

    def create_branch(self, name: str, source: str = "main") -> int:
        """A branch at the version that another ref points to. No data is copied."""
        version = V.resolve_ref(self.refs(), source)
        self.set_ref(name, "branch", version)
        return version

    def tag(self, name: str, source: str = "main") -> int:
        """Pin the version that a ref points to now, to be read again at any time."""
        version = V.resolve_ref(self.refs(), source)
        self.set_ref(name, "tag", version)
        return version

    def _log_ref(self, name: str, kind: str, version: int, set_by: int) -> None:
        tables.append(self.spark.createDataFrame([(name, kind, version, set_by)], REF_LOG_SCHEMA), self.refs_spec)

    def next_version(self) -> int:
        top_commit = V.next_version(self.commits())
        top_change = self.changes().agg(F.max("_version")).first()[0]
        return max(top_commit, 1 if top_change is None else int(top_change) + 1)

    def commit(
        self,
        changes: DataFrame,
        branch: str,
        message: str,
        merged_version: int | None = None,
        at: dt.datetime | None = None,
    ) -> int:
        """Commit ``changes`` (payload and ``_op``) on ``branch``; returns the new version.

        The first commit of an empty store creates its branch; later on an unknown branch is an error.
        """
        version = self.next_version()
        parent = None if self.refs().isEmpty() and self.commits().isEmpty() else V.resolve_ref(self.refs(), branch)
        stamped = changes.withColumn("_version", F.lit(version).cast("bigint"))
        tables.append(stamped.select(*[f.name for f in CHANGES_SCHEMA.fields]), self.changes_spec)
        when = at or dt.datetime.now(dt.timezone.utc)
        row = [(version, parent, merged_version, branch, when, message)]
        tables.append(self.spark.createDataFrame(row, COMMITS_SCHEMA), self.commits_spec)
        self._log_ref(branch, "branch", version, version)
        return version

    def committed(self, version: int) -> DataFrame:
        """The changes written by one commit (a single ``_version`` partition)."""
        own = tables.read(self.spark, self.changes_spec)
        return own.where(F.col("_version") == F.lit(version))

    def state(self, ref: str | int) -> DataFrame:
        """The table as a branch, a tag or a version has it. An unknown or expired version is an error."""
        version = ref if isinstance(ref, int) else V.resolve_ref(self.refs(), ref)
        if self.commits().where(F.col("version") == version).isEmpty():
            raise ValueError(f"no commit {version}")
        if not tables.read(self.spark, self.retired_spec).where(F.col("version") == version).isEmpty():
            raise ValueError(f"version {version} has expired")
        start = self.spark.createDataFrame([("state", version)], "name string, version bigint")
        return V.states(self.changes(), V.ancestors(self.commits(), start)).select(*BAR_COLUMNS)

    def expire(self, kept: DataFrame) -> DataFrame:
        """Remove the changes that no version in ``kept`` (``version``) reads; returns them.

        Every kept version reads the same rows as before. The others can no longer be read, but their commits stay
        in the history. The remaining changes are written to a new log before the store turns to it; the old one is
        left for the caller to delete once no reader uses it. A rerun finds nothing to remove.
        """
        known = tables.read(self.spark, self.retired_spec)
        path = scratch_path(self.spark, "expired")
        V.expired_changes(self.changes(), self.commits(), kept).write.parquet(path)
        removed = self.spark.read.schema(self.changes().schema).parquet(path)
        if not removed.isEmpty():
            key = [*BAR_KEY, "_version"]
            left = self.changes().join(removed.select(*key), key, "left_anti")
            number = self.rewrites + 1
            spec = tables.TableSpec(f"{self.name}_changes_{number}", os.path.join(self.root, f"changes_{number}"), CHANGES_SCHEMA, ("_version",))
            tables.ensure_table(self.spark, spec)
            tables.append(left, spec)
        tables.append(self.commits().select("version").join(kept, "version", "left_anti").join(known, "version", "left_anti"), self.retired_spec)
        if not removed.isEmpty():
            self._log_ref("", CHANGE_LOG, number, self.next_version() - 1)
            self.changes_spec = self._change_log(number)
        return removed

    def log(self) -> DataFrame:
        """Commits and refs in one table: for each commit its branch as ``name`` and the changes it wrote, for each ref its kind."""
        counts = self.changes().groupBy(F.col("_version").alias("version")).agg(
            F.count_if(F.col("_op") == V.UPSERT).alias("upserts"), F.count_if(F.col("_op") == V.DELETE).alias("deletes")
        )
        commits = self.commits().join(counts, "version", "left").select(
            F.lit("commit").alias("entry"), "version", F.col("branch").alias("name"), F.lit(None).cast("string").alias("kind"), "parent_version",
            "merged_version", "committed_at", "message", F.coalesce("upserts", F.lit(0)).alias("upserts"), F.coalesce("deletes", F.lit(0)).alias("deletes"),
        )
        refs = self.refs().select(F.lit("ref").alias("entry"), "version", "name", "kind")
        return commits.unionByName(refs, allowMissingColumns=True)
