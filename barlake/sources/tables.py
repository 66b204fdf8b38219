"""Partitioned bar tables: create, append, read, compact and evolve.

A table lives at a path in Parquet (default) or ORC, partitioned by declared columns,
and is registered in the session catalog so that SQL can name it. Its declared column
order is kept as a table property, because Spark lists partition columns last.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.schema import BAR_KEY, BAR_SCHEMA
from barlake.sources.folders import disk_path, write_folders

ORDER_PROPERTY = "barlake.column_order"


@dataclass(frozen=True)
class TableSpec:
    """Where a table lives and how it is laid out."""

    name: str
    path: str
    schema: T.StructType = BAR_SCHEMA
    partition_by: tuple[str, ...] = ("trade_date",)
    fmt: str = "parquet"
    properties: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_table(spark: SparkSession, spec: TableSpec, registered: bool = False) -> None:
    """Create the database and the partitioned table if they do not exist; else do nothing."""
    if "." in spec.name:
        # A new database lives next to the table's files, not in the working directory.
        database = spec.name.rsplit(".", 1)[0]
        home = spec.path.rstrip("/").rsplit("/", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION {_literal(home + '/' + database + '.db')}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
    props = {ORDER_PROPERTY: ",".join(spec.columns), **spec.properties}
    prop_sql = ", ".join(f"{_literal(k)} = {_literal(v)}" for k, v in props.items())
    partitioned = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in spec.partition_by)})" if spec.partition_by else ""
    # Partitions are found from the table's folder rather than registered one by one in
    # the catalog: appends then add no catalog work per partition, and a compaction can
    # switch the whole table to a new folder in one step. ``register_partitions`` does register them.
    path = _hadoop_path(spark, spec.path)
    new = not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    with _setting(spark, "spark.sql.hive.manageFilesourcePartitions", str(registered).lower()):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote(spec.name)} ({cols}) USING {spec.fmt} {partitioned} "
            f"LOCATION {_literal(spec.path)} TBLPROPERTIES ({prop_sql})"
        )
    if new:
        _made_here.add(spec.path)


def register_partitions(spark: SparkSession, spec: TableSpec) -> None:
    """Attach an existing folder of partitioned files to the catalog, with every partition in it.

    Reading one partition then lists that folder alone. No file is moved or written. A rerun adds the partitions
    that have arrived since, and changes nothing else.
    """
    ensure_table(spark, spec, registered=True)
    spark.catalog.recoverPartitions(spec.name)


def write_partitions(rows: DataFrame, spec: TableSpec) -> str:
    """Write rows as new partition folders beside the table's others; readers see them after ``switch_partitions``."""
    folder = f"{spec.path.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    with _parallel_small_writes(rows.sparkSession):
        _save_new(rows.hint("rebalance", *spec.partition_by), spec, folder)
    return folder


def _save_new(rows: DataFrame, spec: TableSpec, path: str) -> None:
    """Write rows, dealt out by the caller, to a new folder in a table's layout."""
    if spec.partition_by and (root := disk_path(rows.sparkSession, path)):
        write_folders(rows, root, spec.partition_by, spec.fmt)
    else:
        rows.write.mode("errorifexists").format(spec.fmt).partitionBy(*spec.partition_by).save(path)


def switch_partitions(spark: SparkSession, spec: TableSpec, folders: dict[object, str | None]) -> None:
    """Point registered partitions, given by the value of their one column, to new folders; None takes one out of the table.

    Each existing partition is switched in one step and no file is deleted. New ones are added together.
    """
    (column,) = spec.partition_by
    table = f"ALTER TABLE {_quote(spec.name)}"
    known = {r["partition"].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {_quote(spec.name)}").collect()}
    added = []
    for value, folder in folders.items():
        partition = f"PARTITION (`{column}` = {_literal(str(value))})"
        if str(value) not in known:
            added += [f"{partition} LOCATION {_literal(folder)}"] if folder else []
        elif folder:
            spark.sql(f"{table} {partition} SET LOCATION {_literal(folder)}")
        else:
            spark.sql(f"{table} DROP {partition}")
    if added:
        spark.sql(f"{table} ADD {' '.join(added)}")
    spark.catalog.refreshTable(spec.name)


#: Folders that this process made for tables, the only ones it may remove again.
_made_here: set[str] = set()


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


@contextmanager
def _setting(spark: SparkSession, key: str, value: str):
    """A session setting that holds within the block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def get_property(spark: SparkSession, name: str, key: str) -> str | None:
    """A property of a table, None if it is not set."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").collect()}
    return props.get(key)


def set_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    spark.sql(f"ALTER TABLE {_quote(name)} SET TBLPROPERTIES ({_literal(key)} = {_literal(value)})")


def declared_columns(spark: SparkSession, name: str) -> list[str]:
    """The table's columns in declared order (from its order property)."""
    order = get_property(spark, name, ORDER_PROPERTY)
    if order:
        return order.split(",")
    return spark.table(name).columns


def read(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """The table's rows, columns in declared order.

    The cached file listing is refreshed first: appends from other sessions (such as a
    streaming query's micro-batches) must be visible.
    """
    with _few_listing_tasks(spark):
        spark.catalog.refreshTable(spec.name)
        return spark.table(spec.name).select(*declared_columns(spark, spec.name))


def append(df: DataFrame, spec: TableSpec, observation: Observation | None = None) -> Observation:
    """Append a batch by column name; existing files are never rewritten.

    A batch without a key or partition column is an error, and so is a column that the table
    lacks. Other absent columns are written as nulls.

    Rows are rebalanced by the partition columns first, so a partition usually gets one
    file per append rather than one per input task, while adaptive execution still
    splits a partition that holds a large share of the batch over several tasks. The row
    count is observed during the write, so the batch is not evaluated twice; read it
    from the returned ``Observation``.
    """
    spark = df.sparkSession
    target_cols = declared_columns(spark, spec.name)
    obs = observation or Observation(f"append_{uuid.uuid4().hex[:8]}")
    missing = [c for c in target_cols if c not in df.columns]
    required = {*spec.partition_by, *(c for c in BAR_KEY if c in target_cols)}
    if lacking := sorted(required.intersection(missing)):
        raise ValueError(f"the batch lacks key column(s): {', '.join(lacking)}")
    if unknown := [c for c in df.columns if c not in target_cols]:
        raise ValueError(f"the table has no column(s): {', '.join(unknown)}")
    aligned = df.select(
        *[F.col(c) if c not in missing else F.lit(None).cast(_type_of(spark, spec.name, c)).alias(c) for c in target_cols]
    )
    counted = aligned.observe(obs, F.count(F.lit(1)).alias("rows"))
    # Without partition columns, a plain rebalance lets adaptive execution pack the rows
    # into a few files of the advisory size.
    clustered = counted.hint("rebalance", *spec.partition_by)
    with _parallel_small_writes(spark), _few_listing_tasks(spark):
        table = spark.table(spec.name)
        if spec.partition_by and (root := disk_path(spark, spec.path)):
            write_folders(clustered.to(table.schema), root, spec.partition_by, spec.fmt)
            spark.catalog.refreshTable(spec.name)
        else:
            clustered.select(*table.columns).write.mode("append").insertInto(spec.name)
    return obs


MIN_PARTITION_SIZE = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


@contextmanager
def _parallel_small_writes(spark: SparkSession):
    """Let a small batch bound for many partitions be written by several tasks.

    Adaptive execution would otherwise pack a rebalanced batch below its 1 MB minimum
    partition size into one task, which then creates every partition's file in turn.
    A session that sets the minimum itself is left alone.
    """
    if spark.conf.get(MIN_PARTITION_SIZE, None) not in (None, "1MB"):
        yield
        return
    with _setting(spark, MIN_PARTITION_SIZE, "64k"):
        yield


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def _few_listing_tasks(spark: SparkSession):
    """List a table's folders with some tasks for each core.

    By default each of up to 10,000 folders gets a task of its own, which takes longer to start than to run.
    """
    tasks = min(int(spark.conf.get(LISTING_TASKS)), 8 * spark.sparkContext.defaultParallelism)
    with _setting(spark, LISTING_TASKS, str(tasks)):
        yield


def _type_of(spark: SparkSession, name: str, column: str) -> T.DataType:
    return spark.table(name).schema[column].dataType


def add_column(spark: SparkSession, spec: TableSpec, column: str, data_type: str) -> None:
    """Add a nullable column after the existing ones; a metadata change, no file is rewritten.

    Existing rows read the column as null. Adding a column that exists is an error.
    """
    current = declared_columns(spark, spec.name)
    if column in current:
        raise ValueError(f"column already exists: {column}")
    spark.sql(f"ALTER TABLE {_quote(spec.name)} ADD COLUMNS (`{column}` {data_type})")
    set_property(spark, spec.name, ORDER_PROPERTY, ",".join([*current, column]))


def compact(spark: SparkSession, spec: TableSpec) -> TableSpec:
    """Rewrite the table into at most one file per partition, without changing its rows.

    The compacted copy is written to a new folder next to the old one; only then is the
    catalog entry switched to it, so readers never see old and new files together. If rows
    arrived meanwhile, the switch is not made and an error raised. The
    old files stay for readers that still use them, until ``remove_replaced`` or the caller deletes them.
    """
    rows = read(spark, spec)
    before = sorted(rows.inputFiles())
    new_path = f"{spec.path.rstrip('/')}-compacted-{uuid.uuid4().hex[:8]}"
    _save_new(rows.repartition(*spec.partition_by), spec, new_path)
    if sorted(read(spark, spec).inputFiles()) != before:
        raise RuntimeError(f"{spec.name} changed while it was compacted; it stays as it is")
    spark.sql(f"ALTER TABLE {_quote(spec.name)} SET LOCATION {_literal(new_path)}")
    spark.catalog.refreshTable(spec.name)
    _made_here.add(new_path)
    return TableSpec(spec.name, new_path, spec.schema, spec.partition_by, spec.fmt, spec.properties)


def remove_replaced(spark: SparkSession, old: TableSpec) -> None:
    """Delete the files of a table as it was before a compaction, once no reader uses them.

    Refused while the table is still read from there, and for a folder that this process did not make.
    """
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(old.name)}").where("col_name = 'Location'").first()["data_type"]
    path = _hadoop_path(spark, old.path)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.makeQualified(_hadoop_path(spark, described)).equals(files.makeQualified(path)):
        raise ValueError(f"{old.name} is still read from {old.path}")
    if old.path not in _made_here:
        raise ValueError(f"{old.path} was not made here; delete it yourself")
    files.delete(path, True)
    _made_here.discard(old.path)


def local_dir(path: str) -> str:
    """A ``file:`` URI as a plain local path."""
    return path[len("file:") :] if path.startswith("file:") else path
