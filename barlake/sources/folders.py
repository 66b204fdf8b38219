"""Writes rows as one folder for each partition on a local or mounted disk.

Where Hadoop has no native library, Spark's own writer starts a process for every file that
it creates on a disk. A table of many small partitions then takes far longer to create than
to fill. Here the tasks write the same Parquet or ORC files, in the same layout, through Arrow.
"""

from __future__ import annotations

import json
import os
import shutil
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that stand as % and two hex digits in the name of a partition's folder.
ESCAPED = str.maketrans({c: f"%{ord(c):02X}" for c in [*map(chr, range(1, 32)), *"\"#%'*/:=?\\\x7f{[]^"]})
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
HELD_BYTES = 64 << 20  # rows of one file that a task gathers before it writes them


def disk_path(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder on a local or mounted disk, None for any other storage."""
    given = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = given.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(given).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def write_folders(rows: DataFrame, root: str, partition_by: tuple[str, ...], fmt: str = "parquet") -> None:
    """Add rows to the partition folders under ``root``, a folder that all executors share.

    Each task writes one file for each partition among its rows, so the caller deals the rows out.
    The files are written in a hidden folder and moved to their places once all of them are
    whole. Only the files of each task's successful attempt are moved.
    """
    if fmt not in ("parquet", "orc"):
        raise ValueError(f"unknown file format: {fmt}")
    columns = list(partition_by)
    data = [c for c in rows.columns if c not in columns]
    write_id = uuid.uuid4().hex[:12]
    hidden = f"{root}/_writing-{write_id}"

    # These functions stand in here so that the executors need Arrow, but not this package.
    def folder_name(values: list[str | None]) -> str:
        return "/".join(f"{c.translate(ESCAPED)}={NO_VALUE if v is None else v.translate(ESCAPED)}" for c, v in zip(columns, values))

    def runs(keys: list[pa.Array]) -> Iterator[tuple[int, int]]:
        """Start and end of each run of rows with equal keys."""
        changes = np.zeros(max(len(keys[0]) - 1, 0), bool)
        for key in keys:
            changes |= np.diff(key.dictionary_encode("encode").indices.to_numpy()) != 0
        ends = [0, *(np.flatnonzero(changes) + 1).tolist(), len(keys[0])]
        return ((a, b) for a, b in zip(ends, ends[1:]) if a < b)

    def write(batches):
        from pyarrow import orc, parquet

        own = f"{hidden}/{uuid.uuid4().hex}"
        places, out, held, size = [], None, [], 0
        at = None

        def flush():
            nonlocal size
            out.write(pa.Table.from_batches(held)) if fmt == "orc" else out.write_table(pa.Table.from_batches(held))
            held.clear()
            size = 0

        for batch in batches:
            keys = [batch.column(i) for i in range(len(columns))]
            content = pa.RecordBatch.from_arrays(batch.columns[len(columns) :], data)
            for start, end in runs(keys):
                values = [k[start].as_py() for k in keys]
                if values != at:
                    if out:
                        flush()
                        out.close()
                    else:
                        os.makedirs(own)
                    at, path = values, f"{own}/{len(places)}"
                    places.append(folder_name(values))
                    out = orc.ORCWriter(path, compression="snappy") if fmt == "orc" else parquet.ParquetWriter(path, content.schema, store_schema=False)
                elif size >= HELD_BYTES:
                    flush()
                held.append(content.slice(start, end - start))
                size += held[-1].nbytes
        if out:
            flush()
            out.close()
            with open(f"{own}/places.json", "w") as listed:
                json.dump(places, listed)
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "folder": [own]})

    def publish(batches):
        for part, own in (written[k] for batch in batches for k in batch["id"].to_pylist()):
            with open(f"{own}/places.json") as listed:
                places = json.load(listed)
            for number, place in enumerate(places):
                os.makedirs(f"{root}/{place}", exist_ok=True)
                if os.path.exists(f"{own}/{number}"):  # else an earlier attempt of this task has moved it
                    os.rename(f"{own}/{number}", f"{root}/{place}/part-{part:05d}-{write_id}.{fmt}")
            yield pa.RecordBatch.from_pydict({"files": [len(places)]})

    # An empty text has no folder of its own: it is kept as a missing value.
    texts = [F.nullif(F.col(f"`{c}`").cast("string"), F.lit("")).alias(f"_key{i}") for i, c in enumerate(columns)]
    keyed = rows.select(*texts, *[f"`{c}`" for c in data]).sortWithinPartitions(*[f"_key{i}" for i in range(len(columns))])
    os.makedirs(root, exist_ok=True)
    try:
        written = [tuple(r) for r in keyed.mapInArrow(write, "part long, folder string").collect()]  # a row for each task
        if written:
            rows.sparkSession.range(0, len(written), 1, len(written)).mapInArrow(publish, "files long").collect()
    finally:
        shutil.rmtree(hidden, ignore_errors=True)
