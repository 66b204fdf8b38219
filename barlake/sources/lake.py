"""Readers for the lake's tables, always with their declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barlake.schema import BAR_COLUMNS, BAR_SCHEMA, LAKE_SCHEMAS


def table_path(lake_dir: str, name: str) -> str:
    return os.path.join(lake_dir, f"{name}.parquet")


def read_table(spark: SparkSession, lake_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one lake table by name from a folder, with its declared schema."""
    declared = schema or LAKE_SCHEMAS.get(name)
    reader = spark.read.schema(declared) if declared is not None else spark.read
    return reader.parquet(table_path(lake_dir, name))


def scan(spark: SparkSession, path: str, schema: T.StructType = BAR_SCHEMA, fmt: str = "parquet") -> DataFrame:
    """Read a bar table at a path with a declared schema, columns in declared order.

    Partition columns are typed from the schema, never inferred from directory names, and
    are moved back to their declared position.
    """
    df = (
        spark.read.schema(schema)
        .format(fmt)
        .option("basePath", path)
        .load(path)
    )
    return df.select(*[f.name for f in schema.fields])


def bars(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The stored bar table of a lake folder."""
    return read_table(spark, lake_dir, "stored_bars").select(*BAR_COLUMNS)
