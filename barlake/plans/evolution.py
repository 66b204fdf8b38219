"""Older generations of the bar table read in the current schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.operators.evolution import evolve, schema_changes
from barlake.plans.lake import Lake
from barlake.schema import BAR_SCHEMA
from barlake.sources.lake import table_path

# Column renames between generations: the close price was first stored as ``px``.
RENAMES = {"px": "close"}
GENERATIONS = ["bars_gen1", "bars_gen2"]


def schema_evolution(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows of both older generations and the stored table, in the stored table's schema."""
    lake = Lake(spark, lake_dir)
    return evolve([lake.table(g) for g in GENERATIONS] + [lake.stored], BAR_SCHEMA, RENAMES)


SCHEMA_EVOLUTION_SQL = """
SELECT trade_date, CAST(NULL AS DOUBLE) AS open, CAST(NULL AS DOUBLE) AS high, CAST(NULL AS DOUBLE) AS low,
       px AS close, CAST(NULL AS DOUBLE) AS adj_close, CAST(volume AS BIGINT) AS volume, symbol FROM bars_gen1
UNION ALL
SELECT trade_date, NULL, NULL, NULL, px, adj_close, volume, symbol FROM bars_gen2
UNION ALL
SELECT trade_date, open, high, low, close, adj_close, volume, symbol FROM stored_bars"""


def schema_change_check(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every column change of each older generation against the current schema.

    Only the file schemas are compared (no data is read); a narrowing raises an error.
    """
    rows = []
    for g in GENERATIONS:
        written = spark.read.parquet(table_path(lake_dir, g)).schema
        for c in schema_changes(written, BAR_SCHEMA, RENAMES):
            rows.append((g, c["column_name"], c["source_name"], c["source_type"], c["target_type"], c["action"]))
    return spark.createDataFrame(
        rows,
        "generation string, column_name string, source_name string, source_type string, target_type string, action string",
    )


# DuckDB type names of the file schemas, as Spark names them.
SCHEMA_CHANGE_CHECK_SQL = """
WITH tgt(column_name, target_type) AS (VALUES
  ('trade_date', 'date'), ('open', 'double'), ('high', 'double'), ('low', 'double'),
  ('close', 'double'), ('adj_close', 'double'), ('volume', 'bigint'), ('symbol', 'string')),
src AS (
  SELECT 'bars_gen1' AS generation, column_name AS source_name, column_type FROM (DESCRIBE bars_gen1)
  UNION ALL
  SELECT 'bars_gen2', column_name, column_type FROM (DESCRIBE bars_gen2)),
named AS (
  SELECT generation, source_name,
         CASE WHEN source_name = 'px' THEN 'close' ELSE source_name END AS mapped,
         CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                          WHEN 'FLOAT' THEN 'float' WHEN 'DATE' THEN 'date' WHEN 'VARCHAR' THEN 'string'
                          ELSE lower(column_type) END AS source_type
  FROM src),
gens(generation) AS (VALUES ('bars_gen1'), ('bars_gen2'))
SELECT g.generation, t.column_name, s.source_name, s.source_type, t.target_type,
       CASE WHEN s.source_name IS NULL THEN 'add'
            WHEN s.source_type = t.target_type AND s.source_name = t.column_name THEN 'keep'
            WHEN s.source_type = t.target_type THEN 'rename'
            ELSE 'widen' END AS action
FROM gens g CROSS JOIN tgt t
LEFT JOIN named s ON s.generation = g.generation AND s.mapped = t.column_name"""
