"""Reports without a single SQL answer: previews, estimates, schema checks and file stats."""

import os

from pyspark.sql import functions as F

from barlake.plans import evolution, tables
from barlake.plans.lake import Lake
from barlake.schema import BAR_COLUMNS
from compare import duck_rows, duckdb_lake, spark_rows


def test_interactive_preview_is_ten_stored_rows(spark, sf001):
    got = tables.interactive_preview(spark, sf001)
    assert got.columns == BAR_COLUMNS
    rows = got.collect()
    assert len(rows) == 10
    stored = Lake(spark, sf001).stored
    assert got.exceptAll(stored).count() == 0


def test_column_stats_within_five_percent(spark, sf001):
    stats = {r["column_name"]: r for r in tables.column_stats(spark, sf001).collect()}
    stored = Lake(spark, sf001).stored
    exact = stored.agg(*[F.count_distinct(c).alias(c) for c in BAR_COLUMNS]).first()
    non_null = stored.agg(*[F.count(c).alias(c) for c in BAR_COLUMNS]).first()
    assert list(stats) == BAR_COLUMNS
    for c in BAR_COLUMNS:
        assert stats[c]["non_null"] == non_null[c]
        assert abs(stats[c]["distinct_estimate"] - exact[c]) <= 0.05 * exact[c]


def test_schema_change_check_classifies_every_column(spark, sf001):
    rows = {(r["generation"], r["column_name"]): r for r in evolution.schema_change_check(spark, sf001).collect()}
    assert rows[("bars_gen1", "close")]["action"] == "rename" and rows[("bars_gen1", "close")]["source_name"] == "px"
    assert rows[("bars_gen1", "volume")]["action"] == "widen"
    assert rows[("bars_gen1", "adj_close")]["action"] == "add"
    assert rows[("bars_gen2", "adj_close")]["action"] == "keep"
    assert rows[("bars_gen2", "open")]["source_name"] is None
    assert len(rows) == 2 * len(BAR_COLUMNS)


def test_partition_stats_rows_match_the_table(spark, data_root):
    lake = os.path.join(data_root, "sf0.001")
    stats = tables.partition_stats(spark, lake)
    got = sorted((r["trade_date"], r["rows"], r["symbols"]) for r in stats.collect())
    con = duckdb_lake(lake)
    expected = sorted(con.execute(
        "SELECT trade_date, count(*), count(DISTINCT symbol) FROM stored_bars GROUP BY trade_date"
    ).fetchall())
    assert got == expected
    assert stats.where("files < 1 OR bytes < 1").count() == 0


def test_partitioned_append_round_trip(spark, data_root):
    lake = os.path.join(data_root, "sf0.001")
    con = duckdb_lake(lake)
    assert spark_rows(tables.partitioned_append(spark, lake)) == duck_rows(con, tables.TABLE_SCAN_SQL)
