"""Physical plans: pruning reaches the scan, unpivoting does not shuffle, no Python runs."""

import datetime as dt

from pyspark.sql import functions as F

from barlake.operators import guards, normalize
from barlake.operators import requests as req_ops
from barlake.plans import ingest, quotes, tables as table_plans, versions
from barlake.schema import BAR_SCHEMA, REQUESTS_SCHEMA
from barlake.sources import tables

UTC = dt.timezone.utc


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _partitioned(spark):
    spec = table_plans.staged_table(spark, "plans", ("trade_date",))
    rows = [(dt.date(2024, 1, d), 1.0, 1.0, 1.0, 1.0, 1.0, 1, "AAA") for d in (8, 9, 10)]
    tables.append(spark.createDataFrame(rows, BAR_SCHEMA), spec)
    return spec


def test_request_dates_prune_the_stored_partitions(spark):
    spec = _partitioned(spark)
    reqs = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 10, tzinfo=UTC), "2024-01-09", "AAA", None)], REQUESTS_SCHEMA
    )
    bounded = ingest.within_request_dates(tables.read(spark, spec), req_ops.valid_requests(reqs))
    plan = plan_of(bounded)
    assert "PartitionFilters: [isnotnull(trade_date" in plan and "2024-01-09" in plan
    assert [r["trade_date"].day for r in bounded.collect()] == [9]


def test_missing_pairs_cut_the_stored_side_to_the_range(spark):
    spec = _partitioned(spark)
    listings = spark.createDataFrame([("AAA", None, None)], "symbol string, listed_on date, delisted_on date")
    pairs = guards.missing_pairs(listings, tables.read(spark, spec), dt.date(2024, 1, 9), dt.date(2024, 1, 9))
    assert "PartitionFilters" in plan_of(pairs)
    assert pairs.count() == 0


def test_unpivot_of_a_wide_answer_does_not_shuffle(spark):
    cols = ", ".join(f"{s}_{m} double" for s in ["AAA", "BBB"] for m in normalize.PROVIDER_MEASURES)
    flat = spark.createDataFrame([(dt.datetime(2024, 1, 9, tzinfo=UTC), *([1.0] * 12))], f"bar_time timestamp, {cols}")
    wide = flat.select(
        "bar_time",
        *[F.struct(*[F.col(f"{s}_{m}").alias(m) for m in normalize.PROVIDER_MEASURES]).alias(s) for s in ["AAA", "BBB"]],
    )
    long = normalize.unpivot_bars(wide, ["bar_time"], ["AAA", "BBB"])
    assert "Exchange" not in plan_of(long)
    assert long.count() == 2


def test_no_python_evaluation_in_queries(spark, sf001):
    for df in [quotes.skip_existing(spark, sf001), quotes.bar_revisions(spark, sf001), versions.snapshot_diff(spark, sf001)]:
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(quotes.existing_count(spark, sf001))
    stored_scan = [line for line in plan.splitlines() if "stored_bars" in line]
    assert stored_scan and all("open" not in line for line in stored_scan)


def test_state_reads_prune_version_partitions(spark):
    from barlake.operators import versioning as V
    from barlake.session import scratch_path
    from barlake.sources.version_store import VersionStore

    root = scratch_path(spark, "prune_store")
    store = VersionStore(spark, root, "lake.prune_store_" + root.rsplit("-", 1)[-1])
    store.base_refs = spark.createDataFrame([("main", "branch", 0)], "name string, kind string, version bigint")
    row = [("AAA", dt.date(2024, 1, 9), 1.0, 1.0, 1.0, 1.0, 1.0, 1, "upsert")]
    cols = "symbol string, trade_date date, open double, high double, low double, close double, adj_close double, volume bigint, _op string"
    first = store.commit(spark.createDataFrame(row, cols), "main", "one")
    second = store.commit(spark.createDataFrame(row, cols), "main", "two")
    anc = V.ancestors(store.commits(), spark.createDataFrame([("x", first)], "name string, version bigint"))
    state = V.states(store.changes(), anc)
    plan = plan_of(state)
    assert "PartitionFilters" in plan and "_version" in plan
    assert [r["_version"] for r in state.collect()] == [first] and second == first + 1
