"""Tables, ingest, versioning, evolution, metadata and streaming on small hand-built data."""

import datetime as dt
import json
import math
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barlake.operators import evolution
from barlake.operators import versioning as V
from barlake.plans import ingest, tables as table_plans, versions
from barlake.plans.lake import Lake
from barlake.schema import BAR_COLUMNS, BAR_SCHEMA, GEN1_SCHEMA, REJECTED_SCHEMA, REQUESTS_SCHEMA, RESPONSES_SCHEMA
from barlake.sources import metadata as md
from barlake.session import scratch_path
from barlake.sources import provider, tables
from barlake.sources.version_store import VersionStore
from barlake.streaming.incremental import answer_stream, ingest_available

NAN = float("nan")
UTC = dt.timezone.utc
AWKWARD = ["BRK.B", "^GSPC", "EURUSD=X", "0700", "O'X"]


def bars_df(spark, rows):
    return spark.createDataFrame(rows, BAR_SCHEMA)


def fresh_table(spark, name, layout=("trade_date", "symbol"), fmt="parquet"):
    return table_plans.staged_table(spark, name, layout, fmt)


def multiset(rows):
    def key(v):
        if isinstance(v, float) and math.isnan(v):
            return (1, "nan")
        return (0, repr(v))

    return sorted(tuple(key(v) for v in r) for r in rows)


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_awkward_symbols_survive_a_partitioned_round_trip(spark, fmt):
    rows = [(dt.date(2024, 1, 9), 1.0, NAN, None, 2.0, 2.0, None, s) for s in AWKWARD]
    rows.append(rows[0])
    spec = fresh_table(spark, f"awkward_{fmt}", fmt=fmt)
    batch = bars_df(spark, rows).select("symbol", *[c for c in BAR_COLUMNS if c != "symbol"])
    obs = tables.append(batch, spec)
    back = tables.read(spark, spec)
    assert back.columns == BAR_COLUMNS
    assert obs.get["rows"] == len(rows)
    assert multiset(back.collect()) == multiset(rows)


def test_add_column_is_metadata_only(spark):
    spec = fresh_table(spark, "add_col", ("trade_date",))
    tables.append(bars_df(spark, [(dt.date(2024, 1, 9), 1.0, 1.0, 1.0, 1.0, 1.0, 5, "AAA")]), spec)
    before = sorted(os.listdir(tables.local_dir(spec.path)))
    tables.add_column(spark, spec, "currency", "STRING")
    assert sorted(os.listdir(tables.local_dir(spec.path))) == before
    back = tables.read(spark, spec)
    assert back.columns == [*BAR_COLUMNS, "currency"] and back.first()["currency"] is None
    with pytest.raises(ValueError):
        tables.add_column(spark, spec, "currency", "STRING")


def test_compaction_leaves_one_file_per_partition(spark):
    spec = fresh_table(spark, "compact")
    rows = [(dt.date(2024, 1, 9 + i % 2), float(i), 1.0, 1.0, 1.0, 1.0, i, "AAA" if i % 3 else "BBB") for i in range(12)]
    for i in range(3):
        tables.append(bars_df(spark, rows[i::3]), spec)
    new = tables.compact(spark, spec)
    back = tables.read(spark, new)
    per_part = back.select("trade_date", "symbol", F.col("_metadata.file_path").alias("f")).groupBy("trade_date", "symbol").agg(F.count_distinct("f").alias("n"))
    assert per_part.agg(F.max("n")).first()[0] == 1
    assert len(files_of(new)) == per_part.count()
    assert multiset(back.collect()) == multiset(rows)


def files_of(spec):
    root = tables.local_dir(spec.path)
    return [os.path.relpath(os.path.join(at, f), root) for at, _, names in os.walk(root) for f in names]


def test_appends_leave_only_data_files_in_folders_named_as_spark_does(spark, tmp_path):
    symbols = [f"a{c}b" for c in map(chr, range(1, 128))] + ["é 株", "__x", "%41", None]
    rows = bars_df(spark, [(dt.date(2024, 1, 9), 1.0, 1.0, 1.0, 1.0, 1.0, i, s) for i, s in enumerate(symbols)])
    spec = fresh_table(spark, "names")
    tables.append(rows, spec)
    rows.coalesce(1).write.partitionBy("trade_date", "symbol").parquet(str(tmp_path / "spark"))
    by_spark = {os.path.relpath(at, tmp_path / "spark") for at, folders, _ in os.walk(tmp_path / "spark") if "=" in at and not folders}
    written = files_of(spec)
    assert len(written) == len(symbols) and {os.path.dirname(f) for f in written} == by_spark
    assert multiset(tables.read(spark, spec).collect()) == multiset(rows.collect())


def test_a_failed_append_leaves_the_table_as_it_was(spark):
    spec = fresh_table(spark, "failed")
    rows = bars_df(spark, [(dt.date(2024, 1, 9), float(i), 1.0, 1.0, 1.0, 1.0, i, f"S{i % 5}") for i in range(20)])
    tables.append(rows, spec)
    before = sorted(files_of(spec))
    with pytest.raises(Exception, match="no more"):
        tables.append(rows.withColumn("open", F.when(F.col("volume") < 19, F.col("open")).otherwise(F.raise_error(F.lit("no more")))), spec)
    assert sorted(files_of(spec)) == before and os.listdir(tables.local_dir(spec.path)) == ["trade_date=2024-01-09"]


def _requests(spark, rows):
    return spark.createDataFrame(rows, REQUESTS_SCHEMA)


def _answers(spark, rows):
    return spark.createDataFrame(rows, RESPONSES_SCHEMA)


def _small_lake(spark):
    reqs = _requests(spark, [
        (1, dt.datetime(2024, 1, 10, 17, tzinfo=UTC), "2024-01-09", "aaa, bbb", None),
        (2, dt.datetime(2024, 1, 10, 18, tzinfo=UTC), "2024-1-9", "AAA", "main"),
        (3, dt.datetime(2024, 1, 10, 18, tzinfo=UTC), "2024-02-30", "AAA", None),
    ])
    t = dt.datetime(2024, 1, 9, 5, tzinfo=UTC)
    f = dt.datetime(2024, 1, 10, 17, 1, tzinfo=UTC)
    answers = _answers(spark, [
        (1, f, t, "AAA", 1.0, 1.0, 1.0, 1.0, 1.0, 10.0),
        (1, f, t, "AAA", 1.0, 1.0, 1.0, 1.0, 1.0, 10.0),
        (1, f, t, "BBB", 2.0, 2.0, 2.0, 2.0, 2.0, 20.0),
        (2, f, t, None, 9.0, 9.0, 9.0, 9.0, 9.0, 90.0),
    ])
    listings = spark.createDataFrame([("AAA", "America/New_York"), ("BBB", "America/New_York")], "symbol string, tz string")
    return reqs, answers, listings


def test_ingest_twice_appends_once(spark):
    reqs, answers, listings = _small_lake(spark)
    spec = fresh_table(spark, "replay", ("trade_date",))
    first = ingest.ingest(spark, reqs, answers, listings, spec)
    assert first.rows == 2
    got = {r["symbol"]: r["open"] for r in first.appended.collect()}
    assert got == {"AAA": 1.0, "BBB": 2.0}
    again = ingest.ingest(spark, reqs, answers, listings, spec)
    assert again.rows == 0 and tables.read(spark, spec).count() == 2


def test_batch_guard_skips_whole_request(spark):
    reqs, answers, listings = _small_lake(spark)
    spec = fresh_table(spark, "guard", ("trade_date",))
    stored = bars_df(spark, [(dt.date(2024, 1, 9), 0.0, 0.0, 0.0, 0.0, 0.0, 0, "BBB")])
    result = ingest.ingest(spark, reqs, answers, listings, spec, existing=stored, mode="batch")
    assert [r["request_id"] for r in result.skipped.collect()] == [1]
    assert [(r["symbol"], r["open"]) for r in result.appended.collect()] == [("AAA", 9.0)]


def test_provider_failure_fails_the_job_and_leaves_the_table(spark):
    _, _, listings = _small_lake(spark)
    spec = fresh_table(spark, "failing", ("trade_date",))

    def broken_service(symbols, start, end):
        raise RuntimeError("quote service unavailable")

    with pytest.raises(Exception, match="quote service unavailable"):
        ingest.ingest_daily(spark, "2024-01-09", "AAA", provider.service_provider(broken_service), listings, spec)
    assert tables.read(spark, spec).count() == 0


def test_ingest_daily_entry_point_rejects_bad_input(spark):
    _, _, listings = _small_lake(spark)
    spec = fresh_table(spark, "entry", ("trade_date",))
    with pytest.raises(ValueError, match="bad_date"):
        ingest.ingest_daily(spark, "2024-02-30", "AAA", provider.table_provider(None), listings, spec)
    with pytest.raises(ValueError, match="no_symbols"):
        ingest.ingest_daily(spark, "2024-01-09", " , ", provider.table_provider(None), listings, spec)


def test_service_provider_batches_symbols(spark):
    reqs = _requests(spark, [(7, dt.datetime(2024, 1, 10, tzinfo=UTC), "2024-01-09", "A,B,C,D,E", None)])
    units = provider.fetch_units(reqs, batch_size=2).collect()
    assert sorted(len(u["symbols"]) for u in units) == [1, 2, 2]
    assert {(u["window_start"], u["window_end"]) for u in units} == {(dt.date(2024, 1, 9), dt.date(2024, 1, 16))}

    def service(symbols, start, end):
        # Made-up quotes for the test: one bar per symbol on the first day.
        return [(dt.datetime(start.year, start.month, start.day, tzinfo=UTC), s, 1.0, 1.0, 1.0, 1.0, 1.0, 5.0) for s in symbols]

    out = provider.service_provider(service, batch_size=2, tasks=2)(reqs)
    assert sorted(r["ticker"] for r in out.collect()) == ["A", "B", "C", "D", "E"]


def test_incremental_stream_survives_restart_without_checkpoint(spark):
    reqs, answers, listings = _small_lake(spark)
    folder = tempfile.mkdtemp(prefix="answers-")
    answers.where("request_id = 1").write.mode("append").parquet(folder)
    spec = fresh_table(spark, "stream", ("trade_date",))
    cp1 = tempfile.mkdtemp(prefix="cp-")
    ingest_available(answer_stream(spark, folder), reqs, listings, spec, cp1)
    assert tables.read(spark, spec).count() == 2
    answers.where("request_id = 2").write.mode("append").parquet(folder)
    ingest_available(answer_stream(spark, folder), reqs, listings, spec, cp1)
    cp2 = tempfile.mkdtemp(prefix="cp-")
    ingest_available(answer_stream(spark, folder), reqs, listings, spec, cp2)
    assert sorted((r["symbol"], r["open"]) for r in tables.read(spark, spec).collect()) == [("AAA", 1.0), ("BBB", 2.0)]


# ---------------------------------------------------------------------------
# Versioning


def _links(spark, rows):
    return spark.createDataFrame(rows, "version bigint, parent_version bigint, merged_version bigint")


def test_ancestors_by_hand(spark):
    # 1 <- 2 <- 3 <- 6 on one branch, 2 <- 4 <- 5 on another that 6 merges; 1's parent has no row.
    commits = _links(spark, [(1, 0, None), (2, 1, None), (3, 2, None), (4, 2, None), (5, 4, None), (6, 3, 5)])
    starts = spark.createDataFrame([("main", 6), ("side", 5), ("lost", 99)], "name string, version bigint")
    chain = {tuple(r) for r in V.ancestors(commits, starts).collect()}
    assert chain == {
        ("main", 6, 0), ("main", 3, 1), ("main", 2, 2), ("main", 1, 3), ("main", 0, 4),
        ("side", 5, 0), ("side", 4, 1), ("side", 2, 2), ("side", 1, 3), ("side", 0, 4), ("lost", 99, 0),
    }
    merged = {tuple(r) for r in V.ancestors(commits, starts, follow_merges=True).collect()}
    assert merged == chain | {("main", 5, 1), ("main", 4, 2)}


def test_ancestors_of_a_long_history(spark):
    commits = _links(spark, [(v, v - 1 or None, None) for v in range(1, 101)])
    found = V.ancestors(commits, spark.createDataFrame([("x", 100)], "name string, version bigint"))
    assert {(r["version"], r["depth"]) for r in found.collect()} == {(v, 100 - v) for v in range(1, 101)}


def _states(spark):
    cols = "symbol string, trade_date date, open double, high double, low double, close double, adj_close double, volume bigint"
    d = dt.date(2024, 1, 9)
    base = spark.createDataFrame([("A", d, 1.0, 1.0, 1.0, 1.0, 1.0, 1), ("B", d, NAN, 2.0, 2.0, 2.0, None, None),
                                  ("C", d, 3.0, 3.0, 3.0, 3.0, 3.0, 3)], cols)
    other = spark.createDataFrame([("A", d, 1.0, 1.0, 1.0, 1.0, 1.5, 1), ("B", d, NAN, 2.0, 2.0, 2.0, None, None),
                                   ("D", d, 4.0, 4.0, 4.0, 4.0, 4.0, 4)], cols)
    return base, other


def test_diff_and_restore_law(spark):
    current, target = _states(spark)
    d = {r["symbol"]: r["change"] for r in V.diff(current, target).collect()}
    assert d == {"A": "updated", "C": "deleted", "D": "inserted"}
    changes = V.restore(current, target, F.lit(9).cast("bigint"))
    applied = (
        current.join(changes.select("symbol", "trade_date"), ["symbol", "trade_date"], "left_anti")
        .unionByName(changes.where("_op = 'upsert'").drop("_version", "_op"))
    )
    assert multiset(applied.select(*target.columns).collect()) == multiset(target.collect())


def test_states_side_by_side_by_hand(spark):
    d = dt.date(2024, 1, 9)
    log = [("A", 1, 1.0, "upsert"), ("A", 3, 3.0, "upsert"), ("B", 1, 1.0, "upsert"), ("B", 2, None, "delete"),
           ("C", 2, NAN, "upsert"), ("D", 2, 2.0, "upsert"), ("D", 3, None, "delete"), ("E", 9, 9.0, "upsert")]
    changes = spark.createDataFrame([(s, d, p, v, op) for s, v, p, op in log], "symbol string, trade_date date, close double, _version bigint, _op string")
    seen = spark.createDataFrame([("tag-1", 1), ("dev", 1), ("dev", 2), ("x", 9)], "name string, version bigint")
    both = V.side_by_side(changes, seen, {"before": "tag-1", "after": "dev", "other": "none"}, cols=["close"])
    got = {r["symbol"]: tuple(x and repr(x["close"]) for x in (r["before"], r["after"], r["other"])) for r in both.collect()}
    assert got == {"A": ("1.0", "1.0", None), "B": ("1.0", None, None), "C": (None, "nan", None), "D": (None, "2.0", None)}
    assert {r["symbol"]: r["change"] for r in V.changed_keys(both, cols=["close"]).collect()} == {"B": "deleted", "C": "inserted", "D": "inserted"}


def test_diffs_and_merges_scan_the_log_once(spark, sf001):
    for query in (versions.snapshot_diff, versions.merge_changes, versions.merge_conflicts):
        plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1 and "FullOuter" not in plan


def test_promotion_reports_its_conflicts(spark, sf001):
    lake = Lake(spark, sf001)
    store = versions.staged_store(lake, "promotion")
    before = V.resolve_ref(lake.refs, "main")
    result = versions.promote(lake, store)
    assert multiset(result.conflicts.collect()) == multiset(versions.merge_conflicts(spark, sf001).collect())
    assert V.resolve_ref(store.refs(), "main") == (result.version or before)


def test_merging_an_unchanged_branch_changes_nothing(spark):
    base, ours = _states(spark)
    three = V.three_way(base, ours, base)
    changes, conflicts = V.merge(three, F.lit(1))
    assert changes.count() == 0 and conflicts.count() == 0
    assert multiset(V.merged_state(three).select(*ours.columns).collect()) == multiset(ours.collect())


def test_conflicting_changes_are_reported(spark):
    base, ours = _states(spark)
    theirs = ours.withColumn("close", F.col("close") + 100)
    _, conflicts = V.merge(V.three_way(base, ours, theirs), F.lit(1))
    got = {r["symbol"]: (r["ours_change"], r["theirs_change"]) for r in conflicts.collect()}
    assert got == {"A": ("updated", "updated"), "D": ("inserted", "inserted")}


def test_fingerprint_depends_on_content_only(spark):
    a, _ = _states(spark)
    shuffled = a.orderBy(F.desc("symbol")).repartition(3)
    changed = a.withColumn("volume", F.when(F.col("symbol") == "B", F.lit(0)).otherwise(F.col("volume")))
    fp = lambda df: V.fingerprint(df.withColumn("g", F.lit(1)), ["g"], df.columns).first()["fingerprint"]
    assert fp(a) == fp(shuffled)
    assert fp(a) != fp(changed)


def test_dataset_fingerprint_matches_equal_states(spark, sf001):
    fps = {r["name"]: r for r in versions.dataset_fingerprint(spark, sf001).collect()}
    lake = Lake(spark, sf001)
    for name in ["main", "eoy-2023"]:
        assert fps[name]["rows"] == versions.ref_state(lake, name).count()
    assert fps["main"]["fingerprint"] != fps["eoy-2023"]["fingerprint"]


def test_tag_refuses_existing_name(spark, sf001):
    with pytest.raises(ValueError):
        versions.tag(Lake(spark, sf001).refs, "main", 1)


def test_promote_branch_is_merged_state_or_main(spark, sf001):
    lake = Lake(spark, sf001)
    three, _, _ = versions.three_states(lake)
    passed = versions.audit(V.merged_state(three)).where(~F.col("passed")).count() == 0
    expected = V.merged_state(three) if passed else versions.merged_ours(three)
    got = versions.promote_branch(spark, sf001)
    assert multiset(got.collect()) == multiset(expected.select(*BAR_COLUMNS).collect())


def test_branch_ingest_skips_keys_in_dev(spark, sf001):
    lake = Lake(spark, sf001)
    changes = versions.branch_ingest(spark, sf001)
    dev = versions.ref_state(lake, "dev", "branch")
    assert changes.join(dev, ["symbol", "trade_date"]).count() == 0
    assert changes.groupBy("symbol", "trade_date").count().where("count > 1").count() == 0
    top = lake.commits.agg(F.max("version")).first()[0]
    assert {r["_version"] for r in changes.select("_version").distinct().collect()} <= {top + 1}


# ---------------------------------------------------------------------------
# Evolution and metadata


def test_generations_read_in_current_schema_and_narrowing_refused(spark):
    g1 = spark.createDataFrame([("AAA", dt.date(2021, 1, 4), 1.0, 7)], GEN1_SCHEMA)
    g2 = spark.createDataFrame([("AAA", dt.date(2022, 1, 3), 2.0, 8, 2.5)],
                               "symbol string, trade_date date, px double, volume bigint, adj_close double")
    g3 = bars_df(spark, [(dt.date(2023, 1, 2), 3.0, 3.0, 3.0, 3.0, 3.0, 9, "AAA")])
    out = evolution.evolve([g1, g2, g3], BAR_SCHEMA, {"px": "close"})
    rows = sorted(out.collect(), key=lambda r: r["trade_date"])
    assert out.columns == BAR_COLUMNS
    assert (rows[0]["close"], rows[0]["adj_close"], rows[0]["volume"]) == (1.0, None, 7)
    assert (rows[1]["close"], rows[1]["adj_close"]) == (2.0, 2.5)
    narrow = spark.createDataFrame([("AAA", 1)], "symbol string, volume int")
    wide = spark.createDataFrame([("AAA", 1)], "symbol string, volume bigint")
    with pytest.raises(TypeError, match="volume"):
        evolution.schema_changes(wide.schema, narrow.schema)


# Made-up metadata document for the test; its snapshot id is 2^53 + 1, which a double
# cannot hold.
DOC = {
    "format-version": 2, "table-uuid": "00000000-0000-0000-0000-000000000001",
    "location": "file:///warehouse/default/stock_prices", "last-updated-ms": 1746464400000,
    "current-schema-id": 0,
    "schemas": [{"schema-id": 0, "type": "struct", "fields": [
        {"id": 1, "name": "trade_date", "required": False, "type": "date"},
        {"id": 8, "name": "symbol", "required": False, "type": "string"}]}],
    "partition-specs": [{"spec-id": 0, "fields": [
        {"source-id": 8, "field-id": 1000, "name": "symbol", "transform": "identity"}]}],
    "properties": {"write.format.default": "parquet"},
    "current-snapshot-id": 9007199254740993,
    "snapshots": [{"snapshot-id": 9007199254740993, "sequence-number": 1, "timestamp-ms": 1746464400000,
                   "schema-id": 0, "summary": {"operation": "append", "added-records": "3"}}],
    "refs": {"main": {"snapshot-id": 9007199254740993, "type": "branch"}},
}


def test_metadata_documents_keep_64_bit_ids(spark):
    root = tempfile.mkdtemp(prefix="warehouse-")
    meta = os.path.join(root, "db", "t_0001", "metadata")
    os.makedirs(meta)
    with open(os.path.join(meta, "00001-a.metadata.json"), "w") as f:
        json.dump(DOC, f, indent=2)
    with open(os.path.join(meta, "00002-b.metadata.json.tmp"), "w") as f:
        f.write('{"format-version": 2, "table-uu')
    with open(os.path.join(meta, "version-hint.text"), "w") as f:
        f.write("1")
    docs = md.documents(md.read_files(spark, root))
    assert docs.count() == 1
    d = docs.first()["doc"]
    assert d["current-snapshot-id"] == 2**53 + 1 and d["snapshots"][0]["snapshot-id"] == 2**53 + 1


def test_rollback_commit_reads_as_its_target_and_keeps_history(spark, sf001):
    lake = Lake(spark, sf001)
    store = versions.staged_store(lake, "rollback_law")
    anc = V.ancestors(lake.commits, V.ref_starts(lake.refs, ["main", "eoy-2023"]))
    st = V.states(lake.changes, anc)
    changes = V.restore(st.where("name = 'main'"), st.where("name = 'eoy-2023'"), F.lit(None))
    old_head = V.resolve_ref(lake.refs, "main")
    version = store.commit(changes.drop("_version"), "main", "restore")
    assert V.resolve_ref(store.refs(), "main") == version
    commit = store.commits().where(F.col("version") == version).first()
    assert commit["parent_version"] == old_head and commit["branch"] == "main"
    after = V.states(store.changes(), V.ancestors(store.commits(), V.ref_starts(store.refs(), ["main"])))
    target = st.where("name = 'eoy-2023'")
    assert multiset(after.select(*BAR_COLUMNS).collect()) == multiset(target.select(*BAR_COLUMNS).collect())
    # The old head still reads as before.
    before = versions.version_state(lake, old_head)
    assert before.count() == st.where("name = 'main'").count()


def test_branch_ingest_moves_only_dev(spark, sf001):
    lake = Lake(spark, sf001)
    store = versions.staged_store(lake, "branch_law")
    old = {r["name"]: r["version"] for r in lake.refs.collect()}
    version = store.commit(versions.branch_changes(lake, "dev"), "dev", "load")
    now = {r["name"]: r["version"] for r in store.refs().collect()}
    assert now["dev"] == version and now["main"] == old["main"]
    assert store.commits().where(F.col("version") == version).first()["parent_version"] == old["dev"]


def test_incremental_stream_in_several_micro_batches_matches_a_batch_ingest(spark, sf001):
    lake = Lake(spark, sf001)
    folder = tempfile.mkdtemp(prefix="answers-")
    # Answers land as three files in fetch order; each micro-batch takes one.
    order = Window.orderBy("fetched_at", "request_id", "ticker", "bar_time")
    ordered = lake.responses.withColumn("part", F.ntile(3).over(order))
    for i in (1, 2, 3):
        ordered.where(F.col("part") == i).drop("part").coalesce(1).write.mode("append").parquet(folder)
    spec = fresh_table(spark, "stream_multi", ("trade_date",))
    cp = tempfile.mkdtemp(prefix="cp-")
    q = ingest_available(answer_stream(spark, folder, max_files_per_trigger=1), lake.requests, lake.listings, spec, cp,
                         also_stored=lake.stored)
    assert len(q.recentProgress) >= 3
    from barlake.streaming.incremental import first_arrivals

    expected = first_arrivals(lake.responses, lake.requests, lake.listings).join(
        lake.stored.select("symbol", "trade_date"), ["symbol", "trade_date"], "left_anti"
    )
    assert multiset(tables.read(spark, spec).collect()) == multiset(expected.select(*BAR_COLUMNS).collect())


def test_ancestry_of_a_looping_graph_terminates(spark):
    # A made-up damaged commit graph: 3 -> 2 -> 3 loops.
    commits = spark.createDataFrame(
        [(1, None, None), (2, 3, None), (3, 2, None), (4, 1, 2)],
        "version bigint, parent_version bigint, merged_version bigint",
    )
    starts = spark.createDataFrame([("x", 2), ("y", 4)], "name string, version bigint")
    walked = {(r["name"], r["version"]) for r in V.ancestors(commits, starts, follow_merges=True).collect()}
    assert walked == {("x", 2), ("x", 3), ("y", 4), ("y", 1), ("y", 2), ("y", 3)}
    chain = {tuple(r) for r in V.ancestors(commits, starts).collect()}
    assert chain == {("x", 2, 0), ("x", 3, 1), ("y", 4, 0), ("y", 1, 1)}


def test_a_version_store_from_empty(spark):
    root = scratch_path(spark, "first_store")
    name = "lake.first_store_" + root.rsplit("-", 1)[-1]
    cols = "symbol string, trade_date date, open double, high double, low double, close double, adj_close double, volume bigint, _op string"

    def bar(price):
        return spark.createDataFrame([("AAA", dt.date(2024, 1, 9), price, price, price, price, price, 1, "upsert")], cols)

    store = VersionStore(spark, root, name)
    first = store.commit(bar(1.0), "main", "one")
    store.tag("pinned")
    store.create_branch("dev")
    second = store.commit(bar(2.0), "dev", "two")
    with pytest.raises(ValueError, match="exists"):
        store.tag("pinned", "dev")
    again = VersionStore(spark, root, name)
    assert {tuple(r) for r in again.refs().collect()} == {("main", "branch", first), ("dev", "branch", second), ("pinned", "tag", first)}
    state = V.states(again.changes(), V.ancestors(again.commits(), V.ref_starts(again.refs(), ["pinned", "dev"])))
    assert {(r["name"], r["open"]) for r in state.collect()} == {("pinned", 1.0), ("dev", 2.0)}


def test_appends_refuse_missing_keys_and_unknown_columns(spark):
    path = scratch_path(spark, "strict")
    spec = tables.TableSpec("lake.strict_" + path.rsplit("-", 1)[-1], path)
    tables.ensure_table(spark, spec)
    with pytest.raises(ValueError, match="symbol"):
        tables.append(spark.sql("select date'2024-01-09' as trade_date, 1.0D as open"), spec)
    with pytest.raises(ValueError, match="opne"):
        tables.append(spark.sql("select date'2024-01-09' as trade_date, 'AAA' as symbol, 1.0D as opne"), spec)


def test_stream_reads_a_table_of_one_file_or_several(spark, data_root, tmp_path):
    from barlake.plans import streams

    lake = os.path.join(data_root, "sf0.001")
    for name in ("listings", "quote_requests", "stored_bars", "quote_responses"):
        table = spark.read.parquet(os.path.join(lake, f"{name}.parquet"))
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    one, several = (streams.incremental_ingest(spark, x).collect() for x in (lake, str(tmp_path)))
    assert one and multiset(one) == multiset(several)


def test_daily_run_asks_once_and_keeps_rejects(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    fetch = counted_service(str(calls))
    listings = spark.createDataFrame([("AAA", "UTC"), ("BBB", "UTC")], "symbol string, tz string")
    path = scratch_path(spark, "daily")
    name = "lake.daily_" + path.rsplit("-", 1)[-1]
    spec = tables.TableSpec(name, path)
    rejects = tables.TableSpec(f"{name}_rejected", path + "_rejected", REJECTED_SCHEMA, ())

    def run(tickers):
        result = ingest.ingest_daily(spark, "2024-01-09", tickers, provider.service_provider(fetch), listings, spec, quarantine=rejects)
        return result.status, result.rows, result.rejected.count(), len(list(calls.iterdir()))

    assert run("AAA") == ("loaded", 1, 0, 1)
    assert run("AAA")[:2] == ("already_loaded", 0) and len(list(calls.iterdir())) == 1
    assert run("BBB") == ("rejected", 0, 1, 2)  # its only bar has half a share of volume
    assert run("BBB") == ("rejected", 0, 1, 3)  # asked again, but not set apart again
    assert run("AAA,BBB") == ("rejected", 0, 1, 4)  # only what is missing is asked for


def test_overlapping_windows_are_fetched_once(spark, tmp_path):
    reqs = _requests(spark, [(i, dt.datetime(2024, 2, 1, tzinfo=UTC), day, tickers, None)
                             for i, (day, tickers) in enumerate([("2024-01-09", "A,B"), ("2024-01-12", "A"), ("2024-01-19", "a"), ("2024-01-30", "A")])])
    folder = str(tmp_path)

    def service(symbols, start, end):
        # Made-up quotes for the test: the day of the month as price. Each call leaves a file that names what it asked for.
        import datetime
        import uuid

        with open(os.path.join(folder, uuid.uuid4().hex), "w") as out:
            out.write(f"{','.join(symbols)} {start} {end}")
        days = [start + datetime.timedelta(i) for i in range((end - start).days)]
        return [(datetime.datetime(d.year, d.month, d.day, tzinfo=datetime.timezone.utc), s, *[float(d.day)] * 5, 1.0) for d in days for s in symbols]

    answers = provider.service_provider(service)(reqs).select("request_id", "ticker", "open_price").collect()
    calls = sorted(f.read_text() for f in tmp_path.iterdir())
    assert calls == ["A 2024-01-09 2024-01-26", "A 2024-01-30 2024-02-06", "B 2024-01-09 2024-01-16"]
    wanted = [(0, "A", 9), (0, "B", 9), (1, "A", 12), (2, "A", 19)]
    expected = [(r, s, float(d + i)) for r, s, d in wanted for i in range(7)] + [(3, "A", float(d)) for d in (30, 31, 1, 2, 3, 4, 5)]
    assert sorted(map(tuple, answers)) == sorted(expected)


def test_registered_days_are_listed_one_by_one(spark):
    path = fresh_table(spark, "registered", ("trade_date",)).path + "_files"
    rows = [(dt.date(2024, 1, d), 1.0, 1.0, 1.0, 1.0, 1.0, 1, s) for d in (8, 9) for s in "AB"]
    bars_df(spark, rows).write.partitionBy("trade_date").parquet(path)
    before = {f for _, _, names in os.walk(tables.local_dir(path)) for f in names}
    spec = tables.TableSpec("registered_" + path.rsplit("-", 1)[-1].replace("_files", ""), path)
    tables.register_partitions(spark, spec)
    one = tables.read(spark, spec).where("trade_date = date'2024-01-09'")
    assert one.count() == 2 and {f for _, _, names in os.walk(tables.local_dir(path)) for f in names} == before
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "InMemoryFileIndex(1 paths)" in plan and all("trade_date=2024-01-09" in f for f in one.inputFiles())
    bars_df(spark, rows[:1]).withColumn("trade_date", F.lit(dt.date(2024, 1, 10))).write.mode("append").partitionBy("trade_date").parquet(path)
    for _ in range(2):
        tables.register_partitions(spark, spec)
        assert spark.sql(f"SHOW PARTITIONS {spec.name}").count() == 3 and tables.read(spark, spec).count() == 5


def test_replaced_files_go_only_after_the_switch(spark):
    spec = fresh_table(spark, "replaced", ("trade_date",))
    tables.append(bars_df(spark, [(dt.date(2024, 1, 9), 1.0, 1.0, 1.0, 1.0, 1.0, 1, "A")]), spec)
    with pytest.raises(ValueError, match="still read"):
        tables.remove_replaced(spark, spec)
    compacted = tables.compact(spark, spec)
    tables.remove_replaced(spark, spec)
    assert not os.path.exists(tables.local_dir(spec.path)) and tables.read(spark, compacted).count() == 1
    with pytest.raises(ValueError, match="was not made here"):
        tables.remove_replaced(spark, spec)


def test_only_whole_json_objects_are_metadata(spark):
    bodies = ['{"format-version": 2}', ' {"format-version": 2}\n', '{"format-version": 2}] trailing', '{"format-version": 2}, 1] x', '{"format-version": 2} {}', "[{}]", '{"a": 1', "2", ""]
    files = spark.createDataFrame([(f"{i}.metadata.json", b) for i, b in enumerate(bodies)], "path string, body string")
    assert sorted(r["path"][0] for r in md.documents(files).collect()) == ["0", "1"]


def counted_service(folder):
    """A made-up quote service that leaves a file for each call."""

    def fetch(symbols, start, end):
        import datetime
        import uuid

        open(os.path.join(folder, uuid.uuid4().hex), "w").close()
        day = datetime.datetime(2024, 1, 9, tzinfo=datetime.timezone.utc)
        return [(day, s, 1.0, 1.0, 1.0, 1.0, 1.0, 5.0 if s == "AAA" else 0.5) for s in symbols]

    return fetch
