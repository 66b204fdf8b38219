"""Version upkeep, branches, schedules and streams against plain Python versions of what they compute.

The plain versions read the same tables and follow each definition row by row, without any of the library's code.
"""

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from functools import cached_property
from zoneinfo import ZoneInfo

import duckdb
import pytest
from pyspark.sql import functions as F

from barlake.operators import versioning as V
from barlake.plans import analytics, branches, history, schedule, streams, versions
from barlake.plans.lake import Lake
from barlake.schema import BAR_COLUMNS, BAR_KEY, BAR_SCHEMA, CHANGES_SCHEMA, COMMITS_SCHEMA, MEASURE_COLUMNS, REFS_SCHEMA, REJECTED_SCHEMA
from barlake.session import scratch_path
from barlake.sources import tables
from barlake.sources.version_store import VersionStore
from barlake.streaming.incremental import answer_stream, ingest_available
from barlake.streaming.live_branch import follow_answers

UTC = dt.timezone.utc
PROVIDED = "open_price, high_price, low_price, close_price, adj_close_price, traded_volume"


def plain(value):
    return "nan" if isinstance(value, float) and math.isnan(value) else value


def number(value):
    """A measure, or None if it is missing."""
    return None if value is None or isinstance(value, float) and math.isnan(value) else value


class PlainLake:
    """A lake's tables as Python values."""

    def __init__(self, path):
        self.path = path
        self.con = duckdb.connect()
        self.con.execute("SET TimeZone = 'UTC'")

    def rows(self, columns, table):
        return self.con.execute(f"SELECT {columns} FROM '{self.path}/{table}.parquet'").fetchall()

    @cached_property
    def commits(self):
        return {r[0]: r[1:] for r in self.rows("version, parent_version, merged_version, branch, committed_at, message", "table_commits")}

    @cached_property
    def refs(self):
        return {r[0]: r[1:] for r in self.rows("name, kind, version", "table_refs")}

    @cached_property
    def changes(self):
        log = defaultdict(dict)
        for symbol, day, version, op, *measures in self.rows(f"symbol, trade_date, _version, _op, {', '.join(MEASURE_COLUMNS)}", "bar_changes"):
            log[symbol, day][version] = (op, *map(plain, measures))
        return log

    def chain(self, version):
        found = []
        while version is not None and version not in found:
            found.append(version)
            version = self.commits.get(version, (None,))[0]
        return found

    def newest(self, version, keep_deletes=False):
        """For each key the version of its newest change in a history."""
        chain = set(self.chain(version))
        top = {key: max((v for v in log if v in chain), default=None) for key, log in self.changes.items()}
        return {k: v for k, v in top.items() if v is not None and (keep_deletes or self.changes[k][v][0] == "upsert")}

    def state(self, version):
        return {k: self.changes[k][v][1:] for k, v in self.newest(version).items()}

    @cached_property
    def answers(self):
        """Answers with a listed symbol and any measure: key, fetched_at, request, bar time, zone and measures."""
        zones = dict(self.rows("symbol, tz", "listings"))
        only = {}
        for request, tickers in self.rows("request_id, tickers", "quote_requests"):
            symbols = {t.strip().upper() for t in (tickers or "").split(",")} - {""}
            only[request] = symbols.pop() if len(symbols) == 1 else None
        found = []
        for request, fetched, time, ticker, *measures in self.rows(f"request_id, fetched_at, bar_time, ticker, {PROVIDED}", "quote_responses"):
            symbol = ticker if ticker is not None else only.get(request)
            measures = [number(m) for m in measures]
            if symbol in zones and any(m is not None for m in measures):
                zone = ZoneInfo(zones[symbol])
                found.append(((symbol, time.astimezone(zone).date()), fetched, request, time, zone, measures))
        return found


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def lake(request, data_root):
    return PlainLake(os.path.join(data_root, request.param))


def same_rows(df, expected):
    found = Counter(tuple(plain(v) for v in r) for r in df.collect())
    expected = Counter(tuple(plain(v) for v in r) for r in expected)
    assert found == expected, (list((found - expected).items())[:2], list((expected - found).items())[:2])


def whole(measures):
    """Measures with the volume as stored."""
    return (*measures[:5], None if measures[5] is None else int(measures[5]))


def fits(measures):
    return measures[5] is None or measures[5] == int(measures[5])


def test_provenance_follows_values_back_through_merges(spark, lake):
    expected = []
    for key, start in lake.newest(lake.refs["main"][1]).items():
        at = start
        while (merged := lake.commits.get(at, (None, None))[1]) is not None:
            earlier = [v for v in lake.changes[key] if v < at and v in set(lake.chain(merged))]
            if not earlier or lake.changes[key][max(earlier)] != lake.changes[key][at]:
                break
            at = max(earlier)
        expected.append((*key, start, at, *lake.commits.get(at, (None,) * 5)[2:]))
    found = history.bar_provenance(spark, lake.path)
    same_rows(found.withColumn("committed_at", F.unix_micros("committed_at")), [(*r[:5], r[5] and round(r[5].timestamp() * 1e6), r[6]) for r in expected])


def small_store(spark, name, commits, log):
    """A store whose commits and changes are given: ``(version, parent, merged)`` and ``(version, symbol, close or None)``."""
    day = dt.date(2024, 1, 9)
    rows = [(s, day, None, None, None, c, None, None, v, V.DELETE if c is None else V.UPSERT) for v, s, c in log]
    links = [(v, p, m, "main", dt.datetime(2024, 1, v, tzinfo=UTC), str(v)) for v, p, m in commits]
    refs = spark.createDataFrame([("main", "branch", max(v for v, _, _ in commits))], REFS_SCHEMA)
    root = scratch_path(spark, name)
    return VersionStore(spark, root, f"lake.{name}_{root[-12:]}", spark.createDataFrame(rows, CHANGES_SCHEMA), spark.createDataFrame(links, COMMITS_SCHEMA), refs)


def test_provenance_through_a_chain_of_two_merges(spark):
    # 2 loads on a side branch, 4 merges it into another branch, and 6 merges that into main.
    store = small_store(spark, "chain", [(1, None, None), (2, 1, None), (3, 1, None), (4, 3, 2), (5, 1, None), (6, 5, 4)],
                        [(2, "A", 1.0), (4, "A", 1.0), (6, "A", 1.0), (2, "B", 1.0), (4, "B", 2.0), (6, "B", 2.0), (5, "C", 3.0), (4, "D", None), (6, "D", 4.0)])
    state = V.states(store.changes(), V.ancestors(store.commits(), V.ref_starts(store.refs(), ["main"])))
    found = {r["symbol"]: (r["main_version"], r["origin_version"]) for r in V.origins(state, store.changes(), store.commits()).collect()}
    assert found == {"A": (6, 2), "B": (6, 4), "C": (5, 5), "D": (6, 6)}


def test_timeline_has_every_state_of_main(spark, lake):
    chain = set(lake.chain(lake.refs["main"][1]))
    found = history.bar_timeline(spark, lake.path).collect()
    expected = Counter()
    for key, log in lake.changes.items():
        before = None
        for v in sorted(chain & set(log)):
            if log[v] != before and log[v][0] == "upsert":
                expected[(*key, v, *log[v][1:])] += 1
            before = log[v]
    assert Counter((r["symbol"], r["trade_date"], r["from_version"], *(plain(r[c]) for c in MEASURE_COLUMNS)) for r in found) == expected
    for v in sorted(chain)[::40]:
        at = {(r["symbol"], r["trade_date"]): tuple(plain(r[c]) for c in MEASURE_COLUMNS) for r in found if r["from_version"] <= v and (r["to_version"] is None or r["to_version"] > v)}
        assert at == lake.state(v)


def test_expired_history_leaves_every_kept_version_as_it_was(spark, lake):
    kept = {v for _, v in lake.refs.values()} | {v for v, c in lake.commits.items() if c[3] >= dt.datetime(2024, 10, 1, tzinfo=UTC)}
    needed = {(k, v) for version in kept for k, v in lake.newest(version, keep_deletes=True).items()}
    expected = [(*k, v, log[v][0]) for k, log in lake.changes.items() for v in log if (k, v) not in needed]
    store = versions.staged_store(Lake(spark, lake.path), "expire_test")
    refs = store.refs().collect()
    chosen = history.kept_versions(store.commits(), store.refs(), history.KEEP_SINCE).persist()
    same_rows(store.expire(chosen).select(*BAR_KEY, "_version", "_op"), expected)
    assert store.changes().count() == sum(map(len, lake.changes.values())) - len(expected)
    assert sorted(store.refs().collect()) == sorted(refs)
    later = VersionStore(spark, store.root, store.name, store.base_changes, store.base_commits, store.base_refs)
    for version in sorted(kept)[::25]:
        same_rows(later.state(version).select(*BAR_KEY, *MEASURE_COLUMNS), [(*k, *m) for k, m in lake.state(version).items()])
    gone = sorted(set(lake.commits) - kept)
    if gone:
        with pytest.raises(ValueError, match="has expired"):
            later.state(gone[0])
    assert later.expire(chosen).count() == 0


def test_undoing_a_merge_keeps_what_came_after(spark, lake):
    head = lake.refs["main"][1]
    merge = max(v for v in lake.chain(head) if lake.commits.get(v, (None, None))[1] is not None)
    before, merged, now = (lake.state(v) if v is not None else {} for v in (lake.commits[merge][0], merge, head))
    changed = {k for k in before.keys() | merged.keys() if before.get(k) != merged.get(k) and now.get(k) == merged.get(k)}
    version = max(lake.commits) + 1
    expected = [(*k, *before.get(k, [None] * 6), version, "upsert" if k in before else "delete") for k in changed]
    same_rows(branches.revert_merge(spark, lake.path).select(*BAR_KEY, *MEASURE_COLUMNS, "_version", "_op"), expected)


def test_undone_merge_is_not_undone_again_and_reports_later_changes(spark):
    store = small_store(spark, "undo", [(1, None, None), (2, 1, None), (3, 1, 2), (4, 3, None)],
                        [(1, "A", 1.0), (3, "A", 2.0), (3, "B", 3.0), (3, "C", 4.0), (4, "C", 5.0)])
    version, kept = branches.undo_merge(store)
    assert version == 5 and [r["symbol"] for r in kept.collect()] == ["C"]
    assert {r["symbol"]: r["close"] for r in store.state("main").collect()} == {"A": 1.0, "C": 5.0}
    assert branches.undo_merge(store)[0] is None and store.state(3).count() == 3


def test_reprice_takes_later_answers_with_other_values(spark, lake):
    latest = {}
    for key, fetched, request, _, zone, measures in lake.answers:
        if fits(measures) and fetched.astimezone(zone).date() > key[1]:
            latest[key] = max(latest.get(key, ((fetched, request), measures)), ((fetched, request), measures), key=lambda x: x[0])
    expected = []
    for key, version in lake.newest(lake.refs["main"][1]).items():
        own = lake.changes[key][version][1:]
        if key in latest and version in lake.commits and latest[key][0][0] > lake.commits[version][3]:
            new = whole(latest[key][1])
            if any(n is not None and n != o for n, o in zip(new, own)):
                expected.append((*key, *[o if n is None else n for n, o in zip(new, own)], max(lake.commits) + 1, "upsert"))
    same_rows(branches.reprice_branch(spark, lake.path).select(*BAR_KEY, *MEASURE_COLUMNS, "_version", "_op"), expected)


def test_a_history_begins_with_bar_files(spark, lake):
    files = [("symbol, trade_date, NULL, NULL, NULL, px, NULL, volume", "bars_gen1"), ("symbol, trade_date, NULL, NULL, NULL, px, adj_close, volume", "bars_gen2"),
             (f"symbol, trade_date, {', '.join(MEASURE_COLUMNS)}", "stored_bars")]
    expected = []
    for version, (columns, table) in enumerate(files, 1):
        keyed = defaultdict(set)
        for symbol, day, *measures in lake.rows(columns, table):
            keyed[symbol, day].add(tuple(map(plain, measures)))
        expected += [(*key, *rows.pop(), version, "upsert") for key, rows in keyed.items() if len(rows) == 1]
    same_rows(history.import_bar_history(spark, lake.path).select(*BAR_KEY, *MEASURE_COLUMNS, "_version", "_op"), expected)


def test_imported_files_are_tagged_and_contradictions_set_apart(spark):
    root = scratch_path(spark, "import_test")
    store = VersionStore(spark, root, f"lake.import_{root[-12:]}")
    day = dt.date(2024, 1, 9)
    bars = [(day, 1.0, 1.0, 1.0, c, 1.0, 5, s) for s, c in [("A", 1.0), ("A", 1.0), ("B", 1.0), ("B", 2.0), ("b", float("nan")), ("b", float("nan"))]]
    frame = spark.createDataFrame(bars, BAR_SCHEMA)
    unclear = tables.TableSpec(f"{store.name}_unclear", f"{root}/unclear", frame.withColumn("file", F.lit("")).schema, ())
    history.import_generations(store, [("old", frame), ("new", frame.where("symbol = 'A'"))], unclear)
    later = VersionStore(spark, root, store.name)
    assert [(r["version"], r["parent_version"]) for r in later.commits().orderBy("version").collect()] == [(1, None), (2, 1)]
    assert {tuple(r) for r in later.refs().collect()} == {("main", "branch", 2), ("old", "tag", 1), ("new", "tag", 2)}
    assert sorted(r["symbol"] for r in later.state("old").collect()) == ["A", "b"]
    assert sorted((r["symbol"], r["close"], r["file"]) for r in tables.read(spark, unclear).collect()) == [("B", 1.0, "old"), ("B", 2.0, "old")]


def test_branch_and_commit_reports(spark, lake):
    refs = [(n, *r) for n, r in lake.refs.items()]
    same_rows(branches.create_branch(spark, lake.path), [*refs, ("staging", "branch", lake.refs["dev"][1])])
    now, then = lake.state(lake.refs["main"][1]), lake.state(lake.refs["eoy-2023"][1])
    changed = [k for k in now.keys() | then.keys() if now.get(k) != then.get(k)]
    top = max(lake.commits) + 1
    counts = Counter((v, op) for log in lake.changes.values() for v, (op, *_) in log.items())
    commits = [("commit", v, c[2], None, c[0], c[1], c[4], counts[v, "upsert"], counts[v, "delete"]) for v, c in lake.commits.items()]
    columns = ["entry", "version", "name", "kind", "parent_version", "merged_version", "message", "upserts", "deletes"]

    def entries(name, message, upserts, deletes):
        moved = [("ref", top if n == name else v, n, kind, *[None] * 5) for n, kind, v in refs]
        return [*commits, ("commit", top, name, None, lake.refs[name][1], None, message, upserts, deletes), *moved]

    found = branches.rollback_commit(spark, lake.path)
    same_rows(found.select(*columns), entries("main", "roll back to eoy-2023", sum(k in then for k in changed), sum(k not in then for k in changed)))
    assert found.where(F.col("version") == top).where("committed_at = timestamp'2025-01-31 18:00:00'").count() == 1
    loaded = versions.branch_ingest(spark, lake.path).count()
    unchanged = [*commits, *[("ref", v, n, kind, *[None] * 5) for n, kind, v in refs]]
    same_rows(branches.branch_ingest_commit(spark, lake.path).select(*columns), entries("dev", "ingest dev", loaded, 0) if loaded else unchanged)


def test_weekly_bars_skip_missing_values(spark, lake):
    weeks = defaultdict(list)
    for (symbol, day), measures in lake.state(lake.refs["main"][1]).items():
        weeks[symbol, day - dt.timedelta(day.weekday())].append((day, *[None if m == "nan" else m for m in measures]))
    expected = []
    for key, days in weeks.items():
        open_, high, low, close, adjusted, volume = ([d[i] for d in sorted(days, key=lambda d: d[0]) if d[i] is not None] for i in range(1, 7))
        expected.append((*key, len(days), *[v[0] if v else None for v in (open_,)], max(high, default=None), min(low, default=None),
                         *[v[-1] if v else None for v in (close, adjusted)], sum(volume) if volume else None))
    same_rows(analytics.weekly_bars(spark, lake.path), expected)


def test_weekly_bars_shuffle_the_log_once(spark, lake):
    changes = Lake(spark, lake.path).changes
    one = spark.createDataFrame([(2,)], "_version long")
    plan = analytics.weekly(changes, one)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def scheduled(lake):
    stored = set(lake.rows("symbol, trade_date", "stored_bars"))
    given = defaultdict(list)
    for key, *_, measures in lake.answers:
        given[key].append(fits(measures))
    listings = lake.rows("symbol, listed_on, delisted_on", "listings")
    day = dt.date(2024, 1, 1)
    while day.year == 2024:
        asked = {s for s, first, last in listings if (first is None or first <= day) and (last is None or last > day)}
        if day.weekday() < 5 and asked:
            known = {s for s in asked if (s, day) in stored}
            loaded = {s for s in asked - known if any(given.get((s, day), ()))}
            rejected = {s for s in asked - known - loaded if (s, day) in given}
            status = "loaded" if loaded else "already_loaded" if known == asked else "no_data"
            yield day, len(asked), len(known), len(loaded), len(rejected), len(asked) - len(known) - len(loaded) - len(rejected), status
        day += dt.timedelta(1)


def test_scheduled_runs_report_each_weekday(spark, lake):
    same_rows(schedule.scheduled_runs(spark, lake.path), scheduled(lake))


def test_a_second_schedule_asks_only_for_what_is_missing(spark, data_root):
    own = Lake(spark, os.path.join(data_root, "sf0.001"))
    answers = branches.all_answers(own.requests, own.responses, own.listings)
    asked = []

    def provider(missing):
        pairs = [tuple(r) for r in missing.collect()]
        assert len(pairs) == len(set(pairs))
        asked.append(set(pairs))
        return answers.join(missing, BAR_KEY, "left_semi")

    root = scratch_path(spark, "schedule_test")
    target = tables.TableSpec(f"lake.schedule_{root[-12:]}", root)
    rejects = tables.TableSpec(f"{target.name}_rejected", f"{root}_rejected", REJECTED_SCHEMA, ())
    days = dt.date(2024, 1, 8), dt.date(2024, 2, 9)
    first = schedule.run_schedule(own.listings, provider, target, rejects, *days, own.stored)
    loaded, refused = first.agg(F.sum("loaded"), F.sum("rejected")).first()
    assert loaded and tables.read(spark, target).count() == loaded and tables.read(spark, rejects).count() == refused
    second = schedule.run_schedule(own.listings, provider, target, rejects, *days, own.stored)
    assert second.agg(F.sum("loaded")).first()[0] == 0 and asked[1] < asked[0]
    assert asked[0] - asked[1] == {tuple(r) for r in tables.read(spark, target).select(*BAR_KEY).collect()}
    assert tables.read(spark, target).count() == loaded and tables.read(spark, rejects).count() == refused


def test_joined_windows_cover_each_needed_day_once(spark, lake):
    needed = defaultdict(Counter)
    for text, tickers in lake.rows("trade_date, tickers", "quote_requests"):
        parts = (text or "").split("-")
        try:
            if len(parts) != 3 or [len(p) for p in parts][0] != 4 or not all(p.isascii() and p.isdigit() and len(p) <= 4 for p in parts) or len(parts[1]) > 2 or len(parts[2]) > 2:
                continue
            day = dt.date(*map(int, parts))
        except ValueError:
            continue
        for symbol in {t.strip().upper() for t in tickers.split(",")} - {""}:
            needed[symbol][day] += 1
    expected = []
    for symbol, days in needed.items():
        windows = []
        for day in sorted(days):
            if windows and day <= windows[-1][1]:
                windows[-1][1:] = [day + dt.timedelta(7), windows[-1][2] + days[day]]
            else:
                windows.append([day, day + dt.timedelta(7), days[day]])
        expected += [(symbol, *w) for w in windows]
    same_rows(schedule.fetch_joined_windows(spark, lake.path), expected)


def live_state(lake):
    state = lake.state(lake.refs["main"][1])
    latest = {}
    for key, fetched, request, time, _, measures in lake.answers:
        if key not in state and fits(measures):
            latest[key] = max(latest.get(key, ((fetched, request, time), measures)), ((fetched, request, time), measures), key=lambda x: x[0])
    return [(*k, *m) for k, m in state.items()] + [(*k, *whole(m)) for k, (_, m) in latest.items()]


def test_live_branch_ends_with_the_latest_answers(spark, lake):
    same_rows(streams.live_branch(spark, lake.path).select(*BAR_KEY, *MEASURE_COLUMNS), live_state(lake))


def in_shuffled_files(own, files):
    """The lake's answers in several files, latest answers first."""
    folder = scratch_path(own.spark, "answers")
    for i in reversed(range(files)):
        own.responses.where(F.pmod(F.floor(F.unix_seconds("fetched_at") / 864_000), F.lit(files)) == i).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_live_branch_does_not_depend_on_batches_and_commits_each_once(spark, data_root):
    plain_lake = PlainLake(os.path.join(data_root, "sf0.001"))
    own = Lake(spark, plain_lake.path)
    store = versions.staged_store(own, "live_test")
    folder = in_shuffled_files(own, 3)
    for checkpoint in (scratch_path(spark, "live"), scratch_path(spark, "live")):  # the second run has lost its checkpoint
        follow_answers(answer_stream(spark, folder, 1), own.requests, own.listings, store, "live", "main", checkpoint).awaitTermination()
        same_rows(store.state("live").select(*BAR_KEY, *MEASURE_COLUMNS), live_state(plain_lake))
        commits = store.commits().where("branch = 'live'").select("message").collect()
        assert sorted(r["message"] for r in commits) == [f"answers, batch {i}" for i in range(3)]
    assert V.resolve_ref(store.refs(), "main") == plain_lake.refs["main"][1]


def test_incremental_ingest_does_not_depend_on_files(spark, data_root):
    own = Lake(spark, os.path.join(data_root, "sf0.001"))
    results = []
    for folder in (os.path.join(own.lake_dir, "quote_responses.parque[t]"), in_shuffled_files(own, 4)):
        root = scratch_path(spark, "files_test")
        target = tables.TableSpec(f"lake.files_{root[-12:]}", root)
        query = ingest_available(answer_stream(spark, folder, 1), own.requests, own.listings, target, scratch_path(spark, "files"), also_stored=own.stored)
        results.append(Counter(tuple(map(plain, r)) for r in tables.read(spark, target).select(*BAR_COLUMNS).collect()))
    assert len(query.recentProgress) >= 4 and results[0] == results[1]
