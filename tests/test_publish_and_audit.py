"""The published copy of a version and the audited ingest, against plain Python versions of what they compute."""

import datetime as dt
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barlake.operators import versioning as V
from barlake.plans import audited, publish, versions
from barlake.plans.lake import Lake
from barlake.schema import CHANGES_SCHEMA, COMMITS_SCHEMA
from barlake.session import scratch_path
from barlake.sources import tables
from test_history_and_schedule import PlainLake, fits, same_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def lake(request, data_root):
    return PlainLake(os.path.join(data_root, request.param))


def by_day(state):
    days = defaultdict(dict)
    for (symbol, day), row in state.items():
        days[day][symbol] = row
    return days


def differing_days(lake, before, after):
    old, new = (by_day(lake.state(v)) for v in (before, after))
    for day in sorted({*old, *new}):
        if old[day] != new[day]:
            yield day, len(old[day]), len(new[day]), "add" if not old[day] else "replace" if new[day] else "drop"


def test_published_days_are_those_that_differ(spark, lake):
    same_rows(publish.publish_main(spark, lake.path), differing_days(lake, lake.refs["audit-2024-09"][1], lake.refs["main"][1]))


def test_publishing_touches_only_changed_days(spark):
    days = [dt.date(2024, 1, d) for d in (8, 9, 10)]
    log = [(1, "A", 0, 1.0), (1, "B", 0, 1.0), (1, "A", 1, 1.0), (2, "A", 1, None), (2, "A", 2, 2.0), (3, "B", 0, 3.0)]
    rows = [(s, days[d], None, None, None, c, None, None, v, V.DELETE if c is None else V.UPSERT) for v, s, d, c in log]
    changes = spark.createDataFrame(rows, CHANGES_SCHEMA)
    links = [(v, v - 1 or None, None, "main", dt.datetime(2024, 1, 10 + v), str(v)) for v in (1, 2, 3)]
    commits = spark.createDataFrame(links, COMMITS_SCHEMA)
    path = scratch_path(spark, "copy")
    copy = tables.TableSpec(f"lake.copy_{path[-12:]}", path)
    held = {}
    for version, expected, closes in (
        (1, {0: "add", 1: "add"}, {("A", 0, 1.0), ("B", 0, 1.0), ("A", 1, 1.0)}),
        (2, {1: "drop", 2: "add"}, {("A", 0, 1.0), ("B", 0, 1.0), ("A", 2, 2.0)}),
        (2, {}, {("A", 0, 1.0), ("B", 0, 1.0), ("A", 2, 2.0)}),
        (3, {0: "replace"}, {("A", 0, 1.0), ("B", 0, 3.0), ("A", 2, 2.0)}),
    ):
        report = publish.publish(changes, commits, version, copy).collect()
        assert {days.index(r["trade_date"]): r["action"] for r in report} == expected
        found = tables.read(spark, copy).select("symbol", "trade_date", "close", "_metadata.file_path").collect()
        assert {(s, days.index(d), c) for s, d, c, _ in found} == closes
        files = {days.index(d): path for _, d, _, path in found}
        assert {d for d in files if d in held and files[d] != held[d]} == {d for d, action in expected.items() if action == "replace"}
        held = files


def main_requests(lake):
    """Valid requests for main in the order in which they count: time, id, day and symbols."""
    for request, at, text, tickers, ref in sorted(lake.rows("request_id, requested_at, trade_date, tickers, ref", "quote_requests"), key=lambda r: r[1::-1]):
        date = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text or "")
        if ref in (None, "main") and date and {t.strip() for t in tickers.split(",")} - {""}:
            try:
                yield request, dt.date(*map(int, date.groups()))
            except ValueError:
                pass


def bad(open_, high, low, close, adj_close, volume):
    prices = [p for p in (open_, high, low, close) if p is not None]
    return (
        close is None or min(prices) <= 0 or (volume or 0) < 0
        or (high is not None and (close > high or (low is not None and high < low))) or (low is not None and close < low)
    )


def audited_requests(lake):
    offered = defaultdict(dict)
    for key, _, request, _, _, measures in lake.answers:
        if fits(measures):
            offered[request][key] = measures
    main = set(lake.state(lake.refs["main"][1]))
    for request, day in main_requests(lake):
        bars = {key: row for key, row in offered[request].items() if key[1] == day}
        failed = sum(bad(*row) for row in bars.values())
        added = set() if failed else set(bars) - main
        main |= added
        yield request, len(bars), failed, len(added), "held" if failed else "merged" if bars else "no_data"


def test_audited_requests(spark, lake):
    same_rows(audited.audited_ingest(spark, lake.path), audited_requests(lake))


def test_audit_keeps_held_bars_apart_and_a_rerun_adds_nothing(spark, data_root):
    plain = PlainLake(os.path.join(data_root, "odd"))
    own = Lake(spark, plain.path)
    store = versions.staged_store(own, "audit_test")
    held = tables.TableSpec(f"{store.name}_held", f"{store.root}/held", audited.HELD_SCHEMA, ())
    before, start = store.state("main").count(), V.resolve_ref(store.refs(), "main")
    expected = list(audited_requests(plain))
    for run in range(2):
        report = audited.ingest_audited(store, own.requests, own.responses, own.listings, held)
        assert report.agg(F.sum("merged")).first()[0] == (0 if run else sum(r[3] for r in expected))
        assert tables.read(spark, held).count() == sum(r[1] for r in expected if r[4] == "held")
        assert tables.read(spark, held).where("failed_checks is not null").count() == sum(r[2] for r in expected)
        assert store.state("main").count() == before + sum(r[3] for r in expected)
        assert store.commits().where(F.col("version") > start).where("branch = 'main'").count() <= 1


def test_failed_checks_are_named(spark):
    rows = [("A", 1.0, 2.0, 0.5, 1.5, 5), ("B", 1.0, 0.4, 0.5, 0.45, 5), ("C", -1.0, None, None, None, None), ("D", None, None, None, 1.0, None)]
    bars = spark.createDataFrame(rows, "symbol string, open double, high double, low double, close double, volume long")
    found = {r["symbol"]: r["failed_checks"] for r in audited.with_failed_checks(bars).collect()}
    assert found == {"A": None, "B": "high_below_low,close_outside_range", "C": "nonpositive_price,missing_close", "D": None}
