"""Edge cases of request parsing and answer normalization, on small hand-built rows."""

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barlake.functions.bars import trade_date_of
from barlake.functions.requests import parse_tickers, parse_trade_date
from barlake.operators import guards, normalize
from barlake.operators import requests as req_ops
from barlake.schema import BAR_COLUMNS, RESPONSES_SCHEMA, REQUESTS_SCHEMA

NAN = float("nan")
UTC = dt.timezone.utc


def requests_df(spark, rows):
    return spark.createDataFrame(rows, REQUESTS_SCHEMA)


def answers_df(spark, rows):
    return spark.createDataFrame(rows, RESPONSES_SCHEMA)


def listings_df(spark, rows):
    return spark.createDataFrame(rows, "symbol string, tz string")


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def test_parse_tickers_cleans_items(spark):
    df = spark.createDataFrame(
        [(1, " s1, S2 ,\ts3\t"), (2, "S1,S1,,S4"), (3, ""), (4, None), (5, "brk.b,^gspc , eurusd=x,0700,o'x")],
        "id int, t string",
    )
    got = {r["id"]: r["s"] for r in df.select("id", parse_tickers("t").alias("s")).collect()}
    assert got == {
        1: ["S1", "S2", "S3"],
        2: ["S1", "S4"],
        3: [],
        4: [],
        5: ["BRK.B", "^GSPC", "EURUSD=X", "0700", "O'X"],
    }


item = st.text(alphabet="abcXYZ09.^='", min_size=0, max_size=5)
pad = st.sampled_from(["", " ", "\t", " \t ", " ", "　"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(pad, item, pad), min_size=0, max_size=6))
def test_parse_tickers_ignores_case_and_surrounding_space(spark, parts):
    text = ",".join(a + b + c for a, b, c in parts)
    expected = []
    for _, b, _ in parts:
        s = b.upper()
        if s and s not in expected:
            expected.append(s)
    got = spark.createDataFrame([(text,)], "t string").select(parse_tickers("t").alias("s")).first()["s"]
    assert got == expected


def test_parse_trade_date_accepts_only_year_month_day(spark):
    cases = {
        "2024-01-09": dt.date(2024, 1, 9),
        "2024-1-9": dt.date(2024, 1, 9),
        " 2024-01-09": None,
        "2024-01-09 ": None,
        "20240109": None,
        "2024/01/09": None,
        "2024-02-30": None,
        "2024-13-01": None,
        "": None,
        None: None,
        "02024-01-09": None,
        "2024-001-09": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", parse_trade_date("t").alias("d")).collect()}
    assert got == cases


def test_seoul_midnight_is_its_own_day_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(ts(2024, 1, 8, 15), "Asia/Seoul"), (ts(2024, 3, 10, 5), "America/New_York")],
                               "t timestamp, tz string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Los_Angeles", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r["d"] for r in df.select(trade_date_of("t", "tz").alias("d")).collect()]
            assert got == [dt.date(2024, 1, 9), dt.date(2024, 3, 10)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_classify_conform_and_reject(spark):
    reqs = req_ops.parsed_requests(requests_df(spark, [
        (1, ts(2024, 1, 10, 17), "2024-01-09", "AAA,BBB", None),
        (2, ts(2024, 1, 10, 17), "2024-01-09", "AAA", None),
        (3, ts(2024, 1, 10, 17), "2024-01-09", "AAA,CCC", None),
    ]))
    answers = answers_df(spark, [
        # empty bar: dropped
        (1, ts(2024, 1, 10), ts(2024, 1, 9, 5), "AAA", NAN, NAN, None, NAN, NAN, NAN),
        # partial bar: volume NaN becomes null
        (1, ts(2024, 1, 10), ts(2024, 1, 9, 5), "BBB", 1.0, 2.0, 0.5, 1.5, 1.5, NAN),
        # single-symbol answer: labelled with the only symbol
        (2, ts(2024, 1, 10), ts(2024, 1, 9, 5), None, 1.0, 1.0, 1.0, 1.0, 1.0, 100.0),
        # no ticker and several symbols: missing symbol
        (3, ts(2024, 1, 10), ts(2024, 1, 9, 5), None, 1.0, 1.0, 1.0, 1.0, 1.0, 100.0),
        # unlisted symbol
        (3, ts(2024, 1, 10), ts(2024, 1, 9, 5), "CCC", 1.0, 1.0, 1.0, 1.0, 1.0, 100.0),
        # fractional volume
        (3, ts(2024, 1, 10), ts(2024, 1, 9, 5), "AAA", 1.0, 1.0, 1.0, 1.0, NAN, 10.5),
    ])
    listings = listings_df(spark, [("AAA", "America/New_York"), ("BBB", "America/New_York")])
    cls = normalize.classify(answers, reqs, listings)
    reasons = sorted((r["request_id"], r["reason"]) for r in normalize.rejected_rows(cls).collect())
    assert reasons == [(3, "fractional_volume"), (3, "missing_symbol"), (3, "unlisted_symbol")]
    ok = normalize.conform(cls.where(F.col("reason").isNull())).select("request_id", *BAR_COLUMNS).collect()
    by = {(r["request_id"], r["symbol"]): r for r in ok}
    assert set(by) == {(1, "BBB"), (2, "AAA")}
    assert by[(1, "BBB")]["volume"] is None and by[(1, "BBB")]["trade_date"] == dt.date(2024, 1, 9)
    assert by[(2, "AAA")]["volume"] == 100


def test_project_fills_missing_measure_and_requires_keys(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 9), 1.0, "AAA")], "trade_date date, open double, symbol string")
    out = normalize.project(df)
    assert out.columns == BAR_COLUMNS
    assert out.first()["adj_close"] is None
    with pytest.raises(ValueError, match="trade_date"):
        normalize.project(df.drop("trade_date"))


def test_unpivot_undoes_pivot_and_drops_empty_bars(spark):
    answers = answers_df(spark, [
        (1, ts(2024, 1, 10), ts(2024, 1, 9), "AAA", 1.0, 2.0, 0.5, 1.5, 1.5, 10.0),
        (1, ts(2024, 1, 10), ts(2024, 1, 9), "BBB", NAN, NAN, NAN, NAN, NAN, NAN),
        (1, ts(2024, 1, 10), ts(2024, 1, 10), "BBB", 3.0, None, None, None, None, None),
        (2, ts(2024, 1, 10), ts(2024, 1, 9), "AAA", None, None, None, None, None, 0.0),
    ])
    wide = normalize.pivot_to_bar_map(answers, ["request_id", "bar_time"])
    back = normalize.unpivot_bar_map(wide, ["request_id", "bar_time"], "bars")
    assert sorted((r["request_id"], r["symbol"], r["bar_time"].day) for r in back.collect()) == [
        (1, "AAA", 9), (1, "BBB", 10), (2, "AAA", 9)
    ]
    # The same answer as one struct column per ticker.
    cols = [F.struct(*[F.col(f"{s}_{m}").alias(m) for m in normalize.PROVIDER_MEASURES]).alias(s) for s in ["AAA", "BBB"]]
    flat = spark.createDataFrame(
        [(ts(2024, 1, 9), 1.0, 2.0, 0.5, 1.5, 1.5, 10.0, NAN, NAN, NAN, NAN, NAN, NAN)],
        "bar_time timestamp, " + ", ".join(f"{s}_{m} double" for s in ["AAA", "BBB"] for m in normalize.PROVIDER_MEASURES),
    )
    wide_cols = flat.select("bar_time", *cols)
    long = normalize.unpivot_bars(wide_cols, ["bar_time"], ["AAA", "BBB"])
    assert [r["symbol"] for r in long.collect()] == ["AAA"]


def test_skip_existing_keeps_earliest_and_is_idempotent(spark):
    bars = spark.createDataFrame(
        [
            (2, ts(2024, 1, 10, 18), dt.date(2024, 1, 9), 2.0, None, None, None, None, None, "AAA"),
            (1, ts(2024, 1, 10, 17), dt.date(2024, 1, 9), 1.0, None, None, None, None, None, "AAA"),
            (1, ts(2024, 1, 10, 17), dt.date(2024, 1, 9), 1.0, None, None, None, None, None, "AAA"),
            (3, ts(2024, 1, 10, 17), dt.date(2024, 1, 9), 5.0, None, None, None, None, None, "BBB"),
        ],
        "request_id bigint, requested_at timestamp, trade_date date, open double, high double, low double, "
        "close double, adj_close double, volume bigint, symbol string",
    )
    stored = spark.createDataFrame([(dt.date(2024, 1, 9), "BBB")], "trade_date date, symbol string")
    once = guards.skip_existing(bars, stored)
    rows = once.collect()
    assert [(r["symbol"], r["open"], r["request_id"]) for r in rows] == [("AAA", 1.0, 1)]
    twice = guards.skip_existing(once, stored)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, rows))


def test_missing_pairs_respects_listing_window(spark):
    listings = spark.createDataFrame(
        [("AAA", None, None), ("BBB", dt.date(2024, 12, 4), dt.date(2024, 12, 6))],
        "symbol string, listed_on date, delisted_on date",
    )
    stored = spark.createDataFrame([(dt.date(2024, 12, 3), "AAA")], "trade_date date, symbol string")
    pairs = guards.missing_pairs(listings, stored, dt.date(2024, 12, 2), dt.date(2024, 12, 8))
    got = sorted((r["symbol"], r["trade_date"].day) for r in pairs.collect())
    assert got == [("AAA", 2), ("AAA", 4), ("AAA", 5), ("AAA", 6), ("BBB", 4), ("BBB", 5)]
    planned = guards.plan_requests(pairs).collect()
    assert {r["trade_date"]: r["tickers"] for r in planned}["2024-12-04"] == "AAA,BBB"


def test_normalization_plan_has_no_python(spark, sf001):
    from barlake.plans import quotes

    plan = quotes.skip_existing(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_answers_are_dealt_out_before_repeats_are_dropped(spark):
    row = (1, ts(2024, 1, 9), ts(2024, 1, 8), "S1", 1.0, 1.0, NAN, 1.0, None, 5.0)
    rows = [row, row, row[:3] + (None,) + row[4:], (2, *row[1:]), (2, *row[1:])]
    once = normalize.distinct_answers(answers_df(spark, rows))
    assert sorted((r["request_id"], str(r["ticker"])) for r in once.collect()) == [(1, "None"), (1, "S1"), (2, "S1")]
    # No aggregate below the only shuffle: it would hold a whole file split.
    above, below = normalize.distinct_answers(answers_df(spark, rows))._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert "HashAggregate" in above and "Aggregate" not in below


def test_nan_is_not_null_and_stays(spark):
    df = spark.createDataFrame([(NAN,)], "x double")
    assert math.isnan(df.first()["x"])


def test_enforce_fails_on_a_reject_in_fail_mode(spark):
    reqs = req_ops.parsed_requests(requests_df(spark, [(1, ts(2024, 1, 10, 17), "2024-01-09", "AAA", None)]))
    listings = listings_df(spark, [("AAA", "America/New_York")])
    good = answers_df(spark, [(1, ts(2024, 1, 10), ts(2024, 1, 9, 5), "AAA", 1.0, 1.0, 1.0, 1.0, 1.0, 3.0)])
    bad = answers_df(spark, [(1, ts(2024, 1, 10), ts(2024, 1, 9, 5), "AAA", 1.0, 1.0, 1.0, 1.0, 1.0, 3.5)])
    assert normalize.enforce(normalize.classify(good, reqs, listings), "fail").count() == 1
    with pytest.raises(Exception, match="fractional_volume"):
        normalize.enforce(normalize.classify(bad, reqs, listings), "fail").collect()
