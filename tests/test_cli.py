"""The command-line daily ingest."""

import datetime as dt

from barlake.__main__ import main


def test_command_line_daily_ingest_runs_and_replays_as_a_no_op(spark, tmp_path):
    listings = tmp_path / "listings.parquet"
    spark.createDataFrame(
        [(1, "AAA", "X", "America/New_York", "USD", "A", None, None)],
        "listing_id bigint, symbol string, exchange string, tz string, currency string, name string, "
        "listed_on date, delisted_on date",
    ).write.parquet(str(listings))
    answers = tmp_path / "answers.parquet"
    t = dt.datetime(2024, 1, 9, 5, tzinfo=dt.timezone.utc)
    # Made-up provider answers for the request the command builds (request id 0).
    spark.createDataFrame(
        [(0, t, t, None, 1.0, 2.0, 0.5, 1.5, 1.5, 100.0)],
        "request_id bigint, fetched_at timestamp, bar_time timestamp, ticker string, open_price double, "
        "high_price double, low_price double, close_price double, adj_close_price double, traded_volume double",
    ).write.parquet(str(answers))
    argv = ["--trade-date", "2024-1-9", "--tickers", " aaa ", "--table", "lake.cli_bars",
            "--table-path", str(tmp_path / "bars"), "--listings", str(listings), "--answers", str(answers)]
    assert main(argv) == 0
    assert spark.table("lake.cli_bars").count() == 1
    assert main(argv) == 0
    assert spark.table("lake.cli_bars").count() == 1
    assert main(["--trade-date", "2024-02-30", *argv[2:]]) == 2
