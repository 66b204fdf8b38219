"""Command-line daily ingest: ``python -m barlake`` or ``spark-submit barlake/__main__.py``.

Example::

    spark-submit barlake/__main__.py --trade-date 2024-01-09 --tickers "AAPL, MSFT" \\
        --table lake.stock_prices --table-path s3a://bucket/lake/stock_prices \\
        --listings s3a://bucket/lake/listings.parquet --fetch mypkg.quotes:fetch

``--fetch`` names a function ``fetch(symbols, start, end)`` returning bar tuples, called
on the executors; ``--answers`` instead names a Parquet table of answers keyed by
request. The run appends the day's new bars, prints one JSON line with the row count,
and exits non-zero on an invalid request or a provider failure.
"""

from __future__ import annotations

import argparse
import importlib
import json
import sys

from pyspark.sql import SparkSession

from barlake.plans.ingest import ingest_daily
from barlake.schema import BAR_SCHEMA, LISTINGS_SCHEMA, REJECTED_SCHEMA, RESPONSES_SCHEMA
from barlake.sources import provider
from barlake.sources.tables import TableSpec


def _load_fetch(spec: str):
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="barlake", description="Load one day of bars for a ticker list.")
    p.add_argument("--trade-date", required=True, help="year-month-day")
    p.add_argument("--tickers", required=True, help="comma-separated symbols")
    p.add_argument("--table", required=True, help="catalog name of the bar table, e.g. lake.stock_prices")
    p.add_argument("--table-path", required=True, help="folder of the bar table")
    p.add_argument("--listings", required=True, help="Parquet listings with symbol and tz")
    p.add_argument("--ref", default=None, help="branch the request is aimed at")
    p.add_argument("--format", default="parquet", choices=["parquet", "orc"])
    p.add_argument("--guard", default="key", choices=["key", "batch"])
    p.add_argument("--quarantine-path", help="folder of the table of rejected rows, named after the bar table")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--fetch", help="module:function of a quote service fetch")
    source.add_argument("--answers", help="Parquet table of provider answers keyed by request")
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName("barlake-daily-ingest").getOrCreate()
    listings = spark.read.schema(LISTINGS_SCHEMA).parquet(args.listings)
    table = TableSpec(args.table, args.table_path, BAR_SCHEMA, ("trade_date",), args.format)
    if args.fetch:
        source_fn = provider.service_provider(_load_fetch(args.fetch))
    else:
        source_fn = provider.table_provider(spark.read.schema(RESPONSES_SCHEMA).parquet(args.answers))
    rejected = TableSpec(f"{args.table}_rejected", args.quarantine_path, REJECTED_SCHEMA, ()) if args.quarantine_path else None
    try:
        result = ingest_daily(spark, args.trade_date, args.tickers, source_fn, listings, table, args.ref, args.guard, rejected)
    except ValueError as e:
        print(json.dumps({"status": "invalid_request", "error": str(e)}))
        return 2
    print(json.dumps({"status": result.status, "rows": result.rows, "trade_date": args.trade_date}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
