"""The weekday schedule: what each run asks for, gets and stores."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import guards
from barlake.operators.requests import joined_windows
from barlake.plans.branches import all_answers
from barlake.plans.lake import Lake
from barlake.plans.oracle_sql import PARSED_REQUESTS_CTE, with_ctes
from barlake.plans.tables import staged_table
from barlake.schema import BAR_COLUMNS, BAR_KEY, MEASURE_COLUMNS, REJECTED_SCHEMA
from barlake.session import scratch_path
from barlake.sources import tables

FIRST_RUN, LAST_RUN = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
STORED, LOADED, REJECTED, NO_DATA = "already_stored", "loaded", "rejected", "no_data"


def run_schedule(
    listings: DataFrame,
    provider: Callable[[DataFrame], DataFrame],
    target: tables.TableSpec,
    quarantine: tables.TableSpec,
    start: dt.date,
    end: dt.date,
    also_stored: DataFrame | None = None,
) -> DataFrame:
    """Run every weekday of a range in one job: check, fetch what is missing, store it, and report one row per run.

    Every symbol trading on a day is asked for unless its bar is stored. ``provider`` gets the missing pairs
    (``symbol, trade_date``), each once, and returns answers in the form of ``all_answers``. The latest answer that fits the table
    is stored. A pair with answers that all have a fraction of a share as volume is rejected, and its latest answer
    is kept in ``quarantine``. A rerun asks only for what is still missing, and appends and quarantines nothing again.
    ``also_stored`` holds rows that count as stored besides the target's own.
    """
    spark = listings.sparkSession
    tables.ensure_table(spark, target)
    tables.ensure_table(spark, quarantine)
    stored = tables.read(spark, target).select(*BAR_KEY)
    if also_stored is not None:
        stored = stored.unionByName(also_stored.select(*BAR_KEY))
    stored = stored.where(F.col("trade_date").between(F.lit(start), F.lit(end))).distinct()

    asked = guards.listed_weekdays(listings, start, end).distinct()
    known = asked.join(stored, BAR_KEY, "left_semi").select(*BAR_KEY, F.lit(STORED).alias("outcome"))
    missing = asked.join(stored, BAR_KEY, "left_anti")
    order = [F.col(c) for c in ("fetched_at", "request_id", "bar_time")]
    fits = F.col("reason").isNull()
    answers = provider(missing).groupBy(*BAR_KEY).agg(
        F.max(F.when(fits, F.struct(*order, *MEASURE_COLUMNS))).alias("bar"),
        F.max(F.when(~fits, F.struct(*order, "traded_volume", "reason"))).alias("reject"),
    )
    outcome = F.when(F.col("bar").isNotNull(), LOADED).when(F.col("reject").isNotNull(), REJECTED).otherwise(NO_DATA)
    found = missing.join(answers, BAR_KEY, "left").withColumn("outcome", outcome)
    path = scratch_path(spark, "schedule")
    found.unionByName(known, allowMissingColumns=True).write.parquet(path)  # the provider is asked once
    runs = spark.read.parquet(path)

    tables.append(runs.where(F.col("outcome") == LOADED).select(*BAR_KEY, *[f"bar.{c}" for c in MEASURE_COLUMNS]).select(*BAR_COLUMNS), target)
    rejects = runs.where(F.col("outcome") == REJECTED).select("reject.request_id", "reject.bar_time", "symbol", "reject.traded_volume", "reject.reason")
    tables.append(rejects.exceptAll(tables.read(spark, quarantine)), quarantine)

    counts = [F.count_if(F.col("outcome") == o).alias(o) for o in (STORED, LOADED, REJECTED, NO_DATA)]
    report = runs.groupBy("trade_date").agg(F.count("*").alias("symbols"), *counts)
    status = F.when(F.col(LOADED) > 0, "loaded").when(F.col(STORED) == F.col("symbols"), "already_loaded").otherwise("no_data")
    return report.withColumn("status", status)


def scheduled_runs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """A year of weekday runs over the listed symbols, with each run's outcome."""
    lake = Lake(spark, lake_dir)
    answers = all_answers(lake.requests, lake.responses, lake.listings)
    target = staged_table(spark, "scheduled_runs", ("trade_date",))
    quarantine = tables.TableSpec(f"{target.name}_rejected", f"{target.path}_rejected", REJECTED_SCHEMA, ())
    return run_schedule(lake.listings, lambda missing: answers.join(missing, BAR_KEY, "left_semi"), target, quarantine, FIRST_RUN, LAST_RUN, lake.stored)


def fetch_joined_windows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The fewest provider calls that cover all requests: one for each symbol and unbroken range of days."""
    return joined_windows(Lake(spark, lake_dir).requests)


FETCH_JOINED_WINDOWS_SQL = with_ctes(PARSED_REQUESTS_CTE) + """,
days AS (SELECT symbol, date, count(*) AS requests FROM valid JOIN req_syms USING (request_id) GROUP BY symbol, date),
marked AS (SELECT *, CASE WHEN date - lag(date) OVER (PARTITION BY symbol ORDER BY date) <= 7 THEN 0 ELSE 1 END AS opens FROM days),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY symbol ORDER BY date) AS window_no FROM marked)
SELECT symbol, min(date) AS window_start, max(date) + 7 AS window_end, CAST(sum(requests) AS BIGINT) AS requests
FROM numbered GROUP BY symbol, window_no"""
