"""Bounded training samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_sample(labelled: DataFrame, key: str, label: str, rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` rows of each label, the same ones on every run.

    A row is taken when the hash of its key falls below its label's share, so nothing is
    sorted or collected. Rows with a null key or label are never taken. Labels are few
    (languages, yes or no); their counts are the only thing the driver sees.
    """
    known = labelled.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    counts = {r[label]: r["count"] for r in known.groupBy(label).count().collect()}
    if not counts:
        return known
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) / 1_000_000
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), min(1.0, rows_per_label / n)).otherwise(share)
    return known.where(place < share)
