"""Access to a lake folder: every table read by name with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.operators.requests import parsed_requests
from barlake.sources.lake import read_table


class Lake:
    """The tables of one lake folder (one Parquet file or folder per table)."""

    def __init__(self, spark: SparkSession, lake_dir: str):
        self.spark = spark
        self.lake_dir = lake_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.lake_dir, name)

    @property
    def requests(self) -> DataFrame:
        return self.table("quote_requests")

    @property
    def parsed_requests(self) -> DataFrame:
        return parsed_requests(self.table("quote_requests"))

    @property
    def responses(self) -> DataFrame:
        return self.table("quote_responses")

    @property
    def listings(self) -> DataFrame:
        return self.table("listings")

    @property
    def stored(self) -> DataFrame:
        return self.table("stored_bars")

    @property
    def changes(self) -> DataFrame:
        return self.table("bar_changes")

    @property
    def commits(self) -> DataFrame:
        return self.table("table_commits")

    @property
    def refs(self) -> DataFrame:
        return self.table("table_refs")
