"""Shared plumbing for jobs: table loading and parameter handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.session import use_utc
from churnwise.sources.tables import read_listen_log, read_store_table


class Tables:
    """Lazy access to the tables under one data folder, with optional replacements.

    ``overrides`` maps a table name to a DataFrame used instead of the file, so a
    job can run on tables another job has just written.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None, overrides: dict[str, DataFrame] | None = None):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.overrides = dict(overrides or {})

    def with_tables(self, **frames: DataFrame) -> "Tables":
        return Tables(self.spark, self.data_dir, {**self.overrides, **frames})

    def store(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_store_table(self.spark, self.data_dir, name)

    @property
    def accounts(self) -> DataFrame:
        return self.store("accounts")

    @property
    def app_events(self) -> DataFrame:
        return self.store("app_events")

    @property
    def risk_scores(self) -> DataFrame:
        return self.store("risk_scores")

    @property
    def listen_log(self) -> DataFrame:
        return self.overrides["listen_log"] if "listen_log" in self.overrides else read_listen_log(self.spark, self.data_dir)

    @property
    def delivered_log(self) -> DataFrame:
        """The raw log with ``arrival``, for what depends on the order of delivery."""
        return self.overrides["listen_log"] if "listen_log" in self.overrides else read_listen_log(self.spark, self.data_dir, arrival=True)
