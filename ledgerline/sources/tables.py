"""Parquet tables of a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.daily import InitialState


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one folder by attribute name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)

    def initial_state(self) -> InitialState:
        """The stored histories and marks as a warehouse's starting state."""
        return InitialState(client_history=self.client_history, account_history=self.account_history,
                            card_history=self.card_history, load_marks=self.load_marks)
