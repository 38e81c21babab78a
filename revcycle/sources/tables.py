"""Read the raw revenue-cycle feeds with their declared schemas.

Every reader passes the declared schema, so nothing is inferred and a
column's type never depends on the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from revcycle.sources import schemas


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read one Parquet table, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


@dataclass
class RawTables:
    """The raw feeds in one folder (``<root>/<name>.parquet``), read on demand."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, raw_path(self.root, name), schemas.RAW.get(name))

    @property
    def claims(self) -> DataFrame:
        return self.read("claims")

    @property
    def claim_arrivals(self) -> DataFrame:
        return self.read("claim_arrivals")

    @property
    def members(self) -> DataFrame:
        return self.read("members")

    @property
    def providers(self) -> DataFrame:
        return self.read("providers")

    @property
    def appeals(self) -> DataFrame:
        return self.read("appeals")

    @property
    def denial_codes(self) -> DataFrame:
        return self.read("denial_codes")

    @property
    def budget_lines(self) -> DataFrame:
        return self.read("budget_lines")

    @property
    def actual_lines(self) -> DataFrame:
        return self.read("actual_lines")

    @property
    def remittances(self) -> DataFrame:
        return self.read("remittances")

    @property
    def budget_splits(self) -> DataFrame:
        return self.read("budget_splits")

    @property
    def entry_types(self) -> DataFrame:
        return self.read("entry_types")
