"""Typed scans of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialcart.schemas import TABLE_DDL, table_schema


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema.

    Parquet keeps column statistics, so filters written on the returned frame
    reach the scan as pushed filters and unused columns are pruned.
    """
    if name not in TABLE_DDL:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(table_schema(name)).parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).shops`` loads ``shops`` once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_DDL:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.root, name)
        return self._cache[name]
