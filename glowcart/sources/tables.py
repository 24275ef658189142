"""Scans of the shop tables (one Parquet dataset per table under a root folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glowcart.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Full scan of one named table with its declared schema.

    Filters and projections applied later are pushed into the Parquet scan by the
    optimizer, so callers select only what they need after this call.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class ShopTables:
    """Lazy accessors for every table under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return scan_table(self.spark, self.root, name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.root, name)
