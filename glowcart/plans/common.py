"""Helpers shared by the jobs in ``glowcart.plans``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from glowcart.session import fresh_path
from glowcart.sources.store import VersionedStore, live_store
from glowcart.sources.tables import ShopTables

# The last day of the shop's books: jobs about one day take it unless given another.
CLOSING_DAY = dt.date(2024, 12, 31)


def tables(spark: SparkSession, root: str) -> ShopTables:
    """The tables of a folder; those of a store as its newest version has them."""
    live = VersionedStore(spark, root).snapshot()
    return ShopTables(spark, root) if live.version is None else live


def store_for(spark: SparkSession, root: str, store_root: str | None, purpose: str) -> VersionedStore:
    """The live tables that a job over ``root`` reads and publishes to."""
    return live_store(spark, root, store_root, lambda: fresh_path(spark, purpose))
