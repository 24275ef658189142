"""Best sellers of every period of whole months, from running monthly totals.

A product's units in a period are the difference of two running totals, so no period reads the
orders again.  Each task ranks its own products for all periods and passes on the best few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glowcart.session import ship_package


def monthly_units(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Units and lines per product and month of the order; lines without an order are left out."""
    dated = orders.select("orders_id", F.trunc("orders_date", "month").alias("month")).where("month is not null")
    return (details.join(dated, "orders_id").groupBy("product_id", "month")
            .agg(F.sum("orders_quantity").cast("long").alias("units"), F.count(F.lit(1)).alias("lines")))


def best_of_periods(running_units: np.ndarray, running_lines: np.ndarray, n: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For every pair of months, the ``n`` best products (columns in id order) that were ordered, and their units.

    Row ``m`` of the running totals covers the first ``m`` months.
    """
    for first in range(len(running_units) - 1):
        for last in range(first, len(running_units) - 1):
            ordered = np.flatnonzero(running_lines[last + 1] > running_lines[first])
            units = running_units[last + 1, ordered] - running_units[first, ordered]
            if len(ordered) > n:
                near = np.flatnonzero(units >= np.partition(units, -n)[-n])
                ordered, units = ordered[near], units[near]
            best = np.argsort(-units, kind="stable")[:n]
            yield first, last, ordered[best], units[best]


def best_sellers_by_period(orders: DataFrame, details: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` products with most units in every period from one month with orders to another.

    Ties go to the lower id; a period in which fewer products were ordered has fewer rows.
    """
    ship_package(orders.sparkSession)
    months = [r[0] for r in orders.select(F.trunc("orders_date", "month").alias("month")).where("month is not null")
              .distinct().orderBy("month").collect()]  # bounded by the calendar
    place = {month: i for i, month in enumerate(months)}
    totals = monthly_units(orders, details).groupBy("product_id").agg(
        F.collect_list(F.struct("month", "units", "lines")).alias("months"))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.array(np.argsort(batch.column("product_id").to_numpy(), kind="stable")))
            lists = batch.column("months")
            product = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            rows = lists.flatten()
            at = np.array([place[m] for m in rows.field("month").to_pylist()], dtype=np.int64) + 1
            running = np.zeros((2, len(months) + 1, len(batch)), dtype=np.int64)
            for table, name in zip(running, ("units", "lines")):
                table[at, product] = rows.field(name).fill_null(0).to_numpy()
            ids = batch.column("product_id").to_numpy()
            found = [(np.full(len(best), first), np.full(len(best), last), ids[best], units)
                     for first, last, best, units in best_of_periods(*running.cumsum(axis=1), n)]
            if found:
                first, last, best, units = (np.concatenate(x) for x in zip(*found))
                days = pa.array(months, pa.date32())
                yield pa.RecordBatch.from_arrays([days.take(pa.array(first)), days.take(pa.array(last)), pa.array(best), pa.array(units)],
                                                 ["from_month", "to_month", "product_id", "total_units"])

    ranked = totals.where("product_id is not null").mapInArrow(rank, "from_month date, to_month date, product_id long, total_units long")
    position = F.row_number().over(Window.partitionBy("from_month", "to_month").orderBy(F.desc("total_units"), "product_id"))
    return (ranked.withColumn("position", position).where(F.col("position") <= n)
            .select("from_month", "to_month", "position", "product_id", "total_units"))
