"""RFM snapshot operators: newest snapshot, rank history and rank drift.

Snapshots are first reduced to one row per (customer, record_date).  Re-uploads
append the same snapshot again, so the reduction keeps repeated uploads from
adding history rows; after it a customer has at most one row per snapshot date,
and the per-customer windows below are bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glowcart.functions.expressions import change_label
from glowcart.operators.ordinals import position_within
from glowcart.operators.sales import SUM_MONEY
from glowcart.session import checkpoint_root
from glowcart.sources.schemas import RFM_FEATURES

SNAPSHOT_COLUMNS = ("customer_id", "record_date", *RFM_FEATURES, "rfm_rank")


def reduced_ranks(snapshots: DataFrame) -> DataFrame:
    """One row per (customer_id, record_date); rank = greatest non-null rank of its rows."""
    return (snapshots.groupBy("customer_id", "record_date")
            .agg(F.max("rfm_rank").alias("rfm_rank")))


def rank_history(snapshots: DataFrame) -> DataFrame:
    """Per customer, the rank at each snapshot date, numbered oldest first."""
    w = Window.partitionBy("customer_id").orderBy("record_date")
    return reduced_ranks(snapshots).withColumn("position", F.row_number().over(w))


def rank_change(snapshots: DataFrame, compat: bool = False) -> DataFrame:
    """Newest rank, the rank on the date before it, previous - current, and its label.

    With ``compat`` a missing previous rank counts as 0, as the shop's seller page did,
    so a first rank of 2 gives -2 (Medium Change) and a first rank of 5 has no label.
    """
    w = Window.partitionBy("customer_id").orderBy(F.desc("record_date"))
    ranked = (reduced_ranks(snapshots)
              .withColumn("previous_rank", F.lead("rfm_rank").over(w))
              .withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1))
    if compat:
        ranked = ranked.withColumn("previous_rank", F.coalesce(F.col("previous_rank"), F.lit(0)))
    diff = (F.col("previous_rank") - F.col("rfm_rank")).cast("int")
    return ranked.select("customer_id", F.col("record_date").alias("latest_date"),
                         F.col("rfm_rank").alias("current_rank"), "previous_rank",
                         diff.alias("rank_diff"), change_label(diff).alias("change_label"))


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The newest snapshot row per customer, with the count of distinct snapshot dates.

    Ties on the newest date go to the greatest (features..., rank) with NULLs lowest.
    ``max_by`` over a struct key is an ordinary partial aggregate, so a customer
    with very many rows is combined map-side instead of sorted in one task.
    """
    row = F.struct(*[F.col(c) for c in SNAPSHOT_COLUMNS])
    key = F.struct(F.col("record_date"), *[F.col(c) for c in RFM_FEATURES], F.col("rfm_rank"))
    best = (snapshots.groupBy("customer_id")
            .agg(F.max_by(row, key).alias("_row"),
                 F.count_distinct("record_date").alias("n_snapshots")))
    return best.select(*[F.col("_row")[c].alias(c) for c in SNAPSHOT_COLUMNS], "n_snapshots")


def build_snapshot(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """An unranked snapshot of every customer with orders up to ``as_of``.

    A norm is 100 times the share of customers that this one equals or beats.  Customers are numbered
    along each measure with skew-safe positions; the last position of equal values is their count.
    """
    day = F.lit(as_of)
    checkpoint_root(orders.sparkSession)
    customers = (orders.filter(F.col("orders_date") <= day).groupBy("customer_id")
                 .agg(F.datediff(day, F.max("orders_date")).alias("recency"),
                      F.count(F.lit(1)).cast("int").alias("frequency"),
                      F.coalesce(F.sum("orders_amount"), F.lit(0)).cast(SUM_MONEY).alias("monetary"))
                 .checkpoint())
    number = customers.count()
    for measure, norm, worst_first in (("recency", "r_rank_norm", F.desc("recency")),
                                       ("frequency", "f_rank_norm", F.asc("frequency")),
                                       ("monetary", "m_rank_norm", F.asc("monetary"))):
        placed = position_within(customers.select("customer_id", measure), [], [worst_first, F.asc("customer_id")])
        share = placed.groupBy(measure).agg((F.max("position") * F.lit(100.0) / F.lit(number)).alias(norm))
        customers = customers.join(share, measure)
    score = (F.col("r_rank_norm") + F.col("f_rank_norm") + F.col("m_rank_norm")) / 60
    return customers.select("customer_id", day.alias("record_date"), "recency", "frequency",
                            F.col("monetary").cast("double").alias("monetary"), "r_rank_norm", "f_rank_norm",
                            "m_rank_norm", score.alias("rfm_score"), F.lit(None).cast("int").alias("rfm_rank"))
