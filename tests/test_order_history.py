"""Order audit, snapshots built from orders, repeated checkouts and daily sales files."""

from __future__ import annotations

import datetime as dt
import os

from compare import assert_same
from pyspark.sql import functions as F

from glowcart.operators.rfm import build_snapshot
from glowcart.plans import audit, bookkeeping, rfm
from glowcart.sources.tables import ShopTables


def test_audit_matches_sql(spark, small_dir):
    assert_same(audit.audit_orders(spark, small_dir), audit.AUDIT_ORDERS_SQL, small_dir)


def test_snapshot_matches_sql(spark, small_dir):
    assert_same(rfm.build_rfm_snapshot(spark, small_dir), rfm.BUILD_RFM_SNAPSHOT_SQL, small_dir)


def test_equal_customers_get_equal_norms_and_the_best_scores_five(spark):
    day = dt.date(2024, 6, 30)
    orders = spark.createDataFrame(
        [(1, day, 10.0), (1, day, 20.0), (2, dt.date(2024, 6, 1), 5.0), (3, dt.date(2024, 6, 1), 5.0),
         (4, dt.date(2024, 7, 1), 99.0)], "customer_id long, orders_date date, amount double",
    ).select("customer_id", "orders_date", F.col("amount").cast("decimal(18,2)").alias("orders_amount"))
    rows = {r.customer_id: r for r in build_snapshot(orders, day).collect()}
    assert set(rows) == {1, 2, 3}
    assert (rows[1].recency, rows[1].frequency, rows[1].monetary, rows[1].rfm_score) == (0, 2, 30.0, 5.0)
    assert rows[2].m_rank_norm == rows[3].m_rank_norm == 100.0 * 2 / 3


def test_checkout_rounds_add_up(spark, tiny_dir):
    shop = ShopTables(spark, tiny_dir)

    def checkouts(carts, prizes):
        return carts.select("customer_id").distinct().select(
            F.col("customer_id").alias("seq"), "customer_id", F.lit(1).cast("long").alias("seller_id"),
            F.lit("No Voucher").alias("voucher"), F.lit(dt.date(2024, 12, 31)).alias("order_date"))

    rows = bookkeeping.run_checkout_rounds(spark, tiny_dir, checkouts).collect()
    per_round = {n: [r for r in rows if r.round == n] for n in (0, 1, 2)}
    assert len(per_round[0]) == shop.shop_orders.count()
    assert sum(r.lines for r in per_round[1]) == shop.carts.count()
    assert sum(r.lines for r in per_round[2]) == shop.cart_adds.select("customer_id", "product_id").distinct().count()
    assert all(r.line_total == r.orders_amount for n in (1, 2) for r in per_round[n])
    assert min(r.orders_id for r in per_round[2]) > max(r.orders_id for r in per_round[1])
    assert len({r.orders_id for r in rows}) == len(rows)
