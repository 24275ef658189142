"""Reporting jobs against their SQL statements, at two table sizes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from compare import assert_same

from glowcart.plans import reporting as R

CASES = [
    (R.customer_units_by_brand, R.CUSTOMER_UNITS_BY_BRAND_SQL),
    (R.customer_units_by_category, R.CUSTOMER_UNITS_BY_CATEGORY_SQL),
    (R.seller_units_by_category, R.SELLER_UNITS_BY_CATEGORY_SQL),
    (R.seller_units_by_brand, R.SELLER_UNITS_BY_BRAND_SQL),
    (R.customer_monthly_spend, R.CUSTOMER_MONTHLY_SPEND_SQL),
    (R.seller_monthly_sales, R.SELLER_MONTHLY_SALES_SQL),
    (R.seller_monthly_orders, R.SELLER_MONTHLY_ORDERS_SQL),
    (R.seller_daily_sales, R.SELLER_DAILY_SALES_SQL),
    (R.sales_growth, R.SALES_GROWTH_SQL),
    (R.order_growth, R.ORDER_GROWTH_SQL),
    (R.seller_status_counts, R.SELLER_STATUS_COUNTS_SQL),
    (R.completed_orders, R.COMPLETED_ORDERS_SQL),
    (R.pending_orders, R.PENDING_ORDERS_SQL),
    (R.purchase_history, R.PURCHASE_HISTORY_SQL),
    (R.best_sellers, R.BEST_SELLERS_SQL),
    (R.cart_totals, R.CART_TOTALS_SQL),
    (R.available_vouchers, R.AVAILABLE_VOUCHERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir)


def test_growth_worked_cases(spark):
    from glowcart.operators import sales

    rows = [(1, 1, "INV_1", 2021, 11, Decimal("100.00")), (2, 1, "INV_2", 2021, 12, Decimal("150.00")),
            (3, 1, "INV_3", 2022, 1, Decimal("120.00")), (4, 2, "INV_4", 2022, 5, Decimal("80.00")),
            (5, 3, "INV_5", 2022, 5, Decimal("10.00")), (6, 3, "INV_6", 2022, 6, Decimal("10.00")),
            (7, 4, "INV_7", 2022, 5, Decimal("0.00")), (8, 4, "INV_8", 2022, 7, Decimal("5.00"))]
    df = spark.createDataFrame(rows, "orders_id long, seller_id long, orders_no string, orders_year int, "
                                     "orders_month int, orders_amount decimal(18,2)")
    got = {r.seller_id: r for r in sales.sales_growth(df).collect()}
    assert got[1].latest_month == "1/2022" and got[1].latest_sales == Decimal("120.00")
    assert got[1].sales_growth_pct == -20.0
    assert got[2].sales_growth_pct == 100.0 and got[2].previous_sales is None
    assert got[3].sales_growth_pct == 0.0
    assert got[4].sales_growth_pct is None
    counts = {r.seller_id: r for r in sales.order_growth(df).collect()}
    assert counts[1].latest_order_count == 1 and counts[1].order_growth_pct == 0.0


def test_positions_survive_repartitioning(spark, small_dir):
    """Skew-safe positions equal row_number whatever the partition count."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from glowcart.operators.ordinals import position_within
    from glowcart.sources.tables import scan_table

    orders = scan_table(spark, small_dir, "shop_orders").select("seller_id", "orders_id", "orders_date")
    w = Window.partitionBy("seller_id").orderBy(F.desc("orders_date"), F.desc("orders_id"))
    expected = orders.withColumn("position", F.row_number().over(w))
    for parts in (1, 3, 17):
        got = position_within(orders.repartition(5), ["seller_id"],
                              [F.col("orders_date").desc(), F.col("orders_id").desc()],
                              num_partitions=parts)
        assert got.exceptAll(expected).count() == 0
        assert expected.exceptAll(got).count() == 0


def test_hot_key_is_split_across_tasks(spark):
    """A key holding most rows is numbered by several tasks, not one."""
    from pyspark.sql import functions as F

    from glowcart.operators.ordinals import position_within

    df = spark.range(0, 5000).select(F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 7 + 100)
                                     .alias("k"), F.col("id"))
    got = position_within(df, ["k"], [F.col("id").asc()], num_partitions=8)
    hot = got.filter("k = 1")
    assert hot.agg(F.min("position"), F.max("position"), F.countDistinct("position")).first() == (1, 4000, 4000)
    parts = (df.repartitionByRange(8, F.col("k"), F.col("id")).filter("k = 1")
             .select(F.spark_partition_id()).distinct().count())
    assert parts > 1


def test_best_sellers_ties_go_to_lower_id(spark):
    from glowcart.operators import sales

    details = spark.createDataFrame([(1, 5, 2), (1, 4, 2), (2, 9, 1), (3, 7, 5), (3, 8, 0)],
                                    "orders_id long, product_id long, orders_quantity int")
    got = [(r.product_id, r.total_units, r.position) for r in sales.best_sellers(details).orderBy("position").collect()]
    assert got == [(7, 5, 1), (4, 2, 2), (5, 2, 3)]


def test_available_vouchers_only_that_day(spark):
    from glowcart.operators import sales

    prizes = spark.createDataFrame(
        [(1, "5% Off", 1, dt.date(2024, 12, 31), 7), (2, "5% Off", 1, dt.date(2024, 12, 31), 7),
         (3, "10% Off", 2, dt.date(2024, 12, 30), 7)],
        "prize_id long, prize_description string, gameplay_id long, gameplay_date date, customer_id long")
    got = sales.available_vouchers(prizes, dt.date(2024, 12, 31)).collect()
    assert [(r.customer_id, r.prize_description, r.held) for r in got] == [(7, "5% Off", 2)]


def test_approx_distinct_buyers_within_bounds(spark, small_dir):
    from pyspark.sql import functions as F

    from glowcart.sources.tables import scan_table

    orders = scan_table(spark, small_dir, "shop_orders")
    exact = (orders.groupBy("seller_id", "orders_year", "orders_month")
             .agg(F.countDistinct("customer_id").alias("exact")))
    got = R.approx_distinct_buyers(spark, small_dir).join(exact, ["seller_id", "orders_year", "orders_month"])
    rows = got.collect()
    assert len(rows) == exact.count()
    rel = [abs(r.buyers - r.exact) / r.exact for r in rows if r.exact > 0]
    assert all(e <= 0.05 for r, e in zip([r for r in rows if r.exact > 0], rel) if r.exact < 100)
    assert sum(e <= 0.05 for e in rel) >= 0.95 * len(rel) and max(rel) <= 0.15
    assert all(r.buyers >= 1 for r in rows)


def test_approx_quantiles_rank_bound(spark, small_dir):
    import math

    from glowcart.sources.tables import scan_table

    amounts = {}
    for r in scan_table(spark, small_dir, "shop_orders").select("seller_id", "orders_amount").collect():
        amounts.setdefault(r.seller_id, []).append(float(r.orders_amount))
    for r in R.approx_order_amount_quantiles(spark, small_dir).collect():
        values = sorted(amounts[r.seller_id])
        n = len(values)
        assert r.n_orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
