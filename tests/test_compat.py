"""Compatibility modes reproduce the shop's quirks; default modes follow the evident intent."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from glowcart.operators import catalog, dashboards, rfm, sales


def _orders(spark, rows):
    return spark.createDataFrame(rows, "orders_id long, seller_id long, orders_no string, orders_year int, "
                                       "orders_month int, orders_amount decimal(18,2), orders_status string, "
                                       "orders_date date")


def test_growth_literal_order(spark):
    df = _orders(spark, [(1, 1, "a", 2021, 11, Decimal("100.00"), "Completed", dt.date(2021, 11, 2)),
                         (2, 1, "b", 2021, 12, Decimal("150.00"), "Completed", dt.date(2021, 12, 2)),
                         (3, 1, "c", 2022, 1, Decimal("120.00"), "Completed", dt.date(2022, 1, 2)),
                         (4, 2, "d", 2022, 5, Decimal("80.00"), "Completed", dt.date(2022, 5, 2))])
    default = {r.seller_id: (r.latest_sales, r.sales_growth_pct) for r in sales.sales_growth(df).collect()}
    compat = {r.seller_id: (r.latest_sales, r.sales_growth_pct) for r in sales.sales_growth(df, compat=True).collect()}
    assert default[1] == (Decimal("120.00"), -20.0) and compat[1] == (Decimal("150.00"), 50.0)
    assert default[2] == compat[2] == (Decimal("80.00"), 100.0)


def test_status_counts_include_every_shipped_order(spark):
    day = dt.date(2024, 1, 1)
    df = _orders(spark, [(1, 1, "a", 2024, 1, Decimal("1.00"), "In Progress", day),
                         (2, 2, "b", 2024, 1, Decimal("1.00"), "Shipped", day),
                         (3, 2, "c", 2024, 1, Decimal("1.00"), "Shipped", day)])
    default = {r.seller_id: r.pending_count for r in sales.seller_status_counts(df).collect()}
    compat = {r.seller_id: r.pending_count for r in sales.seller_status_counts(df, compat=True).collect()}
    assert default == {1: 1, 2: 2} and compat == {1: 3, 2: 2}


def test_pending_orders_as_written(spark):
    day = dt.date(2024, 1, 1)
    df = _orders(spark, [(1, 1, "a", 2024, 1, Decimal("1.00"), "In Progress", day),
                         (2, 2, "b", 2024, 1, Decimal("1.00"), "Shipped", day),
                         (3, 2, "c", 2024, 1, Decimal("1.00"), "In Progress", day)]) \
        .withColumn("customer_id", F.lit(1).cast("long")).withColumn("orders_shipping_details", F.lit("x"))
    got = sorted(r.orders_id for r in sales.pending_orders(df, seller_id=1, compat=True).collect())
    assert got == [1, 2]
    assert sorted(r.orders_id for r in sales.pending_orders(df, seller_id=1).collect()) == [1]


def test_catalog_stock_rule_as_written(spark):
    from glowcart.sources.schemas import PRODUCTS

    def p(pid, cat, stock):
        return (pid, 1, "c", "b", "n", "s", "sh", "d", Decimal("1.00"), "i", cat, stock)

    df = spark.createDataFrame([p(1, "Foundation", 10), p(2, "Foundation", 11), p(3, "Bronzer", 0)], PRODUCTS)
    assert [r.product_id for r in catalog.catalog_by_department(df).collect()] == [2]
    assert sorted(r.product_id for r in catalog.catalog_by_department(df, compat=True).collect()) == [2, 3]


def test_voucher_multiplier_as_written(spark):
    df = spark.createDataFrame([(1, "25% Off", Decimal("200.00"), Decimal("150.00"))],
                               "orders_id long, voucher_applied string, orders_amount decimal(18,2), "
                               "orders_payment decimal(18,2)")
    assert dashboards.voucher_check(df).first().expected_payment == Decimal("150.00")
    assert dashboards.voucher_check(df, compat=True).first().expected_payment == Decimal("15000.00")


def test_missing_previous_rank_counts_as_zero(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 12, 31), 2), (2, dt.date(2024, 12, 31), 5)],
                               "customer_id long, record_date date, rfm_rank int")
    got = {r.customer_id: (r.rank_diff, r.change_label) for r in rfm.rank_change(df, compat=True).collect()}
    assert got == {1: (-2, "Medium Change"), 2: (-5, None)}
    assert {r.rank_diff for r in rfm.rank_change(df).collect()} == {None}


def test_monthly_spend_position_as_written(spark):
    day = dt.date(2024, 1, 1)
    df = _orders(spark, [(1, 1, "a", 2023, 12, Decimal("1.00"), "Completed", day),
                         (2, 1, "b", 2024, 1, Decimal("1.00"), "Completed", day)]).withColumn(
        "customer_id", F.lit(7).cast("long"))
    default = {(r.orders_year, r.orders_month): r.position for r in sales.customer_monthly_spend(df).collect()}
    compat = {(r.orders_year, r.orders_month): r.position
              for r in sales.customer_monthly_spend(df, compat=True).collect()}
    assert default == {(2023, 12): 1, (2024, 1): 2} and compat == {(2024, 1): 1, (2023, 12): 2}
