"""Sales-reporting jobs: each reads the shop tables under ``root`` and returns one report.

Each job has an SQL statement beside it that states the same result over tables
registered under their own names; the test suite runs it in DuckDB as a check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from glowcart.operators import periods, sales
from glowcart.plans.common import CLOSING_DAY, tables


def _units_sql(party: str, attribute: str, value: str = "units") -> str:
    return f"""
SELECT o.{party}, p.{attribute}, CAST(sum(d.orders_quantity) AS BIGINT) AS {value}
FROM order_details d
JOIN shop_orders o ON o.orders_id = d.orders_id
JOIN products p ON p.product_id = d.product_id
GROUP BY o.{party}, p.{attribute}
"""


CUSTOMER_UNITS_BY_BRAND_SQL = _units_sql("customer_id", "product_brand")
CUSTOMER_UNITS_BY_CATEGORY_SQL = _units_sql("customer_id", "product_category")
SELLER_UNITS_BY_CATEGORY_SQL = _units_sql("seller_id", "product_category")
SELLER_UNITS_BY_BRAND_SQL = _units_sql("seller_id", "product_brand")


def customer_units_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Units each customer bought per product brand."""
    t = tables(spark, root)
    return sales.customer_units_by_brand(t.shop_orders, t.order_details, t.products)


def customer_units_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Units each customer bought per product category."""
    t = tables(spark, root)
    return sales.customer_units_by_category(t.shop_orders, t.order_details, t.products)


def seller_units_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per seller and category, the seller being the order's."""
    t = tables(spark, root)
    return sales.seller_units_by_category(t.shop_orders, t.order_details, t.products)


def seller_units_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per seller and brand, the seller being the order's."""
    t = tables(spark, root)
    return sales.seller_units_by_brand(t.shop_orders, t.order_details, t.products)


CUSTOMER_MONTHLY_SPEND_SQL = """
SELECT customer_id, orders_year, orders_month,
       CAST(orders_month AS VARCHAR) || '/' || CAST(orders_year AS VARCHAR) AS month_label,
       CAST(sum(orders_amount) AS DECIMAL(28,2)) AS amount,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY orders_year, orders_month) AS INTEGER)
           AS position
FROM shop_orders
GROUP BY customer_id, orders_year, orders_month
"""


def customer_monthly_spend(spark: SparkSession, root: str, compat: bool = False) -> DataFrame:
    """Each customer's gross order amount per calendar month, numbered in time order."""
    return sales.customer_monthly_spend(tables(spark, root).shop_orders, compat=compat)


SELLER_MONTHLY_SALES_SQL = """
SELECT seller_id, orders_year, orders_month,
       CAST(orders_month AS VARCHAR) || '/' || CAST(orders_year AS VARCHAR) AS month_label,
       CAST(sum(orders_amount) AS DECIMAL(28,2)) AS sales,
       CAST(row_number() OVER (PARTITION BY seller_id ORDER BY orders_year, orders_month) AS INTEGER)
           AS position
FROM shop_orders
GROUP BY seller_id, orders_year, orders_month
"""


def seller_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each seller's gross sales per calendar month, numbered in time order."""
    return sales.seller_monthly_sales(tables(spark, root).shop_orders)


SELLER_MONTHLY_ORDERS_SQL = """
SELECT seller_id, orders_year, orders_month, CAST(count(orders_no) AS BIGINT) AS order_count
FROM shop_orders
GROUP BY seller_id, orders_year, orders_month
"""


def seller_monthly_orders(spark: SparkSession, root: str) -> DataFrame:
    """Each seller's number of orders per calendar month."""
    return sales.seller_monthly_orders(tables(spark, root).shop_orders)


SELLER_DAILY_SALES_SQL = """
SELECT seller_id, orders_date, CAST(sum(orders_amount) AS DECIMAL(28,2)) AS sales,
       CAST(row_number() OVER (PARTITION BY seller_id ORDER BY orders_date) AS INTEGER) AS position
FROM shop_orders
GROUP BY seller_id, orders_date
"""


def seller_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each seller's gross sales per day with orders: the forecasting series."""
    return sales.seller_daily_sales(tables(spark, root).shop_orders)


# Growth is rounded half away from zero in exact integer arithmetic on cents:
# round(100 * (l - p) / p, 2) == sign * floor((2 * |n| + |d|) / (2 * |d|)) / 100
# with n = 10000 * (l - p) and d = p.
def _growth_sql(value_expr: str, latest: str, previous: str, pct: str, value_type: str, scale: int) -> str:
    n = f"(CAST(10000 AS HUGEINT) * (CAST(l * {scale} AS HUGEINT) - CAST(p * {scale} AS HUGEINT)))"
    d = f"CAST(p * {scale} AS HUGEINT)"
    rounded = f"sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    return f"""
WITH m AS (
  SELECT seller_id, orders_year, orders_month, {value_expr} AS v
  FROM shop_orders GROUP BY seller_id, orders_year, orders_month
), r AS (
  SELECT *, lead(v) OVER w AS pv, row_number() OVER w AS rn
  FROM m WINDOW w AS (PARTITION BY seller_id ORDER BY orders_year DESC, orders_month DESC)
), x AS (SELECT seller_id, orders_year, orders_month, v AS l, pv AS p FROM r WHERE rn = 1)
SELECT seller_id,
       CAST(orders_month AS VARCHAR) || '/' || CAST(orders_year AS VARCHAR) AS latest_month,
       CAST(l AS {value_type}) AS {latest}, CAST(p AS {value_type}) AS {previous},
       CASE WHEN p IS NULL THEN 100.0 WHEN p = 0 THEN NULL
            ELSE CAST({rounded} AS DOUBLE) / 100.0 END AS {pct}
FROM x
"""


SALES_GROWTH_SQL = _growth_sql("sum(orders_amount)", "latest_sales", "previous_sales", "sales_growth_pct",
                               "DECIMAL(28,2)", 100)
ORDER_GROWTH_SQL = _growth_sql("count(orders_no)", "latest_order_count", "previous_order_count",
                               "order_growth_pct", "BIGINT", 1)


def sales_growth(spark: SparkSession, root: str, compat: bool = False) -> DataFrame:
    """Latest month's sales per seller and the change from the previous month with orders."""
    return sales.sales_growth(tables(spark, root).shop_orders, compat=compat)


def order_growth(spark: SparkSession, root: str, compat: bool = False) -> DataFrame:
    """Latest month's order count per seller and the change from the previous month with orders."""
    return sales.order_growth(tables(spark, root).shop_orders, compat=compat)


SELLER_STATUS_COUNTS_SQL = """
SELECT seller_id,
       CAST(count(orders_no) FILTER (WHERE orders_status IN ('In Progress', 'Shipped')) AS BIGINT) AS pending_count,
       CAST(count(orders_no) FILTER (WHERE orders_status = 'Completed') AS BIGINT) AS completed_count
FROM shop_orders GROUP BY seller_id
"""


def seller_status_counts(spark: SparkSession, root: str, compat: bool = False) -> DataFrame:
    """Pending and completed order counts per seller."""
    return sales.seller_status_counts(tables(spark, root).shop_orders, compat=compat)


COMPLETED_ORDERS_SQL = """
SELECT seller_id, orders_id, orders_no, customer_id, orders_date, orders_amount, orders_payment,
       CAST(row_number() OVER (PARTITION BY seller_id ORDER BY orders_date DESC, orders_id DESC) AS INTEGER)
           AS position
FROM shop_orders WHERE orders_status = 'Completed'
"""


def completed_orders(spark: SparkSession, root: str) -> DataFrame:
    """Each seller's Completed orders, newest first."""
    return sales.completed_orders(tables(spark, root).shop_orders)


PENDING_ORDERS_SQL = """
SELECT seller_id, orders_id, orders_no, customer_id, orders_date, orders_status, orders_shipping_details,
       CAST(row_number() OVER (PARTITION BY seller_id ORDER BY orders_date DESC, orders_id DESC) AS INTEGER)
           AS position
FROM shop_orders WHERE orders_status IN ('In Progress', 'Shipped')
"""


def pending_orders(spark: SparkSession, root: str) -> DataFrame:
    """Each seller's own In Progress or Shipped orders, newest first."""
    return sales.pending_orders(tables(spark, root).shop_orders)


PURCHASE_HISTORY_SQL = """
SELECT customer_id, orders_id, orders_no, orders_date, orders_status,
       CASE WHEN orders_status IN ('In Progress', 'Shipped') THEN 'pending'
            WHEN orders_status = 'Completed' THEN 'completed' END AS bucket,
       orders_rated AS rated,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY orders_date DESC, orders_id DESC) AS INTEGER)
           AS position
FROM shop_orders
"""


def purchase_history(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's orders newest first, bucketed pending or completed."""
    return sales.purchase_history(tables(spark, root).shop_orders)


BEST_SELLERS_SQL = """
SELECT product_id, total_units,
       CAST(row_number() OVER (ORDER BY total_units DESC, product_id) AS INTEGER) AS position
FROM (SELECT product_id, CAST(sum(orders_quantity) AS BIGINT) AS total_units
      FROM order_details GROUP BY product_id)
QUALIFY position <= 3
"""


def best_sellers(spark: SparkSession, root: str) -> DataFrame:
    """The three products with the most units ordered."""
    return sales.best_sellers(tables(spark, root).order_details, n=3)


BEST_SELLERS_BY_PERIOD_SQL = """
WITH u AS (SELECT d.product_id, date_trunc('month', o.orders_date)::DATE AS m, sum(d.orders_quantity) AS units
           FROM order_details d JOIN shop_orders o USING (orders_id) GROUP BY ALL),
m AS (SELECT DISTINCT date_trunc('month', orders_date)::DATE AS m FROM shop_orders WHERE orders_date IS NOT NULL),
t AS (SELECT a.m AS from_month, b.m AS to_month, u.product_id, CAST(sum(u.units) AS BIGINT) AS total_units
      FROM m a JOIN m b ON a.m <= b.m JOIN u ON u.m BETWEEN a.m AND b.m GROUP BY ALL)
SELECT from_month, to_month,
       CAST(row_number() OVER (PARTITION BY from_month, to_month ORDER BY total_units DESC, product_id) AS INTEGER) AS position,
       product_id, total_units
FROM t QUALIFY position <= 3
"""


def best_sellers_by_period(spark: SparkSession, root: str) -> DataFrame:
    """The three best-selling products of every period of whole months, for visitors who pick a period."""
    t = tables(spark, root)
    return periods.best_sellers_by_period(t.shop_orders, t.order_details)


CART_TOTALS_SQL = """
SELECT customer_id, CAST(sum(total_price) AS DECIMAL(28,2)) AS cart_total,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units
FROM carts GROUP BY customer_id
"""


def cart_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's cart total, line count and units."""
    return sales.cart_totals(tables(spark, root).carts)


AVAILABLE_VOUCHERS_SQL = """
SELECT customer_id, prize_description, CAST(count(*) AS BIGINT) AS held
FROM prizes
WHERE gameplay_date = DATE '2024-12-31'
GROUP BY customer_id, prize_description
"""


def available_vouchers(spark: SparkSession, root: str, as_of: dt.date = CLOSING_DAY) -> DataFrame:
    """The vouchers each customer won on ``as_of``; those of other days have lapsed."""
    t = tables(spark, root)
    return sales.available_vouchers(t.prizes, as_of)


def approx_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buyers per seller and month (HyperLogLog++)."""
    return sales.approx_distinct_buyers(tables(spark, root).shop_orders)


def approx_order_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of order amount per seller."""
    return sales.approx_order_amount_quantiles(tables(spark, root).shop_orders)
