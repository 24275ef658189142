"""Audit of the order history, with its SQL check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glowcart.operators import audit
from glowcart.plans.common import tables
from glowcart.plans.dashboards import VOUCHER_PAYMENT_SQL

AUDIT_ORDERS_SQL = f"""
WITH l AS (SELECT orders_id, sum(orders_total_amount) AS total FROM order_details GROUP BY orders_id),
p AS ({VOUCHER_PAYMENT_SQL}),
f AS (
  SELECT orders_id, 'no header' AS fault, NULL AS expected FROM l WHERE orders_id NOT IN (SELECT orders_id FROM shop_orders)
  UNION ALL SELECT orders_id, 'no lines', NULL FROM shop_orders WHERE orders_id NOT IN (SELECT orders_id FROM l)
  UNION ALL SELECT orders_id, 'amount', total FROM shop_orders JOIN l USING (orders_id) WHERE orders_amount <> total
  UNION ALL SELECT orders_id, 'payment', expected_payment FROM p WHERE matches IS DISTINCT FROM true
  UNION ALL SELECT orders_id, 'customer', NULL FROM shop_orders WHERE customer_id NOT IN (SELECT customer_id FROM shoppers)
  UNION ALL SELECT orders_id, 'seller', NULL FROM shop_orders WHERE seller_id NOT IN (SELECT seller_id FROM sellers)
  UNION ALL SELECT orders_id, 'invoice', NULL FROM shop_orders
    WHERE orders_no IN (SELECT orders_no FROM shop_orders GROUP BY orders_no HAVING count(*) > 1)
  UNION ALL SELECT orders_id, 'status', NULL FROM shop_orders
    WHERE orders_status NOT IN ('In Progress', 'Shipped', 'Completed')
  UNION ALL SELECT orders_id, 'date', NULL FROM shop_orders
    WHERE (orders_day, orders_month, orders_year) <> (day(orders_date), month(orders_date), year(orders_date))
  UNION ALL SELECT orders_id, 'unrated', NULL FROM shop_orders
    WHERE orders_rated = 1 AND orders_id NOT IN (SELECT orders_id FROM ratings))
SELECT orders_id, fault, CAST(expected AS DECIMAL(28,2)) AS expected FROM f
"""


def audit_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every order that contradicts its lines, voucher, customer, seller, ratings, date or invoice number."""
    t = tables(spark, root)
    return audit.audit_orders(t.shop_orders, t.order_details, t.shoppers, t.sellers, t.ratings)
