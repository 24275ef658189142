"""Dashboard, checkout-quote and payment-check jobs, with SQL checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.operators import dashboards
from glowcart.plans import reporting as R
from glowcart.plans import rfm as RF
from glowcart.plans.bookkeeping import replay_checkouts
from glowcart.plans.common import CLOSING_DAY, store_for, tables
from glowcart.session import fresh_path
from glowcart.sources.store import Snapshot, Tables, VersionedStore, materialize

VOUCHER_RATE_SQL = """CASE {v} WHEN 'No Voucher' THEN 1.00 WHEN '5% Off' THEN 0.95 WHEN '10% Off' THEN 0.90
  WHEN '15% Off' THEN 0.85 WHEN '20% Off' THEN 0.80 WHEN '25% Off' THEN 0.75 END"""


def _series(sql: str, party: str, label: str, value: str, name: str, order: str | None = None) -> str:
    order_by = order or f"{label} ASC NULLS LAST"
    return (f"SELECT {party}, list({{'label': {label}, 'value': {value}}} ORDER BY {order_by}) AS {name} "
            f"FROM ({sql}) GROUP BY {party}")


SELLER_DASHBOARD_SQL = f"""
WITH sg AS ({R.SALES_GROWTH_SQL}),
og AS ({R.ORDER_GROWTH_SQL}),
sc AS ({R.SELLER_STATUS_COUNTS_SQL}),
uc AS ({_series(R.SELLER_UNITS_BY_CATEGORY_SQL, 'seller_id', 'product_category', 'units', 'units_by_category')}),
ub AS ({_series(R.SELLER_UNITS_BY_BRAND_SQL, 'seller_id', 'product_brand', 'units', 'units_by_brand')}),
ms AS ({_series(R.SELLER_MONTHLY_SALES_SQL, 'seller_id', 'month_label', 'sales', 'monthly_sales',
                'orders_year, orders_month')})
SELECT s.seller_id, sg.latest_month, sg.latest_sales, sg.sales_growth_pct, og.latest_order_count,
       og.order_growth_pct, CAST(coalesce(sc.pending_count, 0) AS BIGINT) AS pending_count,
       CAST(coalesce(sc.completed_count, 0) AS BIGINT) AS completed_count,
       uc.units_by_category, ub.units_by_brand, ms.monthly_sales
FROM sellers s
LEFT JOIN sg ON sg.seller_id = s.seller_id
LEFT JOIN og ON og.seller_id = s.seller_id
LEFT JOIN sc ON sc.seller_id = s.seller_id
LEFT JOIN uc ON uc.seller_id = s.seller_id
LEFT JOIN ub ON ub.seller_id = s.seller_id
LEFT JOIN ms ON ms.seller_id = s.seller_id
"""


def _written(spark: SparkSession, name: str, rows: DataFrame, store_root: str | None) -> DataFrame:
    """``rows`` published as table ``name``, read back."""
    store = VersionedStore(spark, store_root or fresh_path(spark, name))
    return store.read(name, rows.schema, store.publish({name: rows}))


def seller_dashboard(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write one dashboard row per seller to the table ``seller_dashboard`` of a store."""
    t = tables(spark, root)
    rows = dashboards.seller_dashboard(t.sellers, t.shop_orders, t.order_details, t.products)
    return _written(spark, "seller_dashboard", rows, store_root)


def follow_seller_dashboard(store: VersionedStore) -> DataFrame:
    """Bring the stored sellers' dashboard up to date; ``changed`` marks rows that differ from the last one.

    Monthly totals and units per product are stored beside it.  Orders and lines added since the last time,
    which must arrive together, are added to them, and no older order is read.  Where a job has replaced the
    order table, as status changes do, the totals are made afresh.
    """
    def follow(now: Snapshot) -> tuple[Tables, Tables]:
        months = sold = None
        if "dashboard_version" in now.paths:
            last = store.snapshot(now.get("dashboard_version").first()[0])
            orders, details = (now.added_since(last, name) for name in ("shop_orders", "order_details"))
            if orders is not None and details is not None:
                months = dashboards.added_up(now.get("seller_months"), dashboards.seller_months(orders),
                                             ["seller_id", "orders_year", "orders_month"])
                sold = dashboards.added_up(now.get("seller_products"), dashboards.seller_products(orders, details),
                                           ["seller_id", "product_id"])
        if months is None:
            months, sold = dashboards.seller_months(now.shop_orders), dashboards.seller_products(now.shop_orders, now.order_details)
        months, sold = (materialize(store.spark, df, fresh_path(store.spark, "seller-totals")) for df in (months, sold))
        rows = dashboards.dashboard_of_totals(now.sellers, months, sold, now.products)
        values = F.struct(*[F.col(c) for c in rows.columns if c != "seller_id"])
        if "seller_dashboard" in now.paths:
            before = now.get("seller_dashboard").drop("changed").select("seller_id", values.alias("_before"))
            rows = rows.join(before, "seller_id", "left").withColumn("changed", ~values.eqNullSafe(F.col("_before"))).drop("_before")
        else:
            rows = rows.withColumn("changed", F.lit(True))
        version = store.spark.createDataFrame([(now.version,)], "version string")
        return {"seller_months": months, "seller_products": sold, "seller_dashboard": rows, "dashboard_version": version}, {}

    return store.read("seller_dashboard", version=store.update(follow))


def refresh_seller_dashboard(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Store the sellers' dashboard, replay the log of checkouts, and show the dashboard with the new orders in it."""
    store = store_for(spark, root, store_root, "seller-dashboard")
    follow_seller_dashboard(store)
    replay_checkouts(spark, store.root)
    return follow_seller_dashboard(store)



CUSTOMER_DASHBOARD_SQL = f"""
WITH ub AS ({_series(R.CUSTOMER_UNITS_BY_BRAND_SQL, 'customer_id', 'product_brand', 'units', 'units_by_brand')}),
uc AS ({_series(R.CUSTOMER_UNITS_BY_CATEGORY_SQL, 'customer_id', 'product_category', 'units',
                'units_by_category')}),
ms AS ({_series(R.CUSTOMER_MONTHLY_SPEND_SQL, 'customer_id', 'month_label', 'amount', 'monthly_spend',
                'orders_year, orders_month')}),
rc AS ({RF.RANK_CHANGE_SQL}),
rh AS (SELECT customer_id, list({{'record_date': record_date, 'rfm_rank': rfm_rank}} ORDER BY record_date)
         AS rank_history FROM ({RF.RANK_HISTORY_SQL}) GROUP BY customer_id)
SELECT s.customer_id, ub.units_by_brand, uc.units_by_category, ms.monthly_spend, rc.current_rank,
       rc.previous_rank, rc.rank_diff, rc.change_label, rh.rank_history
FROM shoppers s
LEFT JOIN ub ON ub.customer_id = s.customer_id
LEFT JOIN uc ON uc.customer_id = s.customer_id
LEFT JOIN ms ON ms.customer_id = s.customer_id
LEFT JOIN rc ON rc.customer_id = s.customer_id
LEFT JOIN rh ON rh.customer_id = s.customer_id
"""


def customer_dashboard(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write one dashboard row per customer to the table ``customer_dashboard`` of a store."""
    t = tables(spark, root)
    rows = dashboards.customer_dashboard(t.shoppers, t.shop_orders, t.order_details, t.products, t.rfm_snapshots)
    return _written(spark, "customer_dashboard", rows, store_root)


VOUCHER_PAYMENT_SQL = f"""
SELECT orders_id, voucher_applied, orders_amount, orders_payment,
       CAST(round(orders_amount * {VOUCHER_RATE_SQL.format(v='voucher_applied')}, 2) AS DECIMAL(18,2))
           AS expected_payment,
       expected_payment = orders_payment AS matches
FROM shop_orders
"""


def voucher_payment(spark: SparkSession, root: str, compat: bool = False) -> DataFrame:
    """Each order's payment recomputed from amount and voucher, flagged when it differs."""
    return dashboards.voucher_check(tables(spark, root).shop_orders, compat=compat)


CHECKOUT_QUOTES_SQL = f"""
WITH t AS (SELECT customer_id, sum(total_price) AS cart_total FROM carts GROUP BY customer_id),
d AS (SELECT DATE '2024-12-31' AS as_of),
v AS (
  SELECT customer_id, 'No Voucher' AS voucher FROM t
  UNION
  SELECT p.customer_id, p.prize_description FROM prizes p, d
  WHERE p.gameplay_date = d.as_of AND p.customer_id IN (SELECT customer_id FROM t)
)
SELECT v.customer_id, v.voucher, CAST(t.cart_total AS DECIMAL(28,2)) AS cart_total,
       CAST(round(t.cart_total * {VOUCHER_RATE_SQL.format(v='v.voucher')}, 2) AS DECIMAL(28,2)) AS payment,
       CASE WHEN s.customer_id IS NOT NULL THEN concat_ws(' ', s.customer_name, s.customer_contact, s.customer_add1,
            s.customer_add2, s.customer_postal, s.customer_city, s.customer_state) END AS address
FROM v JOIN t ON t.customer_id = v.customer_id
LEFT JOIN shoppers s ON s.customer_id = v.customer_id
"""


def checkout_quotes(spark: SparkSession, root: str, as_of: dt.date = CLOSING_DAY) -> DataFrame:
    """Quotes for checking out on ``as_of``, under each voucher won that day."""
    t = tables(spark, root)
    won = t.prizes.filter(F.col("gameplay_date") == F.lit(as_of))
    return dashboards.checkout_quotes(t.shoppers, t.carts, won)


def customer_profile_report(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """The seller's customer page for every customer at once, with a freshly scored newest rank.

    Snapshots are scored first (training and storing the tree when no ``model_path``
    is given), so the rank change shows the new rank against the previous one.
    """
    from glowcart.plans.classification import scored_snapshots

    t = tables(spark, root)
    scored = scored_snapshots(spark, root, model_path)
    return dashboards.customer_profile_report(t.shoppers, t.shop_orders, t.order_details, t.products, scored)
