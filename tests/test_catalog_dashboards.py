"""Catalogue, dashboard and RFM report jobs against their SQL statements, plus worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from compare import assert_same

from glowcart.plans import catalog as C
from glowcart.plans import dashboards as D
from glowcart.plans import rfm as RF

CASES = [
    (C.catalog_by_department, C.CATALOG_BY_DEPARTMENT_SQL),
    (C.search_products, C.SEARCH_PRODUCTS_SQL),
    (C.seller_inventory, C.SELLER_INVENTORY_SQL),
    (C.order_lines, C.ORDER_LINES_SQL),
    (C.rateable_lines, C.RATEABLE_LINES_SQL),
    (C.order_reviews, C.ORDER_REVIEWS_SQL),
    (C.order_lines_with_ratings, C.ORDER_LINES_WITH_RATINGS_SQL),
    (C.product_reviews, C.PRODUCT_REVIEWS_SQL),
    (C.cart_lines, C.CART_LINES_SQL),
    (C.split_by_rating_history, C.SPLIT_BY_RATING_HISTORY_SQL),
    (C.validate_products, C.VALIDATE_PRODUCTS_SQL),
    (D.seller_dashboard, D.SELLER_DASHBOARD_SQL),
    (D.customer_dashboard, D.CUSTOMER_DASHBOARD_SQL),
    (D.voucher_payment, D.VOUCHER_PAYMENT_SQL),
    (D.checkout_quotes, D.CHECKOUT_QUOTES_SQL),
    (RF.rank_history, RF.RANK_HISTORY_SQL),
    (RF.rank_change, RF.RANK_CHANGE_SQL),
    (RF.latest_snapshot, RF.LATEST_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir)


def _products(spark, rows):
    from glowcart.sources.schemas import PRODUCTS
    return spark.createDataFrame(rows, PRODUCTS)


def _product(pid, category, stock, price="10.00", **kw):
    base = dict(product_id=pid, seller_id=1, product_code=f"P{pid}", product_brand="B", product_name="N",
                product_shortname="S", product_shade="red", product_description="d",
                product_price=Decimal(price), product_image="i.png", product_category=category,
                product_stock=stock)
    base.update(kw)
    return tuple(base.values())


def test_catalog_applies_stock_rule_to_every_category(spark):
    from glowcart.operators import catalog

    df = _products(spark, [_product(1, "Foundation", 10), _product(2, "Foundation", 11), _product(3, "Bronzer", 0),
                           _product(4, "lipstick", 50), _product(5, "Lip Gloss ", 50)])
    got = [r.product_id for r in catalog.catalog_by_department(df).collect()]
    assert got == [2]


def test_search_is_literal_and_case_blind(spark):
    from glowcart.operators import catalog

    df = _products(spark, [_product(1, "Foundation", 5, product_name="Glow 50%"),
                           _product(2, "Foundation", 5, product_name="GLOWING"),
                           _product(3, "Foundation", 5, product_name="G.ow"),
                           _product(4, "Foundation", 5, product_name=None)])
    ids = lambda t: sorted(r.product_id for r in catalog.search_products(df, "product_name", t).collect())
    assert ids("glow") == [1, 2]
    assert ids("0%") == [1]
    assert ids("g.o") == [3]
    assert ids("") == [1, 2, 3, 4]
    assert set(ids("glowi")) <= set(ids("glow"))


def test_validate_products_first_failure(spark):
    from glowcart.operators import catalog

    df = _products(spark, [_product(1, "Foundation", 5), _product(2, "Foundation", 5, price="0.50"),
                           _product(3, "Foundation", 0), _product(4, "Lip gloss", 5),
                           _product(5, "Foundation", 0, product_shade=""), _product(6, "Foundation", 10000)])
    got = {r.product_id: (r.valid, r.reject_reason) for r in catalog.validate_products(df).collect()}
    assert got == {1: (True, None), 2: (False, "bad price"), 3: (False, "bad stock"), 4: (False, "bad category"),
                   5: (False, "missing field"), 6: (False, "bad stock")}


def test_rank_change_worked_cases(spark):
    from glowcart.operators import rfm

    rows = [(1, dt.date(2023, 12, 31), 2), (1, dt.date(2024, 12, 31), 5), (2, dt.date(2024, 12, 31), 2),
            (3, dt.date(2023, 12, 31), None), (3, dt.date(2024, 12, 31), 4),
            (4, dt.date(2023, 12, 31), 3), (4, dt.date(2023, 12, 31), 1), (4, dt.date(2024, 12, 31), 3)]
    df = spark.createDataFrame(rows, "customer_id long, record_date date, rfm_rank int")
    got = {r.customer_id: (r.current_rank, r.previous_rank, r.rank_diff, r.change_label)
           for r in rfm.rank_change(df).collect()}
    assert got[1] == (5, 2, -3, "Large Change")
    assert got[2] == (2, None, None, None)
    assert got[3] == (4, None, None, None)
    assert got[4] == (3, 3, 0, "No Change")


def test_voucher_rates_and_unknown_label(spark):
    from glowcart.operators import dashboards

    rows = [(1, "25% Off", Decimal("200.00"), Decimal("150.00")), (2, "25% Off", Decimal("200.00"),
            Decimal("15000.00")), (3, "Gift", Decimal("10.00"), Decimal("10.00")),
            (4, "5% Off", Decimal("0.10"), Decimal("0.10"))]
    df = spark.createDataFrame(rows, "orders_id long, voucher_applied string, orders_amount decimal(18,2), "
                                     "orders_payment decimal(18,2)")
    got = {r.orders_id: (r.expected_payment, r.matches) for r in dashboards.voucher_check(df).collect()}
    assert got[1] == (Decimal("150.00"), True)
    assert got[2] == (Decimal("150.00"), False)
    assert got[3] == (None, None)
    assert got[4] == (Decimal("0.10"), True)


def test_seller_without_orders_keeps_row(spark, tiny_dir):
    from pyspark.sql import functions as F

    from glowcart.operators import dashboards
    from glowcart.sources.tables import ShopTables

    t = ShopTables(spark, tiny_dir)
    sellers = t.sellers.unionByName(t.sellers.limit(1).withColumn("seller_id", F.lit(999999).cast("long")))
    out = dashboards.seller_dashboard(sellers, t.shop_orders, t.order_details, t.products)
    row = out.filter("seller_id = 999999").first()
    assert row.pending_count == 0 and row.completed_count == 0
    assert row.monthly_sales is None and row.latest_month is None


def test_review_pages_equal_the_whole_list(spark, small_dir):
    from pyspark.sql import functions as F

    from glowcart.operators import catalog
    from glowcart.sources.tables import ShopTables

    t = ShopTables(spark, small_dir)
    whole = {r.product_id: [tuple(x) for x in r.reviews]
             for r in catalog.product_reviews(t.products, t.ratings).collect()}
    pages = catalog.product_review_pages(t.products, t.ratings, page_size=7)
    assert pages.agg(F.max(F.size("reviews"))).first()[0] <= 7
    joined = {}
    for r in pages.orderBy("product_id", "page").collect():
        joined.setdefault(r.product_id, []).extend(tuple(x) for x in r.reviews)
    assert joined == whole
