"""Catalogue and order-view jobs over the shop tables under ``root``, with SQL checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glowcart.operators import catalog
from glowcart.plans.common import tables

CATALOG_BY_DEPARTMENT_SQL = """
SELECT CASE WHEN product_category IN ('Foundation', 'Concealer', 'Moisturizer', 'Bronzer') THEN 'face'
            WHEN product_category IN ('Eyebrow', 'Eyeshadow', 'Eyeliner', 'Eye Primer', 'Mascara') THEN 'eyes'
            WHEN product_category IN ('Lipstick', 'Lip Balm', 'Lip Gloss') THEN 'lips' END AS department,
       product_id, product_category, product_brand, product_name, product_price, product_stock
FROM products
WHERE department IS NOT NULL AND product_stock > 10
"""


def catalog_by_department(spark: SparkSession, root: str, min_stock: int = 10, compat: bool = False) -> DataFrame:
    """Products on sale in the face, eyes and lips departments (stock above 10)."""
    return catalog.catalog_by_department(tables(spark, root).products, min_stock, compat=compat)


SEARCH_PRODUCTS_SQL = """
SELECT product_id, product_code, product_brand, product_name, product_price, product_stock
FROM products WHERE contains(upper(product_name), upper('GLOW'))
"""


def search_products(spark: SparkSession, root: str, field: str = "product_name", text: str = "GLOW") -> DataFrame:
    """Case-insensitive literal search of one product field (by default names containing 'GLOW')."""
    return catalog.search_products(tables(spark, root).products, field, text)


SELLER_INVENTORY_SQL = """
SELECT s.seller_id,
       CAST(count(p.product_id) AS BIGINT) AS products,
       CAST(coalesce(sum(p.product_stock), 0) AS BIGINT) AS stock_units,
       CAST(count(p.product_id) FILTER (WHERE p.product_stock <= 10) AS BIGINT) AS low_stock
FROM sellers s LEFT JOIN products p ON p.seller_id = s.seller_id
GROUP BY s.seller_id
"""


def seller_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Each seller's product count, units in stock and low-stock count."""
    t = tables(spark, root)
    return catalog.seller_inventory(t.sellers, t.products)


ORDER_LINES_SQL = """
SELECT d.orders_id, d.product_id, d.orders_quantity, d.orders_total_amount, p.product_price AS unit_price,
       p.product_name, p.product_brand, p.product_shade, p.product_image
FROM order_details d JOIN products p ON p.product_id = d.product_id
"""


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines of existing products with today's unit price beside the stored total."""
    t = tables(spark, root)
    return catalog.order_lines(t.order_details, t.products)


RATEABLE_LINES_SQL = """
SELECT o.customer_id, d.orders_id, o.orders_no, o.orders_status, o.orders_shipping_details, d.product_id,
       p.product_name, d.orders_quantity,
       coalesce(o.orders_status = 'Completed' AND o.orders_rated = 0, false) AS can_rate
FROM order_details d
JOIN shop_orders o ON o.orders_id = d.orders_id
JOIN products p ON p.product_id = d.product_id
"""


def rateable_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with order number, status and address, flagged when rateable."""
    t = tables(spark, root)
    return catalog.rateable_lines(t.shop_orders, t.order_details, t.products)


ORDER_REVIEWS_SQL = """
SELECT r.customer_id, r.orders_id, o.orders_no, r.product_id, p.product_name, p.product_brand,
       r.rating_score, r.rating_review, r.rating_time
FROM ratings r
JOIN shop_orders o ON o.orders_id = r.orders_id
JOIN products p ON p.product_id = r.product_id
"""


def order_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Each rating with its order number and product name and brand."""
    t = tables(spark, root)
    return catalog.order_reviews(t.ratings, t.shop_orders, t.products)


ORDER_LINES_WITH_RATINGS_SQL = """
SELECT d.orders_id, d.product_id, d.orders_quantity, d.orders_total_amount, p.product_name,
       r.rating_score, r.rating_review
FROM order_details d
JOIN products p ON p.product_id = d.product_id
LEFT JOIN ratings r ON r.orders_id = d.orders_id AND r.product_id = d.product_id
"""


def order_lines_with_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Each order line with its ratings, if any."""
    t = tables(spark, root)
    return catalog.order_lines_with_ratings(t.order_details, t.products, t.ratings)


PRODUCT_REVIEWS_SQL = """
WITH r AS (
  SELECT product_id,
         list({'rating_time': rating_time, 'rating_score': rating_score, 'rating_review': rating_review}
              ORDER BY rating_time, rating_score, encode(rating_review)) AS reviews,
         avg(rating_score) AS mean_score
  FROM ratings GROUP BY product_id
)
SELECT p.product_id, p.product_name, coalesce(r.reviews, []) AS reviews,
       CAST(coalesce(len(r.reviews), 0) AS INTEGER) AS n_reviews, CAST(r.mean_score AS DOUBLE) AS mean_score
FROM products p LEFT JOIN r ON r.product_id = p.product_id
"""


def product_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every product with all its reviews as an ordered list."""
    t = tables(spark, root)
    return catalog.product_reviews(t.products, t.ratings)


CART_LINES_SQL = """
SELECT c.customer_id, c.product_id, c.quantity, c.total_price, p.product_price AS unit_price,
       p.product_name, p.product_brand, p.product_shade, p.product_image
FROM carts c JOIN products p ON p.product_id = c.product_id
"""


def cart_lines(spark: SparkSession, root: str) -> DataFrame:
    """Cart rows with product attributes for display."""
    t = tables(spark, root)
    return catalog.cart_lines(t.carts, t.products)


SPLIT_BY_RATING_HISTORY_SQL = """
SELECT s.customer_id, r.n IS NOT NULL AS has_ratings, CAST(coalesce(r.n, 0) AS BIGINT) AS n_ratings
FROM shoppers s
LEFT JOIN (SELECT customer_id, count(*) AS n FROM ratings GROUP BY customer_id) r
  ON r.customer_id = s.customer_id
"""


def split_by_rating_history(spark: SparkSession, root: str) -> DataFrame:
    """Customers with and without ratings, for the two recommendation branches."""
    t = tables(spark, root)
    return catalog.split_by_rating_history(t.shoppers, t.ratings)


VALIDATE_PRODUCTS_SQL = """
SELECT product_id, reason IS NULL AS valid, reason AS reject_reason
FROM (
  SELECT product_id,
    CASE WHEN product_code IS NULL OR product_code = '' OR product_brand IS NULL OR product_brand = ''
              OR product_name IS NULL OR product_name = '' OR product_shortname IS NULL
              OR product_shortname = '' OR product_shade IS NULL OR product_shade = ''
              OR product_description IS NULL OR product_description = '' OR product_price IS NULL
              OR product_category IS NULL OR product_category = '' OR product_stock IS NULL
           THEN 'missing field'
         WHEN product_price < 1 THEN 'bad price'
         WHEN product_stock NOT BETWEEN 1 AND 9999 THEN 'bad stock'
         WHEN product_category NOT IN ('Foundation', 'Concealer', 'Moisturizer', 'Bronzer', 'Eyebrow',
              'Eyeshadow', 'Eyeliner', 'Eye Primer', 'Mascara', 'Lipstick', 'Lip Balm', 'Lip Gloss')
           THEN 'bad category' END AS reason
  FROM products)
"""


def validate_products(spark: SparkSession, root: str) -> DataFrame:
    """Each product checked against the product form's rules, with the first failing reason."""
    return catalog.validate_products(tables(spark, root).products)


PRODUCT_REVIEW_PAGES_SQL = """
WITH r AS (
  SELECT r.product_id, r.rating_time, r.rating_score, r.rating_review,
         row_number() OVER (PARTITION BY r.product_id
                            ORDER BY r.rating_time, r.rating_score, encode(r.rating_review)) AS n
  FROM ratings r WHERE r.product_id IN (SELECT product_id FROM products)),
pages AS (
  SELECT product_id, CAST((n - 1) // 100 + 1 AS INTEGER) AS page,
         list({'rating_time': rating_time, 'rating_score': rating_score, 'rating_review': rating_review} ORDER BY n)
             AS reviews
  FROM r GROUP BY product_id, (n - 1) // 100 + 1)
SELECT product_id, page, reviews FROM pages
UNION ALL
SELECT p.product_id, 1, [] FROM products p WHERE p.product_id NOT IN (SELECT product_id FROM ratings)
"""


def product_review_pages(spark: SparkSession, root: str, page_size: int = 100) -> DataFrame:
    """Every product's reviews in pages of at most 100, ordered as product_reviews orders them."""
    t = tables(spark, root)
    return catalog.product_review_pages(t.products, t.ratings, page_size)


WISHLIST_ITEMS_SQL = """
SELECT w.customer_id, w.product_id, p.product_brand, p.product_name, p.product_price, p.product_image
FROM wishlist w JOIN products p USING (product_id)
"""


def wishlist_items(spark: SparkSession, root: str) -> DataFrame:
    """Wishlist entries of products that still exist, with brand, name, price and image."""
    t = tables(spark, root)
    return catalog.wishlist_items(t.wishlist, t.products)


RESOLVE_PARTY_SQL = """
SELECT user_id, (SELECT min(customer_id) FROM shoppers s WHERE s.user_id = a.user_id) AS customer_id,
       (SELECT min(seller_id) FROM sellers s WHERE s.user_id = a.user_id) AS seller_id
FROM (SELECT user_id FROM shoppers UNION SELECT user_id FROM sellers UNION SELECT user_id FROM spins) a
"""


def resolve_party(spark: SparkSession, root: str) -> DataFrame:
    """The customer or seller behind every account that has a profile or played the wheel."""
    t = tables(spark, root)
    accounts = (t.shoppers.select("user_id").union(t.sellers.select("user_id")).union(t.spins.select("user_id"))
                .where("user_id is not null").distinct())
    return catalog.resolve_party(accounts, t.shoppers, t.sellers)
