"""Catalogue, order-view and validation operators (filters, lookups and joins).

Products and sellers are small dimensions next to order lines and ratings, so the
joins below are left to adaptive execution: it broadcasts a side only after
measuring it below ``spark.sql.autoBroadcastJoinThreshold`` and otherwise keeps a
sort-merge join, splitting skewed partitions (product 3 sits on a tenth of all
lines) when ``spark.sql.adaptive.skewJoin.enabled`` is on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glowcart.functions.expressions import CATEGORIES, department
from glowcart.operators.ordinals import position_within


def lookup_by_keys(table: DataFrame, keys: DataFrame, on: list[str], columns: list[str] | None = None) -> DataFrame:
    """Rows of ``table`` whose key appears in ``keys`` (a semi join), optionally projected."""
    found = table.join(keys.select(*on).distinct(), on=on, how="left_semi")
    return found.select(*columns) if columns else found


# The categories the shop's department queries applied the stock rule to; an operator
# precedence slip left the other categories unfiltered.
STOCK_RULE_CATEGORIES_AS_WRITTEN = ("Foundation", "Eyebrow", "Lipstick")


def resolve_party(rows: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Attach ``customer_id`` and ``seller_id`` to rows keyed by ``user_id``.

    An account is a customer, a seller, or neither (an administrator); both columns
    are NULL for user ids found in neither profile table.  The lowest id counts where
    several profiles share a user id.
    """
    cust = customers.groupBy("user_id").agg(F.min("customer_id").alias("customer_id"))
    sell = sellers.groupBy("user_id").agg(F.min("seller_id").alias("seller_id"))
    return rows.join(cust, "user_id", "left").join(sell, "user_id", "left")


def catalog_by_department(products: DataFrame, min_stock: int = 10, compat: bool = False) -> DataFrame:
    """Products of the face, eyes and lips departments with stock above ``min_stock``.

    With ``compat`` the stock rule applies only to Foundation, Eyebrow and Lipstick,
    as the shop's queries were written.
    """
    dep = department(F.col("product_category"))
    in_stock = F.col("product_stock") > min_stock
    if compat:
        in_stock = in_stock | ~F.col("product_category").isin(*STOCK_RULE_CATEGORIES_AS_WRITTEN)
    return (products.filter(dep.isNotNull() & in_stock)
            .select(dep.alias("department"), "product_id", "product_category", "product_brand",
                    "product_name", "product_price", "product_stock"))


SEARCH_FIELDS = ("product_name", "product_brand", "product_code")


def search_products(products: DataFrame, field: str, text: str) -> DataFrame:
    """Products whose ``field`` contains ``text`` as a literal substring, ignoring case.

    Empty text matches every product, a NULL field included.
    """
    if field not in SEARCH_FIELDS:
        raise ValueError(f"field must be one of {SEARCH_FIELDS}")
    out = products
    if text != "":
        out = products.filter(F.upper(F.col(field)).contains(F.upper(F.lit(text))))
    return out.select("product_id", "product_code", "product_brand", "product_name", "product_price",
                      "product_stock")


def seller_products(products: DataFrame, seller_id: int | None = None) -> DataFrame:
    """A seller's products whatever the stock (all sellers' when ``seller_id`` is None)."""
    return products if seller_id is None else products.filter(F.col("seller_id") == seller_id)


def seller_inventory(sellers: DataFrame, products: DataFrame, low_stock: int = 10) -> DataFrame:
    """Per seller: product count, units in stock and products at or below ``low_stock``."""
    per_seller = (products.groupBy("seller_id")
                  .agg(F.count(F.lit(1)).alias("products"),
                       F.sum("product_stock").cast("bigint").alias("stock_units"),
                       F.count(F.when(F.col("product_stock") <= low_stock, True)).alias("low_stock")))
    return (sellers.select("seller_id").join(per_seller, "seller_id", "left")
            .select("seller_id",
                    F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
                    F.coalesce("stock_units", F.lit(0)).cast("bigint").alias("stock_units"),
                    F.coalesce("low_stock", F.lit(0)).cast("bigint").alias("low_stock")))


def order_lines(details: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of existing products with today's unit price beside the stored line total."""
    prods = products.select("product_id", F.col("product_price").alias("unit_price"), "product_name",
                            "product_brand", "product_shade", "product_image")
    return details.join(prods, "product_id", "inner").select(
        "orders_id", "product_id", "orders_quantity", "orders_total_amount", "unit_price",
        "product_name", "product_brand", "product_shade", "product_image")


def rateable_lines(orders: DataFrame, details: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with order number, status and address; ``can_rate`` for Completed, unrated orders."""
    heads = orders.select("orders_id", "customer_id", "orders_no", "orders_status",
                          "orders_shipping_details", "orders_rated")
    prods = products.select("product_id", "product_name")
    lines = (details.select("orders_id", "product_id", "orders_quantity")
             .join(prods, "product_id", "inner").join(heads, "orders_id", "inner"))
    can_rate = (F.col("orders_status") == "Completed") & (F.col("orders_rated") == 0)
    return lines.select("customer_id", "orders_id", "orders_no", "orders_status", "orders_shipping_details",
                        "product_id", "product_name", "orders_quantity",
                        F.coalesce(can_rate, F.lit(False)).alias("can_rate"))


def order_reviews(ratings: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each rating with its order number and product name and brand (inner joins)."""
    heads = orders.select("orders_id", "orders_no")
    prods = products.select("product_id", "product_name", "product_brand")
    return (ratings.join(heads, "orders_id", "inner").join(prods, "product_id", "inner")
            .select("customer_id", "orders_id", "orders_no", "product_id", "product_name", "product_brand",
                    "rating_score", "rating_review", "rating_time"))


def order_lines_with_ratings(details: DataFrame, products: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each line of an existing product with each of its ratings, or one row of NULLs."""
    lines = details.join(products.select("product_id", "product_name"), "product_id", "inner")
    rated = ratings.select("orders_id", "product_id", "rating_score", "rating_review")
    return (lines.join(rated, ["orders_id", "product_id"], "left")
            .select("orders_id", "product_id", "orders_quantity", "orders_total_amount", "product_name",
                    "rating_score", "rating_review"))


REVIEW_TYPE = T.ArrayType(T.StructType([
    T.StructField("rating_time", T.DateType()),
    T.StructField("rating_score", T.IntegerType()),
    T.StructField("rating_review", T.StringType()),
]))


def product_reviews(products: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every product with all its (time, score, review) entries sorted ascending.

    Reviews are folded per product before the join, so the join carries one row per
    product.  Unreviewed products keep an empty list and a NULL mean.
    """
    per_product = (ratings.groupBy("product_id")
                   .agg(F.sort_array(F.collect_list(F.struct("rating_time", "rating_score", "rating_review")))
                        .alias("reviews"),
                        F.avg("rating_score").alias("mean_score")))
    empty = F.lit(None).cast(REVIEW_TYPE)
    joined = products.select("product_id", "product_name").join(per_product, "product_id", "left")
    reviews = F.coalesce(F.col("reviews"), F.array().cast(REVIEW_TYPE), empty)
    return joined.select("product_id", "product_name", reviews.alias("reviews"),
                         F.size(reviews).cast("int").alias("n_reviews"),
                         F.col("mean_score").cast("double").alias("mean_score"))


def product_review_pages(products: DataFrame, ratings: DataFrame, page_size: int = 100) -> DataFrame:
    """Every product's reviews in pages of at most ``page_size``, in the same order as
    ``product_reviews``.

    A product rated by a tenth of all customers would make one unbounded array;
    here each review is numbered within its product with skew-safe positions (the
    hot product's reviews are numbered by many tasks), and a page is one group of
    ``page_size`` consecutive reviews, so no row grows with the ratings table.
    Products without reviews keep one row with page 1 and an empty list.
    """
    keyed = ratings.join(products.select("product_id"), "product_id", "left_semi").select(
        "product_id", "rating_time", "rating_score", "rating_review",
        F.xxhash64("customer_id", "orders_id", "rating_time", "rating_score", "rating_review").alias("_tie"),
        F.monotonically_increasing_id().alias("_row"))
    numbered = position_within(keyed, ["product_id"],
                               [F.col("rating_time").asc(), F.col("rating_score").asc(),
                                F.col("rating_review").asc(), F.col("_tie").asc(), F.col("_row").asc()],
                               name="review_no")
    paged = numbered.withColumn("page", ((F.col("review_no") - 1) / F.lit(page_size)).cast("int") + 1)
    pages = (paged.groupBy("product_id", "page")
             .agg(F.transform(F.sort_array(F.collect_list(
                 F.struct("review_no", "rating_time", "rating_score", "rating_review"))),
                 lambda r: F.struct(r["rating_time"].alias("rating_time"), r["rating_score"].alias("rating_score"),
                                    r["rating_review"].alias("rating_review"))).alias("reviews")))
    empty = (products.select("product_id").join(pages.select("product_id"), "product_id", "left_anti")
             .select("product_id", F.lit(1).alias("page"), F.array().cast(REVIEW_TYPE).alias("reviews")))
    return pages.unionByName(empty)


def cart_lines(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Cart rows of existing products with today's unit price and display attributes."""
    prods = products.select("product_id", F.col("product_price").alias("unit_price"), "product_name",
                            "product_brand", "product_shade", "product_image")
    return carts.join(prods, "product_id", "inner").select(
        "customer_id", "product_id", "quantity", "total_price", "unit_price", "product_name",
        "product_brand", "product_shade", "product_image")


def wishlist_items(wishlist: DataFrame, products: DataFrame) -> DataFrame:
    """Wishlist entries of existing products with brand, name, price and image."""
    prods = products.select("product_id", "product_brand", "product_name", "product_price", "product_image")
    return wishlist.select("customer_id", "product_id").join(prods, "product_id", "inner").select(
        "customer_id", "product_id", "product_brand", "product_name", "product_price", "product_image")


def resolve_shade_picks(picks: DataFrame, products: DataFrame) -> DataFrame:
    """Resolve (customer_id, product_shortname) picks to the lowest product id of that short name.

    Short names repeat across products; the exact-text match takes the lowest id.
    """
    lowest = products.groupBy("product_shortname").agg(F.min("product_id").alias("product_id"))
    return (picks.select("customer_id", "product_shortname")
            .join(lowest, "product_shortname", "inner")
            .select("customer_id", "product_shortname", "product_id")
            .dropDuplicates(["customer_id", "product_id"]))


def split_by_rating_history(customers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Flag customers with any rating (and count them) to route the two recommendation branches."""
    counts = ratings.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return (customers.select("customer_id").join(counts, "customer_id", "left")
            .select("customer_id", F.col("n_ratings").isNotNull().alias("has_ratings"),
                    F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings")))


def _blank(c) -> F.Column:
    return c.isNull() | (c.cast("string") == "")


PRODUCT_REQUIRED = ("product_code", "product_brand", "product_name", "product_shortname", "product_shade",
                    "product_description", "product_price", "product_category", "product_stock")


def product_reject_reason() -> F.Column:
    """First failing rule of the product form, or NULL when the row is valid."""
    missing = F.lit(False)
    for name in PRODUCT_REQUIRED:
        missing = missing | _blank(F.col(name))
    return (F.when(missing, F.lit("missing field"))
            .when(F.col("product_price") < 1, F.lit("bad price"))
            .when(~F.col("product_stock").between(1, 9999), F.lit("bad stock"))
            .when(~F.col("product_category").isin(*CATEGORIES), F.lit("bad category")))


def validate_products(products: DataFrame) -> DataFrame:
    """One row per product with ``valid`` and the first ``reject_reason``."""
    reason = product_reject_reason()
    return products.select("product_id", reason.isNull().alias("valid"), reason.alias("reject_reason"))


NAME_PATTERN = r"^[A-Za-z0-9]"
EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+"


def signup_form_reason(*also_required: str) -> F.Column:
    """First rule that a sign-up's own fields break, or NULL; whether its address is free is not checked."""
    missing = F.lit(False)
    for name in ("name", "email", "contact", "gender", *also_required):
        missing = missing | _blank(F.col(name))
    return (F.when(missing, F.lit("missing field"))
            .when(~F.col("name").rlike(NAME_PATTERN), F.lit("bad name"))
            .when(~F.col("email").rlike(EMAIL_PATTERN), F.lit("bad email"))
            .when(~F.coalesce(F.col("confirmed"), F.lit(False)), F.lit("mismatch")))


def validate_registrations(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """First failure per sign-up: missing field, email taken, bad name, bad email, mismatch.

    ``signups`` has seq, name, email, contact, gender, role, confirmed; ``accounts``
    has user_email.  Emails compare lower-cased.  Within the batch an email is taken
    by the lowest-seq sign-up that passes every other rule; its later sign-ups fail.
    The name and email patterns anchor only at the start.
    """
    s = signups.withColumn("_email_key", F.lower(F.col("email")))
    missing = _blank(F.col("name")) | _blank(F.col("email")) | _blank(F.col("contact")) | _blank(F.col("gender"))
    bad_name = ~F.coalesce(F.col("name").rlike(NAME_PATTERN), F.lit(False))
    bad_email = ~F.coalesce(F.col("email").rlike(EMAIL_PATTERN), F.lit(False))
    mismatch = ~F.coalesce(F.col("confirmed"), F.lit(False))
    s = s.withColumn("_missing", missing).withColumn("_bad_name", bad_name) \
         .withColumn("_bad_email", bad_email).withColumn("_mismatch", mismatch)
    existing = (accounts.select(F.lower(F.col("user_email")).alias("_email_key"))
                .filter(F.col("_email_key").isNotNull()).distinct()
                .withColumn("_exists", F.lit(True)))
    s = s.join(existing, "_email_key", "left")
    clean = ~(F.col("_missing") | F.col("_bad_name") | F.col("_bad_email") | F.col("_mismatch")
              | F.coalesce(F.col("_exists"), F.lit(False)))
    first_ok = (s.filter(clean).groupBy("_email_key").agg(F.min("seq").alias("_first_ok")))
    s = s.join(first_ok, "_email_key", "left")
    taken = F.coalesce(F.col("_exists"), F.lit(False)) | F.coalesce(F.col("_first_ok") < F.col("seq"), F.lit(False))
    reason = (F.when(F.col("_missing"), F.lit("missing field"))
              .when(taken, F.lit("email taken"))
              .when(F.col("_bad_name"), F.lit("bad name"))
              .when(F.col("_bad_email"), F.lit("bad email"))
              .when(F.col("_mismatch"), F.lit("mismatch")))
    return s.select(*signups.columns, reason.isNull().alias("accepted"), reason.alias("reject_reason"))
