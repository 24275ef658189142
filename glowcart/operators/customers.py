"""One profile per person: customers who registered more than once are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def same_person(shoppers: DataFrame) -> DataFrame:
    """``customer_id`` and ``person``, the lowest id with the same e-mail address.

    Addresses compare in lower case without spaces at their ends; a blank one matches nobody.
    """
    ids = shoppers.where("customer_id is not null").select("customer_id", F.lower(F.trim("customer_email")).alias("address"))
    first = ids.where("address <> ''").groupBy("address").agg(F.min("customer_id").alias("first"))
    return (ids.join(first, "address", "left").groupBy("customer_id")
            .agg(F.min(F.coalesce("first", "customer_id")).alias("person")))


def move_rows(rows: DataFrame, people: DataFrame) -> DataFrame:
    """Name the person in all rows of customers that were merged into another."""
    moved = people.where("person <> customer_id")
    return (rows.join(moved, "customer_id", "left").withColumn("customer_id", F.coalesce("person", "customer_id"))
            .select(*rows.columns))


def merge_lists(rows: DataFrame, people: DataFrame) -> DataFrame:
    """Carts or wishlists with one row per person and product; quantities and totals add up.

    Rows of customers without a profile stay as they are.
    """
    named = rows.join(people, "customer_id", "left")
    amounts = [c for c in rows.columns if c not in ("customer_id", "product_id")]
    keys = named.where("person is not null").groupBy(F.col("person").alias("customer_id"), "product_id")
    merged = keys.agg(*[F.sum(c).alias(c) for c in amounts]) if amounts else keys.agg(F.lit(1)).select("customer_id", "product_id")
    return merged.select(*rows.columns).union(named.where("person is null").select(*rows.columns))


def merged_people(people: DataFrame) -> DataFrame:
    """``customer_id`` of every person and the ids merged into it, ascending."""
    others = F.collect_list(F.when(F.col("customer_id") != F.col("person"), F.col("customer_id")))
    return people.groupBy("person").agg(F.array_sort(others).alias("merged_ids")).withColumnRenamed("person", "customer_id")


def holdings(people: DataFrame, orders: DataFrame, ratings: DataFrame, prizes: DataFrame, carts: DataFrame,
             wishlist: DataFrame) -> DataFrame:
    """``people`` with the number of rows each has in the other tables and the total of its cart."""
    out = people
    for name, rows in (("orders", orders), ("ratings", ratings), ("prizes", prizes), ("cart_lines", carts), ("wishlist_items", wishlist)):
        totals = [F.sum("total_price").alias("cart_total")] if name == "cart_lines" else []
        out = out.join(rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias(name), *totals), "customer_id", "left")
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("orders", "ratings", "prizes", "cart_lines", "wishlist_items")}
    return (out.withColumns(counts | {"cart_total": F.coalesce("cart_total", F.lit(0)).cast("decimal(28,2)")})
            .select("customer_id", "merged_ids", "orders", "ratings", "prizes", "cart_lines", "cart_total", "wishlist_items"))
