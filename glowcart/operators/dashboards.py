"""Composite per-seller and per-customer dashboards and checkout quotes.

Each panel is an aggregate keyed by the seller or customer; panels are left-joined
to the party table, so a party with no input for a panel keeps its row with a NULL
panel.  All panels are keyed the same way, so the joins line up on one hash
partitioning of the key.  Arrays hold one element per category, brand or month,
so their size is bounded by the catalogue and the calendar, not by order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glowcart.functions.expressions import (PENDING_STATUSES, change_label, labelled_series, month_label,
                                            shipping_label, voucher_payment)
from glowcart.operators import rfm, sales

SUM_MONEY = sales.SUM_MONEY


def _mix(units: DataFrame, party: str, attribute: str, name: str) -> DataFrame:
    return units.groupBy(party).agg(labelled_series(F.col(attribute), F.col("units")).alias(name))


def _monthly_series(monthly: DataFrame, party: str, name: str) -> DataFrame:
    label = month_label(F.col("orders_year"), F.col("orders_month"))
    return monthly.groupBy(party).agg(
        labelled_series(label, F.col("amount"), order=[F.col("orders_year"), F.col("orders_month")]).alias(name))


def _unit_mixes(lines: DataFrame, party: str, attributes: dict[str, str]) -> DataFrame:
    """Units per (party, attribute value) for several attributes in one aggregate, folded into arrays.

    Each line is exploded once per attribute, so the join feeding ``lines`` runs once
    for all panels; partial aggregation collapses the copies before the shuffle.
    """
    tagged = lines.select(party, "orders_quantity", F.explode(F.array(*[
        F.struct(F.lit(panel).alias("panel"), F.col(column).alias("label"))
        for panel, column in attributes.items()])).alias("m"))
    units = (tagged.groupBy(party, F.col("m.panel").alias("panel"), F.col("m.label").alias("label"))
             .agg(F.sum("orders_quantity").cast("bigint").alias("units")))
    return units.groupBy(party).agg(*[
        labelled_series(F.col("label"), F.col("units"), where=F.col("panel") == panel).alias(panel)
        for panel in attributes])


def seller_months(orders: DataFrame) -> DataFrame:
    """Sales, order counts and status counts per seller and month; sums of such tables are such tables."""
    pending = F.col("orders_status").isin(*PENDING_STATUSES)
    completed = F.col("orders_status") == "Completed"
    return (orders.groupBy("seller_id", "orders_year", "orders_month")
            .agg(F.sum("orders_amount").cast(SUM_MONEY).alias("amount"),
                 F.count("orders_no").alias("order_count"),
                 F.count(F.when(pending, F.col("orders_no"))).alias("_pending"),
                 F.count(F.when(completed, F.col("orders_no"))).alias("_completed")))


def seller_products(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Units per seller and product."""
    return (details.select("orders_id", "product_id", "orders_quantity").join(orders.select("orders_id", "seller_id"), "orders_id")
            .groupBy("seller_id", "product_id").agg(F.sum("orders_quantity").cast("bigint").alias("orders_quantity")))


def added_up(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """The sums of two tables of totals."""
    values = [c for c in old.columns if c not in keys]
    return old.unionByName(new).groupBy(*keys).agg(*[F.sum(c).cast(old.schema[c].dataType).alias(c) for c in values])


def seller_dashboard(sellers: DataFrame, orders: DataFrame, details: DataFrame, products: DataFrame) -> DataFrame:
    """One row per seller: growth figures, status counts, unit mixes and the monthly series."""
    return dashboard_of_totals(sellers, seller_months(orders), seller_products(orders, details), products)


def dashboard_of_totals(sellers: DataFrame, monthly: DataFrame, sold: DataFrame, products: DataFrame) -> DataFrame:
    """The sellers' dashboard from ``seller_months`` and ``seller_products``.

    The growth figures, the monthly series and the seller totals all derive from the months; the units
    per product, joined with the products as they are now, feed both unit mixes.
    """
    w = Window.partitionBy("seller_id").orderBy(F.desc("orders_year"), F.desc("orders_month"))
    latest = (monthly.withColumn("_prev_amount", F.lead("amount").over(w))
              .withColumn("_prev_count", F.lead("order_count").over(w))
              .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
              .select("seller_id",
                      month_label(F.col("orders_year"), F.col("orders_month")).alias("latest_month"),
                      F.col("amount").alias("latest_sales"),
                      sales.growth_pct(F.col("amount"), F.col("_prev_amount")).alias("sales_growth_pct"),
                      F.col("order_count").alias("latest_order_count"),
                      sales.growth_pct(F.col("order_count"), F.col("_prev_count")).alias("order_growth_pct")))
    label = month_label(F.col("orders_year"), F.col("orders_month"))
    totals = monthly.groupBy("seller_id").agg(
        F.sum("_pending").alias("pending_count"), F.sum("_completed").alias("completed_count"),
        labelled_series(label, F.col("amount"), order=[F.col("orders_year"), F.col("orders_month")])
        .alias("monthly_sales"))
    lines = sold.join(products.select("product_id", "product_category", "product_brand"), "product_id")
    mixes = _unit_mixes(lines, "seller_id", {"units_by_category": "product_category",
                                             "units_by_brand": "product_brand"})
    out = sellers.select("seller_id")
    for panel in (latest, totals, mixes):
        out = out.join(panel, "seller_id", "left")
    return out.select("seller_id", "latest_month", "latest_sales", "sales_growth_pct", "latest_order_count",
                      "order_growth_pct",
                      F.coalesce("pending_count", F.lit(0)).cast("bigint").alias("pending_count"),
                      F.coalesce("completed_count", F.lit(0)).cast("bigint").alias("completed_count"),
                      "units_by_category", "units_by_brand", "monthly_sales")


def customer_dashboard(customers: DataFrame, orders: DataFrame, details: DataFrame, products: DataFrame,
                       snapshots: DataFrame) -> DataFrame:
    """One row per customer: unit mixes, monthly spend, rank change and rank history."""
    lines = sales.matched_lines(orders, details, products, ["customer_id"], ["product_category", "product_brand"])
    mixes = _unit_mixes(lines, "customer_id", {"units_by_brand": "product_brand",
                                               "units_by_category": "product_category"})
    spend = _monthly_series(sales.monthly_totals(orders, "customer_id"), "customer_id", "monthly_spend")
    reduced = rfm.reduced_ranks(snapshots)
    w = Window.partitionBy("customer_id").orderBy(F.desc("record_date"))
    change = (reduced.withColumn("previous_rank", F.lead("rfm_rank").over(w))
              .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
              .select("customer_id", F.col("rfm_rank").alias("current_rank"), "previous_rank"))
    diff = (F.col("previous_rank") - F.col("current_rank")).cast("int")
    change = change.select("*", diff.alias("rank_diff"), change_label(diff).alias("change_label"))
    history = (reduced.groupBy("customer_id")
               .agg(F.transform(F.sort_array(F.collect_list(F.struct("record_date", "rfm_rank"))),
                                lambda s: F.struct(s["record_date"].alias("record_date"),
                                                   s["rfm_rank"].alias("rfm_rank"))).alias("rank_history")))
    out = customers.select("customer_id")
    for panel in (mixes, spend, change, history):
        out = out.join(panel, "customer_id", "left")
    return out.select("customer_id", "units_by_brand", "units_by_category", "monthly_spend", "current_rank",
                      "previous_rank", "rank_diff", "change_label", "rank_history")


def voucher_check(orders: DataFrame, compat: bool = False) -> DataFrame:
    """Recompute each order's payment from amount and voucher; flag stored payments that differ.

    With ``compat`` 25% Off is recomputed with the server's multiplier of 75.
    """
    expected = voucher_payment(F.col("orders_amount"), F.col("voucher_applied"), compat=compat).try_cast(
        "decimal(18,2)")
    return orders.select("orders_id", "voucher_applied", "orders_amount", "orders_payment",
                         expected.alias("expected_payment"),
                         (expected == F.col("orders_payment")).alias("matches"))


def checkout_quotes(customers: DataFrame, carts: DataFrame, prizes_on_day: DataFrame) -> DataFrame:
    """Per customer with a cart: total, default address, and the payment under each usable voucher.

    ``prizes_on_day`` holds the prizes won on the checkout day; 'No Voucher' is always offered.
    """
    totals = sales.cart_totals(carts).select("customer_id", "cart_total")
    held = prizes_on_day.select("customer_id", F.col("prize_description").alias("voucher")).distinct()
    options = (totals.select("customer_id", F.lit("No Voucher").alias("voucher"))
               .unionByName(held.join(totals.select("customer_id"), "customer_id", "left_semi")))
    address = customers.select(
        "customer_id",
        shipping_label(F.col("customer_name"), F.col("customer_contact"), F.col("customer_add1"),
                       F.col("customer_add2"), F.col("customer_postal"), F.col("customer_city"),
                       F.col("customer_state")).alias("address"))
    quotes = options.distinct().join(totals, "customer_id", "inner").join(address, "customer_id", "left")
    return quotes.select("customer_id", "voucher", "cart_total",
                         voucher_payment(F.col("cart_total"), F.col("voucher")).cast(SUM_MONEY).alias("payment"),
                         "address")


def customer_profile_report(customers: DataFrame, orders: DataFrame, details: DataFrame, products: DataFrame,
                            scored_snapshots: DataFrame) -> DataFrame:
    """A seller's view of every customer in one row: profile, order summary, rank and spend panels.

    ``scored_snapshots`` should already carry the fresh rank of each customer's
    newest snapshot, so the rank change compares that fresh rank with the one before.
    Order lists are summarised (counts and dates) rather than folded into arrays, so
    the row size does not grow with a heavy buyer's order count.
    """
    profile = customers.select(
        "customer_id", "customer_name", "customer_email", "customer_contact", "customer_gender",
        shipping_label(F.col("customer_add1"), F.col("customer_add2"), F.col("customer_postal"),
                       F.col("customer_city"), F.col("customer_state")).alias("address"))
    pending = F.col("orders_status").isin("In Progress", "Shipped")
    summary = orders.groupBy("customer_id").agg(
        F.count(F.when(pending, True)).alias("pending_orders"),
        F.count(F.when(F.col("orders_status") == "Completed", True)).alias("completed_orders"),
        F.count(F.when((F.col("orders_status") == "Completed") & (F.col("orders_rated") == 0), True))
        .alias("unrated_orders"),
        F.max("orders_date").alias("last_order_date"))
    lines = sales.matched_lines(orders, details, products, ["customer_id"], ["product_category"])
    by_cat = _mix(lines.groupBy("customer_id", "product_category")
                  .agg(F.sum("orders_quantity").cast("bigint").alias("units")),
                  "customer_id", "product_category", "units_by_category")
    spend = _monthly_series(sales.monthly_totals(orders, "customer_id"), "customer_id", "monthly_spend")
    change = rfm.rank_change(scored_snapshots).select("customer_id", "current_rank", "previous_rank", "rank_diff",
                                                      "change_label")
    history = (rfm.reduced_ranks(scored_snapshots).groupBy("customer_id")
               .agg(F.transform(F.sort_array(F.collect_list(F.struct("record_date", "rfm_rank"))),
                                lambda s: F.struct(s["record_date"].alias("record_date"),
                                                   s["rfm_rank"].alias("rfm_rank"))).alias("rank_history")))
    out = profile
    for panel in (summary, by_cat, spend, change, history):
        out = out.join(panel, "customer_id", "left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("pending_orders", "completed_orders", "unrated_orders")]
    return out.select("customer_id", "customer_name", "customer_email", "customer_contact", "customer_gender",
                      "address", *counts, "last_order_date", "current_rank", "previous_rank", "rank_diff",
                      "change_label", "rank_history", "units_by_category", "monthly_spend")
