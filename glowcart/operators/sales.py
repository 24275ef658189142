"""Sales reporting operators: unit mixes, monthly and daily sales, growth, order lists.

Every operator answers for all customers or all sellers in one pass.  Money stays
DECIMAL until a ratio is formed, so sums are exact and do not depend on how rows
are partitioned.  Aggregations run partial-then-final, so a seller with a third of
all orders is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glowcart.functions.expressions import PENDING_STATUSES, month_label
from glowcart.operators.ordinals import position_within

SUM_MONEY = T.DecimalType(28, 2)


def matched_lines(orders: DataFrame, details: DataFrame, products: DataFrame,
                  order_cols: list[str], product_cols: list[str]) -> DataFrame:
    """Order lines that match both their order header and a current product.

    Lines without a header or of a deleted product drop out (inner joins); repeated
    lines stay repeated.  Only the requested columns travel through the shuffles.
    """
    heads = orders.select("orders_id", *order_cols)
    prods = products.select("product_id", *product_cols)
    lines = details.select("orders_id", "product_id", "orders_quantity")
    return lines.join(prods, "product_id", "inner").join(heads, "orders_id", "inner")


def _units_by(orders: DataFrame, details: DataFrame, products: DataFrame, party: str,
              attribute: str) -> DataFrame:
    lines = matched_lines(orders, details, products, [party], [attribute])
    return (lines.groupBy(party, attribute)
            .agg(F.sum("orders_quantity").cast("bigint").alias("units")))


def customer_units_by_brand(orders: DataFrame, details: DataFrame, products: DataFrame) -> DataFrame:
    """Units each customer bought per brand; a NULL brand is its own group."""
    return _units_by(orders, details, products, "customer_id", "product_brand")


def customer_units_by_category(orders: DataFrame, details: DataFrame, products: DataFrame) -> DataFrame:
    """Units each customer bought per category, category text exactly as stored."""
    return _units_by(orders, details, products, "customer_id", "product_category")


def seller_units_by_category(orders: DataFrame, details: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per category; the seller is the order's, not the product's."""
    return _units_by(orders, details, products, "seller_id", "product_category")


def seller_units_by_brand(orders: DataFrame, details: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per brand; the seller is the order's, not the product's."""
    return _units_by(orders, details, products, "seller_id", "product_brand")


def monthly_totals(orders: DataFrame, party: str) -> DataFrame:
    """Gross amount and order count per (party, year, month) in one aggregate.

    Months without orders are absent.  Amount is ``orders_amount`` before vouchers,
    orders of any status; the count is of non-null ``orders_no`` (not distinct).
    """
    return (orders.groupBy(party, "orders_year", "orders_month")
            .agg(F.sum("orders_amount").cast(SUM_MONEY).alias("amount"),
                 F.count("orders_no").alias("order_count")))


def _with_month_position(monthly: DataFrame, party: str, compat: bool = False) -> DataFrame:
    # One row per month after aggregation, so a party's window is bounded by the calendar.
    # ``compat`` numbers months by month, then year, as the shop's spend chart did.
    order = ["orders_month", "orders_year"] if compat else ["orders_year", "orders_month"]
    w = Window.partitionBy(party).orderBy(*order)
    return (monthly.withColumn("month_label", month_label(F.col("orders_year"), F.col("orders_month")))
            .withColumn("position", F.row_number().over(w)))


def customer_monthly_spend(orders: DataFrame, compat: bool = False) -> DataFrame:
    monthly = _with_month_position(monthly_totals(orders, "customer_id"), "customer_id", compat)
    return monthly.select("customer_id", "orders_year", "orders_month", "month_label", "amount", "position")


def seller_monthly_sales(orders: DataFrame) -> DataFrame:
    monthly = _with_month_position(monthly_totals(orders, "seller_id"), "seller_id")
    return monthly.select("seller_id", "orders_year", "orders_month", "month_label",
                          F.col("amount").alias("sales"), "position")


def seller_monthly_orders(orders: DataFrame) -> DataFrame:
    return monthly_totals(orders, "seller_id").select("seller_id", "orders_year", "orders_month",
                                                      "order_count")


def seller_daily_sales(orders: DataFrame) -> DataFrame:
    """Gross sales per seller and day with orders; ``position`` numbers the days."""
    daily = (orders.groupBy("seller_id", "orders_date")
             .agg(F.sum("orders_amount").cast(SUM_MONEY).alias("sales")))
    w = Window.partitionBy("seller_id").orderBy("orders_date")
    return daily.withColumn("position", F.row_number().over(w))


def growth_pct(latest, previous) -> F.Column:
    """100 * (latest - previous) / previous, half away from zero to 2 places.

    100 when there is no previous value, NULL when the previous value is zero.
    """
    # Whole hundredths of a percent, rounded once: decimal division would round before.
    cents = T.DecimalType(38, 0)
    change, base = ((F.abs(x) * 100).cast(cents) for x in (latest - previous, previous))
    hundredths = F.call_function("div", change * 20000 + base, F.nullif(base * 2, F.lit(0).cast(cents)))
    return (F.when(previous.isNull(), F.lit(100.0))
            .when(previous == 0, F.lit(None).cast("double"))
            .otherwise(hundredths * F.signum((latest - previous).cast("double")) * F.signum(previous.cast("double")) / 100))


def _latest_two(monthly: DataFrame, value: str, compat: bool = False) -> DataFrame:
    # Newest month first; lead() reads the latest earlier month that has orders.  ``compat``
    # keeps the shop's literal order (year ascending, month descending), whose first row is
    # the last month of the earliest year.
    order = ([F.asc("orders_year"), F.desc("orders_month")] if compat
             else [F.desc("orders_year"), F.desc("orders_month")])
    w = Window.partitionBy("seller_id").orderBy(*order)
    return (monthly.withColumn("_prev", F.lead(value).over(w))
            .withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1)
            .withColumn("latest_month", month_label(F.col("orders_year"), F.col("orders_month"))))


def sales_growth(orders: DataFrame, compat: bool = False) -> DataFrame:
    """Latest month's sales per seller and the change from the previous month with orders."""
    top = _latest_two(monthly_totals(orders, "seller_id"), "amount", compat)
    return top.select("seller_id", "latest_month", F.col("amount").alias("latest_sales"),
                      F.col("_prev").alias("previous_sales"),
                      growth_pct(F.col("amount"), F.col("_prev")).alias("sales_growth_pct"))


def order_growth(orders: DataFrame, compat: bool = False) -> DataFrame:
    """Latest month's order count per seller and the change from the previous month with orders."""
    top = _latest_two(monthly_totals(orders, "seller_id"), "order_count", compat)
    return top.select("seller_id", "latest_month", F.col("order_count").alias("latest_order_count"),
                      F.col("_prev").alias("previous_order_count"),
                      growth_pct(F.col("order_count"), F.col("_prev")).alias("order_growth_pct"))


def seller_status_counts(orders: DataFrame, compat: bool = False) -> DataFrame:
    """Pending (In Progress or Shipped) and Completed order counts per seller, 0 when none.

    With ``compat`` every seller's pending count also includes all Shipped orders of
    every seller, as the shop's unparenthesised condition did; the global count is a
    one-row aggregate attached as a scalar.
    """
    completed = F.col("orders_status") == "Completed"
    if not compat:
        pending = F.col("orders_status").isin(*PENDING_STATUSES)
        return (orders.groupBy("seller_id")
                .agg(F.count(F.when(pending, F.col("orders_no"))).alias("pending_count"),
                     F.count(F.when(completed, F.col("orders_no"))).alias("completed_count")))
    shipped_all = orders.select(F.count(F.when(F.col("orders_status") == "Shipped", F.col("orders_no")))).scalar()
    own = (orders.groupBy("seller_id")
           .agg(F.count(F.when(F.col("orders_status") == "In Progress", F.col("orders_no"))).alias("_own"),
                F.count(F.when(completed, F.col("orders_no"))).alias("completed_count")))
    return own.select("seller_id", (F.col("_own") + shipped_all).alias("pending_count"), "completed_count")


def _newest_first():
    return [F.col("orders_date").desc(), F.col("orders_id").desc()]


def completed_orders(orders: DataFrame, seller_id: int | None = None) -> DataFrame:
    """Each seller's Completed orders numbered newest first (skew-safe positions)."""
    done = orders.filter(F.col("orders_status") == "Completed")
    if seller_id is not None:
        done = done.filter(F.col("seller_id") == seller_id)
    done = done.select(
        "seller_id", "orders_id", "orders_no", "customer_id", "orders_date", "orders_amount",
        "orders_payment")
    return position_within(done, ["seller_id"], _newest_first())


def pending_orders(orders: DataFrame, seller_id: int | None = None, compat: bool = False) -> DataFrame:
    """Each seller's own In Progress or Shipped orders numbered newest first.

    ``seller_id`` limits the list to one seller.  ``compat`` (which needs a
    ``seller_id``) shows that seller its own In Progress orders plus every Shipped
    order of any seller, as the shop's query did.
    """
    cols = ["orders_id", "orders_no", "customer_id", "orders_date", "orders_status", "orders_shipping_details"]
    if compat:
        if seller_id is None:
            raise ValueError("compat mode lists one seller's view; pass seller_id")
        own = (F.col("orders_status") == "In Progress") & (F.col("seller_id") == seller_id)
        view = orders.filter(own | (F.col("orders_status") == "Shipped")).select(
            F.lit(seller_id).cast("long").alias("seller_id"), *cols)
        return position_within(view, ["seller_id"], _newest_first())
    pend = orders.filter(F.col("orders_status").isin(*PENDING_STATUSES))
    if seller_id is not None:
        pend = pend.filter(F.col("seller_id") == seller_id)
    return position_within(pend.select("seller_id", *cols), ["seller_id"], _newest_first())


def purchase_history(orders: DataFrame) -> DataFrame:
    """Every order per customer newest first, bucketed pending or completed, with the rated flag."""
    bucket = (F.when(F.col("orders_status").isin(*PENDING_STATUSES), F.lit("pending"))
              .when(F.col("orders_status") == "Completed", F.lit("completed")))
    hist = orders.select("customer_id", "orders_id", "orders_no", "orders_date", "orders_status",
                         bucket.alias("bucket"), F.col("orders_rated").alias("rated"))
    return position_within(hist, ["customer_id"], _newest_first())


def best_sellers(details: DataFrame, n: int = 3) -> DataFrame:
    """The n products with most units ordered; ties to the lower id.

    The order-by-limit runs as a per-partition top-n followed by a final top-n, so
    only n rows per partition cross the last exchange.
    """
    totals = (details.groupBy("product_id")
              .agg(F.sum("orders_quantity").cast("bigint").alias("total_units")))
    top = totals.orderBy(F.desc("total_units"), F.asc("product_id")).limit(n)
    w = Window.orderBy(F.desc("total_units"), F.asc("product_id"))
    return top.withColumn("position", F.row_number().over(w))


def cart_totals(carts: DataFrame) -> DataFrame:
    """Sum of stored line totals, line count and units per customer cart."""
    return (carts.groupBy("customer_id")
            .agg(F.sum("total_price").cast(SUM_MONEY).alias("cart_total"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("bigint").alias("units")))


def vouchers_held(prizes: DataFrame) -> DataFrame:
    """Distinct voucher labels per customer among ``prizes``; ``held`` counts the prize rows."""
    return (prizes.groupBy("customer_id", "prize_description")
            .agg(F.count(F.lit(1)).alias("held")))


def available_vouchers(prizes: DataFrame, as_of) -> DataFrame:
    """Distinct voucher labels each customer won on ``as_of``; other days have lapsed."""
    return vouchers_held(prizes.filter(F.col("gameplay_date") == F.lit(as_of).cast("date")))


def approx_distinct_buyers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per seller and month.

    Sketches merge map-side, so memory per group is fixed (about 12 KB at
    rsd=0.01) however many orders a month holds.
    """
    return (orders.groupBy("seller_id", "orders_year", "orders_month")
            .agg(F.greatest(F.approx_count_distinct("customer_id", rsd), F.lit(1)).cast("bigint")
                 .alias("buyers")))


def approx_order_amount_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of order amount per seller (rank error <= n/accuracy)."""
    q = F.percentile_approx(F.col("orders_amount").cast("double"), [0.5, 0.9], accuracy)
    return (orders.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("n_orders"), q.alias("_q"))
            .select("seller_id", "n_orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))
