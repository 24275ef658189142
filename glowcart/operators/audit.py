"""Find orders that contradict the tables around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glowcart.functions.expressions import PENDING_STATUSES, voucher_payment
from glowcart.operators.sales import SUM_MONEY


def audit_orders(orders: DataFrame, lines: DataFrame, customers: DataFrame, sellers: DataFrame,
                 ratings: DataFrame) -> DataFrame:
    """One row per order and fault: ``orders_id``, ``fault``, and the ``expected`` sum where there is one.

    Lines, ratings and invoice numbers are each reduced to one row per key before they meet the
    orders, so repeated rows never repeat a fault and an order's many lines are summed map-side.
    """
    summed = lines.groupBy("orders_id").agg(F.sum("orders_total_amount").cast(SUM_MONEY).alias("_lines"),
                                            F.lit(True).alias("_has_lines"))
    rated = ratings.select("orders_id").distinct().withColumn("_has_ratings", F.lit(True))
    invoices = orders.groupBy("orders_no").agg((F.min("orders_id") < F.max("orders_id")).alias("_shared_invoice"))
    known = [table.select(key).distinct().withColumn(f"_{key}", F.lit(True))
             for table, key in ((customers, "customer_id"), (sellers, "seller_id"))]
    checked = (orders.drop("orders_shipping_details").withColumn("_header", F.lit(True))
               .join(invoices, "orders_no", "left").join(known[0], "customer_id", "left")
               .join(known[1], "seller_id", "left").join(rated, "orders_id", "left")
               .join(summed, "orders_id", "full_outer"))

    payment = voucher_payment(F.col("orders_amount"), F.col("voucher_applied")).try_cast("decimal(18,2)")
    day = F.col("orders_date")

    def fault(name: str, found: Column, expected: Column | None = None) -> Column:
        value = F.lit(None) if expected is None else expected
        return F.when(found, F.struct(F.lit(name).alias("fault"), value.cast(SUM_MONEY).alias("expected")))

    of_header = [
        fault("no lines", F.col("_has_lines").isNull()),
        fault("amount", F.col("orders_amount") != F.col("_lines"), F.col("_lines")),
        fault("payment", ~payment.eqNullSafe(F.col("orders_payment")) | payment.isNull(), payment),
        fault("customer", F.col("_customer_id").isNull()),
        fault("seller", F.col("_seller_id").isNull()),
        fault("invoice", F.col("_shared_invoice")),
        fault("status", ~F.coalesce(F.col("orders_status").isin(*PENDING_STATUSES, "Completed"), F.lit(False))),
        fault("date", ~(F.col("orders_day").eqNullSafe(F.day(day)) & F.col("orders_month").eqNullSafe(F.month(day))
                        & F.col("orders_year").eqNullSafe(F.year(day)))),
        fault("unrated", (F.col("orders_rated") == 1) & F.col("_has_ratings").isNull()),
    ]
    faults = F.when(F.col("_header").isNull(), F.array(fault("no header", F.lit(True)))).otherwise(
        F.array_compact(F.array(*of_header)))
    return checked.select("orders_id", F.explode(faults).alias("f")).select("orders_id", "f.fault", "f.expected")
