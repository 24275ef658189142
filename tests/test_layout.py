"""Jobs give the same results on the year-partitioned copy of the tables, and year filters prune."""

from __future__ import annotations

import os

from glowcart.plans import dashboards, reporting
from glowcart.sources.layout import write_partitioned_tables
from glowcart.sources.tables import scan_table


def _same(a, b):
    from collections import Counter

    from compare import norm
    assert (Counter(norm(tuple(r)) for r in a.collect())
            == Counter(norm(tuple(r)) for r in b.select(*a.columns).collect()))


def test_partitioned_copy_gives_same_results(spark, tiny_dir, scratch):
    target = os.path.join(scratch, "tables")
    written = write_partitioned_tables(spark, tiny_dir, target)
    assert "shop_orders" in written and "order_details" in written
    assert any(p.startswith("orders_year=") for p in os.listdir(os.path.join(target, "shop_orders.parquet")))
    for job in (reporting.seller_monthly_sales, reporting.customer_units_by_brand, reporting.sales_growth,
                dashboards.seller_dashboard):
        _same(job(spark, tiny_dir), job(spark, target))


def test_year_filter_prunes_partitions(spark, tiny_dir, scratch):
    target = os.path.join(scratch, "tables")
    write_partitioned_tables(spark, tiny_dir, target)
    orders = scan_table(spark, target, "shop_orders").filter("orders_year = 2024")
    plan = orders._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "orders_year" in plan.split("PartitionFilters")[1][:200]
