"""Merged customers: against SQL, and nothing lost, gained or changed by merging again."""

from __future__ import annotations

from compare import assert_same

from glowcart.plans import bookkeeping
from glowcart.sources.store import VersionedStore
from glowcart.sources.tables import ShopTables


def test_merged_customers(spark, small_dir, scratch):
    merged = bookkeeping.merge_duplicate_customers(spark, small_dir, scratch)
    assert_same(merged, bookkeeping.MERGE_DUPLICATE_CUSTOMERS_SQL, small_dir)
    assert merged.where("size(merged_ids) > 0").count() > 0

    before, after = ShopTables(spark, small_dir), VersionedStore(spark, scratch).snapshot()
    for name in ("shop_orders", "ratings", "prizes"):
        assert after.get(name).count() == before.get(name).count()
    money = [t.carts.agg({"total_price": "sum", "quantity": "sum"}).first() for t in (before, after)]
    assert money[0] == money[1]

    again = {r.customer_id: r for r in bookkeeping.merge_duplicate_customers(spark, scratch).collect()}
    first = {r.customer_id: r for r in merged.collect()}
    assert all(r.merged_ids == [] and r[2:] == first[c][2:] for c, r in again.items()) and again.keys() == first.keys()
