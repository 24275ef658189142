"""CSV readers, party resolution and the versioned store."""

from __future__ import annotations

import os

import pytest

from glowcart.operators.catalog import resolve_party
from glowcart.plans.dashboards import seller_dashboard
from glowcart.plans.ingest import ingest_rfm_upload
from glowcart.sources.store import VersionedStore, create_once
from glowcart.sources.tables import ShopTables


def test_resolve_party(spark):
    rows = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    customers = spark.createDataFrame([(10, 1)], "customer_id long, user_id long")
    sellers = spark.createDataFrame([(20, 2)], "seller_id long, user_id long")
    got = {r.user_id: (r.customer_id, r.seller_id) for r in resolve_party(rows, customers, sellers).collect()}
    assert got == {1: (10, None), 2: (None, 20), 3: (None, None)}


def test_versioned_store_publishes_together(spark, scratch):
    store = VersionedStore(spark, os.path.join(scratch, "store"))
    a = spark.createDataFrame([(1,)], "x long")
    store.publish({"t": a, "u": a})
    store.publish({"t": spark.createDataFrame([(2,), (3,)], "x long")})
    assert sorted(r.x for r in store.read("t").collect()) == [2, 3]
    assert [r.x for r in store.read("u").collect()] == [1]


def test_store_appends_keep_earlier_batches(spark, scratch):
    store = VersionedStore(spark, os.path.join(scratch, "appends"))

    def numbers(*values):
        return spark.createDataFrame([(v,) for v in values], "x long")

    first = store.publish({"state": numbers(1)}, {"log": numbers(1, 2)}, batch="monday")
    second = store.publish({"state": numbers(2)}, {"log": numbers(2, 3)}, batch="tuesday")
    assert first < second
    assert store.publish({"state": numbers(9)}, {"log": numbers(9)}, batch="monday") == first
    assert sorted(r.x for r in store.read("log").collect()) == [1, 2, 2, 3]
    assert sorted(r.x for r in store.read("log", version=second).collect()) == [2, 3]
    assert [r.x for r in store.read("state").collect()] == [2]
    store.publish({"log": numbers(7)})
    store.publish({}, {"log": numbers(8)})
    assert sorted(r.x for r in store.read("log").collect()) == [7, 8]
    with pytest.raises(KeyError):
        store.read("missing")


def test_uploads_and_dashboards_reach_their_tables(spark, scratch, tiny_dir):
    root = os.path.join(scratch, "jobs")
    store = VersionedStore(spark, root)
    loaded = ingest_rfm_upload(spark, tiny_dir, root, batch="first").count()
    ingest_rfm_upload(spark, tiny_dir, root, batch="first")
    before = ShopTables(spark, tiny_dir).rfm_snapshots.count()
    assert store.read("rfm_snapshots").count() - before == loaded > 0
    assert ingest_rfm_upload(spark, tiny_dir, root).count() == loaded
    assert store.read("rfm_snapshots").count() - before == 2 * loaded
    shown = seller_dashboard(spark, tiny_dir, root)
    assert sorted(map(str, store.read("seller_dashboard").collect())) == sorted(map(str, shown.collect())) != []
