"""Jobs that follow one another on live tables, and jobs that publish to them at the same time."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from glowcart.plans import bookkeeping, classification, ingest, reporting, rfm
from glowcart.sources import store as stores
from glowcart.sources.store import VersionedStore
from glowcart.sources.tables import ShopTables


def test_one_writer_creates_a_file(spark, scratch):
    path = os.path.join(scratch, "log", "1.json")
    with ThreadPoolExecutor(8) as pool:
        done = list(pool.map(lambda n: stores.create_once(spark, path, f"writer {n}"), range(8)))
    with open(path, encoding="utf-8") as file:
        assert done.count(True) == 1 and file.read() == f"writer {done.index(True)}"
    assert os.listdir(os.path.dirname(path)) == ["1.json"]


def test_renames_keep_what_is_there(spark, scratch):
    path = f"file://{scratch}/2.json"
    assert stores._rename_once(spark, f"{path}.a", path, "first")
    assert not stores._rename_once(spark, f"{path}.b", path, "second")
    assert [r.value for r in spark.read.text(path).collect()] == ["first"]


def test_publishers_at_the_same_time_lose_nothing(spark, scratch):
    store = VersionedStore(spark, scratch)
    store.publish({"total": spark.createDataFrame([(0,)], "n long")})

    def add(n: int) -> str:
        def change(now):
            total = now.get("total").first()[0]
            return {"total": spark.createDataFrame([(total + n,)], "n long")}, {"log": spark.createDataFrame([(total, n)], "before long, n long")}
        return VersionedStore(spark, scratch).update(change)

    with ThreadPoolExecutor(4) as pool:
        versions = list(pool.map(add, [1, 10, 100, 1000]))
    assert len(set(versions)) == 4 and store.read("total").first()[0] == 1111
    log = sorted((r.before, r.n) for r in store.read("log").collect())
    assert [before for before, _ in log] == [sum(n for _, n in log[:i]) for i in range(4)]


def test_a_named_batch_lands_once_from_two_publishers(spark, scratch):
    row = spark.createDataFrame([(1,)], "x long")
    with ThreadPoolExecutor(2) as pool:
        versions = set(pool.map(lambda _: VersionedStore(spark, scratch).publish({}, {"t": row}, batch="monday"), range(2)))
    assert len(versions) == 1 and VersionedStore(spark, scratch).read("t").count() == 1


def test_snapshots_do_not_change(spark, scratch):
    store = VersionedStore(spark, scratch)
    store.publish({"t": spark.createDataFrame([(1,)], "x long")})
    before = store.snapshot()
    store.publish({}, {"t": spark.createDataFrame([(2,)], "x long")})
    assert (before.get("t").count(), store.read("t").count()) == (1, 2)
    with pytest.raises(AttributeError):
        before.unknown


def test_ingest_build_score_and_report_follow_each_other(spark, tiny_dir, scratch):
    live = VersionedStore(spark, scratch).start_from(tiny_dir)
    assert live.start_from(tiny_dir).snapshot().version == f"{1:014d}"
    known = ShopTables(spark, tiny_dir).rfm_snapshots.count()
    loaded = ingest.ingest_rfm_upload(spark, scratch).count()
    day = dt.date(2027, 6, 30)
    built = rfm.build_rfm_snapshot(spark, scratch, as_of=day).count()
    scored = classification.score_rfm_snapshots(spark, scratch)
    assert scored.count() == live.read("rfm_snapshots").count() == known + loaded + built
    changes = rfm.rank_change(spark, scratch)
    newest = changes.where(F.col("latest_date") == day)
    assert newest.count() == built and newest.where("current_rank is null").count() == 0
    assert rfm.rank_change(spark, tiny_dir).where(F.col("latest_date") == day).count() == 0


def test_a_second_run_issues_prizes_for_new_spins_only(spark, tiny_dir, scratch):
    store = VersionedStore(spark, scratch)
    first = bookkeeping.issue_prizes(spark, tiny_dir, scratch).count()
    assert first > 0 and bookkeeping.issue_prizes(spark, tiny_dir, scratch).count() == 0
    user = store.snapshot().shoppers.select("user_id").first()[0]
    spin = spark.createDataFrame([(10 ** 9, user, dt.datetime(2025, 2, 1, 12), 100.0)], "spin_id long, user_id long, spin_ts timestamp, degrees double")
    store.publish({}, {"spins": spin})
    assert [r.spin_id for r in bookkeeping.issue_prizes(spark, scratch).collect()] == [10 ** 9]
    prizes = store.read("prizes")
    assert prizes.count() == ShopTables(spark, tiny_dir).prizes.count() + first + 1
    assert prizes.select("prize_id").distinct().count() == prizes.count()


def test_quarterly_ranks(spark, tiny_dir, scratch):
    rows = classification.track_quarterly_ranks(spark, tiny_dir, quarters=3, store_root=scratch).collect()
    assert {r.record_date for r in rows} == {dt.date(2023, 3, 31), dt.date(2023, 6, 30), dt.date(2023, 9, 30)}
    rank = {(r.customer_id, r.record_date): r.rfm_rank for r in rows}
    assert len(rank) == len(rows) and set(rank.values()) <= {1, 2, 3, 4, 5}
    before = {dt.date(2023, 6, 30): dt.date(2023, 3, 31), dt.date(2023, 9, 30): dt.date(2023, 6, 30)}
    for r in rows:
        assert r.previous_rank == rank.get((r.customer_id, before.get(r.record_date)))
        assert r.rank_diff == (None if r.previous_rank is None else r.previous_rank - r.rfm_rank)
    again = classification.track_quarterly_ranks(spark, tiny_dir, quarters=4, store_root=scratch)
    assert again.where("record_date <= date'2023-09-30'").count() == len(rows) < again.count()


def test_best_sellers_of_all_periods_match_sql(spark, small_dir):
    assert_same(reporting.best_sellers_by_period(spark, small_dir), reporting.BEST_SELLERS_BY_PERIOD_SQL, small_dir)
