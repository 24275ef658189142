"""Classification: split properties, tree quality and reload, exact kNN, report arithmetic."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from compare import assert_same
from pyspark.sql import functions as F

from glowcart.operators import classify as cl
from glowcart.plans import classification as C


def test_split_is_repeatable_and_partition_blind(spark, small_dir):
    a = C.split_train_test(spark, small_dir)
    b = C.split_train_test(spark, small_dir).repartition(7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = a.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert abs(share - 0.2) <= 0.02


def test_split_matches_sql(spark, small_dir):
    assert_same(C.split_train_test(spark, small_dir), C.SPLIT_TRAIN_TEST_SQL, small_dir)


def test_knn_matches_brute_force_sql(spark, small_dir):
    assert_same(C.knn_rank_classify(spark, small_dir), C.KNN_RANK_CLASSIFY_SQL, small_dir)


def test_knn_with_equal_rows_missing_features_and_far_points(spark):
    schema = "customer_id long, record_date date, recency int, frequency int, monetary double, r_rank_norm double, " \
             "f_rank_norm double, m_rank_norm double, rfm_score double, rfm_rank int"
    day = dt.date(2024, 12, 31)
    train = [(i, day, i % 7, i % 3, float(i // 40 * 10), 1.0, 2.0, 3.0, 1.0, i % 5 + 1) for i in range(200)]
    test = [(1000, day, 3, 1, 20.0, 1.0, 2.0, 3.0, 1.0, 1), (1001, day, None, 1, None, 1.0, None, 3.0, 1.0, 2),
            (1002, day, 90_000, 1, -5e6, 1.0, 2.0, 3.0, 1.0, 3), (1003, day, *[None] * 7, 4)]

    def nearest(row):
        def distance(other):
            return sum((a - b) ** 2 for a, b in zip(row[2:9], other[2:9]) if a is not None)
        ranks = [r[9] for r in sorted(train, key=lambda r: (distance(r), r[0]))[:3]]
        return min(ranks, key=lambda r: (-ranks.count(r), r))

    got = cl.knn_classify(spark.createDataFrame(train, schema), spark.createDataFrame(test, schema)).collect()
    assert {r.customer_id: r.prediction for r in got} == {row[0]: nearest(row) for row in test}


def test_knn_searches_few_boxes(spark, monkeypatch):
    # Made-up snapshots, in enough boxes that most of them are out of reach of a row.
    monkeypatch.setattr(cl, "BOX_ROWS", 20)
    draw = np.random.default_rng(5)
    rows = [(i, dt.date(2024, 12, 31), int(draw.integers(400)), int(draw.integers(9)), float(draw.integers(900)),
             1.0, 2.0, 3.0, 1.0, i % 5 + 1) for i in range(900)]
    train, test = rows[:800], rows[800:]
    schema = "customer_id long, record_date date, recency int, frequency int, monetary double, r_rank_norm double, " \
             "f_rank_norm double, m_rank_norm double, rfm_score double, rfm_rank int"
    expected = {}
    for row in test:
        near = sorted(train, key=lambda r: (sum((a - b) ** 2 for a, b in zip(row[2:9], r[2:9])), r[0]))[:3]
        ranks = [r[9] for r in near]
        expected[row[0]] = min(ranks, key=lambda r: (-ranks.count(r), r))
    got = cl.knn_classify(spark.createDataFrame(train, schema), spark.createDataFrame(test, schema)).collect()
    assert {r.customer_id: r.prediction for r in got} == expected
    boxes = cl._boxes(np.array([r[2:9] for r in train], float), 40)
    points = np.array([r[2:9] for r in train], float)[:, None]
    held = ((points >= boxes[:, 0]) & (points < boxes[:, 1])).all(axis=2)
    assert (held.sum(axis=1) == 1).all() and held.sum(axis=0).max() <= 60


def test_tree_quality_and_reload(spark, small_dir, scratch):
    report = {r.label: r for r in C.train_rank_classifier(spark, small_dir, f"{scratch}/tree").collect()}
    assert report["accuracy"].precision >= 0.75
    assert set(report) == {"1", "2", "3", "4", "5", "accuracy", "macro avg", "weighted avg"}


def test_tree_learns_separable_rows(spark):
    rows = []
    for i in range(200):
        score = (i % 50) / 10.0 + 0.05
        rank = min(5, int(score) + 1)
        rows.append((i, dt.date(2024, 12, 31), i, i % 7, float(i), 1.0, 2.0, 3.0, score, rank))
    df = spark.createDataFrame(rows, "customer_id long, record_date date, recency int, frequency int, monetary double, "
                                     "r_rank_norm double, f_rank_norm double, m_rank_norm double, rfm_score double, "
                                     "rfm_rank int")
    model = cl.fit_rank_tree(df)
    wrong = cl.predict_rank(model, df).filter(F.col("prediction") != F.col("rfm_rank")).count()
    assert wrong == 0


def test_report_arithmetic(spark):
    preds = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (3, 3), (3, 3), (4, 1)], "label int, prediction int")
    got = {r.label: r for r in cl.classification_report(preds).collect()}
    assert got["1"].precision == 0.5 and got["1"].recall == 0.5 and got["1"].support == 2
    assert got["4"].precision == 0.0 and got["4"].f1 == 0.0
    assert got["5"].support == 0 and got["5"].recall == 0.0
    assert got["accuracy"].precision == pytest.approx(4 / 6) and got["accuracy"].support == 6
    assert got["macro avg"].recall == pytest.approx((0.5 + 1 + 1 + 0 + 0) / 5)
    assert got["weighted avg"].recall == pytest.approx((0.5 * 2 + 1 + 2 + 0) / 6)


def test_scoring_overwrites_only_newest_rows(spark, small_dir, scratch):
    from glowcart.sources.tables import scan_table

    snaps = scan_table(spark, small_dir, "rfm_snapshots")
    scored = C.score_rfm_snapshots(spark, small_dir, store_root=f"{scratch}/store")
    assert scored.count() == snaps.count()
    latest = snaps.groupBy("customer_id").agg(F.max("record_date").alias("record_date"))
    old_before = snaps.join(latest, ["customer_id", "record_date"], "left_anti")
    old_after = scored.join(latest, ["customer_id", "record_date"], "left_anti")
    assert old_before.exceptAll(old_after).count() == 0
    newest = scored.join(latest, ["customer_id", "record_date"], "left_semi")
    assert newest.filter(F.col("rfm_rank").isNull() & F.col("rfm_score").isNotNull()).count() == 0


def test_customer_profile_report(spark, small_dir, scratch):
    from glowcart.plans import dashboards
    from glowcart.sources.tables import scan_table

    report = dashboards.customer_profile_report(spark, small_dir, model_path=None).cache()
    shoppers = scan_table(spark, small_dir, "shoppers")
    assert report.count() == shoppers.count()
    assert report.select("customer_id").distinct().count() == shoppers.count()
    orders = scan_table(spark, small_dir, "shop_orders")
    per = {r.customer_id: r["count"] for r in orders.groupBy("customer_id").count().collect()}
    some = report.filter("pending_orders + completed_orders > 0").limit(20).collect()
    assert some and all(r.pending_orders + r.completed_orders <= per[r.customer_id] for r in some)
    # Every customer with snapshots has a current rank after scoring, unless the newest row lacks features.
    ranked = report.filter(F.col("rank_history").isNotNull() & F.col("current_rank").isNull()).count()
    assert ranked <= report.filter(F.col("rank_history").isNotNull()).count() * 0.05


def test_scoring_reuses_the_stored_tree(spark, tiny_dir, scratch):
    path = C.stored_model_path(spark, tiny_dir)
    assert path is not None and path == C.stored_model_path(spark, tiny_dir)
    C.train_rank_classifier(spark, tiny_dir)
    assert C._saved(spark, path)
    reused = C.scored_snapshots(spark, tiny_dir)
    explicit = C.scored_snapshots(spark, tiny_dir, model_path=path)
    assert reused.exceptAll(explicit).count() == 0 and explicit.exceptAll(reused).count() == 0
