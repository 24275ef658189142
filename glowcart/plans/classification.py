"""RFM rank classification jobs: split, tree, k-nearest neighbours, training and scoring."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glowcart.functions.expressions import change_label
from glowcart.operators import classify as cl
from glowcart.operators import rfm
from glowcart.plans.common import store_for, tables
from glowcart.session import checkpoint_root, fresh_path
from glowcart.sources.store import VersionedStore, materialize
from glowcart.sources.tables import table_path
from glowcart.sources.uploads import parse_upload_lines, read_labelled_rfm_csv, read_upload_files

SPLIT_KEY_SQL = ("md5(concat_ws('|', '0', CAST(customer_id AS VARCHAR), CAST(record_date AS VARCHAR), "
                 "CAST(recency AS VARCHAR), CAST(frequency AS VARCHAR), CAST(rfm_rank AS VARCHAR)))")

SPLIT_TRAIN_TEST_SQL = f"""
SELECT *, (('0x' || substr({SPLIT_KEY_SQL}, 1, 8))::BIGINT % 10000) < 2000 AS is_test
FROM (SELECT DISTINCT customer_id, record_date, recency, frequency, monetary, r_rank_norm, f_rank_norm,
                      m_rank_norm, rfm_score, rfm_rank
      FROM rfm_snapshots WHERE rfm_rank IS NOT NULL)
"""


def stored_model_path(spark: SparkSession, root: str) -> str:
    """Where the tree for ``root``'s snapshot table is kept, whatever snapshots are added to the table."""
    key = hashlib.sha1(table_path(root, "rfm_snapshots").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/rank-tree/{key}"


def _saved(spark: SparkSession, model_path: str) -> bool:
    try:
        spark.read.text(f"{model_path}/metadata")
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def split_train_test(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable 80/20 split (seed 0) of the distinct labelled snapshot rows."""
    return cl.split_train_test(cl.labelled_rows(tables(spark, root).rfm_snapshots), 0.2, seed=0)


def _split_complete(spark: SparkSession, root: str) -> DataFrame:
    rows = cl.labelled_rows(tables(spark, root).rfm_snapshots, complete_features=True)
    return cl.split_train_test(rows, 0.2, seed=0)


def _complete(df: DataFrame) -> DataFrame:
    for c in cl.RFM_FEATURES:
        df = df.filter(F.col(c).isNotNull())
    return df


def fit_rank_tree(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit the tree on the complete training rows, save it, and predict every test row."""
    split = materialize(spark, split_train_test(spark, root), fresh_path(spark, "rank-split"))
    model = cl.fit_rank_tree(_complete(split.filter(~F.col("is_test"))))
    cl.save_model(model, model_path or fresh_path(spark, "rank-tree"))
    preds = cl.predict_rank(model, split.filter("is_test"))
    return preds.select("customer_id", "record_date", "rfm_rank", "prediction")


KNN_RANK_CLASSIFY_SQL = f"""
WITH s AS (
  SELECT *, (('0x' || substr({SPLIT_KEY_SQL}, 1, 8))::BIGINT % 10000) < 2000 AS is_test
  FROM (SELECT DISTINCT customer_id, record_date, recency, frequency, monetary, r_rank_norm, f_rank_norm,
                        m_rank_norm, rfm_score, rfm_rank
        FROM rfm_snapshots WHERE rfm_rank IS NOT NULL)),
te AS (SELECT * FROM s WHERE is_test),
tr AS (SELECT * FROM s WHERE NOT is_test AND recency IS NOT NULL AND frequency IS NOT NULL
         AND monetary IS NOT NULL AND r_rank_norm IS NOT NULL AND f_rank_norm IS NOT NULL
         AND m_rank_norm IS NOT NULL AND rfm_score IS NOT NULL),
d AS (
  SELECT te.customer_id, te.record_date, te.recency, te.frequency, te.monetary, te.r_rank_norm, te.f_rank_norm,
         te.m_rank_norm, te.rfm_score, te.rfm_rank, tr.rfm_rank AS nb_rank,
         row_number() OVER (PARTITION BY te.customer_id, te.record_date, te.recency, te.frequency, te.monetary,
                                         te.r_rank_norm, te.f_rank_norm, te.m_rank_norm, te.rfm_score, te.rfm_rank
           ORDER BY coalesce((CAST(te.recency AS DOUBLE) - tr.recency) ^ 2, 0)
                    + coalesce((CAST(te.frequency AS DOUBLE) - tr.frequency) ^ 2, 0)
                    + coalesce((te.monetary - tr.monetary) ^ 2, 0) + coalesce((te.r_rank_norm - tr.r_rank_norm) ^ 2, 0)
                    + coalesce((te.f_rank_norm - tr.f_rank_norm) ^ 2, 0)
                    + coalesce((te.m_rank_norm - tr.m_rank_norm) ^ 2, 0)
                    + coalesce((te.rfm_score - tr.rfm_score) ^ 2, 0),
                    tr.customer_id, tr.record_date, tr.recency, tr.frequency, tr.monetary, tr.r_rank_norm,
                    tr.f_rank_norm, tr.m_rank_norm, tr.rfm_score, tr.rfm_rank) AS r
  FROM te, tr),
v AS (SELECT customer_id, record_date, recency, frequency, monetary, r_rank_norm, f_rank_norm, m_rank_norm,
             rfm_score, rfm_rank, nb_rank, count(*) AS n
      FROM d WHERE r <= 3
      GROUP BY ALL),
w AS (SELECT *, row_number() OVER (PARTITION BY customer_id, record_date, recency, frequency, monetary, r_rank_norm,
                                               f_rank_norm, m_rank_norm, rfm_score, rfm_rank
                                   ORDER BY n DESC, nb_rank) AS p FROM v)
SELECT customer_id, record_date, rfm_rank, CAST(nb_rank AS INTEGER) AS prediction FROM w WHERE p = 1
"""


def knn_rank_classify(spark: SparkSession, root: str) -> DataFrame:
    """Majority rank of the three nearest training snapshots for every test snapshot."""
    split = materialize(spark, split_train_test(spark, root), fresh_path(spark, "rank-split"))
    return cl.knn_classify(_complete(split.filter(~F.col("is_test"))), split.filter("is_test"), k=3)


def train_rank_classifier(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Split, fit, save, reload and verify the tree, then report its quality on the test part.

    The model is saved to ``model_path``, by default to the stored-model location
    of this snapshot table, where scoring jobs find it.  Raises if the reloaded
    model predicts any test row differently.
    """
    split = materialize(spark, _split_complete(spark, root), fresh_path(spark, "rank-split"))
    model = cl.fit_rank_tree(split.filter(~F.col("is_test")))
    path = cl.save_model(model, model_path or stored_model_path(spark, root))
    test = split.filter("is_test")
    before = cl.predict_rank(model, test).select(*cl.SNAPSHOT_COLUMNS, "prediction")
    after = cl.predict_rank(cl.load_model(path), test).select(*cl.SNAPSHOT_COLUMNS, "prediction")
    if before.exceptAll(after).limit(1).count() or after.exceptAll(before).limit(1).count():
        raise RuntimeError(f"model reloaded from {path} predicts differently")
    return cl.classification_report(before.select(F.col("rfm_rank").alias("label"), "prediction"))


def ready_model(spark: SparkSession, root: str, model_path: str | None) -> str:
    """``model_path``, or else the path of the tree stored for ``root``, which is trained if there is none."""
    if model_path is None:
        model_path = stored_model_path(spark, root)
        if not _saved(spark, model_path):
            train_rank_classifier(spark, root, model_path)
    return model_path


def scored_snapshots(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """The snapshot table with each customer's newest snapshot scored by the stored tree.

    Without ``model_path`` the tree stored for this table by ``train_rank_classifier``
    is used, and trained and stored first if there is none.
    """
    model = cl.load_model(ready_model(spark, root, model_path))
    return cl.score_snapshots(tables(spark, root).rfm_snapshots, model)


def score_rfm_snapshots(spark: SparkSession, root: str, model_path: str | None = None,
                        store_root: str | None = None) -> DataFrame:
    """Score each customer's newest snapshot with the stored tree and publish the table.

    With no ``model_path`` the tree stored by ``train_rank_classifier`` is used
    (trained first when there is none).
    """
    model = cl.load_model(ready_model(spark, root, model_path))
    store = store_for(spark, root, store_root, "snapshots")
    version = store.update(lambda now: ({"rfm_snapshots": cl.score_snapshots(now.rfm_snapshots, model)}, {}))
    return store.read("rfm_snapshots", version=version)


def track_quarterly_ranks(spark: SparkSession, root: str, first: dt.date = dt.date(2023, 3, 31), quarters: int = 8,
                          store_root: str | None = None) -> DataFrame:
    """Every customer's rank at each quarter end, with its change since the quarter before.

    Each quarter's snapshot is appended to the live table ``quarterly_snapshots``, and the stored tree ranks
    them all.  Run again on the same store, the job adds only quarters that the table doesn't have.
    """
    model = cl.load_model(ready_model(spark, root, None))
    store = store_for(spark, root, store_root, "quarterly-ranks")
    for quarter in range(quarters):
        months = first.year * 12 + first.month + 3 * quarter  # the month after the quarter's last, counted from 0
        end = dt.date(months // 12, months % 12 + 1, 1) - dt.timedelta(days=1)
        name = f"quarter to {end}"
        if name not in store.snapshot().batches:
            store.publish({}, {"quarterly_snapshots": rfm.build_snapshot(store.snapshot().shop_orders, end)}, name)
    ranked = store.update(lambda now: ({"quarterly_snapshots": cl.predict_rank(model, now.get("quarterly_snapshots"))
                                        .withColumn("rfm_rank", F.col("prediction").cast("int"))
                                        .select(*cl.SNAPSHOT_COLUMNS)}, {}))
    by_date = Window.partitionBy("customer_id").orderBy("record_date")  # a row per quarter at most
    difference = F.col("previous_rank") - F.col("rfm_rank")
    return (store.read("quarterly_snapshots", version=ranked).withColumn("previous_rank", F.lag("rfm_rank").over(by_date))
            .select("customer_id", "record_date", "recency", "frequency", "monetary", "rfm_score", "rfm_rank", "previous_rank",
                    difference.alias("rank_diff"), change_label(difference).alias("change_label")))


def rank_customers_from_files(spark: SparkSession, training_path: str, upload_path: str, snapshots: DataFrame,
                              out: str | None = None) -> DataFrame:
    """Train on a labelled file, load new snapshot files, and report every customer's new rank and its change.

    The tree, the scored snapshot table with the accepted upload lines in it, and the lines that do
    not parse are kept under ``out``, by default a fresh folder under the checkpoint root.
    """
    base = out or fresh_path(spark, "ranked-files")
    training = read_labelled_rfm_csv(spark, training_path).filter(F.col("rfm_rank").isNotNull())
    model_path = cl.save_model(cl.fit_rank_tree(_complete(training)), f"{base}/rank-tree")
    accepted, rejected = parse_upload_lines(read_upload_files(spark, upload_path))
    scored = cl.score_snapshots(snapshots.unionByName(accepted), cl.load_model(model_path))
    store = VersionedStore(spark, base)
    store.publish({"rfm_snapshots": scored}, {"upload_rejects": rejected})
    return rfm.rank_change(store.read("rfm_snapshots", snapshots.schema))
