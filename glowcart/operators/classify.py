"""RFM rank classification: repeatable split, decision tree, exact k-nearest neighbours, report.

Features, in order: recency, frequency, monetary, r_rank_norm, f_rank_norm,
m_rank_norm, rfm_score; the label is rfm_rank (1-5).

The k-nearest-neighbour search is exact without comparing every test row with
every training row.  A sample of the training rows cuts the feature space into
boxes of about equal numbers of rows.  The nearest rows in a test row's own box
bound its k-th distance; then only the boxes within that distance are searched.
Rows of a box meet in one task, which compares them in NumPy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glowcart.session import ship_package
from glowcart.sources.schemas import RFM_FEATURES

SNAPSHOT_COLUMNS = ("customer_id", "record_date", *RFM_FEATURES, "rfm_rank")
CLASSES = (1, 2, 3, 4, 5)
PLACE = [f"at_{c}" for c in RFM_FEATURES]
BOX_ROWS = 2000
MOST_BOXES = 8192


def labelled_rows(snapshots: DataFrame, complete_features: bool = False) -> DataFrame:
    """Distinct snapshot rows with a rank (and, optionally, all seven features present)."""
    rows = snapshots.select(*SNAPSHOT_COLUMNS).filter(F.col("rfm_rank").isNotNull())
    if complete_features:
        for c in RFM_FEATURES:
            rows = rows.filter(F.col(c).isNotNull())
    return rows.distinct()


def split_key(seed: int) -> Column:
    """Text key of a row for the split: the seed and the row's integer and date fields."""
    return F.concat_ws("|", F.lit(str(seed)), F.col("customer_id").cast("string"),
                       F.col("record_date").cast("string"), F.col("recency").cast("string"),
                       F.col("frequency").cast("string"), F.col("rfm_rank").cast("string"))


def split_train_test(rows: DataFrame, test_size: float = 0.2, seed: int = 0) -> DataFrame:
    """Add ``is_test``: a hash of (seed, row values) below ``test_size``.

    The draw depends on nothing but the row and the seed, so it is the same under
    any partitioning or row order; the test share is ``test_size`` up to sampling noise.
    """
    draw = F.conv(F.substring(F.md5(split_key(seed)), 1, 8), 16, 10).cast("long")
    return rows.withColumn("is_test", (draw % 10000) < int(round(test_size * 10000)))


def _assembler() -> VectorAssembler:
    # Missing features become NaN when predicting (training rows are complete); a tree
    # sends NaN down the "greater than" side of every split, so each row still gets a rank.
    return VectorAssembler(inputCols=list(RFM_FEATURES), outputCol="features", handleInvalid="keep")


def fit_rank_tree(train: DataFrame, max_bins: int = 1024, seed: int = 0) -> PipelineModel:
    """Gini decision tree as deep as MLlib allows (30), on labels shifted to 0-4."""
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label", impurity="gini", maxDepth=30,
                                  maxBins=max_bins, minInstancesPerNode=1, seed=seed)
    data = train.withColumn("label", (F.col("rfm_rank") - 1).cast("double"))
    return Pipeline(stages=[_assembler(), tree]).fit(data)


def predict_rank(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``prediction`` as an integer rank 1-5."""
    out = model.transform(rows)
    return out.withColumn("prediction", (F.col("prediction") + 1).cast("int")).drop(
        "features", "rawPrediction", "probability")


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def _boxes(points: np.ndarray, count: int) -> np.ndarray:
    """Cut space into at most ``count`` boxes that hold about equally many ``points``: (box, lower and upper edge, feature)."""
    whole = np.array([[-np.inf] * len(PLACE), [np.inf] * len(PLACE)])
    open_boxes, done = [(whole, points, count)], []
    while open_boxes:
        box, inside, parts = open_boxes.pop()
        widest = int(np.argmax(np.ptp(inside, axis=0))) if len(inside) else 0
        middle = np.median(inside[:, widest]) if len(inside) else 0.0
        below = inside[:, widest] < middle
        if parts < 2 or not below.any():
            done.append(box)
            continue
        low, high = box.copy(), box.copy()
        low[1, widest] = high[0, widest] = middle
        open_boxes += [(low, inside[below], parts // 2), (high, inside[~below], parts - parts // 2)]
    return np.array(done)


def _in_boxes(boxes: dict[str, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the ``box`` of each row; rows with a squared distance ``reach2`` come once for each box within it."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                points = np.stack([batch[c].to_numpy() for c in PLACE], axis=1)
                missing = np.array(batch["missing"].to_pylist())
                reach = batch["reach2"].to_numpy() if "reach2" in batch.schema.names else None
                for pattern in np.unique(missing):
                    rows, cut = np.flatnonzero(missing == pattern), boxes[pattern]
                    away, inside = np.zeros((len(rows), len(cut))), np.ones((len(rows), len(cut)), bool)
                    for f in range(len(PLACE)):
                        x, low, high = points[rows, f][:, None], cut[:, 0, f], cut[:, 1, f]
                        if reach is None:
                            inside &= (x >= low) & (x < high)
                        else:
                            away += np.maximum(np.maximum(low - x, x - high), 0) ** 2
                    # A little slack, so that rounding never leaves a neighbour outside.
                    row, box = np.nonzero(inside if reach is None else away <= reach[rows][:, None] * (1 + 1e-9) + 1e-9)
                    yield batch.take(pa.array(rows[row])).append_column("box", pa.array(box.astype(np.int32)))
    return assign


def _nearest(k: int, bound_only: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` nearest training rows in a box of each test row there, or only the squared distance to the last."""
    def search(tests: pa.Table, train: pa.Table) -> pa.Table:
        train = train.sort_by([(f"t_{c}", "ascending") for c in SNAPSHOT_COLUMNS])
        features = [(tests[c].to_numpy(), train[c].to_numpy()) for c in PLACE]
        found, far = [], []
        for start in range(0, tests.num_rows, 256):
            d2 = np.zeros((min(256, tests.num_rows - start), train.num_rows))
            for x, y in features:
                d2 += (x[start:start + 256, None] - y) ** 2
            every = np.arange(len(d2))
            for _ in range(min(k, train.num_rows)):
                best = d2.argmin(axis=1)  # the first of equally near ones
                found.append((every + start, best, d2[every, best]))
                d2[every, best] = np.inf
            far.append(found[-1][2] if 0 < k <= train.num_rows else np.full(len(d2), np.inf))
        if bound_only:
            return tests.drop_columns(["box"]).append_column("reach2", pa.array(np.concatenate(far) if far else np.zeros(0)))
        rows, near, d2 = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        hits = train.select([f"t_{c}" for c in SNAPSHOT_COLUMNS]).take(pa.array(near))
        out = tests.select(["q"]).take(pa.array(rows)).append_column("d2", pa.array(d2))
        for name in hits.column_names:
            out = out.append_column(name, hits[name])
        return out
    return search


def knn_classify(train: DataFrame, test: DataFrame, k: int = 3) -> DataFrame:
    """Majority rank of the k nearest training rows (unscaled Euclidean) for every test row.

    Distance ties go to the training row with the lower (customer_id, record_date,
    then remaining columns); vote ties go to the lower rank.  Training rows must have
    all seven features; a test row missing some is compared on the features it has.
    """
    ship_package(train.sparkSession)
    ties = [F.col(f"t_{c}") for c in SNAPSHOT_COLUMNS]

    def placed(rows: DataFrame, prefix: str = "") -> DataFrame:
        """Features as numbers; those that a test row misses are 0 for it and for what it is compared with."""
        return rows.withColumns({f"at_{c}": F.when(F.substring("missing", i + 1, 1) == "1", F.lit(0.0))
                                 .otherwise(F.col(prefix + c).cast("double")) for i, c in enumerate(RFM_FEATURES)})

    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in RFM_FEATURES])
    q = placed(test.withColumn("missing", missing)).select(F.struct(*SNAPSHOT_COLUMNS).alias("q"), "missing", *PLACE)
    patterns = [r["missing"] for r in q.select("missing").distinct().collect()] or ["0" * len(PLACE)]  # at most 2 ** 7
    # Of training rows with equal features only the first k can be among the nearest.
    equal = Window.partitionBy("missing", *PLACE).orderBy(*ties)
    tr = (placed(train.select(*[F.col(c).alias(f"t_{c}") for c in SNAPSHOT_COLUMNS],
                              F.explode(F.array(*map(F.lit, patterns))).alias("missing")), "t_")
          .withColumn("_n", F.row_number().over(equal)).filter(F.col("_n") <= k).drop("_n"))

    # The sample only decides where boxes end; any cut gives the same neighbours.
    total = train.count()
    sample = train.sample(min(1.0, 50_000 / max(total, 1)), seed=0).select(*[F.col(c).cast("double") for c in RFM_FEATURES])
    points = np.array([tuple(r) for r in sample.collect()], float).reshape(-1, len(PLACE))
    boxes = {p: _boxes(points * [c == "0" for c in p], min(-(-total // BOX_ROWS), MOST_BOXES)) for p in patterns}

    def boxed(rows: DataFrame) -> DataFrame:
        schema = T.StructType([*rows.schema.fields, T.StructField("box", T.IntegerType())])
        return rows.mapInArrow(_in_boxes(boxes), schema)

    there = boxed(tr).groupBy("missing", "box")
    bounded = T.StructType([*q.schema.fields, T.StructField("reach2", T.DoubleType())])
    reach = boxed(q).groupBy("missing", "box").cogroup(there).applyInArrow(_nearest(k, True), bounded)
    pairs = T.StructType([q.schema["q"], T.StructField("d2", T.DoubleType()), *[tr.schema[f"t_{c}"] for c in SNAPSHOT_COLUMNS]])
    near = boxed(reach).groupBy("missing", "box").cogroup(there).applyInArrow(_nearest(k, False), pairs)
    nearest = (near.withColumn("_r", F.row_number().over(Window.partitionBy("q").orderBy("d2", *ties)))
               .filter(F.col("_r") <= k))
    votes = nearest.groupBy("q", "t_rfm_rank").agg(F.count(F.lit(1)).alias("_v"))
    wv = Window.partitionBy("q").orderBy(F.desc("_v"), F.asc("t_rfm_rank"))
    winner = votes.withColumn("_p", F.row_number().over(wv)).filter(F.col("_p") == 1)
    return winner.select(F.col("q.customer_id").alias("customer_id"), F.col("q.record_date").alias("record_date"),
                         F.col("q.rfm_rank").alias("rfm_rank"), F.col("t_rfm_rank").cast("int").alias("prediction"))


def classification_report(predictions: DataFrame, classes: tuple[int, ...] = CLASSES) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages.

    ``predictions`` has ``label`` and ``prediction``.  A ratio with a zero
    denominator is 0.  The confusion counts are one small aggregate; everything
    after it works on at most (classes + 3) rows.
    """
    spark = predictions.sparkSession
    cells = predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    per = cells.select(
        F.explode(F.array(F.struct(F.col("label").alias("c"), F.lit("actual").alias("kind"), "n",
                                   (F.col("label") == F.col("prediction")).alias("hit")),
                          F.struct(F.col("prediction").alias("c"), F.lit("predicted").alias("kind"), "n",
                                   F.lit(False).alias("hit")))).alias("s")).select("s.*")
    counts = per.groupBy("c").agg(
        F.sum(F.when(F.col("kind") == "actual", F.col("n")).otherwise(0)).alias("support"),
        F.sum(F.when(F.col("kind") == "predicted", F.col("n")).otherwise(0)).alias("pred"),
        F.sum(F.when((F.col("kind") == "actual") & F.col("hit"), F.col("n")).otherwise(0)).alias("tp"))
    cls = spark.createDataFrame([(c,) for c in classes], "c int")
    rows = cls.join(counts, "c", "left").select(
        F.col("c").cast("string").alias("label"),
        F.coalesce(F.col("support"), F.lit(0)).cast("bigint").alias("support"),
        F.coalesce(F.col("pred"), F.lit(0)).cast("double").alias("pred"),
        F.coalesce(F.col("tp"), F.lit(0)).cast("double").alias("tp"))
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("pred")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp"), F.col("support").cast("double")), F.lit(0.0))
    per_class = rows.select("label", p.alias("precision"), r.alias("recall"), "support")
    per_class = per_class.withColumn(
        "f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
                         F.lit(0.0)))
    total = rows.agg(F.sum("support").alias("total"), F.sum("tp").alias("tp"))
    accuracy = total.select(F.lit("accuracy").alias("label"),
                            *[F.coalesce(F.try_divide(F.col("tp"), F.col("total").cast("double")), F.lit(0.0))
                              .alias(m) for m in ("precision", "recall", "f1")],
                            F.col("total").cast("bigint").alias("support"))
    macro = per_class.agg(F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"),
                          F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                          F.sum("support").cast("bigint").alias("support"))
    wsum = F.sum("support").cast("double")
    weighted = per_class.agg(F.lit("weighted avg").alias("label"),
                             *[F.coalesce(F.try_divide(F.sum(F.col(m) * F.col("support")), wsum), F.lit(0.0)).alias(m)
                               for m in ("precision", "recall", "f1")],
                             F.sum("support").cast("bigint").alias("support"))
    cols = ["label", "precision", "recall", "f1", "support"]
    return (per_class.select(*cols).unionByName(accuracy.select(*cols)).unionByName(macro.select(*cols))
            .unionByName(weighted.select(*cols)))


def newest_rows(snapshots: DataFrame) -> DataFrame:
    """Per customer, the newest date's row with the greatest features (NULLs lowest)."""
    row = F.struct(*[F.col(c) for c in SNAPSHOT_COLUMNS])
    key = F.struct(F.col("record_date"), *[F.col(c) for c in RFM_FEATURES])
    best = snapshots.groupBy("customer_id").agg(F.max_by(row, key).alias("_row"))
    return best.select(*[F.col("_row")[c].alias(c) for c in SNAPSHOT_COLUMNS])


def score_snapshots(snapshots: DataFrame, model: PipelineModel) -> DataFrame:
    """Set rfm_rank on every row at each customer's newest date to the model's prediction.

    The prediction comes from that date's row with the greatest features, some of
    which may be missing; older rows keep their rank.
    """
    preds = predict_rank(model, newest_rows(snapshots)).select("customer_id", "record_date",
                                                 F.col("prediction").alias("_pred"))
    joined = snapshots.join(preds, ["customer_id", "record_date"], "left")
    return joined.select(*[F.coalesce(F.col("_pred"), F.col("rfm_rank")).cast("int").alias("rfm_rank")
                           if c == "rfm_rank" else F.col(c) for c in snapshots.columns])
