"""Length-of-stay classifiers on MLlib: majority, logistic regression, forest, boosting.

Every model scores a DataFrame that carries a dense design row (``array<double>``
from :mod:`staylens.models.preprocess`) and returns the three class
probabilities and the predicted class (the most probable, ties to the lower
class). Fitting runs on Spark's distributed learners; only fitted parameters
reach the driver.

Class-balanced weights give each class the same total weight:
``rows / (classes x rows of the class)``, computed on the training rows.
MLlib's gradient-boosted trees are binary and have no L2 leaf penalty, so the
multiclass booster is the one of :mod:`staylens.models.boosting`.
"""

from __future__ import annotations

import json
import math
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel, LogisticRegression, LogisticRegressionModel,
    RandomForestClassificationModel, RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.labels import CLASSES
from staylens.models.boosting import ClassTrees, fit_trees, probabilities

TRUTH = "los_category"
PREDICTION = "predicted_los_category"
FEATURES = "features"
WEIGHT = "weight"


def prob_col(c: int) -> str:
    return f"prob_class_{c}"


def balanced_weights(train: DataFrame, label_col: str = TRUTH) -> DataFrame:
    """``(label, rows, weight)`` per class present in the training rows.

    The totals are a window over the per-class counts (one row per class), so
    no row-level data leaves the executors.
    """
    counts = train.groupBy(label_col).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy(F.lit(0))
    n = F.sum("rows").over(everything)
    m = F.count(F.lit(1)).over(everything)
    return counts.select(label_col, "rows", (n / (m * F.col("rows"))).alias("weight"))


def with_weights(df: DataFrame, weights: DataFrame, label_col: str = TRUTH) -> DataFrame:
    """Attach each row's class weight (a lookup of at most one row per class)."""
    return df.join(F.broadcast(weights.select(label_col, WEIGHT)), on=label_col, how="left")


def _label(label_col: str = TRUTH) -> Column:
    """The label as a double with nominal metadata fixing the number of classes."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": len(CLASSES), "name": "label"}}
    return F.col(label_col).cast("double").alias("label", metadata=meta)


def _vector(features: str = FEATURES) -> Column:
    return array_to_vector(F.col(features)).alias("vec")


def _with_prediction(df: DataFrame, probs: list[Column], keep: list[str]) -> DataFrame:
    arr = F.array(*probs)
    scored = df.select(*keep, arr.alias("_p"))
    pred = (F.array_position(F.col("_p"), F.array_max(F.col("_p"))) - 1).cast("bigint")
    return scored.select(*keep, pred.alias(PREDICTION), *[F.col("_p")[c].alias(prob_col(c)) for c in CLASSES])


@dataclass
class MajorityModel:
    """Predicts the most frequent training class (ties to the lower class) with probability 1."""

    majority: int

    @classmethod
    def fit(cls, train: DataFrame, label_col: str = TRUTH) -> "MajorityModel":
        counts = train.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
        top = counts.orderBy(F.col("n").desc(), F.col(label_col).asc()).first()
        return cls(int(top[label_col]))

    def predict(self, df: DataFrame, keep: list[str]) -> DataFrame:
        probs = [F.lit(1.0 if c == self.majority else 0.0) for c in CLASSES]
        return _with_prediction(df, probs, keep)


@dataclass
class VectorModel:
    """An MLlib classifier with a probability vector output."""

    model: object

    def predict(self, df: DataFrame, keep: list[str]) -> DataFrame:
        scored = self.model.transform(df.select(*keep, FEATURES, _vector()))
        arr = vector_to_array(F.col("probability"))
        return _with_prediction(scored, [arr[c] for c in CLASSES], keep)


@dataclass
class Forest:
    """Random forests fitted apart that vote as one: the mean over all their trees."""

    models: list

    def predict(self, df: DataFrame, keep: list[str]) -> DataFrame:
        current = df.select(*keep, FEATURES, _vector())
        for i, model in enumerate(self.models):
            model = model.copy()
            model.setProbabilityCol(f"_prob{i}").setPredictionCol("").setRawPredictionCol("")
            current = model.transform(current).withColumn(f"_p{i}", vector_to_array(F.col(f"_prob{i}"))).drop(f"_prob{i}")
        trees = [model.getNumTrees for model in self.models]
        votes = [sum(F.col(f"_p{i}")[c] * n for i, n in enumerate(trees)) / sum(trees) for c in CLASSES]
        return _with_prediction(current, votes, keep)


@dataclass
class Boosting:
    """Boosted trees per class; the softmax of their sums gives the probabilities."""

    start: list[float]
    models: list[ClassTrees]

    def predict(self, df: DataFrame, keep: list[str]) -> DataFrame:
        scored = df.select(*keep, probabilities(self.start, self.models, FEATURES).alias("_prob"))
        return _with_prediction(scored, [F.col("_prob")[c] for c in CLASSES], keep)

    def used_features(self) -> list[int]:
        """Places of the design row that some tree splits on."""
        return sorted({int(f) for trees in self.models for f in trees.feature.ravel() if f >= 0})

    def write(self, spark: SparkSession, path: str) -> None:
        rows = [(c, i, *(part[i].tolist() for part in (trees.feature, trees.threshold, trees.value)))
                for c, trees in enumerate(self.models) for i in range(trees.getNumTrees)]
        spark.createDataFrame(rows, "class int, round int, feature array<int>, threshold array<double>, value array<double>") \
            .coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def read(cls, spark: SparkSession, path: str, start: list[float]) -> "Boosting":
        rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["round"])
        return cls(start, [ClassTrees(*(np.array([r[part] for r in rows if r["class"] == c]) for part in ("feature", "threshold", "value")))
                           for c in CLASSES])


@dataclass
class OneVsRestBoosting:
    """One binary MLlib boosted-tree model per class, as older bundles hold; probabilities normalised to sum to 1."""

    models: list

    def predict(self, df: DataFrame, keep: list[str]) -> DataFrame:
        current = df.select(*keep, FEATURES, _vector())
        for c, model in enumerate(self.models):
            model = model.copy()
            model.setProbabilityCol(f"_prob{c}").setPredictionCol(f"_pred{c}").setRawPredictionCol(f"_raw{c}")
            current = model.transform(current).withColumn(f"_p{c}", vector_to_array(F.col(f"_prob{c}"))[1])
        total = sum(F.col(f"_p{c}") for c in CLASSES)
        return _with_prediction(current, [F.col(f"_p{c}") / total for c in CLASSES], keep)

    def used_features(self) -> list[int]:
        """Places of the design row that some tree splits on."""
        return sorted({int(i) for model in self.models for i in model.featureImportances.indices})


def _train_frame(train: DataFrame, weights: DataFrame | None, extra: list[str] | None = None) -> DataFrame:
    df = with_weights(train, weights) if weights is not None else train.withColumn(WEIGHT, F.lit(1.0))
    return df.select(_label(), _vector(), F.col(WEIGHT), *(extra or []))


def fit_logistic(train: DataFrame, weights: DataFrame, max_iter: int = 1000, c: float = 1.0) -> VectorModel:
    """Multinomial logistic regression with an L2 penalty of strength 1 / C.

    The penalty is scaled to MLlib's mean-loss objective: regParam = 1 / (C x
    total weight). Inputs are already standardised, so no extra scaling.
    """
    frame = _train_frame(train, weights)
    total_weight = frame.agg(F.sum(WEIGHT)).first()[0]
    lr = LogisticRegression(
        featuresCol="vec", labelCol="label", weightCol=WEIGHT, family="multinomial",
        maxIter=max_iter, regParam=1.0 / (c * total_weight), elasticNetParam=0.0,
        standardization=False, tol=1e-6,
    )
    return VectorModel(lr.fit(frame))


# Training rows in one partition of the forest's input.
ROWS_PER_PARTITION = 50_000
# Trees fitted together. A partition sends split statistics for every open node, so trees
# are spread over the cores rather than rows over more partitions.
TREES_PER_FIT = 25
# Split statistics that one such fit gathers at a time, and the heap it may need for them.
FOREST_STATISTICS_MB = 128
FOREST_FIT_MB = 384


def fit_random_forest(
    train: DataFrame, weights: DataFrame, trees: int = 300, min_leaf: int = 5, seed: int = 42,
    max_depth: int = 30, key_col: str = "stay_id",
) -> Forest:
    """Random forest with bootstrap samples, square-root feature sampling and class weights.

    Trees grow until leaves hold ``min_leaf`` rows; MLlib caps depth at 30. MLlib
    draws its bootstrap samples per partition and row position, so the rows are
    first dealt and sorted by ``key_col``: the same rows give the same forest.
    Groups of ``TREES_PER_FIT`` trees are fitted side by side, each with a seed of its own.
    """
    parts = max(1, math.ceil(train.count() / ROWS_PER_PARTITION))
    frame = _train_frame(train, weights, [key_col]).repartition(parts, key_col).sortWithinPartitions(key_col).persist()

    def fit_group(first: int):
        # Node ids are kept per row: deep trees are not walked again from the root at each level.
        return RandomForestClassifier(
            featuresCol="vec", labelCol="label", weightCol=WEIGHT, numTrees=min(TREES_PER_FIT, trees - first),
            maxDepth=max_depth, minInstancesPerNode=min_leaf, featureSubsetStrategy="sqrt", bootstrap=True,
            seed=seed + first, subsamplingRate=1.0, cacheNodeIds=True, maxMemoryInMB=FOREST_STATISTICS_MB,
        ).fit(frame)

    groups = range(0, trees, TREES_PER_FIT)
    try:
        with ThreadPoolExecutor(concurrent_fits(train.sparkSession, len(groups), FOREST_FIT_MB)) as pool:
            return Forest(list(pool.map(fit_group, groups)))
    finally:
        frame.unpersist()


@dataclass
class BoostingParams:
    """Boosting settings; leaves map to depth as ceil(log2(leaves))."""

    learning_rate: float = 0.05
    max_iter: int = 250
    max_leaf_nodes: int = 31
    min_samples_leaf: int = 20
    l2_regularization: float = 0.05
    max_bins: int = 255
    validation_fraction: float = 0.1
    tolerance: float = 1e-7
    seed: int = 42
    extra: dict = field(default_factory=dict)

    @property
    def max_depth(self) -> int:
        return max(1, math.ceil(math.log2(self.max_leaf_nodes)))


# Memory a concurrent tree-ensemble fit may need on the JVM heap (split
# statistics are batched to at most 256 MB per fit by default, plus headroom).
TREE_FIT_MB = 768


def _memory_mb(text: str) -> int:
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    text = text.strip().lower().rstrip("b")
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(int(text) / (1024 * 1024))


def concurrent_fits(spark: SparkSession, wanted: int, fit_mb: int = TREE_FIT_MB) -> int:
    """How many tree fits to run at once, at most ``wanted``.

    In local mode the driver heap also holds the fits' statistics, ``fit_mb`` each.
    On a cluster these live on the executors, and the driver keeps every fitted
    model whether the fits overlap or not, so only the cores count.
    """
    context = spark.sparkContext
    if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
        return max(1, min(wanted, context.defaultParallelism))
    heap = _memory_mb(context.getConf().get("spark.driver.memory", "1g"))
    return max(1, min(wanted, heap // fit_mb))


def validation_rows(key_col: str, fraction: float, seed: int) -> Column:
    """A seeded, partition-independent draw of about ``fraction`` of rows by key."""
    h = F.abs(F.xxhash64(F.lit(seed), F.col(key_col))) % F.lit(1_000_000)
    return h < F.lit(int(fraction * 1_000_000))


def fit_boosting(
    train: DataFrame, weights: DataFrame | None, params: BoostingParams | None = None, key_col: str = "stay_id",
) -> Boosting:
    """Multiclass gradient-boosted trees with early stopping on held-out training rows."""
    p = params or BoostingParams()
    rows = with_weights(train, weights) if weights is not None else train.withColumn(WEIGHT, F.lit(1.0))
    held_out = validation_rows(key_col, p.validation_fraction, p.seed).alias("is_val")
    rows = rows.select(F.col(TRUTH).alias("label"), F.col(FEATURES).alias("features"), F.col(WEIGHT).alias("weight"), held_out, key_col)
    return Boosting(*fit_trees(rows, p, len(CLASSES), key_col))


# ---------------------------------------------------------------------------
# Saving and loading.
# ---------------------------------------------------------------------------

MANIFEST_KEYS = ("kind", "features", "numeric", "categorical", "labels", "preprocessor")


class BundleError(ValueError):
    """A saved model bundle is incomplete or inconsistent."""


def save_bundle(spark: SparkSession, path: str, model, preprocessor, features: list[str],
                numeric: list[str], categorical: list[str]) -> None:
    """Save a model with its feature lists, class labels and preprocessing state."""
    if isinstance(model, MajorityModel):
        kind, extra = "majority", {"majority": model.majority}
    elif isinstance(model, Boosting):
        kind, extra = "boosting", {"start": model.start}
        model.write(spark, f"{path}/trees")
    elif isinstance(model, (OneVsRestBoosting, Forest)):
        kind = "random_forest" if isinstance(model, Forest) else "one_vs_rest_boosting"
        extra = {"parts": len(model.models)}
        for c, m in enumerate(model.models):
            m.write().overwrite().save(f"{path}/model_{c}")
    elif isinstance(model.model, LogisticRegressionModel):
        kind, extra = "logistic_regression", {}
        model.model.write().overwrite().save(f"{path}/model")
    else:
        raise BundleError(f"cannot save {type(model).__name__}")
    manifest = {"kind": kind, "features": features, "numeric": numeric, "categorical": categorical,
                "labels": list(CLASSES), "preprocessor": json.loads(preprocessor.to_json()), **extra}
    spark.createDataFrame([(json.dumps(manifest),)], "m string").coalesce(1).write.mode("overwrite").text(
        f"{path}/manifest")


def load_bundle(spark: SparkSession, path: str):
    """Load a bundle: ``(model, preprocessor, manifest)``; checks the manifest first."""
    from staylens.functions.leakage import assert_no_leakage
    from staylens.models.preprocess import Preprocessor

    manifest = json.loads(spark.read.text(f"{path}/manifest").first()[0])
    missing = [k for k in MANIFEST_KEYS if k not in manifest]
    if missing:
        raise BundleError(f"model manifest lacks {missing}")
    features, numeric, categorical = manifest["features"], manifest["numeric"], manifest["categorical"]
    if sorted(numeric + categorical) != sorted(features) or set(numeric) & set(categorical):
        raise BundleError("numeric and categorical feature lists must partition the features")
    assert_no_leakage(features)
    kind = manifest["kind"]
    if kind == "majority":
        model = MajorityModel(int(manifest["majority"]))
    elif kind == "boosting":
        model = Boosting.read(spark, f"{path}/trees", manifest["start"])
    elif kind == "one_vs_rest_boosting":
        model = OneVsRestBoosting([GBTClassificationModel.load(f"{path}/model_{c}")
                                   for c in range(manifest["parts"])])
    elif kind == "logistic_regression":
        model = VectorModel(LogisticRegressionModel.load(f"{path}/model"))
    elif kind == "random_forest":
        # Bundles without parts hold one forest.
        places = [f"{path}/model_{i}" for i in range(manifest["parts"])] if "parts" in manifest else [f"{path}/model"]
        model = Forest([RandomForestClassificationModel.load(place) for place in places])
    else:
        raise BundleError(f"unknown model kind {kind!r}")
    return model, Preprocessor(**manifest["preprocessor"]), manifest
