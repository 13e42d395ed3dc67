"""The training job: split by patient, fit four classifiers, evaluate, save everything.

Steps, all on Spark:

1. split the modeling frame by patient (seeded, exact group counts) and write
   the split manifest; fail if a patient spans two splits or a split is empty;
2. fit preprocessing on training rows only and write the design rows once
   (this cuts lineage and every model reads the same vectors);
3. fit the majority baseline, logistic regression, random forest and the
   boosted model (the selected model, whatever it scores) concurrently;
4. score validation and test rows, write predictions, per-model and per-split
   metrics, per-class tables and confusion matrices, the comparison table,
   the selected model's test predictions, the models and the run metadata.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.evaluation import metrics as EV
from staylens.functions.leakage import assert_no_leakage
from staylens.models.estimators import (
    BoostingParams, MajorityModel, balanced_weights, concurrent_fits, fit_boosting, fit_logistic,
    fit_random_forest,
    load_bundle, save_bundle,
)
from staylens.models.preprocess import fit_preprocessor
from staylens.operators.splits import SplitError, assert_split_integrity, group_split

KEYS = ["subject_id", "hadm_id", "stay_id"]
LABEL = "los_category"
SELECTED = "icu_los_classifier"
MODEL_NAMES = ("dummy_most_frequent", "logistic_regression", "random_forest", SELECTED)
REPORT_SPLITS = {"val": "validation", "test": "test"}
HEADLINE = ["macro_f1", "weighted_f1", "balanced_accuracy", "roc_auc_ovr_macro", "roc_auc_ovr_weighted"]


@dataclass
class TrainingConfig:
    """Settings of a training run; one seed drives the split and every learner."""

    seed: int = 42
    test_size: float = 0.15
    val_size: float = 0.15
    lr_max_iter: int = 1000
    rf_trees: int = 300
    rf_min_leaf: int = 5
    boosting: BoostingParams = field(default_factory=BoostingParams)


def split_frame(frame: DataFrame, config: TrainingConfig) -> DataFrame:
    """The frame with a patient-level ``split`` column."""
    return group_split(frame, "subject_id", config.test_size, config.val_size, config.seed)


def run_summary_of(manifest: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """One row: stays per split and feature counts by role."""
    split = F.col("split")
    return manifest.agg(
        F.count_if(split == "train").alias("train_rows"),
        F.count_if(split.isin("val", "validation")).alias("validation_rows"),
        F.count_if(split == "test").alias("test_rows"),
    ).select(
        "*",
        F.lit(len(numeric) + len(categorical)).cast("bigint").alias("feature_count"),
        F.lit(len(numeric)).cast("bigint").alias("numeric_feature_count"),
        F.lit(len(categorical)).cast("bigint").alias("categorical_feature_count"),
    )


def fit_models(train: DataFrame, config: TrainingConfig, weights: DataFrame) -> dict:
    """Fit the four classifiers concurrently on the training design rows."""
    jobs = {
        "dummy_most_frequent": lambda: MajorityModel.fit(train),
        "logistic_regression": lambda: fit_logistic(train, weights, config.lr_max_iter),
        "random_forest": lambda: fit_random_forest(train, weights, config.rf_trees, config.rf_min_leaf,
                                                   config.seed),
        SELECTED: lambda: fit_boosting(train, weights, config.boosting),
    }
    with ThreadPoolExecutor(max_workers=concurrent_fits(train.sparkSession, len(jobs))) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def score(models: dict, design: DataFrame) -> DataFrame:
    """Predictions of every model on the given design rows, with ``model`` and ``split``."""
    keep = KEYS + [LABEL, "split"]
    parts = [m.predict(design, keep).select(F.lit(name).alias("model"), "*") for name, m in models.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    names = F.create_map(*[x for k, v in REPORT_SPLITS.items() for x in (F.lit(k), F.lit(v))])
    return out.withColumn("split", F.coalesce(names[F.col("split")], F.col("split")))


def _csv(df: DataFrame, path: str, partition: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists").option("header", True)
    if partition:
        writer = writer.partitionBy(*partition)
    writer.csv(path)


def write_comparison(preds: DataFrame, out_dir: str) -> DataFrame:
    """Write the comparison of all models (a few rows) as one CSV file below ``out_dir``; return the written table."""
    _csv(EV.model_comparison(preds).coalesce(1), f"{out_dir}/reports/model_comparison")
    return read_comparison(preds.sparkSession, out_dir)


def read_comparison(spark: SparkSession, out_dir: str) -> DataFrame:
    """The comparison of all models that a run wrote below ``out_dir``."""
    schema = ", ".join(["position bigint", "model string", "split string", *(f"{m} double" for m in HEADLINE)])
    return spark.read.csv(f"{out_dir}/reports/model_comparison", schema, header=True)


def write_reports(preds: DataFrame, out_dir: str) -> DataFrame:
    """Write per-model and per-split reports and the comparison; return the comparison."""
    confusion = EV.confusion_matrix(preds)
    _csv(confusion, f"{out_dir}/reports/confusion_matrix", ["model", "split"])
    _csv(EV.per_class_metrics(confusion), f"{out_dir}/reports/per_class_metrics", ["model", "split"])
    summary = EV.summary_metrics(confusion).join(EV.roc_auc_ovr(preds), on=["model", "split"], how="left")
    summary.write.mode("errorifexists").partitionBy("model", "split").json(f"{out_dir}/reports/metrics")
    return write_comparison(preds, out_dir)


def training_run(
    spark: SparkSession, frame: DataFrame, numeric: list[str], categorical: list[str], out_dir: str,
    config: TrainingConfig | None = None,
) -> DataFrame:
    """Run the whole training job on a modeling frame; returns one row per model and held-out split."""
    config = config or TrainingConfig()
    features = numeric + categorical
    assert_no_leakage(features)
    split = split_frame(frame.select(*KEYS, LABEL, *features), config)
    split.select(*KEYS, "split", LABEL).write.mode("errorifexists").parquet(f"{out_dir}/split_manifest")
    manifest = spark.read.parquet(f"{out_dir}/split_manifest")
    assert_split_integrity(manifest)
    sizes = {r.split: r["count"] for r in manifest.groupBy("split").count().collect()}
    empty = [s for s in ("train", "val", "test") if not sizes.get(s)]
    if empty:
        raise SplitError(f"empty splits: {empty}")
    _csv(manifest, f"{out_dir}/split_manifest_csv")

    data = frame.select(*KEYS, LABEL, *features).join(manifest.select("stay_id", "split"), on="stay_id")
    train_rows = data.where(F.col("split") == "train")
    pre = fit_preprocessor(train_rows, numeric, categorical)
    pre.design(data, KEYS + [LABEL, "split"]).write.mode("errorifexists").parquet(f"{out_dir}/design")
    design = spark.read.parquet(f"{out_dir}/design")
    train = design.where(F.col("split") == "train")
    weights = balanced_weights(train)
    models = fit_models(train, config, weights)

    score(models, design.where(F.col("split") != "train")).write.mode("errorifexists").parquet(
        f"{out_dir}/predictions")
    preds = spark.read.parquet(f"{out_dir}/predictions")
    comparison = write_reports(preds, out_dir)
    _csv(preds.where((F.col("model") == SELECTED) & (F.col("split") == "test")).drop("model"),
         f"{out_dir}/{SELECTED}_test_predictions")
    for name, model in models.items():
        save_bundle(spark, f"{out_dir}/models/{name}", model, pre, features, numeric, categorical)
    meta = run_summary_of(manifest, numeric, categorical).first().asDict()
    own = comparison.where((F.col("model") == SELECTED) & (F.col("split") == "test")).select(HEADLINE).first()
    meta.update({"seed": config.seed, "selected_model": SELECTED, "boosting": asdict(config.boosting),
                 "features": features, "test_metrics": own.asDict()})
    spark.createDataFrame([(json.dumps(meta),)], "m string").coalesce(1).write.text(
        f"{out_dir}/models/{SELECTED}_metadata")
    return comparison.orderBy("position").select("model", "split", *HEADLINE)


class FeatureMismatchError(ValueError):
    """A table lacks features a saved model needs."""


def score_with_bundle(spark: SparkSession, bundle_path: str, frame: DataFrame) -> DataFrame:
    """Score every row of ``frame`` with a saved bundle: keys, truth, prediction, probabilities.

    Fails naming any feature the frame lacks; extra columns are ignored. Each
    row's scores depend only on its own features.
    """
    model, pre, manifest = load_bundle(spark, bundle_path)
    missing = [f for f in manifest["features"] if f not in frame.columns]
    if missing:
        raise FeatureMismatchError(f"the table lacks model features: {missing}")
    rows = pre.design(frame, KEYS + [LABEL])
    return model.predict(rows, KEYS + [LABEL])
