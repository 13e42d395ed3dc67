"""Random search of boosting settings on stratified, patient-grouped folds.

A fixed number of distinct settings is drawn (seeded) from the full grid.
Each is scored by macro F1 on every fold: preprocessing is refit on the
training folds, the booster is fitted with class-balanced weights
taken from the whole training split, then the held-out fold and the training
folds are scored. Fits of different (setting, fold) pairs run concurrently as
separate Spark jobs. The best setting (highest mean, ties to the earlier draw)
is refit on all training rows and saved.
"""

from __future__ import annotations

import itertools
import random
import statistics
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.evaluation.metrics import confusion_matrix, summary_metrics
from staylens.models.estimators import (
    BoostingParams, balanced_weights, concurrent_fits, fit_boosting, save_bundle,
)
from staylens.models.preprocess import fit_preprocessor
from staylens.operators.splits import stratified_group_folds

# Boosting settings searched, per parameter.
GRID = {
    "learning_rate": [0.02, 0.03, 0.05, 0.08, 0.1],
    "max_iter": [150, 250, 350, 500],
    "max_leaf_nodes": [15, 31, 45, 63],
    "min_samples_leaf": [10, 20, 50, 100],
    "l2_regularization": [0.0, 0.01, 0.05, 0.1, 0.5],
    "max_bins": [64, 128, 255],
}
KEYS = ["subject_id", "hadm_id", "stay_id"]
LABEL = "los_category"

RESULT_SCHEMA = (
    "rank_test_score bigint, learning_rate double, max_iter bigint, max_leaf_nodes bigint, "
    "min_samples_leaf bigint, l2_regularization double, max_bins bigint, split0_test_score double, "
    "split1_test_score double, split2_test_score double, mean_test_score double, std_test_score double, "
    "mean_train_score double, mean_fit_time double, mean_score_time double"
)


def sample_settings(n_iter: int, seed: int) -> list[dict]:
    """``n_iter`` distinct settings (at least one) drawn without replacement from the grid."""
    names = list(GRID)
    combos = list(itertools.product(*[GRID[n] for n in names]))
    picks = random.Random(seed).sample(range(len(combos)), max(1, min(n_iter, len(combos))))
    return [dict(zip(names, combos[i])) for i in picks]


def _macro_f1(preds: DataFrame) -> float:
    row = summary_metrics(confusion_matrix(preds.withColumn("model", F.lit("m")).withColumn("split", F.lit("s"))))
    return row.first().macro_f1 or 0.0


def _evaluate(rows: DataFrame, numeric, categorical, weights, setting: dict, fold: int, seed: int):
    train = rows.where(F.col("fold") != fold)
    held = rows.where(F.col("fold") == fold)
    pre = fit_preprocessor(train, numeric, categorical)
    keep = KEYS + [LABEL]
    params = BoostingParams(**setting, seed=seed)
    start = time.perf_counter()
    model = fit_boosting(pre.design(train, keep), weights, params)
    fit_time = time.perf_counter() - start
    start = time.perf_counter()
    test_score = _macro_f1(model.predict(pre.design(held, keep), keep))
    score_time = time.perf_counter() - start
    train_score = _macro_f1(model.predict(pre.design(train, keep), keep))
    return test_score, train_score, fit_time, score_time


def random_search(
    spark: SparkSession, train: DataFrame, numeric: list[str], categorical: list[str], out_dir: str,
    n_iter: int = 20, folds: int = 3, seed: int = 42, parallel: int = 4, settings: list[dict] | None = None,
) -> DataFrame:
    """Search boosting settings on the training rows; write results and the refit best model.

    ``settings`` replaces the seeded draw from the grid with explicit candidates.
    """
    weights = balanced_weights(train)
    folded = stratified_group_folds(train, LABEL, "subject_id", folds, seed)
    folded.write.parquet(f"{out_dir}/folds")
    rows = spark.read.parquet(f"{out_dir}/folds")
    k = rows.agg(F.max("fold")).first()[0] + 1
    settings = settings or sample_settings(n_iter, seed)
    tasks = [(i, f) for i in range(len(settings)) for f in range(k)]
    # Each evaluation grows three trees at a time; bound the total by memory.
    workers = max(1, concurrent_fits(spark, parallel * 3) // 3)
    with ThreadPoolExecutor(max_workers=workers) as pool:
        outcomes = list(pool.map(
            lambda t: _evaluate(rows, numeric, categorical, weights, settings[t[0]], t[1], seed), tasks))
    by_setting: dict[int, list] = {}
    for (i, _), outcome in zip(tasks, outcomes):
        by_setting.setdefault(i, []).append(outcome)
    means = {i: statistics.fmean(o[0] for o in outs) for i, outs in by_setting.items()}
    results = []
    for i, setting in enumerate(settings):
        outs = by_setting[i]
        tests = [o[0] for o in outs] + [None] * (3 - len(outs))
        rank = 1 + sum(1 for j in means if means[j] > means[i])
        results.append((
            rank, float(setting["learning_rate"]), setting["max_iter"], setting["max_leaf_nodes"],
            setting["min_samples_leaf"], float(setting["l2_regularization"]), setting["max_bins"],
            tests[0], tests[1], tests[2], means[i], statistics.pstdev(o[0] for o in outs),
            statistics.fmean(o[1] for o in outs), statistics.fmean(o[2] for o in outs),
            statistics.fmean(o[3] for o in outs),
        ))
    table = spark.createDataFrame(results, RESULT_SCHEMA)
    table.coalesce(1).write.option("header", True).csv(f"{out_dir}/tuning_results")
    best = min(range(len(settings)), key=lambda i: (-means[i], i))
    pre = fit_preprocessor(rows, numeric, categorical)
    params = BoostingParams(**settings[best], seed=seed)
    model = fit_boosting(pre.design(rows, KEYS + [LABEL]), weights, params)
    save_bundle(spark, f"{out_dir}/best_model", model, pre, numeric + categorical, numeric, categorical)
    spark.createDataFrame([(str(asdict(params)),)], "params string").coalesce(1).write.text(
        f"{out_dir}/best_params")
    return spark.read.option("header", True).schema(RESULT_SCHEMA).csv(f"{out_dir}/tuning_results")
