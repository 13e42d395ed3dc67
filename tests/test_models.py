"""Learners on planted signal, saved bundles and a two-candidate search."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from staylens.evaluation.metrics import confusion_matrix, summary_metrics
from staylens.models import estimators as E
from staylens.models.tuning import random_search, sample_settings

KEYS = ["subject_id", "hadm_id", "stay_id"]


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up stays whose class follows a hidden severity that drives two features."""
    rng = random.Random(11)
    rows = []
    for stay in range(360):
        severity = rng.random()
        label = 0 if severity < 0.45 else (1 if severity < 0.85 else 2)
        rows.append((stay // 2, stay * 10, stay, label, severity * 100 + rng.gauss(0, 5),
                     rng.gauss(0, 1), "MICU" if severity > 0.5 else rng.choice(["SICU", "CCU"])))
    df = spark.createDataFrame(
        rows, "subject_id long, hadm_id long, stay_id long, los_category long, heart_rate_mean_24h double, "
              "noise double, first_careunit string")
    split = F.when(F.col("subject_id") % 5 == 0, "test").otherwise("train")
    return df.withColumn("split", split)


def _macro(preds):
    tagged = preds.withColumn("model", F.lit("m")).withColumn("split", F.lit("test"))
    return summary_metrics(confusion_matrix(tagged)).first().macro_f1


def _check_probabilities(preds):
    rows = preds.collect()
    for r in rows:
        probs = [r.prob_class_0, r.prob_class_1, r.prob_class_2]
        assert abs(sum(probs) - 1) <= 1e-9 and all(0 <= p <= 1 for p in probs)
        assert probs[r.predicted_los_category] == max(probs)


def test_weights_balance_classes(spark, planted):
    w = E.balanced_weights(planted).collect()
    assert sum(r.rows * r.weight for r in w) == pytest.approx(planted.count())


def test_search_draws_distinct_settings_and_ranks(spark, planted, tmp_path):
    settings = sample_settings(20, 42)
    assert len({tuple(s.values()) for s in settings}) == 20
    train = planted.where(F.col("split") == "train").drop("split")
    quick = [dict(s, learning_rate=0.1, max_iter=5) for s in settings[:2]]
    out = random_search(spark, train, ["heart_rate_mean_24h", "noise"], ["first_careunit"],
                        str(tmp_path / "search"), folds=3, settings=quick)
    rows = out.collect()
    assert len(rows) == 2 and min(r.rank_test_score for r in rows) == 1
    for r in rows:
        assert 0 <= r.mean_test_score <= 1 and r.mean_fit_time > 0
    assert spark.read.text(str(tmp_path / "search" / "best_model" / "manifest")).count() == 1
