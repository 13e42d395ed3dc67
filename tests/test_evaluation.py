"""Metrics against published goldens and brute-force versions on small hand-made tables."""

from __future__ import annotations

import itertools
import random

import pytest

from staylens.evaluation import metrics as M


def _preds_from_matrix(spark, matrix, model="m", split="test"):
    rows, stay = [], 0
    for actual, counts in enumerate(matrix):
        for predicted, n in enumerate(counts):
            for _ in range(n):
                probs = [0.1, 0.1, 0.1]
                probs[predicted] = 0.8
                rows.append((model, split, stay, actual, predicted, *probs))
                stay += 1
    return spark.createDataFrame(
        rows, "model string, split string, stay_id long, los_category long, predicted_los_category long, "
              "prob_class_0 double, prob_class_1 double, prob_class_2 double")


GOLDENS = [
    ([[5199, 1741, 303], [1215, 2889, 1206], [114, 543, 1047]], 0.5992641284, 0.6476321410, 0.6254336365),
    ([[7243, 0, 0], [5310, 0, 0], [1704, 0, 0]], 0.2245891473, 0.3422948433, 0.3333333333),
    ([[2, 0, 0], [2, 0, 4], [0, 1, 1]], 0.3174603175, 0.1904761905, 0.5000000000),
]


@pytest.mark.parametrize("matrix,macro,weighted,balanced", GOLDENS)
def test_summary_goldens(spark, matrix, macro, weighted, balanced):
    preds = _preds_from_matrix(spark, matrix)
    row = M.summary_metrics(M.confusion_matrix(preds)).first()
    assert row.macro_f1 == pytest.approx(macro, abs=1e-9)
    assert row.weighted_f1 == pytest.approx(weighted, abs=1e-9)
    assert row.balanced_accuracy == pytest.approx(balanced, abs=1e-9)


def test_confusion_is_dense_and_sums_to_rows(spark):
    preds = _preds_from_matrix(spark, [[2, 0, 0], [2, 0, 4], [0, 1, 1]])
    cm = M.confusion_matrix(preds).collect()
    assert len(cm) == 9
    assert sum(r["count"] for r in cm) == 10
    assert {(r.actual, r.predicted): r["count"] for r in cm}[(1, 2)] == 4


def _brute_auc(rows, c):
    pos = [r[c] for r in rows if r["truth"] == c]
    neg = [r[c] for r in rows if r["truth"] != c]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_matches_brute_force_with_ties(spark):
    rng = random.Random(7)
    rows = []
    for stay in range(300):
        raw = [rng.choice([1, 2, 3, 4]) for _ in range(3)]
        total = sum(raw)
        rows.append({"truth": rng.choice([0, 1, 2]), 0: raw[0] / total, 1: raw[1] / total, 2: raw[2] / total,
                     "stay": stay})
    df = spark.createDataFrame(
        [("m", "test", r["stay"], r["truth"], 0, r[0], r[1], r[2]) for r in rows],
        "model string, split string, stay_id long, los_category long, predicted_los_category long, "
        "prob_class_0 double, prob_class_1 double, prob_class_2 double")
    got = M.roc_auc_ovr(df).first()
    aucs = [_brute_auc(rows, c) for c in range(3)]
    for c in range(3):
        assert got[f"auc_class_{c}"] == pytest.approx(aucs[c], abs=1e-12)
    assert got.roc_auc_ovr_macro == pytest.approx(sum(aucs) / 3, abs=1e-12)
    approx = M.roc_auc_ovr_binned(df).first()
    assert approx.roc_auc_ovr_macro == pytest.approx(got.roc_auc_ovr_macro, rel=2e-3)


def test_auc_null_when_class_missing_and_half_when_constant(spark):
    rows = [("m", "test", i, i % 2, 0, 1 / 3, 1 / 3, 1 / 3) for i in range(6)]
    df = spark.createDataFrame(
        rows, "model string, split string, stay_id long, los_category long, predicted_los_category long, "
              "prob_class_0 double, prob_class_1 double, prob_class_2 double")
    got = M.roc_auc_ovr(df).first()
    assert got.roc_auc_ovr_macro is None and got.auc_class_0 is None
    rows = [("m", "test", i, i % 3, 0, 1 / 3, 1 / 3, 1 / 3) for i in range(6)]
    got = M.roc_auc_ovr(spark.createDataFrame(rows, df.schema)).first()
    assert got.roc_auc_ovr_macro == pytest.approx(0.5)


def test_report_rows_and_errors_first(spark):
    preds = _preds_from_matrix(spark, [[2, 0, 0], [2, 0, 4], [0, 1, 1]])
    report = {r.row: r for r in M.classification_report(M.confusion_matrix(preds)).collect()}
    assert set(report) == {"0", "1", "2", "accuracy", "macro avg", "weighted avg"}
    assert report["accuracy"].precision == pytest.approx(0.3)
    assert report["macro avg"].support == 10
    first = M.errors_first(preds).collect()
    assert [r.position for r in first] == list(range(1, 11))
    assert [r.correct for r in first][:7] == [False] * 7
