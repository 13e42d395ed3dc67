"""Multiclass boosted trees: their sums, their limits and repeatable results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.models import estimators as E


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up stays whose class follows two of three features; most values of the second are equal."""
    draw = np.random.default_rng(3)
    x = np.stack([draw.normal(size=900), np.where(draw.random(900) < 0.7, 0.0, draw.integers(1, 6, 900)), draw.random(900)], axis=1)
    label = (x[:, 0] > 0).astype(int) + (x[:, 1] > 2)
    return spark.createDataFrame([(i, int(c), v.tolist()) for i, (c, v) in enumerate(zip(label, x))],
                                 "stay_id long, los_category long, features array<double>")


def test_first_trees_hold_the_penalised_gradient_of_their_rows(rows):
    settings = E.BoostingParams(max_iter=1, max_leaf_nodes=6, min_samples_leaf=15, l2_regularization=3.0, validation_fraction=0.0)
    model = E.fit_boosting(rows, None, settings)
    data = rows.toPandas()
    x, label = np.array(data.features.tolist()), data.los_category.to_numpy()
    for c, trees in enumerate(model.models):
        share = (label == c).mean()
        assert model.start[c] == pytest.approx(np.log(share))
        leaf = np.zeros(len(x), int)
        for i, row in enumerate(x):
            while trees.feature[0, leaf[i]] >= 0:
                leaf[i] = 2 * leaf[i] + 1 + (row[trees.feature[0, leaf[i]]] > trees.threshold[0, leaf[i]])
        assert 1 < len(set(leaf)) <= 6
        for node in set(leaf):
            here = leaf == node
            expected = -0.05 * (share - (label[here] == c)).sum() / (here.sum() * share * (1 - share) + 3.0)
            assert here.sum() >= 15 and trees.value[0, node] == pytest.approx(expected, rel=1e-4)


def test_boosting_ignores_partitioning_and_learns(rows):
    settings = E.BoostingParams(max_iter=12, learning_rate=0.3)
    weights = E.balanced_weights(rows)
    one, two = (E.fit_boosting(r, weights, settings) for r in (rows.repartition(1), rows.repartition(5)))
    for a, b in zip(one.models, two.models):
        assert (a.feature == b.feature).all() and (a.value == b.value).all()
    assert {0, 1} <= set(one.used_features())
    scored = one.predict(rows, ["stay_id", "los_category"])
    assert scored.where(F.col("los_category") == F.col(E.PREDICTION)).count() > 850
