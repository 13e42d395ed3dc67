"""Distances between the distributions of two groups of stays, on made-up rows."""

from __future__ import annotations

import numpy as np

from staylens.evaluation.drift import compare_distributions
from staylens.session import run_folder

SCHEMA = "age double, unit string, none double, apart int"


def test_distances_match_plain_counts(spark):
    draw = np.random.default_rng(4)
    rows = lambda n, shift: [(None if i % 7 == 0 else float(draw.integers(0, 30) + shift), [None, "a", "A", "b"][draw.integers(shift, 4)], None, shift) for i in range(n)]
    old, new = rows(200, 0), rows(90, 1)
    frames = [spark.createDataFrame(r, SCHEMA) for r in (old, new)]
    got = {r.feature: r for r in compare_distributions(*frames, frames[0].columns, run_folder(spark, "drift")).collect()}
    ages = [np.array([r[0] for r in side if r[0] is not None]) for side in (old, new)]
    want = max(abs((ages[0] <= x).mean() - (ages[1] <= x).mean()) for x in np.concatenate(ages))
    assert np.isclose(got["age"].distance, want) and (got["age"].old_values, got["age"].new_values) == tuple(map(len, ages))
    share = lambda side, level: sum(r[1] == level for r in side) / len(side)
    assert np.isclose(got["unit"].distance, sum(abs(share(old, v) - share(new, v)) for v in (None, "a", "A", "b")) / 2)
    assert got["apart"].distance == 1 and tuple(got["none"])[1:] == (0, 0, None)


def test_sides_without_stays(spark):
    some = spark.createDataFrame([(1.0, "a", None, 1)], SCHEMA)
    same = compare_distributions(some, some, ["age", "unit"], run_folder(spark, "drift")).collect()
    assert [r.distance for r in same] == [0, 0]
    for old, new in ((some, some.limit(0)), (some.limit(0), some.limit(0))):
        got = compare_distributions(old, new, some.columns, run_folder(spark, "drift")).collect()
        assert len(got) == 4 and all(r.distance is None and r.new_values == 0 for r in got)
