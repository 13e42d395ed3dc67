"""Event coverage, daily chart summaries and the comparison of two frames."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from staylens.evaluation.frame_changes import compare_frames
from staylens.plans.coverage import EVENT_COVERAGE_SQL, ChartSummaries, event_coverage
from staylens.sources.raw import read_table
from tests.conftest import assert_same_rows, duckdb_frame


def test_event_coverage_matches_sql(spark, mid_dir):
    assert_same_rows(event_coverage(spark, mid_dir), duckdb_frame(mid_dir, EVENT_COVERAGE_SQL))


def test_any_period_is_answered_from_summaries_within_the_stated_error(spark, mid_dir, tmp_path):
    events = read_table(spark, mid_dir, "chartevents", ["itemid", "charttime", "subject_id", "valuenum"])
    summaries = ChartSummaries(spark, str(tmp_path / "summaries"))
    late = dt.datetime(2185, 1, 1)
    summaries.add(events.where(events.charttime < late))
    before = sorted((r.itemid, r.day, bytes(r["values"])) for r in summaries.days().collect())
    summaries.add(events.where(events.charttime >= late))
    assert before == sorted((r.itemid, r.day, bytes(r["values"])) for r in summaries.days(last=dt.date(2184, 12, 31)).collect())

    rows = events.toPandas().dropna(subset=["valuenum"])
    for first, last in ((None, None), (dt.date(2183, 5, 3), dt.date(2186, 2, 1))):
        own = rows if first is None else rows[(rows.charttime.dt.date >= first) & (rows.charttime.dt.date <= last)]
        got = {r.itemid: r for r in summaries.statistics(summaries.days(first, last)).collect()}
        assert set(got) == set(own.itemid)
        for item, group in own.groupby("itemid"):
            values, r, n = np.sort(group.valuenum.to_numpy()), got[item], len(group)
            assert r.value_count == n and r.median_value in values
            low, high = np.searchsorted(values, r.median_value, "left") + 1, np.searchsorted(values, r.median_value, "right")
            assert low - max(1, 0.02 * n) <= n / 2 <= high + max(1, 0.02 * n)
            exact = group.subject_id.nunique()
            assert abs(r.patients - exact) <= max(1, 0.05 * exact)


def test_compared_frames(spark):
    schema = "stay_id long, a double, b string, t timestamp_ntz"
    noon = dt.datetime(2200, 1, 1, 12)
    old = spark.createDataFrame([(1, 1.0, "x", noon), (2, 1.0, None, noon), (3, None, "x", None), (4, 0.0, "x", noon), (5, float("nan"), "y", None)], schema)
    new = spark.createDataFrame([(1, 1.0 + 1e-12, "x", noon), (2, 2.0, "", noon), (3, 0.0, "x", None), (6, 0.0, "x", noon), (5, float("nan"), "y", None)], schema)
    rows = lambda a, b: {r.stay_id: (r.change, r.columns) for r in compare_frames(a, b).collect()}
    assert rows(old, new) == {2: ("changed", ["a", "b"]), 3: ("changed", ["a"]), 4: ("removed", None), 6: ("added", None)}
    assert {k: v[0] for k, v in rows(new, old).items()} == {2: "changed", 3: "changed", 4: "added", 6: "removed"}
    assert rows(old, old) == {}
    with pytest.raises(ValueError, match="b"):
        compare_frames(old, new.drop("b"))
