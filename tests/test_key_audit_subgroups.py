"""Keys without partners, and model quality by patient group."""

from __future__ import annotations

import pytest

from staylens.evaluation.metrics import confusion_matrix, summary_metrics
from staylens.evaluation.subgroups import subgroup_metrics
from staylens.plans.key_audit import RAW_KEY_AUDIT_SQL, match_keys, raw_key_audit
from tests.conftest import assert_same_rows, data_dir, duckdb_frame


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_key_audit_matches_sql(spark, scale):
    assert_same_rows(raw_key_audit(spark, data_dir(scale)), duckdb_frame(data_dir(scale), RAW_KEY_AUDIT_SQL))


def test_each_row_falls_into_one_group(spark):
    # Made-up keys: repeated and null references, a key with two values, nulls in what must agree.
    events = [(1, 10), (1, 10), (1, 11), (1, None), (2, 20), (None, 1), (9, 9), (9, 8), (3, None)]
    stays = [(1, 10), (1, 10), (2, None), (3, 30), (None, 9)]
    make = lambda rows: spark.createDataFrame(rows, "stay_id long, hadm_id long")
    got = match_keys(make(events), make(stays), ["stay_id"], ["hadm_id"]).first()
    assert tuple(got) == (9, 1, 2, 1, 4, 2)
    assert tuple(match_keys(make(events).limit(0), make(stays), ["stay_id"]).first()) == (0, 0, 0, 0, 0, 0)


def test_subgroups_match_metrics_of_each_group_alone(spark):
    # Made-up predictions with a null level, one that equals its name, and white space that matters.
    units = ["A", "a", "A ", None, "Missing", "A", "B"]
    rows = [(i % 3, (i * i) % 3, units[i % 7], "x" if i % 2 else None) for i in range(60)]
    preds = spark.createDataFrame(rows, "los_category long, predicted_los_category long, unit string, sex string")
    got = {(r.attribute, r.level): tuple(r)[2:] for r in subgroup_metrics(preds, ["unit", "sex"]).collect()}
    assert set(got) == {("unit", u or "Missing") for u in units} | {("sex", "x"), ("sex", "Missing")}
    for (attribute, level), found in got.items():
        own = preds.fillna("Missing", [attribute]).where(f"{attribute} = '{level}'")
        alone = summary_metrics(confusion_matrix(own, group_cols=[attribute]), [attribute]).first()
        assert found == pytest.approx((own.count(), *tuple(alone)[1:]))
