"""Cohort, labels and admission-time features, checked against DuckDB and hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staylens.functions.labels import add_los_category, los_category, paper_style_category
from staylens.functions.leakage import GUARD_RULES, LeakageError, assert_no_leakage
from staylens.plans import cohort
from tests.conftest import assert_same_rows, duckdb_frame

CASES = [
    (cohort.los_cohort_scan, cohort.LOS_COHORT_SCAN_SQL),
    (cohort.drop_unlabelled, cohort.DROP_UNLABELLED_SQL),
    (cohort.los_category_labels, cohort.LOS_CATEGORY_SQL),
    (cohort.los_binning_schemes, cohort.LOS_BINNING_SCHEMES_SQL),
    (cohort.admit_calendar_features, cohort.ADMIT_CALENDAR_SQL),
    (cohort.admit_delay_features, cohort.ADMIT_DELAY_SQL),
    (cohort.base_stay_features_job, cohort.BASE_STAY_FEATURES_SQL),
    (cohort.duplicate_stay_keys, cohort.DUPLICATE_STAY_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), duckdb_frame(mid_dir, sql))


def test_label_edges(spark):
    df = spark.createDataFrame([(1.99,), (2.0,), (7.0,), (7.01,), (14.0,), (14.5,)], "los double")
    got = df.select(los_category("los").alias("c"), paper_style_category("los").alias("p")).collect()
    assert [r.c for r in got] == [0, 1, 1, 2, 2, 2]
    assert [r.p for r in got] == [0, 0, 0, 1, 1, 2]


def test_strict_label_rejects_bad_los(spark):
    df = spark.createDataFrame([(1.0,), (-1.0,)], "los double")
    with pytest.raises(Exception, match="unusable length of stay"):
        add_los_category(df).collect()
    with pytest.raises(KeyError):
        add_los_category(df, los_col="nope")


def test_leakage_rule_sets_disagree_on_purpose():
    assert not GUARD_RULES.matches("midodrine")
    assert GUARD_RULES.matches("los_hours")
    assert_no_leakage(["race", "urine_volume_ml_24h", "first_careunit"])
    with pytest.raises(LeakageError):
        assert_no_leakage(["race", "outtime", "first_careunit"])


def test_leakage_python_and_column_rules_agree(spark):
    names = ["los", "los_hours", "midodrine", "death_flag", "x_deathtime", "discharge_location",
             "stay_id", "subject_id", "hadm_id", "heart_rate_last_24h", "Expire_Flag", "dod"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    from staylens.functions.leakage import DROP_RULES
    got = {r.n: (r.d, r.g) for r in df.select(
        "n", DROP_RULES.column("n").alias("d"), GUARD_RULES.column("n").alias("g")).collect()}
    for n in names:
        assert got[n] == (DROP_RULES.matches(n), GUARD_RULES.matches(n)), n
    assert got["midodrine"] == (True, False)
    assert got["los_hours"] == (False, True)
    assert got["stay_id"] == (False, False)


def test_calendar_and_delay_edge_rows(spark):
    rows = [
        (1, dt.datetime(2200, 1, 1, 0, 0), dt.datetime(2199, 12, 31, 20, 0)),  # Wednesday midnight
        (2, dt.datetime(2200, 1, 4, 13, 30), dt.datetime(2200, 1, 4, 15, 0)),  # intime before admit
        (3, None, dt.datetime(2200, 1, 1, 0, 0)),
        (4, dt.datetime(2200, 1, 5, 9, 0), None),
    ]
    df = spark.createDataFrame(rows, "stay_id long, intime timestamp_ntz, admittime timestamp_ntz")
    from staylens.functions.calendar import admit_calendar, admit_delay
    got = {r.stay_id: r for r in df.select("stay_id", *admit_calendar(), *admit_delay()).collect()}
    assert (got[1].icu_admit_hour, got[1].icu_admit_dayofweek, got[1].icu_admit_weekend) == (0, 2, 0)
    assert got[1].hospital_to_icu_hours == 4.0 and got[1].direct_icu_admit == 1
    assert got[2].icu_admit_dayofweek == 5 and got[2].icu_admit_weekend == 1
    assert got[2].hospital_to_icu_hours == 0.0
    assert got[3].icu_admit_hour is None and got[3].icu_admit_weekend == 0
    assert got[4].hospital_to_icu_hours is None and got[4].direct_icu_admit == 0


def test_cohort_reports_drops_and_quarantine(spark, small_dir):
    build = cohort.base_stay_features(*cohort.read_base_inputs(spark, small_dir))
    counts = build.dropped.first()
    assert counts.stays == counts.missing_los + counts.negative_los + counts.labelled
    assert build.quarantine.count() == counts.negative_los
    assert build.frame.count() == counts.labelled
    assert build.frame.columns[:5] == ["subject_id", "hadm_id", "stay_id", "intime", "los_category"]
    assert build.frame.where(F.col("los_category").isNull()).count() == 0


def test_negative_stays_are_set_aside(spark, tmp_path):
    """Made-up lengths of stay; only the negative one is quarantined."""
    stays = spark.createDataFrame([(31, 2.5), (32, -0.4), (33, None), (34, float("nan"))], "stay_id long, los double")
    folder = cohort.quarantine_negative_los(stays, str(tmp_path / "negative"))
    assert [r.stay_id for r in spark.read.parquet(folder).collect()] == [32]
