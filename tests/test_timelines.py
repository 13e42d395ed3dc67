"""Jobs over time against plain SQL, and the as-of join against comparing all rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from staylens.operators.asof import asof_latest
from staylens.plans import timelines as T
from tests.conftest import assert_same_rows, data_dir, duckdb_frame

JOBS = [
    (T.labs_known_at_order, T.LABS_KNOWN_AT_ORDER_SQL), (T.first_day_trends, T.FIRST_DAY_TRENDS_SQL),
    (T.care_unit_occupancy, T.CARE_UNIT_OCCUPANCY_SQL), (T.patient_history, T.PATIENT_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_jobs_match_sql(spark, job, sql):
    root = data_dir("sf0.01")
    assert_same_rows(job(spark, root), duckdb_frame(root, sql))


@pytest.mark.parametrize("hours", [1.0, 1000.0])
def test_asof_join_matches_comparing_all_rows(spark, hours):
    # Made-up states, some known long after they were measured, of one busy patient and others.
    draw = random.Random(2)
    at = lambda: dt.datetime(2200, 1, 1) + dt.timedelta(minutes=draw.randint(0, 3000))
    left = [(i, draw.choice([1, 1, 1, 2, None]), draw.choice([at(), at(), at(), None])) for i in range(60)]
    states = [(draw.choice([1, 1, 2, 3, None]), draw.choice("ab"), at(), draw.randint(0, 50), i) for i in range(150)]
    want = set()
    for i, key, time in left:
        for item in "ab":
            known = [(rank, n) for k, t, known, rank, n in states if key is not None and time and k == key and t == item and known <= time]
            if known:
                want.add((i, item, *max(known)))
    got = asof_latest(spark.createDataFrame(left, "id long, who long, time timestamp_ntz"),
                      spark.createDataFrame(states, "who long, item string, known timestamp_ntz, rank long, n long"),
                      "who", "item", "time", "known", F.struct("rank", "n"), hours)
    assert {(r.id, r.item, r.state.rank, r.state.n) for r in got.collect()} == want


def test_a_stay_without_length_is_not_its_own_predecessor(spark):
    noon = dt.datetime(2200, 1, 1, 12)
    rows = [(1, 7, noon, noon, 0.0), (2, 7, noon, noon, 0.0), (3, 8, noon, noon, 0.0), (4, 9, noon, None, 1.0)]
    stays = spark.createDataFrame(rows, "stay_id long, subject_id long, intime timestamp_ntz, outtime timestamp_ntz, los double")
    admissions = spark.createDataFrame([(7, noon)], "subject_id long, dischtime timestamp_ntz")
    got = {r.stay_id: (r.prior_icu_stays, r.days_since_icu, r.prior_admissions) for r in T.earlier_care(stays, admissions).collect()}
    assert got == {1: (1, 0.0, 1), 2: (1, 0.0, 1), 3: (0, None, 0), 4: (0, None, 0)}
