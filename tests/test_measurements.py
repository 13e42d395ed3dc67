"""Window joins and first-day measurement statistics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staylens.operators.windows import window_flags, window_join
from staylens.plans import measurements as m
from tests.conftest import assert_same_rows, duckdb_frame

CASES = [
    (m.first_day_chart_events, m.FIRST_DAY_CHART_EVENTS_SQL),
    (m.first_day_admission_events, m.FIRST_DAY_ADMISSION_EVENTS_SQL),
    (m.top_chart_items, m.TOP_CHART_ITEMS_SQL),
    (m.chart_features, m.CHART_FEATURES_SQL),
    (m.lab_features, m.LAB_FEATURES_SQL),
    (m.window_violations, m.WINDOW_VIOLATIONS_SQL),
    (m.late_chart_rows, m.LATE_CHART_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), duckdb_frame(mid_dir, sql))


def test_first_day_holds_both_of_its_edges(spark):
    """Made-up events, each valued by its minutes since a stay that begins just before a leap day."""
    intime = dt.datetime(2184, 2, 28, 23, 50)
    stays = spark.createDataFrame([(7703, intime)], "stay_id long, intime timestamp_ntz")
    minutes = [-90, -1, 0, 1, 700, 1439, 1440, 1441, 2880]
    rows = [(7703, intime + dt.timedelta(minutes=m), float(m)) for m in minutes] + [(7703, None, -5.0), (None, intime, -6.0)]
    events = spark.createDataFrame(rows, "stay_id long, charttime timestamp_ntz, valuenum double")
    kept = {r.valuenum for r in window_join(events, stays, ["stay_id"], "charttime").collect()}
    assert kept == {0, 1, 700, 1439, 1440}
    flags = window_flags(events, stays, ["stay_id"], "charttime")
    assert {r.valuenum for r in flags.where("NOT in_window").collect()} == {-90, -1, 1441, 2880, -5}


def test_admission_window_feeds_every_overlapping_stay(spark):
    t0 = dt.datetime(2200, 1, 1)
    stays = spark.createDataFrame(
        [(1, 100, 10, t0), (1, 100, 11, t0 + dt.timedelta(hours=12)), (1, None, 12, t0)],
        "subject_id long, hadm_id long, stay_id long, intime timestamp_ntz",
    )
    labs = spark.createDataFrame(
        [(1, 100, 99, t0 + dt.timedelta(hours=13)), (1, None, 98, t0 + dt.timedelta(hours=1))],
        "subject_id long, hadm_id long, stay_id long, charttime timestamp_ntz",
    )
    got = window_join(labs, stays, ["subject_id", "hadm_id"], "charttime")
    assert sorted(r.stay_id for r in got.collect()) == [10, 11]


def test_results_do_not_depend_on_partitioning(spark, mid_dir):
    base = m.chart_features(spark, mid_dir)
    chart = m.read_table(spark, mid_dir, "chartevents", m.CHART_COLUMNS).repartition(7, "itemid")
    stays = m._stays(spark, mid_dir).repartition(3)
    stats = m.item_stats(m.first_day_chart(chart, stays))
    again = m.stats_for_items(stats, m.top_items(stats))
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, again.collect()))


def test_approx_distinct_items_within_error(spark, mid_dir):
    approx = m.approx_distinct_items(spark, mid_dir)
    exact = duckdb_frame(mid_dir, """
        WITH s AS (SELECT * FROM icustays WHERE los IS NOT NULL AND NOT isnan(los) AND los >= 0)
        SELECT c.stay_id, count(DISTINCT c.itemid) AS exact FROM chartevents c JOIN s USING (stay_id)
        WHERE c.charttime BETWEEN s.intime AND s.intime + INTERVAL 24 HOUR GROUP BY c.stay_id""")
    got = approx.toPandas().merge(exact, on="stay_id", how="outer")
    assert len(got) == len(exact) == len(approx.toPandas())
    err = (got["distinct_items"] - got["exact"]).abs()
    assert (err <= (0.05 * got["exact"]).clip(lower=1)).all()


def test_train_vocabulary_ignores_other_stays(spark, mid_dir, tmp_path):
    chart = m.read_table(spark, mid_dir, "chartevents", m.CHART_COLUMNS)
    stays = m._stays(spark, mid_dir)
    fit = stays.where(F.col("subject_id") % 2 == 0)
    out = m.chart_features_with_vocabulary(chart, stays, fit, vocabulary_path=str(tmp_path / "v"))
    # Changing rows of stays outside the fit set leaves the vocabulary alone.
    others = chart.join(fit.select("stay_id"), "stay_id", "left_anti")
    doubled = chart.unionByName(others).unionByName(others)
    again = m.chart_features_with_vocabulary(doubled, stays, fit)
    assert sorted({r.itemid for r in out.collect()}) == sorted({r.itemid for r in again.collect()})
    from staylens.operators.vocabulary import load_vocabulary
    assert len(load_vocabulary(spark, str(tmp_path / "v"))["chart"]) == len({r.itemid for r in out.collect()})
