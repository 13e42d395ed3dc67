"""Item rules, the dictionary and the first-day feature blocks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staylens.functions.text import medication_category, note_modality, slug
from staylens.plans import blocks, items
from tests.conftest import assert_same_rows, duckdb_frame

CASES = [
    (items.item_slugs, items.ITEM_SLUGS_SQL),
    (items.item_dictionary_job, items.ITEM_DICTIONARY_SQL),
    (items.attach_item_labels_job, items.ATTACH_ITEM_LABELS_SQL),
    (items.volume_ml_job, items.VOLUME_ML_SQL),
    (items.urine_events, items.URINE_EVENTS_SQL),
    (items.medication_categories, items.MEDICATION_CATEGORY_SQL),
    (items.radiology_note_tags, items.RADIOLOGY_NOTE_TAGS_SQL),
    (blocks.stay_event_summary, blocks.STAY_EVENT_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), duckdb_frame(mid_dir, sql))


def test_slug_rules(spark):
    texts = ["  Normal Saline ", "FOLEY__Irrigant", "Ångström-α 2", None, "___", "x" * 70 + "_y", "a\tb"]
    got = [r.s for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(slug("t").alias("s")).collect()]
    assert got == ["normal_saline", "foley_irrigant", "ångström_α_2", "unknown", "unknown", "x" * 60, "a_b"]


def test_keyword_rules_first_match_and_null(spark):
    drugs = ["Vancomycin ", "HEPARIN", "insulin heparin", None, "water"]
    got = [r.c for r in spark.createDataFrame([(d,) for d in drugs], "d string")
           .select(medication_category("d").alias("c")).collect()]
    assert got == ["antibiotic", "anticoagulant", "anticoagulant", "other", "other"]
    notes = ["intact bones", "CT\nhead", "ct\rhead", "portable chest", None]
    got = [r.m for r in spark.createDataFrame([(n,) for n in notes], "n string")
           .select(note_modality("n").alias("m")).collect()]
    assert got == ["ct", "ct", "other", "xray", "other"]


def test_fluid_balance_of_regular_events(spark):
    """Made-up stays: a bolus every 6 hours and urine every 5 hours, both going on after the first day."""
    start = dt.datetime(2185, 3, 4, 17, 20)
    at = lambda hours: start + dt.timedelta(hours=hours)
    ids = (731, 8840, 50217)
    stays = spark.createDataFrame([(*ids, start), (731, 8841, 50218, at(120))],
                                  "subject_id long, hadm_id long, stay_id long, intime timestamp_ntz")
    given = [(*ids, at(h), 4001, 125.0, "ml", "Crystalloids") for h in range(0, 31, 6)]
    given += [(*ids, at(7), 4002, 1.5, "L", "Nutrition"), (*ids, at(8), 4003, 40.0, "mg", None)]
    inputs = spark.createDataFrame(given, "subject_id long, hadm_id long, stay_id long, starttime timestamp_ntz, itemid long, "
                                          "amount double, amountuom string, ordercategoryname string")
    measured = [(*ids, at(h), 4101, 80.0, "ml") for h in range(0, 31, 5)] + [(*ids, at(2), 4102, 0.25, "L")]
    outputs = spark.createDataFrame(measured, "subject_id long, hadm_id long, stay_id long, charttime timestamp_ntz, itemid long, "
                                              "value double, valueuom string")
    names = spark.createDataFrame([(4001, "Ringers Lactate", "Fluids"), (4002, "Tube Feed", "Nutrition"), (4003, "Furosemide", "Drugs"),
                                   (4101, "Void", "Output"), (4102, "Chest Drain", "Drains")], "itemid long, label string, category string")

    got = {r.stay_id: r.asDict() for r in blocks.fill_zeros(stays, blocks.input_block(inputs, stays, names)).collect()}
    first = got[50217]
    assert first["input_event_count_24h"] == 7 and first["input_unique_category_count_24h"] == 2
    assert first["input_total_volume_ml_24h"] == 5 * 125 + 1500
    assert first["input_item_volume_ml_ringers_lactate_total_24h"] == 5 * 125
    assert first["input_category_crystalloids_count_24h"] == 5 and first["input_category_unknown_count_24h"] == 1
    assert all(v == 0 for k, v in got[50218].items() if k != "stay_id")

    drained = {r.stay_id: r.asDict() for r in blocks.fill_zeros(stays, blocks.output_block(outputs, stays, names)).collect()}[50217]
    assert drained["output_event_count_24h"] == 6
    assert drained["output_total_volume_ml_24h"] == 5 * 80 + 250
    assert drained["output_urine_volume_ml_24h"] == 5 * 80


def test_long_block_has_every_stay_and_feature(spark, small_dir):
    df = blocks.procedure_features(spark, small_dir)
    stays = df.select("stay_id").distinct().count()
    feats = df.select("feature").distinct().count()
    assert df.count() == stays * feats
    assert df.where(F.col("value").isNull()).count() == 0


BLOCK_CASES = [
    (blocks.input_features, blocks.INPUT_FEATURES_SQL),
    (blocks.output_features, blocks.OUTPUT_FEATURES_SQL),
    (blocks.procedure_features, blocks.PROCEDURE_FEATURES_SQL),
    (blocks.prescription_features, blocks.PRESCRIPTION_FEATURES_SQL),
    (blocks.radiology_features, blocks.RADIOLOGY_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", BLOCK_CASES, ids=[c[0].__name__ for c in BLOCK_CASES])
def test_blocks_match_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), duckdb_frame(mid_dir, sql))
