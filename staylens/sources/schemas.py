"""Declared schemas of the raw intensive-care tables.

Readers never infer types: every table is read by column name and brought to
these types, so a CSV export and a Parquet export of the same table give the
same DataFrame.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
D = T.DoubleType()
S = T.StringType()
TS = T.TimestampNTZType()
DT = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "d_items": _schema(
        ("itemid", L), ("label", S), ("abbreviation", S), ("linksto", S), ("category", S),
        ("unitname", S), ("param_type", S), ("lownormalvalue", D), ("highnormalvalue", D),
    ),
    "patients": _schema(
        ("subject_id", L), ("gender", S), ("anchor_age", L), ("anchor_year", L),
        ("anchor_year_group", S), ("dod", DT),
    ),
    "admissions": _schema(
        ("hadm_id", L), ("subject_id", L), ("admittime", TS), ("dischtime", TS), ("deathtime", TS),
        ("admission_type", S), ("admission_location", S), ("discharge_location", S),
        ("insurance", S), ("language", S), ("marital_status", S), ("race", S),
        ("hospital_expire_flag", L),
    ),
    "icustays": _schema(
        ("stay_id", L), ("subject_id", L), ("hadm_id", L), ("first_careunit", S),
        ("last_careunit", S), ("intime", TS), ("outtime", TS), ("los", D),
    ),
    "chartevents": _schema(
        ("subject_id", L), ("hadm_id", L), ("stay_id", L), ("charttime", TS), ("storetime", TS),
        ("itemid", L), ("value", S), ("valuenum", D), ("valueuom", S), ("warning", L),
    ),
    "labevents": _schema(
        ("labevent_id", L), ("subject_id", L), ("hadm_id", L), ("specimen_id", L), ("itemid", L),
        ("charttime", TS), ("storetime", TS), ("value", S), ("valuenum", D), ("valueuom", S),
        ("flag", S), ("priority", S),
    ),
    "inputevents": _schema(
        ("subject_id", L), ("hadm_id", L), ("stay_id", L), ("orderid", L), ("starttime", TS),
        ("endtime", TS), ("storetime", TS), ("itemid", L), ("amount", D), ("amountuom", S),
        ("rate", D), ("rateuom", S), ("ordercategoryname", S), ("statusdescription", S),
    ),
    "outputevents": _schema(
        ("subject_id", L), ("hadm_id", L), ("stay_id", L), ("charttime", TS), ("storetime", TS),
        ("itemid", L), ("value", D), ("valueuom", S),
    ),
    "procedureevents": _schema(
        ("subject_id", L), ("hadm_id", L), ("stay_id", L), ("orderid", L), ("starttime", TS),
        ("endtime", TS), ("itemid", L), ("value", D), ("valueuom", S), ("location", S),
        ("ordercategoryname", S), ("statusdescription", S),
    ),
    "prescriptions": _schema(
        ("subject_id", L), ("hadm_id", L), ("pharmacy_id", L), ("starttime", TS), ("stoptime", TS),
        ("drug_type", S), ("drug", S), ("dose_val_rx", S), ("dose_unit_rx", S), ("route", S),
    ),
    "radiology": _schema(
        ("note_id", S), ("subject_id", L), ("hadm_id", L), ("note_type", S), ("note_seq", L),
        ("charttime", TS), ("storetime", TS), ("text", S),
    ),
}

ENTITY_TABLES = ("icustays", "patients", "admissions", "d_items")
EVENT_TABLES = (
    "chartevents", "labevents", "inputevents", "outputevents",
    "procedureevents", "prescriptions", "radiology",
)
RAW_TABLES = ENTITY_TABLES[:3] + ("d_items",) + EVENT_TABLES
