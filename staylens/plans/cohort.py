"""The labelled stay cohort and its admission-time features.

A stay is *labelled* when its length of stay (LOS, days) is present, a number
and not negative. Stays with a missing LOS are dropped and counted; stays with
a negative LOS are set aside in a quarantine output for review. Each labelled
stay carries its three-class LOS label and 14 features known at ICU admission:
demographics, admission context and the time of and delay to ICU admission.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.calendar import admit_calendar, admit_delay
from staylens.functions.labels import los_category, paper_style_category, usable_los
from staylens.functions.leakage import DROP_RULES, GUARD_RULES, assert_no_leakage
from staylens.session import run_folder
from staylens.sources.raw import read_table, table_columns

KEYS = ["subject_id", "hadm_id", "stay_id"]

# Base features in frame order: eight categorical, then six numeric.
CATEGORICAL_BASE = [
    "gender", "admission_type", "admission_location", "insurance", "marital_status",
    "race", "language", "first_careunit",
]
BASE_FEATURES = [
    "gender", "anchor_age", "admission_type", "admission_location", "insurance",
    "marital_status", "race", "language", "first_careunit",
    "icu_admit_hour", "icu_admit_dayofweek", "icu_admit_weekend",
    "hospital_to_icu_hours", "direct_icu_admit",
]
NUMERIC_BASE = [f for f in BASE_FEATURES if f not in CATEGORICAL_BASE]

STAY_COLUMNS = ["stay_id", "subject_id", "hadm_id", "first_careunit", "intime", "los"]
ADMISSION_COLUMNS = [
    "subject_id", "hadm_id", "admittime", "admission_type", "admission_location",
    "insurance", "language", "marital_status", "race",
]


def read_stays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "icustays", STAY_COLUMNS)


def labelled_stays(stays: DataFrame) -> DataFrame:
    """Stays with a usable LOS and their label ``los_category``."""
    return stays.where(usable_los("los")).withColumn("los_category", los_category("los"))


def unlabelled_counts(stays: DataFrame) -> DataFrame:
    """One row: all stays, those missing LOS (null or NaN), negative LOS, labelled."""
    los = F.col("los")
    missing = los.isNull() | F.isnan(los)
    return stays.agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(missing).alias("missing_los"),
        F.count_if(~missing & (los < 0)).alias("negative_los"),
        F.count_if(usable_los(los)).alias("labelled"),
    )


def negative_los_stays(stays: DataFrame) -> DataFrame:
    """Stays with a negative LOS: not labelled, kept aside for review."""
    return stays.where(~F.isnan("los") & (F.col("los") < 0))


@dataclass
class CohortBuild:
    """The cohort frame with its drop report and quarantined rows."""

    frame: DataFrame
    dropped: DataFrame
    quarantine: DataFrame


def base_stay_features(
    stays: DataFrame, patients: DataFrame, admissions: DataFrame
) -> CohortBuild:
    """One row per labelled stay: keys, ``intime``, label and the 14 base features.

    Patients join on ``subject_id`` and admissions on ``subject_id`` and
    ``hadm_id``, both as left joins so a stay without a partner row keeps nulls.
    Both partner tables are keyed by their first column, so neither join can
    multiply stays; Spark picks broadcast or sort-merge from measured sizes.
    """
    labelled = labelled_stays(stays)
    pats = patients.select("subject_id", "gender", "anchor_age")
    adms = admissions.select(*ADMISSION_COLUMNS)
    joined = (
        labelled.join(pats, on="subject_id", how="left")
        .join(adms, on=["subject_id", "hadm_id"], how="left")
    )
    frame = joined.select(
        *KEYS, "intime", "los_category",
        "gender", "anchor_age", "admission_type", "admission_location", "insurance",
        "marital_status", "race", "language", "first_careunit",
        *admit_calendar("intime"), *admit_delay("admittime", "intime"),
    )
    assert_no_leakage(BASE_FEATURES)
    return CohortBuild(frame, unlabelled_counts(stays), negative_los_stays(stays))


BASE_INPUTS = {
    "icustays": STAY_COLUMNS, "patients": ["subject_id", "gender", "anchor_age"], "admissions": ADMISSION_COLUMNS,
}


def read_base_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stays, patients and admissions with the columns the base features need."""
    return tuple(read_table(spark, root, name, columns) for name, columns in BASE_INPUTS.items())


# ---------------------------------------------------------------------------
# Jobs over a raw folder, one per query.
# ---------------------------------------------------------------------------


def los_cohort_scan(spark: SparkSession, root: str) -> DataFrame:
    """Stay keys and LOS for label validation, dropping unusable or negative LOS."""
    stays = read_table(spark, root, "icustays", ["subject_id", "hadm_id", "stay_id", "los"])
    keep = F.col("subject_id").isNotNull() & F.col("stay_id").isNotNull() & usable_los("los")
    return stays.where(keep)


LOS_COHORT_SCAN_SQL = """
SELECT subject_id, hadm_id, stay_id, los FROM icustays
WHERE subject_id IS NOT NULL AND stay_id IS NOT NULL AND los IS NOT NULL
  AND NOT isnan(los) AND los >= 0
"""


def drop_unlabelled(spark: SparkSession, root: str) -> DataFrame:
    """Stays kept and dropped for lack of a usable LOS; those with a negative one are written to a quarantine folder."""
    stays = read_stays(spark, root)
    quarantine_negative_los(stays)
    return unlabelled_counts(stays)


def quarantine_negative_los(stays: DataFrame, folder: str | None = None) -> str:
    """Write the stays with a negative LOS to ``folder``, by default a new one in the shared folder; returns it."""
    folder = folder or run_folder(stays.sparkSession, "quarantined-stays")
    stays.where((F.col("los") < 0) & ~F.isnan("los")).write.parquet(folder)
    return folder


DROP_UNLABELLED_SQL = """
SELECT count(*)::BIGINT AS stays,
       count(*) FILTER (WHERE los IS NULL OR isnan(los))::BIGINT AS missing_los,
       count(*) FILTER (WHERE los IS NOT NULL AND NOT isnan(los) AND los < 0)::BIGINT AS negative_los,
       count(*) FILTER (WHERE los IS NOT NULL AND NOT isnan(los) AND los >= 0)::BIGINT AS labelled
FROM icustays
"""


def los_category_labels(spark: SparkSession, root: str) -> DataFrame:
    """The three-class LOS label of every labelled stay."""
    return labelled_stays(read_stays(spark, root)).select("stay_id", "los", "los_category")


LOS_CATEGORY_SQL = """
SELECT stay_id, los,
       (CASE WHEN los < 2 THEN 0 WHEN los > 7 THEN 2 ELSE 1 END)::BIGINT AS los_category
FROM icustays WHERE los IS NOT NULL AND NOT isnan(los) AND los >= 0
"""


def binning_schemes(stays: DataFrame) -> DataFrame:
    """Both binning schemes for each stay of the LOS cohort."""
    keep = F.col("subject_id").isNotNull() & F.col("stay_id").isNotNull() & usable_los("los")
    return stays.where(keep).select(
        "subject_id", "stay_id", "los",
        los_category("los").alias("current_category"),
        paper_style_category("los").alias("paper_style_category"),
    )


def los_binning_schemes(spark: SparkSession, root: str) -> DataFrame:
    """Current (2/7-day) and alternative (7/14-day) LOS classes per stay."""
    return binning_schemes(read_stays(spark, root))


LOS_BINNING_SCHEMES_SQL = """
SELECT subject_id, stay_id, los,
       (CASE WHEN los < 2 THEN 0 WHEN los <= 7 THEN 1 ELSE 2 END)::BIGINT AS current_category,
       (CASE WHEN los <= 7 THEN 0 WHEN los <= 14 THEN 1 ELSE 2 END)::BIGINT AS paper_style_category
FROM icustays
WHERE subject_id IS NOT NULL AND stay_id IS NOT NULL AND los IS NOT NULL
  AND NOT isnan(los) AND los >= 0
"""


def admit_calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Hour, weekday (Monday 0) and weekend flag of every ICU admission."""
    stays = read_table(spark, root, "icustays", ["stay_id", "intime"])
    return stays.select("stay_id", *admit_calendar("intime"))


ADMIT_CALENDAR_SQL = """
SELECT stay_id, hour(intime)::BIGINT AS icu_admit_hour,
       (isodow(intime) - 1)::BIGINT AS icu_admit_dayofweek,
       (CASE WHEN isodow(intime) IN (6, 7) THEN 1 ELSE 0 END)::BIGINT AS icu_admit_weekend
FROM icustays
"""


def admit_delay_features(spark: SparkSession, root: str) -> DataFrame:
    """Hours from hospital to ICU admission (floored at 0) and the direct flag."""
    stays = read_table(spark, root, "icustays", ["stay_id", "subject_id", "hadm_id", "intime"])
    adms = read_table(spark, root, "admissions", ["subject_id", "hadm_id", "admittime"])
    joined = stays.join(adms, on=["subject_id", "hadm_id"], how="left")
    return joined.select("stay_id", *admit_delay("admittime", "intime"))


ADMIT_DELAY_SQL = """
WITH d AS (
  SELECT s.stay_id, date_diff('microsecond', a.admittime, s.intime) / 3600000000.0 AS h
  FROM icustays s LEFT JOIN admissions a ON s.subject_id = a.subject_id AND s.hadm_id = a.hadm_id
)
SELECT stay_id, CASE WHEN h < 0 THEN 0.0 ELSE h END AS hospital_to_icu_hours,
       (CASE WHEN (CASE WHEN h < 0 THEN 0.0 ELSE h END) <= 6 THEN 1 ELSE 0 END)::BIGINT AS direct_icu_admit
FROM d
"""


def base_stay_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The labelled cohort with its 14 admission-time features.

    The counts of dropped stays and the stays with a negative LOS are written to the shared folder.
    """
    inputs = read_base_inputs(spark, root)
    built = base_stay_features(*inputs)
    built.dropped.write.json(run_folder(spark, "dropped-stays"))
    quarantine_negative_los(inputs[0])
    return built.frame


BASE_STAY_FEATURES_SQL = """
WITH s AS (
  SELECT * FROM icustays WHERE los IS NOT NULL AND NOT isnan(los) AND los >= 0
), j AS (
  SELECT s.subject_id, s.hadm_id, s.stay_id, s.intime, s.los, s.first_careunit,
         p.gender, p.anchor_age, a.admittime, a.admission_type, a.admission_location,
         a.insurance, a.marital_status, a.race, a.language,
         date_diff('microsecond', a.admittime, s.intime) / 3600000000.0 AS h
  FROM s LEFT JOIN patients p ON s.subject_id = p.subject_id
         LEFT JOIN admissions a ON s.subject_id = a.subject_id AND s.hadm_id = a.hadm_id
)
SELECT subject_id, hadm_id, stay_id, intime,
       (CASE WHEN los < 2 THEN 0 WHEN los > 7 THEN 2 ELSE 1 END)::BIGINT AS los_category,
       gender, anchor_age, admission_type, admission_location, insurance, marital_status,
       race, language, first_careunit,
       hour(intime)::BIGINT AS icu_admit_hour,
       (isodow(intime) - 1)::BIGINT AS icu_admit_dayofweek,
       (CASE WHEN isodow(intime) IN (6, 7) THEN 1 ELSE 0 END)::BIGINT AS icu_admit_weekend,
       CASE WHEN h < 0 THEN 0.0 ELSE h END AS hospital_to_icu_hours,
       (CASE WHEN (CASE WHEN h < 0 THEN 0.0 ELSE h END) <= 6 THEN 1 ELSE 0 END)::BIGINT AS direct_icu_admit
FROM j
"""


def leakage_column_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every column name of the stay, admission and patient tables under both rule sets."""
    names = []
    for table in ("icustays", "admissions", "patients"):
        names += table_columns(spark, root, table)
    distinct = sorted(set(names))
    df = spark.createDataFrame([(n,) for n in distinct], "column_name string")
    return df.select(
        "column_name",
        DROP_RULES.column("column_name").alias("dropped"),
        GUARD_RULES.column("column_name").alias("rejected"),
    )


LEAKAGE_SAFE_PROJECTION_SQL = """
WITH n AS (
  SELECT DISTINCT column_name FROM information_schema.columns
  WHERE table_name IN ('icustays', 'admissions', 'patients')
), l AS (SELECT column_name, lower(column_name) AS x, string_split(lower(column_name), '_') AS parts FROM n)
SELECT column_name,
  (x IN ('los', 'outtime', 'admittime', 'duration', 'event_observed', 'last_careunit')
   OR contains(x, 'dischtime') OR contains(x, 'deathtime') OR contains(x, 'dod') OR contains(x, 'expire')
   OR contains(x, 'discharge') OR ends_with(x, '_last_24h') OR ends_with(x, '_trend_24h')) AS dropped,
  (x IN ('los', 'outtime', 'dischtime', 'deathtime', 'dod', 'death_time', 'death_date', 'hospital_expire_flag',
         'event_observed', 'duration', 'last_careunit', 'los_category')
   OR list_has_any(parts, ['outtime', 'dischtime', 'deathtime', 'dod', 'los'])
   OR len(list_filter(parts, lambda p: starts_with(p, 'death'))) > 0
   OR contains(x, 'expire') OR contains(x, 'discharge') OR contains(x, 'last_careunit')) AS rejected
FROM l
"""


def duplicate_keys(df: DataFrame, key: str = "stay_id") -> DataFrame:
    """Keys that occur in more than one row, with how often (all of them)."""
    return (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    )


class DuplicateKeyError(ValueError):
    """A frame that must hold one row per key holds more."""


def assert_unique_key(df: DataFrame, key: str = "stay_id", source: str = "frame") -> None:
    """Fail when ``key`` is absent or repeated; the message shows up to ten offenders."""
    if key not in df.columns:
        raise DuplicateKeyError(f"{source} has no {key} column")
    sample = duplicate_keys(df, key).limit(10).collect()
    if sample:
        raise DuplicateKeyError(f"{source} repeats {key}: {[tuple(r) for r in sample]}")


def duplicate_stay_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stay ids occurring in more than one stay row."""
    return duplicate_keys(read_table(spark, root, "icustays", ["stay_id"]), "stay_id")


DUPLICATE_STAY_KEYS_SQL = """
SELECT stay_id, count(*)::BIGINT AS rows FROM icustays GROUP BY stay_id HAVING count(*) > 1
"""
