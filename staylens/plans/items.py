"""Item-level reference jobs: slugs, the dictionary, labels and keyword classes.

These jobs show how the text rules classify what is actually in the tables:
one row per item, unit, drug or note, each counted over the whole table with a
partial aggregate before any lookup, so a hot item costs one row after the
map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.text import (
    is_urine, medication_category, note_body_region, note_flags, note_modality, slug,
    volume_factor,
)
from staylens.operators.dictionary import attach_item_labels, dictionary_for, item_dictionary
from staylens.sources.raw import read_table

_SLUG_SQL = (
    "coalesce(nullif(substr(regexp_replace(regexp_replace(lower({x}), '[^\\p{{L}}\\p{{N}}]+', '_', 'g'),"
    " '^_+|_+$', '', 'g'), 1, 60), ''), 'unknown')"
)


def slug_sql(expr: str) -> str:
    """The slug rule as a DuckDB expression (used by the reference SQL below)."""
    return _SLUG_SQL.format(x=expr)


def item_slugs(spark: SparkSession, root: str) -> DataFrame:
    """Every dictionary label with its normalised key."""
    d_items = read_table(spark, root, "d_items", ["itemid", "label"])
    return d_items.select("itemid", "label", slug("label").alias("slug"))


ITEM_SLUGS_SQL = f"SELECT itemid, label, {slug_sql('label')} AS slug FROM d_items"


def item_dictionary_job(spark: SparkSession, root: str) -> DataFrame:
    """One dictionary row per (linksto, itemid)."""
    return item_dictionary(read_table(spark, root, "d_items"))


_DICTIONARY_SQL = """
SELECT linksto, itemid, label, category FROM (
  SELECT *, row_number() OVER (PARTITION BY linksto, itemid
                               ORDER BY label ASC NULLS LAST, category ASC NULLS LAST) AS rn
  FROM d_items WHERE linksto IS NOT NULL) WHERE rn = 1
"""

ITEM_DICTIONARY_SQL = _DICTIONARY_SQL


def _item_counts(spark: SparkSession, root: str, table: str) -> DataFrame:
    events = read_table(spark, root, table, ["itemid"])
    return events.groupBy("itemid").agg(F.count(F.lit(1)).alias("rows"))


def attach_item_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """Input items with their row counts, labels and categories (with fallbacks)."""
    counts = _item_counts(spark, root, "inputevents")
    labelled = attach_item_labels(counts, dictionary_for(read_table(spark, root, "d_items"), "inputevents"))
    return labelled.select("itemid", "rows", "item_label", "item_category")


def _labels_sql(table: str) -> str:
    return f"""
WITH d AS ({_DICTIONARY_SQL}), c AS (SELECT itemid, count(*)::BIGINT AS rows FROM {table} GROUP BY itemid)
SELECT c.itemid, c.rows, coalesce(d.label, CAST(c.itemid AS VARCHAR)) AS item_label,
       coalesce(d.category, 'unknown') AS item_category
FROM c LEFT JOIN (SELECT * FROM d WHERE linksto = '{table}') d ON c.itemid = d.itemid
"""


ATTACH_ITEM_LABELS_SQL = _labels_sql("inputevents")


def volume_ml_job(spark: SparkSession, root: str) -> DataFrame:
    """Input volume rows per unit spelling, with the total in millilitres."""
    inputs = read_table(spark, root, "inputevents", ["amount", "amountuom"])
    factor = volume_factor("amountuom")
    return (
        inputs.where(factor.isNotNull())
        .groupBy("amountuom")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("amount") * factor).alias("total_ml"))
    )


VOLUME_ML_SQL = """
SELECT amountuom, count(*)::BIGINT AS rows,
       sum(CASE WHEN lower(amountuom) = 'l' THEN amount * 1000 ELSE amount END) AS total_ml
FROM inputevents WHERE lower(amountuom) IN ('ml', 'l') GROUP BY amountuom
"""


def urine_events(spark: SparkSession, root: str) -> DataFrame:
    """Output items flagged as urine measurements by label or category."""
    counts = _item_counts(spark, root, "outputevents")
    labelled = attach_item_labels(counts, dictionary_for(read_table(spark, root, "d_items"), "outputevents"))
    return labelled.select(
        "itemid", "rows", "item_label", is_urine("item_label", "item_category").alias("is_urine")
    )


URINE_EVENTS_SQL = f"""
WITH l AS ({_labels_sql('outputevents')})
SELECT itemid, rows, item_label,
       (lower(item_label) LIKE '%urine%' OR lower(item_label) LIKE '%foley%'
        OR lower(item_label) LIKE '%void%' OR lower(item_category) LIKE '%urine%') AS is_urine
FROM l
"""


def medication_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct drug text with its order count and medication class."""
    drugs = read_table(spark, root, "prescriptions", ["drug"])
    return drugs.groupBy("drug").agg(F.count(F.lit(1)).alias("rows")).select(
        "drug", "rows", medication_category("drug").alias("medication_category")
    )


def _keyword_case_sql(expr: str, rules, default: str = "other") -> str:
    parts = []
    for name, keywords in rules:
        test = " OR ".join(f"contains({expr}, '{k}')" for k in keywords)
        parts.append(f"WHEN {test} THEN '{name}'")
    return f"CASE {' '.join(parts)} ELSE '{default}' END"


def _medication_sql() -> str:
    from staylens.functions.text import MEDICATION_RULES
    return f"""
SELECT drug, count(*)::BIGINT AS rows,
       {_keyword_case_sql("lower(coalesce(drug, ''))", MEDICATION_RULES)} AS medication_category
FROM prescriptions GROUP BY drug
"""


MEDICATION_CATEGORY_SQL = _medication_sql()


def note_tags(notes: DataFrame) -> DataFrame:
    """Add modality, body region and the five finding flags to radiology notes."""
    return notes.select(
        "*",
        note_modality("text").alias("modality"),
        note_body_region("text").alias("body_region"),
        *note_flags("text"),
    )


def radiology_note_tags(spark: SparkSession, root: str) -> DataFrame:
    """Modality, body region and finding flags of every radiology note."""
    notes = read_table(spark, root, "radiology", ["note_id", "text"])
    return note_tags(notes).drop("text")


def _note_tags_sql() -> str:
    from staylens.functions.text import BODY_REGION_RULES, MODALITY_RULES, NOTE_FLAG_RULES
    t = "lower(coalesce(text, ''))"
    modality = _keyword_case_sql(t, MODALITY_RULES).replace("'ct\n'", "'ct' || chr(10)")
    flags = ",\n       ".join(
        f"(CASE WHEN {' OR '.join(f'contains({t}, {chr(39)}{k}{chr(39)})' for k in kws)} "
        f"THEN 1 ELSE 0 END)::BIGINT AS {name}"
        for name, kws in NOTE_FLAG_RULES
    )
    return f"""
SELECT note_id, {modality} AS modality,
       {_keyword_case_sql(t, BODY_REGION_RULES)} AS body_region,
       {flags}
FROM radiology
"""


RADIOLOGY_NOTE_TAGS_SQL = _note_tags_sql()
