"""Raw rows whose patient, admission, stay or item key has no partner.

The feature joins drop or mislabel such rows without a word. Each source is
counted per distinct key first, so a busy key travels as one row, and the
counts are then matched with the distinct keys of the reference table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources.raw import read_table

ADMISSION = ["subject_id", "hadm_id"]
STAY_SOURCES = ("chartevents", "inputevents", "outputevents", "procedureevents")
#: (source, reference, key columns, columns that must agree with the reference as well)
PAIRS = [
    ("admissions", "patients", ["subject_id"], []),
    ("icustays", "patients", ["subject_id"], []),
    *((source, "admissions", ADMISSION, []) for source in ("icustays", "labevents", "prescriptions", "radiology")),
    *((source, "icustays", ["stay_id"], ADMISSION) for source in STAY_SOURCES),
    *((source, "d_items", ["itemid"], []) for source in STAY_SOURCES),
]


def match_keys(source: DataFrame, reference: DataFrame, keys: list[str], agree: list[str] = ()) -> DataFrame:
    """One row: rows, null_keys, unmatched, unmatched_keys, conflicting and matched rows of ``source``.

    A row conflicts if the reference has its key, but with other values in the
    columns ``agree``, or if one of those is null. Repeated reference rows
    change nothing; of rows that share a key, one that agrees is enough.
    """
    counts = source.groupBy(*keys, *agree).agg(F.count(F.lit(1)).alias("n"))
    known = reference.select(*keys).distinct().withColumn("known", F.lit(True))
    joined = counts.join(known, keys, "left")
    if agree:
        whole = reference.select(*keys, *agree).distinct().withColumn("agrees", F.lit(True))
        joined = joined.join(whole, [*keys, *agree], "left")
    else:
        joined = joined.withColumn("agrees", F.col("known"))
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    state = (F.when(null_key, "null_keys").when(F.col("known").isNull(), "unmatched")
             .when(F.col("agrees").isNull(), "conflicting").otherwise("matched"))
    # Per key first: a key that comes with several values of ``agree`` counts once.
    by_key = joined.groupBy(*keys, state.alias("state")).agg(F.sum("n").alias("n"))
    rows = lambda name: F.coalesce(F.sum(F.when(F.col("state") == name, F.col("n"))), F.lit(0)).alias(name)
    return by_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), rows("null_keys"), rows("unmatched"),
        F.count_if(F.col("state") == "unmatched").alias("unmatched_keys"), rows("conflicting"), rows("matched"),
    )


def raw_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Partners of every key of the raw tables: one row per source and reference table."""
    parts = []
    for source, name, keys, agree in PAIRS:
        reference = read_table(spark, root, name, [*keys, *agree, *(["linksto"] if name == "d_items" else [])])
        if name == "d_items":
            reference = reference.where(F.col("linksto") == source)
        counted = match_keys(read_table(spark, root, source, [*keys, *agree]), reference, keys, agree)
        parts.append(counted.select(F.lit(source).alias("source"), F.lit(name).alias("reference"), "*"))
    return reduce(DataFrame.unionAll, parts)


def _pair_sql(source: str, name: str, keys: list[str], agree: list[str]) -> str:
    same = lambda columns: " AND ".join(f"r.{c} = e.{c}" for c in columns)
    table = f"(SELECT * FROM d_items WHERE linksto = '{source}')" if name == "d_items" else name
    missing = " OR ".join(f"e.{k} IS NULL" for k in keys)
    return f"""
SELECT '{source}' AS source, '{name}' AS reference, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE s = 0)::BIGINT AS null_keys, count(*) FILTER (WHERE s = 1)::BIGINT AS unmatched,
       count(DISTINCT k) FILTER (WHERE s = 1)::BIGINT AS unmatched_keys,
       count(*) FILTER (WHERE s = 2)::BIGINT AS conflicting, count(*) FILTER (WHERE s = 3)::BIGINT AS matched
FROM (SELECT ({', '.join(f'e.{k}' for k in keys)}, 0) AS k,
             CASE WHEN {missing} THEN 0 WHEN NOT EXISTS (SELECT 1 FROM {table} r WHERE {same(keys)}) THEN 1
                  WHEN NOT EXISTS (SELECT 1 FROM {table} r WHERE {same([*keys, *agree])}) THEN 2 ELSE 3 END AS s
      FROM {source} e)"""


RAW_KEY_AUDIT_SQL = "\nUNION ALL".join(_pair_sql(*pair) for pair in PAIRS)
