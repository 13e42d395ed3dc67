"""Cohort profiling: class balance under two LOS binning schemes, overall and per split.

Used to decide whether the current 2/7-day bins or a longer 7/14-day
alternative give the long-stay class enough support to train on. All tables
are small aggregates; the shares use a window over the aggregated rows (one
row per scheme and class), never over stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.labels import (
    CURRENT_LABELS, CURRENT_SCHEME, PAPER_STYLE_LABELS, PAPER_STYLE_SCHEME,
)
from staylens.plans.cohort import binning_schemes, read_stays
from staylens.session import run_folder

# A scheme whose long class holds under this percent or this many stays is sparse.
SPARSE_PERCENT = 5.0
SPARSE_COUNT = 500
# The current scheme wins when its long-class share exceeds the alternative's by this factor.
SUPPORT_RATIO = 1.5


def _label_map(labels) -> F.Column:
    return F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(i), F.lit(lab))])


def stacked_schemes(binned: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per stay and scheme: ``(scheme, class, label, *extra)``."""
    extra = extra or []
    current = binned.select(
        F.lit(CURRENT_SCHEME).alias("scheme"), F.col("current_category").alias("class"),
        _label_map(CURRENT_LABELS)[F.col("current_category")].alias("label"), *extra,
    )
    paper = binned.select(
        F.lit(PAPER_STYLE_SCHEME).alias("scheme"), F.col("paper_style_category").alias("class"),
        _label_map(PAPER_STYLE_LABELS)[F.col("paper_style_category")].alias("label"), *extra,
    )
    return current.unionByName(paper)


def class_distribution_of(binned: DataFrame) -> DataFrame:
    """Count and percent of stays per scheme and observed class."""
    counts = stacked_schemes(binned).groupBy("scheme", "class", "label").agg(
        F.count(F.lit(1)).alias("count")
    )
    total = F.sum("count").over(Window.partitionBy("scheme"))
    return counts.select("scheme", "class", "label", "count", (F.col("count") * 100.0 / total).alias("percent"))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stays per class under both binning schemes, stacked."""
    return class_distribution_of(binning_schemes(read_stays(spark, root)))


_BINNED_SQL = """
WITH b AS (
  SELECT subject_id, stay_id, los,
         CASE WHEN los < 2 THEN 0 WHEN los <= 7 THEN 1 ELSE 2 END AS cur,
         CASE WHEN los <= 7 THEN 0 WHEN los <= 14 THEN 1 ELSE 2 END AS pap
  FROM icustays WHERE subject_id IS NOT NULL AND stay_id IS NOT NULL AND los IS NOT NULL
    AND NOT isnan(los) AND los >= 0
), s AS (
  SELECT 'Current: <2, 2-7, >7' AS scheme, cur AS class,
         ['Class 0: <2 days', 'Class 1: 2-7 days', 'Class 2: >7 days'][cur + 1] AS label, subject_id FROM b
  UNION ALL
  SELECT 'Paper-style: <=7, 7-14, >14', pap,
         ['Short: <=7 days', 'Medium: 7-14 days', 'Long: >14 days'][pap + 1], subject_id FROM b
), d AS (
  SELECT scheme, class::BIGINT AS class, label, count(*)::BIGINT AS count FROM s GROUP BY ALL
)
"""

CLASS_DISTRIBUTION_SQL = _BINNED_SQL + """
SELECT scheme, class, label, count, count * 100.0 / sum(count) OVER (PARTITION BY scheme) AS percent FROM d
"""


def binning_diagnostics_of(distribution: DataFrame) -> DataFrame:
    """Per scheme: smallest class, largest-to-smallest ratio and long-class support."""
    smallest = F.min(F.struct("count", "class", "label", "percent"))
    largest = F.max(F.struct(F.col("count"), (-F.col("class")).alias("neg_class")))
    long_row = F.max(F.when(F.col("class") == 2, F.struct("count", "percent")))
    agg = distribution.groupBy("scheme").agg(
        smallest.alias("s"), largest.alias("l"), long_row.alias("g")
    )
    long_label = (F.when(F.col("scheme") == CURRENT_SCHEME, F.lit(CURRENT_LABELS[2]))
                  .otherwise(F.lit(PAPER_STYLE_LABELS[2])))
    return agg.select(
        "scheme",
        F.col("s.label").alias("smallest_class"),
        F.col("s.count").alias("smallest_count"),
        F.col("s.percent").alias("smallest_percent"),
        (F.col("l.count") / F.col("s.count")).alias("largest_to_smallest_ratio"),
        long_label.alias("long_class"),
        F.coalesce(F.col("g.count"), F.lit(0)).cast("bigint").alias("long_count"),
        F.coalesce(F.col("g.percent"), F.lit(0.0)).alias("long_percent"),
    )


def binning_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    return binning_diagnostics_of(class_distribution(spark, root))


BINNING_DIAGNOSTICS_SQL = _BINNED_SQL + """
, p AS (SELECT scheme, class, label, count, count * 100.0 / sum(count) OVER (PARTITION BY scheme) AS percent FROM d)
SELECT scheme,
       arg_min(label, (count, class)) AS smallest_class,
       min(count) AS smallest_count,
       arg_min(percent, (count, class)) AS smallest_percent,
       max(count) / min(count) AS largest_to_smallest_ratio,
       CASE WHEN scheme LIKE 'Current%' THEN 'Class 2: >7 days' ELSE 'Long: >14 days' END AS long_class,
       coalesce(max(count) FILTER (WHERE class = 2), 0)::BIGINT AS long_count,
       coalesce(max(percent) FILTER (WHERE class = 2), 0.0) AS long_percent
FROM p GROUP BY scheme
"""


def binning_review_of(binned: DataFrame) -> DataFrame:
    """One row: long-class support under both schemes and which scheme to use."""
    counts = binned.agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(F.col("current_category") == 2).alias("current_long_count"),
        F.count_if(F.col("paper_style_category") == 2).alias("paper_long_count"),
    )
    cur_pct = F.col("current_long_count") * 100.0 / F.col("stays")
    pap_pct = F.col("paper_long_count") * 100.0 / F.col("stays")
    shares = counts.select(
        "stays", "current_long_count", cur_pct.alias("current_long_percent"),
        "paper_long_count", pap_pct.alias("paper_long_percent"),
    )
    verdict = (
        F.when((F.col("paper_long_percent") < SPARSE_PERCENT) | (F.col("paper_long_count") < SPARSE_COUNT),
               F.lit("paper_sparse"))
        .when(F.col("current_long_percent") > SUPPORT_RATIO * F.col("paper_long_percent"),
              F.lit("current_more_support"))
        .otherwise(F.lit("both_usable"))
    )
    return shares.select("*", verdict.alias("verdict"))


def los_binning_review(spark: SparkSession, root: str) -> DataFrame:
    """Compare the two schemes' long-stay support and state which to use.

    The class distribution and diagnostics tables are written beside it.
    """
    return los_binning_report(spark, root, run_folder(spark, "los-binning-review"))


def los_binning_report(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """The review with its class distribution and diagnostics written to ``out_dir``."""
    binned = binning_schemes(read_stays(spark, root))
    distribution = class_distribution_of(binned)
    distribution.coalesce(1).write.mode("errorifexists").option("header", True).csv(
        f"{out_dir}/class_distribution")
    binning_diagnostics_of(distribution).coalesce(1).write.mode("errorifexists").option(
        "header", True).csv(f"{out_dir}/binning_diagnostics")
    return binning_review_of(binned)


LOS_BINNING_REVIEW_SQL = """
WITH b AS (
  SELECT los FROM icustays WHERE subject_id IS NOT NULL AND stay_id IS NOT NULL AND los IS NOT NULL
    AND NOT isnan(los) AND los >= 0
), c AS (
  SELECT count(*)::BIGINT AS stays, count(*) FILTER (WHERE los > 7)::BIGINT AS current_long_count,
         count(*) FILTER (WHERE los > 14)::BIGINT AS paper_long_count FROM b
), p AS (
  SELECT stays, current_long_count, current_long_count * 100.0 / stays AS current_long_percent,
         paper_long_count, paper_long_count * 100.0 / stays AS paper_long_percent FROM c
)
SELECT *, CASE WHEN paper_long_percent < 5 OR paper_long_count < 500 THEN 'paper_sparse'
               WHEN current_long_percent > 1.5 * paper_long_percent THEN 'current_more_support'
               ELSE 'both_usable' END AS verdict
FROM p
"""


def class_by_split_of(binned_with_split: DataFrame) -> DataFrame:
    """Count, split total and percent per scheme, split and class.

    Input: binned stays (both schemes) with a ``split`` column.
    """
    counts = stacked_schemes(binned_with_split, ["split"]).groupBy("scheme", "split", "class").agg(
        F.count(F.lit(1)).alias("count")
    )
    total = F.sum("count").over(Window.partitionBy("scheme", "split"))
    return counts.select(
        "scheme", "split", "class", "count", total.alias("split_total"),
        (F.col("count") * 100.0 / total).alias("percent"),
    )


def split_summary_of(manifest: DataFrame) -> DataFrame:
    """Rows and distinct patients per split of a split manifest.

    Patients are counted per (split, patient) first, so the distinct count is
    a plain aggregate over pre-grouped rows.
    """
    per_patient = manifest.groupBy("split", "subject_id").agg(F.count(F.lit(1)).alias("n"))
    return per_patient.groupBy("split").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count("subject_id").alias("subjects")
    )
