"""Audit of a training run's outputs: split manifest and prediction table.

Each check counts offending rows; a check passes when it counts none. All
counts come from one aggregate over the manifest and one over the predictions,
then the wide row is unpivoted into one row per check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.labels import CLASSES
from staylens.operators.splits import split_overlap

SPLIT_NAMES = ("train", "val", "test")
TOLERANCE = 1e-9
CHECKS = (
    "split_integrity", "splits_present", "labels_valid", "predictions_valid",
    "probabilities_complete", "support_matches",
)


def _in_classes(col: str) -> F.Column:
    return F.col(col).isNotNull() & F.col(col).isin(*CLASSES)


def audit_run(manifest: DataFrame, predictions: DataFrame, split_names=SPLIT_NAMES) -> DataFrame:
    """``(check, violations, passed)`` for a split manifest and its predictions.

    ``manifest``: subject_id, split, los_category per stay. ``predictions``:
    los_category, predicted_los_category and prob_class_0..2 per scored stay.
    """
    overlap = split_overlap(manifest).agg(F.count(F.lit(1)).alias("split_integrity"))
    present = manifest.agg(*[F.max(F.col("split") == s).alias(f"has_{s}") for s in split_names])
    missing = sum(F.when(F.coalesce(F.col(f"has_{s}"), F.lit(False)), 0).otherwise(1) for s in split_names)
    labels = manifest.agg(F.count_if(~_in_classes("los_category")).alias("labels_valid"))
    probs = [F.col(f"prob_class_{c}") for c in CLASSES]
    lacking = F.lit(False)
    for p in probs:
        lacking = lacking | p.isNull()
    bad_sum = F.abs(sum(probs) - F.lit(1.0)) > TOLERANCE
    scored = predictions.agg(
        F.count_if(~_in_classes("predicted_los_category")).alias("predictions_valid"),
        F.count_if(lacking | F.coalesce(bad_sum, F.lit(True))).alias("probabilities_complete"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(_in_classes("los_category") & _in_classes("predicted_los_category")).alias("_cells"),
        F.count_if(_in_classes("los_category")).alias("_support"),
    )
    scored = scored.select(
        "predictions_valid", "probabilities_complete",
        F.abs(F.col("_support") - F.col("_cells")).alias("support_matches"),
    )
    parts = [
        overlap.select(F.lit("split_integrity").alias("check"), F.col("split_integrity").alias("violations")),
        present.select(F.lit("splits_present").alias("check"), missing.alias("violations")),
        labels.select(F.lit("labels_valid").alias("check"), F.col("labels_valid").alias("violations")),
        scored.unpivot([], ["predictions_valid", "probabilities_complete", "support_matches"],
                       "check", "violations"),
    ]
    long = parts[0]
    for part in parts[1:]:
        long = long.unionByName(part)
    violations = F.col("violations").cast("bigint")
    return long.select("check", violations.alias("violations"), (violations == 0).alias("passed"))
