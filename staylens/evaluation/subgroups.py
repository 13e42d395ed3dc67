"""Model quality per patient group: every level of several attributes in one aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.evaluation.metrics import PREDICTION, TRUTH, summary_metrics
from staylens.functions.labels import CLASSES
from staylens.session import run_folder

MISSING = "Missing"


def subgroup_confusion(preds: DataFrame, attributes: list[str]) -> DataFrame:
    """Counts per attribute, level, actual and predicted class, zeros included, from one scan with grouping sets.

    Null levels become 'Missing'. Predictions are first counted per combination
    of attributes, so the sets work on few rows.
    """
    named = preds.select(TRUTH, PREDICTION, *[F.coalesce(F.col(a).cast("string"), F.lit(MISSING)).alias(a) for a in attributes])
    sets = [[F.col(a), F.col(TRUTH), F.col(PREDICTION)] for a in attributes]
    counted = named.groupingSets(sets, *attributes, TRUTH, PREDICTION).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("id"))
    # The one attribute of a set is the one whose bit is not set.
    width = len(attributes) + 2
    attribute = F.coalesce(*[F.when(F.col("id").bitwiseAND(1 << (width - 1 - i)) == 0, F.lit(a)) for i, a in enumerate(attributes)])
    level = F.coalesce(*attributes)
    cells = [F.sum(F.when((F.col(TRUTH) == a) & (F.col(PREDICTION) == p), F.col("n")).otherwise(0)).alias(f"n{a}{p}") for a in CLASSES for p in CLASSES]
    dense = counted.groupBy(attribute.alias("attribute"), level.alias("level")).agg(*cells)
    pairs = F.array(*[F.struct(F.lit(a).cast("bigint").alias("actual"), F.lit(p).cast("bigint").alias("predicted"), F.col(f"n{a}{p}").alias("count"))
                      for a in CLASSES for p in CLASSES])
    return dense.select("attribute", "level", F.explode(pairs).alias("c")).select("attribute", "level", "c.actual", "c.predicted", "c.count")


def subgroup_metrics(preds: DataFrame, attributes: list[str]) -> DataFrame:
    """Stays, macro F1, weighted F1 and balanced accuracy per attribute and level of (truth, prediction, attributes)."""
    group = ["attribute", "level"]
    # A few rows per level, written once so that the metrics don't scan the predictions again.
    folder = run_folder(preds.sparkSession, "subgroup-confusion")
    subgroup_confusion(preds, attributes).write.parquet(folder)
    confusion = preds.sparkSession.read.parquet(folder)
    stays = confusion.groupBy(*group).agg(F.sum("count").cast("bigint").alias("stays"))
    return stays.join(summary_metrics(confusion, group), group)
