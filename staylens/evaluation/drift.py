"""Which features are distributed differently in newly arrived stays than in those a model was built on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.ordering import totals_before
from staylens.plans.cohort import KEYS
from staylens.plans.frame import LABEL, feature_roles
from staylens.session import run_folder
from staylens.streaming.refresh import refreshed_store


def _level_counts(old: DataFrame, new: DataFrame, features: list[str]) -> DataFrame:
    """feature, categorical, value (numeric ones) or level, and the old and new stays that have it."""
    numeric, categorical = feature_roles(old, features)
    stays = old.select(F.lit(0).alias("arrived"), *features).unionByName(new.select(F.lit(1).alias("arrived"), *features))
    parts = []
    if numeric:
        rounded = stays.select("arrived", *[F.round(F.col(c).cast("double"), 6).alias(c) for c in numeric])
        parts.append(rounded.unpivot("arrived", numeric, "feature", "value").withColumns({"categorical": F.lit(False), "level": F.lit(None).cast("string")}))
    if categorical:
        text = stays.select("arrived", *[F.col(c).cast("string").alias(c) for c in categorical])
        parts.append(text.unpivot("arrived", categorical, "feature", "level").withColumns({"categorical": F.lit(True), "value": F.lit(None).cast("double")}))
    return reduce(DataFrame.unionByName, parts).groupBy("feature", "categorical", "value", "level").agg(
        F.sum(1 - F.col("arrived")).alias("old"), F.sum("arrived").alias("new"))


def compare_distributions(old: DataFrame, new: DataFrame, features: list[str], folder: str) -> DataFrame:
    """One row per feature: feature, old_values, new_values (values that are not null) and distance.

    distance is 0 for equal and 1 for disjoint distributions. For numbers, rounded to 6
    decimals, it is the largest gap between the shares of values up to any x; for text
    it is half the sum of the gaps between the shares of each level, null included. It is
    null where a side has no stays, or no values of a number. Counts are written to ``folder``.
    """
    _level_counts(old, new, features).write.parquet(f"{folder}/levels")
    counts = old.sparkSession.read.parquet(f"{folder}/levels")
    present = F.col("value").isNotNull() | F.col("level").isNotNull()
    given = lambda side: F.sum(F.when(present, F.col(side)).otherwise(0))
    totals = counts.groupBy("feature").agg(
        F.sum("old").alias("old_stays"), F.sum("new").alias("new_stays"), given("old").alias("old_values"), given("new").alias("new_values"))

    def gap(old_part: Column, new_part: Column, per: str) -> Column:
        return F.abs(F.try_divide(old_part, F.col(f"old_{per}")) - F.try_divide(new_part, F.col(f"new_{per}")))

    ranked = totals_before(counts.where("value is not null"), ["value"], ["old", "new"], ["feature"]).join(totals, "feature")
    numbers = ranked.groupBy("feature").agg(F.max(gap(F.col("old_before") + F.col("old"), F.col("new_before") + F.col("new"), "values")).alias("distance"))
    levels = counts.where("categorical").join(totals, "feature").groupBy("feature").agg((F.sum(gap(F.col("old"), F.col("new"), "stays")) / 2).alias("distance"))
    listed = old.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return listed.join(totals, "feature", "left").join(numbers.union(levels), "feature", "left").select(
        "feature", F.coalesce("old_values", F.lit(0)).alias("old_values"), F.coalesce("new_values", F.lit(0)).alias("new_values"), "distance")


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift of each feature of the modeling frame between its first stays and those that later loads brought."""
    store = refreshed_store(spark, root)
    old = spark.read.parquet(store.ledger()[0].snapshot)
    new = store.table().join(old.select("stay_id"), "stay_id", "left_anti")
    features = [c for c in old.columns if c not in (*KEYS, "intime", LABEL)]
    return compare_distributions(old, new, features, run_folder(spark, "feature-drift"))
