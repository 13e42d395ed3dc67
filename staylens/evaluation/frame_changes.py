"""What differs between two builds of a frame: rows added, removed and changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.session import run_folder
from staylens.streaming.refresh import refreshed_store

RELATIVE = 1e-9


def value_differs(old: Column, new: Column, kind: str) -> Column:
    """True where two values differ; null equals null alone, and numbers may be ``RELATIVE`` apart."""
    if kind in ("double", "float"):
        near = F.abs(old - new) <= RELATIVE * F.greatest(F.abs(old), F.abs(new))
        return ~F.coalesce(old.eqNullSafe(new) | near, F.lit(False))
    return ~old.eqNullSafe(new)


def compare_frames(old: DataFrame, new: DataFrame, key: str = "stay_id") -> DataFrame:
    """One row per key that differs: key, change ('added', 'removed' or 'changed'), columns (those that differ; null unless changed).

    Both frames have the same columns and one row per key.
    """
    kinds = {name: kind for name, kind in new.dtypes if name != key}
    if sorted(old.columns) != sorted(new.columns):
        raise ValueError(f"the frames differ in columns {sorted(set(old.columns) ^ set(new.columns))}")
    side = lambda df, name: df.select(key, F.struct(*kinds).alias(name))
    both = side(old, "old").join(side(new, "new"), key, "full")
    differing = F.array_compact(F.array(*[
        F.when(value_differs(F.col("old")[c], F.col("new")[c], kind), F.lit(c)) for c, kind in kinds.items()]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    compared = both.select(key, change.alias("change"), F.when(change == "changed", differing).alias("columns"))
    return compared.where("change <> 'changed' or size(columns) > 0")


def frame_changes(spark: SparkSession, root: str) -> DataFrame:
    """What merging all later loads did to the modeling frame; how many stays changed in each column is written to the shared folder."""
    store = refreshed_store(spark, root)
    folder = run_folder(spark, "frame-changes")
    compare_frames(spark.read.parquet(store.ledger()[0].snapshot), store.table()).write.parquet(f"{folder}/stays")
    changes = spark.read.parquet(f"{folder}/stays")
    changes.select(F.explode("columns").alias("column")).groupBy("column").agg(F.count(F.lit(1)).alias("stays")).write.json(f"{folder}/columns")
    return changes.select("stay_id", "change", F.when(F.col("change") == "changed", F.size("columns")).cast("bigint").alias("changed_columns"))
