"""Vocabularies: the most frequent levels of a column, as fitted, storable state.

Pivoted features get one column per level, so the level list bounds the width
of the feature frame. The list is computed as a distributed aggregate followed
by a top-N (``TakeOrderedAndProject``); only the N winners reach the driver.
Ties are broken by the level itself so the vocabulary never depends on row
order or partitioning.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def level_counts(df: DataFrame, level_col: str) -> DataFrame:
    """Rows per level (nulls excluded), as ``(level_col, rows)``."""
    return df.where(F.col(level_col).isNotNull()).groupBy(level_col).agg(F.count(F.lit(1)).alias("rows"))


def top_levels(df: DataFrame, level_col: str, n: int, counts: DataFrame | None = None) -> DataFrame:
    """The ``n`` levels with most rows: ``(level_col, rows, rank)``, rank from 1.

    Ties go to the smaller level. ``counts`` may pass pre-aggregated
    ``(level_col, rows)`` to rank instead of counting ``df``.
    """
    counted = counts if counts is not None else level_counts(df, level_col)
    top = counted.orderBy(F.col("rows").desc(), F.col(level_col).asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col(level_col).asc()))
    return top.select(level_col, "rows", rank.cast("bigint").alias("rank"))


def collect_levels(top: DataFrame, level_col: str) -> list:
    """The ranked levels of a :func:`top_levels` result, best first (at most N values)."""
    return [row[level_col] for row in top.orderBy("rank").select(level_col).collect()]


def save_vocabulary(spark, path: str, vocabulary: dict[str, list]) -> None:
    """Store vocabularies (name to ordered levels) as a one-row JSON table."""
    spark.createDataFrame([(json.dumps(vocabulary),)], "vocabulary string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def load_vocabulary(spark, path: str) -> dict[str, list]:
    return json.loads(spark.read.text(path).first()[0])
