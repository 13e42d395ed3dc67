"""Exact running totals over a global order without a single-partition window.

A window ordered over a whole table (``Window.orderBy(...)`` with no
partition) sends every row to one task. Instead rows are cut into ordered
buckets (approximate quantiles of the order column, or a bucket column the
caller already has, such as a hash prefix); the per-bucket totals form a small
table whose running sums give each bucket's offset; a window partitioned by
bucket adds the running total inside the bucket. The result is exact: the
buckets only decide which task sorts which rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 128
QUANTILE_ACCURACY = 10_000


def quantile_buckets(
    df: DataFrame,
    order_col: str,
    partition_cols: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
    bucket_col: str = "_bucket",
) -> DataFrame:
    """Add ``bucket_col``: the ordered bucket of ``order_col`` within its partition.

    Bucket boundaries are approximate quantiles per partition, so buckets hold
    similar row counts whatever the distribution. Equal values always share a
    bucket, and bucket order follows value order.
    """
    probs = [i / buckets for i in range(1, buckets)]
    keys = list(partition_cols) or []
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    bounds = grouped.agg(
        F.array_distinct(F.percentile_approx(order_col, probs, QUANTILE_ACCURACY)).alias("_bounds")
    )
    value = F.col(order_col)
    bucket = F.size(F.filter(F.col("_bounds"), lambda b: b < value))
    if keys:
        joined = df.join(F.broadcast(bounds), on=keys, how="left")
    else:
        joined = df.withColumn("_one", F.lit(1)).join(
            F.broadcast(bounds.withColumn("_one", F.lit(1))), on="_one", how="left"
        ).drop("_one")
    return joined.withColumn(bucket_col, F.coalesce(bucket, F.lit(0))).drop("_bounds")


def totals_before(
    df: DataFrame,
    order_cols: Sequence[str],
    weight_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
    bucket_col: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
    suffix: str = "_before",
) -> DataFrame:
    """For each row, the sums of ``weight_cols`` over rows ordered strictly before it.

    Rows are ordered by ``order_cols`` within ``partition_cols``; the order must
    be strict (pre-aggregate ties first). ``bucket_col`` names an existing
    column whose values increase with the order (for example a hash prefix);
    without it, quantile buckets of the first order column are computed.
    Adds one ``<weight><suffix>`` column per weight column.
    """
    parts = list(partition_cols)
    if bucket_col is None:
        df = quantile_buckets(df, order_cols[0], parts, buckets)
        bucket_col = "_bucket"
    bucket_keys = parts + [bucket_col]
    per_bucket = df.groupBy(*bucket_keys).agg(*[F.sum(w).alias(w) for w in weight_cols])
    bucket_window = (Window.partitionBy(*parts) if parts else Window.partitionBy(F.lit(0)))
    bucket_window = bucket_window.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *bucket_keys,
        *[F.coalesce(F.sum(w).over(bucket_window), F.lit(0)).alias(f"_off_{w}") for w in weight_cols],
    )
    row_window = (
        Window.partitionBy(*bucket_keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    )
    inside = df.select(
        "*", *[F.coalesce(F.sum(w).over(row_window), F.lit(0)).alias(f"_in_{w}") for w in weight_cols]
    )
    out = inside.join(offsets, on=bucket_keys, how="left")
    return out.select(
        *[c for c in df.columns if c != "_bucket"],
        *[(F.col(f"_off_{w}") + F.col(f"_in_{w}")).alias(f"{w}{suffix}") for w in weight_cols],
    )
