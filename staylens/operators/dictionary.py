"""The item dictionary and its lookup onto event rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_dictionary(d_items: DataFrame) -> DataFrame:
    """One row per (linksto, itemid); repeated item ids resolved deterministically.

    Rows without ``linksto`` are left out. Among repeated rows the one with the
    smallest label, then smallest category, wins (byte order, which is code
    point order; nulls last).
    """
    best = F.min(
        F.struct(
            F.col("label").isNull().alias("label_null"), F.col("label").alias("label"),
            F.col("category").isNull().alias("category_null"), F.col("category").alias("category"),
        )
    ).alias("best")
    return (
        d_items.where(F.col("linksto").isNotNull())
        .groupBy("linksto", "itemid")
        .agg(best)
        .select("linksto", "itemid", "best.label", "best.category")
    )


def dictionary_for(d_items: DataFrame | None, linksto: str) -> DataFrame | None:
    """The dictionary rows of one source table: ``(itemid, label, category)``."""
    if d_items is None:
        return None
    return item_dictionary(d_items).where(F.col("linksto") == linksto).select("itemid", "label", "category")


def attach_item_labels(events: DataFrame, dictionary: DataFrame | None) -> DataFrame:
    """Add ``item_label`` and ``item_category`` to events by ``itemid``.

    The label falls back to the item id as decimal text and the category to
    ``unknown`` when the item is absent or its value is null, also when there
    is no dictionary at all.
    """
    if dictionary is None:
        return events.select(
            "*",
            F.col("itemid").cast("string").alias("item_label"),
            F.lit("unknown").alias("item_category"),
        )
    # The dictionary describes item types, not events, so it stays small as the
    # data grows; no broadcast is forced. Spark broadcasts it when its measured
    # size is under the broadcast threshold (adaptive execution re-checks at
    # run time) and falls back to a shuffle join otherwise.
    lookup = dictionary.select(
        F.col("itemid").alias("_d_itemid"), F.col("label").alias("_d_label"),
        F.col("category").alias("_d_category"),
    )
    joined = events.join(lookup, events["itemid"] == lookup["_d_itemid"], "left")
    return joined.select(
        *[events[c] for c in events.columns],
        F.coalesce(F.col("_d_label"), F.col("itemid").cast("string")).alias("item_label"),
        F.coalesce(F.col("_d_category"), F.lit("unknown")).alias("item_category"),
    )
