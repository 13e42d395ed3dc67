"""First-day numeric measurements: chart and lab events per stay and item.

Chart events carry their stay; lab results carry only patient and admission,
so a result is attributed to every stay of its admission whose first 24 hours
contain it. For each stay and each of the most frequent items the job reports
count, mean, minimum and maximum of the numeric values. Statistics are
computed once per (stay, item) for all items with a partial (map-side)
aggregate, then the item ranking reads that small table; the top-N filter is a
broadcast semi-join of at most N ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.calendar import hours_between
from staylens.operators.vocabulary import collect_levels, save_vocabulary, top_levels
from staylens.operators.windows import FIRST_DAY_HOURS, window_end, window_flags, window_join
from staylens.plans.cohort import labelled_stays, read_stays
from staylens.sources.raw import read_table

TOP_ITEMS = 20
STATS = ("count", "mean", "min", "max")

CHART_COLUMNS = ["stay_id", "charttime", "itemid", "valuenum"]
LAB_COLUMNS = ["labevent_id", "subject_id", "hadm_id", "charttime", "itemid", "valuenum"]


def numeric(values: DataFrame, col: str = "valuenum") -> DataFrame:
    """Rows whose value is a number (not null, not NaN)."""
    return values.where(F.col(col).isNotNull() & ~F.isnan(col))


def first_day_chart(chart: DataFrame, stays: DataFrame, hours: float = FIRST_DAY_HOURS) -> DataFrame:
    """Chart rows inside each labelled stay's first ``hours`` hours."""
    return window_join(chart, stays, ["stay_id"], "charttime", hours)


def first_day_labs(labs: DataFrame, stays: DataFrame, hours: float = FIRST_DAY_HOURS) -> DataFrame:
    """Lab rows attributed through the admission to every stay whose window holds them."""
    return window_join(labs, stays, ["subject_id", "hadm_id"], "charttime", hours)


def item_stats(values: DataFrame, item_col: str = "itemid", value_col: str = "valuenum") -> DataFrame:
    """Count, mean, min and max per (stay, item), over numeric values only."""
    v = F.col(value_col)
    return numeric(values, value_col).groupBy("stay_id", item_col).agg(
        F.count(F.lit(1)).alias("value_count"),
        F.avg(v).alias("value_mean"),
        F.min(v).alias("value_min"),
        F.max(v).alias("value_max"),
    )


def top_items(stats: DataFrame, n: int = TOP_ITEMS, item_col: str = "itemid") -> DataFrame:
    """The ``n`` items with most numeric rows: ``(itemid, rows, rank)``."""
    counts = stats.groupBy(item_col).agg(F.sum("value_count").alias("rows"))
    return top_levels(stats, item_col, n, counts=counts)


def stats_for_items(stats: DataFrame, items: DataFrame, item_col: str = "itemid") -> DataFrame:
    """Statistics restricted to a vocabulary of at most N items (broadcast semi-join)."""
    return stats.join(F.broadcast(items.select(item_col)), on=item_col, how="left_semi").select(
        *stats.columns
    )


def wide_item_stats(
    stats: DataFrame, items: Sequence[int], prefix: str, item_col: str = "itemid"
) -> tuple[DataFrame, list[str]]:
    """One row per stay with ``<prefix>_<item>_<stat>_24h`` columns for the given items.

    Columns are ordered by statistic, then item id as text. A stay with none of
    the items has no row; cells without a value are null.
    """
    cols, names = [], []
    for stat in STATS:
        source = f"value_{stat}"
        for item in sorted(items, key=str):
            name = f"{prefix}_{item}_{stat}_24h"
            cols.append(F.max(F.when(F.col(item_col) == F.lit(item), F.col(source))).alias(name))
            names.append(name)
    if not cols:
        return None, names
    wide = stats.where(F.col(item_col).isin(list(items))).groupBy("stay_id").agg(*cols)
    return wide, names


# ---------------------------------------------------------------------------
# Jobs over a raw folder.
# ---------------------------------------------------------------------------


def _stays(spark: SparkSession, root: str) -> DataFrame:
    return labelled_stays(read_stays(spark, root))


def first_day_chart_events(spark: SparkSession, root: str) -> DataFrame:
    """Chart events of labelled stays within 24 hours of ICU admission."""
    chart = read_table(spark, root, "chartevents", CHART_COLUMNS)
    rows = first_day_chart(chart, _stays(spark, root))
    return rows.select(
        "stay_id", "itemid", "charttime", "valuenum",
        hours_between("intime", "charttime").alias("hours_from_intime"),
    )


_LABELLED_SQL = "SELECT * FROM icustays WHERE los IS NOT NULL AND NOT isnan(los) AND los >= 0"

FIRST_DAY_CHART_EVENTS_SQL = f"""
WITH s AS ({_LABELLED_SQL})
SELECT c.stay_id, c.itemid, c.charttime, c.valuenum,
       date_diff('microsecond', s.intime, c.charttime) / 3600000000.0 AS hours_from_intime
FROM chartevents c JOIN s ON c.stay_id = s.stay_id
WHERE c.charttime >= s.intime AND c.charttime <= s.intime + INTERVAL 24 HOUR
"""


def first_day_admission_events(spark: SparkSession, root: str) -> DataFrame:
    """Lab results attributed to each labelled stay of their admission within 24 hours."""
    labs = read_table(spark, root, "labevents", LAB_COLUMNS)
    rows = first_day_labs(labs, _stays(spark, root))
    return rows.select("labevent_id", "stay_id", "itemid", "charttime", "valuenum")


FIRST_DAY_ADMISSION_EVENTS_SQL = f"""
WITH s AS ({_LABELLED_SQL})
SELECT l.labevent_id, s.stay_id, l.itemid, l.charttime, l.valuenum
FROM labevents l JOIN s ON l.subject_id = s.subject_id AND l.hadm_id = s.hadm_id
WHERE l.charttime >= s.intime AND l.charttime <= s.intime + INTERVAL 24 HOUR
"""


def chart_item_stats(spark: SparkSession, root: str) -> DataFrame:
    chart = read_table(spark, root, "chartevents", CHART_COLUMNS)
    return item_stats(first_day_chart(chart, _stays(spark, root)))


def lab_item_stats(spark: SparkSession, root: str) -> DataFrame:
    labs = read_table(spark, root, "labevents", LAB_COLUMNS)
    return item_stats(first_day_labs(labs, _stays(spark, root)))


def top_chart_items(spark: SparkSession, root: str) -> DataFrame:
    """The 20 chart items with most numeric first-day rows over the labelled cohort."""
    return top_items(chart_item_stats(spark, root))


TOP_CHART_ITEMS_SQL = f"""
WITH s AS ({_LABELLED_SQL}),
v AS (
  SELECT c.itemid FROM chartevents c JOIN s ON c.stay_id = s.stay_id
  WHERE c.charttime >= s.intime AND c.charttime <= s.intime + INTERVAL 24 HOUR
    AND c.valuenum IS NOT NULL AND NOT isnan(c.valuenum)
), r AS (
  SELECT itemid, count(*)::BIGINT AS rows,
         row_number() OVER (ORDER BY count(*) DESC, itemid)::BIGINT AS rank
  FROM v GROUP BY itemid
)
SELECT itemid, rows, rank FROM r WHERE rank <= 20
"""


def chart_features(spark: SparkSession, root: str) -> DataFrame:
    """Per labelled stay, first-day statistics of each of the 20 most frequent chart items."""
    stats = chart_item_stats(spark, root)
    return stats_for_items(stats, top_items(stats))


_STATS_SQL = """
SELECT stay_id, itemid, count(*)::BIGINT AS value_count, avg(valuenum) AS value_mean,
       min(valuenum) AS value_min, max(valuenum) AS value_max
FROM v WHERE itemid IN (SELECT itemid FROM r WHERE rank <= 20)
GROUP BY stay_id, itemid
"""

CHART_FEATURES_SQL = f"""
WITH s AS ({_LABELLED_SQL}),
v AS (
  SELECT s.stay_id, c.itemid, c.valuenum FROM chartevents c JOIN s ON c.stay_id = s.stay_id
  WHERE c.charttime >= s.intime AND c.charttime <= s.intime + INTERVAL 24 HOUR
    AND c.valuenum IS NOT NULL AND NOT isnan(c.valuenum)
), r AS (
  SELECT itemid, row_number() OVER (ORDER BY count(*) DESC, itemid) AS rank FROM v GROUP BY itemid
)
{_STATS_SQL}
"""


def lab_features(spark: SparkSession, root: str) -> DataFrame:
    """Per labelled stay, first-day statistics of the 20 most frequent lab items."""
    stats = lab_item_stats(spark, root)
    return stats_for_items(stats, top_items(stats))


LAB_FEATURES_SQL = f"""
WITH s AS ({_LABELLED_SQL}),
v AS (
  SELECT s.stay_id, l.itemid, l.valuenum
  FROM labevents l JOIN s ON l.subject_id = s.subject_id AND l.hadm_id = s.hadm_id
  WHERE l.charttime >= s.intime AND l.charttime <= s.intime + INTERVAL 24 HOUR
    AND l.valuenum IS NOT NULL AND NOT isnan(l.valuenum)
), r AS (
  SELECT itemid, row_number() OVER (ORDER BY count(*) DESC, itemid) AS rank FROM v GROUP BY itemid
)
{_STATS_SQL}
"""


def chart_features_with_vocabulary(
    chart: DataFrame,
    stays: DataFrame,
    vocabulary_stays: DataFrame,
    n: int = TOP_ITEMS,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Chart statistics for all ``stays`` over items ranked on ``vocabulary_stays`` only.

    Typically ``vocabulary_stays`` are the training stays, so held-out rows
    never shape the feature set. With ``vocabulary_path`` the ranked item list
    is stored for later scoring runs.
    """
    stats = item_stats(first_day_chart(chart, stays))
    fit_stats = stats.join(vocabulary_stays.select("stay_id"), on="stay_id", how="left_semi")
    items = top_items(fit_stats, n)
    if vocabulary_path is not None:
        save_vocabulary(stats.sparkSession, vocabulary_path, {"chart": collect_levels(items, "itemid")})
    return stats_for_items(stats, items)


SOURCE_WINDOWS = {
    # source table: (equality keys with the stay, time column)
    "chartevents": (["stay_id"], "charttime"),
    "labevents": (["subject_id", "hadm_id"], "charttime"),
    "inputevents": (["subject_id", "hadm_id", "stay_id"], "starttime"),
    "outputevents": (["subject_id", "hadm_id", "stay_id"], "charttime"),
    "procedureevents": (["subject_id", "hadm_id", "stay_id"], "starttime"),
    "prescriptions": (["subject_id", "hadm_id"], "starttime"),
    "radiology": (["subject_id", "hadm_id"], "charttime"),
}


def window_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per event source: events joined to labelled stays and how many fall outside 24 hours."""
    stays = _stays(spark, root)
    parts = []
    for source, (keys, time_col) in SOURCE_WINDOWS.items():
        events = read_table(spark, root, source, list(dict.fromkeys(keys + [time_col])))
        flagged = window_flags(events, stays, keys, time_col)
        parts.append(
            flagged.agg(
                F.count(F.lit(1)).alias("joined_rows"),
                F.count_if(~F.col("in_window")).alias("outside_rows"),
            ).select(F.lit(source).alias("source"), "joined_rows", "outside_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _violation_sql(source: str, keys: list[str], time_col: str) -> str:
    on = " AND ".join(f"e.{k} = s.{k}" for k in keys)
    return (
        f"SELECT '{source}' AS source, count(*)::BIGINT AS joined_rows, "
        f"count(*) FILTER (WHERE NOT coalesce(e.{time_col} >= s.intime AND "
        f"e.{time_col} <= s.intime + INTERVAL 24 HOUR, false))::BIGINT AS outside_rows "
        f"FROM {source} e JOIN s ON {on}"
    )


WINDOW_VIOLATIONS_SQL = f"WITH s AS ({_LABELLED_SQL})\n" + "\nUNION ALL\n".join(
    _violation_sql(src, keys, t) for src, (keys, t) in SOURCE_WINDOWS.items()
)


def late_chart_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per stay, first-day chart rows and how many were stored after the window closed."""
    chart = read_table(spark, root, "chartevents", ["stay_id", "charttime", "storetime"])
    rows = first_day_chart(chart, _stays(spark, root))
    late = F.col("storetime") > window_end(F.col("intime"), FIRST_DAY_HOURS)
    return rows.groupBy("stay_id").agg(
        F.count(F.lit(1)).alias("window_rows"),
        F.count_if(late).alias("late_rows"),
        F.max(hours_between("charttime", "storetime")).alias("max_store_delay_hours"),
    )


LATE_CHART_ROWS_SQL = f"""
WITH s AS ({_LABELLED_SQL})
SELECT c.stay_id, count(*)::BIGINT AS window_rows,
       count(*) FILTER (WHERE c.storetime > s.intime + INTERVAL 24 HOUR)::BIGINT AS late_rows,
       max(date_diff('microsecond', c.charttime, c.storetime) / 3600000000.0) AS max_store_delay_hours
FROM chartevents c JOIN s ON c.stay_id = s.stay_id
WHERE c.charttime >= s.intime AND c.charttime <= s.intime + INTERVAL 24 HOUR
GROUP BY c.stay_id
"""


def approx_distinct_items(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct chart items per stay in its first day (HyperLogLog++)."""
    chart = read_table(spark, root, "chartevents", ["stay_id", "charttime", "itemid"])
    rows = first_day_chart(chart, _stays(spark, root))
    return rows.groupBy("stay_id").agg(
        F.approx_count_distinct("itemid", rsd).cast("bigint").alias("distinct_items")
    )
