"""What the event tables hold: counts at every level, and summaries of chart values that answer for any period."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.dictionary import item_dictionary
from staylens.plans.measurements import numeric
from staylens.session import run_folder
from staylens.sources.raw import read_table

SOURCES = ("chartevents", "labevents", "inputevents", "outputevents", "procedureevents")
#: Grouping ids of (source, category, itemid) and the level they stand for.
LEVELS = {0: "item", 1: "category", 3: "source", 7: "all"}


def coverage(events: DataFrame) -> DataFrame:
    """Events and distinct patients of (source, category, itemid, subject_id, n) at all four levels, in one aggregate."""
    rolled = events.rollup("source", "category", "itemid").agg(
        F.grouping_id().alias("id"), F.sum("n").alias("events"), F.count_distinct("subject_id").alias("patients"))
    level = F.coalesce(*[F.when(F.col("id") == i, F.lit(name)) for i, name in LEVELS.items()])
    return rolled.select(level.alias("level"), "source", "category", "itemid", "events", "patients")


def event_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How much each event source, category and item records, and how many patients it reaches."""
    # One row per source, item and patient before anything is joined or rolled up.
    counts = reduce(DataFrame.unionAll, [
        read_table(spark, root, s, ["itemid", "subject_id"]).groupBy("itemid", "subject_id").agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(s).alias("source"), "*") for s in SOURCES])
    items = item_dictionary(read_table(spark, root, "d_items")).select(F.col("linksto").alias("source"), "itemid", "category")
    return coverage(counts.join(items, ["source", "itemid"], "left").withColumn("category", F.coalesce("category", F.lit("unknown"))))


EVENT_COVERAGE_SQL = "WITH e AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{s}' AS source, itemid, subject_id FROM {s}" for s in SOURCES) + """
), d AS (
  SELECT linksto, itemid, coalesce(arg_min(category, (label IS NULL, coalesce(label, ''), coalesce(category, ''))
                                           ) , 'unknown') AS category
  FROM (SELECT * FROM d_items WHERE linksto IS NOT NULL) GROUP BY linksto, itemid
), j AS (
  SELECT e.source, coalesce(d.category, 'unknown') AS category, e.itemid, e.subject_id
  FROM e LEFT JOIN d ON d.linksto = e.source AND d.itemid = e.itemid
)
SELECT CASE grouping(source, category, itemid) WHEN 0 THEN 'item' WHEN 1 THEN 'category' WHEN 3 THEN 'source' ELSE 'all' END AS level,
       source, category, itemid, count(*)::BIGINT AS events, count(DISTINCT subject_id)::BIGINT AS patients
FROM j GROUP BY ROLLUP (source, category, itemid)
"""


class ChartSummaries:
    """One stored summary per chart item and day: a count, a KLL sketch of the values and a theta sketch of the patients.

    Summaries merge, so any range of days is answered from them alone. New
    events are appended as summaries of their own and leave stored ones as they are; a day
    may thus have several.

    rank_k and patient_k set the sketches' size: their errors are about 1 % of rank and 0.8 % of patients.
    """

    def __init__(self, spark: SparkSession, folder: str, rank_k: int = 400, patient_k: int = 14):
        self.spark, self.folder, self.rank_k, self.patient_k = spark, folder, rank_k, patient_k

    def add(self, events: DataFrame) -> None:
        """Summarise (itemid, charttime, subject_id, valuenum) and append the summaries."""
        days = numeric(events).groupBy("itemid", F.to_date("charttime").alias("day"))
        summaries = days.agg(
            F.count(F.lit(1)).alias("value_count"), F.kll_sketch_agg_double("valuenum", F.lit(self.rank_k)).alias("values"),
            F.theta_sketch_agg("subject_id", self.patient_k).alias("patients"))
        # Sorted by day, so that a period reads few row groups.
        summaries.sortWithinPartitions("day").write.mode("append").parquet(self.folder)

    def days(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """The stored summaries of a range of days, both ends included."""
        rows = self.spark.read.parquet(self.folder)
        rows = rows.where(F.col("day") >= F.lit(first)) if first else rows
        return rows.where(F.col("day") <= F.lit(last)) if last else rows

    def statistics(self, days: DataFrame, *by: str) -> DataFrame:
        """value_count, median_value and patients per item and ``by``, merged from summaries."""
        merged = days.groupBy("itemid", *by).agg(
            F.sum("value_count").alias("value_count"), F.kll_merge_agg_double("values", F.lit(self.rank_k)).alias("values"),
            F.theta_union_agg("patients", self.patient_k).alias("patients"))
        return merged.select("itemid", *by, "value_count", F.kll_sketch_get_quantile_double("values", F.lit(0.5)).alias("median_value"),
                             F.theta_sketch_estimate("patients").alias("patients"))


def chart_period_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Median and number of patients of each chart item and year, from daily summaries."""
    summaries = ChartSummaries(spark, run_folder(spark, "chart-summaries"))
    summaries.add(read_table(spark, root, "chartevents", ["itemid", "charttime", "subject_id", "valuenum"]))
    return summaries.statistics(summaries.days().withColumn("year", F.year("day").cast("bigint")), "year")
