"""Jobs that follow patients, stays and care units over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.calendar import hours_between
from staylens.operators.asof import asof_latest
from staylens.plans.cohort import labelled_stays, read_stays
from staylens.plans.measurements import CHART_COLUMNS, first_day_chart, numeric
from staylens.sources.raw import read_table

HOUR = 3_600_000_000


def _micros(time: str) -> F.Column:
    return F.unix_micros(F.col(time).cast("timestamp"))


def labs_known_at_order(spark: SparkSession, root: str) -> DataFrame:
    """For each prescription, the patient's latest result of every lab item that was stored when the drug was started."""
    orders = read_table(spark, root, "prescriptions", ["pharmacy_id", "subject_id", "starttime"])
    labs = numeric(read_table(spark, root, "labevents", ["labevent_id", "subject_id", "itemid", "charttime", "storetime", "valuenum"]))
    latest = asof_latest(orders, labs, "subject_id", "itemid", "starttime", "storetime", F.struct("charttime", "labevent_id", "valuenum"))
    return latest.select("pharmacy_id", "itemid", "state.labevent_id", F.col("state.valuenum").alias("value"),
                         hours_between("state.charttime", "starttime").alias("hours_before"))


LABS_KNOWN_AT_ORDER_SQL = """
SELECT p.pharmacy_id, l.itemid, arg_max(l.labevent_id, (l.charttime, l.labevent_id)) AS labevent_id,
       arg_max(l.valuenum, (l.charttime, l.labevent_id)) AS value,
       date_diff('microsecond', max(l.charttime), any_value(p.starttime)) / 3600000000.0 AS hours_before
FROM prescriptions p JOIN labevents l ON p.subject_id = l.subject_id AND l.storetime <= p.starttime
WHERE l.valuenum IS NOT NULL AND NOT isnan(l.valuenum)
GROUP BY p.pharmacy_id, l.itemid
"""


def value_trends(values: DataFrame, hours: float = 6.0) -> DataFrame:
    """Highest and lowest moving mean and longest gap per stay and item, over (stay_id, itemid, charttime, valuenum).

    A value's mean covers the ``hours`` up to it, both ends included, so values at one time share a mean.
    """
    item = Window.partitionBy("stay_id", "itemid").orderBy("at")
    timed = values.select("stay_id", "itemid", "valuenum", _micros("charttime").alias("at"))
    moving = timed.select(
        "stay_id", "itemid", F.avg("valuenum").over(item.rangeBetween(-int(hours * HOUR), 0)).alias("mean"),
        (F.col("at") - F.lag("at").over(item)).alias("gap"))
    return moving.groupBy("stay_id", "itemid").agg(
        F.max("mean").alias(f"highest_mean_{hours:g}h"), F.min("mean").alias(f"lowest_mean_{hours:g}h"),
        (F.max("gap") / HOUR).alias("longest_gap_hours"))


def first_day_trends(spark: SparkSession, root: str) -> DataFrame:
    """How each charted measurement moved in a stay's first 24 hours."""
    chart = read_table(spark, root, "chartevents", CHART_COLUMNS)
    return value_trends(numeric(first_day_chart(chart, labelled_stays(read_stays(spark, root)))))


FIRST_DAY_TRENDS_SQL = """
WITH v AS (
  SELECT c.stay_id, c.itemid, c.charttime, c.valuenum
  FROM chartevents c JOIN icustays s ON c.stay_id = s.stay_id
  WHERE s.los IS NOT NULL AND NOT isnan(s.los) AND s.los >= 0
    AND c.charttime >= s.intime AND c.charttime <= s.intime + INTERVAL 24 HOUR
    AND c.valuenum IS NOT NULL AND NOT isnan(c.valuenum)
), m AS (
  SELECT stay_id, itemid,
         avg(valuenum) OVER (PARTITION BY stay_id, itemid ORDER BY charttime
                             RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND CURRENT ROW) AS mean,
         date_diff('microsecond', lag(charttime) OVER (PARTITION BY stay_id, itemid ORDER BY charttime), charttime) AS gap
  FROM v
)
SELECT stay_id, itemid, max(mean) AS highest_mean_6h, min(mean) AS lowest_mean_6h,
       max(gap) / 3600000000.0 AS longest_gap_hours
FROM m GROUP BY stay_id, itemid
"""


def bed_days(stays: DataFrame) -> DataFrame:
    """Stays, peak and occupied hours per care unit and day, over (first_careunit, intime, outtime).

    A stay holds its bed from intime up to, not including, outtime. Each stay is cut at
    midnight, so a unit's days are counted apart from each other.
    """
    held = stays.where("outtime > intime")
    # A stay that ends at midnight doesn't reach the next day.
    last = F.to_date(F.col("outtime") - F.expr("interval 1 microsecond"))
    days = held.select("first_careunit", "intime", "outtime", F.explode(F.sequence(F.to_date("intime"), last)).alias("day"))
    parts = days.select("first_careunit", "day", F.greatest(_micros("intime"), _micros("day")).alias("start"),
                        F.least(_micros("outtime"), _micros("day") + 24 * HOUR).alias("end"))
    steps = parts.select("first_careunit", "day", (F.col("end") - F.col("start")).alias("length"), F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("e"))
    # At one moment, beds are left before others are taken.
    order = Window.partitionBy("first_careunit", "day").orderBy("e.at", "e.step").rowsBetween(Window.unboundedPreceding, 0)
    taken = steps.select("first_careunit", "day", "length", "e.step", F.sum("e.step").over(order).alias("beds"))
    return taken.groupBy("first_careunit", "day").agg(
        F.count_if(F.col("step") == 1).alias("stays"), F.max("beds").alias("peak_stays"),
        (F.sum(F.when(F.col("step") == 1, F.col("length"))) / HOUR).alias("occupied_hours"))


def care_unit_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """How full each care unit is on each day."""
    return bed_days(read_table(spark, root, "icustays", ["first_careunit", "intime", "outtime"]))


CARE_UNIT_OCCUPANCY_SQL = """
WITH d AS (
  SELECT first_careunit, day::DATE AS day, greatest(intime, day) AS a, least(outtime, day + INTERVAL 1 DAY) AS b
  FROM (SELECT *, unnest(generate_series(date_trunc('day', intime), outtime - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
        FROM icustays WHERE outtime > intime)
)
SELECT x.first_careunit, x.day, any_value(n)::BIGINT AS stays, max(beds)::BIGINT AS peak_stays, any_value(h) AS occupied_hours
FROM (SELECT d.first_careunit, d.day, d.a, count(*) AS beds
      FROM (SELECT DISTINCT first_careunit, day, a FROM d) d
      JOIN d o ON d.first_careunit = o.first_careunit AND d.day = o.day AND o.a <= d.a AND d.a < o.b GROUP BY ALL) x
JOIN (SELECT first_careunit, day, count(*) AS n, sum(date_diff('microsecond', a, b)) / 3600000000.0 AS h FROM d GROUP BY ALL) y
  ON x.first_careunit = y.first_careunit AND x.day = y.day
GROUP BY x.first_careunit, x.day
"""


def earlier_care(stays: DataFrame, admissions: DataFrame) -> DataFrame:
    """What is known at each labelled stay's start about the patient's earlier stays and admissions.

    Ends of stays, ends of admissions and starts are put in one order per patient,
    so running totals replace a comparison of every stay with every other.
    """
    held = stays.where("outtime >= intime").select(
        "subject_id", _micros("outtime").alias("at"), (_micros("outtime") - _micros("intime")).alias("length"))
    ends = held.select("subject_id", "at", F.lit(1).alias("stay"), "length", F.lit(0).alias("admission"), F.lit(None).cast("bigint").alias("stay_id"), F.lit(0).alias("own"))
    left = admissions.where("dischtime is not null").select(
        "subject_id", _micros("dischtime"), F.lit(0), F.lit(None).cast("bigint"), F.lit(1), F.lit(None).cast("bigint"), F.lit(0))
    # A stay without length ends when it starts; it is not its own predecessor.
    own = F.when(F.col("outtime") == F.col("intime"), 1).otherwise(0)
    starts = labelled_stays(stays).select("subject_id", _micros("intime"), F.lit(0), F.lit(None).cast("bigint"), F.lit(0), "stay_id", own)
    timeline = ends.unionAll(left).unionAll(starts)

    patient = Window.partitionBy("subject_id").orderBy("at")
    so_far, before, now = (patient.rangeBetween(*r) for r in ((Window.unboundedPreceding, 0), (Window.unboundedPreceding, -1), (0, 0)))
    ended = F.when(F.col("stay") == 1, F.col("at"))
    known = timeline.select(
        "stay_id", "at", (F.sum("stay").over(so_far) - F.col("own")).alias("prior_icu_stays"),
        F.sum(F.when(F.col("length") > 7 * 24 * HOUR, 1).otherwise(0)).over(so_far).alias("prior_long_stays"),
        F.coalesce(F.sum("length").over(so_far), F.lit(0)).alias("length"), F.sum("admission").over(so_far).alias("prior_admissions"),
        F.when(F.sum("stay").over(now) > F.col("own"), F.col("at")).otherwise(F.max(ended).over(before)).alias("last"),
    ).where("stay_id is not null")
    return known.select("stay_id", "prior_icu_stays", "prior_long_stays", (F.col("length") / (24 * HOUR)).alias("prior_icu_days"),
                        ((F.col("at") - F.col("last")) / (24 * HOUR)).alias("days_since_icu"), "prior_admissions")


def patient_history(spark: SparkSession, root: str) -> DataFrame:
    """Earlier intensive care and admissions of each labelled stay's patient, as known at its start."""
    stays = read_table(spark, root, "icustays", ["stay_id", "subject_id", "intime", "outtime", "los"])
    return earlier_care(stays, read_table(spark, root, "admissions", ["subject_id", "dischtime"]))


PATIENT_HISTORY_SQL = """
SELECT s.stay_id, count(e.stay_id)::BIGINT AS prior_icu_stays,
       count(*) FILTER (WHERE e.outtime - e.intime > INTERVAL 7 DAY)::BIGINT AS prior_long_stays,
       coalesce(sum(date_diff('microsecond', e.intime, e.outtime)), 0) / 86400000000.0 AS prior_icu_days,
       date_diff('microsecond', max(e.outtime), any_value(s.intime)) / 86400000000.0 AS days_since_icu,
       (SELECT count(*) FROM admissions a WHERE a.subject_id = s.subject_id AND a.dischtime <= s.intime)::BIGINT AS prior_admissions
FROM icustays s LEFT JOIN icustays e
  ON e.subject_id = s.subject_id AND e.stay_id <> s.stay_id AND e.intime <= e.outtime AND e.outtime <= s.intime
WHERE s.los IS NOT NULL AND NOT isnan(s.los) AND s.los >= 0
GROUP BY s.stay_id, s.subject_id, s.intime
"""
