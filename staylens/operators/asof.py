"""As-of join: for each row on the left, the latest state of every item that was known at its time.

A key's history is cut into time ranges. Within a range, rows meet only the states
of that range; what was known before it is handed over as one state per item. A busy
key is thus spread over many tasks, and no left row is compared with the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _range(time: str, hours: float) -> Column:
    return F.floor(F.unix_micros(F.col(time).cast("timestamp")) / F.lit(int(hours * 3_600_000_000))).alias("_range")


def asof_latest(
    left: DataFrame, states: DataFrame, key: str, item: str, left_time: str, known_time: str, state: Column, hours: float = 24.0
) -> DataFrame:
    """The columns of ``left`` with ``item`` and ``state``: the largest state of each item known by then.

    A state is known to a left row of the same ``key`` if ``known_time <= left_time``.
    ``state`` is a struct that sorts by what counts as latest. Rows with a null key or time, and
    left rows without a known state, are left out; repeated left rows come back once.

    hours: length of a range. Choose it so that a key's states of one range fit a task.
    """
    rows = left.where(F.col(key).isNotNull() & F.col(left_time).isNotNull()).select("*", _range(left_time, hours))
    known = states.where(F.col(key).isNotNull() & F.col(known_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(item).alias("_item"), F.col(known_time).alias("_known"), state.alias("_state"), _range(known_time, hours))

    # What each range hands over: the best state up to its end, until the next range that has one.
    per_range = known.groupBy("_key", "_item", "_range").agg(F.max("_state").alias("_state"))
    history = Window.partitionBy("_key", "_item").orderBy("_range")
    handed = per_range.select("_key", "_item", F.col("_range").alias("_from"), F.lead("_range").over(history).alias("_to"),
                              F.max("_state").over(history.rowsBetween(Window.unboundedPreceding, 0)).alias("_state"))
    wanted = rows.select(F.col(key).alias("_key"), F.col("_range").alias("_wanted")).distinct()
    before = wanted.join(handed, "_key").where("_from < _wanted and (_to is null or _wanted <= _to)").select("_key", "_wanted", "_item", "_state")

    columns = [F.col(c) for c in left.columns]
    carried = rows.join(before, (rows[key] == before["_key"]) & (rows["_range"] == before["_wanted"])).select(*columns, "_item", "_state")
    same = (rows[key] == known["_key"]) & (rows["_range"] == known["_range"]) & (known["_known"] <= rows[left_time])
    found = carried.unionAll(rows.join(known, same).select(*columns, "_item", "_state"))
    return found.groupBy(*left.columns, F.col("_item").alias(item)).agg(F.max("_state").alias("state"))
