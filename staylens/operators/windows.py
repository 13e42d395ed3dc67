"""Interval joins of events to an observation window after each stay's anchor time.

An event belongs to a stay when its keys equal the stay's keys and its time t
satisfies ``anchor <= t <= anchor + hours`` (both ends included, exact to the
microsecond). Null times and null keys never match. The join always keeps an
equality key, so Spark plans it as a hash or sort-merge join with a residual
range filter, never a nested loop; adaptive execution broadcasts the stay side
only when its measured size is below the broadcast threshold and splits
skewed stay keys on the event side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.calendar import hours_between

FIRST_DAY_HOURS = 24.0


def window_end(anchor, hours: float):
    """``anchor + hours`` as a timestamp expression."""
    return anchor + F.make_dt_interval(secs=F.lit(round(hours * 3600.0, 6)).cast("decimal(18,6)"))


def window_join(
    events: DataFrame,
    stays: DataFrame,
    keys: Sequence[str],
    time_col: str,
    hours: float = FIRST_DAY_HOURS,
    anchor_col: str = "intime",
    stay_col: str = "stay_id",
    keep_anchor: bool = True,
) -> DataFrame:
    """Events inside each matching stay's window, one row per (event, stay) pair.

    ``keys`` are the equality keys shared by both sides. When they do not
    include ``stay_col`` (events keyed by patient and admission), every stay of
    the admission whose window holds the event receives it, and the stay's id
    replaces any id the event carries. The result has the event's columns,
    ``stay_col`` from the stay and, with ``keep_anchor``, the anchor time.
    """
    stay_side = stays.select(
        *[F.col(k).alias(f"_w_{k}") for k in keys],
        *([] if stay_col in keys else [F.col(stay_col).alias(f"_w_{stay_col}")]),
        F.col(anchor_col).alias("_w_anchor"),
    )
    if stay_col not in keys and stay_col in events.columns:
        events = events.drop(stay_col)
    t = F.col(time_col)
    anchor = F.col("_w_anchor")
    condition = [F.col(k) == F.col(f"_w_{k}") for k in keys]
    condition += [t >= anchor, t <= window_end(anchor, hours)]
    joined = events.join(stay_side, on=condition, how="inner")
    out = [F.col(c) for c in events.columns]
    if stay_col not in keys:
        out.append(F.col(f"_w_{stay_col}").alias(stay_col))
    if keep_anchor:
        out.append(anchor.alias(anchor_col))
    return joined.select(*out)


def window_flags(
    events: DataFrame,
    stays: DataFrame,
    keys: Sequence[str],
    time_col: str,
    hours: float = FIRST_DAY_HOURS,
    anchor_col: str = "intime",
) -> DataFrame:
    """All (event, stay) key matches with an ``in_window`` flag.

    Unlike :func:`window_join` the time test is not part of the join, so events
    outside the window (or with a null time) stay visible with
    ``in_window = false``. Used to audit where events fall.
    """
    stay_side = stays.select(
        *[F.col(k).alias(f"_w_{k}") for k in keys], F.col(anchor_col).alias("_w_anchor")
    )
    condition = [F.col(k) == F.col(f"_w_{k}") for k in keys]
    joined = events.join(stay_side, on=condition, how="inner")
    t = F.col(time_col)
    anchor = F.col("_w_anchor")
    inside = F.coalesce((t >= anchor) & (t <= window_end(anchor, hours)), F.lit(False))
    return joined.select(*[F.col(c) for c in events.columns], inside.alias("in_window"))


def hours_from_anchor(time_col: str, anchor_col: str = "intime"):
    """Fractional hours from the anchor to the event time."""
    return hours_between(anchor_col, time_col)
