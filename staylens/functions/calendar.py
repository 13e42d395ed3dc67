"""Admission-time features: calendar position and delay from hospital admission."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000.0


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end``, exact to the microsecond."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e) / F.lit(MICROS_PER_HOUR)


def admit_calendar(intime: Column | str = "intime") -> list[Column]:
    """Hour (0-23), weekday (Monday 0) and weekend flag of the ICU admission.

    Times are wall-clock values without a zone. A null time gives a null hour
    and weekday and a weekend flag of 0.
    """
    t = F.col(intime) if isinstance(intime, str) else intime
    weekday = F.weekday(t)
    return [
        F.hour(t).cast("bigint").alias("icu_admit_hour"),
        weekday.cast("bigint").alias("icu_admit_dayofweek"),
        F.when(weekday.isin(5, 6), 1).otherwise(0).cast("bigint").alias("icu_admit_weekend"),
    ]


def admit_delay(
    admittime: Column | str = "admittime", intime: Column | str = "intime", direct_hours: float = 6.0
) -> list[Column]:
    """Hours from hospital to ICU admission, floored at 0, and the direct flag.

    The delay is null when either time is missing; the direct flag is 1 when the
    delay is at most ``direct_hours`` and 0 otherwise, including a null delay.
    """
    raw = hours_between(admittime, intime)
    delay = F.when(raw < 0, F.lit(0.0)).otherwise(raw)
    return [
        delay.alias("hospital_to_icu_hours"),
        F.when(delay <= direct_hours, 1).otherwise(0).cast("bigint").alias("direct_icu_admit"),
    ]
