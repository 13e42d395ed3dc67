"""Length-of-stay labels and binning schemes as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A binning scheme is a list of upper edges in days, each with whether the edge
# itself belongs to the lower class; values above the last edge take the last class.
# Current scheme: under 2 days, 2 to 7 days, over 7 days.
CURRENT_EDGES: tuple[tuple[float, bool], ...] = ((2.0, False), (7.0, True))
# Alternative scheme: up to 7 days, over 7 up to 14 days, over 14 days.
PAPER_STYLE_EDGES: tuple[tuple[float, bool], ...] = ((7.0, True), (14.0, True))

CURRENT_SCHEME = "Current: <2, 2-7, >7"
PAPER_STYLE_SCHEME = "Paper-style: <=7, 7-14, >14"

# Display labels per class for the two schemes.
CURRENT_LABELS = ("Class 0: <2 days", "Class 1: 2-7 days", "Class 2: >7 days")
PAPER_STYLE_LABELS = ("Short: <=7 days", "Medium: 7-14 days", "Long: >14 days")

CLASSES = (0, 1, 2)


def usable_los(los: Column | str = "los") -> Column:
    """True where length of stay is present, a number and not negative."""
    c = F.col(los) if isinstance(los, str) else los
    return c.isNotNull() & ~F.isnan(c) & (c >= 0)


def binned(value: Column | str, edges: Sequence[tuple[float, bool]]) -> Column:
    """Class index of ``value`` under a scheme of (edge, edge-inclusive) pairs."""
    c = F.col(value) if isinstance(value, str) else value
    expr = None
    for index, (edge, inclusive) in enumerate(edges):
        test = c <= edge if inclusive else c < edge
        expr = F.when(test, F.lit(index)) if expr is None else expr.when(test, F.lit(index))
    return expr.otherwise(F.lit(len(edges))).cast("bigint")


def los_category(los: Column | str = "los") -> Column:
    """0 if LOS < 2 days, 2 if LOS > 7 days, else 1 (2.0 and 7.0 are class 1)."""
    return binned(los, CURRENT_EDGES)


def paper_style_category(los: Column | str = "los") -> Column:
    """0 if LOS <= 7 days, 1 if LOS <= 14 days, else 2."""
    return binned(los, PAPER_STYLE_EDGES)


def add_los_category(
    df: DataFrame, los_col: str = "los", target_col: str = "los_category", strict: bool = True
) -> DataFrame:
    """Add the three-class label.

    With ``strict`` a null, NaN or negative LOS fails the job when the row is
    evaluated instead of silently producing a label.
    """
    if los_col not in df.columns:
        raise KeyError(f"column {los_col!r} is missing")
    label = los_category(los_col)
    if strict:
        label = F.when(usable_los(los_col), label).otherwise(
            F.raise_error(F.concat(F.lit("unusable length of stay: "), F.col(los_col).cast("string")))
        ).cast("bigint")
    return df.withColumn(target_col, label)
