"""Leakage rules: names of outcome and future columns that must not become features.

Two rule sets exist on purpose. The *drop list* removes outcome columns from a
pre-built table before modelling; the *guard* rejects any feature name that
looks like an outcome and fails the job. They disagree in places (a
``midodrine`` column is dropped for containing ``dod`` yet passes the guard;
``los_hours`` survives the drop list and is then rejected), and both are kept.

Each rule set is data, with two evaluators over it: a plain Python one for
checking a DataFrame's column names, and a column expression for auditing a
table of names with Spark.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LeakageRules:
    """Names matched after lower-casing: whole name, substring, suffix, token, token prefix."""

    exact: tuple[str, ...] = ()
    substrings: tuple[str, ...] = ()
    suffixes: tuple[str, ...] = ()
    tokens: tuple[str, ...] = ()
    token_prefixes: tuple[str, ...] = ()

    def matches(self, name: str) -> bool:
        n = name.lower()
        parts = n.split("_")
        return (
            n in self.exact
            or any(s in n for s in self.substrings)
            or any(n.endswith(s) for s in self.suffixes)
            or any(t in parts for t in self.tokens)
            or any(p.startswith(q) for p in parts for q in self.token_prefixes)
        )

    def column(self, name: Column | str) -> Column:
        n = F.lower(F.col(name) if isinstance(name, str) else name)
        parts = F.split(n, "_")
        tests = [n.isin(*self.exact)] if self.exact else []
        tests += [n.contains(s) for s in self.substrings]
        tests += [n.endswith(s) for s in self.suffixes]
        tests += [F.array_contains(parts, t) for t in self.tokens]
        tests += [F.exists(parts, _starts_with(q)) for q in self.token_prefixes]
        expr = F.lit(False)
        for t in tests:
            expr = expr | t
        return expr


def _starts_with(prefix: str):
    return lambda part: part.startswith(prefix)


# Drop list applied to a pre-built table: outcome, discharge and future columns.
DROP_RULES = LeakageRules(
    exact=("los", "outtime", "admittime", "duration", "event_observed", "last_careunit"),
    substrings=("dischtime", "deathtime", "dod", "expire", "discharge"),
    suffixes=("_last_24h", "_trend_24h"),
)

# Guard applied to every feature list: any match fails the job.
GUARD_RULES = LeakageRules(
    exact=("los", "outtime", "dischtime", "deathtime", "dod", "death_time", "death_date",
           "hospital_expire_flag", "event_observed", "duration", "last_careunit", "los_category"),
    tokens=("outtime", "dischtime", "deathtime", "dod", "los"),
    token_prefixes=("death",),
    substrings=("expire", "discharge", "last_careunit"),
)


class LeakageError(ValueError):
    """A feature list contains a name the guard rejects."""


def leaky_names(names: Iterable[str], rules: LeakageRules = GUARD_RULES) -> list[str]:
    return [n for n in names if rules.matches(n)]


def assert_no_leakage(names: Iterable[str]) -> None:
    """Fail if any feature name matches the guard."""
    bad = leaky_names(names)
    if bad:
        raise LeakageError(f"leakage-prone feature names: {bad}")


def drop_leaky_columns(columns: Iterable[str], keep: Iterable[str] = ()) -> list[str]:
    """Column names that survive the drop list (names in ``keep`` always survive)."""
    keep = set(keep)
    return [c for c in columns if c in keep or not DROP_RULES.matches(c)]
