"""Mix sources to target weights by iterative proportional fitting.

The token counts of all (source, language, topic) cells are raked until their
marginals meet the targets. Each cell's weight then gives the probability with
which its documents are drawn.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import whole_text, written

OTHER = "(other)"
MISSING = "(none)"
AXES = ("source", "lang", "topic")
#: Size of the largest table of levels that is raked in memory.
ARRAY_CELLS = 1 << 20

#: Topic names and the phrases (lower case) that mark them, first match wins.
TOPIC_PHRASES = {
    "legal": ("license", "copyright", "all rights reserved"),
    "contact": ("@", "http://", "https://"),
    "tables": ("\t", " | "),
}


def phrase_topic(phrases: Mapping[str, tuple[str, ...]] = TOPIC_PHRASES, default: str = "prose") -> Column:
    """Topic of the text by the phrases it holds; ``default`` where it holds none."""
    text, out = F.lower(whole_text()), None
    for name, marks in phrases.items():
        found = F.lit(False)
        for mark in marks:
            found = found | text.contains(mark)
        out = F.when(found, name) if out is None else out.when(found, name)
    return F.lit(default) if out is None else out.otherwise(default)


def rake(tokens: np.ndarray, targets: list[np.ndarray], rounds: int = 200, tolerance: float = 1e-9) -> np.ndarray:
    """Scale a table of token counts until its share along each axis meets ``targets``.

    Levels without tokens cannot be reached: their target goes to the others in
    proportion. Returns the fitted shares, which sum to 1 (all 0 for an empty table).
    """
    fitted = tokens / max(tokens.sum(), 1)
    for _ in range(rounds):
        before = fitted
        for axis, target in enumerate(targets):
            others = tuple(a for a in range(fitted.ndim) if a != axis)
            have = fitted.sum(axis=others)
            want = np.where(have > 0, target, 0)
            want = want / max(want.sum(), 1e-300)
            factor = np.divide(want, have, out=np.zeros_like(have), where=have > 0)
            fitted = fitted * factor.reshape([-1 if a == axis else 1 for a in range(fitted.ndim)])
        if np.abs(fitted - before).max(initial=0) < tolerance:
            break
    return fitted


def probabilities(tokens: np.ndarray, fitted: np.ndarray, share: float) -> np.ndarray:
    """Draw probability of each cell: in proportion to its weight, at most 1, ``share`` of all tokens expected."""
    weight = np.divide(fitted * tokens.sum(), tokens, out=np.zeros_like(fitted), where=tokens > 0)
    low, high = 0.0, 1 / max(weight[weight > 0].min(initial=np.inf), 1e-12) if (weight > 0).any() else 1.0
    for _ in range(100):
        scale = (low + high) / 2
        if (np.minimum(1, scale * weight) * tokens).sum() < share * tokens.sum():
            low = scale
        else:
            high = scale
    return np.minimum(1, high * weight)


def _level(axis: str) -> Column:
    return F.coalesce(F.col(axis).cast("string"), F.lit(MISSING))


def _lot(seed: int, *columns: Column | str) -> Column:
    """A number from 0 to 1 drawn by ``columns``; nulls among them change nothing."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _fit_here(cells: DataFrame, goals: list[DataFrame], share: float) -> DataFrame:
    """Weights and probabilities of ``cells`` from one array over all combinations of levels."""
    found = cells.toArrow()
    levels, codes = zip(*(np.unique(found[a].to_numpy().astype(str), return_inverse=True) for a in AXES))
    table = np.zeros([len(names) for names in levels])
    table[codes] = found["n"].to_numpy()
    wanted = []
    for axis, names, goal in zip(AXES, levels, goals):
        by_name = {r[axis]: r["goal"] for r in goal.collect()}
        wanted.append(np.array([by_name.get(str(n), 0.0) for n in names]))
    fitted = rake(table, wanted)
    weight = np.divide(fitted * table.sum(), table, out=np.zeros_like(fitted), where=table > 0)
    columns = [*(found[a] for a in AXES), pa.array(weight[codes]), pa.array(probabilities(table, fitted, share)[codes])]
    return cells.sparkSession.createDataFrame(pa.table(columns, names=[*AXES, "weight", "probability"]))


def _fit_spread(cells: DataFrame, goals: list[DataFrame], share: float, rounds: int = 200, tolerance: float = 1e-9) -> DataFrame:
    """The same by one grouped sum per axis and round. A cell's weight is the product of its levels' factors."""
    live = cells
    for axis, goal in zip(AXES, goals):
        live = live.join(goal.where("goal > 0"), axis, "left_semi")
    live, factors = written(live, "mix-live"), {}
    for axis, goal in zip(AXES, goals):
        reached = live.select(axis).distinct().join(goal, axis)
        total = reached.agg(F.sum("goal")).first()[0]
        factors[axis] = written(reached.select(axis, (F.col("goal") / F.lit(total)).alias("goal"), F.lit(1.0).alias(f"{axis}_factor")), "mix-factors")

    def scaled(rows: DataFrame, axes: list[str], how: str = "inner") -> tuple[DataFrame, Column]:
        product = F.lit(1.0)
        for axis in axes:
            rows, product = rows.join(factors[axis].drop("goal", "off"), axis, how), product * F.col(f"{axis}_factor")
        return rows, product

    for _ in range(rounds):
        off = 0.0
        for axis in AXES:
            rows, others = scaled(live, [a for a in AXES if a != axis])
            have, own = rows.groupBy(axis).agg(F.sum(F.col("n") * others).alias("have")), F.col(f"{axis}_factor")
            factors[axis] = written(factors[axis].drop("off").join(have, axis).select(
                axis, "goal", (F.col("goal") / F.col("have")).alias(f"{axis}_factor"), F.abs(F.col("have") * own - F.col("goal")).alias("off")), "mix-factors")
            off = max(off, factors[axis].agg(F.max("off")).first()[0] or 0.0)
        if off < tolerance:
            break
    total = cells.agg(F.sum("n")).first()[0]
    rows, product = scaled(cells, list(AXES), "left")
    rows = written(rows.select(*AXES, "n", F.coalesce(product * F.lit(float(total)), F.lit(0.0)).alias("weight")), "mix-cell-weights")
    least = rows.where("weight > 0").agg(F.min("weight")).first()[0]
    low, high = 0.0, 1 / max(least or 1.0, 1e-12)
    # Each pass over the cells tries 31 scales at once.
    while high - low > 1e-12 * high:
        scales = np.linspace(low, high, 33)
        kept = rows.agg(*(F.sum(F.least(F.lit(1.0), F.col("weight") * F.lit(float(s))) * F.col("n")) for s in scales[1:-1])).first()
        at = sum(k < share * total for k in kept)
        if (low, high) == (scales[at], scales[at + 1]):
            break
        low, high = float(scales[at]), float(scales[at + 1])
    return rows.select(*AXES, "weight", F.least(F.lit(1.0), F.col("weight") * F.lit(high)).alias("probability"))


def fit_mixture(docs: DataFrame, targets: Mapping[str, Mapping[str, float]], flatten: float, share: float, array_cells: int = ARRAY_CELLS) -> DataFrame:
    """weight and probability of each (source, lang, topic) that has tokens in ``docs``.

    Up to ``array_cells`` combinations of levels are raked in an array, more of them as a table.
    """
    cells = written(docs.groupBy(*AXES).agg(F.sum("tokens").cast("double").alias("n")).where("n > 0"), "mix-cells")
    goals = []
    for axis in AXES:
        if given := targets.get(axis):
            goals.append(docs.sparkSession.createDataFrame([(k, float(v)) for k, v in given.items()], f"{axis} string, goal double"))
        else:
            sums = cells.groupBy(axis).agg(F.sum("n").alias("have"))
            total = cells.agg(F.sum("n")).first()[0] or 1.0
            goals.append(sums.select(axis, F.pow(F.col("have") / F.lit(total), F.lit(flatten)).alias("goal")))
    sizes = cells.agg(*(F.countDistinct(a) for a in AXES)).first()
    return (_fit_here if math.prod(sizes) <= array_cells else _fit_spread)(cells, goals, share)


def mix_weights(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, flatten: float = 0.7,
                share: float = 0.85, seed: int = 17, array_cells: int = ARRAY_CELLS) -> DataFrame:
    """Weight and draw every document of (doc_id, source, lang, topic, tokens).

    targets: share of tokens by level for each of source, lang and topic. An axis
    without targets gets its own shares to the power ``flatten``, which lifts small
    levels; each of its levels is fitted by itself, however many there are. Levels that
    a given target does not name are fitted together as "(other)"; null is the level
    "(none)". share: part of all tokens that the draw is to keep.

    Returns doc_id, source, lang, topic (as fitted), tokens, weight, probability and
    selected. The draw depends on doc_id and ``seed`` alone, so rows that repeat a
    doc_id are drawn together.
    """
    targets = targets or {}
    named = lambda a: F.when(_level(a).isin(list(targets[a])), _level(a)).otherwise(OTHER) if targets.get(a) else _level(a)
    docs = docs.select("doc_id", *(named(a).alias(a) for a in AXES), "tokens")
    fit = fit_mixture(docs, targets, flatten, share, array_cells)
    return docs.join(fit, list(AXES), "left").select(
        "doc_id", *AXES, "tokens", F.coalesce("weight", F.lit(1.0)).alias("weight"),
        F.coalesce("probability", F.lit(1.0)).alias("probability"),
    ).withColumn("selected", _lot(seed, "doc_id") < F.col("probability"))


def draw_documents(docs: DataFrame, flatten: float = 0.7, share: float = 0.85, seed: int = 17) -> DataFrame:
    """The rows of (doc_id, text, source, lang) that the draw of ``mix_weights`` selects, each judged by itself.

    Rows without a doc_id are drawn by their text.
    """
    fit = fit_mixture(described(docs).select(*(_level(a).alias(a) for a in AXES), "tokens"), {}, flatten, share)
    fit = fit.select(*(F.col(a).alias(f"__{a}") for a in AXES), F.col("probability").alias("__probability"))
    same = (_level("source") == F.col("__source")) & (_level("lang") == F.col("__lang")) & (phrase_topic() == F.col("__topic"))
    lot = _lot(seed, F.when(F.col("doc_id").isNull(), F.col("text")), "doc_id")
    return docs.join(fit, same, "left").where(lot < F.coalesce("__probability", F.lit(1.0))).drop(*fit.columns)


def described(docs: DataFrame) -> DataFrame:
    """doc_id, source, lang, topic and number of words of every document, written once."""
    words = F.regexp_count(whole_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return written(docs.select("doc_id", "source", "lang", phrase_topic().alias("topic"), words.alias("tokens")), "mix-input")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raked weight, draw probability and draw of every document."""
    return mix_weights(described(spark.read.parquet(f"{sf_dir}/documents.parquet")))
