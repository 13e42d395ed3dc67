"""Toxicity scores from two class-conditional Kneser-Ney language models.

One bigram model is fitted on toxic, one on ordinary labelled documents; both fall
back on shared continuation counts gathered from the whole corpus. A text is judged by
the difference of the two length-normalised log-likelihoods, over the whole text and over
its worst passage, which a small logistic model turns into a probability.

The shared counts are exact and come from every text. They are gathered for the words that
the labelled sample tells something about, as the two models agree on all other words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import LOWER, mix, range_hashes, text_slices, word_bounds, written

#: Taken from every class count and given to the shared ones. Expressions seen up to so often in a class are thus judged by the shared counts alone.
DISCOUNT = 3.0
#: Log-likelihood difference from which a single word counts as marked.
MARKED = 2.0
#: Words of the passages whose mean is compared.
PASSAGE = 8
TOXIC_FROM = 0.7
#: Letters of any script; all else separates words, so marks added to a word don't hide it.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def held_out(column: str = "doc_id") -> Column:
    """Documents whose labels are never learnt from: CRC-32 of the id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 3 == 1, F.lit(False))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (lower-cased letters), and each text's first word."""
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets, LETTERS)
    return range_hashes(data, starts, ends), first


def _pairs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word before each word; a text's first word follows a mark of its own."""
    before = np.zeros(len(words), np.uint64)
    before[1:] = words[:-1]
    before[first[:-1][first[:-1] < len(words)]] = 0
    return before, words


def _expression(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def shared_contexts(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """Kneser-Ney continuation counts of all texts: how many different words precede each of ``words`` (sorted hashes)."""
    listed = docs.sparkSession.sparkContext.broadcast(words)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(found)).view(np.int64))], ["pair"])
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                before, word = _pairs(*_words(data, offsets))
                at = _find(listed.value, word)
                known = at < len(listed.value)
                # Place in the list and 40 bits of the word before, in one number.
                found.append(np.unique(at[known].astype(np.uint64) << np.uint64(40) | mix(before[known]) >> np.uint64(24)))
                size += len(found[-1])
                if size > 1 << 21:
                    yield pack()
                    found, size = [], 0
        if found:
            yield pack()

    pairs = docs.select("text").mapInArrow(gather, "pair long").repartition("pair").distinct()
    # One row per listed word.
    counts = pairs.groupBy(F.shiftright("pair", 40).alias("at")).agg(F.count("*").alias("n")).toArrow()
    out = np.zeros(len(words))
    out[counts["at"].to_numpy()] = counts["n"].to_numpy()
    return out


def _find(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash in the sorted ``keys``; their number where it is not among them."""
    if not len(keys):
        return np.zeros(len(hashes), np.int64)
    at = np.searchsorted(keys, hashes)
    return np.where(keys[np.minimum(at, len(keys) - 1)] == hashes, at, len(keys))


@dataclass
class KneserNey:
    """Discounted continuation counts of both classes, interpolated with the shared ones.

    words: by class, a word's share of the class's counts plus what the shared counts add.
    pairs: the same for a word after a given one, before ``left`` of the shorter history is added; here the
    discount is shared by both classes.
    The last entry of pairs and left stands for what keeps no count of its own.
    """

    word_keys: np.ndarray
    pair_keys: np.ndarray
    before_keys: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    left: np.ndarray

    def gain(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Log-likelihood of each word in the toxic class less that in the ordinary one; 0 for words both leave to the shared counts."""
        out, at = np.zeros(len(word)), _find(self.word_keys, word)
        known = np.flatnonzero(at < len(self.word_keys))
        before, word, at = before[known], word[known], at[known]
        pair, left = _find(self.pair_keys, _expression(before, word)), self.left[_find(self.before_keys, before)]
        ordinary, toxic = (self.pairs[c][pair] + left * self.words[c][at] for c in (0, 1))
        out[known] = np.log(toxic / ordinary)
        return out


def fit_language_models(sample: DataFrame, docs: DataFrame) -> KneserNey:
    """The ordinary and the toxic model of (toxic, text), with the ``shared_contexts`` of ``docs``.

    Counts are of different preceding words, so copies of a text add nothing. Both
    classes leave the same share to the shared counts; a rare expression thus tells
    nothing about either.
    """

    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_slices(batch["text"]):
                words, first = _words(data, offsets)
                before, word = _pairs(words, first)
                toxic = batch["toxic"].slice(low, high - low).take(pa.array(np.repeat(np.arange(high - low), np.diff(first))))
                hashes = [pa.array(c.view(np.int64)) for c in (_pairs(before, first)[0], before, word)]
                yield pa.RecordBatch.from_arrays([toxic, *hashes], ["toxic", "earlier", "before", "word"])

    found = sample.select("toxic", "text").mapInArrow(triples, "toxic int, earlier long, before long, word long")

    def continuations(last: list[str], context: str) -> DataFrame:
        """Different contexts of each expression, by class."""
        contexts = found.select(*last, "toxic", context).distinct()
        return written(contexts.groupBy(*last).agg(*(F.count_if(F.col("toxic") == c).alias(f"n{c}") for c in (0, 1))), "toxicity-counts")

    # Rarer expressions keep nothing after the discount.
    common = F.greatest("n0", "n1") > DISCOUNT
    words = continuations(["word"], "before")
    totals = np.array([n or 0 for n in words.agg(F.sum("n0"), F.sum("n1")).first()], float)
    words = words.where(common).toArrow()
    pairs = continuations(["before", "word"], "earlier")
    firsts = pairs.groupBy("before").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.max(common).alias("any")).where("any").toArrow()
    pairs = pairs.where(common).toArrow()

    column = lambda table, name: table[name].to_numpy().view(np.uint64)
    counts = lambda table, c: table[f"n{c}"].to_numpy().astype(float)
    kept = lambda table, c: np.maximum(counts(table, c) - DISCOUNT, 0)
    word_keys = np.unique(np.concatenate([column(words, "word"), column(pairs, "word")]))
    pair_keys, pair = np.unique(_expression(column(pairs, "before"), column(pairs, "word")), return_inverse=True)
    before_keys, first = np.unique(column(firsts, "before"), return_inverse=True)
    word, pair_first = _find(word_keys, column(words, "word")), _find(before_keys, column(pairs, "before"))

    contexts = shared_contexts(docs, word_keys) + 0.5
    rest = 1 - (kept(words, 0) + kept(words, 1)).sum() / max(totals.sum(), 1)
    # Share of all continuations that go to listed words, as in the sample.
    listed = (counts(words, 0) + counts(words, 1)).sum() / max(totals.sum(), 1)
    backoff = max(rest, 1e-3) * max(listed, 1e-3) * contexts / contexts.sum()

    size = len(before_keys) + 1
    all_pairs = np.bincount(first, counts(firsts, 0) + counts(firsts, 1), size)
    both = counts(pairs, 0) + counts(pairs, 1)
    taken = np.bincount(pair_first, both, size)
    # What the discount takes from a pair goes back to it in both classes alike, so a few more finds in one class tell little.
    returned = np.divide(both - kept(pairs, 0) - kept(pairs, 1), all_pairs[pair_first])
    left = 1 - np.divide(taken, all_pairs, out=np.zeros(size), where=all_pairs > 0)
    by_word, by_pair = [], []
    for c in (0, 1):
        after = np.bincount(first, counts(firsts, c), size)[pair_first]
        share = np.divide(kept(pairs, c), after, out=np.zeros(len(pair)), where=after > 0)
        by_word.append(np.bincount(word, kept(words, c), len(word_keys)) / max(totals[c], 1) + backoff)
        by_pair.append(np.bincount(pair, share + returned, len(pair_keys) + 1))
    return KneserNey(word_keys, pair_keys, before_keys, np.array(by_word), np.array(by_pair), np.clip(left, 1e-3, 1))


@dataclass
class ToxicityModel:
    """Both language models and the weights that turn their difference into a probability."""

    language: KneserNey
    weights: np.ndarray

    def features(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text: mean difference over all words and over the worst passage, and the logarithm of its marked words; 0 without words."""
        words, first = _words(data, offsets)
        before, word = _pairs(words, first)
        gain = self.language.gain(before, word)
        sums = np.concatenate([[0.0], np.cumsum(gain, dtype=np.float64)])
        sizes = np.diff(first)
        out = np.zeros((len(sizes), 3))
        full = sizes > 0
        out[full, 0] = (sums[first[1:]] - sums[first[:-1]])[full] / sizes[full]
        # Passage that begins at each word; at a text's end it is shorter but divided by the same length.
        stop = np.minimum(np.arange(len(word)) + PASSAGE, np.repeat(first[1:], sizes))
        passage = (sums[stop] - sums[:-1]) / PASSAGE
        if full.any():
            out[full, 1] = np.maximum.reduceat(passage, first[:-1][full])
            out[full, 2] = np.log1p(np.add.reduceat(gain > MARKED, first[:-1][full], dtype=np.int64))
        return out

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + features @ self.weights[1:], -30, 30)))


def fit_weights(features: np.ndarray, labels: np.ndarray, importance: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton's steps; without both labels the share of label 1 is the constant answer."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    if len(np.unique(labels)) < 2:
        weights[0] = 0.0 if not len(labels) else 4.0 * (2 * labels[0] - 1)
        return weights
    penalty = ridge * np.eye(x.shape[1])
    penalty[0, 0] = 1e-6
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (importance * (p - labels)) + penalty @ weights
        step = np.linalg.solve((x * (importance * p * (1 - p))[:, None]).T @ x + penalty, slope)
        weights -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _features(docs: DataFrame, model: Broadcast, schema: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with score and features."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = model.value
        for batch in batches:
            rows = batch.select(keep)
            for low, high, data, offsets in text_slices(batch["text"]):
                found = own.features(data, offsets)
                columns = [*rows.slice(low, high - low).columns, pa.array(own.scores(found)), *(pa.array(f) for f in found.T)]
                yield pa.RecordBatch.from_arrays(columns, [*keep, "score", "whole", "passage", "marked"])

    return docs.select(*keep, "text").mapInArrow(measure, f"{schema}, score double, whole double, passage double, marked double")


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 6000) -> ToxicityModel:
    """Fit on (doc_id, text) and (doc_id, toxic).

    per_class: at most so many labelled documents of each class are learnt from, drawn
    by a hash of their id; two thirds of them train the language models and the rest the
    weights. Held-out documents and null labels are left out. The shared counts
    come from every document.
    """
    spark = docs.sparkSession
    known = labels.where(~held_out() & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = written(known, "toxicity-labels")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    draw = F.xxhash64(F.lit(29), "doc_id")
    chosen = [known.where(F.col("toxic") == c).orderBy(draw, "doc_id").limit(per_class) for c in (0, 1)]
    # At most 2 * per_class ids, whatever the size of the corpus.
    sample = F.broadcast(chosen[0].unionByName(chosen[1]).withColumn("part", F.pmod(F.xxhash64(F.lit(31), "doc_id"), F.lit(3)).cast("int")))
    sample = written(docs.select("doc_id", "text").join(sample, "doc_id"), "toxicity-sample")

    model = ToxicityModel(fit_language_models(sample.where("part > 0"), docs), np.zeros(4))
    shipped = spark.sparkContext.broadcast(model)
    rest = _features(sample.where("part = 0"), shipped, "toxic int", ["toxic"]).toArrow()
    shipped.unpersist()
    y = rest["toxic"].to_numpy()
    # Each class weighs as much as it has labelled documents.
    importance = np.array([sizes.get(c, 0) / max((y == c).sum(), 1) for c in (0, 1)])[y] if len(y) else np.zeros(0)
    features = np.column_stack([rest[f].to_numpy() for f in ("whole", "passage", "marked")])
    model.weights = fit_weights(features, y, importance / max(importance.sum(), 1e-9) * len(y))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of (doc_id, text); null and empty texts are scored as texts without words."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _features(docs, shipped, "doc_id long", ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "whole", "passage", "marked"
    )


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_toxicity(docs, fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score as toxic, each judged by its own text."""
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.value.scores(model.value.features(data, offsets)) for _, _, data, offsets in text_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.where(score("text") < TOXIC_FROM)
