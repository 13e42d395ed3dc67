"""Repeated passages of words, found by relative Lempel-Ziv parsing.

The regions of a shard are its reference block, indexed by a suffix array over words.
Each region is parsed against it greedily into factors, the longest matches elsewhere in
the block. A factor as long as a window is a repeated passage; windows that begin in it
and reach past its end are checked at the factor's boundary.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from staylens.llm.common import range_hashes, word_bounds
from staylens.llm.repeats import Windows, covered_units, without_repeats
from staylens.llm.suffixes import SuffixArray


def longest_matches(block: SuffixArray, copies: np.ndarray) -> np.ndarray:
    """Length of the longest match of each position's suffix elsewhere in the block.

    A text that stands for several copies matches them to its end.
    """
    after = np.append(block.shared[1:], 0)
    matches = np.zeros(len(block.order), np.int64)
    matches[block.order] = np.maximum(block.shared, after)
    return np.where(np.repeat(copies, block.sizes) > 1, block.ends - np.arange(len(matches)), matches)


def parse_factors(matches: np.ndarray, first: np.ndarray, last: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Greedy parse of all texts side by side: text, start and end of every factor of ``least`` words or more.

    After such a factor the next one is looked for from the first window that the
    factor doesn't hold, after a shorter one from the next word.
    """
    lanes, at = np.arange(len(first)), first.copy()
    found = []
    while len(lanes := lanes[at[lanes] + least <= last[lanes]]):
        size = matches[at[lanes]]
        long = size >= least
        found.append((lanes[long], at[lanes][long], (at[lanes] + size)[long]))
        at[lanes] += np.where(long, size - least + 1, 1)
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (first[:0],) * 3


def search_factors(pieces: list[bytes], copies: np.ndarray, windows: Windows) -> list[np.ndarray]:
    """Covered runs of each region: its long factors."""
    data, offsets = np.frombuffer(b"".join(pieces), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
    starts, ends, first = word_bounds(data, offsets)
    _, words = np.unique(range_hashes(data, starts, ends), return_inverse=True)
    matches = longest_matches(SuffixArray(words.astype(np.int64) + 1, np.diff(first)), copies)
    text, low, high = parse_factors(matches, first[:-1], first[1:], windows.size)
    by = np.argsort(text, kind="stable")
    runs = np.column_stack([low, high])[by] - first[text[by]][:, None]
    return np.split(runs, np.searchsorted(text[by], np.arange(1, len(pieces))))


def _without_words(text: bytes, runs: np.ndarray) -> tuple[int, int, str]:
    words = text.split()
    kept, at = [], 0
    for low, high in runs.tolist():
        kept += words[at:low]
        at = high
    kept += words[at:]
    return len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()


def remove_repeated_passages(docs: DataFrame, size: int = 35, shard: int = 4000) -> DataFrame:
    """What is left of each text of (doc_id, text) without its repeated passages.

    Words stand between white space. Each word of ``size`` neighbouring words that also
    start anywhere else, in the same document or another, is removed; passages are judged
    on the input. Returns doc_id, n_words, n_removed and kept_sha256 (of the kept words with
    one space between), one row per row. A null text has no words; rows that repeat a
    document repeat its text.
    """
    covers = covered_units(docs, Windows("words", size, min(8, size), shard), search_factors)
    return without_repeats(docs, covers, _without_words, "n_words long, n_removed long, kept_sha256 string")


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 35-word passages that occur again."""
    return remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
