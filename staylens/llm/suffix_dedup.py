"""Repeated byte strings, found with suffix arrays.

Each shard of regions gets its suffix array, sorted as deep as a window is long; neighbours
in suffix order that share a whole window repeat it, and so does a region that stands for
several copies.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from staylens.llm.repeats import Windows, covered_units, window_runs, without_repeats
from staylens.llm.suffixes import SuffixArray


def search_suffixes(pieces: list[bytes], copies: np.ndarray, windows: Windows) -> list[np.ndarray]:
    """Covered runs of each region: those of windows that the next one in suffix order equals, or that have copies."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    suffixes = SuffixArray(data.astype(np.int16) + 1, np.array([len(p) for p in pieces]), windows.size)
    first = suffixes.order[suffixes.ends[suffixes.order] - suffixes.order >= windows.size]
    repeated = np.zeros(len(data), bool)
    repeated[first[np.repeat(copies, suffixes.sizes)[first] > 1]] = True
    same = suffixes.rank[first[1:]] == suffixes.rank[first[:-1]]
    repeated[first[:-1][same]] = True
    repeated[first[1:][same]] = True
    return [window_runs(np.flatnonzero(repeated[low : low + size]), windows.size)
            for low, size in zip(suffixes.starts.tolist(), suffixes.sizes.tolist())]


def _without_bytes(text: bytes, runs: np.ndarray) -> tuple[int, int, int, str]:
    kept, at = hashlib.sha256(), 0
    for low, high in runs.tolist():
        kept.update(text[at:low])
        at = high
    kept.update(text[at:])
    return len(text), int((runs[:, 1] - runs[:, 0]).sum()), len(runs), kept.hexdigest()


def remove_repeated_bytes(docs: DataFrame, size: int = 400, shard: int = 4000) -> DataFrame:
    """What is left of each text of (doc_id, text) without its repeated strings.

    Each byte of a ``size``-byte string that also starts anywhere else, in the same
    document or another, is removed; strings are judged on the input. Returns doc_id,
    n_bytes, n_removed, n_spans (removed runs) and kept_sha256, one row per row. A null
    text is empty; rows that repeat a document repeat its text.
    """
    windows = Windows("bytes", size, min(120, size), shard)
    covers = covered_units(docs, windows, search_suffixes)
    return without_repeats(docs, covers, _without_bytes, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def documents_without_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that occur again."""
    return remove_repeated_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
