"""Helpers shared by the text operators: written intermediates, row filters and word arrays.

The array helpers work on the UTF-8 buffer of a whole Arrow column slice, so
splitting and hashing words costs a few vector passes per byte and no Python
object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.session import run_folder

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"
SPACE_CLASS = r"[\x20\x09-\x0D]+"
#: Column that tells rows apart, whatever their doc_id.
ROW = "__row"

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back, which cuts its lineage. options: those of the Parquet writer."""
    spark = df.sparkSession
    folder = run_folder(spark, name)
    df.write.options(**options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a number of its own for each row in ``ROW``, written once so that it never changes."""
    return written(docs.withColumn(ROW, F.monotonically_increasing_id()), name, compression="zstd")


def keep_rows(rows: DataFrame, listed: DataFrame, how: str = "left_semi") -> DataFrame:
    """Numbered ``rows`` whose number is (``left_semi``) or is not (``left_anti``) in ``listed``, without the number."""
    return rows.join(listed.select(ROW), ROW, how).drop(ROW)


def whole_text(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def text_slices(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string or binary column into runs of rows with at most ``limit`` bytes (one row at least).

    Yields first row, end row, the bytes of these rows and the row offsets in them.
    """
    column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    if not len(column):
        return
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if large else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the 64-bit range; one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _grown(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << int(n - 1).bit_length()
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.cumprod(steps, dtype=np.uint64)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for each pair, from one running sum."""
    _grown(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64))


def byte_table(separators: bytes) -> np.ndarray:
    """True for each byte value that belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


WORD_BYTES = byte_table(SPACES)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_bounds(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each row's first word (one more at the end)."""
    inside = table[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    apart = edge[1:-1]
    first, last = inside.copy(), inside.copy()
    if len(data) > 1:
        first[1:] &= ~inside[:-1] | apart
        last[:-1] &= ~inside[1:] | apart
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` neighbouring word hashes."""
    if len(words) < k:
        return np.zeros(0, np.uint64)
    end = len(words) - k + 1
    out = words[:end].copy()
    for step in range(1, k):
        out = out * np.uint64(_BASE) + words[step : end + step]
    return mix(out)
