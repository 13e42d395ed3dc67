"""Bring every window that may repeat in a corpus together with its equals.

A window is a fixed number of neighbouring units (words or bytes) of one text. Each
window is filed under the smallest hash of the short grams in it, so equal windows are
filed alike, and neighbours mostly share a gram: a text becomes a few regions, each the
stretch covered by the windows of one gram. Only regions whose key occurs again can hold
a repeat. Each different text among them goes to a shard once, with the number of its
copies, so a passage that a third of all texts share is searched once. The regions of a key
that very many different ones have, such as those around a common line, are filed again by
longer grams, so that only those that share more than the line meet. What the shards find is
brought back to the texts by the regions' hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import gram_hashes, range_hashes, text_slices, whole_text, word_bounds, written

#: Low bits of a gram's hash that give way to its place, so that the first of equal grams files a window.
PLACE_BITS = 22
#: A filter of keys has at least this many bits for each key, and at most 2 ** MOST_FILTER_BITS (64 MB) in all.
BITS_PER_KEY = 32
MOST_FILTER_BITS = 29
#: Most windows in one region.
LONGEST_RUN = 512


@dataclass(frozen=True)
class Windows:
    """Windows of ``size`` words or bytes, filed by grams of ``gram`` of them; shards hold about ``shard`` regions."""

    unit: str
    size: int
    gram: int
    shard: int = 4000


def window_least(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each ``size`` neighbouring values."""
    done = 1
    while done * 2 <= size:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (size - done)], values[size - done :]) if done < size else values


def find_regions(data: np.ndarray, offsets: np.ndarray, windows: Windows) -> tuple[np.ndarray, ...]:
    """Row, first unit, number of units, byte range and key of every region of the texts."""
    none = np.zeros(0, np.int64)
    if windows.unit == "words":
        starts, ends, first = word_bounds(data, offsets)
        grams = gram_hashes(range_hashes(data, starts, ends), windows.gram)
    else:
        first, at = offsets, np.arange(max(len(data) - windows.gram + 1, 0))
        grams = range_hashes(data, at, at + windows.gram)
    rows = np.flatnonzero(np.diff(first) >= windows.size)
    if not len(rows):
        return (none,) * 6
    places = np.arange(len(grams), dtype=np.uint64) & np.uint64((1 << PLACE_BITS) - 1)
    keys = window_least(grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | places, windows.size - windows.gram + 1)
    low, high = first[rows], first[rows + 1] - windows.size + 1
    inside = np.zeros(len(keys) + 1, np.int8)
    np.add.at(inside, low, 1)
    np.subtract.at(inside, high, 1)
    head = np.ones(len(keys), bool)
    head[1:] = keys[1:] != keys[:-1]
    head[low] = True
    heads = np.flatnonzero(head & (np.cumsum(inside[:-1], dtype=np.int8) > 0))
    of = np.searchsorted(low, heads, "right") - 1
    tails = np.minimum(np.append(heads[1:], len(keys)), high[of])
    parts = -(-(tails - heads) // LONGEST_RUN)
    step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    of, tails = np.repeat(of, parts), np.repeat(tails, parts)
    heads = np.repeat(heads, parts) + step * LONGEST_RUN
    last = np.minimum(heads + LONGEST_RUN, tails) + windows.size - 2
    begin, end = (starts[heads], ends[last]) if windows.unit == "words" else (heads, last + 1)
    return rows[of], heads - low[of], last + 1 - heads, begin, end, (keys[heads] >> np.uint64(PLACE_BITS)).astype(np.int64)


def _key_filter(keys: DataFrame) -> np.ndarray:
    """Bits that are set for every key of the table, and for few others.

    A key's place comes from its low bits: keys are the smallest of many hashes, so their
    high bits are mostly zero.
    """
    size = min(max((keys.count() * BITS_PER_KEY).bit_length(), 15), MOST_FILTER_BITS)
    place = F.col("key").bitwiseAND(F.lit((1 << size) - 1)) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(1 << size - 3, np.uint8)
    for part, data in rows.toLocalIterator():
        bits[(part - 1) * 4096 : part * 4096] = np.frombuffer(data, np.uint8)
    return bits


def _in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & (8 * len(bits) - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _repeated_keys(docs: DataFrame, windows: Windows) -> DataFrame:
    """The keys that more than one region has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                keys, counts = np.unique(find_regions(data, offsets, windows)[5], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])

    found = docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return written(found.where("n > 1").select("key"), "repeated-keys")


def _region_texts(docs: DataFrame, windows: Windows) -> DataFrame:
    """key, piece_hash, piece and copies of every different region whose key occurs again."""
    repeated = docs.sparkSession.sparkContext.broadcast(_key_filter(_repeated_keys(docs, windows)))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                found = find_regions(data, offsets, windows)
                _, _, _, begin, end, key = (c[_in_filter(repeated.value, found[5])] for c in found)
                text, hashes = data.tobytes(), range_hashes(data, begin, end).view(np.int64)
                pieces = [text[a:b] for a, b in zip(begin.tolist(), end.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(hashes), pa.array(pieces, pa.binary())], ["key", "piece_hash", "piece"])

    # Each task adds up its own copies before the texts move.
    rows = docs.select("text").mapInArrow(emit, "key long, piece_hash long, piece binary")
    return written(rows.groupBy("key", "piece_hash", "piece").agg(F.count("*").alias("copies")), "distinct-regions", compression="zstd")


def _region_places(docs: DataFrame, windows: Windows, keys: DataFrame) -> DataFrame:
    """Where the regions with one of ``keys`` (and few others) begin: doc_id, text_hash, at, key and piece_hash."""
    listed = docs.sparkSession.sparkContext.broadcast(_key_filter(keys))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.select(["doc_id", "text_hash"])
            for low, high, data, offsets in text_slices(batch["text"]):
                found = find_regions(data, offsets, windows)
                row, at, _, begin, end, key = (c[_in_filter(listed.value, found[5])] for c in found)
                owner = ids.slice(low, high - low).take(pa.array(row))
                hashes = range_hashes(data, begin, end).view(np.int64)
                yield pa.RecordBatch.from_arrays([*owner.columns, pa.array(at), pa.array(key), pa.array(hashes)], ["doc_id", "text_hash", "at", "key", "piece_hash"])

    return docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        emit, f"doc_id {dict(docs.dtypes)['doc_id']}, text_hash long, at long, key long, piece_hash long")


#: Gets the different regions of one shard and how often each occurs; gives the (from, to) pairs of each, counted from its own first unit.
Search = Callable[[list[bytes], np.ndarray, Windows], list[np.ndarray]]


def _finer_regions(regions: DataFrame, windows: Windows) -> DataFrame:
    """The regions of (key, piece_hash, piece, copies) cut into those of ``windows``; owner_key, owner_hash and at tell where each is from."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = batch.select(["key", "piece_hash", "copies"])
            for low, high, data, offsets in text_slices(batch["piece"]):
                row, at, _, begin, end, key = find_regions(data, offsets, windows)
                *owner, copies = owners.slice(low, high - low).take(pa.array(row)).columns
                text, hashes = data.tobytes(), range_hashes(data, begin, end).view(np.int64)
                pieces = [text[a:b] for a, b in zip(begin.tolist(), end.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [*owner, pa.array(at), pa.array(key), pa.array(hashes), pa.array(pieces, pa.binary()), copies],
                    ["owner_key", "owner_hash", "at", "key", "piece_hash", "piece", "copies"])

    return regions.mapInArrow(emit, "owner_key long, owner_hash long, at long, key long, piece_hash long, piece binary, copies long")


def _judged(distinct: DataFrame, windows: Windows, search: Search) -> DataFrame:
    """key, piece_hash and covers of those different regions that hold a repeated window."""
    crowded = written(distinct.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > windows.shard).select("key"), "crowded-keys")
    finer = None
    # Grams as long as a window leave one text to a key.
    if windows.gram < windows.size and not crowded.isEmpty():
        longer = replace(windows, gram=(windows.gram + windows.size + 1) // 2)
        parts = written(_finer_regions(distinct.join(crowded, "key", "left_semi"), longer), "finer-regions", compression="zstd")
        again = written(parts.groupBy("key").agg(F.sum("copies").alias("n")).where("n > 1").select("key"), "repeated-finer-keys")
        texts = parts.join(again, "key", "left_semi").groupBy("key", "piece_hash", "piece").agg(F.sum("copies").alias("copies"))
        found = _judged(written(texts, "distinct-finer-regions", compression="zstd"), longer, search)
        finer = parts.drop("piece", "copies").join(found, ["key", "piece_hash"]).groupBy("owner_key", "owner_hash").agg(
            F.flatten(F.collect_list(F.transform("covers", lambda x: (x + F.col("at")).cast("int")))).alias("covers")).toDF("key", "piece_hash", "covers")
        distinct = distinct.join(crowded, "key", "left_anti")

    def judge(table: pa.Table) -> pa.Table:
        found = search(table["piece"].to_pylist(), table["copies"].to_numpy(), windows)
        keep = [i for i, covers in enumerate(found) if len(covers)]
        covers = pa.array([found[i].ravel().tolist() for i in keep], pa.list_(pa.int32()))
        rows = table.select(["key", "piece_hash"]).take(pa.array(keep, pa.int64()))
        return pa.table([*rows.columns, covers], names=["key", "piece_hash", "covers"])

    shards = max(1, distinct.count() // windows.shard)
    dealt = distinct.withColumn("shard", F.pmod("key", F.lit(shards)))
    verdicts = dealt.groupBy("shard").applyInArrow(judge, "key long, piece_hash long, covers array<int>")
    return written(verdicts if finer is None else verdicts.unionByName(finer), "repeats")


def covered_units(docs: DataFrame, windows: Windows, search: Search) -> DataFrame:
    """doc_id, text_hash and covers of every text of (doc_id, text) that holds a repeated window.

    covers lists pairs (from, to) of units covered by repeated windows, in no order.
    Rows with equal doc_id and text share one result.
    """
    docs = docs.select("doc_id", whole_text().alias("text"))
    verdicts = _judged(_region_texts(docs, windows), windows, search)
    return _region_places(docs, windows, verdicts).join(verdicts, ["key", "piece_hash"]).groupBy("doc_id", "text_hash").agg(
        F.flatten(F.collect_list(F.transform("covers", lambda x: x + F.col("at")))).alias("covers"))


def without_repeats(docs: DataFrame, covers: DataFrame, finish: Callable[[bytes, np.ndarray], tuple], schema: str) -> DataFrame:
    """One row per row of ``docs``: doc_id and what ``finish(text, covers)`` makes of it.

    finish gets the UTF-8 text and the merged (from, to) runs of covered units.
    """
    docs = docs.select("doc_id", whole_text().alias("text")).withColumn("text_hash", F.xxhash64("text"))
    covers = covers.toDF("covered_id", "covered_hash", "covers")
    both = docs.join(covers, F.col("doc_id").eqNullSafe(F.col("covered_id")) & (F.col("text_hash") == F.col("covered_hash")), "left")
    names = [part.split()[0] for part in schema.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, runs = batch["text"].cast(pa.binary()), batch["covers"]
            rows = [finish(t.as_py(), merge_runs(np.array(c.as_py() or [], np.int64).reshape(-1, 2))) for t, c in zip(texts, runs)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c) for c in zip(*rows))] if rows else [batch["doc_id"]] * (1 + len(names)), ["doc_id", *names])

    return both.select("doc_id", "text", "covers").mapInArrow(cut, f"doc_id {dict(docs.dtypes)['doc_id']}, {schema}")


def merge_runs(runs: np.ndarray) -> np.ndarray:
    """Sorted runs without overlaps; runs that touch become one."""
    if not len(runs):
        return runs
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    reach = np.maximum.accumulate(runs[:, 1])
    head = np.append(True, runs[1:, 0] > reach[:-1])
    return np.column_stack([runs[head, 0], reach[np.append(np.flatnonzero(head)[1:] - 1, len(runs) - 1)]])


def window_runs(first: np.ndarray, size: int) -> np.ndarray:
    """(from, to) runs covered by windows that begin at the sorted positions ``first``."""
    if not len(first):
        return np.zeros((0, 2), np.int64)
    head = np.append(True, np.diff(first) > 1)
    tail = np.append(head[1:], True)
    return np.column_stack([first[head], first[tail] + size])
