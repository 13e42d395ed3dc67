"""Ranked search for texts with a block-max inverted index and the MaxScore method.

``SearchIndex.build`` cuts the corpus into shards of some megabytes of text. A shard keeps,
for each of its terms, the documents that hold it in blocks of 128, packed into few bytes,
and beside every block the largest term frequency and the shortest document in it. These
bound the score that any document of the block can get, whatever the corpus statistics.

A search reads only the lists of its terms. In each shard the terms with the highest bounds
are scored first. Once the remaining ones together can't lift a document into the best k,
they only complete candidates, and a block is unpacked only if its bound leaves one of them a
chance. The best k of all shards are then merged.

Terms are told apart by 64-bit hashes. A document without terms is in no result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.common import LOWER, range_hashes, text_slices, word_bounds, written

#: Bytes that belong to terms: digits, letters and all bytes of non-ASCII letters.
TERM_BYTES = np.zeros(256, bool)
TERM_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
BLOCK = 128
LISTS = "shard long, term long, first int, last int, size int, most int, shortest long, docs binary, counts binary"
SHARDS = "shard long, n_docs long, n_terms long, doc_ids binary, lengths binary"


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term (A-Z lower-cased), and each text's first term."""
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets, TERM_BYTES)
    return range_hashes(data, starts, ends), first


def pack_numbers(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary rows of whole numbers, 7 bits a byte; row i takes the values up to ``ends[i]``. The top bit marks a number's last byte."""
    sizes = np.ones(len(values), np.int64)
    for step in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << step
    stops = np.cumsum(sizes)
    out = np.zeros(int(stops[-1]) if len(stops) else 0, np.uint8)
    for byte in range(int(sizes.max(initial=0))):
        has = sizes > byte
        out[stops[has] - 1 - byte] = values[has] >> (7 * byte) & 127
    out[stops - 1] |= 128
    bounds = np.concatenate([[0], stops])[np.concatenate([[0], ends])].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(out)])


def unpack_numbers(row: bytes) -> np.ndarray:
    """The numbers of one row of ``pack_numbers``."""
    data = np.frombuffer(row, np.uint8)
    last = np.flatnonzero(data & 128)
    out = (data[last] & 127).astype(np.int64)
    sizes = np.diff(last, prepend=-1)
    for byte in range(1, int(sizes.max(initial=1))):
        has = sizes > byte
        out[has] |= data[last[has] - byte].astype(np.int64) << (7 * byte)
    return out


class _Shard:
    """Documents gathered for one shard: ids, lengths in terms, and (term, document, frequency)."""

    def __init__(self) -> None:
        self.size, self.docs, self.ids, self.lengths, self.found = 0, 0, [], [], []

    def add(self, ids: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
        terms, first = _terms(data, offsets)
        lengths = np.diff(first)
        doc = np.repeat(np.arange(len(lengths)), lengths)
        order = np.argsort(terms, kind="stable")
        terms, doc = terms[order], doc[order]
        new = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (doc[1:] != doc[:-1])])[: len(terms)])
        self.found.append((terms[new], doc[new] + self.docs, np.diff(new, append=len(terms))))
        self.ids.append(ids)
        self.lengths.append(lengths)
        self.docs += len(ids)
        self.size += len(data)

    def rows(self, shard: int) -> tuple[pa.RecordBatch, dict]:
        """The blocks of all lists, and the row that describes the documents."""
        terms, docs, counts = (np.concatenate(c) for c in zip(*self.found))
        lengths = np.concatenate(self.lengths)
        order = np.argsort(terms, kind="stable")
        terms, docs, counts = terms[order], docs[order], counts[order]
        opens = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])[: len(terms)])
        place = np.arange(len(terms)) - np.repeat(opens, np.diff(opens, append=len(terms)))
        starts = np.flatnonzero(place % BLOCK == 0)
        ends = np.append(starts[1:], len(terms)) if len(starts) else starts
        gaps = np.diff(docs, prepend=0)
        gaps[starts] = 0
        reduced = lambda by, values: by.reduceat(values, starts) if len(starts) else values
        columns = [np.full(len(starts), shard), terms[starts].view(np.int64), docs[starts].astype(np.int32), docs[ends - 1].astype(np.int32),
                   (ends - starts).astype(np.int32), reduced(np.maximum, counts).astype(np.int32), reduced(np.minimum, lengths[docs])]
        blocks = pa.RecordBatch.from_arrays([*map(pa.array, columns), pack_numbers(gaps, ends), pack_numbers(counts, ends)],
                                            [c.split()[0] for c in LISTS.split(", ")])
        return blocks, {"n_docs": int((lengths > 0).sum()), "n_terms": int(lengths.sum()),
                        "doc_ids": np.concatenate(self.ids).tobytes(), "lengths": lengths.astype(np.int64).tobytes()}


@dataclass
class SearchIndex:
    """lists: one row per block of a term's documents in a shard. shards: one row per shard."""

    lists: DataFrame
    shards: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, shard_bytes: int = 16 << 20) -> SearchIndex:
        """Index (doc_id, text), written once below the shared folder. Null texts have no terms."""

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part, number, now = TaskContext.get().partitionId(), 0, _Shard()

            def finished() -> Iterator[pa.RecordBatch]:
                shard = part << 32 | number
                blocks, about = now.rows(shard)
                empty = [pa.nulls(len(blocks), t) for t in (pa.int64(), pa.int64(), pa.binary(), pa.binary())]
                names = [*blocks.schema.names, *about]
                for low in range(0, len(blocks), 50_000):
                    yield pa.RecordBatch.from_arrays([*blocks.columns, *empty], names).slice(low, 50_000)
                own = [pa.array([shard]), *(pa.nulls(1, f.type) for f in list(blocks.schema)[1:])]
                yield pa.RecordBatch.from_arrays([*own, *(pa.array([v]) for v in about.values())], names)

            for batch in batches:
                ids = batch.column(0).to_numpy(zero_copy_only=False)
                for low, high, data, offsets in text_slices(batch.column(1)):
                    now.add(ids[low:high], data, offsets)
                    if now.size >= shard_bytes:
                        yield from finished()
                        number, now = number + 1, _Shard()
            if now.docs:
                yield from finished()

        docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
        rows = written(docs.mapInArrow(gather, LISTS + SHARDS[len("shard long") :]), "search-index")
        return cls(rows.where("term is not null").select(*(c.split()[0] for c in LISTS.split(", "))),
                   rows.where("doc_ids is not null").select(*(c.split()[0] for c in SHARDS.split(", "))))


def term_share(count: np.ndarray | int, length: np.ndarray | int, n_docs: int, n_terms: int) -> np.ndarray | int:
    """What a term that occurs ``count`` times in a document of ``length`` terms adds per unit of its weight; grows with count, falls with length."""
    return 1_000_000_000 * count // (1000 * count + 12 * (75 + 25 * length * n_docs // n_terms))


def term_weight(n_docs: int, n_holding: int) -> int:
    """Weight of a term that ``n_holding`` of ``n_docs`` documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_holding + 1)))


class _List:
    """A term's blocks in one shard. Bounds and scores are per unit of the term's weight."""

    def __init__(self, blocks: dict[str, np.ndarray], lengths: np.ndarray, totals: tuple[int, int]):
        self.blocks, self.lengths, self.totals = blocks, lengths, totals
        self.bounds = term_share(blocks["most"].astype(np.int64), blocks["shortest"], *totals)
        self.bound, self.open = int(self.bounds.max()), {}

    def block(self, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of one block and their scores, unpacked when first asked for."""
        if at not in self.open:
            docs = np.cumsum(unpack_numbers(self.blocks["docs"][at])) + self.blocks["first"][at]
            self.open[at] = docs, term_share(unpack_numbers(self.blocks["counts"][at]), self.lengths[docs], *self.totals)
        return self.open[at]

    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        """All documents and their scores."""
        if None not in self.open:
            self.open[None] = tuple(np.concatenate(c) for c in zip(*(self.block(i) for i in range(len(self.bounds)))))
        return self.open[None]


def best_documents(query: list[tuple[int, _List]], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of one shard that may be among the best k for (weight, list) pairs, ties with the last included, and their full scores."""
    query = sorted(query, key=lambda q: -q[0] * q[1].bound)
    # What the lists from each place on can add at most.
    rest = np.cumsum([0, *(w * t.bound for w, t in reversed(query))])[::-1].tolist()
    scores, least, at = np.zeros(n_docs, np.int64), 1, 0

    def kth(values: np.ndarray) -> int:
        return max(least, int(np.partition(values, len(values) - k)[len(values) - k])) if len(values) >= k else least

    while at < len(query) and rest[at] >= least:
        weight, terms = query[at]
        docs, shares = terms.whole()
        scores[docs] += weight * shares
        least, at = kth(scores), at + 1
    candidates = np.flatnonzero(scores + rest[at] >= least)
    for place in range(at, len(query)):
        weight, terms = query[place]
        block = np.searchsorted(terms.blocks["last"], candidates)
        inside = block < len(terms.bounds)
        inside[inside] = terms.blocks["first"][block[inside]] <= candidates[inside]
        bound = np.zeros(len(candidates), np.int64)
        bound[inside] = weight * terms.bounds[block[inside]]
        able = scores[candidates] + bound + rest[place + 1] >= least
        candidates, block, inside = candidates[able], block[able], inside[able]
        for number in np.unique(block[inside]).tolist():
            docs, shares = terms.block(number)
            own = candidates[inside & (block == number)]
            found = np.minimum(np.searchsorted(docs, own), len(docs) - 1)
            scores[own] += weight * np.where(docs[found] == own, shares[found], 0)
        least = kth(scores[candidates])
    candidates = candidates[scores[candidates] >= least]
    return candidates, scores[candidates]


def search(index: SearchIndex, queries: DataFrame, k: int = 20, at_once: int = 2000) -> DataFrame:
    """The k best documents for each different (item_id, text): item_id, rank, doc_id, score.

    Scores are those of ``term_weight`` times ``term_share``, summed over the query's terms,
    repeats included. Equal scores rank by doc_id; documents that score 0 are left out.
    Queries are answered in blocks of ``at_once``, so their number has no bound.
    """
    spark = queries.sparkSession
    totals = index.shards.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    blocks = batched(queries.select("item_id", "text").where("text is not null").distinct().toLocalIterator(), at_once)
    found = [_search_block(index, list(block), k, (totals[0] or 0, totals[1] or 0)) for block in blocks]
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = found[0]
    for more in found[1:]:
        best = best.unionAll(more)
    return best


def _search_block(index: SearchIndex, queries: list, k: int, totals: tuple[int, int]) -> DataFrame:
    spark = index.lists.sparkSession
    column = pa.array([q["text"] for q in queries], pa.large_string())
    asked = []
    for _, _, data, offsets in text_slices(column):
        terms, first = _terms(data, offsets)
        asked += [Counter(terms[a:b].view(np.int64).tolist()) for a, b in zip(first[:-1], first[1:])]
    # Bounded by the terms of at most ``at_once`` queries.
    listed = F.broadcast(spark.createDataFrame(pa.table({"term": pa.array(sorted(set().union(*asked)), pa.int64())})))
    lists = index.lists.join(listed, "term")
    held = lists.groupBy("term").agg(F.sum("size").alias("n")).collect()
    weights = {r["term"]: term_weight(totals[0], r["n"]) for r in held}
    ready = spark.sparkContext.broadcast([[(t, n * weights[t]) for t, n in terms.items() if weights.get(t)] for terms in asked])

    def answer(blocks: pa.Table, about: pa.Table) -> pa.Table:
        if not len(blocks):
            return pa.table({n: pa.array([], t) for n, t in (("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64()))})
        blocks = blocks.sort_by([("term", "ascending"), ("first", "ascending")])
        doc_ids, lengths = (np.frombuffer(about[c][0].as_py(), np.int64) for c in ("doc_ids", "lengths"))
        terms = blocks["term"].to_numpy()
        numbers = {c: blocks[c].to_numpy() for c in ("first", "last", "most", "shortest")}
        packed = {c: np.array(blocks[c].to_pylist(), object) for c in ("docs", "counts")}
        opens = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])).tolist()
        own = {int(terms[a]): _List({c: v[a:b] for c, v in (numbers | packed).items()}, lengths, totals)
               for a, b in zip(opens, [*opens[1:], len(terms)])}
        found = []
        for number, query in enumerate(ready.value):
            docs, scores = best_documents([(w, own[t]) for t, w in query if t in own], len(lengths), k)
            best = np.lexsort([doc_ids[docs], -scores])[:k]
            found.append((np.full(len(best), number, np.int32), doc_ids[docs[best]], scores[best]))
        return pa.table(dict(zip(("query", "doc_id", "score"), (np.concatenate(c) for c in zip(*found)))))

    best = lists.groupBy("shard").cogroup(index.shards.withColumn("shard", F.col("shard") + 0).groupBy("shard")).applyInArrow(answer, "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    items = F.broadcast(spark.createDataFrame([(i, q["item_id"]) for i, q in enumerate(queries)], "query int, item_id long"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(items, "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    index = SearchIndex.build(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return search(index, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
