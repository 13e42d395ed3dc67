"""Near duplicates by the Jaccard similarity of word n-grams, joined through prefix trees.

All n-grams have one global order, those with rare words first. Two sets that are similar enough
share one of the first n-grams in that order, so sets meet in blocks named after the
smallest set that has such an n-gram. In a block the sets are stored in a trie. All of them
walk it together: the overlap with a shared beginning is added up once, and a set leaves a
subtree as soon as the lengths that remain cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import LOWER, ROW, gram_hashes, keep_rows, mix, numbered, range_hashes, text_slices, whole_text, word_bounds, written
from staylens.llm.components import connected_components
from staylens.llm.repeats import window_least

LEVEL_CELLS = 1 << 20
FILTER_BITS = 27
#: Sets in a block's chunk. Larger blocks are first linked chunk by chunk.
CHUNK = 2000
#: Bytes of the table that tells which sets hold which n-grams; more sets than fit walk the trie in turns.
TREE_BYTES = 64 << 20


def word_levels(docs: DataFrame) -> np.ndarray:
    """How common words are, as the binary magnitude of their hash cell's count; 0 for rare ones.

    Only the global order of n-grams depends on it, never the result: a task may report
    the words alone that it has met a few times.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVEL_CELLS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                data = LOWER[data]
                starts, ends, _ = word_bounds(data, offsets)
                counts += np.bincount(_cells(range_hashes(data, starts, ends)), minlength=LEVEL_CELLS)
        cells = np.flatnonzero(counts >= 4)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])

    found = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(LEVEL_CELLS, np.uint64)
    levels[found["cell"].to_numpy()] = np.log2(found["n"].to_numpy().astype(float)).astype(np.uint64)
    return levels


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(LEVEL_CELLS - 1)).astype(np.int64)


def ordered_sets(data: np.ndarray, offsets: np.ndarray, size: int, levels: np.ndarray) -> list[np.ndarray]:
    """The set of n-grams of each text in lower case, as sorted numbers: those with a rare word are small.

    A text with fewer words has its whole sequence as one n-gram.
    """
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets)
    words = range_hashes(data, starts, ends)
    common = levels[_cells(words)]

    def number(words: np.ndarray, common: np.ndarray, size: int) -> np.ndarray:
        if len(words) < size:
            return np.zeros(0, np.int64)
        return (window_least(common, size) << np.uint64(57) | gram_hashes(words, size) >> np.uint64(7)).view(np.int64)

    grams = number(words, common, size)
    return [np.unique(grams[a : b - size + 1]) if b - a >= size else number(words[a:b], common[a:b], max(1, b - a)) for a, b in zip(first[:-1], first[1:])]


def set_hash(grams: np.ndarray) -> int:
    """One number for a set; 0 for the empty set."""
    return int(mix(mix(grams.view(np.uint64)).sum(dtype=np.uint64) + np.uint64(len(grams))[None]).view(np.int64)[0]) if len(grams) else 0


class PrefixTree:
    """Sets of n-grams as a trie, kept as the sorted list of sets and the beginning each shares with the one before.

    sets: sorted numbers, common n-grams first, so that sets share long beginnings. An
    n-gram of one set alone can add to no overlap: it counts in ``sizes`` only. A node is a
    range of neighbours in the list.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        keys = [s.astype(">u4").tobytes() for s in sets]
        self.order = np.array(sorted(range(len(sets)), key=keys.__getitem__))
        self.sets = [sets[i] for i in self.order]
        self.sizes, self.lengths = sizes[self.order], np.array([len(sets[i]) for i in self.order])
        self.shared = np.zeros(len(sets), np.int64)
        for i in range(1, len(sets)):
            span = min(self.lengths[i - 1], self.lengths[i])
            differ = self.sets[i - 1][:span] != self.sets[i][:span]
            self.shared[i] = differ.argmax() if differ.any() else span

    def similar(self, low: int, high: int, universe: int, percent: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each set with those of ``low`` to ``high`` in the list that are similar to it.

        One walk serves all of these: they add up the overlap of a shared beginning
        once, and each leaves a subtree when the lengths that remain cannot reach the threshold.
        """
        has = np.zeros((universe, high - low), np.uint8)
        for i in range(low, high):
            has[self.sets[i], i - low] = 1
        sizes = self.sizes[low:high]
        stack = [(0, len(self.sets), 0, np.arange(high - low), np.zeros(high - low, np.int64))]
        while stack:
            first, end, depth, active, overlap = stack.pop()
            common = int(self.shared[first + 1 : end].min()) if end - first > 1 else int(self.lengths[first])
            for at in range(depth, common, 1024):
                grams = self.sets[first][at : min(at + 1024, common)]
                overlap = overlap + has[grams[:, None], active].sum(axis=0, dtype=np.int64)
            # An overlap o of sets with a and b members is enough if 100 o >= percent (a + b - o).
            most = np.minimum(overlap + int(self.lengths[first:end].max()) - common, sizes[active])
            near = (100 + percent) * most >= percent * (sizes[active] + int(self.sizes[first:end].min()))
            active, overlap = active[near], overlap[near]
            if not len(active):
                continue
            while first < end and self.lengths[first] == common:
                yield first, low + active[(100 + percent) * overlap >= percent * (sizes[active] + self.sizes[first])]
                first += 1
            if first < end:
                cuts = [first, *(np.flatnonzero(self.shared[first + 1 : end] == common) + first + 1).tolist(), end]
                stack += [(a, b, common, active, overlap) for a, b in zip(cuts[:-1], cuts[1:])]


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the same groups as all similar pairs would, one less than members per group."""
    if len(sets) < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    _, where, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(counts), np.int64)
    place[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    universe = int((counts > 1).sum())
    ranked = [np.sort(s[s < universe]) for s in np.split(place[where], np.cumsum(sizes)[:-1])]
    tree, group, links = PrefixTree(ranked, sizes), np.arange(len(sets)), []
    step = max(1, TREE_BYTES // max(universe, 1))
    for low in range(0, len(sets), step):
        for one, others in tree.similar(low, min(low + step, len(sets)), universe, percent):
            groups, which = np.unique(group[others], return_index=True)
            new = groups != group[one]
            if new.any():
                links += [(int(tree.order[one]), int(tree.order[i])) for i in others[which[new]]]
                group[np.isin(group, groups)] = group[one]
    return links


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, chunk: int = CHUNK) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of (doc_id, text).

    size: words of an n-gram. Two documents are linked if the Jaccard similarity of their
    sets of n-grams is at least ``percent``; component_id is the smallest doc_id that
    links reach. A text of fewer words has its whole sequence as one n-gram. A text
    without words, or null, is linked with nothing. Equal sets are one from the start, told
    apart by 64-bit hashes. Rows that repeat a doc_id are judged one by one; a null doc_id
    never names a component that holds another document.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    levels = spark.sparkContext.broadcast(word_levels(docs))
    prefix = lambda grams: grams[: len(grams) - -(-percent * len(grams) // 100) + 1]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_slices(batch["text"]):
                sets = ordered_sets(data, offsets, size, levels.value)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(low, high - low), pa.array([len(s) for s in sets], pa.int64()),
                                                  pa.array([set_hash(s) for s in sets], pa.int64())], ["doc_id", "n_shingles", "set_id"])

    known = written(docs.mapInArrow(describe, "doc_id long, n_shingles long, set_id long"), "gram-sets")

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch["text"]):
                sets = ordered_sets(data, offsets, size, levels.value)
                parts = [prefix(s) if len(s) else s for s in sets]
                ids = np.repeat(np.array([set_hash(s) for s in sets], np.int64), [len(p) for p in parts])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(parts)), pa.array(ids)], ["gram", "set_id"])

    shared = docs.select("text").mapInArrow(beginnings, "gram long, set_id long").groupBy("gram").agg(F.min("set_id").alias("block"), F.max("set_id").alias("last"))
    shared = written(shared.where("block < last").select("gram", "block"), "shared-grams")
    place = F.shiftright(F.col("gram").bitwiseAND((1 << 57) - 1), 57 - FILTER_BITS) + 1
    rows = shared.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)  # 16 MB, whatever the size of the corpus
    for part, data in rows.toLocalIterator():
        bits[(part - 1) * 4096 : part * 4096] = np.frombuffer(data, np.uint8)
    repeated = spark.sparkContext.broadcast(bits)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = repeated.value
        for batch in batches:
            for low, high, data, offsets in text_slices(batch["text"]):
                rows, ids, grams = [], [], []
                for i, s in enumerate(ordered_sets(data, offsets, size, levels.value)):
                    if len(s):
                        first = prefix(s)
                        at = (first & (1 << 57) - 1) >> 57 - FILTER_BITS
                        first = first[(bits[at >> 3] >> (at & 7).astype(np.uint8) & 1) > 0]
                        if len(first):
                            rows.append(i)
                            ids.append(set_hash(s))
                            grams.append(first)
                cuts = np.concatenate([[0], np.cumsum([len(g) for g in grams], dtype=np.int64)])
                values = np.concatenate(grams) if grams else np.zeros(0, np.int64)
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), batch["text"].slice(low, high - low).take(pa.array(rows, pa.int64())), lists], ["set_id", "text", "grams"])

    sets = docs.select("text").mapInArrow(candidates, "set_id long, text string, grams array<long>").dropDuplicates(["set_id"])
    sets = written(sets, "candidate-sets", compression="zstd")
    members = written(sets.select("set_id", F.explode("grams").alias("gram")).join(shared, "gram").select("set_id", "block").distinct(), "blocks")
    # A block's own set goes to each of its chunks and ties them together.
    large = members.groupBy("block").agg(F.ceil(F.count("*") / chunk).cast("int").alias("chunks")).where("chunks > 1")
    large = written(large, "large-blocks")
    dealt = members.join(large, "block", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    own = F.pmod(F.xxhash64("set_id"), F.col("chunks")).cast("int")
    dealt = dealt.withColumn("chunk", F.explode(F.when(F.col("set_id") == F.col("block"), F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(F.array(own))))
    links = _linked(dealt.select("set_id", "block", "chunk", F.lit(0).alias("other")), sets, members.count(), size, percent, levels)
    groups = connected_components(links)
    # What its chunk did not tie to a large block's main group meets every chunk of the block.
    inside = members.join(large, "block").join(groups, F.col("set_id") == F.col("node"), "left")
    inside = written(inside.select("set_id", "block", "chunks", F.coalesce("component", "set_id").alias("component")), "large-members")
    sizes = inside.groupBy("block", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("block").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
    rest = inside.join(main.where("most < all"), "block").withColumn("left", F.ceil((F.col("all") - F.col("most")) / chunk).cast("int"))
    outside = F.col("component") != F.col("main")
    # Chunks 0.. hold the main group, others -1.. the rest; a pair is met by both of its chunks.
    spread = F.when(outside, -1 - F.pmod(F.xxhash64("set_id"), F.col("left"))).otherwise(own).cast("int")
    rest = rest.withColumn("mine", spread).withColumn("meets", F.explode(F.when(
        outside, F.sequence(-F.col("left"), F.col("chunks") - 1)).otherwise(F.sequence(-F.col("left"), F.lit(-1)))))
    rest = written(rest.select("set_id", "block", F.least("mine", "meets").alias("chunk"), F.greatest("mine", "meets").alias("other")), "unlinked-members")
    if count := rest.count():
        links = written(links.union(_linked(rest, sets, count, size, percent, levels)), "all-links")
        groups = connected_components(links)
    named = known.join(groups.toDF("set_id", "component"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    named = written(named, "grouped")
    names = written(named.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id")), "group-names")
    return named.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _linked(members: DataFrame, sets: DataFrame, count: int, size: int, percent: int, levels) -> DataFrame:
    """Links between the sets of each (block, chunk, other), by a trie for each."""

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("chunk", "ascending"), ("other", "ascending"), ("set_id", "ascending")])
        ids = table["set_id"].to_numpy()
        keys = np.column_stack([table[c].to_numpy() for c in ("block", "chunk", "other")])
        cuts = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(ids)]])
        texts, found = table["text"].combine_chunks(), []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            part = [s for _, _, data, offsets in text_slices(texts.slice(a, b - a)) for s in ordered_sets(data, offsets, size, levels.value)]
            found += [(ids[a + i], ids[a + j]) for i, j in link_sets(part, percent)]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table([pairs[:, 0], pairs[:, 1]], names=["a", "b"])

    bins = F.pmod(F.xxhash64("block", "chunk", "other"), F.lit(max(1, count // 1000)))
    # Written first, so that Spark knows its size and moves the texts once where it is small enough to broadcast.
    rows = written(members.withColumn("bin", bins), "dealt-members").join(sets.select("set_id", "text"), "set_id")
    return written(rows.groupBy("bin").applyInArrow(join, "a long, b long"), "set-links")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates: 4-word n-grams, 85 percent alike."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=4, percent=85)


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row, that of the smallest doc_id, of each group of near duplicates. Texts without words stay."""
    rows = numbered(docs, "near-input")
    found = similar_groups(rows.select(F.col(ROW).alias("doc_id"), "text"), size, percent).where("n_shingles > 0")
    members = written(found.select(F.col("doc_id").alias(ROW), "component_id").join(rows.select(ROW, "doc_id"), ROW), "near-members")
    # Null ids come last.
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    stays = written(members.groupBy("component_id").agg(F.count("*").alias("n"), least[ROW].alias("stays")).where("n > 1"), "near-keepers")
    return keep_rows(rows, members.join(stays, "component_id").where(F.col(ROW) != F.col("stays")), "left_anti")
