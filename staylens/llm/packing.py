"""Pack tokenised documents into training sequences of one length, nearly without cuts or padding.

A document longer than the window gives full windows and a tail. Tails and short
documents are counted by length. Of all combinations of two or three lengths that fill a
window exactly, non-negative least squares finds how often to repeat each so that together
they use up the counts; the repeats are rounded. What is left is packed greedily: longest
piece first, then always the longest that still fits. Pieces that fill no window that way
are laid end to end and cut where a sequence is full.

Only the counts by length reach the driver. They have one entry per length, whatever the
size of the corpus; every piece then finds its own sequence from its length and its place
among the pieces of that length.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staylens.llm.common import written

WINDOW = 1024
#: Id that ends every document.
END = 0
#: Word split of byte-level BPE vocabularies that bring no pattern of their own.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, start long, length int, doc_tokens long, part int, nth long, ids binary"
_RANKS = 1 << 44


def default_tokenizer() -> str:
    """The 50,257-entry vocabulary of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes for themselves, others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> Callable[[str], list[int]]:
    """Text to ids for a tokenizers definition (JSON), without special tokens around the text.

    Plain byte-level BPE runs on tiktoken, which gives the same ids several times faster;
    any other kind runs on the tokenizers library.
    """
    spec = json.loads(definition)
    slow = Tokenizer.from_str(definition)
    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    plain = (model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
             and not split.get("add_prefix_space") and not spec.get("normalizer") and not model.get("ignore_merges"))
    vocabulary, special = model["vocab"], {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    if plain:
        merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "", 1)] for m in model["merges"]]
        plain = all(a < b for a, b in zip(merged, merged[1:]))
    if not plain:
        return lambda text: slow.encode(text, add_special_tokens=False).ids
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    fast = tiktoken.Encoding("packing", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: fast.encode(text, allowed_special="all")


def token_pieces(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW) -> DataFrame:
    """Every document's ids with ``END`` after them, cut into full windows and a tail.

    tokenizer: path of a tokenizers JSON file, read on the driver. A null text counts as
    empty. ids holds 4 bytes an id, lowest byte first. (part, length, nth) tells pieces
    apart: nth counts those of one length within a part of the table, which is written once.
    """
    with open(tokenizer or default_tokenizer()) as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = text_encoder(definition.value), TaskContext.get().partitionId(), Counter()
        names = [field.split()[0] for field in PIECES.split(", ")]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), END], "<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows.append((doc_id.as_py(), start, len(piece), len(ids), part, seen[len(piece)], piece.tobytes()))
                    seen[len(piece)] += 1
                size += len(ids)
                if size > 1 << 21:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES), "token-pieces", compression="zstd")


def window_fillings(lengths: np.ndarray, window: int) -> np.ndarray:
    """All ways to fill the window with two or three of the given lengths, one row each, shortest first; 0 where there is no third."""
    present = np.zeros(window + 1, bool)
    present[lengths] = True
    present[0] = True
    short = np.flatnonzero(present[: window // 3 + 1])
    found = []
    for a in short:
        b = np.arange(max(a, 1), (window - a) // 2 + 1)
        b = b[present[b] & present[window - a - b] & (window - a - b < window)]
        found.append(np.column_stack([np.full(len(b), a), b, window - a - b]))
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def fit_repeats(fillings: np.ndarray, counts: np.ndarray, steps: int = 1500) -> np.ndarray:
    """Repeats x >= 0 of each filling that minimise the squared difference between the lengths used and ``counts``.

    Accelerated projected gradient: the matrix has at most three entries a column, so a
    step is one gather and one bincount. counts[0] is ignored.
    """
    if not len(fillings):
        return np.zeros(0)
    flat = fillings.ravel()
    real = (flat > 0).astype(float)
    used = lambda x: np.bincount(flat, np.repeat(x, 3) * real, len(counts))
    back = lambda r: (r[flat] * real).reshape(-1, 3).sum(axis=1)
    direction = np.ones(len(fillings))
    for _ in range(30):
        direction = back(used(direction))
        largest = np.linalg.norm(direction)
        direction /= largest
    x = ahead = np.zeros(len(fillings))
    momentum = 1.0
    for _ in range(steps):
        new = np.maximum(ahead - back(used(ahead) - counts) / (1.05 * largest), 0)
        if np.dot(ahead - new, new - x) > 0:
            momentum = 1.0
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, x, momentum = new + (momentum - 1) / after * (new - x), new, after
    return x


@dataclass
class PackingPlan:
    """Where the pieces of each length go: runs of places with a sequence each, then the tape.

    keys: length and first place of each run, in order; sequences and offsets belong to them.
    A run without a sequence (-1) continues on the tape, from position ``offsets`` on.
    tape: ids on the tape.
    """

    window: int
    sequences_before_tape: int = 0
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    sequences: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    offsets: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    tape: int = 0

    def cuts(self, position: int, length: int) -> list[tuple[int, int, int, int]]:
        """(first id, number of ids, sequence, offset) of the parts of a piece that lies on the tape."""
        found, at, end, whole = [], position, position + length, self.tape // self.window
        while at < end:
            number, start, size = at // self.window, at // self.window * self.window, self.window
            if number >= whole:
                # The last tokens fill sequences whose lengths are powers of two.
                start, rest = whole * self.window, self.tape % self.window
                number = whole
                while at >= start + (size := 1 << rest.bit_length() - 1):
                    start, rest, number = start + size, rest - size, number + 1
            stop = min(end, start + size)
            found.append((at - position, stop - at, self.sequences_before_tape + number, at - start))
            at = stop
        return found

    def place(self, lengths: np.ndarray, places: np.ndarray) -> list[list[tuple[int, int, int, int]]]:
        """The parts of each piece, given its length and its place among all pieces of that length."""
        wanted = lengths.astype(np.int64) * _RANKS + places
        run = np.searchsorted(self.keys, wanted, "right") - 1
        beyond, sequence, offset = wanted - self.keys[run], self.sequences[run], self.offsets[run]
        return [self.cuts(o + b * n, n) if s < 0 else [(0, n, s + b, o)]
                for n, b, s, o in zip(lengths.tolist(), beyond.tolist(), sequence.tolist(), offset.tolist())]


def plan_packing(counts: dict[int, int], window: int = WINDOW) -> PackingPlan:
    """Turn the number of pieces of each length (1 to ``window``) into a plan."""
    left = np.zeros(window + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    used, runs, sequences = np.zeros(window + 1, np.int64), [], 0

    def repeat(members: list[int], times: int) -> None:
        nonlocal sequences
        offset = 0
        for length in members:
            runs.append((length * _RANKS + used[length], sequences, offset))
            used[length] += times
            left[length] -= times
            offset += length
        sequences += times

    if left[window]:
        repeat([window], int(left[window]))
    fillings = window_fillings(np.flatnonzero(left), window)
    repeats = np.rint(fit_repeats(fillings, left.astype(float))).astype(np.int64)
    for at in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        members = Counter(int(n) for n in fillings[at] if n)
        times = min(int(repeats[at]), *(int(left[n]) // m for n, m in members.items()))
        if times:
            repeat(list(members.elements()), times)

    tape, position = {}, 0
    while left.any():
        members, gap = Counter(), window
        while gap:
            fits = np.flatnonzero(left[: gap + 1] > np.array([members[n] for n in range(gap + 1)]))
            if not len(fits):
                break
            length = int(fits[-1])
            copies = min(gap // length, int(left[length]) - members[length])
            members[length] += copies
            gap -= copies * length
        if gap:
            length = max(members)
            tape[length], left[length] = int(left[length]), 0
        else:
            repeat(list(members.elements()), min(int(left[n]) // m for n, m in members.items()))
    for length, count in tape.items():
        runs.append((length * _RANKS + used[length], -1, position))
        position += length * count
    if not runs:
        return PackingPlan(window)
    keys, numbers, offsets = (np.array(c, np.int64) for c in zip(*sorted(runs)))
    return PackingPlan(window, sequences, keys, numbers, offsets, position)


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Give every piece of ``token_pieces`` its sequence and offset; a few are cut once more.

    Every sequence holds ``window`` ids, but for at most log2(window) last ones, whose
    lengths are powers of two. Returns doc_id, start, length, doc_tokens, sequence_id,
    offset and ids.
    """
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(plan_packing(counts, window))

    @F.arrow_udf("array<struct<skip: int, length: int, sequence_id: long, offset: int>>")
    def place(lengths: pa.Array, places: pa.Array) -> pa.Array:
        found = plan.value.place(lengths.to_numpy(), places.to_numpy())
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        columns = [pa.array([cut[i] for cuts in found for cut in cuts], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.int64(), pa.int32()))]
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, ["skip", "length", "sequence_id", "offset"]))

    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = by_part.select("length", "part", F.coalesce(earlier, F.lit(0)).alias("before"))
    cut = pieces.join(before, ["length", "part"]).withColumn("cut", F.explode(place("length", F.col("before") + F.col("nth"))))
    return cut.select(
        "doc_id", (F.col("start") + F.col("cut.skip")).alias("start"), F.col("cut.length").cast("long").alias("length"), "doc_tokens",
        "cut.sequence_id", F.col("cut.offset").cast("long").alias("offset"),
        F.expr("substring(ids, 4 * cut.skip + 1, 4 * cut.length)").alias("ids"),
    )


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The sequences to train on: sequence_id and ids (4 bytes each, lowest first) of the pieces of ``pack_pieces``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 1,024 tokens, with a CRC-32 of each piece's ids."""
    packed = pack_pieces(token_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
