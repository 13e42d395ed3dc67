"""Encode and decode text with a SentencePiece model on the tokenizers library.

The model's protobuf is read once on the driver; executors rebuild normaliser,
pieces, merges or unigram scores, and byte fallback from it. Text is cut where a word
mark follows a word: no piece of such a model spans that place, so each distinct
stretch is encoded once and reused. Every stretch is also encoded by the sentencepiece
library when it is first met, and the two must agree. Models that allow no such cut encode
whole texts, each checked in the same way.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from staylens.llm.common import text_slices

MARK = "▁"
STRETCH = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
NORMAL, UNKNOWN, CONTROL, USER, BYTE = 1, 2, 3, 4, 6
#: Stretches remembered per task before the memory is emptied.
REMEMBERED = 600_000


def default_model() -> str:
    """The 32,000-piece model of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best piece first."""
    found = []
    for piece, score in scores.items():
        found += [(-score, i, piece) for i in range(1, len(piece)) if piece[:i] in scores and piece[i:] in scores]
    return [(piece[:i], piece[i:]) for _, i, piece in sorted(found)]


def build_tokenizer(model: bytes) -> Tokenizer:
    """The tokenizers form of a SentencePiece BPE or unigram model."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    pieces, spec = proto.pieces, proto.normalizer_spec
    fallback = proto.trainer_spec.byte_fallback
    unknown = next(i for i, p in enumerate(pieces) if p.type == UNKNOWN)
    if proto.trainer_spec.model_type == 1:
        core = models.Unigram([(p.piece, p.score) for p in pieces], unknown, byte_fallback=fallback)
    elif proto.trainer_spec.model_type == 2:
        scores = {p.piece: p.score for p in pieces if p.type in (NORMAL, USER)}
        core = models.BPE({p.piece: i for i, p in enumerate(pieces)}, _merges(scores), unk_token=pieces[unknown].piece,
                          fuse_unk=True, byte_fallback=fallback)
    else:
        raise ValueError("only BPE and unigram models can be rebuilt")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Replace(" ", MARK)]
    if spec.add_dummy_prefix:
        steps += [normalizers.Prepend(MARK)]
    tokenizer.normalizer = normalizers.Sequence(steps)
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
                                          + ([decoders.Strip(" ", 1, 0)] if spec.add_dummy_prefix else []))
    return tokenizer


class ParityError(RuntimeError):
    """The rebuilt tokenizer and the sentencepiece library disagree."""


class _Seen(dict):
    """Number of each stretch, counted up as new ones are looked up."""

    def __missing__(self, stretch: str) -> int:
        self[stretch] = number = len(self)
        return number


class Codec:
    """Encoder and decoder of one task, with the stretches that it has met.

    A stretch is kept without its leading mark, which makes it a word of plain text.
    """

    def __init__(self, model: bytes):
        self.tokenizer = build_tokenizer(model)
        self.peer = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        self.bytes = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else b"" if p.type == CONTROL else
                      b" \xe2\x81\x87 " if p.type == UNKNOWN else p.piece.replace(MARK, " ").encode() for p in proto.pieces]
        self.lengths = np.array([len(b) for b in self.bytes], np.int64)
        self.lead = spec.add_dummy_prefix
        self.by_stretch = (spec.add_dummy_prefix and not spec.precompiled_charsmap and not spec.remove_extra_whitespaces
                           and proto.trainer_spec.byte_fallback and not any(re.search(f"[^{MARK}]{MARK}", p.piece) for p in proto.pieces))
        if self.by_stretch:
            self.tokenizer.normalizer = None
        self._forget()

    def _forget(self) -> None:
        self.seen, self.ends, self.ids, self.used = _Seen(), np.zeros(1, np.int64), np.zeros(0, np.int32), 0

    def _same(self, texts: list[str], plain: list[str]) -> list[list[int]]:
        """Ids of ``texts``, after a check that the library gives the same for their ``plain`` form."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        for text, a, b in zip(plain, ids, self.peer.encode(plain, num_threads=1)):
            if a != b:
                raise ParityError(f"different ids for {text[:80]!r}")
        return ids

    def _learn(self, new: list[str]) -> None:
        """Encode stretches in blocks of neighbours and cut the ids where each stretch ends."""
        words = [s for s in new if s.strip(" ")]
        blocks = [" ".join(words[i : i + 64]) for i in range(0, len(words), 64)]
        ids = np.array([i for block in self._same([MARK + b.replace(" ", MARK) for b in blocks], blocks) for i in block], np.int32)
        sizes = np.array([len(w.encode()) + 1 for w in words], np.int64)
        cuts = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum(sizes)) + 1
        found = dict(zip(words, np.split(ids, cuts[:-1]))) if len(words) < len(new) else None
        if found is not None:  # stretches of marks alone end a text
            blank = [s for s in new if not s.strip(" ")]
            found |= {s: np.array(e.ids, np.int32) for s, e in zip(blank, self.tokenizer.encode_batch_fast([MARK * (len(s) + 1) for s in blank], add_special_tokens=False))}
            parts = [found[s] for s in new]
            ids, cuts = np.concatenate(parts), np.cumsum([len(p) for p in parts])
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(self.used + 2 * len(ids), np.int32)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.ends = np.concatenate([self.ends, self.used + cuts])
        self.used += len(ids)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and where each text's ids end."""
        if not self.by_stretch:
            ids = self._same(texts, texts)
            return np.array([i for t in ids for i in t], np.int32), np.cumsum([len(t) for t in ids], dtype=np.int64)
        if len(self.seen) > REMEMBERED:
            self._forget()
        before, numbers, counts = len(self.seen), [], []
        for text in texts:
            if not text:
                stretches = []
            elif "  " in text or text[0] == " " or MARK in text:
                stretches = [s[1:].replace(MARK, " ") for s in STRETCH.findall(MARK + text.replace(" ", MARK))]
            else:
                stretches = text.split(" ")
            numbers += map(self.seen.__getitem__, stretches)
            counts.append(len(stretches))
        if len(self.seen) > before:
            self._learn(list(islice(reversed(self.seen), len(self.seen) - before))[::-1])
        numbers = np.array(numbers, np.int64)
        starts, sizes = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
        return self.ids[at], np.concatenate([[0], ends])[np.cumsum(counts, dtype=np.int64)]

    def decode(self, ids: list[int]) -> str:
        """Text of a list of token ids; marks become spaces."""
        data = b"".join(map(self.bytes.__getitem__, ids))
        return (data[1:] if self.lead and data[:1] == b" " else data).decode("utf-8", "replace")


@lru_cache(2)
def codec(model: bytes) -> Codec:
    return Codec(model)


def _in_runs(column: pa.Array, size: int = 4 << 20) -> Iterator[pa.Array]:
    """Runs of rows with about ``size`` bytes of text."""
    for low, high, _, _ in text_slices(column, size):
        yield column.slice(low, high - low)


def encode_texts(docs: DataFrame, model: str | None = None, column: str = "text") -> DataFrame:
    """``docs`` with token_ids (array of int), n_tokens and round_trip in place of columns of these names.

    The ids are those of the model's own library; a difference stops the job.
    round_trip says whether the ids decode to the text again, which fails only for
    texts that hold the word mark itself. A null or empty text has no tokens.
    model: path of the SentencePiece model, by default that of TOKENIZER_DIR.
    """
    with open(model or default_model(), "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.drop("token_ids", "n_tokens", "round_trip")
    at = docs.columns.index(column)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(content.value)
        for batch in batches:
            low = 0
            for part in _in_runs(batch.column(at)):
                texts = part.fill_null("").to_pylist()
                ids, ends = own.encode(texts)
                cuts = np.concatenate([[0], ends])
                same = [own.decode(ids[a:b].tolist()) == t for a, b, t in zip(cuts[:-1], cuts[1:], texts)]
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids, pa.int32()))
                rows = batch.slice(low, len(part))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists, pa.array(np.diff(cuts)), pa.array(same)], [*batch.schema.names, "token_ids", "n_tokens", "round_trip"])
                low += len(part)

    schema = T.StructType([*docs.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.LongType()), T.StructField("round_trip", T.BooleanType())])
    return docs.mapInArrow(encode, schema)


def decode_tokens(tokens: DataFrame, model: str | None = None, column: str = "token_ids") -> DataFrame:
    """``tokens`` with the decoded text of its id lists in a column ``decoded``; a null list gives null."""
    with open(model or default_model(), "rb") as file:
        content = tokens.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        own = codec(content.value)
        return ids.map(lambda x: None if x is None else own.decode(list(x)))

    return tokens.withColumn("decoded", decode(column))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every whole document, and whether they decode to it again."""
    return encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).drop("text")
