"""Packed sequences against the tokenizers library, on rows made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from staylens.llm.packing import default_tokenizer, fit_repeats, pack_pieces, packed_sequences, plan_packing, token_pieces, window_fillings


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: empty, null, copies, one that spans many windows, a special token's name, several scripts."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("aeilnorst", k=draw.randint(1, 9)))
    texts = [" ".join(word() for _ in range(draw.randint(1, 40))) for _ in range(60)]
    return [*texts, None, "", texts[0], texts[0], "x " * 3000, "end<|endoftext|>end", "naïve Zürich\r\n\t 東京 🙂 'll 1234  ", *["same length"] * 40]


def test_every_id_lies_in_one_gapless_sequence(spark, texts):
    rows = [(i, t, -1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int, length string").repartition(5)
    packed = pack_pieces(token_pieces(docs, window=64), 64).toPandas()
    slow = Tokenizer.from_file(default_tokenizer())
    want = {i: [*slow.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    for doc_id, own in packed.sort_values("start").groupby("doc_id"):
        assert np.concatenate([np.frombuffer(b, "<u4") for b in own["ids"]]).tolist() == want.pop(doc_id)
        assert own["start"].tolist() == [0, *np.cumsum(own["length"])[:-1]]
    assert not want
    sizes = packed.groupby("sequence_id")["length"].sum()
    assert all(n == 64 or n & (n - 1) == 0 for n in sizes) and (sizes < 64).sum() <= 6
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *np.cumsum(own["length"])[:-1]]


def test_sequences_join_their_pieces(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    packed = pack_pieces(token_pieces(docs, window=64), 64)
    joined = {r.sequence_id: r.ids for r in packed_sequences(packed).collect()}
    own = packed.toPandas().sort_values("offset").groupby("sequence_id")["ids"].agg(lambda parts: b"".join(parts))
    assert joined == own.to_dict()


def test_fillings_fill_the_window_and_least_squares_finds_the_repeats():
    fillings = window_fillings(np.arange(1, 12), 12)
    assert {tuple(sorted(n for n in f if n)) for f in fillings.tolist()} == {
        tuple(sorted(f)) for f in [(a, 12 - a) for a in range(1, 7)] + [(a, b, 12 - a - b) for a in range(1, 5) for b in range(a, 12) if b <= 12 - a - b]}
    counts = np.zeros(13)
    counts[[5, 7]] = 1000
    counts[[2, 3]] = 400, 200
    repeats = fit_repeats(window_fillings(np.flatnonzero(counts), 12), counts)
    assert (repeats >= 0).all()
    # 5 + 7, and 2 + 3 + 7 or 2 + 5 + 5 where they leave something.
    used = np.zeros(13)
    for filling, times in zip(window_fillings(np.flatnonzero(counts), 12), repeats):
        np.add.at(used, filling, times)
    assert np.square(used[1:] - counts[1:]).sum() < 2e5


def test_most_pieces_of_a_large_corpus_stay_whole():
    sizes = np.random.default_rng(2).lognormal(5.5, 1, 200_000).astype(int) % 1024 + 1
    plan = plan_packing(dict(enumerate(np.bincount(sizes).tolist())))
    assert plan.tape < 0.05 * sizes.sum()


def test_no_documents(spark):
    assert pack_pieces(token_pieces(spark.createDataFrame([], "doc_id long, text string"))).isEmpty()
