"""Ranked search against scoring every document, on rows made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from staylens.llm.ranked_search import SearchIndex, pack_numbers, search, term_share, term_weight, unpack_numbers

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def plain_search(docs, queries, k):
    found = {i: Counter(TERM.findall((t or "").translate(LOWER))) for i, t in docs}
    n_docs, n_terms = sum(map(bool, found.values())), sum(c.total() for c in found.values())
    holding = Counter(t for c in found.values() for t in c)
    out = []
    for item, text in queries:
        asked = TERM.findall((text or "").translate(LOWER))
        scores = [(-sum(term_weight(n_docs, holding[t]) * term_share(c[t], c.total(), n_docs, n_terms) for t in asked if t in c), i)
                  for i, c in found.items()]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_bytes,at_once", [(1 << 24, 100), (20_000, 3), (1, 100)])
def test_best_documents_match_scoring_all(spark, shard_bytes, at_once):
    draw = random.Random(8)
    words = [f"w{int(draw.paretovariate(0.7))}" for _ in range(4000)]
    count = 1500 if shard_bytes > 1 else 40
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(1, 60)))) for i in range(count)]
    # Odd rows: no text, no terms, copies, other scripts, one very frequent term, a long text.
    odd = [None, "", " -- !", docs[0][1], docs[0][1], "Éa ÉA éa w1", "w1 " * 5000, " ".join(draw.choices(words, k=20_000))]
    docs += [(count + i, t) for i, t in enumerate(odd)]
    queries = [(i, " ".join(draw.choices(words, k=draw.randint(1, 30)))) for i in range(8)]
    queries += [(90, "w1 W1 w1"), (91, None), (92, "absent"), (93, "éa"), (94, docs[0][1])]
    index = SearchIndex.build(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, shard int").repartition(2), shard_bytes)
    got = search(index, spark.createDataFrame(queries, "item_id long, text string"), 5, at_once)
    assert sorted(map(tuple, got.collect())) == plain_search(docs, queries, 5)


def test_no_documents_or_queries(spark):
    empty, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(SearchIndex.build(empty), one).isEmpty()
    assert search(SearchIndex.build(one.withColumnRenamed("item_id", "doc_id")), one.limit(0)).isEmpty()


def test_packed_numbers_round_trip():
    values = np.array([0, 1, 127, 128, 16_383, 16_384, 2**31, 5], np.int64)
    packed = pack_numbers(values, np.array([3, 7, 8]))
    assert [unpack_numbers(row.as_py()).tolist() for row in packed] == [values[:3].tolist(), values[3:7].tolist(), values[7:].tolist()]
