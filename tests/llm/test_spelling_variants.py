"""Spelling variants against comparing all words with each other, on words made up for these tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from staylens.llm.spelling_variants import spelling_variants


def near(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(occurrences, letters, least, times):
    counts = {w: n for w, n in Counter(w for w in occurrences if w is not None).items() if len(w) >= letters and n >= least}
    around = {w: [v for v in counts if near(v, w)] for w in counts}
    best = {w: min(a, key=lambda v: (-counts[v], v)) for w, a in around.items() if a}
    forms = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}

    def root(word):
        while word in forms:
            word = forms[word]
        return word

    return sorted((w, forms.get(w) or "", root(w), n, len(around[w]), counts.get(forms.get(w), 0)) for w, n in counts.items())


@pytest.mark.parametrize("letters,least,times", [(1, 1, 2), (3, 2, 3)])
def test_neighbours_and_forms_match_all_pairs(spark, letters, least, times):
    draw = random.Random(4)
    words = ["".join(draw.choices("abé𝒳", k=draw.randint(1, 6))) for _ in range(150)]
    occurrences = [w for w in words for _ in range(int(draw.paretovariate(0.6)) % 60 + 1)]
    # A chain of forms, a tie, repeated letters, a hot word, a very long one.
    for word, n in {"colourr": 1, "colour": 12, "colou": 150, "tiedab": 30, "tiedac": 30, "tieda": 2, "aaaa": 9, "aaa": 40, "hot" * 3: 3000, "x" * 5000: 2}.items():
        occurrences += [word] * n
    occurrences += [None, "", ""]
    rows = spark.createDataFrame([(w, 1) for w in occurrences], "word string, number int").repartition(6)
    got = [(r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in spelling_variants(rows, letters, least, times).collect()]
    assert sorted(got) == plain_variants(occurrences, letters, least, times)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,)], "word string")).isEmpty()
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([("a",)], "word string"), times=1)
