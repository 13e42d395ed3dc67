"""Group the spelling variants of a corpus: words one letter apart, each led to its most frequent form.

Every prefix of a word is a node of a trie, every suffix a node of a reversed trie. Nodes
have 64-bit numbers that follow from their letters, so all tasks number them alike without
sharing a table. Cutting a word between two letters gives a pair: the node of what is before
and the node of what follows. Skipping a letter gives another. Words with the same pair from
skipping differ in that letter alone; a word whose cut gives that pair is the same with the
letter left out. So each pair holds its neighbours: at most one shorter word, and one longer
word for each letter of the alphabet.

Neighbours are never written out pair by pair. Each word of a pair learns how many others
there are and which is the most frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import range_hashes, text_slices, written

#: How a word comes to a pair: cut, letter skipped, or letter skipped that repeats the one before it.
CUT, SKIPPED, REPEATED = 0, 1, 2


def node_pairs(words: DataFrame) -> DataFrame:
    """(number, n, word) to one row per cut and per skipped letter: number, n, before, after (trie nodes) and how."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_slices(batch["word"], 1 << 17):
                letters = np.flatnonzero((data & 0xC0) != 0x80)
                follow = np.append(letters[1:], len(data))
                word = np.searchsorted(offsets, letters, "right") - 1
                own = range_hashes(data, letters, follow)
                same = np.concatenate([[False], (own[1:] == own[:-1]) & (word[1:] == word[:-1])])[: len(own)]
                # Cuts before each letter, cuts after the last one, skipped letters.
                each = np.arange(high - low)
                source = np.concatenate([word, each, word])
                stop = np.concatenate([letters, offsets[1:], letters])
                resume = np.concatenate([letters, offsets[1:], follow])
                how = np.concatenate([np.full(len(word) + len(each), CUT), np.where(same, REPEATED, SKIPPED)])
                numbers, counts = (batch[c].to_numpy()[low:high][source] for c in ("number", "n"))
                nodes = [range_hashes(data, a, b).view(np.int64) for a, b in ((offsets[source], stop), (resume, offsets[source + 1]))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (numbers, counts, *nodes, how.astype(np.int8))],
                                                 ["number", "n", "before", "after", "how"])

    return words.select("number", "n", "word").mapInArrow(pairs, "number long, n long, before long, after long, how byte")


def nearest_forms(words: DataFrame) -> DataFrame:
    """number, n_near and form (-n and number of the most frequent neighbour) for each of the numbered ``words`` with neighbours."""
    # As structs sort, the first is the most frequent, ties by number.
    member = F.struct((-F.col("n")).alias("less"), "number", "how")
    shared = node_pairs(words).groupBy("before", "after").agg(F.array_sort(F.collect_list(member)).alias("members")).where("size(members) > 1")
    shared = shared.selectExpr(
        "members", "get(filter(members, m -> m.how = 0), 0) as short", "filter(members, m -> m.how > 0) as long", "filter(members, m -> m.how = 1) as fresh")
    seen = shared.select("short", "long", "fresh", F.explode("members").alias("own")).selectExpr(
        "own.number",
        # A repeated letter gives the shorter word that skipping its first occurrence gave already.
        """case own.how when 0 then size(fresh) else size(long) - 1 + if(own.how = 1 and short is not null, 1, 0) end as n_near""",
        """case own.how when 0 then get(fresh, 0)
           else least(if(get(long, 0).number = own.number, get(long, 1), get(long, 0)), if(own.how = 1, short, null)) end as form""",
    )
    return seen.where("n_near > 0").groupBy("number").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("form.less", "form.number")).alias("form"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(number, form) to number and root, the last form that can be reached. Chains halve with every pass."""
    roots = written(forms.select("number", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("number").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(ahead, "root", "left").select("number", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        if roots.where("next is not null").isEmpty():
            return roots.select("number", "root")
        roots = roots.select("number", "root")


def spelling_variants(occurrences: DataFrame, letters: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """Words, their neighbours and their forms, from one row per occurrence (word).

    Words have at least ``letters`` code points and ``least`` occurrences; nulls are left out.
    Two are near if one inserted, deleted or replaced code point tells them apart. A word's
    form is its most frequent near word (ties: first in code-point order), if that occurs at
    least ``times`` as often; its root is where the forms lead in the end, the word itself without one.

    Returns word, form, root, n, n_near, form_n.
    """
    if times <= 1:
        raise ValueError("times must be above 1, or forms could lead in a circle")
    counts = occurrences.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    # Numbers follow the order of the words.
    words = written(counts.orderBy("word").withColumn("number", F.monotonically_increasing_id()), "spelling-words")
    near = words.select("number", "n").join(nearest_forms(words), "number").select(
        "number", "n_near", F.when(-F.col("form.less") >= times * F.col("n"), F.col("form.number")).alias("form"))
    near = written(near, "spelling-forms")
    roots = follow_forms(near.where("form is not null"))
    named = lambda column, *more: words.select(F.col("number").alias(f"{column}_number"), F.col("word").alias(column), *more)
    formed = near.join(roots, "number", "left").withColumnsRenamed({"form": "form_number", "root": "root_number"})
    formed = formed.where("form_number is not null").join(named("form", F.col("n").alias("form_n")), "form_number").join(named("root"), "root_number")
    return (words.join(near.select("number", "n_near"), "number", "left").join(formed.select("number", "form", "form_n", "root"), "number", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
