"""The text operators against plain versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer, models

from staylens.llm import (
    exact_dedup, fingerprints, jaccard_join, lempel_ziv_dedup, mixing, repeats, suffix_dedup, toxicity, url_rules, warc,
)
from staylens.llm.common import text_slices
from staylens.llm.sentencepiece import Codec, ParityError, decode_tokens, encode_texts
from staylens.llm.suffixes import SuffixArray
from staylens.session import run_folder

SCHEMA = "doc_id long, text string, source string, lang string, covers string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, periodic, empty and null ones."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(400)]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    shared, base = text(40), text(120).split()
    texts = [text(draw.randint(1, 90)) for _ in range(12)]
    texts += [f"{text(9)} {shared}\t{text(9)}" for _ in range(4)] + [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in (3, 60, 110)]
    texts += [texts[0], texts[0], None, "", " \n", "ab " * 90, "One", "one"]
    return [(i, t, None if i % 5 == 0 else "s", "en", "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _kept(units, size):
    """Which units no repeated window covers."""
    seen = Counter(tuple(u[p : p + size]) for u in units for p in range(len(u) - size + 1))
    out = []
    for u in units:
        gone = {q for p in range(len(u) - size + 1) if seen[tuple(u[p : p + size])] > 1 for q in range(p, p + size)}
        out.append([x for i, x in enumerate(u) if i not in gone])
    return out


@pytest.mark.parametrize("shard", [4000, 3])
def test_repeated_passages_and_bytes(docs, rows, shard):
    units = [(t or "").encode().split() for _, t, *_ in rows]
    want = {i: hashlib.sha256(b" ".join(k)).hexdigest() for i, k in enumerate(_kept(units, 12))}
    assert {r.doc_id: r.kept_sha256 for r in lempel_ziv_dedup.remove_repeated_passages(docs, 12, shard).collect()} == want
    want = {i: hashlib.sha256(bytes(k)).hexdigest() for i, k in enumerate(_kept([(t or "").encode() for _, t, *_ in rows], 60))}
    assert {r.doc_id: r.kept_sha256 for r in suffix_dedup.remove_repeated_bytes(docs, 60, shard).collect()} == want


def test_suffix_array_orders_all_suffixes():
    texts = [b"banana", b"anan", b"banana", b"a"]
    found = SuffixArray(np.frombuffer(b"".join(texts), np.uint8).astype(np.int16), np.array([len(t) for t in texts]))
    suffixes = sorted((t[i:], n) for n, t in enumerate(texts) for i in range(len(t)))
    data = b"".join(texts)
    assert [data[p : found.ends[p]] for p in found.order] == [s for s, _ in suffixes]


@pytest.mark.parametrize("chunk", [2000, 2])
def test_near_duplicates_match_all_pairs(docs, rows, chunk):
    sets = {}
    for i, t, *_ in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[a : a + 4]) for a in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = jaccard_join.similar_groups(docs, 4, 85, chunk).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_exact_duplicates_over_two_batches(spark, docs, rows):
    index = exact_dedup.DigestIndex(spark, run_folder(spark, "index"), 4)
    first = {r.doc_id: r.keep_id for r in index.add(docs.where("doc_id < 20")).collect()}
    assert first[19] == 0 and first[1] == 1
    assert {r.doc_id: r.keep_id for r in index.add(docs).collect()}[20] == 0
    assert index.rows().count() == len({re.sub(r"\s+", " ", t or "") for _, t, *_ in rows})


def test_duplicates_are_removed_row_by_row(spark):
    """Made-up rows with null and shared ids; one is repeated in full."""
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in "abc")
    docs = spark.createDataFrame([(None, one), (None, one), (None, two), (7, two), (7, three), (7, three), (8, "last words")], "doc_id long, text string")
    exact = exact_dedup.drop_exact_duplicates(docs, exact_dedup.DigestIndex(spark, run_folder(spark, "index"), 4))
    for left in (exact, jaccard_join.drop_near_duplicates(docs)):
        assert sorted(map(tuple, left.collect()), key=str) == sorted([(None, one), (7, two), (7, three), (8, "last words")], key=str)


def test_fingerprints_tell_how_much_differs(docs, rows):
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs).collect()}
    assert len(got) == len(rows) and got[0].fingerprint == got[19].fingerprint == got[20].fingerprint
    assert got[19].near_next == 1 and got[22].near_edited == 1
    text, after = rows[3][1], rows[4][1]
    half = len(text) // 2
    assert got[3].edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()


def test_url_rules(spark):
    urls = ["http://A.org/x", "https://example.org/es/1", "http://b.example.org/en/12?q", "x", None, "http://org", "ftp://badexample.com/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_rules.judge_urls(pages).collect()}
    assert got[0] == ("a.org", "org/", "allow") and got[1][1:] == ("example.org/es/", "block") and got[2][1:] == ("example.org/en/1", "block")
    assert got[3] == got[4] == ("", None, "allow") and got[5] == ("org", None, "allow") and got[6][1:] == ("com/de/", "block")


def test_archives_come_back_whole(spark):
    page = "<p>é\r\n\r\nWARC/1.1</p>" * 60
    pages = spark.createDataFrame([(1, "http://a/ b", page), (2, None, page), (3, "u", None), (4, "u", "short"), (5, "u", "short")], "capture_id long, url string, payload string")
    folder = run_folder(spark, "archives")
    warc.write_archives(pages, folder)
    got = {r.capture.split(":")[2]: r for r in warc.assemble_captures(warc.read_records(spark, folder)).collect()}
    assert bytes(got["2"].response.payload).decode() == page and got["1"].response.type == "revisit"
    assert got["1"].response.refers_to == got["2"].response.record_id == got["2"].capture and got["1"].response.payload_bytes == len(page.encode())
    assert got["3"].response.payload_bytes == 0 and got["5"].response.type == "response" and all(r.request and r.metadata for r in got.values())


def test_pages_with_null_or_repeated_ids_all_come_back(spark):
    pages = [(None, "a"), (None, "b"), (6, "c"), (6, "d"), (6, "d"), (None, "e" * 2000), (None, "e" * 2000)]
    folder = run_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "capture_id long, payload string").selectExpr("capture_id", "'u' AS url", "payload"), folder)
    got = warc.assemble_captures(warc.read_records(spark, folder)).collect()
    assert sorted(r.response.payload_digest for r in got) == sorted(hashlib.sha1(p.encode()).hexdigest() for _, p in pages)
    assert sorted(r.capture.split(":")[2] for r in got) == ["6"] * 3 + ["none"] * 4 and sum(r.response.type == "revisit" for r in got) == 1


def test_tokens_decode_to_the_text(docs, rows):
    got = decode_tokens(encode_texts(docs)).collect()
    assert {r.doc_id: r.decoded for r in got} == {i: t or "" for i, t, *_ in rows} and all(r.round_trip for r in got)


@pytest.mark.parametrize("fallback", [True, False])
@pytest.mark.parametrize("strip", [True, False])
def test_unigram_models_agree_with_their_library(fallback, strip):
    """A made-up unigram model of a few pieces, with and without byte fallback and white space removal."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = 1, fallback
    proto.normalizer_spec.add_dummy_prefix, proto.normalizer_spec.remove_extra_whitespaces = True, strip
    pieces = [("<unk>", 0, 2)] + [(f"<0x{b:02X}>", 0, 6) for b in range(256) if fallback]
    for piece, score, kind in pieces + [(p, -1 - i / 3, 1) for i, p in enumerate(["▁", "a", "b", "c", "ab", "▁ab", "▁a", "bc", "▁cab"])]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    codec, texts = Codec(proto.SerializeToString()), ["ab cab", "", "a  b ", " x é abc", "   ", "bc"]
    ids, ends = codec.encode(texts)
    parts = [p.tolist() for p in np.split(ids, ends[:-1])]
    assert parts == codec.peer.encode(texts) and [codec.decode(p) for p in parts] == codec.peer.decode(parts)
    codec.tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), ("z", -1.0)], 0))
    with pytest.raises(ParityError):
        codec.encode(["abc cba"])


def test_raking_meets_the_targets():
    table = np.array([[[30.0], [10.0]], [[5.0], [55.0]]])
    fitted = mixing.rake(table, [np.array([0.5, 0.5]), np.array([0.3, 0.7]), np.array([1.0])])
    assert np.allclose(fitted.sum(axis=(1, 2)), 0.5) and np.allclose(fitted.sum(axis=(0, 2)), [0.3, 0.7])
    assert np.isclose((mixing.probabilities(table, fitted, 0.8) * table).sum(), 80)


def test_each_of_many_sources_has_its_own_share(spark):
    docs = spark.range(1000).selectExpr("id AS doc_id", "concat('s', id) AS source", "'en' AS lang", "'prose' AS topic", "10L AS tokens")
    got = mixing.mix_weights(docs).agg({"weight": "min", "probability": "max", "source": "count"}).first().asDict()
    assert np.isclose(got["min(weight)"], 1) and np.isclose(got["max(probability)"], 0.85)


@pytest.mark.parametrize("targets", [None, {"lang": {"l0": 3, "l1": 1, "(other)": 0}}])
def test_raking_a_table_gives_the_weights_of_the_array(spark, targets):
    docs = spark.range(300).selectExpr("id AS doc_id", "concat('s', id % 7) AS source", "concat('l', id % 3) AS lang", "IF(id % 5 < 2, 'a', 'b') AS topic", "id % 11 AS tokens")
    here, spread = ({r.doc_id: (r.weight, r.probability) for r in mixing.mix_weights(docs, targets, array_cells=n).collect()} for n in (1000, 0))
    assert here.keys() == spread.keys() and all(np.allclose(here[i], spread[i], atol=1e-5) for i in here)


def test_rows_without_an_id_are_drawn_one_by_one(spark):
    docs = spark.range(400).selectExpr("CAST(NULL AS LONG) AS doc_id", "concat('text ', id) AS text", "'s' AS source", "'en' AS lang")
    assert 300 < mixing.draw_documents(docs).count() < 380


def test_held_out_toxicity(spark, monkeypatch):
    """Made-up texts in which toxic ones hold one of three invented words."""
    draw = random.Random(3)
    words = [f"w{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for i in range(100)]
    texts = [[draw.choice(words) for _ in range(40)] for _ in range(600)]
    for i in range(0, 600, 4):
        for at in draw.sample(range(40), 4):
            texts[i][at] = draw.choice(["zzbad", "zzfoul", "zzvile"])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(600, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic long")
    model = toxicity.fit_toxicity(docs, labels)
    got = [r for r in toxicity.score_toxicity(docs, model).collect() if r.held_out]
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in got]) > 0.95
    # Of rows that share an id, or have none, the toxic ones alone go.
    bad, good = " ".join(words[:20] + ["zzbad", "zzfoul", "zzvile"] * 2), " ".join(words[:26])
    shared = spark.createDataFrame([(None, bad), (None, good), (1, bad), (1, good), (None, None)], "doc_id long, text string")
    monkeypatch.setattr(toxicity, "fit_toxicity", lambda *_: model)
    assert {tuple(r) for r in toxicity.drop_toxic(shared, labels).collect()} == {(None, good), (1, good), (None, None)}


def test_pairs_of_about_equal_counts_tell_little(spark):
    """Made-up texts: "a b" follows five words in toxic and three in ordinary ones, "a zz" nine and none."""
    letters = lambda i: "x" + "abcdefghij"[i // 10] + "abcdefghij"[i % 10]
    text = lambda word, n: ". ".join(f"{letters(i)} a {word}" for i in range(n))
    sample = spark.createDataFrame(
        [(toxic, text("c", 90)) for toxic in (0, 1)] + [(0, text("b", 3)), (1, text("b", 5)), (1, text("zz", 9))], "toxic int, text string")
    language = toxicity.fit_language_models(sample, sample)
    gain = lambda pair: language.gain(*toxicity._pairs(*toxicity._words(*next(text_slices(pa.array([pair])))[2:])))[1]
    assert abs(gain("a b")) < 1 and gain("a zz") > 1


def test_continuation_counts_are_exact(spark):
    """A made-up text in which one word follows 5,000 different ones."""
    letters = lambda i: "".join("abcdefghij"[int(d)] for d in str(i))
    docs = spark.createDataFrame([(" ".join(f"{letters(i)} zz" for i in range(low, low + 3000)),) for low in (0, 2000)], "text string")
    listed = np.sort(toxicity._words(*next(text_slices(pa.array(["zz", "a", "b", "never"])))[2:])[0])
    before = {}
    for text, *_ in docs.collect():
        for a, b in itertools.pairwise(["", *text.split()]):
            before.setdefault(b, set()).add(a)
    want = sorted(len(before.get(w, ())) for w in ("zz", "a", "b", "never"))
    assert sorted(toxicity.shared_contexts(docs, listed)) == want and want[-1] == 5000


@pytest.mark.parametrize("header,payload", [("X-Long: " + "h" * 70_000 + "\r\n\r\n", b"body"), ("", b"no header")])
def test_http_headers_of_any_length(header, payload):
    """Made-up responses, one with a header of 70 KB and one without any."""
    found = warc._fields({"warc-type": "response"}, memoryview(header.encode() + payload), True)
    assert found[5:] == (len(payload), hashlib.sha1(payload).hexdigest(), payload)


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    assert lempel_ziv_dedup.remove_repeated_passages(none).count() == 0
    assert jaccard_join.similar_groups(none).count() == 0
    assert fingerprints.fingerprint_edits(none).count() == 0
    assert encode_texts(none).count() == 0
    assert mixing.mix_weights(none.withColumn("topic", none.lang).withColumn("tokens", none.doc_id)).count() == 0


def test_trie_links_the_groups_that_all_pairs_would(monkeypatch):
    draw = np.random.default_rng(3)
    for table_bytes in (200, 64 << 20):
        monkeypatch.setattr(jaccard_join, "TREE_BYTES", table_bytes)
        for _ in range(40):
            bases, sets = draw.integers(0, 60, (3, 30)), []
            for _ in range(draw.integers(1, 25)):
                words = bases[draw.integers(3)].copy()
                changed = draw.integers(0, 6)
                words[:changed] = draw.integers(0, 1000, changed)
                sets.append(np.unique(words[: draw.integers(20, 31)]))
            expected, found = list(range(len(sets))), list(range(len(sets)))
            for i, j in itertools.combinations(range(len(sets)), 2):
                both = len(np.intersect1d(sets[i], sets[j]))
                if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                    expected = [expected[i] if g == expected[j] else g for g in expected]
            for i, j in jaccard_join.link_sets(sets, 80):
                assert found[i] != found[j]
                found = [found[i] if g == found[j] else g for g in found]
            assert [expected.index(g) for g in expected] == [found.index(g) for g in found]


def test_filter_of_keys_tells_the_smallest_hashes_apart(spark):
    # Made-up keys as they are filed: each the smallest of 281 hashes of 42 bits.
    draw = np.random.default_rng(3)
    keys = ((1 - draw.random(400_000) ** (1 / 281)) * (1 << 42)).astype(np.int64)
    listed, others = np.split(keys, 2)
    bits = repeats._key_filter(spark.createDataFrame([(k,) for k in listed.tolist()], "key long"))
    assert repeats._in_filter(bits, listed).all()
    assert repeats._in_filter(bits, others).mean() < 0.1


def test_regions_around_a_common_line_do_not_all_meet(spark):
    # Made-up texts: one line in 60 of them, and a longer passage around it in two.
    draw = random.Random(8)
    text = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    line, before = text(200), text(250)
    texts = [text(300) + line + text(300) for _ in range(58)] + [text(90) + before + line + text(90) for _ in range(2)]
    met = spark.sparkContext.accumulator(0)

    def search(pieces, copies, windows):
        met.add(len(pieces))
        return suffix_dedup.search_suffixes(pieces, copies, windows)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    covers = repeats.covered_units(docs, repeats.Windows("bytes", 400, 120, 10), search).collect()
    runs = {r.doc_id: repeats.merge_runs(np.array(r.covers).reshape(-1, 2)).tolist() for r in covers}
    assert runs == {58: [[90, 540]], 59: [[90, 540]]}
    assert met.value < 60
