"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches of paragraphs.

A text is cut into paragraphs, each paragraph hashed to a digest, and each digest added to
three cells of a sketch. Subtracting the sketches of two versions cancels what they
share; peeling cells that hold a single digest then recovers those that differ. Digests
are dealt over blocks of a dozen, so the work grows with the text, and a block that
cannot be peeled is sketched again with more cells. All of it is SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.common import whole_text, written

#: A line, or a part of it that ends with the sentence in which it reaches 160 characters.
PARAGRAPH = r"[^\n]{1,160}[^.!?\n]{0,160}[.!?]*\n*|\n+"
#: Cells of each third of a block's sketch, first and on each retry; powers of two.
SIZES = (8, 64, 1024)
#: Digests of both versions that share a block, on average.
BLOCK = 12
ROUNDS = 12
#: Cells of the stored fingerprint.
STORED = 12
#: Documents that are sorted together to find each one's successor.
RUN = 4000


def digests(text: str) -> str:
    """SQL for the distinct paragraph digests of a text: 48 bits of hash and 16 that check them."""
    hashes = f"transform(regexp_extract_all({text}, '{PARAGRAPH.replace(chr(92), chr(92) * 2)}', 0), p -> shiftrightunsigned(xxhash64(p), 16))"
    return f"array_distinct(transform({hashes}, h -> shiftleft(h, 16) | (xxhash64(h) & 65535)))"


def _in_cell(key: str, cell: str, size: int) -> str:
    """Whether a digest belongs to a cell: each third of the cells reads bits of its own."""
    return f"(shiftrightunsigned({key}, 16 + 12 * ({cell} div {size})) & {size - 1}) = {cell} % {size}"


def _peeled(signed: str, size: int) -> str:
    """Number of digests recovered from a block of (k digest, n sign), null if some cells stay filled."""
    add = lambda sign: f"(a, p) -> named_struct('n', a.n {sign} p.n, 'k', a.k ^ p.k)"
    cells = f"transform(sequence(0, {3 * size - 1}), i -> aggregate(filter({signed}, p -> {_in_cell('p.k', 'i', size)}), named_struct('n', 0, 'k', 0L), {add('+')}))"
    valid = f"abs(c.n) = 1 AND {_in_cell('c.k', 'i', size)} AND (xxhash64(shiftrightunsigned(c.k, 16)) & 65535) = (c.k & 65535)"
    pure = f"array_distinct(filter(s.cells, (c, i) -> {valid}))"
    peel = (f"transform(array({pure}), pure -> IF(size(pure) = 0, s, named_struct('cells', transform(s.cells, (c, i) -> "
            f"aggregate(filter(pure, p -> {_in_cell('p.k', 'i', size)}), c, {add('-')})), 'found', s.found + size(pure))))[0]")
    done = "IF(exists(s.cells, c -> c.n <> 0 OR c.k <> 0), NULL, s.found)"
    return f"aggregate(sequence(1, {ROUNDS}), named_struct('cells', {cells}, 'found', 0), (s, r) -> {peel}, s -> {done})"


def likeness(one: str, other: str) -> str:
    """SQL for the share of two digest lists that their sketches have in common: 1 for equal, 0 for disjoint ones."""
    total = f"(size({one}) + size({other}))"
    signed = f"concat(transform({one}, k -> named_struct('k', k, 'n', 1)), transform({other}, k -> named_struct('k', k, 'n', -1)))"
    tries = ", ".join(_peeled("block", size) for size in SIZES)
    # Two versions of a document differ by what is recovered from all blocks.
    apart = (f"transform(array({signed}), all -> aggregate(transform(sequence(0, {total} div {BLOCK}), b -> filter(all, p -> "
             f"shiftrightunsigned(p.k, 20) % ({total} div {BLOCK} + 1) = b)), 0L, (sum, block) -> sum + coalesce({tries}, size(block))))[0]")
    return f"IF({total} = 0, 1D, 1D - {apart} / {total})"


def stored_sketch(keys: str) -> str:
    """SQL for the fingerprint as text: number of digests, then count and digests of each cell."""
    third = STORED // 3
    cell = f"transform(array(filter({keys}, k -> {_in_cell('k', 'i', third)})), m -> concat(hex(size(m)), '.', hex(aggregate(m, 0L, (a, k) -> a ^ k))))[0]"
    return f"concat_ws('-', hex(size({keys})), transform(sequence(0, {STORED - 1}), i -> {cell}))"


def with_successor(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with the text of the next document by doc_id; the first follows the last.

    Documents are cut into runs of neighbouring ids by sampled bounds and even steps
    between them; each run is sorted on its own and also gets the first document of the
    next run. Of rows with one doc_id, that with the smaller hash of its text comes first;
    null comes before all ids.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    count, bounds = docs.select(F.count("*"), F.percentile_approx("doc_id", [i / 64 for i in range(65)])).first()
    bounds = sorted(set(bounds or [0]))
    steps = max(1, count // (64 * RUN))
    edges = F.array(*(F.lit(b).cast("long") for b in bounds))
    at = F.greatest(F.lit(1), F.size(F.filter(edges, lambda b: b <= F.col("doc_id"))))
    low, high = F.element_at(edges, at), F.element_at(edges, F.least(at + 1, F.lit(len(bounds))))
    step = F.floor((F.col("doc_id") - low) / F.greatest(high - low, F.lit(1)) * steps)
    run = F.coalesce(at * (steps + 1) + F.greatest(F.lit(0), F.least(step, F.lit(steps))), F.lit(-1)).cast("long")
    docs = docs.withColumn("run", run).withColumn("text_hash", F.xxhash64("text"))
    # One short row for each run of some thousand documents.
    heads = written(docs.groupBy("run").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(-(1 << 63))), "text_hash")).alias("head")), "run-heads")
    order = Window.orderBy("run")
    last = F.max("run").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.select("run", F.col("head.text_hash").alias("head_hash"), F.col("head.col1").alias("head_id"), F.coalesce(F.lag("run").over(order), last).alias("before"))
    heads = written(heads, "run-order")
    heads = heads.select(F.col("run").alias("head_run"), "head_id", "head_hash", "before")
    same = (F.col("run") == F.col("head_run")) & (F.coalesce("doc_id", F.lit(-(1 << 63))) == F.col("head_id")) & (F.col("text_hash") == F.col("head_hash"))
    both = docs.join(heads, same, "left").withColumn("place", F.explode(F.when(F.col("before").isNull(), F.array(F.struct(F.col("run").alias("run"), F.lit(0).alias("extra"))))
                     .otherwise(F.array(F.struct(F.col("run").alias("run"), F.lit(0).alias("extra")), F.struct(F.col("before").alias("run"), F.lit(1).alias("extra"))))))
    rows = both.select(F.col("place.run").alias("run"), F.col("place.extra").alias("extra"), "doc_id", "text", "text_hash").withColumn("paragraphs", F.expr(digests("text")))
    following = Window.partitionBy("run").orderBy("extra", "doc_id", "text_hash")
    return rows.select("doc_id", "text", "paragraphs", "extra", F.lead("text").over(following).alias("next_text"),
                       F.lead("paragraphs").over(following).alias("next_paragraphs")).where("extra = 0").drop("extra")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of (doc_id, text) and of an edited version, and how alike they are.

    The edited text has its second half (rounded down) replaced by as many first
    characters of the next document. near_edited and near_next compare the text's
    fingerprint with those of the edited text and of the next document: the share of
    paragraphs that peeling doesn't find to differ. A null text is empty; empty
    texts are alike. One row per row; a single document follows itself.
    """
    half = "CAST(char_length(text) DIV 2 AS INT)"
    edited = f"concat(left(text, char_length(text) - {half}), left(next_text, {half}))"
    rows = with_successor(docs).withColumn("edited", F.expr(edited)).withColumn("edited_paragraphs", F.expr(digests("edited")))
    return rows.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.expr(stored_sketch("paragraphs")).alias("fingerprint"), F.expr(stored_sketch("edited_paragraphs")).alias("edited_fingerprint"),
        F.expr(likeness("paragraphs", "edited_paragraphs")).alias("near_edited"), F.expr(likeness("paragraphs", "next_paragraphs")).alias("near_next"),
    )


def fingerprinted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited version."""
    return fingerprint_edits(spark.read.parquet(f"{sf_dir}/documents.parquet"))
