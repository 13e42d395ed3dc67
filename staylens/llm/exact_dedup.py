"""Exact duplicates through a persistent digest index.

The index is a table on shared storage, bucketed and sorted by the SHA-256 of
the normalised text. A new batch is reduced to one row per digest, compared with
the index by a sort-merge anti-join that shuffles only the batch, and what is
new is appended. A batch that is run again after a stop finds its own digests
and gives the same result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import ROW, SPACE_CLASS, keep_rows, numbered, whole_text, written
from staylens.session import run_folder


def normalised_digest(column: str = "text") -> Column:
    """SHA-256 of the text with each run of white space as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(whole_text(column), SPACE_CLASS, " "), 256))


class DigestIndex:
    """Digests seen so far, with the id of the document that stays for each.

    ``folder`` may hold an index of an earlier session; ``buckets`` must then be
    the number it was made with.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.table = "digest_index_" + hashlib.md5(folder.encode()).hexdigest()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, key: str | None = None) -> DataFrame:
        """Judge a batch of (doc_id, text) against the index and itself, and append what is new.

        Returns one row per distinct doc_id and text: digest, doc_id, keep_id (the
        document that stays), group_size (rows of the batch with this text) and kept.
        A text that the index knows keeps the document named there; of a new text the
        smallest doc_id stays. Rows repeated in full are one document and count in
        group_size. A null doc_id stays only where no other row has its text.
        key: a column whose smallest value among the rows of a doc_id and text is returned too.
        """
        first = [F.min(key).alias(key)] if key else []
        digests = written(
            docs.select(normalised_digest().alias("digest"), F.col("doc_id").cast("long").alias("doc_id"), *([key] if key else []))
            .groupBy("digest", "doc_id").agg(F.count("*").alias("copies"), *first),
            "digests",
        )
        groups = written(
            digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.sum("copies").alias("group_size")), "digest-groups"
        )
        unseen = groups.join(self.rows().hint("merge"), "digest", "left_anti")
        (unseen.select("digest", F.col("first_id").alias("keep_id")).repartition(self.buckets, "digest")
         .write.mode("append").format("parquet").bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))
        keepers = written(groups.join(self.rows().hint("merge"), "digest").select("digest", "keep_id", "group_size"), "keepers")
        # Both sides come from storage, so adaptive execution may split a digest that a third of all rows share.
        return digests.join(keepers, "digest").select(
            "digest", "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), *([key] if key else [])
        )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stays for its text: doc_id, keep_id, group_size, kept, text_sha256."""
    index = DigestIndex(spark, run_folder(spark, "digest-index"))
    found = index.add(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """One row of ``docs`` for each text, none where the text stays under a doc_id of an earlier batch."""
    rows = numbered(docs, "exact-input")
    return keep_rows(rows, index.add(rows, ROW).where("kept"))
