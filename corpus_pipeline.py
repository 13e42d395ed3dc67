"""Clean a corpus step by step: toxicity, exact and near duplicates, source mixture, tokens.

Each stage takes (spark, docs, sf_dir) and returns what is left of docs; the last one
adds tokens. ``run`` applies them in order, each to the written result of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.llm.common import written
from staylens.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from staylens.llm.jaccard_join import drop_near_duplicates
from staylens.llm.mixing import draw_documents
from staylens.llm.sentencepiece import encode_texts
from staylens.llm.toxicity import drop_toxic
from staylens.session import run_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not score as toxic. A null or empty text stays."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest doc_id, of each text."""
    return drop_exact_duplicates(docs, DigestIndex(spark, run_folder(spark, "digest-index")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is 80 percent alike in runs of five words."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that large sources, languages and topics weigh less."""
    return draw_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return encode_texts(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
