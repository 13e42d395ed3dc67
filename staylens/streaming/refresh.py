"""A stored modeling frame kept current as stay records and chart rows arrive later.

The first build fixes the frame's vocabularies, and so its columns, and files all
events by a hash of their patient or stay. A load brings stay records (new
stays, or known ones sent again) and chart rows, in any order. Each record and row is
kept; the record that was sent last describes a stay. A load then rebuilds the rows of
the stays it touches, from the event files of their hash alone, and merges them by
``stay_id``. A chart row that comes before its stay waits in its file; a stay whose
last record has no usable length leaves the frame.

Every load writes a new snapshot, and a ledger records what it added. A load in
the ledger is skipped, and files of one that stopped half-way are never read, so a
stopped run resumes by repeating its loads.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.plans.cohort import STAY_COLUMNS
from staylens.plans.frame import TableReader, build_modeling_frame, raw_tables
from staylens.session import run_folder
from staylens.sources.raw import read_table
from staylens.streaming.stay_scoring import EVENT_COLUMNS

LEDGER_SCHEMA = "seq bigint, load string, added string, snapshot string"
SENT = "sent"


def last_records(records: DataFrame) -> DataFrame:
    """The record of each stay that was sent last (largest ``sent``)."""
    columns = [c for c in records.columns if c not in ("stay_id", SENT)]
    last = records.groupBy("stay_id").agg(F.max_by(F.struct(*columns), SENT).alias("r"))
    return last.select("stay_id", *[F.col(f"r.{c}").alias(c) for c in columns])


class FrameStore:
    """The modeling frame of the raw tables below ``root``, maintained in ``folder``.

    buckets: files by hash for each event table; more make a load read less.
    """

    def __init__(self, spark: SparkSession, folder: str, root: str, buckets: int = 32):
        self.spark, self.folder, self.root, self.buckets = spark, folder.rstrip("/"), root, buckets

    def ledger(self) -> list:
        """Applied loads in order."""
        try:
            rows = self.spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", True).parquet(f"{self.folder}/ledger")
            return rows.orderBy("seq").collect()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return []
            raise

    def _record(self, load: str, added: str, snapshot: str) -> None:
        seq = len(self.ledger())
        entry = self.spark.createDataFrame([(seq, load, added, snapshot)], LEDGER_SCHEMA)
        entry.coalesce(1).write.mode("errorifexists").parquet(f"{self.folder}/ledger/{seq:08d}-{uuid.uuid4().hex[:8]}")

    def table(self) -> DataFrame:
        """The current frame."""
        applied = self.ledger()
        if not applied:
            raise FileNotFoundError(f"no frame stored under {self.folder}")
        return self.spark.read.parquet(applied[-1].snapshot)

    def vocabulary(self) -> dict:
        """The vocabularies that the first build learned."""
        return json.loads(self.spark.read.text(f"{self.ledger()[0].added}/manifest.json").first()[0])["vocabulary"]

    def _bucket(self, source: str) -> Column:
        # Chart rows join by stay alone, all other events by patient.
        key = "stay_id" if source == "chartevents" else "subject_id"
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _file(self, rows: DataFrame, source: str, folder: str) -> None:
        filed = rows.withColumn("bucket", self._bucket(source))
        filed.repartition(self.buckets, "bucket").write.partitionBy("bucket").parquet(f"{folder}/{source}")

    def start(self) -> bool:
        """Build the first frame and file the events; False if that was done before."""
        if self.ledger():
            return False
        added = f"{self.folder}/loads/start-{uuid.uuid4().hex[:8]}"
        table = raw_tables(self.spark, self.root)
        for source, columns in EVENT_COLUMNS.items():
            rows = table(source, columns)
            if rows is not None:
                self._file(rows, source, added)
        read_table(self.spark, self.root, "icustays", STAY_COLUMNS).withColumn(SENT, F.lit(0).cast("bigint")).write.parquet(f"{added}/icustays")
        built = build_modeling_frame(self.spark, self.root, added)
        self._record("start", added, built.path)
        return True

    def apply(self, load: str, stays: DataFrame, charts: DataFrame) -> bool:
        """Merge one load; False if it was merged before.

        stays: records in the form of ``icustays`` with ``sent``, which grows with the time of sending.
        charts: rows in the form of ``chartevents``.
        """
        applied = self.ledger()
        if load in {r.load for r in applied}:
            return False
        added = f"{self.folder}/loads/{load}-{uuid.uuid4().hex[:8]}"
        stays.select(*STAY_COLUMNS, SENT).write.parquet(f"{added}/icustays")
        self._file(charts.select(*EVENT_COLUMNS["chartevents"]), "chartevents", added)
        folders = [*(r.added for r in applied), added]

        touched = self.spark.read.parquet(f"{added}/icustays").select("stay_id").union(
            self.spark.read.parquet(f"{added}/chartevents").select("stay_id")).distinct()
        records = reduce(DataFrame.unionByName, [self.spark.read.parquet(f"{f}/icustays") for f in folders])
        own = last_records(records.join(touched, "stay_id", "left_semi"))
        own.write.parquet(f"{added}/touched")
        own = self.spark.read.parquet(f"{added}/touched")
        built = build_modeling_frame(self.spark, self.root, f"{added}/rebuilt", vocabulary=self.vocabulary(), table=self._reader(own, folders))

        current = self.table()
        kept = current.join(own.select("stay_id"), on="stay_id", how="left_anti").select(*current.columns)
        kept.unionByName(built.frame.select(*current.columns)).write.parquet(f"{added}/merged")
        self._record(load, added, f"{added}/merged")
        return True

    def _reader(self, own: DataFrame, folders: list[str]) -> TableReader:
        """Tables for the given stays: their records, and of the events only the files that can hold theirs."""
        raw = raw_tables(self.spark, self.root)

        def table(name: str, columns: list[str] | None) -> DataFrame | None:
            if name == "icustays":
                return own
            if name not in EVENT_COLUMNS:
                return raw(name, columns)
            needed = [r[0] for r in own.select(self._bucket(name)).distinct().collect()]
            # Later loads bring chart rows only.
            homes = folders if name == "chartevents" else folders[:1]
            parts = []
            for folder in homes:
                try:
                    parts.append(self.spark.read.parquet(f"{folder}/{name}").where(F.col("bucket").isin(needed)).select(*columns))
                except AnalysisException as error:
                    # A table that is absent, or a load without chart rows.
                    if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                        raise
            return reduce(DataFrame.unionAll, parts) if parts else None

        return table


def refreshed_store(spark: SparkSession, root: str) -> FrameStore:
    """A new store with all loads of ``icustays_updates`` and ``chartevents_updates`` merged."""
    store = FrameStore(spark, run_folder(spark, "frame-store"), root)
    store.start()
    stays = spark.read.parquet(f"{root}/icustays_updates.parquet").withColumnRenamed("update_id", SENT)
    charts = spark.read.parquet(f"{root}/chartevents_updates.parquet")
    loads = stays.select("load").union(charts.select("load")).distinct().orderBy("load")
    for load in [r.load for r in loads.collect()]:
        store.apply(f"load-{load}", stays.where(F.col("load") == load), charts.where(F.col("load") == load))
    return store


def modeling_frame_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The modeling frame after every load of later stay records and chart rows."""
    return refreshed_store(spark, root).table()
