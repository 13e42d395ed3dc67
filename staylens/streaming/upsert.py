"""A per-stay event summary table maintained by merging arriving event batches.

The table holds, per labelled stay, the five first-day event counts of the
order and note sources. Event rows arrive in batches (any division of the
rows). Merging a batch adds its per-stay counts: stays seen for the first
time are inserted, others updated. Counts add, so the result does not depend
on how rows were divided or in which order batches came.

Storage is plain Parquet. Each merge writes a complete new snapshot into its
own new folder, then records ``(batch_id, snapshot)`` in a ledger; the
current table is the snapshot of the latest ledger entry. A batch already in
the ledger is skipped, so re-running a merge is a no-op, and a merge that
stopped before its ledger entry simply left an unreferenced folder behind and
is redone on resume. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.plans.blocks import EVENT_COUNT_FEATURES, event_counts

LEDGER_SCHEMA = "seq bigint, batch_id string, snapshot string"


class StaySummaryStore:
    """The summary table under ``folder`` for the given labelled stays."""

    def __init__(self, spark: SparkSession, folder: str, stays: DataFrame):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.stays = stays.select("subject_id", "hadm_id", "stay_id", "intime")

    @property
    def ledger_dir(self) -> str:
        return f"{self.folder}/ledger"

    def ledger(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", True).parquet(
                self.ledger_dir)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], LEDGER_SCHEMA)
            raise

    def merged_batches(self) -> set[str]:
        return {r.batch_id for r in self.ledger().select("batch_id").collect()}

    def _latest(self):
        return self.ledger().orderBy(F.col("seq").desc()).first()

    def table(self) -> DataFrame:
        """The current table: every labelled stay with its five counts."""
        latest = self._latest()
        if latest is None:
            return event_counts(self.stays, {})
        return self.spark.read.parquet(latest.snapshot)

    def merge(self, batch_id: str, sources: dict[str, DataFrame]) -> bool:
        """Merge one batch of event rows (table name to rows); False if already merged."""
        if batch_id in self.merged_batches():
            return False
        latest = self._latest()
        seq = 0 if latest is None else latest.seq + 1
        delta = event_counts(self.stays, sources, fill=False)
        current = self.table()
        joined = current.join(delta.select("stay_id", *[F.col(c).alias(f"d_{c}") for c in EVENT_COUNT_FEATURES]),
                              on="stay_id", how="full")
        merged = joined.select(
            "stay_id",
            *[(F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"d_{c}"), F.lit(0))).cast("bigint").alias(c)
              for c in EVENT_COUNT_FEATURES],
        )
        snapshot = f"{self.folder}/snapshots/{seq:08d}-{uuid.uuid4().hex[:8]}"
        merged.write.mode("errorifexists").parquet(snapshot)
        entry = self.spark.createDataFrame([(seq, batch_id, snapshot)], LEDGER_SCHEMA)
        entry.coalesce(1).write.mode("errorifexists").parquet(f"{self.ledger_dir}/{seq:08d}-{uuid.uuid4().hex[:8]}")
        return True
