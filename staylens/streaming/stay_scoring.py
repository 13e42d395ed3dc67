"""Score each stay with a saved model when its first 24 hours are over, and again when late events arrive.

The event tables are read as streams. Each stay has a state of its own: the
events of its first day that have arrived so far. A timer ends that day. When it
goes off, the stay's events are handed on to be scored; from then on every further
first-day event hands them on again, however late it comes. States and timers are set
up from the stays table, so a stay without events is scored too.

Time is the wall clock. ``now`` shifts it, which replays old records as if they
were arriving at that time. No event time moves the clock, so an event with a wrong
time can neither start nor close another stay's score.

State, timers and progress live in the checkpoint folder. Each micro-batch writes its
scores to a new folder, and readers take the latest score of each stay, so a stop
and a repeated batch change nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from staylens.models.training import KEYS, LABEL, score_with_bundle
from staylens.operators.windows import FIRST_DAY_HOURS, window_join
from staylens.plans import blocks as B
from staylens.plans.cohort import base_stay_features, labelled_stays
from staylens.plans.frame import assemble, build_blocks
from staylens.plans.measurements import CHART_COLUMNS, LAB_COLUMNS, SOURCE_WINDOWS
from staylens.sources.raw import read_optional
from staylens.sources.schemas import RAW_SCHEMAS
from staylens.streaming.chart_stats import read_event_stream

EVENT_COLUMNS = {
    "chartevents": CHART_COLUMNS, "labevents": LAB_COLUMNS, "inputevents": B.INPUT_COLUMNS,
    "outputevents": B.OUTPUT_COLUMNS, "procedureevents": B.PROCEDURE_COLUMNS,
    "prescriptions": B.PRESCRIPTION_COLUMNS, "radiology": B.RADIOLOGY_COLUMNS,
}
# Events travel as JSON, so one state holds the rows of all sources.
JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# Timers ask for another batch for ever, so a run over the files at hand ends only without empty batches.
QUERY_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class FirstDay(StatefulProcessor):
    """One stay's first-day events, handed on when the day is over and after each later event."""

    def init(self, handle) -> None:
        self.handle = handle
        self.events = handle.getListState("events", "source string, event string")
        self.over = handle.getValueState("over", "over boolean")

    def handleInitialState(self, key, initialState: Row, timerValues) -> None:
        self.handle.registerTimer(initialState.ends)

    def _all(self, key) -> Iterator[Row]:
        # The row without a source stands for the stay itself, which may have no events.
        yield Row(stay_id=key[0], source=None, event=None)
        for source, event in self.events.get():
            yield Row(stay_id=key[0], source=source, event=event)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        self.events.appendList([(r.source, r.event) for r in rows])
        return self._all(key) if self.over.exists() else iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.over.update((True,))
        return self._all(key)


def first_day_events(spark: SparkSession, events_root: str, stays: DataFrame,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """(stay_id, source, event) for every first-day event of ``stays``, as one stream over all event tables present."""
    streams = []
    for source, (keys, time_col) in SOURCE_WINDOWS.items():
        if read_optional(spark, events_root, source, [time_col]) is None:
            continue
        rows = read_event_stream(spark, f"{events_root.rstrip('/')}/{source}.parquet", source, max_files_per_trigger)
        columns = EVENT_COLUMNS[source]
        inside = window_join(rows.select(*columns), stays, keys, time_col, keep_anchor=False)
        streams.append(inside.select("stay_id", F.lit(source).alias("source"),
                                     F.to_json(F.struct(*columns), JSON).alias("event")))
    union = streams[0]
    for stream in streams[1:]:
        union = union.unionAll(stream)
    return union


def _score_batch(root: str, bundle_path: str, vocabulary: dict, out_dir: str):
    """Writes the scores of the stays that a micro-batch hands on."""

    def score(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = f"{batch_id:08d}-{uuid.uuid4().hex[:8]}"
        batch.write.parquet(f"{out_dir}/handed-on/{name}")
        rows = spark.read.schema(batch.schema).parquet(f"{out_dir}/handed-on/{name}")
        due = rows.where("source is null").select("stay_id")
        if due.isEmpty():
            return
        # Each event belongs to the one stay it was handed on with, also where stays of an
        # admission overlap. The stay's id therefore stands for the admission in the joins.
        static = {t: read_optional(spark, root, t) for t in ("icustays", "patients", "admissions", "d_items")}
        own = static["icustays"].join(due, "stay_id", "left_semi")
        anchors = labelled_stays(own).select("subject_id", F.col("stay_id").alias("hadm_id"), "stay_id", "intime")

        def arrived(source: str, columns: list[str] | None) -> DataFrame | None:
            if source not in EVENT_COLUMNS:
                return static[source]
            schema = ", ".join(f"{c} {RAW_SCHEMAS[source][c].dataType.simpleString()}" for c in columns)
            parsed = rows.where(F.col("source") == source).select("stay_id", F.from_json("event", schema, JSON).alias("e"))
            return parsed.select(*[F.col("stay_id").alias(c) if c in ("stay_id", "hadm_id") else F.col(f"e.{c}").alias(c)
                                   for c in columns])

        cohort = base_stay_features(own, static["patients"], static["admissions"]).frame
        frame, _ = assemble(cohort, build_blocks(arrived, anchors, vocabulary))
        scores = score_with_bundle(spark, bundle_path, frame)
        scores.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.parquet(f"{out_dir}/predictions/{name}")

    return score


def start_stay_scoring(
    spark: SparkSession, root: str, bundle_path: str, vocabulary: dict, out_dir: str, checkpoint_dir: str,
    events_root: str | None = None, now: datetime | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start (or resume) scoring the labelled stays of ``root`` as their events arrive below ``events_root``.

    now: the time at which the first batch runs, by default the present; the
    clock goes on from there. It counts only when a checkpoint is new.
    """
    stays = labelled_stays(read_optional(spark, root, "icustays")).select(*KEYS, "intime")
    shift = datetime.now(UTC).timestamp() - now.replace(tzinfo=UTC).timestamp() if now else 0.0
    ends = F.unix_millis(F.col("intime").cast("timestamp")) + F.lit(int(1000 * (3600 * FIRST_DAY_HOURS + shift)))
    timers = stays.select("stay_id", ends.alias("ends")).groupBy("stay_id")
    handed_on = first_day_events(spark, events_root or root, stays, max_files_per_trigger).groupBy("stay_id").transformWithState(
        FirstDay(), "stay_id long, source string, event string", "Update", "ProcessingTime", timers)
    before = {key: spark.conf.get(key) for key in QUERY_CONF}
    for key, value in QUERY_CONF.items():
        spark.conf.set(key, value)
    try:
        return (
            handed_on.writeStream.outputMode("update")
            .foreachBatch(_score_batch(root, bundle_path, vocabulary, out_dir))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def latest_scores(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The latest score of each stay, or None before the first."""
    try:
        rows = spark.read.option("recursiveFileLookup", True).parquet(f"{out_dir}/predictions")
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    columns = [*KEYS, LABEL, "predicted_los_category", "prob_class_0", "prob_class_1", "prob_class_2"]
    latest = rows.groupBy("stay_id").agg(F.max_by(F.struct(*columns), "batch_id").alias("s"))
    return latest.select(*[F.col(f"s.{c}").alias(c) for c in columns])
