"""Raw readers, typed ingest, the streaming chart statistics and the summary store."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staylens.plans.blocks import event_counts, read_event_count_sources
from staylens.plans.cohort import labelled_stays, read_stays
from staylens.plans.measurements import CHART_COLUMNS, first_day_chart, item_stats
from staylens.sources.raw import MissingTableError, ingest_raw_tables, read_optional, read_table
from staylens.streaming.upsert import StaySummaryStore
from tests.conftest import normalised_rows


def test_csv_values_are_coerced(spark, tmp_path):
    # Made-up rows: null tokens, a quoted multi-line note, a date-only time and suffixed numbers.
    text = (
        "note_id,subject_id,hadm_id,note_type,note_seq,charttime,storetime,text\n"
        '1-RR-1,1,NA,RR,1,2200-01-01,2200-01-01 10:00:00,"line one\nline two"\n'
        "1-RR-2,1d,100,N/A,2,not a time,,  spaced  \n"
        "1-RR-3,2,200,RR,nan,2200-01-02 03:04:05,NULL,None\n"
    )
    (tmp_path / "radiology.csv").write_text(text)
    df = read_table(spark, str(tmp_path), "radiology").orderBy("note_id").collect()
    assert df[0].hadm_id is None and df[0].text == "line one\nline two"
    assert str(df[0].charttime) == "2200-01-01 00:00:00"
    assert df[1].subject_id is None and df[1].note_type is None and df[1].charttime is None
    assert df[1].text == "  spaced  "
    assert df[2].note_seq is None and df[2].storetime is None and df[2].text is None


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_text_keeps_its_line_ends(spark, tmp_path, end):
    # Made-up notes; the file's own line ends must not change what is quoted.
    texts = ["ct\r\nhead", "one\ntwo", "tail\r\n", 'said "so"', "plain", None]
    quoted = ['"' + t.replace('"', '""') + '"' if t and t != "plain" else t or "" for t in texts]
    lines = ["note_id,subject_id,text", *(f"n{i},{i},{t}" for i, t in enumerate(quoted))]
    (tmp_path / "radiology.csv").write_bytes((end.join(lines) + end).encode())
    rows = read_table(spark, str(tmp_path), "radiology", ["note_id", "text"]).orderBy("note_id").collect()
    assert [r.text for r in rows] == texts


def test_missing_tables(spark, tmp_path):
    assert read_optional(spark, str(tmp_path), "chartevents") is None
    with pytest.raises(MissingTableError):
        read_table(spark, str(tmp_path), "chartevents")


def test_ingest_keeps_every_row(spark, small_dir, tmp_path):
    out = ingest_raw_tables(spark, small_dir, str(tmp_path / "typed"), ("icustays", "chartevents"))
    got = {r.table: (r.rows, r.columns) for r in out.collect()}
    for name in ("icustays", "chartevents"):
        meta = pq.ParquetFile(os.path.join(small_dir, f"{name}.parquet")).metadata
        assert got[name] == (meta.num_rows, meta.num_columns)
    nan_left = spark.read.parquet(str(tmp_path / "typed" / "icustays.parquet")).where(F.isnan("los")).count()
    assert nan_left == 0


def _split_chart_files(spark, small_dir, folder, parts=3):
    chart = spark.read.parquet(os.path.join(small_dir, "chartevents.parquet")).toPandas()
    chart = chart.sort_values("storetime").reset_index(drop=True)
    size = len(chart) // parts + 1
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        chart.iloc[i * size:(i + 1) * size].to_parquet(path, index=False, coerce_timestamps="us")
        paths.append(path)
    return paths


def test_summary_store_is_order_free_and_idempotent(spark, small_dir, tmp_path):
    stays = labelled_stays(read_stays(spark, small_dir))
    sources = read_event_count_sources(spark, small_dir)
    expected = normalised_rows(event_counts(stays, sources).toPandas())

    def part(df, k, n):
        return df.where(F.abs(F.xxhash64(*df.columns)) % n == k)

    first = StaySummaryStore(spark, str(tmp_path / "a"), stays)
    for k in (1, 0):
        assert first.merge(f"b{k}", {t: part(df, k, 2) for t, df in sources.items()})
    assert not first.merge("b1", {t: part(df, 1, 2) for t, df in sources.items()})
    assert normalised_rows(first.table().toPandas()) == expected

    second = StaySummaryStore(spark, str(tmp_path / "b"), stays)
    for k in range(4):
        second.merge(f"q{k}", {t: part(df, k, 4) for t, df in sources.items()})
    resumed = StaySummaryStore(spark, str(tmp_path / "b"), stays)
    assert resumed.merged_batches() == {"q0", "q1", "q2", "q3"}
    assert normalised_rows(resumed.table().toPandas()) == expected
