"""Repeatable forests, boosting that keeps learning, and checks against what a table really holds."""

from __future__ import annotations
from staylens.plans.cohort import leakage_column_audit
from staylens.session import run_folder


def test_leakage_audit_lists_columns_without_a_declaration(spark, small_dir):
    folder = run_folder(spark, "extra-column")
    for name in ("icustays", "admissions", "patients"):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet").limit(5)
        (rows.selectExpr("*", "los * 24 AS los_hours") if name == "icustays" else rows).write.parquet(f"{folder}/{name}.parquet")
    assert "los_hours" in {r.column_name for r in leakage_column_audit(spark, folder).collect()}
    assert {r.column_name for r in leakage_column_audit(spark, folder).where("rejected").collect()} >= {"los_hours"}
