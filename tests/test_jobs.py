"""Multi-step jobs: exports, refusal to overwrite, cross-session views."""

import os

import pytest
from pyspark.errors import AnalysisException

from rowsmith.plans import incidents, insurance
from rowsmith.sources.tables import read_table


def test_incident_report_writes_its_exports_and_refuses_to_overwrite(spark, data_root, odd_dir, scratch):
    lines = read_table(spark, odd_dir, "incident_lines")
    out = f"{scratch}/report"
    months = incidents.incident_report_job(spark, lines, out).collect()
    assert months and all(r.incidentnumcnt > 0 for r in months)
    top = spark.read.json(f"{out}/top_resolutions")
    assert set(top.columns) == {"resolution", "incidentnumcount"} and top.count() <= 10
    warrants = spark.read.parquet(f"{out}/warrants")
    assert warrants.columns == incidents.INCIDENT_COLUMNS
    assert {r.category for r in warrants.select("category").distinct().collect()} <= {"WARRANTS"}
    assert spark.read.parquet(f"{out}/rejects").count() > 0
    with pytest.raises(AnalysisException):
        incidents.incident_report_job(spark, lines, out)


def test_insurance_etl_exports_agree(spark, data_root, odd_dir, scratch):
    result = insurance.insurance_etl_job(read_table(spark, odd_dir, "insurance_lines"), f"{scratch}/etl")
    rows = sorted(tuple(r) for r in result.rows.collect())
    as_json = sorted(tuple(r) for r in spark.read.json(result.json_path).select("id1", "id2", "t", "url").collect())
    assert rows == as_json and result.lines_before_dedup > result.lines_after_dedup > 0
    assert os.path.isdir(result.parquet_path)
