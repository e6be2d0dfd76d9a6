"""Physical plans: no row-at-a-time Python, filters and columns pushed into
the Parquet scan, one scan for the validation gate."""

from __future__ import annotations

import re

import pytest
from oracle import data_root

from blotter.plans import ingest, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    reports.incident_cleaning, reports.cleaning_audit, reports.incident_validation_report,
    reports.arrest_rate_by_year_type, reports.arrest_rate_by_district_year, reports.block_gap_stats,
    reports.near_repeat_pairs, reports.reporting_lag_stats_by_type, reports.standardize_text_values,
    ingest.csv_extract_quarantine, ingest.etl_run_outcomes,
])
def test_no_python_in_plan(spark, job):
    p = plan(job(spark, data_root("sf0.001")))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_box_filter_reaches_scan(spark):
    p = plan(reports.incident_cleaning(spark, data_root("sf0.001")))
    # plan strings cut scan metadata at spark.sql.maxMetadataStringLength
    assert "PushedFilters: [IsNotNull(latitude), GreaterThanOrEqual(latitude" in p


def test_scan_reads_only_needed_columns(spark):
    p = plan(reports.arrest_rate_by_place(spark, data_root("sf0.001")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    names = sorted(f.split(":")[0] for f in schema.split(","))
    assert names == ["arrest", "id", "location_description", "updated_on"]


def test_gate_is_one_scan(spark):
    p = plan(reports.incident_validation_report(spark, data_root("sf0.001")))
    assert p.count("FileScan parquet") == 1


def test_current_incidents_combine_before_shuffle(spark):
    p = plan(reports.severity_classification(spark, data_root("sf0.001")))
    assert "partial_max_by" in p


def test_current_incidents_of_fixed_width_are_not_sorted(spark):
    p = plan(reports.arrest_rate_by_district_year(spark, data_root("sf0.001")))
    assert "HashAggregate" in p and "SortAggregate" not in p
