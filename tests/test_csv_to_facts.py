"""The way from CSV extracts to the fact table."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from oracle import data_root

from blotter.functions.categories import ACCEPTED_PRIMARY_TYPES
from blotter.operators.quality import ValidationError
from blotter.plans import etl, ingest
from blotter.sources import extracts, feed


def _csv(*rows: dict) -> str:
    """A made-up extract file; each row changes some fields of one incident."""
    usual = dict(zip(extracts.EXPECTED_HEADER, (
        "1", "AB123456", "03/15/2020 01:30:00 PM", "009XX S NAME ST", "0486", "THEFT", '"a, ""b"""', "STREET", "true", "false",
        "712", "007", "5", "6", "08B", "1100", "1800", "2020", "03/16/2020 01:00:00 PM", "41.8", "-87.6", '"(41.8, -87.6)"')))
    return "\n".join([",".join(usual), *(",".join((usual | row).values()) for row in rows)]) + "\n"


def test_csv_files_to_fact_and_summary_tables(spark, tmp_path, scratch):
    rows = [{"ID": str(k), "Primary Type": name} for k, name in enumerate(ACCEPTED_PRIMARY_TYPES)]
    rows += [rows[0], {"ID": "90", "Block": "N/A"}]
    (tmp_path / "day.csv").write_text(_csv(*rows))
    run = etl.run_csv_etl(spark, str(tmp_path), scratch, dt.date(2027, 1, 1), title_names=True)
    assert run.fact.count() == 36 and run.audit["nulls_dropped"] == 1 and run.audit["duplicates_dropped"] == 1
    assert {"Case_Number", "Primary_Type", "Severity"} <= set(run.fact.columns)
    assert {r["outcome"] for r in run.summaries.collect()} == {"created"}
    assert spark.read.parquet(f"{scratch}/crimes_by_year").columns[0] == "year"


def test_csv_gate_failure_writes_nothing(spark, tmp_path, scratch):
    (tmp_path / "day.csv").write_text(_csv({"Date": "03/15/1999 01:30:00 PM"}))
    with pytest.raises(ValidationError):
        etl.run_csv_etl(spark, str(tmp_path), f"{scratch}/out", dt.date(2027, 1, 1))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extract_facts_are_the_clean_typed_rows(spark, scale):
    typed = ingest.csv_extract_ingest(spark, data_root(scale)).select(*feed.LOADED_COLUMNS).collect()
    clean = {
        tuple(r) for r in typed
        if None not in tuple(r) and not math.isnan(r["latitude"] + r["longitude"])
        and 41.6 <= r["latitude"] <= 42.1 and 87.5 <= abs(r["longitude"]) <= 87.9
    }
    facts = etl.extract_fact_load(spark, data_root(scale)).collect()
    assert len(facts) == len(clean) and {tuple(r)[:17] for r in facts} == clean
    assert all(r["Day"] == f"{r['Date']:%A}" and r["Month"] == r["Date"].month and r["Hour"] == r["Date"].hour for r in facts)
