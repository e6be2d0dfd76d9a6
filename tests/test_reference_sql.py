"""Every query with reference SQL equals that SQL run by DuckDB over the same
tables, at sf0.01 and on the small table copy with nulls and repeated keys."""

from __future__ import annotations

import pytest
from oracle import SQL_DIR, compare, data_root

from blotter.plans import etl, increments, ingest, reports

MODULES = (reports, ingest, etl, increments)
# Reference SQL that describes a helper view or an exact target of an
# approximate query rather than a query of its own.
NOT_QUERIES = {"fact_rows", "distinct_blocks_by_district"}
# Queries whose row order is part of the result.
ORDERED = {"arrest_rate_by_type_ranked"}
# Slow file-heavy queries checked at one scale only.
ONE_SCALE = {"feed_landing_by_received_day"}


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    return None


NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in NOT_QUERIES and _job(p.stem))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, scale):
    if scale == "odd" and name in ONE_SCALE:
        pytest.skip("checked at sf0.01")
    root = data_root(scale)
    compare(_job(name)(spark, root), name, root, ordered=name in ORDERED)


def test_every_sql_file_has_a_job():
    missing = [p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in NOT_QUERIES and not p.stem.startswith("stream_")
               and _job(p.stem) is None]
    assert missing == []


ZONE_SENSITIVE = [
    "calendar_features", "late_rows_by_received_day", "daily_counts_dense_calendar", "reporting_lag_stats_by_type",
    "incidents_by_hour_weekday", "event_date_range_check",
]
