"""Queries whose result is not one exact table: sketches, graph regions,
forecast and model, each checked against a brute-force or held-out measure."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from oracle import data_root, reference_sql, run_duckdb

from blotter.operators import model, sketches
from blotter.plans import reports

ROOT = "sf0.01"


def test_approx_distinct_blocks_within_five_percent(spark):
    root = data_root(ROOT)
    got = {r[0]: r[1] for r in reports.approx_distinct_blocks_by_district(spark, root).collect()}
    _, exact = run_duckdb(reference_sql("distinct_blocks_by_district"), root)
    exact = dict(exact)
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_top_blocks_bounds(spark):
    root = data_root(ROOT)
    cols, counts = run_duckdb(
        "WITH cur AS (SELECT * FROM crime_incidents QUALIFY row_number() OVER (PARTITION BY id ORDER BY "
        "strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1) "
        "SELECT upper(regexp_replace(regexp_replace(block, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS b, count(*) "
        "FROM cur GROUP BY 1", root)
    exact = dict(counts)
    n = sum(exact.values())
    got = {r[0]: r[1] for r in reports.approx_top_blocks(spark, root).collect()}
    assert all(b in got for b, c in exact.items() if c >= 0.005 * n)
    assert all(exact[b] >= 0.0025 * n and abs(got[b] - exact[b]) <= 0.001 * n for b in got)


def test_approx_lag_quantiles_rank_error(spark):
    root = data_root(ROOT)
    got = {r["primary_type"]: r for r in reports.approx_reporting_lag_quantiles(spark, root).collect()}
    from blotter.operators.versions import reporting_lag
    from blotter.sources import tables

    lags = reporting_lag(tables.incidents(spark, root)).filter("primary_type IS NOT NULL").collect()
    by_type: dict[str, list[float]] = {}
    for r in lags:
        by_type.setdefault(r["primary_type"], []).append(r["lag_hours"])
    for t, vals in by_type.items():
        vals = np.sort(np.array(vals))
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            v = got[t][col]
            share = np.searchsorted(vals, v, side="right") / len(vals)
            lo_share = np.searchsorted(vals, v, side="left") / len(vals)
            assert (q - 0.01 <= share <= q + 0.01) or (lo_share <= q + 0.01 and share >= q - 0.01), (t, q)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(-50, 50)), min_size=1, max_size=60))
def test_nearest_rank_quantiles_exact(spark, rows):
    df = spark.createDataFrame([(k, float(v)) for k, v in rows], "k string, v double")
    got = {r["k"]: (r["q50"], r["q95"]) for r in sketches.nearest_rank_quantiles(df, ["k"], "v", {"q50": 0.5, "q95": 0.95}).collect()}
    for k in {k for k, _ in rows}:
        vals = sorted(float(v) for kk, v in rows if kk == k)
        n = len(vals)
        assert got[k] == (vals[math.ceil(0.5 * n) - 1], vals[(95 * n + 99) // 100 - 1])


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_near_repeat_chains_match_union_find(spark):
    root = data_root(ROOT)
    pairs = [(r["id_a"], r["id_b"]) for r in reports.near_repeat_pairs(spark, root).collect()]
    comp = _components(pairs)
    sizes = {}
    for v, c in comp.items():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r["id"]: (r["chain_id"], r["chain_size"]) for r in reports.near_repeat_chains(spark, root).collect()}
    assert got == {v: (c, sizes[c]) for v, c in comp.items()}


def test_hotspot_regions_match_union_find(spark):
    root = data_root(ROOT)
    cells = {(r["cell_lat"], r["cell_lon"]): r["incidents"] for r in reports.grid_cell_counts(spark, root).collect()}
    counts = sorted(cells.values())
    h = counts[math.ceil(0.9 * len(counts)) - 1]
    hot = {c for c, n in cells.items() if n >= h}
    edges = [(c, c) for c in hot]
    edges += [(c, (c[0], c[1] + 1)) for c in hot if (c[0], c[1] + 1) in hot]
    edges += [(c, (c[0] + 1, c[1])) for c in hot if (c[0] + 1, c[1]) in hot]
    comp = _components(edges)
    got = {(r["cell_lat"], r["cell_lon"]): r for r in reports.hotspot_regions(spark, root).collect()}
    assert set(got) == hot
    for c, r in got.items():
        members = [m for m in hot if comp[m] == comp[c]]
        assert (r["region_lat"], r["region_lon"]) == min(members)
        assert r["region_cells"] == len(members) and r["region_incidents"] == sum(cells[m] for m in members)


def test_forecast_beats_last_week_baseline(spark):
    root = data_root(ROOT)
    fc = {(r["district"], str(r["day"])): r["forecast"] for r in reports.daily_count_forecast_by_district(spark, root).collect()}
    actual = {(r["district"], str(r["day"])): r["incidents"]
              for r in reports.daily_counts_dense_calendar(spark, root).collect()}
    import datetime as dt

    last_week = {}
    for (d, day), n in actual.items():
        t = dt.date.fromisoformat(day)
        if dt.date(2026, 8, 25) <= t <= dt.date(2026, 8, 31):
            last_week[(d, t.weekday())] = n
    assert fc and all(v >= 0 for v in fc.values())
    err = base = 0.0
    for (d, day), f in fc.items():
        t = dt.date.fromisoformat(day)
        a = actual.get((d, day), 0)
        err += abs(f - a)
        base += abs(last_week.get((d, t.weekday()), 0) - a)
    assert err < base


def test_arrest_model_auc(spark):
    root = data_root(ROOT)
    cols = ["arrest", *[c for c in model.CATEGORICAL_FEATURES if c not in ("hour", "weekday")]]
    scored = model.arrest_probabilities(reports._current_timed(spark, root, cols))
    assert model.area_under_roc(scored) >= 0.75
    probs = [r[0] for r in scored.select("arrest_probability").collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)


@pytest.mark.parametrize("name", ["daily_count_forecast_by_district", "arrest_prediction_model"])
def test_outputs_have_expected_columns(spark, name):
    df = getattr(reports, name)(spark, data_root("sf0.001"))
    want = {"daily_count_forecast_by_district": ["district", "day", "forecast"],
            "arrest_prediction_model": ["id", "arrest_probability"]}[name]
    assert df.columns == want
