"""Hot keys: a block or an incident holding most of the rows gives the same
answer as a brute-force computation, through the split or combined paths."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from blotter.operators.ranking import block_gap_stats
from blotter.sources.feed import current_incidents


def test_gaps_of_a_block_split_over_many_slices(spark):
    rnd = random.Random(7)
    base = dt.datetime(2020, 1, 1)
    hot = [("001XX W HOT ST", base + dt.timedelta(minutes=rnd.randint(0, 500_000))) for _ in range(2000)]
    cold = [(f"{i:03d}XX N COLD AVE", base + dt.timedelta(hours=rnd.randint(0, 9000))) for i in range(50) for _ in range(3)]
    df = spark.createDataFrame(hot + cold, "block string, event_time timestamp_ntz")
    got = {r["block"]: r for r in block_gap_stats(df, partitions=16).collect()}
    by_block: dict[str, list[dt.datetime]] = {}
    for b, t in hot + cold:
        by_block.setdefault(b, []).append(t)
    assert set(got) == set(by_block)
    for b, ts in by_block.items():
        ts.sort()
        gaps = [(y - x).total_seconds() / 3600 for x, y in zip(ts, ts[1:])]
        r = got[b]
        assert r["gaps"] == len(gaps)
        assert abs(r["min_gap_hours"] - min(gaps)) < 1e-9 and abs(r["max_gap_hours"] - max(gaps)) < 1e-9
        assert abs(r["mean_gap_hours"] - sum(gaps) / len(gaps)) < 1e-6


def test_current_version_with_a_hot_group_of_copies(spark):
    from feedrows import feed

    copies = [{"id": 1, "updated_on": "03/16/2020 01:00:00 PM"}] * 3000
    rows = copies + [{"id": 1, "updated_on": "03/18/2020 01:00:00 PM", "arrest": True}, {"id": 2}]
    df = feed(spark, *rows).repartition(8)
    cur = {r["id"]: r for r in current_incidents(df).collect()}
    assert sorted(cur) == [1, 2] and cur[1]["arrest"] is True
    assert cur[1]["updated_on"] == "03/18/2020 01:00:00 PM"
    assert df.filter(F.col("id") == 1).count() == 3001
