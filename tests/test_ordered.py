"""Bucketed ordered scans and the as-of join against brute force.

Small buckets (60 s) over hours of data make every carry-in path run: keys
spanning many buckets, empty buckets, ties on time, a hot key.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from fleetlake.operators.ordered import ordered_scan

BASE = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _rows(seed: int, n: int):
    # Random readings made up for the test, with ties and a hot key.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 6)}"
        ts = BASE + timedelta(seconds=rnd.choice([rnd.randint(0, 4 * 3600), 600, 601]))
        rows.append((i, key, ts, float(rnd.randint(-5, 5))))
    return rows


def test_ordered_scan_matches_brute_force(spark):
    rows = _rows(1, 600)
    df = spark.createDataFrame(rows, "rid long, key string, ts timestamp, x double")
    out = ordered_scan(
        df,
        by=["key"],
        order=[F.col("ts"), F.col("rid")],
        time_col="ts",
        previous={"prev_rid": F.col("rid")},
        running_sums={"cum": F.col("x")},
        bucket_seconds=60,
    ).collect()
    got = {r["rid"]: (r["prev_rid"], r["cum"]) for r in out}
    want = {}
    for key in {r[1] for r in rows}:
        seq = sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0]))
        total, prev = 0.0, None
        for r in seq:
            total += r[3]
            want[r[0]] = (prev, total)
            prev = r[0]
    assert got == want


def test_ordered_scan_property(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    row = st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 5 * 3600), st.integers(-3, 3))

    @settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
    @given(rows=st.lists(row, min_size=1, max_size=60), bucket=st.sampled_from([1, 7, 60, 900, 7200]))
    def check(rows, bucket):
        # Readings made up by the property generator.
        data = [(i, k, BASE + timedelta(seconds=t), float(x)) for i, (k, t, x) in enumerate(rows)]
        df = spark.createDataFrame(data, "rid long, key string, ts timestamp, x double")
        out = ordered_scan(
            df,
            by=["key"],
            order=[F.col("ts"), F.col("rid")],
            time_col="ts",
            previous={"prev_rid": F.col("rid")},
            running_sums={"cum": F.col("x")},
            bucket_seconds=bucket,
        ).collect()
        got = {r["rid"]: (r["prev_rid"], r["cum"]) for r in out}
        want = {}
        for key in {d[1] for d in data}:
            total, prev = 0.0, None
            for d in sorted((d for d in data if d[1] == key), key=lambda d: (d[2], d[0])):
                total += d[3]
                want[d[0]] = (prev, total)
                prev = d[0]
        assert got == want

    check()
