"""Approximate reports stay within their stated error against exact counts."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.timeparts import utc_date
from fleetlake.operators.profiles import approx_distinct_devices_daily, approx_speed_quantiles
from fleetlake.operators.staging import is_moving
from fleetlake.sources.tables import read_table


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_distinct_devices_within_bounds(spark, request, which):
    vehicle = read_table(spark, request.getfixturevalue(which), "vehicle_data")
    got = {r["event_date"]: (r["readings"], r["devices_approx"]) for r in approx_distinct_devices_daily(vehicle).collect()}
    exact = {
        r["d"]: (r["n"], r["devices"])
        for r in vehicle.where(F.col("timestamp").isNotNull())
        .groupBy(utc_date(F.col("timestamp")).alias("d"))
        .agg(F.count("*").alias("n"), F.countDistinct("deviceId").alias("devices"))
        .collect()
    }
    assert set(got) == set(exact)
    for day, (n, devices) in exact.items():
        readings, approx = got[day]
        assert readings == n
        if devices < 100:
            assert approx == devices
        else:
            assert abs(approx - devices) <= 0.05 * devices


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_speed_quantiles_within_rank_bounds(spark, request, which):
    vehicle = read_table(spark, request.getfixturevalue(which), "vehicle_data")
    moving = vehicle.where(is_moving(F.col("speed"))).select("make", "speed").collect()
    speeds = defaultdict(list)
    for r in moving:
        speeds[r["make"]].append(r["speed"])
    out = approx_speed_quantiles(vehicle).collect()
    assert {r["make"] for r in out} == set(speeds)
    for r in out:
        values = sorted(speeds[r["make"]])
        n = len(values)
        assert r["readings"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            lo = bisect.bisect_left(values, v) + 1
            hi = bisect.bisect_right(values, v)
            assert hi >= lo, "estimate is not a speed of the group"
            best = min(abs(rank - q * n) for rank in (lo, hi, min(max(round(q * n), lo), hi)))
            assert best <= 0.01 * n + 1
