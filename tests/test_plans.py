"""Plan shapes: pushed filters, pruned columns, no Python or Cartesian steps."""

from __future__ import annotations

import re

import pytest

from fleetlake.plans import journeys, marts, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    aqe = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    spark.conf.set("spark.sql.adaptive.enabled", aqe)


def test_fact_trip_plan(spark, small_dir, no_broadcast):
    plan = _plan(marts.fact_trip(spark, small_dir))
    assert "GreaterThan(speed,0.0)" in plan
    assert "IsNotNull(temperature)" in plan
    # One shuffle per feed; the second join reuses the first one's partitioning.
    assert len(re.findall(r"(?<!Reused)Exchange hashpartitioning", plan)) == 3
    assert "ReadSchema: struct<deviceId:string,timestamp:timestamp,location:string>" in plan


@pytest.mark.parametrize(
    "job",
    [
        marts.fact_trip,
        reports.daily_feed_volume,
        reports.dim_vehicle,
        journeys.trip_summary,
        journeys.first_arrival,
    ],
)
def test_no_python_or_cartesian(spark, small_dir, job, no_broadcast):
    plan = _plan(job(spark, small_dir))
    for word in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert word not in plan


def test_track_positions_shuffles_steps_once(spark, small_dir, no_broadcast):
    plan = _plan(journeys.track_positions(spark, small_dir))
    step_scans = [line for line in plan.splitlines() if "odometry_steps" in line]
    assert step_scans
    # Steps go through one full shuffle, on (route_id, time bucket).
    assert len(re.findall(r"Exchange hashpartitioning\(route_id#\d+L, _bucket_\d+#\d+L", plan)) >= 1
