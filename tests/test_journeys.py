"""Journey tracks and driving segments against plain-window SQL in DuckDB."""

from __future__ import annotations

import pytest
from rowcheck import assert_same_rows

from fleetlake.plans import journeys

TABLES = ("vehicle_data", "gps_data", "weather_data", "routes", "odometry_steps", "arrival_plans")

CASES = [
    (journeys.track_positions, journeys.TRACK_POSITIONS_SQL),
    (journeys.arrival_flag, journeys.ARRIVAL_FLAG_SQL),
    (journeys.trip_until_arrival, journeys.TRIP_UNTIL_ARRIVAL_SQL),
    (journeys.first_arrival, journeys.FIRST_ARRIVAL_SQL),
    (journeys.arrival_delays, journeys.ARRIVAL_DELAYS_SQL),
    (journeys.trip_distance, journeys.TRIP_DISTANCE_SQL),
    (journeys.route_progress, journeys.ROUTE_PROGRESS_SQL),
    (journeys.track_vs_gps_drift, journeys.TRACK_VS_GPS_DRIFT_SQL),
    (journeys.trip_segments, journeys.TRIP_SEGMENTS_SQL),
    (journeys.trip_summary, journeys.TRIP_SUMMARY_SQL),
    (journeys.device_daily_distance, journeys.DEVICE_DAILY_DISTANCE_SQL),
    (journeys.feed_gap_runs, journeys.FEED_GAP_RUNS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir, TABLES)
