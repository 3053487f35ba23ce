"""Feed reports against plain SQL in DuckDB, on clean and dirty tables."""

from __future__ import annotations

import pytest
from rowcheck import duck_rows, rows_of

from fleetlake.plans import reports, warehouse_jobs

FEEDS = ("vehicle_data", "gps_data", "weather_data")

CASES = [
    (reports.device_speed_summary, reports.DEVICE_SPEED_SUMMARY_SQL),
    (reports.hourly_fleet_activity, reports.HOURLY_FLEET_ACTIVITY_SQL),
    (reports.daily_feed_volume, reports.DAILY_FEED_VOLUME_SQL),
    (reports.top_devices_by_readings, reports.TOP_DEVICES_BY_READINGS_SQL),
    (reports.vehicle_attribute_conflicts, reports.VEHICLE_ATTRIBUTE_CONFLICTS_SQL),
    (reports.location_coordinates, reports.LOCATION_COORDINATES_SQL),
    (reports.gps_cell_heatmap, reports.GPS_CELL_HEATMAP_SQL),
    (reports.gps_fix_quality, reports.GPS_FIX_QUALITY_SQL),
    (reports.device_latest_position, reports.DEVICE_LATEST_POSITION_SQL),
    (reports.dim_vehicle, reports.DIM_VEHICLE_SQL),
    (reports.fact_trip_coverage, reports.FACT_TRIP_COVERAGE_SQL),
    (reports.speed_by_weather_condition, reports.SPEED_BY_WEATHER_CONDITION_SQL),
    (reports.duplicate_readings, reports.DUPLICATE_READINGS_SQL),
    (reports.reading_id_conflicts, reports.READING_ID_CONFLICTS_SQL),
    (reports.orphan_feed_readings, reports.ORPHAN_FEED_READINGS_SQL),
    (reports.daily_feed_coverage, reports.DAILY_FEED_COVERAGE_SQL),
    (warehouse_jobs.dashboard_cube, warehouse_jobs.DASHBOARD_CUBE_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    got = rows_of(job(spark, data_dir))
    want = duck_rows(sql, data_dir, FEEDS)
    assert got == want, (len(got), len(want), list((got - want).items())[:3], list((want - got).items())[:3])
