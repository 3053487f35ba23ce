"""fact_trip and the staging projections against plain SQL in DuckDB."""

from __future__ import annotations

import pytest
from rowcheck import duck_rows, rows_of

from fleetlake.plans import marts
from fleetlake.schemas import FACT_TRIP_SCHEMA

FEEDS = ("vehicle_data", "gps_data", "weather_data")


@pytest.mark.parametrize(
    "job, sql",
    [
        (marts.stg_vehicle, marts.STG_VEHICLE_SQL),
        (marts.stg_gps, marts.STG_GPS_SQL),
        (marts.stg_weather, marts.STG_WEATHER_SQL),
        (marts.fact_trip, marts.FACT_TRIP_SQL),
    ],
)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert rows_of(job(spark, data_dir)) == duck_rows(sql, data_dir, FEEDS)


def test_fact_trip_schema(spark, small_dir):
    df = marts.fact_trip(spark, small_dir)
    assert [(f.name, f.dataType) for f in df.schema.fields] == [
        (f.name, f.dataType) for f in FACT_TRIP_SCHEMA.fields
    ]
