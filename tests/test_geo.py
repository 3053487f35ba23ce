"""Coordinates, location text and the fixed-destination arrival test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.geo import coordinates, location_text
from fleetlake.operators.tracks import SINGLE_ROUTE_DESTINATION, arrival_flags_fixed
from fleetlake.sources.tables import read_table


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_location_round_trip(spark, request, which):
    gps = read_table(spark, request.getfixturevalue(which), "gps_data")
    xy = gps.select(coordinates(F.col("location")).alias("xy")).select("xy.latitude", "xy.longitude")
    again = xy.select(
        F.col("latitude"),
        F.col("longitude"),
        coordinates(location_text(F.col("latitude"), F.col("longitude"))).alias("back"),
    )
    bad = again.where(
        ~F.col("latitude").eqNullSafe(F.col("back.latitude")) | ~F.col("longitude").eqNullSafe(F.col("back.longitude"))
    )
    assert bad.count() == 0


def test_fixed_destination_quadrant(spark):
    lat, lon = SINGLE_ROUTE_DESTINATION
    # Positions made up for the test around the fixed destination.
    rows = [(1, lat, lon), (2, lat + 0.1, lon - 0.1), (3, lat - 0.1, lon - 0.1), (4, lat + 0.1, lon + 0.1), (5, None, lon)]
    df = spark.createDataFrame(rows, "step_id long, latitude double, longitude double")
    got = {r["step_id"]: r["arrived"] for r in arrival_flags_fixed(df, lat, lon).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: False}
