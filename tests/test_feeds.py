"""Splitting wide telemetry into three feeds."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

from fleetlake.operators.feeds import split_feed_rows, split_feeds
from fleetlake.schemas import FEED_SCHEMAS

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def _wide(spark):
    # Wide readings made up for the test, including an all-null one.
    t = datetime(2026, 3, 2, 8, 0, tzinfo=timezone.utc)
    rows = [
        (1, "dev-1", t, 50.0, "North-West", "make-1", "model-1", 2011, None, 33.9, -5.0, 12.5, "Sunny", 0.0, 50.0, 3.0),
        (2, "dev-2", t, None, "North-East", "make-2", "model-2", 2012, "fleet", 34.0, -5.5, None, "Mist", 0.25, 60.0, 4.0),
        (3, None, None, 0.0, None, None, None, None, None, None, None, None, None, None, None, None),
    ]
    schema = (
        "event_id long, deviceId string, timestamp timestamp, speed double, direction string, make string,"
        " model string, year int, vehicleType string, latitude double, longitude double, temperature double,"
        " weatherCondition string, precipitation double, humidity double, windSpeed double"
    )
    return spark.createDataFrame(rows, schema)


def test_three_rows_per_reading_with_repeatable_ids(spark):
    wide = _wide(spark)
    first = split_feed_rows(wide).collect()
    second = split_feed_rows(wide).collect()
    assert len(first) == 9
    assert sorted(r["id"] for r in first) == sorted(r["id"] for r in second)
    assert len({r["id"] for r in first}) == 9
    assert all(UUID.match(r["id"]) for r in first)
    by = {(r["feed"], r["event_id"]): r for r in first}
    assert by[("gps_data", 1)]["vehicleType"] == "private"
    assert by[("gps_data", 2)]["vehicleType"] == "fleet"
    assert by[("vehicle_data", 1)]["location"] is None
    assert json.loads(by[("weather_data", 2)]["location"]) == {"latitude": 34.0, "longitude": -5.5}


def test_feed_frames_have_declared_schemas(spark):
    frames = split_feeds(_wide(spark))
    for feed, frame in frames.items():
        assert [(f.name, f.dataType) for f in frame.schema] == [
            (f.name, f.dataType) for f in FEED_SCHEMAS[feed]
        ]
        assert frame.count() == 3
