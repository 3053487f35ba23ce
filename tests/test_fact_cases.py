"""fact_trip on hand-written cases: matches, gaps, filters, duplicates, nulls."""

from __future__ import annotations

from datetime import datetime, timedelta

from fleetlake.operators.fact import fact_trip
from fleetlake.schemas import GPS_SCHEMA, VEHICLE_SCHEMA, WEATHER_SCHEMA

T = datetime(2024, 7, 3, 10, 0, 0)
LOC = '{"latitude":34.0,"longitude":-5.0}'


def _v(dev, speed=80.0, ts=T, vid=None):
    return (vid or f"v-{dev}-{speed}", dev, ts, speed, "North-West", "Make", "Model", 2020)


def _g(dev, ts=T):
    return (f"g-{dev}", dev, ts, "private", LOC)


def _w(dev, temp=20.0, ts=T):
    return (f"w-{dev}", dev, LOC, ts, temp, "Sunny", 0.0, 50.0, 10.0)


def test_hand_cases(spark):
    # Readings made up for the test, one device per case.
    vehicle = [
        _v("full"), _v("nogps"), _v("noweather"), _v("nulltemp"), _v("zerotemp"),
        _v("still", 0.0), _v("still", -5.0), _v("still", None), _v("nan", float("nan")),
        _v("nearmiss"), _v("dups"), _v(None),
    ]
    gps = [
        _g("full"), _g("noweather"), _g("nulltemp"), _g("zerotemp"), _g("still"), _g("nan"),
        _g("nearmiss", T + timedelta(microseconds=1)), _g("dups"), _g("dups"), _g(None), _g("orphan"),
    ]
    weather = [
        _w("full"), _w("nogps"), _w("nulltemp", None), _w("zerotemp", 0.0), _w("still"), _w("nan"),
        _w("nearmiss"), _w("dups"), _w("dups"), _w("dups"), _w(None), _w("orphan"),
    ]
    v = spark.createDataFrame(vehicle, VEHICLE_SCHEMA)
    g = spark.createDataFrame(gps, GPS_SCHEMA)
    w = spark.createDataFrame(weather, WEATHER_SCHEMA)
    rows = fact_trip(v, g, w).collect()
    by_dev: dict = {}
    for r in rows:
        by_dev.setdefault(r["deviceId"], []).append(r)
    assert set(by_dev) == {"full", "nogps", "noweather", "nulltemp", "zerotemp", "nearmiss", "dups", None}
    assert len(by_dev["dups"]) == 6
    (full,) = by_dev["full"]
    assert all(x is not None for x in full)
    (nogps,) = by_dev["nogps"]
    assert nogps["gps_location"] is None and nogps["temperature"] == 20.0
    (noweather,) = by_dev["noweather"]
    assert noweather["weather_location"] is None and noweather["humidity"] is None
    (nulltemp,) = by_dev["nulltemp"]
    assert nulltemp["humidity"] is None and nulltemp["weatherCondition"] is None
    assert by_dev["zerotemp"][0]["temperature"] == 0.0
    assert by_dev["nearmiss"][0]["gps_location"] is None
    (nullkey,) = by_dev[None]
    assert nullkey["gps_location"] is None and nullkey["temperature"] is None
    assert len(rows) == 13
