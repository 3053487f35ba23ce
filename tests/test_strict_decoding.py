"""Text that is almost a record decodes to nothing, and only ISO-8601 times are times."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.geo import coordinates
from fleetlake.functions.messages import decode_feed, iso_timestamp
from fleetlake.operators.profiles import approx_distinct_devices_daily, speed_by_weather_condition
from fleetlake.schemas import FEEDS

BROKEN = ['{"id":"a"} junk', '{"id":"a"} {"id":"b"}', '{"id":"a"},{"id":"b"}', "{'id':'a'}", '{"id":"a"}} x', '{"id":"a"}] x', "[1]", '{"id":']


@pytest.mark.parametrize("feed", FEEDS)
def test_broken_records_are_all_null(spark, feed):
    rows = spark.createDataFrame([(t.encode(),) for t in BROKEN], "value binary")
    assert all(v is None for r in decode_feed(rows, feed).collect() for v in r)
    good = spark.createDataFrame([(b' {"id":"it\'s [a]"} ',)], "value binary")
    assert decode_feed(good, feed).first()["id"] == "it's [a]"


def test_times(spark):
    texts = {
        "2024-05-06T07:08:09.123456": dt.datetime(2024, 5, 6, 7, 8, 9, 123456),
        "2024-05-06T07:08:09Z": dt.datetime(2024, 5, 6, 7, 8, 9),
        "2024-05-06T07:08:09+02:00": dt.datetime(2024, 5, 6, 5, 8, 9),
        **dict.fromkeys(["1700000000", "2024", "T12:30", "2024-05-06", "2024-13-40T00:00:00", "soon"]),
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    micros = {r["t"]: r["m"] for r in rows.select("t", F.unix_micros(iso_timestamp(F.col("t"))).alias("m")).collect()}
    epoch = dt.datetime(1970, 1, 1)
    assert micros == {t: None if v is None else (v - epoch) // dt.timedelta(microseconds=1) for t, v in texts.items()}


def test_location_followed_by_text_is_no_location(spark):
    rows = spark.createDataFrame([('{"latitude":1.5,"longitude":2.5} x',)], "t string")
    assert rows.select(coordinates(F.col("t")).alias("c")).first()["c"] is None


def test_report_edge_cases(spark):
    fact = spark.createDataFrame([(None, 50.0, 12.0, "a")], "weatherCondition string, vehicle_speed double, temperature double, deviceId string")
    assert speed_by_weather_condition(fact).first()["avg_temperature"] == 12.0
    seen = spark.createDataFrame([("", dt.datetime(2024, 1, 1)), ("a", dt.datetime(2024, 1, 1))], "deviceId string, timestamp timestamp")
    assert approx_distinct_devices_daily(seen).first()["devices_approx"] == 2
