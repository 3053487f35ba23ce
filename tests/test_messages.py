"""Decoding and encoding broker messages."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from rowcheck import rows_of

from fleetlake.functions.messages import decode_feed, encode_feed
from fleetlake.plans import streams
from fleetlake.schemas import FEEDS, VEHICLE_DATA, WEATHER_DATA, feed_schema
from fleetlake.sources.broker import Broker, PublishError, publish
from fleetlake.sources.tables import read_table


def _decode(spark, feed, values):
    df = spark.createDataFrame([(None if v is None else v.encode("utf-8", "surrogateescape"),) for v in values], "value binary")
    return decode_feed(df, feed).collect()


def _utc(*args):
    return datetime(*args, tzinfo=timezone.utc).timestamp()


def test_decode_vehicle_cases(spark):
    # Records made up for the test, one per decoding rule.
    values = [
        '{"id": "a", "deviceId": "d", "timestamp": "2024-07-03T10:00:00.123456", "speed": 80, "year": 2020}',
        '{"id": "b", "timestamp": "2024-07-03T10:00:00"}',
        '{"id": "c", "timestamp": "junk", "speed": 1.5}',
        '{"id": "d", "timestamp": "2024-07-03T10:00:00Z", "year": "2020", "speed": "87.5 km/h"}',
        '{"id": "e", "speed": NaN, "DeviceId": "x", "fw": "3.1"}',
        '{"id": "f", "timestamp": "2024-07-03T12:00:00+02:00"}',
        '{"id": "g"',
        '{"id": "h", "deviceId": "d", "location": {"latitude": 40.',
        "ping",
        "[1, 2, 3]",
        "",
        None,
    ]
    rows = _decode(spark, VEHICLE_DATA, values)
    by_id = {r["id"]: r for r in rows}
    assert by_id["a"]["timestamp"].timestamp() == _utc(2024, 7, 3, 10, 0, 0, 123456)
    assert by_id["a"]["speed"] == 80.0 and by_id["a"]["year"] == 2020
    assert by_id["b"]["timestamp"].timestamp() == _utc(2024, 7, 3, 10)
    assert by_id["c"]["timestamp"] is None and by_id["c"]["speed"] == 1.5
    assert by_id["d"]["timestamp"].timestamp() == _utc(2024, 7, 3, 10)
    assert by_id["d"]["year"] is None and by_id["d"]["speed"] is None
    assert by_id["e"]["speed"] != by_id["e"]["speed"] and by_id["e"]["deviceId"] is None
    assert by_id["f"]["timestamp"].timestamp() == _utc(2024, 7, 3, 10)
    assert len(rows) == len(values)
    assert sum(1 for r in rows if all(v is None for v in r)) == 6


def test_decode_location_and_humidity(spark):
    # A made-up weather record.
    value = '{"location": {"latitude": 34.01810, "longitude": -5.0078}, "humidity": 41}'
    (row,) = _decode(spark, WEATHER_DATA, [value])
    assert json.loads(row["location"]) == {"latitude": 34.0181, "longitude": -5.0078}
    assert row["humidity"] == 41.0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("feed", FEEDS)
def test_encode_then_decode_returns_rows(spark, request, which, feed):
    rows = read_table(spark, request.getfixturevalue(which), feed)
    names = feed_schema(feed).fieldNames()
    not_empty = rows.dropna(how="all")
    messages = encode_feed(rows, feed).select("topic", "value")
    decoded = decode_feed(messages.withColumn("value", messages["value"].cast("binary")), feed)

    def normal(df):
        out = []
        for r in df.select(*names).collect():
            t = []
            for n in names:
                v = r[n]
                if isinstance(v, float) and v != v:
                    v = "NaN"
                if n == "location" and v is not None:
                    try:
                        v = tuple(sorted(json.loads(v).items()))
                    except ValueError:
                        v = ("text", v)
                t.append(v)
            out.append(tuple(t))
        return sorted(out, key=repr)

    assert normal(decoded) == normal(not_empty)


def test_publish_rejects_missing_destination_and_records(spark, tmp_path):
    rows = spark.createDataFrame([("vehicle_data", "k", '{"id": "k"}')], "topic string, key string, value string")
    with pytest.raises(PublishError):
        publish(rows, None)
    with pytest.raises(PublishError):
        publish(rows.drop("topic"), Broker.files(str(tmp_path / "b1")))
    bad = spark.createDataFrame([("vehicle_data", "k", None)], "topic string, key string, value string")
    with pytest.raises(Exception):
        publish(bad, Broker.files(str(tmp_path / "b2")))


def test_publish_readings_round_trip(spark, small_dir):
    published = streams.publish_readings(spark, small_dir)
    for feed in FEEDS:
        msgs = published.where(published.topic == feed)
        decoded = streams.decode_published(msgs.withColumn("value", msgs["value"].cast("binary")), feed)
        expected = read_table(spark, small_dir, feed).dropna(how="all")
        assert decoded.count() == expected.count()
        if feed == VEHICLE_DATA:
            assert rows_of(decoded) == rows_of(expected)


def test_iso_timestamp_text_is_zone_free(spark):
    from fleetlake.functions.messages import iso_timestamp_text

    # Instants made up for the test, with and without a fraction.
    rows = [(datetime(2024, 7, 3, 10, 0, 0, 123456, tzinfo=timezone.utc),), (datetime(1999, 12, 31, 23, 59, 59, tzinfo=timezone.utc),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        texts = [r[0] for r in df.select(iso_timestamp_text(df.ts)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert texts == ["2024-07-03T10:00:00.123456", "1999-12-31T23:59:59.000000"]


def test_publish_stream_to_files(spark, small_dir, tmp_path):
    from fleetlake.sources.broker import publish_stream

    src = str(tmp_path / "src")
    read_table(spark, small_dir, VEHICLE_DATA).write.parquet(src)
    stream = spark.readStream.schema(feed_schema(VEHICLE_DATA)).parquet(src)
    target = Broker.files(str(tmp_path / "broker"))
    publish_stream(encode_feed(stream, VEHICLE_DATA), target, str(tmp_path / "ck")).awaitTermination()
    published = target.read_batch(spark, [VEHICLE_DATA])
    assert published.count() == read_table(spark, small_dir, VEHICLE_DATA).dropna(how="all").count()
