"""Stream lifecycles: failures stop every stream; watermarks release unmatched rows."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.staging import is_moving
from fleetlake.session import new_work_dir
from fleetlake.schemas import MESSAGE_SCHEMA
from fleetlake.sources.broker import Broker
from fleetlake.sources.tables import read_table
from fleetlake.streaming import ingest, stateful


def _scratch(spark) -> str:
    return new_work_dir(spark, "life")


def test_one_failing_stream_stops_all_and_raises(spark, small_dir):
    work = _scratch(spark)
    records = read_table(spark, small_dir, "feed_messages")
    records.write.parquet(f"{work}/broker")
    landing = ingest.Landing(f"{work}/landing")
    os.makedirs(landing.root, exist_ok=True)
    # A plain file where the GPS landing folder should be makes that sink fail.
    with open(landing.folder("gps_data"), "w") as f:
        f.write("not a folder")
    with pytest.raises(Exception):
        ingest.ingest_all(spark, Broker.files(f"{work}/broker"), landing)
    assert not [q for q in spark.streams.active]


def _record(topic, partition, offset, payload, when):
    value = None if payload is None else json.dumps(payload).encode()
    return (b"k", value, topic, partition, offset, when, 0)


def test_live_fact_emits_unmatched_after_watermark(spark):
    # Records made up for the test: one device, a reading with GPS but no
    # weather, then a much later reading that moves the watermark on.
    work = _scratch(spark)
    t0 = datetime(2026, 3, 2, 8, 0, tzinfo=timezone.utc)
    t1 = t0 + timedelta(hours=2)

    def vehicle(ts, vid):
        return {"id": vid, "deviceId": "d1", "timestamp": ts.strftime("%Y-%m-%dT%H:%M:%S"), "speed": 50.0}

    gps = {"id": "g1", "deviceId": "d1", "timestamp": t0.strftime("%Y-%m-%dT%H:%M:%S"), "location": {"latitude": 1.0, "longitude": 2.0}}
    first = [_record("vehicle_data", 0, 0, vehicle(t0, "v1"), t0), _record("gps_data", 0, 0, gps, t0)]
    later = [
        _record("vehicle_data", 0, 1, vehicle(t1, "v2"), t1),
        _record("gps_data", 0, 1, dict(gps, id="g2", timestamp=t1.strftime("%Y-%m-%dT%H:%M:%S")), t1),
        _record("weather_data", 0, 0, {"id": "w2", "deviceId": "d1", "timestamp": t1.strftime("%Y-%m-%dT%H:%M:%S"), "temperature": 5.0}, t1),
    ]
    broker_dir = f"{work}/broker"
    spark.createDataFrame(first, MESSAGE_SCHEMA).coalesce(1).write.parquet(broker_dir)
    live = stateful.live_fact_trip(spark, Broker.files(broker_dir, maxFilesPerTrigger="1"), delay="10 minutes")
    out, ck = f"{work}/fact", f"{work}/ck"
    ingest.start_to_parquet(live, out, ck).awaitTermination()
    spark.createDataFrame(later, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(broker_dir)
    ingest.start_to_parquet(live, out, ck).awaitTermination()
    rows = {r["vehicle_id"]: r for r in spark.read.schema(live.schema).parquet(out).collect()}
    assert "v1" in rows
    assert rows["v1"]["gps_location"] is not None and rows["v1"]["temperature"] is None


def test_fact_count_follows_match_formula(spark, small_dir):
    from fleetlake.plans import marts

    v = read_table(spark, small_dir, "vehicle_data").where(is_moving(F.col("speed"))).collect()
    g = Counter((r["deviceId"], r["timestamp"]) for r in read_table(spark, small_dir, "gps_data").collect())
    w = Counter(
        (r["deviceId"], r["timestamp"])
        for r in read_table(spark, small_dir, "weather_data").where("temperature IS NOT NULL").collect()
    )
    expected = 0
    for r in v:
        key = (r["deviceId"], r["timestamp"])
        m = g.get(key, 0) if None not in key else 0
        n = w.get(key, 0) if None not in key else 0
        expected += max(m, 1) * max(n, 1)
    assert marts.fact_trip(spark, small_dir).count() == expected



def test_unbounded_ingest_stops_all_when_one_ends(spark, small_dir):
    import threading
    import time

    work = _scratch(spark)
    read_table(spark, small_dir, "feed_messages").write.parquet(f"{work}/broker")
    landing = ingest.Landing(f"{work}/landing")
    errors = []

    def run():
        try:
            ingest.run_queries(
                spark,
                {
                    feed: (ingest.feed_stream(spark, Broker.files(f"{work}/broker"), feed), landing.folder(feed), landing.checkpoint(feed))
                    for feed in ("vehicle_data", "gps_data", "weather_data")
                },
                available_now=False,
                processing_time="1 second",
                poll_seconds=1,
            )
        except Exception as e:
            errors.append(e)

    thread = threading.Thread(target=run)
    thread.start()
    deadline = time.time() + 120
    while len(spark.streams.active) < 3 and time.time() < deadline:
        time.sleep(0.5)
    # Only this test's three queries run in the session now.
    spark.streams.active[0].stop()
    thread.join(timeout=120)
    assert not thread.is_alive()
    assert not spark.streams.active
    assert not errors
