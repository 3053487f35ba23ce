"""Streaming jobs over many micro-batches agree with their batch versions."""

from __future__ import annotations

import os

import pytest
from rowcheck import rows_of
from pyspark.sql import functions as F

from fleetlake.functions.messages import decode_feed
from fleetlake.session import new_work_dir
from fleetlake.schemas import FEEDS, GPS_DATA, MESSAGE_SCHEMA, VEHICLE_DATA, feed_schema
from fleetlake.sources.broker import Broker
from fleetlake.sources.tables import read_table
from fleetlake.streaming import ingest, stateful


@pytest.fixture(scope="module")
def split_broker(spark, mid_dir):
    """The sf0.01 broker records spread over five files, one per micro-batch."""
    folder = new_work_dir(spark, "broker")
    records = read_table(spark, mid_dir, "feed_messages")
    records.repartition(5).write.parquet(folder)
    return Broker.files(folder, maxFilesPerTrigger="1"), records


def _work(spark) -> str:
    return new_work_dir(spark, "stream")


def test_ingest_lands_every_record_once_across_restarts(spark, split_broker):
    broker, records = split_broker
    landing = ingest.Landing(_work(spark))
    ingest.land_feed(spark, broker, VEHICLE_DATA, landing).awaitTermination()
    first = rows_of(ingest.read_landed(spark, landing, VEHICLE_DATA))
    ingest.land_feed(spark, broker, VEHICLE_DATA, landing).awaitTermination()
    again = rows_of(ingest.read_landed(spark, landing, VEHICLE_DATA))
    batch = decode_feed(records.where(F.col("topic") == VEHICLE_DATA), VEHICLE_DATA)
    assert first == again == rows_of(batch)


def test_ingest_all_counts(spark, split_broker):
    broker, records = split_broker
    landing = ingest.Landing(_work(spark))
    ingest.ingest_all(spark, broker, landing)
    got = {r["feed"]: r["landed_rows"] for r in ingest.landed_counts(spark, landing).collect()}
    want = {r["topic"]: r["n"] for r in records.groupBy("topic").agg(F.count("*").alias("n")).collect()}
    assert got == {f: want.get(f, 0) for f in FEEDS}


def test_dedup_matches_batch(spark, split_broker):
    broker, records = split_broker
    work = _work(spark)
    deduped = stateful.dedup_messages(broker.read_stream(spark, list(FEEDS)))
    ingest.start_to_parquet(deduped, f"{work}/out", f"{work}/ck").awaitTermination()
    got = rows_of(spark.read.schema(deduped.schema).parquet(f"{work}/out"))
    feed_records = records.where(F.col("topic").isin(*FEEDS))
    keyed = feed_records.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select("topic", "key", "value").distinct()
    unkeyed = feed_records.where(F.col("key").isNull() | F.col("value").isNull()).select("topic", "key", "value")
    assert got == rows_of(keyed.unionByName(unkeyed))


def test_windowed_speed_matches_batch(spark, split_broker):
    broker, records = split_broker
    work = _work(spark)
    vehicle = ingest.feed_stream(spark, broker, VEHICLE_DATA)
    stateful.start_changes(stateful.windowed_speed(vehicle), f"{work}/changes", f"{work}/ck").awaitTermination()
    got = stateful.latest_per_key(spark, f"{work}/changes", stateful.WINDOWED_SPEED_SCHEMA, ["deviceId", "window_start"])
    batch = stateful.windowed_speed(decode_feed(records.where(F.col("topic") == VEHICLE_DATA), VEHICLE_DATA))
    assert rows_of(got) == rows_of(batch)


def test_device_state_matches_batch(spark, split_broker):
    broker, records = split_broker
    work = _work(spark)
    table = f"default.device_state_{os.path.basename(work).replace('-', '_')}"
    stateful.start_device_state(spark, broker, table, f"{work}/state", f"{work}/ck").awaitTermination()
    got = spark.table(table).select(*stateful.DEVICE_STATE_SCHEMA.fieldNames())
    batch = stateful.device_state(records.where(F.col("topic") == GPS_DATA))
    assert rows_of(got) == rows_of(batch)
    versions = [d for d in os.listdir(f"{work}/state") if d.startswith("v-")]
    assert len(versions) > 1
    # A restart with no new records changes nothing.
    stateful.start_device_state(spark, broker, table, f"{work}/state", f"{work}/ck").awaitTermination()
    assert rows_of(spark.table(table).select(*stateful.DEVICE_STATE_SCHEMA.fieldNames())) == rows_of(batch)


def test_arrival_alerts_match_batch(spark, split_broker, mid_dir):
    broker, records = split_broker
    work = _work(spark)
    routes = read_table(spark, mid_dir, "routes")
    stateful.start_arrival_alerts(spark, broker, lambda: routes, f"{work}/alerts", f"{work}/ck").awaitTermination()
    got = spark.read.parquet(f"{work}/alerts").drop(stateful.BATCH_ID)
    batch = stateful.current_route_arrivals(stateful.gps_positions(records.where(F.col("topic") == GPS_DATA)), routes)
    assert rows_of(got.select(*batch.columns)) == rows_of(batch)


def test_checkpoints_sit_beside_folders(spark, split_broker):
    broker, _ = split_broker
    landing = ingest.Landing(_work(spark))
    ingest.land_feed(spark, broker, VEHICLE_DATA, landing).awaitTermination()
    assert os.path.isdir(landing.checkpoint(VEHICLE_DATA))
    assert os.path.isdir(os.path.join(landing.folder(VEHICLE_DATA), "_spark_metadata"))
    assert spark.read.parquet(landing.folder(VEHICLE_DATA)).schema == feed_schema(VEHICLE_DATA)


def test_windowed_speed_restart_counts_nothing_twice(spark, mid_dir):
    records = read_table(spark, mid_dir, "feed_messages").where(F.col("topic") == VEHICLE_DATA)
    work = _work(spark)
    source = f"{work}/broker"
    early = F.col("offset") % 2 == 0
    records.where(early).write.parquet(source)
    broker = Broker.files(source)
    changes, ck = f"{work}/changes", f"{work}/ck"
    vehicle = ingest.feed_stream(spark, broker, VEHICLE_DATA)
    stateful.start_changes(stateful.windowed_speed(vehicle), changes, ck).awaitTermination()
    stateful.start_changes(stateful.windowed_speed(vehicle), changes, ck).awaitTermination()
    records.where(~early).write.mode("append").parquet(source)
    stateful.start_changes(stateful.windowed_speed(vehicle), changes, ck).awaitTermination()
    got = stateful.latest_per_key(spark, changes, stateful.WINDOWED_SPEED_SCHEMA, ["deviceId", "window_start"])
    batch = stateful.windowed_speed(decode_feed(records, VEHICLE_DATA))
    assert rows_of(got) == rows_of(batch)


def test_windowed_speed_table_upserts_per_day(spark, split_broker):
    broker, records = split_broker
    work = _work(spark)
    table = f"default.windows_{os.path.basename(work).replace('-', '_')}"
    stateful.start_windowed_speed(spark, broker, table, f"{work}/table", f"{work}/ck").awaitTermination()
    got = spark.table(table).select(*stateful.WINDOWED_SPEED_SCHEMA.fieldNames())
    batch = stateful.windowed_speed(decode_feed(records.where(F.col("topic") == VEHICLE_DATA), VEHICLE_DATA))
    assert rows_of(got) == rows_of(batch)
    # A restart without new records changes nothing.
    stateful.start_windowed_speed(spark, broker, table, f"{work}/table", f"{work}/ck").awaitTermination()
    assert rows_of(spark.table(table).select(*stateful.WINDOWED_SPEED_SCHEMA.fieldNames())) == rows_of(batch)


def test_device_state_restarted_with_a_new_checkpoint_takes_new_records(spark, mid_dir):
    records = read_table(spark, mid_dir, "feed_messages").where(F.col("topic") == GPS_DATA)
    work = _work(spark)
    table = f"default.state_{os.path.basename(work).replace('-', '_')}"
    early = F.col("offset") % 2 == 0
    records.where(early).write.parquet(f"{work}/broker")
    broker = Broker.files(f"{work}/broker")
    stateful.start_device_state(spark, broker, table, f"{work}/table", f"{work}/first").awaitTermination()
    records.where(~early).write.mode("append").parquet(f"{work}/broker")
    stateful.start_device_state(spark, broker, table, f"{work}/table", f"{work}/second").awaitTermination()
    assert rows_of(spark.table(table)) == rows_of(stateful.device_state(records))


def test_live_facts_keep_readings_without_a_time(spark):
    values = [  # made-up readings
        '{"id":"a","deviceId":"d","speed":5.0}',
        '{"id":"b","deviceId":"d","speed":0.0}',
        '{"id":"c","deviceId":"d","timestamp":"2026-03-24T22:11:16","speed":7.0}',
    ]
    rows = [(None, v.encode(), VEHICLE_DATA, 0, i, None, 0) for i, v in enumerate(values)]
    work = _work(spark)
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{work}/broker")
    live = stateful.live_fact_trip(spark, Broker.files(f"{work}/broker"))
    ingest.start_to_parquet(live, f"{work}/out", f"{work}/ck").awaitTermination()
    got = spark.read.schema(live.schema).parquet(f"{work}/out").where("trip_timestamp IS NULL").collect()
    assert [(r.vehicle_id, r.vehicle_speed, r.gps_location) for r in got] == [("a", 5.0, None)]
