"""Publishing all warehouse tables as versions, and erasing devices from everything stored."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from rowcheck import rows_of

from fleetlake.operators.fact import fact_trip
from fleetlake.plans import erasure
from fleetlake.plans.erasure import erase_devices
from fleetlake.plans.warehouse import Warehouse
from fleetlake.schemas import FEEDS, GPS_DATA, VEHICLE_DATA
from fleetlake.session import new_work_dir
from fleetlake.sources import files
from fleetlake.sources.landing import read_landing
from fleetlake.sources.tables import read_table


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, new_work_dir(spark, "wh"), f"t_{uuid.uuid4().hex[:8]}")


@pytest.fixture
def landed(spark, odd_dir):
    root = new_work_dir(spark, "landed")
    for feed in FEEDS:
        read_table(spark, odd_dir, feed).repartition(3).write.parquet(f"{root}/{feed}")
    return {feed: f"{root}/{feed}" for feed in FEEDS}


def sizes(warehouse):
    return {t: warehouse.read(t).count() for t in (*FEEDS, "fact_trip")}


def parquet_files(folder):
    return [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]


def test_versions_switch_together_and_old_ones_go(spark, warehouse, landed):
    seen = {}
    for n in range(1, 5):
        warehouse.refresh(landed, keep=2)
        seen[n] = sizes(warehouse)
        read_landing(spark, landed[VEHICLE_DATA]).limit(5).write.mode("append").parquet(landed[VEHICLE_DATA])
    versions = warehouse.versions()
    assert versions.current == 4 and set(versions.stored) == {3, 4}
    kept = {files.plain(f) for tables in versions.stored.values() for f in tables.values()}
    assert all(any(f.startswith(k + "/") for k in kept) for f in parquet_files(warehouse.root))
    assert warehouse.unused_folders() == []
    warehouse.restore(3)
    assert sizes(warehouse) == seen[3] != seen[4]
    assert {t: f.count() for t, f in warehouse.snapshot().items() if t in seen[3]} == seen[3]
    assert warehouse.snapshot(4)[VEHICLE_DATA].count() == seen[4][VEHICLE_DATA]
    with pytest.raises(ValueError):
        warehouse.restore(1)


@pytest.mark.parametrize("step", ["publish_staging_views", "_write_versions"])
def test_failing_step_changes_nothing(spark, warehouse, landed, monkeypatch, step):
    def fail(*_):
        raise RuntimeError("made to fail")

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, step, fail)
        with pytest.raises(RuntimeError):
            warehouse.refresh(landed)
    assert not any(spark.catalog.tableExists(warehouse.name(t)) for t in (*FEEDS, "fact_trip"))
    warehouse.refresh(landed)
    before, stored = sizes(warehouse), sorted(parquet_files(warehouse.root))
    read_landing(spark, landed[VEHICLE_DATA]).limit(9).write.mode("append").parquet(landed[VEHICLE_DATA])
    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, step, fail)
        with pytest.raises(RuntimeError):
            warehouse.refresh(landed)
    assert sizes(warehouse) == before and warehouse.versions().current == 1
    assert sorted(parquet_files(warehouse.root)) == stored


def test_erased_devices_are_gone_everywhere(spark, warehouse, landed, odd_dir):
    warehouse.refresh(landed)
    warehouse.refresh(landed)
    some = [r[0] for r in read_landing(spark, landed[VEHICLE_DATA]).select("deviceId").distinct().orderBy("deviceId").limit(6).collect()]
    names = [n for n in some if n][:2] + ["veh-default"]
    devices = spark.createDataFrame([(f" {n} ",) for n in names] + [(None,), ("unknown",)], "deviceId string")
    names_before = set(parquet_files(os.path.dirname(landed[GPS_DATA])))
    done = erase_devices(warehouse, landed, devices)
    assert done.rewritten and not done.pending
    for folder in (warehouse.root, os.path.dirname(landed[GPS_DATA])):
        for file in parquet_files(folder):
            assert spark.read.parquet(file).where(F.trim("deviceId").isin(names)).isEmpty()
    rest = {feed: read_landing(spark, folder, feed) for feed, folder in landed.items()}
    for feed, rows in rest.items():
        stays = ~F.coalesce(F.trim("deviceId").isin(names), F.lit(False))
        assert rows_of(rows) == rows_of(read_table(spark, odd_dir, feed).where(stays))
    assert rest[VEHICLE_DATA].where("deviceId IS NULL").count() > 0
    assert names_before == set(parquet_files(os.path.dirname(landed[GPS_DATA])))
    assert rows_of(warehouse.read("fact_trip")) == rows_of(fact_trip(*rest.values()))
    assert not erase_devices(warehouse, landed, devices).rewritten
    after = sizes(warehouse)
    warehouse.refresh(landed)
    assert sizes(warehouse) == after


def test_stream_folder_stays_readable_and_only_its_files_are_rewritten(spark, warehouse):
    """Made-up readings of two devices, landed by a stream in one file each."""
    root = new_work_dir(spark, "stream")
    schema = read_landing(spark, _empty(spark, f"{root}/none"), GPS_DATA).schema
    for device in ("a", "b", "a"):
        rows = [(str(i), device, dt.datetime(2026, 3, 2), "Car", "{}") for i in range(500)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = spark.readStream.schema(schema).parquet(f"{root}/in").writeStream.format("parquet")
        stream.option("checkpointLocation", f"{root}/log").trigger(availableNow=True).start(f"{root}/{GPS_DATA}").awaitTermination()
    folder = f"{root}/{GPS_DATA}"
    done = erase_devices(warehouse, {GPS_DATA: folder}, spark.createDataFrame([("a",)], "deviceId string"))
    assert len(done.rewritten) == 2 and len(parquet_files(folder)) >= 3
    assert {(r["deviceId"], r["count"]) for r in read_landing(spark, folder).groupBy("deviceId").count().collect()} == {("b", 500)}


def _empty(spark, folder):
    os.makedirs(folder)
    return folder


def test_files_of_others_are_only_listed(spark, warehouse, tmp_path):
    folder = str(tmp_path / GPS_DATA)
    rows = [("1", "a", dt.datetime(2026, 3, 2), "Car", "{}"), ("2", "b", None, None, None)]
    schema = "id string, deviceId string, timestamp timestamp, vehicleType string, location string"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)
    done = erase_devices(warehouse, {GPS_DATA: folder}, spark.createDataFrame([("a",)], "deviceId string"))
    assert not done.rewritten and read_landing(spark, folder).count() == 2
    [(file, copy)] = done.pending
    assert folder in file and [r["id"] for r in spark.read.parquet(copy).collect()] == ["2"]


def test_stored_rows_are_not_shuffled_and_files_stay_whole(spark, warehouse, monkeypatch):
    """Made-up readings in two files of several row groups each, in a session that splits and limits files."""
    folder = f"{new_work_dir(spark, 'large-files')}/{GPS_DATA}"
    rows = spark.range(0, 40_000, 1, 2).selectExpr(
        "string(id) AS id", "concat('veh-', id % 10) AS deviceId", "timestamp_seconds(id) AS timestamp", "'Car' AS vehicleType", "sha2(string(id), 256) AS location"
    )
    rows.write.option("parquet.block.size", 100_000).parquet(folder)
    before = set(parquet_files(folder))
    plans, write = [], DataFrameWriter.parquet

    def noted(writer, path, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    limits = {"spark.sql.files.maxPartitionBytes": "200000", "spark.sql.files.maxRecordsPerFile": "7000"}
    old = {key: spark.conf.get(key) for key in limits}
    try:
        for key, value in limits.items():
            spark.conf.set(key, value)
        done = erase_devices(warehouse, {GPS_DATA: folder}, spark.createDataFrame([("veh-7",)], "deviceId string"))
        assert {key: spark.conf.get(key) for key in limits} == limits
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    assert len(done.rewritten) == 2 and set(parquet_files(folder)) == before
    assert rows_of(read_landing(spark, folder)) == rows_of(rows.where("deviceId != 'veh-7'"))
    assert plans and not [plan for plan in plans if "Exchange hashpartitioning" in plan]


def test_long_device_lists_erase_the_same(spark, warehouse, landed, monkeypatch):
    monkeypatch.setattr(erasure, "BROADCAST_DEVICES", 0)
    devices = spark.createDataFrame([("veh-default",)], "deviceId string")
    stays = F.coalesce(F.trim("deviceId") != "veh-default", F.lit(True))
    rest = {feed: rows_of(read_landing(spark, folder, feed).where(stays)) for feed, folder in landed.items()}
    assert erase_devices(warehouse, landed, devices).rewritten
    assert {feed: rows_of(read_landing(spark, folder, feed)) for feed, folder in landed.items()} == rest
