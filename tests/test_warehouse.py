"""Warehouse guarantees: full replaces, all-or-nothing refresh, live views."""

from __future__ import annotations

import glob
import os
import shutil
import uuid

import pytest
from rowcheck import rows_of
from pyspark.sql import functions as F

from fleetlake.operators.fact import fact_trip
from fleetlake.plans.warehouse import FACT_TRIP_SCHEMA, Warehouse, conform_schema, union_batches
from fleetlake.session import new_work_dir
from fleetlake.schemas import FEEDS, RAW_SCHEMAS, VEHICLE_DATA, VEHICLE_SCHEMA, UnknownFeedError
from fleetlake.sources.landing import compact_landing, lake_scan, stream_landing
from fleetlake.sources.tables import read_table


def _scratch(spark) -> str:
    return new_work_dir(spark, "wh")


def _warehouse(spark) -> Warehouse:
    return Warehouse(spark, _scratch(spark), f"t_{uuid.uuid4().hex[:8]}")


@pytest.fixture(scope="module")
def landed(spark, small_dir):
    """The sf0.001 feeds copied into landing folders named after the feeds."""
    root = _scratch(spark)
    for feed in FEEDS:
        read_table(spark, small_dir, feed).repartition(3).write.parquet(f"{root}/{feed}")
    return [f"{root}/{feed}" for feed in FEEDS]


def test_refresh_builds_fact_trip_and_is_repeatable(spark, small_dir, landed):
    wh = _warehouse(spark)
    first = rows_of(wh.refresh(landed))
    second = rows_of(wh.refresh(landed))
    expected = rows_of(fact_trip(*(read_table(spark, small_dir, f) for f in FEEDS)))
    assert first == second == expected
    assert spark.table(wh.name("fact_trip")).schema.fieldNames() == FACT_TRIP_SCHEMA.fieldNames()


def test_missing_folder_replaces_nothing(spark, landed):
    wh = _warehouse(spark)
    wh.refresh(landed)
    before = {f: spark.table(wh.name(f)).count() for f in FEEDS}
    with pytest.raises(Exception):
        wh.refresh(landed[:2] + [landed[2] + "-missing"])
    assert {f: spark.table(wh.name(f)).count() for f in FEEDS} == before


def test_empty_folder_gives_empty_table(spark):
    root = _scratch(spark)
    os.makedirs(f"{root}/vehicle_data")
    wh = _warehouse(spark)
    wh.load_raw([f"{root}/vehicle_data"])
    assert spark.table(wh.name(VEHICLE_DATA)).count() == 0


def test_replace_keeps_types_and_views_are_live(spark, small_dir):
    wh = _warehouse(spark)
    vehicle = read_table(spark, small_dir, VEHICLE_DATA)
    wh.replace_raw_table(VEHICLE_DATA, vehicle)
    views = wh.publish_staging_views()
    full = spark.table(views[VEHICLE_DATA]).count()
    table = wh.replace_raw_table(VEHICLE_DATA, vehicle.where(F.col("deviceId") == "veh-default"))
    assert table.schema == spark.table(wh.name(VEHICLE_DATA)).schema
    assert dict(table.dtypes)["year"] == "bigint"
    assert spark.table(views[VEHICLE_DATA]).count() < full
    assert table.count() == vehicle.where(F.col("deviceId") == "veh-default").count()


def test_unknown_feed_is_rejected(spark, small_dir):
    with pytest.raises(UnknownFeedError):
        conform_schema("Vehicle_data", [read_table(spark, small_dir, VEHICLE_DATA)])


def test_conform_and_union(spark, small_dir):
    vehicle = read_table(spark, small_dir, VEHICLE_DATA)
    a = vehicle.where("year >= 2015").select(*reversed(vehicle.columns))
    b = vehicle.where("year < 2015 OR year IS NULL").drop("model").withColumn("fw", F.lit("3.1"))
    out = conform_schema(VEHICLE_DATA, [a, b])
    assert out.schema == RAW_SCHEMAS[VEHICLE_DATA]
    assert out.count() == vehicle.count()
    assert out.where("model IS NOT NULL").count() == a.where("model IS NOT NULL").count()
    u = union_batches([a, b.drop("fw")], VEHICLE_SCHEMA)
    assert u.schema == VEHICLE_SCHEMA and u.count() == vehicle.count()


def test_lake_scan_reads_only_committed_files(spark, small_dir, landed):
    folder = f"{_scratch(spark)}/{VEHICLE_DATA}"
    stream = stream_landing(spark, landed[0], VEHICLE_DATA).writeStream.trigger(availableNow=True)
    stream.option("checkpointLocation", f"{_scratch(spark)}/seen").format("parquet").start(folder).awaitTermination()
    left_over = f"{folder}/part-of-a-failed-batch.parquet"
    shutil.copy(glob.glob(f"{folder}/*.parquet")[0], left_over)
    frames = lake_scan(spark, [folder, *landed[1:]])
    assert set(frames) == set(FEEDS)
    assert rows_of(frames[VEHICLE_DATA]) == rows_of(read_table(spark, small_dir, VEHICLE_DATA))
    with pytest.raises(Exception):
        lake_scan(spark, [*landed, f"{folder}-nowhere/{VEHICLE_DATA}"])


def test_lake_scan_reads_nested_folders(spark, small_dir):
    folder, rows = f"{_scratch(spark)}/{VEHICLE_DATA}", read_table(spark, small_dir, VEHICLE_DATA)
    rows.where("id < '8'").write.parquet(folder)
    rows.where("id IS NULL OR id >= '8'").write.parquet(f"{folder}/late")
    assert rows_of(lake_scan(spark, [folder])[VEHICLE_DATA]) == rows_of(rows)


def test_compaction_keeps_rows_in_few_files(spark, small_dir):
    folder = f"{_scratch(spark)}/vehicle_data"
    vehicle = read_table(spark, small_dir, VEHICLE_DATA)
    vehicle.repartition(20).write.parquet(folder)
    compacted, aside = compact_landing(spark, folder, files=3)
    assert rows_of(compacted) == rows_of(vehicle)
    assert len(glob.glob(f"{folder}/*.parquet")) <= 3
    assert os.path.isdir(aside)


def test_incremental_merge_equals_rebuild(spark, small_dir):
    feeds = {f: read_table(spark, small_dir, f) for f in FEEDS}
    old_rows = F.col("id").isNull() | F.substring("id", 1, 1).isin(*"01234567")
    wh = _warehouse(spark)
    wh.replace_raw_tables({f: rows.where(old_rows) for f, rows in feeds.items()})
    wh.publish_staging_views()
    wh.rebuild_fact_trip_by_day()
    wh.replace_raw_tables(feeds)
    new = {f: rows.where(~old_rows) for f, rows in feeds.items()}
    once = rows_of(wh.merge_fact_trip_by_day(new).select(*FACT_TRIP_SCHEMA.fieldNames()))
    twice = rows_of(wh.merge_fact_trip_by_day(new).select(*FACT_TRIP_SCHEMA.fieldNames()))
    assert once == twice == rows_of(fact_trip(*feeds.values()))


def test_late_rows_join_up_at_next_refresh(spark, small_dir):
    root = _scratch(spark)
    feeds = {f: read_table(spark, small_dir, f) for f in FEEDS}
    early = F.xxhash64(*feeds["gps_data"].columns) % 3 != 0
    for feed, rows in feeds.items():
        part = rows.where(early) if feed == "gps_data" else rows
        part.write.parquet(f"{root}/{feed}")
    folders = [f"{root}/{feed}" for feed in FEEDS]
    wh = _warehouse(spark)
    located_before = wh.refresh(folders).where("gps_location IS NOT NULL").count()
    # The held-back GPS rows land late, as a new file in the same folder.
    feeds["gps_data"].where(~early).write.mode("append").parquet(f"{root}/gps_data")
    mart = wh.refresh(folders)
    assert rows_of(mart) == rows_of(fact_trip(*feeds.values()))
    assert mart.where("gps_location IS NOT NULL").count() > located_before


def test_attached_raw_tables_match_copies(spark, small_dir, landed):
    copied = rows_of(_warehouse(spark).refresh(landed))
    wh = _warehouse(spark)
    attached = wh.refresh(landed, copy=False)
    assert rows_of(attached) == copied
    assert dict(wh.read(VEHICLE_DATA).dtypes)["year"] == "bigint"
    assert wh.read(VEHICLE_DATA).count() == read_table(spark, small_dir, VEHICLE_DATA).count()
    with pytest.raises(Exception):
        wh.refresh(landed[:2] + [landed[2] + "-missing"], copy=False)


def test_incremental_merge_over_attached_landing(spark, small_dir):
    feeds = {f: read_table(spark, small_dir, f) for f in FEEDS}
    old_rows = F.col("id").isNull() | F.substring("id", 1, 1).isin(*"01234567")
    root = _scratch(spark)
    folders = {f: f"{root}/{f}" for f in FEEDS}
    for f, rows in feeds.items():
        rows.where(old_rows).write.parquet(folders[f])
    wh = _warehouse(spark)
    wh.load_raw_feeds(folders, copy=False)
    wh.publish_staging_views()
    wh.rebuild_fact_trip_by_day()
    new = {f: rows.where(~old_rows) for f, rows in feeds.items()}
    for f, rows in new.items():
        rows.write.mode("append").parquet(folders[f])
    once = rows_of(wh.merge_fact_trip_by_day(new).select(*FACT_TRIP_SCHEMA.fieldNames()))
    twice = rows_of(wh.merge_fact_trip_by_day(new).select(*FACT_TRIP_SCHEMA.fieldNames()))
    assert once == twice == rows_of(fact_trip(*feeds.values()))
