"""Streams over a record table that is a folder, and refreshes that fail half way."""

from __future__ import annotations

import os

import pytest

from fleetlake.plans import streams, warehouse
from fleetlake.schemas import FEEDS, raw_schema
from fleetlake.sources.tables import read_table


def test_stream_reads_a_folder_like_a_file(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "feed_messages").repartition(3).write.parquet(f"{tmp_path}/feed_messages.parquet")
    want = streams.topic_stream_read(spark, small_dir)
    got = streams.topic_stream_read(spark, str(tmp_path))
    assert want.count() == got.count() > 0
    assert want.exceptAll(got).isEmpty()


def test_topic_without_records_gives_an_empty_result(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "feed_messages").limit(0).write.parquet(f"{tmp_path}/feed_messages.parquet")
    assert streams.stream_windowed_speed(spark, str(tmp_path)).isEmpty()


def test_failed_mart_step_changes_no_table(spark, small_dir, tmp_path, monkeypatch):
    feeds = {f: os.path.join(small_dir, f"{f}.parquet") for f in FEEDS}
    store = warehouse.Warehouse(spark, str(tmp_path), "all_or_none")
    store.refresh(feeds)
    before = {t: store.read(t).count() for t in (*FEEDS, warehouse.MART)}

    def fail(*_):
        raise RuntimeError("made to fail")

    monkeypatch.setattr(warehouse, "join_staged", fail)
    empty = {}
    for f in FEEDS:
        spark.createDataFrame([], raw_schema(f)).write.parquet(f"{tmp_path}/none/{f}")
        empty[f] = f"{tmp_path}/none/{f}"
    with pytest.raises(RuntimeError):
        store.refresh(empty)
    assert {t: store.read(t).count() for t in before} == before
