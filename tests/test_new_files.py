"""Incremental loads: only files landed since the last call, and the days they touch."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F
from rowcheck import rows_of

from fleetlake.plans.warehouse import Warehouse
from fleetlake.schemas import FEEDS, VEHICLE_DATA
from fleetlake.session import new_work_dir
from fleetlake.sources.tables import read_table


def days_written(root):
    """Parquet files in each day folder of the mart."""
    found = {}
    for folder, _, names in os.walk(root):
        day = os.path.basename(folder)
        if day.startswith("trip_date="):
            found[day] = sorted(n for n in names if n.endswith(".parquet"))
    return found


def test_load_new_files_equals_a_full_rebuild(spark, odd_dir, monkeypatch):
    root = new_work_dir(spark, "new-files")
    folders = {feed: f"{root}/landing/{feed}" for feed in FEEDS}
    feeds = {feed: read_table(spark, odd_dir, feed) for feed in FEEDS}
    day = feeds[VEHICLE_DATA].where("speed > 0").agg(F.max(F.to_date("timestamp"))).first()[0]
    late = F.coalesce(F.to_date("timestamp") == F.lit(day), F.lit(False))
    for feed, rows in feeds.items():
        rows.where(~late).write.parquet(folders[feed])
    warehouse = Warehouse(spark, f"{root}/warehouse", f"t_{uuid.uuid4().hex[:8]}")
    warehouse.load_new_files(folders)
    before = days_written(warehouse.root)
    assert len(before) > 1 and f"trip_date={day}" not in before

    feeds[VEHICLE_DATA].where(late).write.mode("append").parquet(folders[VEHICLE_DATA])
    with monkeypatch.context() as patched:  # a failing load is made up for by the next one
        patched.setattr(Warehouse, "_recompute_days", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            warehouse.load_new_files(folders)
    stored = rows_of(warehouse.load_new_files(folders))
    after = days_written(warehouse.root)
    assert {d for d in after if after[d] != before.get(d)} == {f"trip_date={day}"}
    warehouse.load_new_files(folders)
    assert days_written(warehouse.root) == after
    assert stored == rows_of(warehouse.rebuild_fact_trip_by_day())
