"""Feeds in buckets: the same facts, joined without a shuffle, and loads that can be repeated."""

from __future__ import annotations

import uuid

from rowcheck import rows_of

from fleetlake.operators.fact import fact_trip
from fleetlake.plans.bucketed import BucketedFeeds
from fleetlake.schemas import FEEDS, VEHICLE_DATA
from fleetlake.session import new_work_dir
from fleetlake.sources.tables import read_table


def test_facts_of_several_loads_need_no_shuffle(spark, odd_dir):
    root = new_work_dir(spark, "buckets")
    stored = BucketedFeeds(spark, f"{root}/tables", f"b_{uuid.uuid4().hex[:8]}", buckets=4)
    feeds = {feed: read_table(spark, odd_dir, feed) for feed in FEEDS}
    folders = {feed: f"{root}/landing/{feed}" for feed in FEEDS}
    for part in ("id IS NULL OR id < '8'", "id >= '8'"):
        for feed, rows in feeds.items():
            rows.where(part).write.mode("append").parquet(folders[feed])
        stored.load_new_files(folders)
    stored.load_new_files(folders)  # nothing new
    facts = stored.fact_trip()
    assert "Exchange" not in facts._jdf.queryExecution().executedPlan().toString()
    want = rows_of(fact_trip(*feeds.values()))
    assert rows_of(facts) == want

    again = feeds[VEHICLE_DATA].where("id >= '8'")
    stored.store(VEHICLE_DATA, again, 1)  # as after a failure
    assert rows_of(stored.fact_trip()) == want
