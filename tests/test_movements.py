"""Positions, dispatch, flows, arrival estimates and changes of the facts against plain versions."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest
from rowcheck import assert_same_rows, rows_of

from fleetlake.operators.changes import fact_trip_changes
from fleetlake.operators.dispatch import nearest_vehicles
from fleetlake.operators.fact import fact_trip
from fleetlake.operators.flows import trip_flows
from fleetlake.operators.positions import reading_positions
from fleetlake.operators.tracks import arrival_estimates, first_arrival
from fleetlake.plans import movements
from fleetlake.schemas import FEED_SCHEMAS, FEEDS
from fleetlake.sources.tables import read_table

START = dt.datetime(2026, 3, 2)
TABLES = ("vehicle_data", "gps_data", "routes")
VEHICLE = "id string, deviceId string, timestamp timestamp, speed double, direction string, make string, model string, year int"
GPS = "id string, deviceId string, timestamp timestamp, vehicleType string, location string"


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def gps_rows(spark, fixes):
    return spark.createDataFrame([("x", d, t, None, json.dumps({"latitude": la, "longitude": lo})) for d, t, la, lo in fixes], GPS)


def km(a, b):
    (la1, lo1), (la2, lo2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize(
    "job, sql",
    [
        (movements.reading_positions, movements.READING_POSITIONS_SQL),
        (movements.nearest_vehicles, movements.NEAREST_VEHICLES_SQL),
        (movements.trip_flows, movements.TRIP_FLOWS_SQL),
    ],
)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_jobs_match_plain_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir, TABLES)


def test_positions_across_slices_of_time(spark):
    # Made-up fixes around the full hour, where slices meet.
    fixes = [("a", at(3500), 1.0, 1.0), ("a", at(3700), 1.02, 1.04), ("a", at(4001), 1.03, 1.05), ("a", at(4100), 9.0, 9.0)]
    fixes += [("b", at(0), 1.0, 1.0), ("b", at(0), 1.0, 2.0), ("b", at(50), 1.0, 1.0)]
    times = [("a", 3499), ("a", 3500), ("a", 3550), ("a", 3650), ("a", 3800), ("a", 4050), ("a", 4100), ("a", 4101), ("b", 0), ("b", 20), ("b", 50), (None, 50)]
    readings = spark.createDataFrame([(str(i), d, at(t), 5.0, None, None, None, None) for i, (d, t) in enumerate(times)] + [("none", "a", None, 5.0, None, None, None, None)], VEHICLE)
    got = {r["id"]: (r["source"], r["latitude"] and round(r["latitude"], 9), r["longitude"] and round(r["longitude"], 9)) for r in reading_positions(readings, gps_rows(spark, fixes)).collect()}
    none = (None, None, None)
    want = [none, ("gps", 1.0, 1.0), ("estimated", 1.005, 1.01), ("estimated", 1.015, 1.03), none, none, ("gps", 9.0, 9.0), none, none, none, ("gps", 1.0, 1.0), none]
    assert got == {str(i): w for i, w in enumerate(want)} | {"none": none}
    wide = reading_positions(readings, gps_rows(spark, fixes), gap_seconds=8000).where("id = '4'").first()
    assert wide["source"] == "estimated"


def test_nearest_vehicles_near_and_far(spark):
    rng = random.Random(7)
    hubs = [(60.0, 179.99), (60.0, -179.99), (89.95, 20.0), (10.0, 10.0), (10.4, 10.4), (-45.0, -70.0)]
    fixes = []
    for v in range(60):
        t = rng.choice([0, 50_000])
        for _ in range(rng.randint(1, 12)):
            la, lo = rng.choice(hubs[:5])
            fixes.append((f"v{v:02}", at(t), round(la + rng.uniform(-0.04, 0.04), 5), round((lo + rng.uniform(-0.04, 0.04) + 180) % 360 - 180, 5)))
            t += rng.choice([0, 30, 64, 65, 5000, 10**6])
    routes = [(i, at(rng.choice([-5, 0, 10, 30, 64, 60_000, 10**6, 10**9])), *hubs[i % 6]) for i in range(48)] + [(90, None, 1.0, 1.0), (91, START, None, 1.0)]
    table = spark.createDataFrame(routes, "route_id long, depart_at timestamp, origin_lat double, origin_lon double")
    got = {(r["route_id"], r["rank"]): (r["deviceId"], r["seen_at"], round(r["distance_km"], 6)) for r in nearest_vehicles(table, gps_rows(spark, fixes)).collect()}
    want = {}
    for route, depart, *origin in routes[:48]:
        last = {}
        for d, t, *place in sorted(fixes, key=lambda f: (f[1], -f[2], -f[3])):
            if t <= depart:
                last[d] = (t, place)
        ranked = sorted((km(origin, place), d, t) for d, (t, place) in last.items())[:5]
        want |= {(route, k): (d, t, round(far, 6)) for k, (far, d, t) in enumerate(ranked, 1)}
    assert got == want and len(want) > 150


def test_flows_hide_trips_of_few_vehicles(spark):
    # Made-up trips: five vehicles between the same small cells, four more to a neighbouring one, one far away.
    ends = [(5.01, 5.01, 6.01, 6.01)] * 5 + [(5.01, 5.01, 6.11, 6.01)] * 4 + [(5.21, 5.01, 6.01, 6.01), (50.0, 50.0, 51.0, 51.0)]
    fixes = [f for i, (a, b, c, d) in enumerate(ends) for f in ((f"v{i}", at(0), a, b), (f"v{i}", at(240), c, d))]
    readings = spark.createDataFrame([("r", d, t, 1.0, None, None, None, None) for d, t, _, _ in fixes], VEHICLE)
    got = sorted(tuple(r) for r in trip_flows(readings, gps_rows(spark, fixes)).collect())
    assert got == [(1, 50, 50, 60, 60, 5, 5, 4.0), (5, 10, 10, 12, 12, 5, 5, 4.0)]


def test_arrival_estimates_use_only_the_past(spark):
    rng = random.Random(3)
    ways = [(i, "v", 30.0, 10.0, 30.0 + rng.uniform(0.2, 0.6), 10.0 - rng.uniform(0.2, 0.6)) for i in range(8)]
    ways += [(20, "v", 31.0, 9.0, 30.0, 10.0), (21, "v", None, 9.0, 30.0, 10.0)]  # starts past its destination; has no origin
    steps = []
    for route, _, la, lo, to_la, to_lo in ways:
        ticks = rng.randint(60, 140)
        for k in range(ticks + 8):
            part = rng.uniform(0.6, 1.4) / ticks
            steps.append((len(steps), route, "v", at(30 * k), (to_la - (la or 0)) * part, (to_lo - lo) * part))
    routes = spark.createDataFrame(ways, "route_id long, deviceId string, origin_lat double, origin_lon double, dest_lat double, dest_lon double")
    frame = spark.createDataFrame(steps, "step_id long, route_id long, deviceId string, timestamp timestamp, d_lat double, d_lon double")
    arrived = {r["route_id"]: r["arrived_at"] for r in first_arrival(frame, routes).collect()}
    got = {r["step_id"]: r for r in arrival_estimates(frame, routes).collect()}
    assert {r["route_id"] for r in got.values()} == set(range(8))
    known = [r for r in got.values() if r["route_id"] in arrived]
    remained = [(arrived[r["route_id"]] - r["timestamp"]).total_seconds() for r in known]
    wrong = [abs((arrived[r["route_id"]] - r["expected_arrival"]).total_seconds()) for r in known]
    assert len(known) > 300 and sum(wrong) <= 0.1 * sum(remained)
    assert all(r["expected_arrival"] >= r["timestamp"] for r in got.values())
    cut = at(900)
    early = {r["step_id"]: r for r in arrival_estimates(frame.where(frame["timestamp"] <= cut), routes).collect()}
    assert early == {i: r for i, r in got.items() if r["timestamp"] <= cut}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_changes_turn_the_old_facts_into_the_new(spark, request, which):
    feeds = {feed: read_table(spark, request.getfixturevalue(which), feed) for feed in FEEDS}
    old = {feed: rows.where("id IS NULL OR id < 'a'") for feed, rows in feeds.items()}
    new = {feed: rows.where("id >= 'a'") for feed, rows in feeds.items()}
    changes = rows_of(fact_trip_changes(old, new))
    before, after = (rows_of(fact_trip(*[part[feed] for feed in FEEDS])) for part in (old, feeds))
    assert set(changes.values()) == {1}
    added, removed = ({row[2:]: row[1] for row in changes if row[0] == kind} for kind in ("add", "remove"))
    assert added and removed and not added.keys() & removed.keys()
    before.subtract(removed)
    before.update(added)
    assert +before == after and min(before.values()) >= 0


def test_an_empty_batch_changes_nothing(spark, small_dir):
    feeds = {feed: read_table(spark, small_dir, feed) for feed in FEEDS}
    nothing = {feed: spark.createDataFrame([], FEED_SCHEMAS[feed]) for feed in FEEDS}
    assert fact_trip_changes(feeds, nothing).isEmpty()
    assert fact_trip_changes(nothing, feeds).where("change = 'remove'").isEmpty()
