"""Site visits, shared device ids and weather exposure against plain versions on small rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest
from rowcheck import assert_same_rows

from fleetlake.operators.components import connected_components
from fleetlake.operators.places import shared_device_tracks, site_visits
from fleetlake.plans import journeys

GPS = "id string, deviceId string, timestamp timestamp, vehicleType string, location string"
START = dt.datetime(2026, 3, 2)


def km(a, b):
    (la1, lo1), (la2, lo2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def as_gps(spark, fixes):
    rows = [("x", d, t, None, None if p is None else json.dumps(dict(zip(("latitude", "longitude"), p)))) for d, t, p in fixes]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, GPS)


def drives(seed: int, vehicles: int, spread: float):
    """Made-up fixes of several vehicles that drive around one place and all send the same device id."""
    rng = random.Random(seed)
    out = []
    for v in range(vehicles):
        lat, lon, t = 60 + rng.uniform(-spread, spread), 179.98 + rng.uniform(-spread, spread), rng.randint(0, 4000)
        for _ in range(rng.randint(1, 60)):
            t += rng.choice([30, 30, 30, 90, 121, 400])
            lat, lon = lat + rng.uniform(-0.01, 0.01), lon + rng.uniform(-0.01, 0.01)
            out.append(("busy", START + dt.timedelta(seconds=t), (round(lat, 5), round((lon + 180) % 360 - 180, 5))))
    return out


def tracks_by_brute_force(fixes):
    fixes = sorted({f for f in fixes if f[0] and f[1] and f[2] and None not in f[2] and f[2] != (0.0, 0.0)})
    group = list(range(len(fixes)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, (d, t, p) in enumerate(fixes):
        for j in range(i):
            seconds = abs((t - fixes[j][1]).total_seconds())
            if fixes[j][0] == d and seconds <= 120 and km(p, fixes[j][2]) <= seconds * 200 / 3600:
                group[top(i)] = top(j)
    tracks = {}
    for i, fix in enumerate(fixes):
        tracks.setdefault(top(i), []).append(fix)
    out = []
    for own in tracks.values():
        times, lats, lons = [f[1] for f in own], [f[2][0] for f in own], [f[2][1] for f in own]
        out.append((own[0][0], min(times), max(times), len(own), min(lats), max(lats), min(lons), max(lons)))
    return sorted(out)


@pytest.mark.parametrize("spread", [0.05, 2.0])
def test_shared_device_tracks(spark, spread):
    fixes = drives(1, 25, spread)
    fixes += fixes[:20] + [("lone", START, (1.0, 2.0)), ("lone", START, (1.0, 2.1)), (None, START, (1.0, 2.0)), ("lone", None, (1.0, 2.0))]
    fixes += [("lone", START, (0.0, 0.0)), ("lone", START, None), *((f"d{i % 3}", t, p) for i, (_, t, p) in enumerate(drives(2, 3, 0.1)))]
    got = sorted(tuple(r) for r in shared_device_tracks(as_gps(spark, fixes), bucket_seconds=600).collect())
    want = tracks_by_brute_force(fixes)
    assert got == want and sum(w[0] == "busy" for w in want) > 5


def test_site_visits_near_the_date_line(spark):
    fixes = [("a" if i % 2 else "b", t, p) for i, (_, t, p) in enumerate(drives(3, 12, 0.05))]
    sites = [(60.0, 179.99), (60.01, -179.99), (60.0, 179.99), (None, 1.0), (89.99, 0.0), (-90.0, 10.0)]
    fixes += [("pole", START, (89.993, 179.0)), ("pole", START + dt.timedelta(seconds=300), (89.995, -90.0)), (None, START, (60.0, 180.0))]
    routes = spark.createDataFrame(sites, "dest_lat double, dest_lon double")
    got = {tuple(r) for r in site_visits(as_gps(spark, fixes), routes, bucket_seconds=600).collect()}
    want = set()
    for site in {s for s in sites if s[0] is not None}:
        for device in ("a", "b", "pole"):
            visit = []
            for t in [*sorted(t for d, t, p in fixes if d == device and km(p, site) <= 2.0), None]:
                if visit and (t is None or (t - visit[-1]).total_seconds() > 300):
                    want.add((*site, device, visit[0], visit[-1], len(visit)))
                    visit = []
                visit.append(t)
    assert got == want and len(want) > 10 and any(w[2] == "pole" and w[5] == 2 for w in want)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_jobs_match_plain_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    feeds = ["vehicle_data", "gps_data", "weather_data", "routes"]
    assert_same_rows(journeys.site_visits(spark, data_dir), journeys.SITE_VISITS_SQL, data_dir, feeds)
    assert_same_rows(journeys.trip_weather_exposure(spark, data_dir), journeys.TRIP_WEATHER_EXPOSURE_SQL, data_dir, feeds)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i * 7919 % 1000, (i + 1) * 7919 % 1000) for i in range(400)] + [(5000, 5000 + i) for i in range(1, 50)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len(found) == 401 + 50 and len(set(found.values())) == 2
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
