"""Which vehicles are nearest to a place at an instant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.geo import haversine_km
from fleetlake.functions.timeparts import time_bucket
from fleetlake.operators.ordered import DEFAULT_BUCKET_SECONDS, ordered_scan
from fleetlake.operators.places import cell_of, cells_within, usable_fixes
from fleetlake.session import materialize

#: Circles searched one after another, in km, each with the grid cells per degree it is covered with.
RINGS = ((1, 50), (10, 5), (100, 1), (1000, 0.1))
#: Lengths of time slices in seconds, from a minute to four years.
SLICES = tuple(64 * 8**k for k in range(8))


def stays(gps: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Where each device was last seen, from one fix until the next: ``deviceId``, ``seen_at``, ``until`` (null: still), ``latitude``, ``longitude``.

    Of several fixes at one instant, the one with the smallest latitude, then longitude, counts.
    """
    place = F.min(F.struct("latitude", "longitude")).alias("place")
    fixes = usable_fixes(gps).groupBy("deviceId", "timestamp").agg(place)
    fix = F.struct("timestamp", "place")
    scanned = ordered_scan(fixes, ["deviceId"], [F.col("timestamp")], "timestamp", previous={"fix": fix}, bucket_seconds=bucket_seconds)
    left = scanned.where("fix IS NOT NULL").select("deviceId", "fix", F.col("timestamp").alias("until"))
    still = fixes.groupBy("deviceId").agg(F.max(fix).alias("fix")).withColumn("until", F.lit(None).cast("timestamp"))
    return left.union(still).select("deviceId", F.col("fix.timestamp").alias("seen_at"), "until", "fix.place.*")


def _time_slot(level: int, at: Column) -> Column:
    return F.struct(F.lit(level).alias("level"), time_bucket(at, SLICES[level]).alias("number"))


def _always() -> Column:
    return F.struct(F.lit(len(SLICES)).alias("level"), F.lit(0).cast("long").alias("number"))


def _slots_of_stay() -> Column:
    """The one or two time slots of a stay: the shortest slices that are at least as long as it. Very long stays share one slot."""
    end = F.timestamp_micros(F.unix_micros("until") - F.lit(1))
    seconds = (F.unix_micros("until") - F.unix_micros("seen_at")) / 1e6
    slots = F.when(seconds <= SLICES[0], F.array(_time_slot(0, F.col("seen_at")), _time_slot(0, end)))
    for level in range(1, len(SLICES)):
        slots = slots.when(seconds <= SLICES[level], F.array(_time_slot(level, F.col("seen_at")), _time_slot(level, end)))
    return F.array_distinct(slots.otherwise(F.array(_always())))


def nearest_vehicles(routes: DataFrame, gps: DataFrame, nearest: int = 5, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The ``nearest`` vehicles to each route's origin when it departs: ``route_id``, ``rank``, ``deviceId``, ``seen_at``, ``distance_km``.

    A vehicle is where its last fix up to then was, however old that is. Equal distances rank by ``deviceId``.
    Routes without an origin or departure are left out.

    Each route meets only vehicles in the grid cells around its origin whose stay shares a time slot with the
    departure. Circles grow until they hold enough vehicles; only routes that have fewer
    within the largest circle are compared with all vehicles of that time.
    """
    parked = materialize(stays(gps, bucket_seconds).withColumn("slot", F.explode(_slots_of_stay())))
    waiting = routes.select("route_id", "depart_at", "origin_lat", "origin_lon").dropna().distinct()
    slots = F.array(*[_time_slot(level, F.col("depart_at")) for level in range(len(SLICES))], _always())
    waiting = waiting.withColumn("slots", slots)
    by_distance = Window.partitionBy("route_id").orderBy("distance_km", "deviceId")
    km = haversine_km(F.col("origin_lat"), F.col("origin_lon"), F.col("latitude"), F.col("longitude"))
    there = (F.col("seen_at") <= F.col("depart_at")) & (F.col("until").isNull() | (F.col("depart_at") < F.col("until")))
    found = []
    for radius, grid in (*RINGS, (None, None)):
        asked, seen, keys = waiting.withColumn("slot", F.explode("slots")), parked, ["slot"]
        if radius:
            asked = asked.withColumn("cell", F.explode(cells_within(F.col("origin_lat"), F.col("origin_lon"), radius, grid)))
            seen = seen.withColumn("cell", cell_of(F.col("latitude"), F.col("longitude"), grid))
            keys = ["slot", "cell"]
        close = asked.join(seen, keys).where(there).withColumn("distance_km", km)
        if radius:
            close = close.where(F.col("distance_km") <= radius)
        ranked = close.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= nearest)
        ranked = materialize(ranked.select("route_id", "rank", "deviceId", "seen_at", "distance_km"))
        if not radius:
            found.append(ranked)
            break
        served = ranked.where(F.col("rank") == nearest).select("route_id")
        found.append(ranked.join(served, "route_id", "left_semi"))
        waiting = waiting.join(served, "route_id", "left_anti")
    out = found[0]
    for part in found[1:]:
        out = out.union(part)
    return out
