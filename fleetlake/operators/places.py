"""Vehicles in space: visits to sites, and the tracks of vehicles that share a device id.

Both join points that are near each other. One side is placed in the grid cell it lies
in, the other in every cell within reach, so only neighbours meet.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import EARTH_RADIUS_KM, haversine_km, usable_fix
from fleetlake.functions.timeparts import time_bucket
from fleetlake.operators.components import connected_components
from fleetlake.operators.ordered import DEFAULT_BUCKET_SECONDS
from fleetlake.operators.profiles import with_coordinates
from fleetlake.operators.runs import number_runs, within_gap
from fleetlake.session import materialize

#: Copies of every site that the fixes of a busy cell are dealt over.
SITE_COPIES = 16


def cells_per_degree(km: float) -> int:
    """A grid resolution at which a circle of ``km`` touches few cells."""
    return max(1, int(math.radians(1) * EARTH_RADIUS_KM / (2 * km)))


def cell_of(latitude: Column, longitude: Column, per_degree: float) -> Column:
    """The grid cell of a point, as one number; longitudes wrap around, so cells must fit into 360 degrees."""
    across = int(360 * per_degree)
    column = F.pmod(F.floor(longitude * per_degree), F.lit(across))
    return F.floor(latitude * per_degree) * across + column


def cells_within(latitude: Column, longitude: Column, km: float, per_degree: float) -> Column:
    """All grid cells that hold a point at most ``km`` away, as an array."""
    across = int(360 * per_degree)
    reach = math.degrees(km / EARTH_RADIUS_KM) + 1e-9
    # Beyond a pole every longitude is within reach.
    spread = F.degrees(F.asin(F.lit(math.sin(km / EARTH_RADIUS_KM)) / F.cos(F.radians(latitude)))) + 1e-9
    spread = F.when(F.abs(latitude) + reach >= 90, F.lit(180.0)).otherwise(spread)
    rows = F.sequence(F.floor((latitude - reach) * per_degree), F.floor((latitude + reach) * per_degree))
    columns = F.sequence(F.floor((longitude - spread) * per_degree), F.floor((longitude + spread) * per_degree))
    return F.array_distinct(F.flatten(F.transform(rows, lambda r: F.transform(columns, lambda c: r * across + F.pmod(c, F.lit(across))))))


def usable_fixes(gps: DataFrame) -> DataFrame:
    """``deviceId``, ``timestamp``, ``latitude``, ``longitude`` of GPS rows that have them all."""
    fixes = with_coordinates(gps).where(usable_fix(F.col("latitude"), F.col("longitude")))
    return fixes.where("deviceId IS NOT NULL AND timestamp IS NOT NULL").select("deviceId", "timestamp", "latitude", "longitude")


def site_visits(
    gps: DataFrame, routes: DataFrame, radius_km: float = 2.0, gap_seconds: float = 300, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """When each device entered and left the circle around each planned destination.

    A device's fixes inside a circle form one visit until more than ``gap_seconds`` pass between two
    of them. One row per visit: ``site_lat``, ``site_lon``, ``deviceId``, ``enter_ts``, ``leave_ts``, ``fixes``.
    """
    grid = cells_per_degree(radius_km)
    sites = routes.select(F.col("dest_lat").alias("site_lat"), F.col("dest_lon").alias("site_lon")).dropna().distinct()
    copies = F.sequence(F.lit(0), F.lit(SITE_COPIES - 1))
    around = sites.withColumn("cell", F.explode(cells_within(F.col("site_lat"), F.col("site_lon"), radius_km, grid)))
    around = around.withColumn("copy", F.explode(copies))
    fixes = usable_fixes(gps).withColumn("cell", cell_of(F.col("latitude"), F.col("longitude"), grid))
    fixes = fixes.withColumn("copy", F.pmod(F.xxhash64("deviceId", "timestamp"), F.lit(SITE_COPIES)).cast("int"))
    near = haversine_km(F.col("latitude"), F.col("longitude"), F.col("site_lat"), F.col("site_lon")) <= radius_km
    there = fixes.join(around, ["cell", "copy"]).where(near).select("site_lat", "site_lon", "deviceId", "timestamp")
    key = ["site_lat", "site_lon", "deviceId"]
    visits = number_runs(there, key, "timestamp", within_gap("timestamp", gap_seconds), bucket_seconds=bucket_seconds)
    span = (F.min("timestamp").alias("enter_ts"), F.max("timestamp").alias("leave_ts"), F.count(F.lit(1)).alias("fixes"))
    return visits.groupBy(*key, "run").agg(*span).drop("run")


def shared_device_tracks(
    gps: DataFrame, gap_seconds: int = 120, top_kmh: float = 200.0, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """The tracks of single vehicles among the fixes of each device id.

    Two fixes belong to one vehicle if it could drive from one to the other in the time between
    them, ``gap_seconds`` at most; a track is all fixes connected that way. One row per track:
    ``deviceId``, ``start_ts``, ``end_ts``, ``fixes`` and its bounds ``south``, ``north``, ``west``, ``east``.

    Fixes that follow one another on a device are joined into runs first; for a device of one
    vehicle that is all. Only where several runs pass at once are their fixes compared, cell by cell.
    """

    def reachable(a: Column, b: Column) -> Column:
        """Whether ``b`` can follow ``a``."""
        seconds = (F.unix_micros(b["timestamp"]) - F.unix_micros(a["timestamp"])) / 1e6
        km = haversine_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"])
        return (seconds >= 0) & (seconds <= gap_seconds) & (km <= seconds * (top_kmh / 3600))

    place = ["latitude", "longitude"]
    fixes = usable_fixes(gps).distinct()
    numbered = number_runs(fixes, ["deviceId"], "timestamp", reachable, columns=place, bucket_seconds=bucket_seconds)
    # Names begin with a hash, so they are in no order along a track.
    numbered = materialize(numbered.withColumn("node", F.struct(F.xxhash64("deviceId", "run").alias("h"), "deviceId", "run")).drop("run"))

    period = time_bucket(F.col("timestamp"), gap_seconds)
    placed = numbered.select("node", "deviceId", "timestamp", *place, period.alias("period"))
    next_too = F.explode(F.array(F.col("period"), F.col("period") + 1)).alias("period")
    busy = placed.select("deviceId", "node", next_too).groupBy("deviceId", "period").agg(F.min("node").alias("least"), F.max("node").alias("most"))
    busy = busy.where("least != most").select("deviceId", "period")
    reach = gap_seconds * top_kmh / 3600
    grid = cells_per_degree(reach)
    fix = F.struct("timestamp", *place)
    earlier = placed.select("deviceId", next_too, F.col("node").alias("a"), fix.alias("x")).join(busy, ["deviceId", "period"], "left_semi")
    earlier = earlier.withColumn("cell", F.explode(cells_within(F.col("x.latitude"), F.col("x.longitude"), reach, grid)))
    later = placed.join(busy, ["deviceId", "period"], "left_semi")
    later = later.select("deviceId", "period", F.col("node").alias("b"), fix.alias("y"), cell_of(F.col("latitude"), F.col("longitude"), grid).alias("cell"))
    met = earlier.join(later, ["deviceId", "period", "cell"]).where((F.col("a") != F.col("b")) & reachable(F.col("x"), F.col("y")))
    groups = connected_components(met.select("a", "b"))

    runs = numbered.groupBy("node").agg(
        F.min("timestamp").alias("start_ts"),
        F.max("timestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("fixes"),
        F.min("latitude").alias("south"),
        F.max("latitude").alias("north"),
        F.min("longitude").alias("west"),
        F.max("longitude").alias("east"),
    )
    tracks = runs.join(groups, "node", "left").groupBy(F.coalesce("component", "node").alias("track")).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("fixes").alias("fixes"),
        *(F.min(c).alias(c) if c in ("south", "west") else F.max(c).alias(c) for c in ("south", "north", "west", "east")),
    )
    return tracks.select("track.deviceId", "start_ts", "end_ts", "fixes", "south", "north", "west", "east")
