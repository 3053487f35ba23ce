"""Positions of vehicle readings, estimated between GPS fixes where a reading has none of its own."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.geo import haversine_km
from fleetlake.functions.timeparts import MICROS_PER_SECOND, time_bucket
from fleetlake.operators.ordered import DEFAULT_BUCKET_SECONDS
from fleetlake.operators.places import usable_fixes
from fleetlake.operators.staging import stg_vehicle


def reading_positions(vehicle: DataFrame, gps: DataFrame, gap_seconds: float = 300, top_kmh: float = 200.0) -> DataFrame:
    """``id``, ``deviceId``, ``timestamp``, ``latitude``, ``longitude`` and ``source`` of every moving reading.

    A reading takes the device's fix of the same instant (source ``gps``), or else the point between the
    fixes before and after it, in proportion to time (``estimated``), provided that these are at most
    ``gap_seconds`` apart and a vehicle at ``top_kmh`` could drive from one to the other. Otherwise position and source are
    null. Instants at which a device reports several places give no fix.

    Rows are dealt by device and slice of time. A fix also goes to the next slice if that lies within ``gap_seconds``,
    so every slice has all fixes its readings can use and is scanned on its own.
    """
    slice_seconds = max(DEFAULT_BUCKET_SECONDS, math.ceil(gap_seconds))
    gap = int(gap_seconds * MICROS_PER_SECOND)
    place = F.struct("latitude", "longitude")
    fixes = usable_fixes(gps).groupBy("deviceId", "timestamp").agg(F.min(place).alias("place"), F.max(place).alias("other")).where("place = other")

    def slice_at(offset: int) -> Column:
        return time_bucket(F.timestamp_micros(F.unix_micros("timestamp") + F.lit(offset)), slice_seconds)

    within = F.explode(F.array_distinct(F.array(*[slice_at(d) for d in (-gap, 0, gap)])))
    fixes = fixes.select("deviceId", "timestamp", within.alias("slice"), F.struct("timestamp", "place.*").alias("fix"), F.lit(False).alias("reading"))
    # Readings without a device or time can't have a fix; a hash spreads them.
    lost = F.col("deviceId").isNull() | F.col("timestamp").isNull()
    own_slice = F.when(lost, F.xxhash64("id", "deviceId", "timestamp")).otherwise(slice_at(0))
    readings = stg_vehicle(vehicle).select("id", "deviceId", "timestamp", own_slice.alias("slice"), F.lit(True).alias("reading"))

    rows = Window.partitionBy("deviceId", "slice")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    nearest = F.last("fix", ignorenulls=True)
    scanned = readings.unionByName(fixes, allowMissingColumns=True)
    scanned = scanned.withColumn("a", nearest.over(rows.orderBy("timestamp", "reading").rowsBetween(*so_far)))
    scanned = scanned.withColumn("b", nearest.over(rows.orderBy(F.desc("timestamp"), F.desc("reading")).rowsBetween(*so_far)))

    since, apart = (F.unix_micros(t) - F.unix_micros("a.timestamp") for t in ("timestamp", "b.timestamp"))
    km = haversine_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    drivable = (apart <= gap) & (km <= apart * F.lit(top_kmh / 3600 / MICROS_PER_SECOND))
    source = F.when(since == 0, "gps").when(drivable, "estimated")

    def value(axis: str) -> Column:
        a, b = F.col(f"a.{axis}"), F.col(f"b.{axis}")
        return F.when(F.col("source") == "gps", a).when(F.col("source") == "estimated", a + (b - a) * since / apart).alias(axis)

    placed = scanned.where("reading").withColumn("source", source)
    return placed.select("id", "deviceId", "timestamp", value("latitude"), value("longitude"), "source")
