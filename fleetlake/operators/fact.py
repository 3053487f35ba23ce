"""The ``fact_trip`` join: each moving-vehicle reading with position and weather.

Both joins are left equi-joins on ``(deviceId, timestamp)`` taken from the
vehicle row, so a reading keeps its weather even without GPS. Nothing is
deduplicated: ``m`` GPS and ``n`` weather matches give ``max(m,1)*max(n,1)``
rows. Null keys match nothing (``=`` semantics) and the vehicle row stays.

Plan shape: filters reach the three scans; both joins use the same keys, so
at scale Spark hash-partitions each side once on ``(deviceId, timestamp)``
and runs two sort-merge joins with no re-shuffle of the vehicle side. The
timestamp in the key spreads a hot device over all partitions; AQE's skew
join splits any partition that is still oversized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.staging import stg_gps, stg_vehicle, stg_weather

JOIN_KEYS = ("deviceId", "timestamp")


def join_staged(vehicle: DataFrame, gps: DataFrame, weather: DataFrame) -> DataFrame:
    """Join already-staged frames and project the 15 fact columns."""
    v = vehicle.alias("v")
    g = gps.select(
        F.col("deviceId").alias("g_deviceId"),
        F.col("timestamp").alias("g_timestamp"),
        F.col("location").alias("gps_location"),
    )
    w = weather.select(
        F.col("deviceId").alias("w_deviceId"),
        F.col("timestamp").alias("w_timestamp"),
        F.col("location").alias("weather_location"),
        "temperature",
        "weatherCondition",
        "precipitation",
        "humidity",
        "windSpeed",
    )
    joined = v.join(
        g,
        (F.col("v.deviceId") == F.col("g_deviceId"))
        & (F.col("v.timestamp") == F.col("g_timestamp")),
        "left",
    ).join(
        w,
        (F.col("v.deviceId") == F.col("w_deviceId"))
        & (F.col("v.timestamp") == F.col("w_timestamp")),
        "left",
    )
    return joined.select(
        F.col("v.id").alias("vehicle_id"),
        F.col("v.deviceId").alias("deviceId"),
        F.col("v.timestamp").alias("trip_timestamp"),
        F.col("v.speed").alias("vehicle_speed"),
        F.col("v.direction").alias("vehicle_direction"),
        F.col("v.make").alias("vehicle_make"),
        F.col("v.model").alias("vehicle_model"),
        F.col("v.year").cast("bigint").alias("vehicle_year"),
        "gps_location",
        "weather_location",
        "temperature",
        "weatherCondition",
        "precipitation",
        "humidity",
        "windSpeed",
    )


def fact_trip(vehicle: DataFrame, gps: DataFrame, weather: DataFrame) -> DataFrame:
    """``fact_trip`` from the three raw feeds: staging, two left joins, projection."""
    return join_staged(stg_vehicle(vehicle), stg_gps(gps), stg_weather(weather))
