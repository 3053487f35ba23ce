"""Cleaned staging projections of the three raw feeds.

These are the silver layer: each is a projection and filter of one raw
table, written so the filter reaches the Parquet scan as a pushed predicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VEHICLE_COLUMNS = ("id", "deviceId", "timestamp", "speed", "direction", "make", "model", "year")
GPS_COLUMNS = ("deviceId", "timestamp", "vehicleType", "location")
WEATHER_COLUMNS = (
    "deviceId",
    "location",
    "temperature",
    "weatherCondition",
    "timestamp",
    "precipitation",
    "humidity",
    "windSpeed",
)


def is_moving(speed: Column) -> Column:
    """A reading of a moving vehicle: ``speed > 0`` and not NaN.

    Spark orders NaN above every number, so ``NaN > 0`` is true; the NaN
    guard drops it. Null speed gives null, which a filter drops.
    """
    return (speed > 0) & ~F.isnan(speed)


def stg_vehicle(vehicle: DataFrame) -> DataFrame:
    """Vehicle readings of a moving vehicle, all eight columns, ``year`` BIGINT."""
    return vehicle.where(is_moving(F.col("speed"))).select(
        *[
            F.col(c).cast("bigint").alias(c) if c == "year" else F.col(c)
            for c in VEHICLE_COLUMNS
        ]
    )


def stg_gps(gps: DataFrame) -> DataFrame:
    """GPS readings projected to device, time, vehicle type and location."""
    return gps.select(*GPS_COLUMNS)


def stg_weather(weather: DataFrame) -> DataFrame:
    """Weather readings with a temperature; id dropped, timestamp fifth."""
    return weather.where(F.col("temperature").isNotNull()).select(*WEATHER_COLUMNS)
