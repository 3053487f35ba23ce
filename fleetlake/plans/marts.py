"""The staging views and the ``fact_trip`` mart over a folder of landed feeds.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the landed
tables ``vehicle_data``, ``gps_data`` and ``weather_data``. The SQL constants
state the same results in plain SQL over tables of those names; the tests
run them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import fact, staging
from fleetlake.sources.tables import read_feeds, read_table

STG_VEHICLE_SQL = """
SELECT id, deviceId, timestamp, speed, direction, make, model, CAST(year AS BIGINT) AS year
FROM vehicle_data
WHERE speed > 0 AND NOT isnan(speed)
"""

STG_GPS_SQL = """
SELECT deviceId, timestamp, vehicleType, location FROM gps_data
"""

STG_WEATHER_SQL = """
SELECT deviceId, location, temperature, weatherCondition, timestamp,
       precipitation, humidity, windSpeed
FROM weather_data
WHERE temperature IS NOT NULL
"""

FACT_TRIP_SQL = """
SELECT v.id AS vehicle_id, v.deviceId, v.timestamp AS trip_timestamp,
       v.speed AS vehicle_speed, v.direction AS vehicle_direction,
       v.make AS vehicle_make, v.model AS vehicle_model,
       CAST(v.year AS BIGINT) AS vehicle_year,
       g.location AS gps_location, w.location AS weather_location,
       w.temperature, w.weatherCondition, w.precipitation, w.humidity, w.windSpeed
FROM (SELECT * FROM vehicle_data WHERE speed > 0 AND NOT isnan(speed)) v
LEFT JOIN gps_data g ON v.deviceId = g.deviceId AND v.timestamp = g.timestamp
LEFT JOIN (SELECT * FROM weather_data WHERE temperature IS NOT NULL) w
       ON v.deviceId = w.deviceId AND v.timestamp = w.timestamp
"""


def stg_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle readings of a moving vehicle (speed > 0, not NaN)."""
    return staging.stg_vehicle(read_table(spark, data_dir, "vehicle_data"))


def stg_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPS readings projected to device, time, type and location."""
    return staging.stg_gps(read_table(spark, data_dir, "gps_data"))


def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather readings that carry a temperature."""
    return staging.stg_weather(read_table(spark, data_dir, "weather_data"))


def fact_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each moving-vehicle reading with its GPS position and weather."""
    return fact.fact_trip(*read_feeds(spark, data_dir))
