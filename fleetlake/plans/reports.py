"""Reports over the landed feeds, each a job of ``(spark, data_dir)``.

The SQL constants state the same results in plain SQL over tables named
like the feeds; tests run them in DuckDB as an independent check. Time parts
are taken from epoch microseconds so both engines use UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import fact, profiles, quality
from fleetlake.schemas import FEEDS
from fleetlake.sources.tables import read_feeds, read_table

# Latitude and longitude of the compact location text, null when absent.
_LAT = "TRY_CAST(json_extract(location, '$.latitude') AS DOUBLE)"
_LON = "TRY_CAST(json_extract(location, '$.longitude') AS DOUBLE)"
_MOVING = "speed > 0 AND NOT isnan(speed)"

DEVICE_SPEED_SUMMARY_SQL = f"""
SELECT deviceId, count(*) AS readings, min(speed) AS min_speed, avg(speed) AS avg_speed,
       max(speed) AS max_speed, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM vehicle_data WHERE {_MOVING}
GROUP BY deviceId
"""

HOURLY_FLEET_ACTIVITY_SQL = f"""
SELECT make_timestamp(epoch_us(timestamp) - epoch_us(timestamp) % 3600000000) AS hour_start,
       count(*) AS readings,
       count(*) FILTER (WHERE {_MOVING}) AS moving_readings,
       count(DISTINCT deviceId) AS active_devices
FROM vehicle_data WHERE timestamp IS NOT NULL
GROUP BY 1
"""

DAILY_FEED_VOLUME_SQL = " UNION ALL ".join(
    f"""
SELECT '{feed}' AS feed, CAST(make_timestamp(epoch_us(timestamp)) AS DATE) AS event_date,
       count(*) AS row_count, count(DISTINCT deviceId) AS devices,
       count(*) - count(DISTINCT {feed}) AS repeated_rows
FROM {feed} GROUP BY 2
"""
    for feed in FEEDS
)

TOP_DEVICES_BY_READINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY readings DESC, deviceId) AS INTEGER) AS rank_no,
       deviceId, readings
FROM (SELECT deviceId, count(*) AS readings FROM vehicle_data
      WHERE deviceId IS NOT NULL GROUP BY deviceId)
ORDER BY readings DESC, deviceId LIMIT 10
"""

VEHICLE_ATTRIBUTE_CONFLICTS_SQL = """
SELECT deviceId, count(*) AS readings, count(DISTINCT make) AS makes,
       count(DISTINCT model) AS models, count(DISTINCT year) AS years
FROM vehicle_data WHERE deviceId IS NOT NULL
GROUP BY deviceId
HAVING count(DISTINCT make) > 1 OR count(DISTINCT model) > 1 OR count(DISTINCT year) > 1
"""

LOCATION_COORDINATES_SQL = f"""
SELECT id, deviceId, timestamp, {_LAT} AS latitude, {_LON} AS longitude FROM gps_data
"""

GPS_CELL_HEATMAP_SQL = f"""
SELECT CAST(floor(lat * 10) AS BIGINT) AS cell_lat, CAST(floor(lon * 10) AS BIGINT) AS cell_lon,
       count(*) AS fixes, count(DISTINCT deviceId) AS devices
FROM (SELECT deviceId, {_LAT} AS lat, {_LON} AS lon FROM gps_data)
WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
GROUP BY 1, 2
"""

GPS_FIX_QUALITY_SQL = f"""
SELECT deviceId, count(*) AS fixes,
       count(*) FILTER (WHERE location IS NULL) AS null_location,
       count(*) FILTER (WHERE location IS NOT NULL AND (lat IS NULL OR lon IS NULL)) AS unreadable,
       count(*) FILTER (WHERE lat = 0 AND lon = 0) AS zero_fix,
       count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)) AS good
FROM (SELECT deviceId, location, {_LAT} AS lat, {_LON} AS lon FROM gps_data)
GROUP BY deviceId
"""

DEVICE_LATEST_POSITION_SQL = f"""
SELECT deviceId, timestamp, lat AS latitude, lon AS longitude, vehicleType
FROM (
  SELECT *, row_number() OVER (PARTITION BY deviceId ORDER BY timestamp DESC, id ASC NULLS LAST) AS rn
  FROM (SELECT id, deviceId, timestamp, vehicleType, {_LAT} AS lat, {_LON} AS lon FROM gps_data)
  WHERE deviceId IS NOT NULL AND timestamp IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
) WHERE rn = 1
"""

DIM_VEHICLE_SQL = """
WITH v AS (SELECT * FROM vehicle_data WHERE deviceId IS NOT NULL),
g AS (SELECT * FROM gps_data WHERE deviceId IS NOT NULL),
devices AS (SELECT deviceId FROM v UNION SELECT deviceId FROM g),
make_top AS (SELECT deviceId, arg_min(make, (-n, make)) AS make FROM
  (SELECT deviceId, make, count(*) AS n FROM v WHERE make IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
model_top AS (SELECT deviceId, arg_min(model, (-n, model)) AS model FROM
  (SELECT deviceId, model, count(*) AS n FROM v WHERE model IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
year_top AS (SELECT deviceId, arg_min(year, (-n, year)) AS year FROM
  (SELECT deviceId, year, count(*) AS n FROM v WHERE year IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
type_top AS (SELECT deviceId, arg_min(vehicleType, (-n, vehicleType)) AS vehicleType FROM
  (SELECT deviceId, vehicleType, count(*) AS n FROM g WHERE vehicleType IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
counts AS (SELECT deviceId, count(*) AS readings FROM v GROUP BY 1)
SELECT d.deviceId, make_top.make, model_top.model, CAST(year_top.year AS BIGINT) AS year,
       type_top.vehicleType, coalesce(counts.readings, 0) AS readings
FROM devices d
LEFT JOIN make_top USING (deviceId) LEFT JOIN model_top USING (deviceId)
LEFT JOIN year_top USING (deviceId) LEFT JOIN type_top USING (deviceId)
LEFT JOIN counts USING (deviceId)
"""

_FACT_CTE = """
WITH fact AS (
SELECT v.id AS vehicle_id, v.deviceId, v.timestamp AS trip_timestamp, v.speed AS vehicle_speed,
       g.location AS gps_location, w.location AS weather_location, w.temperature,
       w.weatherCondition
FROM (SELECT * FROM vehicle_data WHERE speed > 0 AND NOT isnan(speed)) v
LEFT JOIN gps_data g ON v.deviceId = g.deviceId AND v.timestamp = g.timestamp
LEFT JOIN (SELECT * FROM weather_data WHERE temperature IS NOT NULL) w
       ON v.deviceId = w.deviceId AND v.timestamp = w.timestamp)
"""

FACT_TRIP_COVERAGE_SQL = _FACT_CTE + """
SELECT deviceId, count(*) AS fact_rows, count(gps_location) AS rows_with_location,
       count(temperature) AS rows_with_weather
FROM fact GROUP BY deviceId
"""

SPEED_BY_WEATHER_CONDITION_SQL = _FACT_CTE + """
SELECT lower(regexp_replace(weatherCondition, '^\\s+|\\s+$', '', 'g')) AS condition,
       count(*) AS fact_rows, avg(vehicle_speed) AS avg_speed,
       avg(temperature) AS avg_temperature,
       count(DISTINCT deviceId) AS devices
FROM fact GROUP BY 1
"""

DUPLICATE_READINGS_SQL = " UNION ALL ".join(
    f"""
SELECT '{feed}' AS feed, deviceId, timestamp, count(*) AS copies, count(DISTINCT id) AS distinct_ids
FROM {feed} WHERE deviceId IS NOT NULL AND timestamp IS NOT NULL
GROUP BY deviceId, timestamp HAVING count(*) > 1
"""
    for feed in FEEDS
)

READING_ID_CONFLICTS_SQL = (
    "WITH per_feed AS ("
    + " UNION ALL ".join(
        f"""
SELECT '{feed}' AS feed, id, count(*) AS n, count(DISTINCT {feed}) AS d
FROM {feed} WHERE id IS NOT NULL GROUP BY id"""
        for feed in FEEDS
    )
    + """)
SELECT id, count(*) AS feeds, sum(n) AS row_count, sum(d) AS distinct_rows
FROM per_feed GROUP BY id HAVING count(*) > 1 OR max(d) >= 2
"""
)

ORPHAN_FEED_READINGS_SQL = """
WITH k AS (SELECT deviceId, timestamp FROM vehicle_data WHERE speed > 0 AND NOT isnan(speed))
SELECT 'gps_data' AS feed, id, deviceId, timestamp FROM gps_data g
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.deviceId = g.deviceId AND k.timestamp = g.timestamp)
UNION ALL
SELECT 'weather_data' AS feed, id, deviceId, timestamp FROM weather_data w
WHERE temperature IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM k WHERE k.deviceId = w.deviceId AND k.timestamp = w.timestamp)
"""


def _feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {f: read_table(spark, data_dir, f) for f in FEEDS}


def device_speed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving readings and speed statistics per device."""
    return profiles.device_speed_summary(read_table(spark, data_dir, "vehicle_data"))


def speed_by_weather_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed and temperature per normalised weather condition of fact_trip."""
    return profiles.speed_by_weather_condition(fact.fact_trip(*read_feeds(spark, data_dir)))


def hourly_fleet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, moving readings and active devices per UTC hour."""
    return profiles.hourly_fleet_activity(read_table(spark, data_dir, "vehicle_data"))


def daily_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, devices and exact repeats per feed and UTC day."""
    frames = [profiles.feed_volume(rows, feed) for feed, rows in _feeds(spark, data_dir).items()]
    return quality.union_all(frames)


def top_devices_by_readings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten devices that sent the most vehicle readings."""
    return profiles.top_devices_by_readings(read_table(spark, data_dir, "vehicle_data"), k)


def vehicle_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose readings disagree on make, model or year."""
    return profiles.vehicle_attribute_conflicts(read_table(spark, data_dir, "vehicle_data"))


def approx_distinct_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and estimated distinct devices per UTC day."""
    return profiles.approx_distinct_devices_daily(read_table(spark, data_dir, "vehicle_data"))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of moving speed per make."""
    return profiles.approx_speed_quantiles(read_table(spark, data_dir, "vehicle_data"))


def location_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each GPS reading with its coordinates unpacked."""
    return profiles.location_coordinates(read_table(spark, data_dir, "gps_data"))


def gps_cell_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable GPS fixes and devices per tenth-of-a-degree cell."""
    return profiles.gps_cell_heatmap(read_table(spark, data_dir, "gps_data"))


def gps_fix_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, how many GPS readings lack a usable fix."""
    return profiles.gps_fix_quality(read_table(spark, data_dir, "gps_data"))


def device_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last known GPS position of every device."""
    return profiles.device_latest_position(read_table(spark, data_dir, "gps_data"))


def dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per device with its most frequent attributes."""
    return profiles.dim_vehicle(
        read_table(spark, data_dir, "vehicle_data"), read_table(spark, data_dir, "gps_data")
    )


def fact_trip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, fact rows with a GPS location and with weather."""
    return profiles.fact_trip_coverage(fact.fact_trip(*read_feeds(spark, data_dir)))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-time keys reported more than once in a feed."""
    return quality.duplicate_readings(_feeds(spark, data_dir))


def reading_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading ids on differing rows or in more than one feed."""
    return quality.reading_id_conflicts(_feeds(spark, data_dir))


def orphan_feed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPS and weather readings that never reach fact_trip."""
    return quality.orphan_feed_readings(*read_feeds(spark, data_dir))


DAILY_FEED_COVERAGE_SQL = _FACT_CTE + """
SELECT CAST(make_timestamp(epoch_us(trip_timestamp)) AS DATE) AS trip_date, count(*) AS fact_rows,
       count(gps_location) AS rows_with_location, count(temperature) AS rows_with_weather
FROM fact GROUP BY 1
"""


def daily_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, fact rows and how many carry GPS and weather."""
    return profiles.daily_feed_coverage(fact.fact_trip(*read_feeds(spark, data_dir)))
