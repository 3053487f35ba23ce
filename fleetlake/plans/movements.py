"""Jobs on where vehicles are and go, each of ``(spark, data_dir)``, with the same results in plain SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import dispatch, flows, positions, tracks
from fleetlake.plans.journeys import TRIP_SEGMENTS_SQL, haversine_sql
from fleetlake.plans.marts import STG_VEHICLE_SQL
from fleetlake.plans.reports import LOCATION_COORDINATES_SQL
from fleetlake.sources.tables import read_table

_FIXES = (
    "fixes AS (SELECT * FROM (" + LOCATION_COORDINATES_SQL + """)
  WHERE deviceId IS NOT NULL AND timestamp IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0))"""
)

READING_POSITIONS_SQL = (
    "WITH " + _FIXES + """,
places AS (
  SELECT deviceId, timestamp, min(latitude) AS lat, min(longitude) AS lon, epoch_us(timestamp) AS us FROM fixes
  GROUP BY deviceId, timestamp HAVING count(DISTINCT (latitude, longitude)) = 1),
readings AS (SELECT *, row_number() OVER () AS n FROM (""" + STG_VEHICLE_SQL + """)),
around AS (
  SELECT r.n, a.us AS us1, a.lat AS la1, a.lon AS lo1, b.us AS us2, b.lat AS la2, b.lon AS lo2
  FROM readings r
  ASOF JOIN places a ON r.deviceId = a.deviceId AND r.timestamp >= a.timestamp
  ASOF LEFT JOIN places b ON r.deviceId = b.deviceId AND r.timestamp < b.timestamp),
judged AS (
  SELECT r.*, a.*, (epoch_us(r.timestamp) - us1) / (us2 - us1) AS part,
         CASE WHEN us1 = epoch_us(r.timestamp) THEN 'gps'
              WHEN us2 - us1 <= 300000000 AND """ + haversine_sql("la1", "lo1", "la2", "lo2") + """ <= 200 * (us2 - us1) / 3.6e9
              THEN 'estimated' END AS source
  FROM readings r LEFT JOIN around a ON r.n = a.n)
SELECT id, deviceId, timestamp,
       CASE source WHEN 'gps' THEN la1 WHEN 'estimated' THEN la1 + (la2 - la1) * part END AS latitude,
       CASE source WHEN 'gps' THEN lo1 WHEN 'estimated' THEN lo1 + (lo2 - lo1) * part END AS longitude, source
FROM judged
"""
)

NEAREST_VEHICLES_SQL = (
    "WITH " + _FIXES + """,
places AS (
  SELECT deviceId, timestamp, latitude, longitude FROM fixes
  QUALIFY row_number() OVER (PARTITION BY deviceId, timestamp ORDER BY latitude, longitude) = 1),
asked AS (
  SELECT route_id, depart_at, origin_lat, origin_lon, d.deviceId
  FROM routes r, (SELECT DISTINCT deviceId FROM places) d
  WHERE depart_at IS NOT NULL AND origin_lat IS NOT NULL AND origin_lon IS NOT NULL),
placed AS (
  SELECT a.route_id, a.deviceId, p.timestamp AS seen_at,
         """ + haversine_sql("origin_lat", "origin_lon", "latitude", "longitude") + """ AS distance_km
  FROM asked a
  ASOF JOIN places p ON a.deviceId = p.deviceId AND a.depart_at >= p.timestamp)
SELECT route_id, CAST(row_number() OVER w AS INT) AS rank, deviceId, seen_at, distance_km
FROM placed WINDOW w AS (PARTITION BY route_id ORDER BY distance_km, deviceId) QUALIFY row_number() OVER w <= 5
"""
)


def _flows_sql(sizes: tuple[int, ...] = (1, 5, 10, 50), least_devices: int = 5) -> str:
    """One step per cell size; each groups the trips that the step before it left over."""
    cells = ("from_lat", "from_lon", "to_lat", "to_lon")
    steps, rest = [], "trips"
    for size in sizes:
        wide = ", ".join(f"CAST(floor({c} / {size}) AS BIGINT) AS w_{c}" for c in cells)
        names = ", ".join(f"w_{c}" for c in cells)
        steps.append(f"placed{size} AS (SELECT *, {wide} FROM {rest})")
        steps.append(
            f"groups{size} AS (SELECT {size} AS size, {names}, count(*) AS trips, count(DISTINCT deviceId) AS devices, "
            f"avg(minutes) AS avg_minutes FROM placed{size} GROUP BY {names} HAVING count(DISTINCT deviceId) >= {least_devices})"
        )
        steps.append(f"rest{size} AS (SELECT deviceId, {', '.join(cells)}, minutes FROM placed{size} ANTI JOIN groups{size} USING ({names}))")
        rest = f"rest{size}"
    return ",\n".join(steps) + "\n" + "\nUNION ALL ".join(f"SELECT * FROM groups{size}" for size in sizes)


TRIP_FLOWS_SQL = (
    "WITH " + _FIXES + ", segs AS (" + TRIP_SEGMENTS_SQL + """),
inside AS (
  SELECT s.*, f.timestamp, f.latitude, f.longitude
  FROM segs s JOIN fixes f ON s.deviceId = f.deviceId AND f.timestamp BETWEEN s.start_ts AND s.end_ts),
ends AS (
  SELECT deviceId, (epoch_us(any_value(end_ts)) - epoch_us(any_value(start_ts))) / 60e6 AS minutes,
         first((latitude, longitude) ORDER BY timestamp, latitude, longitude) AS a,
         first((latitude, longitude) ORDER BY timestamp DESC, latitude, longitude) AS b
  FROM inside GROUP BY deviceId, segment_no),
trips AS (
  SELECT deviceId, floor(a[1] * 10) AS from_lat, floor(a[2] * 10) AS from_lon, floor(b[1] * 10) AS to_lat, floor(b[2] * 10) AS to_lon, minutes
  FROM ends),
""" + _flows_sql()
)


def reading_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A position for every moving reading, estimated where GPS missed it, so that maps have no holes."""
    return positions.reading_positions(read_table(spark, data_dir, "vehicle_data"), read_table(spark, data_dir, "gps_data"))


def nearest_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vehicles nearest to each journey's start when it was due to depart, for dispatch."""
    return dispatch.nearest_vehicles(read_table(spark, data_dir, "routes"), read_table(spark, data_dir, "gps_data"))


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips from area to area for planners outside the company; trips that few vehicles make stay hidden."""
    return flows.trip_flows(read_table(spark, data_dir, "vehicle_data"), read_table(spark, data_dir, "gps_data"))


def arrival_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each vehicle on its way will arrive, as far as can be told at each of its positions."""
    return tracks.arrival_estimates(read_table(spark, data_dir, "odometry_steps"), read_table(spark, data_dir, "routes"))
