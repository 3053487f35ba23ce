"""Journey jobs over odometry, routes and feeds, each of ``(spark, data_dir)``.

The SQL constants define the same results with plain per-key windows; the
Spark jobs compute them with bucketed scans that scale past one busy key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import fact, places, segments, tracks
from fleetlake.plans.marts import FACT_TRIP_SQL
from fleetlake.sources.tables import read_feeds, read_table

_HAV = (
    "2 * 6371.0 * asin(sqrt(pow(sin(radians({la2} - {la1}) / 2), 2) + "
    "cos(radians({la1})) * cos(radians({la2})) * pow(sin(radians({lo2} - {lo1}) / 2), 2)))"
)


def haversine_sql(la1: str, lo1: str, la2: str, lo2: str) -> str:
    """Great-circle km between two points, as a SQL expression."""
    return _HAV.format(la1=la1, lo1=lo1, la2=la2, lo2=lo2)


_POSITIONS = """
positions AS (
  SELECT s.step_id, s.route_id, s.deviceId, s.timestamp,
         r.origin_lat + sum(coalesce(s.d_lat, 0)) OVER w AS latitude,
         r.origin_lon + sum(coalesce(s.d_lon, 0)) OVER w AS longitude
  FROM odometry_steps s JOIN routes r ON s.route_id = r.route_id
  WINDOW w AS (PARTITION BY s.route_id ORDER BY s.timestamp, s.step_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

_FLAGGED = """
flagged AS (
  SELECT p.*, coalesce(p.latitude >= r.dest_lat AND p.longitude <= r.dest_lon, false) AS arrived
  FROM positions p LEFT JOIN routes r ON p.route_id = r.route_id)
"""

TRACK_POSITIONS_SQL = "WITH " + _POSITIONS + "SELECT * FROM positions"

ARRIVAL_FLAG_SQL = (
    "WITH " + _POSITIONS + "," + _FLAGGED
    + "SELECT step_id, route_id, timestamp, latitude, longitude, arrived FROM flagged"
)

_FIRSTS = """
firsts AS (
  SELECT route_id, min((timestamp, step_id)) AS first_key FROM flagged WHERE arrived GROUP BY route_id)
"""

TRIP_UNTIL_ARRIVAL_SQL = (
    "WITH " + _POSITIONS + "," + _FLAGGED + "," + _FIRSTS
    + """
SELECT p.step_id, p.route_id, p.deviceId, p.timestamp, p.latitude, p.longitude
FROM positions p LEFT JOIN firsts f ON p.route_id = f.route_id
WHERE f.first_key IS NULL OR (p.timestamp, p.step_id) < f.first_key
"""
)

FIRST_ARRIVAL_SQL = (
    "WITH " + _POSITIONS + "," + _FLAGGED + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY timestamp, step_id) - 1 AS steps_before
  FROM flagged)
SELECT route_id, deviceId, step_id, timestamp AS arrived_at, latitude, longitude, steps_before
FROM (SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY timestamp, step_id) AS k
      FROM ranked WHERE arrived)
WHERE k = 1
"""
)

ARRIVAL_DELAYS_SQL = (
    "WITH arrivals AS (" + FIRST_ARRIVAL_SQL + """),
latest AS (
  SELECT * FROM arrival_plans
  QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY issued_at DESC NULLS LAST, plan_id DESC NULLS LAST) = 1),
timed AS (
  SELECT r.route_id, r.deviceId, p.planned_arrival,
         CASE WHEN NOT coalesce(r.origin_lat >= r.dest_lat AND r.origin_lon <= r.dest_lon, false)
              THEN a.arrived_at END AS arrived_at
  FROM routes r JOIN latest p ON r.route_id = p.route_id LEFT JOIN arrivals a ON r.route_id = a.route_id
  WHERE r.route_id IN (SELECT route_id FROM odometry_steps))
SELECT *, (epoch_us(arrived_at) - epoch_us(planned_arrival)) / 1e6 AS delay_s FROM timed
"""
)

TRIP_DISTANCE_SQL = (
    "WITH " + _POSITIONS + """,
legs AS (
  SELECT p.route_id, r.origin_lat, r.origin_lon,
         coalesce(lag(p.latitude) OVER w, r.origin_lat) AS la1,
         coalesce(lag(p.longitude) OVER w, r.origin_lon) AS lo1,
         p.latitude AS la2, p.longitude AS lo2
  FROM positions p JOIN routes r ON p.route_id = r.route_id
  WINDOW w AS (PARTITION BY p.route_id ORDER BY p.timestamp, p.step_id))
SELECT l.route_id, r.deviceId, count(*) AS steps,
       CASE WHEN max(CASE WHEN l.origin_lat IS NULL OR l.origin_lon IS NULL THEN 1 ELSE 0 END) = 1 THEN NULL
            ELSE coalesce(sum(""" + haversine_sql("la1", "lo1", "la2", "lo2") + """), 0) END AS distance_km
FROM legs l JOIN routes r ON l.route_id = r.route_id
GROUP BY l.route_id, r.deviceId
"""
)

ROUTE_PROGRESS_SQL = (
    "WITH " + _POSITIONS + """
SELECT p.step_id, p.route_id, p.timestamp,
       """ + haversine_sql("p.latitude", "p.longitude", "r.dest_lat", "r.dest_lon") + """ AS remaining_km,
       """ + haversine_sql("r.origin_lat", "r.origin_lon", "r.dest_lat", "r.dest_lon") + """ AS start_km
FROM positions p LEFT JOIN routes r ON p.route_id = r.route_id
"""
)

_LAT = "TRY_CAST(json_extract(location, '$.latitude') AS DOUBLE)"
_LON = "TRY_CAST(json_extract(location, '$.longitude') AS DOUBLE)"

TRACK_VS_GPS_DRIFT_SQL = (
    "WITH " + _POSITIONS + """,
fixes AS (
  SELECT deviceId, timestamp, lat, lon FROM (
    SELECT deviceId, timestamp, """ + _LAT + """ AS lat, """ + _LON + """ AS lon FROM gps_data)
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)),
pairs AS (
  SELECT p.route_id,
         CASE WHEN f.deviceId IS NOT NULL THEN """ + haversine_sql("p.latitude", "p.longitude", "f.lat", "f.lon") + """ END AS km
  FROM positions p LEFT JOIN fixes f
    ON p.deviceId = f.deviceId AND p.timestamp = f.timestamp
   AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL)
SELECT pairs.route_id, r.deviceId, count(km) AS matched_pairs, avg(km) AS mean_km, max(km) AS max_km
FROM pairs JOIN routes r ON pairs.route_id = r.route_id
GROUP BY pairs.route_id, r.deviceId
"""
)

_SEGMENTED = """
seg_rows AS (SELECT deviceId, timestamp, speed FROM vehicle_data
             WHERE deviceId IS NOT NULL AND timestamp IS NOT NULL),
seg_prev AS (SELECT *, lag(timestamp) OVER (PARTITION BY deviceId ORDER BY timestamp) AS prev FROM seg_rows),
seg_open AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(timestamp) - epoch_us(prev) > 300000000
                            THEN 1 ELSE 0 END AS opens FROM seg_prev),
labelled AS (SELECT *, CAST(sum(opens) OVER (PARTITION BY deviceId ORDER BY timestamp, opens DESC
                                             ROWS UNBOUNDED PRECEDING) AS BIGINT) AS segment_no
             FROM seg_open)
"""

TRIP_SEGMENTS_SQL = (
    "WITH " + _SEGMENTED + """
SELECT deviceId, segment_no, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS readings
FROM labelled GROUP BY deviceId, segment_no
"""
)

TRIP_WEATHER_EXPOSURE_SQL = (
    "WITH " + _SEGMENTED + ", fact AS (" + FACT_TRIP_SQL + r"""),
instants AS (
  SELECT deviceId, trip_timestamp AS timestamp,
         min(lower(regexp_replace(weatherCondition, '^\s+|\s+$', '', 'g'))) AS condition
  FROM fact WHERE deviceId IS NOT NULL AND trip_timestamp IS NOT NULL GROUP BY ALL),
ticks AS (
  SELECT *, lead(timestamp) OVER (PARTITION BY deviceId, segment_no ORDER BY timestamp) AS next
  FROM (SELECT DISTINCT deviceId, segment_no, timestamp FROM labelled))
SELECT deviceId, segment_no, condition, sum(coalesce(epoch_us(next) - epoch_us(timestamp), 0)) / 60e6 AS minutes
FROM ticks JOIN instants USING (deviceId, timestamp) GROUP BY ALL
"""
)

SITE_VISITS_SQL = (
    "WITH fixes AS (SELECT deviceId, timestamp, " + _LAT + " AS lat, " + _LON + """ AS lon FROM gps_data),
sites AS (
  SELECT DISTINCT dest_lat AS site_lat, dest_lon AS site_lon FROM routes
  WHERE dest_lat IS NOT NULL AND dest_lon IS NOT NULL),
there AS (
  SELECT site_lat, site_lon, deviceId, timestamp FROM fixes, sites
  WHERE deviceId IS NOT NULL AND timestamp IS NOT NULL AND NOT (lat = 0 AND lon = 0)
    AND """ + haversine_sql("site_lat", "site_lon", "lat", "lon") + """ <= 2.0),
opened AS (
  SELECT *, CASE WHEN epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) <= 300000000 THEN 0 ELSE 1 END AS opens
  FROM there WINDOW w AS (PARTITION BY site_lat, site_lon, deviceId ORDER BY timestamp)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY site_lat, site_lon, deviceId ORDER BY timestamp, opens DESC ROWS UNBOUNDED PRECEDING) AS visit
  FROM opened)
SELECT site_lat, site_lon, deviceId, min(timestamp) AS enter_ts, max(timestamp) AS leave_ts, count(*) AS fixes
FROM numbered GROUP BY site_lat, site_lon, deviceId, visit
"""
)

TRIP_SUMMARY_SQL = (
    "WITH " + _SEGMENTED + """,
segs AS (
  SELECT deviceId, segment_no, min(timestamp) AS start_ts, max(timestamp) AS end_ts,
         avg(speed) FILTER (WHERE speed > 0 AND NOT isnan(speed)) AS avg_speed,
         max(speed) FILTER (WHERE speed > 0 AND NOT isnan(speed)) AS max_speed
  FROM labelled GROUP BY deviceId, segment_no),
fixes AS (
  SELECT id, deviceId, timestamp, lat, lon FROM (
    SELECT id, deviceId, timestamp, """ + _LAT + """ AS lat, """ + _LON + """ AS lon FROM gps_data)
  WHERE deviceId IS NOT NULL AND timestamp IS NOT NULL
    AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)),
placed AS (
  SELECT s.deviceId, s.segment_no, f.timestamp, f.id, f.lat, f.lon
  FROM fixes f JOIN segs s ON f.deviceId = s.deviceId AND f.timestamp BETWEEN s.start_ts AND s.end_ts),
legs AS (
  SELECT deviceId, segment_no,
         """ + haversine_sql("lag(lat) OVER w", "lag(lon) OVER w", "lat", "lon") + """ AS km
  FROM placed
  WINDOW w AS (PARTITION BY deviceId, segment_no ORDER BY timestamp, id NULLS LAST)),
km AS (SELECT deviceId, segment_no, sum(km) AS gps_km FROM legs GROUP BY 1, 2)
SELECT s.deviceId, s.segment_no,
       (epoch_us(s.end_ts) - epoch_us(s.start_ts)) / 1e6 AS duration_s,
       s.avg_speed, s.max_speed, coalesce(km.gps_km, 0) AS gps_km
FROM segs s LEFT JOIN km ON s.deviceId = km.deviceId AND s.segment_no = km.segment_no
"""
)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "odometry_steps"), read_table(spark, data_dir, "routes")


def track_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each journey's track rebuilt from its origin and per-tick displacements."""
    return tracks.track_positions(*_inputs(spark, data_dir))


def arrival_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rebuilt position flagged when it has reached its route's destination."""
    return tracks.arrival_flags(*_inputs(spark, data_dir)).drop("deviceId")


def trip_until_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each journey's positions before its first arrival."""
    return tracks.trip_until_arrival(*_inputs(spark, data_dir))


def first_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and where each arriving journey first arrived, and steps before it."""
    return tracks.first_arrival(*_inputs(spark, data_dir))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late or early each journey arrived, against the plan in force."""
    plans, steps, routes = (read_table(spark, data_dir, t) for t in ("arrival_plans", "odometry_steps", "routes"))
    return tracks.arrival_delays(plans, steps, routes)


def trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance along each rebuilt journey track."""
    return tracks.trip_distance(*_inputs(spark, data_dir))


def route_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance still to go from each rebuilt position to its destination."""
    return tracks.route_progress(*_inputs(spark, data_dir))


def track_vs_gps_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each rebuilt track drifts from GPS fixes at the same instants."""
    steps, routes = _inputs(spark, data_dir)
    return tracks.track_vs_gps_drift(steps, routes, read_table(spark, data_dir, "gps_data"))


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driving segments split where a device goes silent for over 300 s."""
    return segments.trip_segments(read_table(spark, data_dir, "vehicle_data"))


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration, moving speed and GPS km of each driving segment."""
    return segments.trip_summary(
        read_table(spark, data_dir, "vehicle_data"), read_table(spark, data_dir, "gps_data")
    )


DEVICE_DAILY_DISTANCE_SQL = """
WITH fixes AS (
  SELECT id, deviceId, timestamp, lat, lon FROM (
    SELECT id, deviceId, timestamp, """ + _LAT + """ AS lat, """ + _LON + """ AS lon FROM gps_data)
  WHERE deviceId IS NOT NULL AND timestamp IS NOT NULL
    AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)),
legs AS (
  SELECT deviceId, CAST(make_timestamp(epoch_us(timestamp)) AS DATE) AS day,
         """ + haversine_sql("lag(lat) OVER w", "lag(lon) OVER w", "lat", "lon") + """ AS km
  FROM fixes
  WINDOW w AS (PARTITION BY deviceId ORDER BY timestamp, id NULLS LAST))
SELECT deviceId, day, count(*) AS fixes, coalesce(sum(km), 0) AS km FROM legs GROUP BY 1, 2
"""


def device_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Km each device drove per UTC day, from consecutive usable GPS fixes."""
    return segments.device_daily_distance(read_table(spark, data_dir, "gps_data"))


FEED_GAP_RUNS_SQL = """
WITH fact AS (
  SELECT v.id AS vehicle_id, v.deviceId, v.timestamp AS trip_timestamp,
         g.location AS gps_location, w.temperature
  FROM (SELECT * FROM vehicle_data WHERE speed > 0 AND NOT isnan(speed)) v
  LEFT JOIN gps_data g ON v.deviceId = g.deviceId AND v.timestamp = g.timestamp
  LEFT JOIN (SELECT * FROM weather_data WHERE temperature IS NOT NULL) w
         ON v.deviceId = w.deviceId AND v.timestamp = w.timestamp),
r AS (SELECT deviceId, trip_timestamp, vehicle_id, gps_location IS NOT NULL AS g,
             temperature IS NOT NULL AS w
      FROM fact WHERE deviceId IS NOT NULL AND trip_timestamp IS NOT NULL),
s AS (SELECT *,
        sum(CAST(g AS BIGINT)) OVER (PARTITION BY deviceId ORDER BY trip_timestamp, vehicle_id NULLS LAST
                                     ROWS UNBOUNDED PRECEDING) AS gi,
        sum(CAST(w AS BIGINT)) OVER (PARTITION BY deviceId ORDER BY trip_timestamp, vehicle_id NULLS LAST
                                     ROWS UNBOUNDED PRECEDING) AS wi
      FROM r),
gr AS (SELECT deviceId, max(n) AS longest FROM
        (SELECT deviceId, gi, count(*) AS n FROM s WHERE NOT g GROUP BY 1, 2) GROUP BY 1),
wr AS (SELECT deviceId, max(n) AS longest FROM
        (SELECT deviceId, wi, count(*) AS n FROM s WHERE NOT w GROUP BY 1, 2) GROUP BY 1),
t AS (SELECT deviceId, count(*) AS fact_rows, count(*) FILTER (WHERE NOT g) AS rows_without_gps,
             count(*) FILTER (WHERE NOT w) AS rows_without_weather FROM s GROUP BY 1)
SELECT t.deviceId, t.fact_rows, t.rows_without_gps, coalesce(gr.longest, 0) AS longest_gps_gap,
       t.rows_without_weather, coalesce(wr.longest, 0) AS longest_weather_gap
FROM t LEFT JOIN gr ON t.deviceId = gr.deviceId LEFT JOIN wr ON t.deviceId = wr.deviceId
"""


def feed_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, readings without GPS or weather and the longest run of each."""
    return segments.feed_gap_runs(fact.fact_trip(*read_feeds(spark, data_dir)))


def trip_weather_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes of each driving segment in each weather condition, to relate wear and delays to the weather."""
    vehicle, _, weather = read_feeds(spark, data_dir)
    return segments.trip_weather_exposure(vehicle, weather)


def site_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each vehicle was within 2 km of each planned destination, for dwell times and site traffic."""
    return places.site_visits(read_table(spark, data_dir, "gps_data"), read_table(spark, data_dir, "routes"))


def shared_device_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracks of single vehicles among the GPS fixes of each device id, several of which are shared."""
    return places.shared_device_tracks(read_table(spark, data_dir, "gps_data"))
