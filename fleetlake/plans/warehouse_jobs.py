"""Warehouse jobs over landed feeds, each of ``(spark, data_dir)``.

Each feed table of ``data_dir`` stands for that feed's landing folder. Every
job builds its warehouse in a fresh folder under the session's shared
checkpoint folder, in a database of its own, and returns the stored result.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import profiles
from fleetlake.plans.bucketed import BucketedFeeds
from fleetlake.plans.marts import FACT_TRIP_SQL, fact_trip
from fleetlake.plans.streams import record_broker
from fleetlake.plans.warehouse import MART_BY_DAY, STAGING_VIEWS, Warehouse
from fleetlake.schemas import FEEDS, GPS_DATA, VEHICLE_DATA, WEATHER_DATA
from fleetlake.session import new_work_dir
from fleetlake.sources.landing import read_landing
from fleetlake.sources.tables import table_path
from fleetlake.streaming import ingest


LOAD_RAW_VEHICLE_SQL = """
SELECT id, deviceId, timestamp, speed, direction, make, model, CAST(year AS BIGINT) AS year
FROM vehicle_data
"""

LOAD_RAW_GPS_SQL = "SELECT id, deviceId, timestamp, vehicleType, location FROM gps_data"

LOAD_RAW_WEATHER_SQL = """
SELECT id, deviceId, location, timestamp, temperature, weatherCondition, precipitation,
       humidity, windSpeed
FROM weather_data
"""

LAKE_SCAN_SQL = " UNION ALL ".join(f"SELECT '{feed}' AS feed, id, deviceId, timestamp FROM {feed}" for feed in FEEDS)

STAGING_VIEWS_SQL = """
SELECT 'stg_vehicle_data' AS view_name, count(*) AS row_count FROM vehicle_data
WHERE speed > 0 AND NOT isnan(speed)
UNION ALL SELECT 'stg_gps_data', count(*) FROM gps_data
UNION ALL SELECT 'stg_weather_data', count(*) FROM weather_data WHERE temperature IS NOT NULL
"""

FACT_TRIP_BY_DAY_SQL = (
    "SELECT *, CAST(make_timestamp(epoch_us(trip_timestamp)) AS DATE) AS trip_date FROM ("
    + FACT_TRIP_SQL
    + ")"
)

DASHBOARD_CUBE_SQL = (
    "WITH fact AS (" + FACT_TRIP_BY_DAY_SQL + r"""),
facts AS (
  SELECT *, vehicle_make AS make, lower(regexp_replace(weatherCondition, '^\s+|\s+$', '', 'g')) AS condition
  FROM fact)
SELECT grouping(trip_date) = 0 AS by_date, grouping(make) = 0 AS by_make, grouping(condition) = 0 AS by_condition,
       trip_date, make, condition, count(*) AS fact_rows, count(DISTINCT deviceId) AS devices,
       avg(vehicle_speed) AS avg_speed, avg(temperature) AS avg_temperature
FROM facts GROUP BY CUBE (trip_date, make, condition)
"""
)


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A warehouse in a fresh folder and database, for one run."""
    return Warehouse(spark, new_work_dir(spark, purpose), f"fleet_{uuid.uuid4().hex[:10]}")


def _landing(data_dir: str) -> dict[str, str]:
    return {feed: table_path(data_dir, feed) for feed in FEEDS}


def lake_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row of every feed: where it landed, its id, device and time."""
    landed = [
        read_landing(spark, folder, feed).select(F.lit(feed).alias("feed"), "id", "deviceId", "timestamp")
        for feed, folder in _landing(data_dir).items()
    ]
    return reduce(DataFrame.union, landed)


def _load_one(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    wh = new_warehouse(spark, f"raw-{feed}")
    wh.load_raw_feeds({feed: table_path(data_dir, feed)})
    return spark.table(wh.name(feed))


def load_raw_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything landed for vehicle_data, loaded into its raw table."""
    return _load_one(spark, data_dir, VEHICLE_DATA)


def load_raw_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything landed for gps_data, loaded into its raw table."""
    return _load_one(spark, data_dir, GPS_DATA)


def load_raw_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything landed for weather_data, loaded into its raw table."""
    return _load_one(spark, data_dir, WEATHER_DATA)


def staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three staging views and report each one's current row count."""
    wh = new_warehouse(spark, "views")
    wh.load_raw_feeds(_landing(data_dir))
    names = wh.publish_staging_views()
    frames = [
        spark.table(names[feed]).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(STAGING_VIEWS[feed][0]).alias("view_name"), "row_count"
        )
        for feed in FEEDS
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def mart_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact_trip table, rebuilt in full from the staging views."""
    wh = new_warehouse(spark, "mart")
    wh.load_raw_feeds(_landing(data_dir))
    wh.publish_staging_views()
    return wh.rebuild_mart()


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refresh: raw tables, staging views and the fact_trip mart."""
    return new_warehouse(spark, "refresh").refresh(_landing(data_dir))


def fact_trip_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """fact_trip stored partitioned by the UTC day of each reading."""
    wh = new_warehouse(spark, "by-day")
    wh.load_raw_feeds(_landing(data_dir))
    wh.publish_staging_views()
    return wh.rebuild_fact_trip_by_day()


def fact_trip_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """fact_trip over feeds stored in buckets, for joins of a long history without a shuffle."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = BucketedFeeds(spark, new_work_dir(spark, "buckets"), f"fleet_{uuid.uuid4().hex[:10]}", buckets)
    stored.create_tables()
    for feed, folder in _landing(data_dir).items():
        stored.store(feed, read_landing(spark, folder, feed), load=0)
    return stored.fact_trip()


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's figures at every level of date, make and weather, stored as a table."""
    cube = profiles.dashboard_cube(fact_trip(spark, data_dir))
    return new_warehouse(spark, "dashboard").replace_table("dashboard_cube", cube)


def messages_to_fact_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: ingest the three topics, load what landed, build fact_trip."""
    work = new_work_dir(spark, "end-to-end")
    landing = ingest.Landing(f"{work}/landing")
    ingest.ingest_all(spark, record_broker(spark, data_dir), landing)
    wh = Warehouse(spark, f"{work}/warehouse", f"fleet_{uuid.uuid4().hex[:10]}")
    return wh.refresh([landing.folder(feed) for feed in FEEDS])


__all__ = [
    "MART_BY_DAY",
    "load_raw_vehicle",
    "load_raw_gps",
    "load_raw_weather",
    "staging_views",
    "mart_table",
    "warehouse_refresh",
    "fact_trip_by_day",
    "messages_to_fact_trip",
]
