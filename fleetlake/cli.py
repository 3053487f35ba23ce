"""Command line: run the ingest, the warehouse refresh, or any report job.

    python -m fleetlake ingest --kafka broker:9092 --landing s3a://lake/landing
    python -m fleetlake refresh --landing s3a://lake/landing --warehouse s3a://lake/wh
    python -m fleetlake run trip_segments --data s3a://lake/landed --out s3a://lake/reports/segments

Under ``spark-submit`` the master comes from the submit command; locally
``--master local[8]`` picks one.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetlake.plans import broker, journeys, marts, reports, streams, warehouse_jobs, weather_jobs
from fleetlake.plans.warehouse import Warehouse
from fleetlake.schemas import FEEDS
from fleetlake.session import build_session
from fleetlake.sources.broker import Broker
from fleetlake.streaming.ingest import Landing, ingest_all

#: Report jobs the ``run`` command knows, by name.
JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: getattr(module, name)
    for module, names in (
        (marts, ["fact_trip", "stg_vehicle", "stg_gps", "stg_weather"]),
        (
            reports,
            [
                "device_speed_summary", "speed_by_weather_condition", "hourly_fleet_activity",
                "daily_feed_volume", "top_devices_by_readings", "vehicle_attribute_conflicts",
                "approx_distinct_devices_daily", "approx_speed_quantiles", "location_coordinates",
                "gps_cell_heatmap", "gps_fix_quality", "device_latest_position", "dim_vehicle",
                "fact_trip_coverage", "duplicate_readings", "reading_id_conflicts",
                "orphan_feed_readings", "daily_feed_coverage",
            ],
        ),
        (broker, ["decode_vehicle", "decode_gps", "decode_weather", "late_readings", "topic_partition_health"]),
        (
            journeys,
            [
                "track_positions", "arrival_flag", "trip_until_arrival", "first_arrival", "trip_distance",
                "route_progress", "track_vs_gps_drift", "trip_segments", "trip_summary",
                "device_daily_distance", "feed_gap_runs", "trip_weather_exposure", "site_visits", "shared_device_tracks",
            ],
        ),
        (weather_jobs, ["weather_flatten", "latest_weather_per_cell", "weather_lookup", "fact_trip_weather_backfill"]),
        (warehouse_jobs, ["fact_trip_by_day"]),
        (streams, ["publish_readings"]),
    )
    for name in names
}


def _broker(args: argparse.Namespace) -> Broker:
    if args.kafka:
        return Broker.kafka(args.kafka)
    return Broker.files(args.files, file_glob=args.glob)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlake", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    ing = sub.add_parser("ingest", help="land the three feed topics as Parquet")
    src = ing.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka", help="bootstrap servers")
    src.add_argument("--files", help="folder of broker record files")
    ing.add_argument("--glob", default=None, help="file name filter inside --files")
    ing.add_argument("--landing", required=True, help="landing root; one folder per feed")
    ing.add_argument("--once", action="store_true", help="process what is available, then stop")
    ing.add_argument("--every", default="30 seconds", help="micro-batch interval when running on")

    ref = sub.add_parser("refresh", help="rebuild raw tables, staging views and the fact_trip mart")
    ref.add_argument("--landing", required=True, help="landing root; one folder per feed")
    ref.add_argument("--warehouse", required=True, help="folder for warehouse tables")
    ref.add_argument("--database", default="fleet")
    ref.add_argument("--attach", action="store_true", help="point raw tables at the landing folders")

    new = sub.add_parser("load-new", help="bring fact_trip_by_day up to date with files landed since the last call")
    new.add_argument("--landing", required=True, help="landing root; one folder per feed")
    new.add_argument("--warehouse", required=True, help="folder for warehouse tables")
    new.add_argument("--database", default="fleet")

    run = sub.add_parser("run", help="run a report job and write its result as Parquet")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding the input tables")
    run.add_argument("--out", required=True, help="new output folder; an existing one is refused")

    args = parser.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=None)
    if args.command == "ingest":
        landing = Landing(args.landing)
        ingest_all(spark, _broker(args), landing, available_now=args.once, processing_time=args.every)
    elif args.command == "refresh":
        root = args.landing.rstrip("/")
        Warehouse(spark, args.warehouse, args.database).refresh(
            [f"{root}/{feed}" for feed in FEEDS], copy=not args.attach
        )
    elif args.command == "load-new":
        root = args.landing.rstrip("/")
        Warehouse(spark, args.warehouse, args.database).load_new_files({feed: f"{root}/{feed}" for feed in FEEDS})
    else:
        JOBS[args.job](spark, args.data).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
