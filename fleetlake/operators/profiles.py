"""Per-device, per-time and per-place profiles of the landed feeds.

All are grouped aggregates. Where a distinct count sits beside plain
counts, rows are first reduced to one row per (group, value) so the shuffle
carries pre-aggregated rows and a hot device never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.functions.geo import coordinates, grid_cell, usable_fix
from fleetlake.functions.timeparts import utc_date, utc_hour
from fleetlake.operators.staging import is_moving, stg_vehicle

#: HLL sketch size for distinct-device estimates: 2^14 registers, about 0.8%
#: relative error; small counts are exact because the sketch keeps a list.
HLL_LG_CONFIG_K = 14


def device_speed_summary(vehicle: DataFrame) -> DataFrame:
    """Moving readings per device with min, mean and max speed and time span."""
    return (
        stg_vehicle(vehicle)
        .groupBy("deviceId")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("speed").alias("min_speed"),
            F.avg("speed").alias("avg_speed"),
            F.max("speed").alias("max_speed"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def normalised_condition(condition: Column) -> Column:
    """Weather condition with outer white space removed, lower-cased."""
    return F.lower(F.regexp_replace(condition, r"^\s+|\s+$", ""))


def speed_by_weather_condition(fact: DataFrame) -> DataFrame:
    """Fact rows, mean speed and temperature, and devices per weather condition."""
    return (
        fact.select(
            normalised_condition(F.col("weatherCondition")).alias("condition"),
            "vehicle_speed",
            "temperature",
            "deviceId",
        )
        .groupBy("condition")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.avg("vehicle_speed").alias("avg_speed"),
            F.avg("temperature").alias("avg_temperature"),
            F.countDistinct("deviceId").alias("devices"),
        )
    )


def dashboard_cube(fact: DataFrame) -> DataFrame:
    """Fact rows, devices, mean speed and temperature by every subset of UTC date, make and weather condition.

    ``by_date``, ``by_make`` and ``by_condition`` say what a row is grouped by,
    so facts without a value are told from a total. Facts are first reduced to
    one row per device and full group; only those are repeated for each subset.
    """
    dimensions = {"date": "trip_date", "make": "make", "condition": "condition"}
    per_device = fact.groupBy(
        utc_date(F.col("trip_timestamp")).alias("trip_date"),
        F.col("vehicle_make").alias("make"),
        normalised_condition(F.col("weatherCondition")).alias("condition"),
        "deviceId",
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("vehicle_speed").alias("speed"),
        F.count("vehicle_speed").alias("speeds"),
        F.sum("temperature").alias("warmth"),
        F.count("temperature").alias("temperatures"),
    )
    cube = per_device.cube(*dimensions.values()).agg(
        *[(F.grouping(column) == 0).alias(f"by_{name}") for name, column in dimensions.items()],
        F.sum("n").alias("fact_rows"),
        F.countDistinct("deviceId").alias("devices"),
        F.try_divide(F.sum("speed"), F.sum("speeds")).alias("avg_speed"),
        F.try_divide(F.sum("warmth"), F.sum("temperatures")).alias("avg_temperature"),
    )
    flags = [f"by_{name}" for name in dimensions]
    return cube.select(*flags, *dimensions.values(), "fact_rows", "devices", "avg_speed", "avg_temperature")


def hourly_fleet_activity(vehicle: DataFrame) -> DataFrame:
    """Readings, moving readings and active devices per UTC hour of event time."""
    per_device = (
        vehicle.where(F.col("timestamp").isNotNull())
        .groupBy(utc_hour(F.col("timestamp")).alias("hour_start"), "deviceId")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(is_moving(F.col("speed"))).alias("moving"),
        )
    )
    return per_device.groupBy("hour_start").agg(
        F.sum("n").alias("readings"),
        F.sum("moving").alias("moving_readings"),
        F.count("deviceId").alias("active_devices"),
    )


def feed_volume(rows: DataFrame, feed: str) -> DataFrame:
    """Rows, devices and exact repeats per UTC event date of one feed.

    Rows are first grouped whole (nulls compare equal), so each distinct row
    is one pre-aggregated record before the per-day shuffle.
    """
    cols = rows.columns
    distinct_rows = rows.groupBy(
        utc_date(F.col("timestamp")).alias("event_date"), *cols
    ).agg(F.count(F.lit(1)).alias("copies"))
    return distinct_rows.groupBy("event_date").agg(
        F.lit(feed).alias("feed"),
        F.sum("copies").alias("row_count"),
        F.countDistinct("deviceId").alias("devices"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
    ).select("feed", "event_date", "row_count", "devices", "repeated_rows")


def top_devices_by_readings(vehicle: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with most vehicle readings; ties to the smaller id.

    The ordered limit runs as a per-partition top-k merged on one task, so
    only ``k`` rows per partition ever move.
    """
    counts = (
        vehicle.where(F.col("deviceId").isNotNull())
        .groupBy("deviceId")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    top = counts.orderBy(F.col("readings").desc(), F.col("deviceId").asc()).limit(k)
    order = Window.orderBy(F.col("readings").desc(), F.col("deviceId").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank_no"), "deviceId", "readings"
    )


def vehicle_attribute_conflicts(vehicle: DataFrame) -> DataFrame:
    """Devices whose readings disagree on make, model or year."""
    combos = (
        vehicle.where(F.col("deviceId").isNotNull())
        .groupBy("deviceId", "make", "model", "year")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_device = combos.groupBy("deviceId").agg(
        F.sum("n").alias("readings"),
        F.countDistinct("make").alias("makes"),
        F.countDistinct("model").alias("models"),
        F.countDistinct("year").alias("years"),
    )
    return per_device.where(
        (F.col("makes") > 1) | (F.col("models") > 1) | (F.col("years") > 1)
    )


def approx_distinct_devices_daily(vehicle: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Exact readings and an HLL estimate of distinct devices per UTC date.

    Ids are counted with a sign in front, since sketches skip empty text.
    The per-day sketches are small and mergeable; unions of them give
    distinct counts over any range of days without rescanning readings.
    """
    return (
        vehicle.where(F.col("timestamp").isNotNull())
        .groupBy(utc_date(F.col("timestamp")).alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.hll_sketch_agg(F.concat(F.lit("#"), "deviceId"), lg_config_k).alias("sketch"),
        )
        .select(
            "event_date",
            "readings",
            F.hll_sketch_estimate("sketch").alias("devices_approx"),
        )
    )


def approx_speed_quantiles(vehicle: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of moving speed per make."""
    q = F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy)
    return (
        stg_vehicle(vehicle)
        .groupBy("make")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select(
            "make",
            "readings",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def with_coordinates(gps: DataFrame) -> DataFrame:
    """GPS rows with ``latitude`` and ``longitude`` unpacked from ``location``."""
    return gps.withColumn("_xy", coordinates(F.col("location"))).select(
        *gps.columns,
        F.col("_xy.latitude").alias("latitude"),
        F.col("_xy.longitude").alias("longitude"),
    )


def location_coordinates(gps: DataFrame) -> DataFrame:
    """Each GPS reading with its location unpacked into two numbers."""
    return with_coordinates(gps).select("id", "deviceId", "timestamp", "latitude", "longitude")


def gps_cell_heatmap(gps: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Usable fixes and distinct devices per grid cell."""
    xy = with_coordinates(gps)
    return (
        xy.where(usable_fix(F.col("latitude"), F.col("longitude")))
        .groupBy(
            grid_cell(F.col("latitude"), cells_per_degree).alias("cell_lat"),
            grid_cell(F.col("longitude"), cells_per_degree).alias("cell_lon"),
        )
        .agg(F.count(F.lit(1)).alias("fixes"), F.countDistinct("deviceId").alias("devices"))
    )


def gps_fix_quality(gps: DataFrame) -> DataFrame:
    """Per device: fixes, null locations, unreadable locations, 0,0 fixes, good ones."""
    xy = with_coordinates(gps)
    lat, lon, loc = F.col("latitude"), F.col("longitude"), F.col("location")
    unreadable = loc.isNotNull() & (lat.isNull() | lon.isNull())
    zero = (lat == 0.0) & (lon == 0.0)
    return xy.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count_if(loc.isNull()).alias("null_location"),
        F.count_if(unreadable).alias("unreadable"),
        F.count_if(F.coalesce(zero, F.lit(False))).alias("zero_fix"),
        F.count_if(usable_fix(lat, lon)).alias("good"),
    )


def device_latest_position(gps: DataFrame) -> DataFrame:
    """Last known position per device: latest timestamp, then smallest id.

    A single ``min`` over a struct whose leading fields encode the order
    keeps the aggregate mergeable, so a hot device is reduced map-side.
    """
    xy = with_coordinates(gps).where(
        F.col("deviceId").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )
    best = F.min(
        F.struct(
            (-F.unix_micros("timestamp")).alias("neg_micros"),
            F.col("id").isNull().alias("id_missing"),
            F.col("id").alias("id"),
            F.col("timestamp").alias("timestamp"),
            F.col("latitude").alias("latitude"),
            F.col("longitude").alias("longitude"),
            F.col("vehicleType").alias("vehicleType"),
        )
    ).alias("best")
    return xy.groupBy("deviceId").agg(best).select(
        "deviceId", "best.timestamp", "best.latitude", "best.longitude", "best.vehicleType"
    )


def dim_vehicle(vehicle: DataFrame, gps: DataFrame) -> DataFrame:
    """One row per device with its most frequent make, model, year and type.

    ``mode`` keeps one counter per distinct value of a group and merges
    partial results, so a hot device is reduced map-side. Ties go to the
    smallest value.
    """
    v = (
        vehicle.where(F.col("deviceId").isNotNull())
        .groupBy("deviceId")
        .agg(
            F.mode("make", True).alias("make"),
            F.mode("model", True).alias("model"),
            F.mode("year", True).cast("bigint").alias("year"),
            F.count(F.lit(1)).alias("readings"),
        )
    )
    g = (
        gps.where(F.col("deviceId").isNotNull())
        .groupBy("deviceId")
        .agg(F.mode("vehicleType", True).alias("vehicleType"))
    )
    return v.join(g, "deviceId", "full").select(
        "deviceId",
        "make",
        "model",
        "year",
        "vehicleType",
        F.coalesce(F.col("readings"), F.lit(0)).cast("bigint").alias("readings"),
    )


def fact_trip_coverage(fact: DataFrame) -> DataFrame:
    """Per device: fact rows, rows with a GPS location, rows with weather."""
    return fact.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count("gps_location").alias("rows_with_location"),
        F.count("temperature").alias("rows_with_weather"),
    )


def daily_feed_coverage(fact: DataFrame) -> DataFrame:
    """Per UTC day of fact_trip: fact rows, rows with a GPS location, rows with weather."""
    return (
        fact.groupBy(utc_date(F.col("trip_timestamp")).alias("trip_date"))
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.count("gps_location").alias("rows_with_location"),
            F.count("temperature").alias("rows_with_weather"),
        )
    )
