"""Driving segments: a device's readings split wherever it goes silent.

A reading opens a new segment when it comes more than ``gap`` after the
device's previous reading; equal timestamps share a segment. Segments are
numbered per time bucket (:mod:`fleetlake.operators.runs`), so a device that sends a
third of all readings is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import haversine_km, usable_fix
from fleetlake.functions.timeparts import seconds_between, utc_date
from fleetlake.operators.asof import asof_join
from fleetlake.operators.ordered import DEFAULT_BUCKET_SECONDS, bucket_column, ordered_scan
from fleetlake.operators.profiles import normalised_condition, with_coordinates
from fleetlake.operators.runs import number_runs, within_gap
from fleetlake.operators.staging import is_moving, stg_weather
from fleetlake.session import materialize

DEFAULT_GAP_SECONDS = 300


def label_segments(
    vehicle: DataFrame,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Vehicle readings with a non-null device and time, each with ``segment_no``."""
    rows = vehicle.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    return number_runs(
        rows, ["deviceId"], "timestamp", within_gap("timestamp", gap_seconds), bucket_seconds=bucket_seconds, run="segment_no"
    )


def trip_segments(
    vehicle: DataFrame,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """One row per segment: device, number from 1, first and last time, readings."""
    return (
        label_segments(vehicle, gap_seconds, bucket_seconds)
        .groupBy("deviceId", "segment_no")
        .agg(
            F.min("timestamp").alias("start_ts"),
            F.max("timestamp").alias("end_ts"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def fixes_in_segments(fixes: DataFrame, segments: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The fixes that fall into a segment of their device, with ``seg``: its ``start_ts``, ``segment_no`` and ``end_ts``.

    Keeps the time bucket and the partitioning by device and bucket. Fixes must have a device and time.
    """
    placed = asof_join(
        fixes,
        segments.select("deviceId", "start_ts", "end_ts", "segment_no"),
        by=["deviceId"],
        left_time="timestamp",
        right_time="start_ts",
        tiebreak=["segment_no"],
        payload=["end_ts"],
        bucket_seconds=bucket_seconds,
        match_col="seg",
        keep_bucket=True,
        left_keys_present=True,
    )
    return placed.where(F.col("seg").isNotNull() & (F.col("timestamp") <= F.col("seg.end_ts")))


def trip_summary(
    vehicle: DataFrame,
    gps: DataFrame,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Per segment: duration, moving speed, and km between its consecutive GPS fixes.

    GPS fixes are placed in segments by an as-of join on the segment start
    (segments of a device never overlap) and kept when not after its end.
    Consecutive fixes of a segment, in (timestamp, id) order, are paired by
    the bucketed scan. The segment table, one row per segment, is read by two
    later steps, so it is materialised once in the shared checkpoint folder.
    """
    labelled = label_segments(vehicle, gap_seconds, bucket_seconds)
    moving = is_moving(F.col("speed"))
    segments = materialize(
        labelled.groupBy("deviceId", "segment_no").agg(
            F.min("timestamp").alias("start_ts"),
            F.max("timestamp").alias("end_ts"),
            F.avg(F.when(moving, F.col("speed"))).alias("avg_speed"),
            F.max(F.when(moving, F.col("speed"))).alias("max_speed"),
        )
    )
    fixes = with_coordinates(gps).where(
        F.col("deviceId").isNotNull()
        & F.col("timestamp").isNotNull()
        & usable_fix(F.col("latitude"), F.col("longitude"))
    ).select("deviceId", "timestamp", "id", "latitude", "longitude")
    placed = fixes_in_segments(fixes, segments, bucket_seconds)
    placed = materialize(
        placed.select(
            "deviceId",
            F.col("seg.segment_no").alias("segment_no"),
            "timestamp",
            "id",
            "latitude",
            "longitude",
            bucket_column(bucket_seconds),
        )
    )
    # Fixes are ordered per device; a leg joins two fixes of the same segment.
    # Segments of a device never interleave in time, so the previous fix of a
    # segment's fix is the device's previous fix whenever they share a segment.
    legs = ordered_scan(
        placed,
        by=["deviceId"],
        order=[F.col("timestamp"), F.col("segment_no"), F.col("id").isNull(), F.col("id")],
        time_col="timestamp",
        previous={
            "prev": F.struct(
                F.col("segment_no").alias("seg"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
            )
        },
        bucket_seconds=bucket_seconds,
    ).select(
        "deviceId",
        "segment_no",
        F.when(
            F.col("prev.seg") == F.col("segment_no"),
            haversine_km(F.col("prev.lat"), F.col("prev.lon"), F.col("latitude"), F.col("longitude")),
        ).alias("km"),
    )
    km = legs.groupBy("deviceId", "segment_no").agg(F.sum("km").alias("gps_km"))
    return segments.join(km, ["deviceId", "segment_no"], "left").select(
        "deviceId",
        "segment_no",
        seconds_between(F.col("end_ts"), F.col("start_ts")).alias("duration_s"),
        "avg_speed",
        "max_speed",
        F.coalesce(F.col("gps_km"), F.lit(0.0)).alias("gps_km"),
    )


def trip_weather_exposure(
    vehicle: DataFrame,
    weather: DataFrame,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Minutes driven in each weather condition, per driving segment.

    Every instant at which a device reports a moving reading lasts until the segment's next reading,
    moving or not; the last one lasts no time. Its condition is that of the device's weather at the same
    instant (the smallest, if several; null without any). Result: ``deviceId``, ``segment_no``, ``condition``, ``minutes``.
    """
    at = ["deviceId", "timestamp"]
    ticks = vehicle.dropna(subset=at).groupBy(*at).agg(F.coalesce(F.max(is_moving(F.col("speed"))), F.lit(False)).alias("moving"))
    skies = stg_weather(weather).groupBy(*at).agg(F.min(normalised_condition(F.col("weatherCondition"))).alias("condition"))
    goes_on = within_gap("timestamp", gap_seconds)
    scanned = number_runs(
        ticks.join(skies, at, "left"),
        ["deviceId"],
        "timestamp",
        goes_on,
        columns=["moving", "condition"],
        previous="last",
        bucket_seconds=bucket_seconds,
        run="segment_no",
    )
    last, row = F.col("last"), F.struct("timestamp")
    since = F.unix_micros("timestamp") - F.unix_micros(last["timestamp"])
    own = F.when(F.col("moving"), F.struct("condition", F.lit(0).cast("long").alias("micros")))
    before = F.when(last["moving"] & goes_on(last, row), F.struct(last["condition"].alias("condition"), since.alias("micros")))
    spent = scanned.select("deviceId", "segment_no", F.explode(F.array_compact(F.array(own, before))).alias("s"))
    return spent.groupBy("deviceId", "segment_no", "s.condition").agg((F.sum("s.micros") / 60e6).alias("minutes"))


def device_daily_distance(gps: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per device and UTC day: usable fixes and km between consecutive fixes.

    Fixes with a null device, time or coordinate, or at 0.0, 0.0, are left
    out. Consecutive fixes of a device, in (timestamp, id) order with null
    ids last, form legs; a leg counts on the day of its later fix. The
    previous fix comes from the bucketed scan, so a device sending a third of
    all fixes is still spread over many tasks.
    """
    fixes = with_coordinates(gps).where(
        F.col("deviceId").isNotNull()
        & F.col("timestamp").isNotNull()
        & usable_fix(F.col("latitude"), F.col("longitude"))
    ).select("deviceId", "timestamp", "id", "latitude", "longitude")
    legs = ordered_scan(
        fixes,
        by=["deviceId"],
        order=[F.col("timestamp"), F.col("id").isNull(), F.col("id")],
        time_col="timestamp",
        previous={"prev": F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))},
        bucket_seconds=bucket_seconds,
    )
    return legs.groupBy("deviceId", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("fixes"),
        F.coalesce(
            F.sum(haversine_km(F.col("prev.lat"), F.col("prev.lon"), F.col("latitude"), F.col("longitude"))),
            F.lit(0.0),
        ).alias("km"),
    )


def feed_gap_runs(fact: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per device: fact rows, rows without GPS or weather, and the longest such runs.

    Rows with a device and time are ordered by (trip_timestamp, vehicle_id,
    nulls last). A running count of rows that have GPS numbers the islands;
    rows without GPS that share a number form one run, and one grouped count
    per device, feed and run gives totals and lengths. The same for
    weather. Devices with no gap get 0.
    """
    rows = fact.where(F.col("deviceId").isNotNull() & F.col("trip_timestamp").isNotNull()).select(
        "deviceId",
        "trip_timestamp",
        "vehicle_id",
        F.col("gps_location").isNotNull().alias("has_gps"),
        F.col("temperature").isNotNull().alias("has_weather"),
    )
    scanned = ordered_scan(
        rows,
        by=["deviceId"],
        order=[F.col("trip_timestamp"), F.col("vehicle_id").isNull(), F.col("vehicle_id")],
        time_col="trip_timestamp",
        running_sums={
            "gps_island": F.col("has_gps").cast("bigint"),
            "weather_island": F.col("has_weather").cast("bigint"),
        },
        bucket_seconds=bucket_seconds,
    )

    def part(feed: str) -> Column:
        gap = ~F.col(f"has_{feed}")
        return F.struct(F.lit(feed).alias("feed"), F.when(gap, F.col(f"{feed}_island")).alias("island"), gap.cast("bigint").alias("gap"))

    runs = (
        scanned.select("deviceId", F.explode(F.array(part("gps"), part("weather"))).alias("part"))
        .groupBy("deviceId", "part.feed", "part.island")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("part.gap").alias("gaps"))
    )
    gps, weather = F.col("feed") == "gps", F.col("feed") == "weather"
    return runs.groupBy("deviceId").agg(
        F.sum(F.when(gps, F.col("rows"))).alias("fact_rows"),
        F.sum(F.when(gps, F.col("gaps"))).alias("rows_without_gps"),
        F.max(F.when(gps, F.col("gaps"))).alias("longest_gps_gap"),
        F.sum(F.when(weather, F.col("gaps"))).alias("rows_without_weather"),
        F.max(F.when(weather, F.col("gaps"))).alias("longest_weather_gap"),
    )
