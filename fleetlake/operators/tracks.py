"""Journey tracks rebuilt from odometry, and what follows from them.

A position is a route's origin plus the running sum of its recorded
displacements in (timestamp, step_id) order; the first position already
includes the first step. Arrival uses the quadrant test against the route's
destination.

All of it rests on one bucketed scan per journey
(:func:`~fleetlake.operators.ordered.ordered_scan`): steps are shuffled once
by ``(route_id, time bucket)``; the route's origin, destination and device
are joined onto the per-bucket carry rows, not onto every step; and later
scans (previous positions, running arrival counts) reuse the same
partitioning. No journey is ever sorted whole in one task, and no step is
joined back to a per-route result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import haversine_km, quadrant_reached, usable_fix
from fleetlake.operators.ordered import DEFAULT_BUCKET_SECONDS, bucket_column, ordered_scan
from fleetlake.operators.profiles import with_coordinates
from fleetlake.session import materialize

#: Fixed arrival point (latitude, longitude) of the single-route journey the
#: feeds were first built for; pass it to ``arrival_flags_fixed``.
SINGLE_ROUTE_DESTINATION = (34.0084, -6.8539)

POSITION_COLUMNS = ("step_id", "route_id", "deviceId", "timestamp", "latitude", "longitude")
_ROUTE_COLUMNS = ("origin_lat", "origin_lon", "dest_lat", "dest_lon", "route_device")


def _track_order():
    return [F.col("timestamp"), F.col("step_id")]


def route_positions(
    steps: DataFrame, routes: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Positions with their route's origin, destination and device attached.

    Keeps the bucket column so follow-up scans reuse the partitioning.
    Steps of routes not in ``routes`` are left out.
    """
    attrs = routes.select(
        "route_id", "origin_lat", "origin_lon", "dest_lat", "dest_lon", F.col("deviceId").alias("route_device")
    )
    scanned = ordered_scan(
        steps,
        by=["route_id"],
        order=_track_order(),
        time_col="timestamp",
        running_sums={
            "sum_lat": F.coalesce(F.col("d_lat"), F.lit(0.0)),
            "sum_lon": F.coalesce(F.col("d_lon"), F.lit(0.0)),
        },
        bucket_seconds=bucket_seconds,
        keep_bucket=True,
        carry_with=lambda carry: carry.join(attrs, "route_id", "inner"),
    )
    return scanned.select(
        "step_id",
        "route_id",
        "deviceId",
        "timestamp",
        (F.col("origin_lat") + F.col("sum_lat")).alias("latitude"),
        (F.col("origin_lon") + F.col("sum_lon")).alias("longitude"),
        *_ROUTE_COLUMNS,
        bucket_column(bucket_seconds),
    )


def _arrived():
    return quadrant_reached(F.col("latitude"), F.col("longitude"), F.col("dest_lat"), F.col("dest_lon"))


def track_positions(
    steps: DataFrame, routes: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """One position per step of a known route: origin plus displacements so far.

    A null displacement counts as 0; a null origin makes the position null.
    Steps recorded twice each count. Steps of unknown routes are left out.
    """
    return route_positions(steps, routes, bucket_seconds).select(*POSITION_COLUMNS)


def arrival_flags(
    steps: DataFrame, routes: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Positions with ``arrived`` by the quadrant test against the route's destination."""
    return route_positions(steps, routes, bucket_seconds).select(*POSITION_COLUMNS, _arrived().alias("arrived"))


def arrival_flags_fixed(positions: DataFrame, dest_lat: float, dest_lon: float) -> DataFrame:
    """Positions with ``arrived`` against one fixed destination point."""
    return positions.withColumn(
        "arrived",
        quadrant_reached(F.col("latitude"), F.col("longitude"), F.lit(dest_lat), F.lit(dest_lon)),
    )


def _with_arrival_counts(steps: DataFrame, routes: DataFrame, bucket_seconds: int) -> DataFrame:
    """Positions with running counts: arrivals so far and positions so far."""
    positions = materialize(route_positions(steps, routes, bucket_seconds).withColumn("arrived", _arrived()))
    return ordered_scan(
        positions,
        by=["route_id"],
        order=_track_order(),
        time_col="timestamp",
        running_sums={
            "arrivals": F.col("arrived").cast("bigint"),
            "seen": F.lit(1).cast("bigint"),
        },
        bucket_seconds=bucket_seconds,
    )


def trip_until_arrival(
    steps: DataFrame, routes: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Each route's positions strictly before its first arrival (all if none)."""
    counted = _with_arrival_counts(steps, routes, bucket_seconds)
    return counted.where(F.col("arrivals") == 0).select(*POSITION_COLUMNS)


def first_arrival(
    steps: DataFrame, routes: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Per arriving route: first arrived step, its time and place, steps before it."""
    counted = _with_arrival_counts(steps, routes, bucket_seconds)
    return counted.where(F.col("arrived") & (F.col("arrivals") == 1)).select(
        "route_id",
        "deviceId",
        "step_id",
        F.col("timestamp").alias("arrived_at"),
        "latitude",
        "longitude",
        (F.col("seen") - 1).alias("steps_before"),
    )


def arrival_estimates(
    steps: DataFrame,
    routes: DataFrame,
    tick_seconds: float = 30.0,
    usual_kmh: float = 60.0,
    trust_seconds: float = 10.0,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """When each vehicle on its way will arrive, from what is known at each position: ``step_id``, ``route_id``, ``timestamp``, ``expected_arrival``.

    The distance still to go is divided by the speed at which the vehicle has come nearer to its
    destination so far; ``trust_seconds`` at ``usual_kmh`` count with it, as the first steps say little. The first step took
    ``tick_seconds``. Null if the vehicle has only moved away. Routes without an origin or destination, and those that
    start where the arrival test already passes, are left out.
    """
    ends = ["origin_lat", "origin_lon", "dest_lat", "dest_lon"]
    starts_there = quadrant_reached(*[F.col(c) for c in ends])
    ahead = _with_arrival_counts(steps, routes.dropna(subset=ends).where(~starts_there), bucket_seconds).where("arrivals = 0")
    began = steps.groupBy("route_id").agg(F.min("timestamp").alias("began"))
    start_km = haversine_km(*[F.col(c) for c in ends])
    left_km = haversine_km(F.col("latitude"), F.col("longitude"), F.col("dest_lat"), F.col("dest_lon"))
    driven = (F.unix_micros("timestamp") - F.unix_micros("began")) / 1e6 + tick_seconds + trust_seconds
    nearer = start_km - F.col("left_km") + usual_kmh * trust_seconds / 3600
    # Slower than a metre an hour counts as that.
    seconds = F.col("left_km") / F.greatest(nearer / driven, F.lit(0.001 / 3600))
    expected = F.timestamp_micros(F.unix_micros("timestamp") + (seconds * 1e6).cast("long"))
    timed = ahead.withColumn("left_km", left_km).join(began, "route_id")
    return timed.select("step_id", "route_id", "timestamp", F.when(nearer > 0, expected).alias("expected_arrival"))


def arrival_delays(
    plans: DataFrame, steps: DataFrame, routes: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Per planned and driven route: when it should arrive, when it did, and the seconds between (negative: early).

    The plan issued last counts, even if it withdraws the arrival time. A route
    whose origin already passes the arrival test has no arrival time, as the
    test cannot tell one there.
    """
    latest = F.max(F.struct("issued_at", "plan_id", "planned_arrival"))
    planned = plans.groupBy("route_id").agg(latest.alias("plan")).select("route_id", "plan.planned_arrival")
    starts_there = quadrant_reached(F.col("origin_lat"), F.col("origin_lon"), F.col("dest_lat"), F.col("dest_lon"))
    driven = routes.join(planned, "route_id").join(steps.select("route_id").distinct(), "route_id", "left_semi")
    arrivals = first_arrival(steps, routes, bucket_seconds).select("route_id", F.col("arrived_at").alias("first_at"))
    arrived_at = F.when(~F.coalesce(starts_there, F.lit(False)), F.col("first_at"))
    delay = F.unix_micros("arrived_at") - F.unix_micros("planned_arrival")
    timed = driven.join(arrivals, "route_id", "left").withColumn("arrived_at", arrived_at)
    return timed.select("route_id", "deviceId", "planned_arrival", "arrived_at", (delay / 1e6).alias("delay_s"))


def trip_distance(
    steps: DataFrame, routes: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Per route: positions and great-circle km from the origin through each position."""
    positions = materialize(route_positions(steps, routes, bucket_seconds))
    scanned = ordered_scan(
        positions,
        by=["route_id"],
        order=_track_order(),
        time_col="timestamp",
        previous={"prev": F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))},
        bucket_seconds=bucket_seconds,
    )
    first_leg = F.col("prev").isNull()
    legs = scanned.select(
        "route_id",
        "route_device",
        (F.col("origin_lat").isNull() | F.col("origin_lon").isNull()).cast("int").alias("no_origin"),
        haversine_km(
            F.when(first_leg, F.col("origin_lat")).otherwise(F.col("prev.lat")),
            F.when(first_leg, F.col("origin_lon")).otherwise(F.col("prev.lon")),
            F.col("latitude"),
            F.col("longitude"),
        ).alias("km"),
    )
    per_route = legs.groupBy("route_id", "route_device").agg(
        F.count(F.lit(1)).alias("steps"),
        F.sum("km").alias("km"),
        F.max("no_origin").alias("no_origin"),
    )
    return per_route.select(
        "route_id",
        F.col("route_device").alias("deviceId"),
        "steps",
        F.when(F.col("no_origin") == 1, F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.col("km"), F.lit(0.0)))
        .alias("distance_km"),
    )


def route_progress(
    steps: DataFrame, routes: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Per position: km still to go to the destination, and the origin's km to it."""
    return route_positions(steps, routes, bucket_seconds).select(
        "step_id",
        "route_id",
        "timestamp",
        haversine_km(F.col("latitude"), F.col("longitude"), F.col("dest_lat"), F.col("dest_lon")).alias("remaining_km"),
        haversine_km(F.col("origin_lat"), F.col("origin_lon"), F.col("dest_lat"), F.col("dest_lon")).alias("start_km"),
    )


def track_vs_gps_drift(
    steps: DataFrame, routes: DataFrame, gps: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Per route: matched (position, GPS fix) pairs at the same instant and their km apart."""
    positions = route_positions(steps, routes, bucket_seconds)
    fixes = with_coordinates(gps).where(
        usable_fix(F.col("latitude"), F.col("longitude"))
    ).select(
        F.col("deviceId").alias("g_device"),
        F.col("timestamp").alias("g_ts"),
        F.col("latitude").alias("g_lat"),
        F.col("longitude").alias("g_lon"),
    )
    cond = (
        (F.col("deviceId") == F.col("g_device"))
        & (F.col("timestamp") == F.col("g_ts"))
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )
    pairs = positions.join(fixes, cond, "left").withColumn(
        "km",
        F.when(
            F.col("g_device").isNotNull(),
            haversine_km(F.col("latitude"), F.col("longitude"), F.col("g_lat"), F.col("g_lon")),
        ),
    )
    return pairs.groupBy("route_id", "route_device").agg(
        F.count("km").alias("matched_pairs"),
        F.avg("km").alias("mean_km"),
        F.max("km").alias("max_km"),
    ).select("route_id", F.col("route_device").alias("deviceId"), "matched_pairs", "mean_km", "max_km")
