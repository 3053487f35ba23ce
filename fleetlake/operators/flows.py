"""How many trips go from where to where, published only where enough vehicles make them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import grid_cell
from fleetlake.operators.ordered import DEFAULT_BUCKET_SECONDS
from fleetlake.operators.places import usable_fixes
from fleetlake.operators.segments import DEFAULT_GAP_SECONDS, fixes_in_segments, trip_segments
from fleetlake.session import materialize

CELLS = ("from_lat", "from_lon", "to_lat", "to_lon")


def trip_flows(
    vehicle: DataFrame,
    gps: DataFrame,
    sizes: tuple[int, ...] = (1, 5, 10, 50),
    least_devices: int = 5,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Trips between grid cells: ``size``, the cells, ``trips``, ``devices`` and ``avg_minutes``.

    A trip is a driving segment with a GPS fix; it goes from its first fix to its last. Cells are ``sizes`` tenths
    of a degree wide. A group of trips with the same two cells is published if at least ``least_devices``
    devices made them. The trips of smaller groups are grouped again by the next size, and after the last
    one they are withheld, so every trip counts at most once.
    """
    segments = trip_segments(vehicle, gap_seconds, bucket_seconds)
    place = ("latitude", "longitude")
    ends = fixes_in_segments(usable_fixes(gps), segments, bucket_seconds).groupBy("deviceId", "seg").agg(
        F.min(F.struct("timestamp", *place)).alias("first"), F.min(F.struct(-F.unix_micros("timestamp"), *place)).alias("last")
    )
    points = [grid_cell(F.col(f"{end}.{axis}")).alias(cell) for cell, (end, axis) in zip(CELLS, [(e, a) for e in ("first", "last") for a in place])]
    took = F.unix_micros("seg.end_ts") - F.unix_micros("seg.start_ts")
    # Only devices and cells matter from here on.
    rest = materialize(ends.select("deviceId", *points, took.alias("micros")).groupBy("deviceId", *CELLS).agg(F.count(F.lit(1)).alias("trips"), F.sum("micros").alias("micros")))
    published = []
    for size in sizes:
        wide = [F.floor(F.col(c) / size).alias(f"wide_{c}") for c in CELLS]
        keys = [f"wide_{c}" for c in CELLS]
        placed = rest.select("*", *wide)
        per_device = placed.groupBy("deviceId", *keys).agg(F.sum("trips").alias("trips"), F.sum("micros").alias("micros"))
        groups = per_device.groupBy(*keys).agg(F.sum("trips").alias("trips"), F.count(F.lit(1)).alias("devices"), F.sum("micros").alias("micros"))
        groups = materialize(groups)
        enough = F.col("devices") >= least_devices
        cells = [F.col(k).alias(c) for k, c in zip(keys, CELLS)]
        published.append(groups.where(enough).select(F.lit(size).alias("size"), *cells, "trips", "devices", (F.col("micros") / F.col("trips") / 60e6).alias("avg_minutes")))
        rest = placed.join(groups.where(~enough).select(*keys), keys, "left_semi").select(*rest.columns)
    return reduce(DataFrame.union, published)
