"""Streaming jobs beyond the plain ingest: dedup, windows, state, alerts.

Results go to Parquet folders or tables, each with its own checkpoint, so a
restart resumes where it stopped and counts nothing twice. Aggregating jobs
run in update mode:

* windowed speeds, whose keys grow with time, are upserted into a table
  partitioned by the window's UTC day, rewriting only the days a
  micro-batch touches (``start_changes`` with ``latest_per_key`` is the
  lighter alternative: a change folder resolved on read);
* device state, one row per device, is upserted into a table per
  micro-batch: a new snapshot version is written and the table repointed.

A sink folder given to these jobs belongs to its stream: the stream writes
one subfolder per micro-batch and, when Spark replays a batch after a
failure, rewrites that batch's own subfolder. Nothing else in the folder is
touched, so give each stream a folder of its own.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.geo import coordinates, quadrant_reached
from fleetlake.functions.timeparts import utc_date
from fleetlake.functions.messages import all_null, decode_feed
from fleetlake.operators.asof import asof_join
from fleetlake.operators.quality import decode_records
from fleetlake.operators.staging import is_moving
from fleetlake.schemas import FEEDS, GPS_DATA, VEHICLE_DATA, feed_schema
from fleetlake.sources.broker import Broker
from fleetlake.session import dynamic_partition_overwrite
from fleetlake.streaming.ingest import Landing, feed_stream, run_queries, start_to_parquet

BATCH_ID = "batch_id"


def dedup_messages(records: DataFrame, retention: str | None = None) -> DataFrame:
    """One record per distinct keyed ``(topic, key, value)``; unkeyed ones all kept.

    The dedup state holds ``(topic, key, sha-256 of value)`` only, not the
    values. By default it has no time limit: a resend is dropped however
    late. ``retention`` (for example ``"7 days"``, the broker's own
    retention) instead forgets a message that long after the latest broker
    time seen, bounding the state; a resend later than that passes again.
    """
    keyed = records.where(F.col("key").isNotNull() & F.col("value").isNotNull()).withColumn(
        "_value_hash", F.sha2(F.col("value"), 256)
    )
    if retention is None:
        keyed = keyed.dropDuplicates(["topic", "key", "_value_hash"])
    else:
        keyed = keyed.withWatermark("timestamp", retention).dropDuplicatesWithinWatermark(
            ["topic", "key", "_value_hash"]
        )
    keyed = keyed.select("topic", "key", "value")
    unkeyed = records.where(F.col("key").isNull() | F.col("value").isNull()).select("topic", "key", "value")
    return keyed.unionByName(unkeyed)


def _batch_writer(folder: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/{BATCH_ID}={batch_id}")

    return write


def start_changes(
    frame: DataFrame, folder: str, checkpoint: str, output_mode: str = "update", available_now: bool = True
) -> StreamingQuery:
    """Write each micro-batch of ``frame`` to ``folder/batch_id=<id>``."""
    writer = (
        frame.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(folder))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_per_key(spark: SparkSession, folder: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Resolve a change folder to the newest row of each key."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_ID, T.LongType())])
    changes = spark.read.schema(full).parquet(folder)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH_ID)).alias("_row")
    )
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def windowed_speed(vehicle: DataFrame, window: str = "5 minutes", lateness: str | None = None) -> DataFrame:
    """Per device and tumbling event-time window: readings, moving, mean and max speed.

    By default there is no watermark: late records still update their
    window, as the batch refresh would count them, and the state keeps every
    window. ``lateness`` (for example ``"2 days"``) sets a watermark instead,
    so state for windows older than that is dropped along with records that
    arrive later still.
    """
    rows = vehicle.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    if lateness is not None:
        rows = rows.withWatermark("timestamp", lateness)
    moving = is_moving(F.col("speed"))
    return rows.groupBy("deviceId", F.window("timestamp", window).alias("w")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(moving).alias("moving"),
        F.avg(F.when(moving, F.col("speed"))).alias("avg_speed"),
        F.max(F.when(moving, F.col("speed"))).alias("max_speed"),
    ).select(
        "deviceId",
        F.col("w.start").alias("window_start"),
        "readings",
        "moving",
        "avg_speed",
        "max_speed",
    )


WINDOWED_SPEED_SCHEMA = T.StructType(
    [
        T.StructField("deviceId", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("readings", T.LongType()),
        T.StructField("moving", T.LongType()),
        T.StructField("avg_speed", T.DoubleType()),
        T.StructField("max_speed", T.DoubleType()),
    ]
)


def upsert_partitions(
    spark: SparkSession,
    table: str,
    location: str,
    updates: DataFrame,
    keys: list[str],
    partition_col: str,
) -> None:
    """Upsert ``updates`` into a table partitioned by ``partition_col``.

    Only the partitions the updates fall in are rewritten: their current rows
    minus the updated keys, plus the updates. Partitions are replaced only
    after all merged rows have been written beside them, so the write can read
    the table it replaces. Replaying the same updates gives the same table.
    The touched partition values are a short list (the days a micro-batch
    touches), collected to build the filter.
    """
    if not spark.catalog.tableExists(table):
        spark.sql(
            f"CREATE TABLE {table} ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in updates.schema)}) "
            f"USING parquet PARTITIONED BY ({partition_col}) LOCATION '{location}'"
        )
    touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
    if not touched:
        return
    current = spark.table(table)
    in_touched = F.col(partition_col).isin([t for t in touched if t is not None])
    if None in touched:
        in_touched = in_touched | F.col(partition_col).isNull()
    kept = current.where(in_touched).join(updates.select(*keys), keys, "left_anti")
    merged = kept.unionByName(updates.select(*current.columns))
    with dynamic_partition_overwrite(spark):
        merged.hint("rebalance", partition_col).write.insertInto(table, overwrite=True)


@contextlib.contextmanager
def kept_batch(batch: DataFrame) -> Iterator[DataFrame]:
    """``batch`` computed once for all reads within the block, then released."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def start_windowed_speed(
    spark: SparkSession,
    broker: Broker,
    table: str,
    location: str,
    checkpoint: str,
    window: str = "5 minutes",
    lateness: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``table`` holding the windowed speeds, upserted per micro-batch.

    The table is partitioned by ``window_date``, the UTC day of the window;
    each micro-batch rewrites only the days its updated windows fall in.
    """
    windows = windowed_speed(feed_stream(spark, broker, VEHICLE_DATA), window, lateness).withColumn(
        "window_date", utc_date(F.col("window_start"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        with kept_batch(batch) as updates:
            upsert_partitions(spark, table, location, updates, ["deviceId", "window_start"], "window_date")

    writer = windows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def gps_positions(records: DataFrame) -> DataFrame:
    """GPS records decoded with coordinates; ``partition`` and ``offset`` kept."""
    decoded = decode_feed(records, GPS_DATA, keep=("partition", "offset"))
    xy = coordinates(F.col("location"))
    return decoded.withColumn("latitude", xy["latitude"]).withColumn("longitude", xy["longitude"])


def device_state(records: DataFrame) -> DataFrame:
    """Latest position per device, whatever order records arrive in.

    The state is one struct per device, kept as the greatest
    ``(timestamp, partition, offset)``, so a late record never replaces a
    newer position.
    """
    gps = gps_positions(records).where(
        F.col("deviceId").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )
    best = F.max(
        F.struct(
            F.col("timestamp").alias("timestamp"),
            F.col("partition").alias("partition"),
            F.col("offset").alias("offset"),
            F.col("latitude").alias("latitude"),
            F.col("longitude").alias("longitude"),
            F.col("vehicleType").alias("vehicleType"),
        )
    ).alias("s")
    return gps.groupBy("deviceId").agg(best).select(
        "deviceId", "s.timestamp", "s.latitude", "s.longitude", "s.vehicleType"
    )


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id Spark keeps in a stream's checkpoint: the same after a restart, another with a new checkpoint."""
    return spark.read.schema("id string").json(f"{checkpoint}/metadata").first()["id"]


def upsert_snapshot(
    spark: SparkSession,
    table: str,
    root: str,
    updates: DataFrame,
    keys: list[str],
    stream: str,
    batch_id: int,
) -> None:
    """Upsert ``updates`` into ``table`` by ``keys``: changed keys replaced, new ones added.

    The new contents go to a version folder named for the stream and batch,
    and the table is then pointed at it, so readers see the old or the new
    snapshot. A replayed batch finds the table already at its version and does
    nothing; the first batch of another stream is never taken for a replay.
    Each batch rewrites one row per key, so keep this for key sets of bounded
    size, such as one row per device.
    """
    location = f"{root.rstrip('/')}/v-{stream}-{batch_id:012d}"
    if spark.catalog.tableExists(table):
        current_location = (
            spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
            .where(F.col("col_name") == "Location")
            .select("data_type")
            .first()[0]
        )
        if current_location.rstrip("/").endswith(location.rsplit("/", 1)[-1]):
            return
        current = spark.table(table)
        kept = current.join(updates.select(*keys), keys, "left_anti")
        kept.unionByName(updates.select(*current.columns)).write.mode("overwrite").parquet(location)
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    else:
        updates.write.mode("overwrite").parquet(location)
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")


def start_device_state(
    spark: SparkSession,
    broker: Broker,
    table: str,
    root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``table`` holding each device's latest position, upserted per micro-batch."""
    changed = device_state(broker.read_stream(spark, [GPS_DATA]))

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_snapshot(spark, table, root, batch, ["deviceId"], stream_id(spark, checkpoint), batch_id)

    writer = changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


DEVICE_STATE_SCHEMA = T.StructType(
    [
        T.StructField("deviceId", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("vehicleType", T.StringType()),
    ]
)


def current_route_arrivals(positions: DataFrame, routes: DataFrame) -> DataFrame:
    """Positions that reached the destination of the device's current route.

    The current route is the device's route with the latest non-null
    ``depart_at`` at or before the position (ties to the greatest route_id),
    found by the bucketed as-of join, never by pairing every position with
    every route of a device.
    """
    planned = routes.where(F.col("depart_at").isNotNull()).select(
        "deviceId", "depart_at", "route_id", "dest_lat", "dest_lon"
    )
    matched = asof_join(
        positions.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()),
        planned,
        by=["deviceId"],
        left_time="timestamp",
        right_time="depart_at",
        tiebreak=["route_id"],
        payload=["dest_lat", "dest_lon"],
        match_col="route",
        left_keys_present=True,
    )
    return matched.where(
        F.col("route").isNotNull()
        & quadrant_reached(
            F.col("latitude"), F.col("longitude"), F.col("route.dest_lat"), F.col("route.dest_lon")
        )
    ).select(
        "partition",
        "offset",
        "deviceId",
        "timestamp",
        F.col("route.route_id").alias("route_id"),
        "latitude",
        "longitude",
    )


def start_arrival_alerts(
    spark: SparkSession,
    broker: Broker,
    routes_loader: Callable[[], DataFrame],
    folder: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream GPS records and append arrival alerts per micro-batch.

    Each micro-batch is joined with the routes as they are when it runs
    (``routes_loader`` re-reads them), so newly planned routes count.
    """
    positions = gps_positions(broker.read_stream(spark, [GPS_DATA]))

    def write(batch: DataFrame, batch_id: int) -> None:
        with kept_batch(batch) as found:
            alerts = current_route_arrivals(found, routes_loader())
            alerts.write.mode("overwrite").parquet(f"{folder}/{BATCH_ID}={batch_id}")

    writer = positions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


ARRIVAL_ALERT_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("deviceId", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("route_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)


def quarantine_frames(spark: SparkSession, broker: Broker) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Malformed records of all feeds, and each feed's well-formed decoded rows.

    The quarantine stream reads the three topics from one source and decodes
    each record once with its own topic's schema.
    """
    bad = decode_records(broker.read_stream(spark, list(FEEDS))).where("malformed").select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
    )
    good: dict[str, DataFrame] = {}
    for feed in FEEDS:
        names = feed_schema(feed).fieldNames()
        good[feed] = feed_stream(spark, broker, feed).where(~all_null(names))
    return bad, good


def ingest_with_quarantine(
    spark: SparkSession, broker: Broker, landing: Landing, available_now: bool = True
) -> dict[str, StreamingQuery]:
    """Land well-formed records per feed; route malformed ones to ``_quarantine``."""
    bad, good = quarantine_frames(spark, broker)
    frames = {"_quarantine": (bad, landing.folder("_quarantine"), landing.checkpoint("_quarantine"))}
    for feed, frame in good.items():
        frames[feed] = (frame, landing.folder(feed), landing.checkpoint(feed))
    return run_queries(spark, frames, available_now)


def live_fact_trip(spark: SparkSession, broker: Broker, delay: str = "10 minutes") -> DataFrame:
    """fact_trip as a stream: chained stream-to-stream left joins.

    Each side is watermarked on its event time; a vehicle reading without a
    GPS or weather match is emitted once the watermark passes its time.
    Records later than ``delay`` behind the watermark are dropped by the
    stream; the batch refresh keeps them. Readings without an event time match
    nothing and pass at once.
    """
    moving = feed_stream(spark, broker, VEHICLE_DATA).where(is_moving(F.col("speed")))
    vehicle = moving.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", delay).alias("v")
    gps = (
        feed_stream(spark, broker, GPS_DATA)
        .where(F.col("timestamp").isNotNull())
        .select(
            F.col("deviceId").alias("g_device"),
            F.col("timestamp").alias("g_ts"),
            F.col("location").alias("gps_location"),
        )
        .withWatermark("g_ts", delay)
    )
    weather = (
        feed_stream(spark, broker, "weather_data")
        .where(F.col("temperature").isNotNull() & F.col("timestamp").isNotNull())
        .select(
            F.col("deviceId").alias("w_device"),
            F.col("timestamp").alias("w_ts"),
            F.col("location").alias("weather_location"),
            "temperature",
            "weatherCondition",
            "precipitation",
            "humidity",
            "windSpeed",
        )
        .withWatermark("w_ts", delay)
    )
    joined = vehicle.join(
        gps,
        (F.col("v.deviceId") == F.col("g_device")) & (F.col("v.timestamp") == F.col("g_ts")),
        "leftOuter",
    ).join(
        weather,
        (F.col("v.deviceId") == F.col("w_device")) & (F.col("v.timestamp") == F.col("w_ts")),
        "leftOuter",
    )
    matched = joined.select(
        F.col("v.id").alias("vehicle_id"),
        F.col("v.deviceId").alias("deviceId"),
        F.col("v.timestamp").alias("trip_timestamp"),
        F.col("v.speed").alias("vehicle_speed"),
        F.col("v.direction").alias("vehicle_direction"),
        F.col("v.make").alias("vehicle_make"),
        F.col("v.model").alias("vehicle_model"),
        F.col("v.year").cast("bigint").alias("vehicle_year"),
        "gps_location",
        "weather_location",
        "temperature",
        "weatherCondition",
        "precipitation",
        "humidity",
        "windSpeed",
    )
    untimed = moving.where(F.col("timestamp").isNull()).select(
        F.col("id").alias("vehicle_id"),
        "deviceId",
        F.col("timestamp").alias("trip_timestamp"),
        F.col("speed").alias("vehicle_speed"),
        F.col("direction").alias("vehicle_direction"),
        F.col("make").alias("vehicle_make"),
        F.col("model").alias("vehicle_model"),
        F.col("year").cast("bigint").alias("vehicle_year"),
    )
    return matched.unionByName(untimed, allowMissingColumns=True)


__all__ = [
    "dedup_messages",
    "windowed_speed",
    "device_state",
    "current_route_arrivals",
    "start_arrival_alerts",
    "ingest_with_quarantine",
    "live_fact_trip",
    "start_changes",
    "start_windowed_speed",
    "upsert_partitions",
    "start_device_state",
    "upsert_snapshot",
    "latest_per_key",
    "start_to_parquet",
]
