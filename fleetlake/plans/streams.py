"""Streaming jobs over the broker records, each of ``(spark, data_dir)``.

The broker here is the record table ``feed_messages`` in ``data_dir``, read
by the file stream source exactly as a Kafka topic would be. Each job runs
its streams to the end of the available records (``availableNow``) in a
fresh folder under the session's shared checkpoint folder, then returns the
committed result read back from its sink.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.messages import decode_feed, encode_feed
from fleetlake.schemas import FEEDS, GPS_DATA, VEHICLE_DATA, WEATHER_DATA, feed_schema
from fleetlake.session import new_work_dir
from fleetlake.sources.broker import Broker, publish
from fleetlake.sources.tables import is_folder, read_table, table_path
from fleetlake.streaming import ingest, stateful

MESSAGES_TABLE = "feed_messages.parquet"


def record_broker(spark: SparkSession, data_dir: str) -> Broker:
    """The broker record table of ``data_dir``, a file or a folder of files, as a file-backed broker.

    A stream reads folders only, so a single file is picked out of ``data_dir``.
    """
    table = table_path(data_dir, "feed_messages")
    if is_folder(spark, table):
        return Broker.files(table)
    return Broker.files(data_dir, file_glob=MESSAGES_TABLE)


def topic_stream_read(spark: SparkSession, data_dir: str, topic: str = VEHICLE_DATA) -> DataFrame:
    """Every record of ``topic``, streamed from the earliest offset, undecoded."""
    work = new_work_dir(spark, "topic-read")
    cols = ["key", "value", "topic", "partition", "offset", "timestamp"]
    stream = record_broker(spark, data_dir).read_stream(spark, [topic]).select(*cols)
    ingest.start_to_parquet(stream, f"{work}/records", f"{work}/_checkpoints/records").awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{work}/records")


def _ingest_one(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    landing = ingest.Landing(new_work_dir(spark, f"ingest-{feed}"))
    ingest.land_feed(spark, record_broker(spark, data_dir), feed, landing).awaitTermination()
    return ingest.read_landed(spark, landing, feed)


def ingest_vehicle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every vehicle_data record, decoded, in the vehicle landing folder."""
    return _ingest_one(spark, data_dir, VEHICLE_DATA)


def ingest_gps_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every gps_data record, decoded, in the GPS landing folder."""
    return _ingest_one(spark, data_dir, GPS_DATA)


def ingest_weather_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every weather_data record, decoded, in the weather landing folder."""
    return _ingest_one(spark, data_dir, WEATHER_DATA)


def ingest_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three feed streams together and report the rows each landed."""
    landing = ingest.Landing(new_work_dir(spark, "ingest-all"))
    ingest.ingest_all(spark, record_broker(spark, data_dir), landing)
    return ingest.landed_counts(spark, landing)


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records with resends dropped: one per keyed (topic, key, value)."""
    work = new_work_dir(spark, "dedup")
    records = record_broker(spark, data_dir).read_stream(spark, list(FEEDS))
    deduped = stateful.dedup_messages(records)
    ingest.start_to_parquet(deduped, f"{work}/messages", f"{work}/_checkpoints/messages").awaitTermination()
    return spark.read.schema(deduped.schema).parquet(f"{work}/messages")


def _table_or_empty(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The table a stream keeps; its first batch makes it, so a topic without records leaves none."""
    if not spark.catalog.tableExists(table):
        return spark.createDataFrame([], schema)
    return spark.table(table).select(*schema.fieldNames())


def stream_windowed_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute event-time windows of vehicle readings per device."""
    work = new_work_dir(spark, "windowed-speed")
    database = f"fleet_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{work}/_database'")
    table = f"{database}.windowed_speed"
    stateful.start_windowed_speed(
        spark, record_broker(spark, data_dir), table, f"{work}/windowed_speed", f"{work}/_checkpoints/windowed_speed"
    ).awaitTermination()
    return _table_or_empty(spark, table, stateful.WINDOWED_SPEED_SCHEMA)


def stream_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's latest GPS position, upserted from the GPS stream."""
    work = new_work_dir(spark, "device-state")
    database = f"fleet_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{work}/_database'")
    table = f"{database}.device_state"
    stateful.start_device_state(
        spark, record_broker(spark, data_dir), table, f"{work}/device_state", f"{work}/_checkpoints/device_state"
    ).awaitTermination()
    return _table_or_empty(spark, table, stateful.DEVICE_STATE_SCHEMA)


def stream_quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the three topics, routing records that decode to nothing to quarantine."""
    landing = ingest.Landing(new_work_dir(spark, "quarantine-ingest"))
    stateful.ingest_with_quarantine(spark, record_broker(spark, data_dir), landing)
    schema = T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("key_text", T.StringType()),
            T.StructField("value_text", T.StringType()),
        ]
    )
    return spark.read.schema(schema).parquet(landing.folder("_quarantine"))


def stream_arrival_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert per streamed GPS position that reached its current route's destination."""
    work = new_work_dir(spark, "arrival-alerts")
    stateful.start_arrival_alerts(
        spark,
        record_broker(spark, data_dir),
        lambda: read_table(spark, data_dir, "routes"),
        f"{work}/alerts",
        f"{work}/_checkpoints/alerts",
    ).awaitTermination()
    schema = T.StructType(stateful.ARRIVAL_ALERT_SCHEMA.fields + [T.StructField(stateful.BATCH_ID, T.LongType())])
    return spark.read.schema(schema).parquet(f"{work}/alerts").drop(stateful.BATCH_ID)


def stream_fact_trip_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """fact_trip built continuously by stream-to-stream left joins with watermarks."""
    work = new_work_dir(spark, "live-fact")
    live = stateful.live_fact_trip(spark, record_broker(spark, data_dir))
    ingest.start_to_parquet(live, f"{work}/fact_trip", f"{work}/_checkpoints/fact_trip").awaitTermination()
    return spark.read.schema(live.schema).parquet(f"{work}/fact_trip")


def publish_landed(spark: SparkSession, feeds: dict[str, DataFrame], broker: Broker) -> None:
    """Publish landed rows of each feed as keyed JSON messages on its topic."""
    for feed, rows in feeds.items():
        publish(encode_feed(rows, feed), broker)


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landed feeds as messages and return what the broker holds."""
    broker = Broker.files(new_work_dir(spark, "published"))
    publish_landed(spark, {f: read_table(spark, data_dir, f) for f in FEEDS}, broker)
    return broker.read_batch(spark, list(FEEDS)).select(
        "topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def decode_published(messages: DataFrame, feed: str) -> DataFrame:
    """Decode published messages of one feed, as the ingest would."""
    return decode_feed(messages.where(F.col("topic") == feed), feed).select(*feed_schema(feed).fieldNames())
