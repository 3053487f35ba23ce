"""The message broker as a Spark source and sink.

Records have the columns a Kafka source returns: ``key, value, topic,
partition, offset, timestamp, timestampType``. A :class:`Broker` is either a
Kafka cluster (``format("kafka")``, ``subscribe``, earliest offsets on first
start) or a folder of record files with those columns, which the file
source reads as a stream in the same way. Both give the same frames, so the
ingest is written once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.schemas import MESSAGE_SCHEMA


class PublishError(ValueError):
    """A publish call without a destination, topic or record."""


@dataclass(frozen=True)
class Broker:
    """Where broker records live.

    Use :meth:`kafka` for a Kafka cluster or :meth:`files` for a folder of
    record files (Parquet by default). ``file_glob`` narrows the files read
    from the folder.
    """

    kind: str
    location: str
    options: dict[str, str] = field(default_factory=dict)
    file_format: str = "parquet"
    file_glob: str | None = None

    @classmethod
    def kafka(cls, bootstrap_servers: str, **options: str) -> Broker:
        return cls("kafka", bootstrap_servers, dict(options))

    @classmethod
    def files(cls, folder: str, file_glob: str | None = None, file_format: str = "parquet", **options: str) -> Broker:
        return cls("files", folder, dict(options), file_format, file_glob)

    def _file_options(self) -> dict[str, str]:
        opts = dict(self.options)
        if self.file_glob:
            opts["pathGlobFilter"] = self.file_glob
        return opts

    def read_stream(self, spark: SparkSession, topics: list[str] | tuple[str, ...]) -> DataFrame:
        """Records of ``topics`` as a stream, from the earliest on first start."""
        if self.kind == "kafka":
            reader = (
                spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", self.location)
                .option("subscribe", ",".join(topics))
                .option("startingOffsets", "earliest")
                .options(**self.options)
            )
            return reader.load()
        reader = spark.readStream.schema(MESSAGE_SCHEMA).format(self.file_format).options(**self._file_options())
        return reader.load(self.location).where(F.col("topic").isin(*topics))

    def read_batch(self, spark: SparkSession, topics: list[str] | tuple[str, ...]) -> DataFrame:
        """All current records of ``topics`` as a batch."""
        if self.kind == "kafka":
            return (
                spark.read.format("kafka")
                .option("kafka.bootstrap.servers", self.location)
                .option("subscribe", ",".join(topics))
                .option("startingOffsets", "earliest")
                .options(**self.options)
                .load()
            )
        reader = spark.read.schema(MESSAGE_SCHEMA).format(self.file_format).options(**self._file_options())
        return reader.load(self.location).where(F.col("topic").isin(*topics))


def _payload(messages: DataFrame) -> DataFrame:
    """Topic, key and value as bytes; a row without a topic or a value fails the write."""
    # A filter is always evaluated, so no bad row slips through.
    checked = messages.where(
        F.when(
            F.col("topic").isNull() | (F.col("topic") == "") | F.col("value").isNull(),
            F.raise_error(F.lit("message without a topic or a record")),
        ).otherwise(F.lit(True))
    )
    return checked.select("topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def publish(messages: DataFrame, broker: Broker | None) -> None:
    """Send ``(topic, key, value)`` messages to ``broker``.

    Rejects a missing broker, a frame without a ``topic`` column, and rows
    with a null topic or value: those are errors, never silently dropped.
    Kafka receives keys and values as UTF-8 bytes; a file broker gets record
    files with the Kafka source's columns, the partition being the writing
    task and the offset an increasing id within it.
    """
    if broker is None or not broker.location:
        raise PublishError("no destination broker given")
    if "topic" not in messages.columns:
        raise PublishError("messages have no topic column")
    payload = _payload(messages)
    if broker.kind == "kafka":
        payload.write.format("kafka").option("kafka.bootstrap.servers", broker.location).options(
            **broker.options
        ).save()
        return
    records = payload.select(
        "key",
        "value",
        "topic",
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    records.write.mode("append").format(broker.file_format).save(broker.location)


def publish_stream(
    messages: DataFrame, broker: Broker | None, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Send a stream of ``(topic, key, value)`` messages to ``broker``.

    Kafka gets a ``kafka`` stream sink; a file broker gets each micro-batch
    appended as record files with the Kafka source's columns, offsets made
    from the batch id and the record's place in its task. Delivery is
    at-least-once either way: a micro-batch replayed after a failure may be
    sent again, as with any Kafka producer.
    """
    if broker is None or not broker.location:
        raise PublishError("no destination broker given")
    if "topic" not in messages.columns:
        raise PublishError("messages have no topic column")
    payload = _payload(messages)
    if broker.kind == "kafka":
        writer = (
            payload.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", broker.location)
            .options(**broker.options)
        )
    else:
        within_task = (1 << 33) - 1

        def write(batch: DataFrame, batch_id: int) -> None:
            batch.select(
                "key",
                "value",
                "topic",
                F.spark_partition_id().alias("partition"),
                (F.lit(batch_id).cast("long") * F.lit(within_task + 1)
                 + F.monotonically_increasing_id().bitwiseAND(F.lit(within_task))).alias("offset"),
                F.current_timestamp().alias("timestamp"),
                F.lit(0).alias("timestampType"),
            ).write.mode("append").format(broker.file_format).save(broker.location)

        writer = payload.writeStream.foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
