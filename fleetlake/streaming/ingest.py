"""Structured Streaming ingest: broker topics to append-only Parquet folders.

Each feed is one streaming query: read its topic from the earliest offset,
decode against the feed's fixed schema and append to the feed's landing
folder, with a checkpoint of its own beside it. The file sink's commit log
makes a restart land each record exactly once, and readers of the folder
see only committed files. The stream is stateless: nothing is filtered,
deduplicated or dropped as late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.messages import decode_feed
from fleetlake.schemas import FEEDS, feed_schema
from fleetlake.sources.broker import Broker


@dataclass(frozen=True)
class Landing:
    """Folders of one ingest: ``<root>/<feed>`` and ``<root>/_checkpoints/<feed>``."""

    root: str

    def folder(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"


def feed_stream(spark: SparkSession, broker: Broker, feed: str) -> DataFrame:
    """Decoded stream of one feed: one row per record of its topic."""
    return decode_feed(broker.read_stream(spark, [feed]), feed)


def start_to_parquet(
    frame: DataFrame,
    folder: str,
    checkpoint: str,
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder with its own checkpoint.

    ``files_per_batch`` caps the files each micro-batch writes by merging
    its partitions without a shuffle, so small batches do not leave a
    swarm of tiny files.
    """
    if files_per_batch:
        frame = frame.coalesce(files_per_batch)
    writer = (
        frame.writeStream.format("parquet")
        .outputMode("append")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def land_feed(
    spark: SparkSession,
    broker: Broker,
    feed: str,
    landing: Landing,
    available_now: bool = True,
    processing_time: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the ingest of one feed into ``landing``."""
    feed_schema(feed)
    return start_to_parquet(
        feed_stream(spark, broker, feed),
        landing.folder(feed),
        landing.checkpoint(feed),
        None,
        available_now,
        processing_time,
        files_per_batch,
    )


def run_queries(
    spark: SparkSession,
    frames: dict[str, tuple[DataFrame, str, str]],
    available_now: bool = True,
    processing_time: str | None = None,
    poll_seconds: int = 10,
) -> dict[str, StreamingQuery]:
    """Start every ``(frame, folder, checkpoint)`` and run them together.

    All frames are built before any query starts. If a query fails to start
    or fails while running, every query is stopped and the error raised. In a
    bounded run (``available_now``) each query is awaited until it has
    processed every available record; otherwise they run until one of them
    stops, and then all are stopped.
    """
    started: dict[str, StreamingQuery] = {}
    try:
        for name, (frame, folder, checkpoint) in frames.items():
            started[name] = start_to_parquet(frame, folder, checkpoint, None, available_now, processing_time)
        if available_now:
            # A short wait on each in turn: the first failure is raised while the others still run.
            while any(q.isActive for q in started.values()):
                for q in started.values():
                    q.awaitTermination(0.2)
            for q in started.values():
                q.awaitTermination()
        else:
            # Wait on these queries only, not on others the session runs.
            while all(q.isActive for q in started.values()):
                next(iter(started.values())).awaitTermination(poll_seconds)
            for q in started.values():
                if q.exception() is not None:
                    raise q.exception()
    except BaseException:
        for q in started.values():
            if q.isActive:
                q.stop()
        raise
    finally:
        if not available_now:
            for q in started.values():
                if q.isActive:
                    q.stop()
    return started


def ingest_all(
    spark: SparkSession,
    broker: Broker,
    landing: Landing,
    feeds: tuple[str, ...] = FEEDS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> dict[str, StreamingQuery]:
    """Run the ingest of all feeds together, one query, folder and checkpoint each."""
    frames = {
        feed: (feed_stream(spark, broker, feed), landing.folder(feed), landing.checkpoint(feed))
        for feed in feeds
    }
    return run_queries(spark, frames, available_now, processing_time)


def read_landed(spark: SparkSession, landing: Landing, feed: str) -> DataFrame:
    """Committed rows of a feed's landing folder, with the feed schema."""
    return spark.read.schema(feed_schema(feed)).parquet(landing.folder(feed))


def landed_counts(spark: SparkSession, landing: Landing, feeds: tuple[str, ...] = FEEDS) -> DataFrame:
    """Rows in each feed's landing folder: ``(feed, landed_rows)``."""
    frames = [
        read_landed(spark, landing, feed).agg(F.count(F.lit(1)).alias("landed_rows")).select(
            F.lit(feed).alias("feed"), "landed_rows"
        )
        for feed in feeds
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
