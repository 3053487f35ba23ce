"""Feeds stored in buckets of device and time, so that fact_trip joins them without a shuffle.

The fact join matches readings of one device and instant. Here every feed is split by a hash of
both when it is loaded, once, and each join later reads matching buckets side by side.
Busy devices are spread over all buckets, as the time is part of the hash.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.operators.fact import JOIN_KEYS, fact_trip
from fleetlake.plans.warehouse import conform
from fleetlake.schemas import FEEDS, raw_schema
from fleetlake.session import dynamic_partition_overwrite
from fleetlake.sources.landing import stream_landing

LOAD = "load_number"


@dataclass
class BucketedFeeds:
    """The three feeds in ``database``, stored under ``root`` in so many ``buckets`` each.

    Every load is a partition of its own with up to one file per bucket. Take a number of buckets whose joined
    rows fit into a task's memory at the size the history will reach; it is fixed once the tables exist.
    """

    spark: SparkSession
    root: str
    database: str = "fleet_buckets"
    buckets: int = 200

    def create_tables(self) -> None:
        root = self.root.rstrip("/")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{root}/_database'")
        for feed in FEEDS:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in raw_schema(feed).fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.database}.{feed} ({columns}, {LOAD} BIGINT) USING parquet PARTITIONED BY ({LOAD}) "
                f"CLUSTERED BY ({', '.join(JOIN_KEYS)}) INTO {self.buckets} BUCKETS LOCATION '{root}/{feed}'"
            )

    def store(self, feed: str, rows: DataFrame, load: int) -> None:
        """Add ``rows`` as load number ``load``. Storing a load again replaces it, so a failed one can be repeated."""
        schema = T.StructType([*raw_schema(feed).fields, T.StructField(LOAD, T.LongType())])
        numbered = conform(rows.withColumn(LOAD, F.lit(load)), schema).repartition(self.buckets, *JOIN_KEYS)
        with dynamic_partition_overwrite(rows.sparkSession):
            numbered.write.insertInto(f"{self.database}.{feed}", overwrite=True)

    def load_new_files(self, folders: dict[str, str]) -> None:
        """Add the files that landed since the last call; ``folders`` maps feeds to their landing folders.

        Only new rows are read and shuffled. A stream per feed remembers, under ``root``, which files it has seen.
        """
        self.create_tables()
        for feed, folder in folders.items():
            def add(batch: DataFrame, number: int, feed: str = feed) -> None:
                self.store(feed, batch, number)

            writer = stream_landing(self.spark, folder, feed).writeStream.foreachBatch(add).trigger(availableNow=True)
            writer.option("checkpointLocation", f"{self.root.rstrip('/')}/_loaded/{feed}").start().awaitTermination()
            self.spark.catalog.refreshTable(f"{self.database}.{feed}")

    def read(self, feed: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{feed}").drop(LOAD)

    def fact_trip(self) -> DataFrame:
        """fact_trip over all loads, joined bucket by bucket."""
        return fact_trip(*[self.read(feed) for feed in FEEDS])
