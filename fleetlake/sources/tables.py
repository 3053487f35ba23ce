"""Reading the landed feeds and companion tables from a folder.

A data folder holds one Parquet table per name (``<name>.parquet``, a file
or a folder). Reads always pass the declared schema where one exists, so a
reader never infers types and an empty folder still has columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.schemas import FEED_SCHEMAS, MESSAGE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in whatever store it names."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(jvm_path) and files.getFileStatus(jvm_path).isDirectory()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name``; feeds and broker records use their fixed schemas."""
    schema = FEED_SCHEMAS.get(name)
    if name == "feed_messages":
        schema = MESSAGE_SCHEMA
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three landed feeds: vehicle, GPS and weather."""
    vehicle, gps, weather = (read_table(spark, data_dir, f) for f in FEED_SCHEMAS)
    return vehicle, gps, weather
