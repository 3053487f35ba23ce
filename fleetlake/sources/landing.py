"""Landing folders: reading everything committed, and compacting small files.

A landing folder is the Parquet folder a feed's stream appends to. Reading
the folder itself (never a ``*.parquet`` glob) lets Spark follow the file
sink's commit log, so files a stream has not committed are never read;
folders without a log are listed recursively, Parquet files only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetlake.schemas import feed_schema


def folder_name(folder: str) -> str:
    """The last path segment of ``folder``, as written."""
    return folder.rstrip("/").rsplit("/", 1)[-1]


def read_landing(spark: SparkSession, folder: str, feed: str | None = None) -> DataFrame:
    """Committed rows of a landing folder with the feed's declared schema.

    ``feed`` defaults to the folder's name. A missing folder raises at once;
    an empty folder gives an empty frame.
    """
    schema = feed_schema(feed or folder_name(folder))
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(folder)
    )


def stream_landing(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """A stream of the rows of a landing folder, file by file as they are committed."""
    reader = spark.readStream.schema(feed_schema(feed)).option("recursiveFileLookup", "true")
    return reader.option("pathGlobFilter", "*.parquet").parquet(folder)


def lake_scan(spark: SparkSession, folders: list[str]) -> dict[str, DataFrame]:
    """One frame per landing folder, keyed by the folder's last path segment.

    Every folder is resolved before anything is returned, so a missing one
    fails the whole scan.
    """
    return {folder_name(f): read_landing(spark, f) for f in folders}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def compact_landing(
    spark: SparkSession, folder: str, feed: str | None = None, files: int = 4
) -> tuple[DataFrame, str]:
    """Rewrite a landing folder into at most ``files`` files, rows unchanged.

    The rows are read from the committed files, written with
    ``coalesce(files)`` (no shuffle) to a hidden sibling folder and checked
    by count; then the old folder is renamed aside and the new one renamed
    into place, so readers see the old files or the new, never a mix. The
    old folder is kept beside it (its path is returned) for the operator to
    remove. Run it while the feed's stream is stopped and give the restarted
    stream a fresh folder, since the rewritten folder has no commit log.
    """
    schema = feed_schema(feed or folder_name(folder))
    rows = read_landing(spark, folder, feed)
    parent, name = folder.rstrip("/").rsplit("/", 1)
    run = uuid.uuid4().hex[:12]
    staged = f"{parent}/.{name}.compacting-{run}"
    aside = f"{parent}/.{name}.replaced-{run}"
    rows.coalesce(files).write.mode("errorifexists").parquet(staged)
    before = rows.count()
    after = spark.read.schema(schema).parquet(staged).count()
    if before != after:
        raise RuntimeError(f"compaction of {folder} wrote {after} rows, expected {before}")
    fs, src = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    if not fs.rename(src, jvm.org.apache.hadoop.fs.Path(aside)):
        raise RuntimeError(f"could not move {folder} aside")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staged), src):
        fs.rename(jvm.org.apache.hadoop.fs.Path(aside), src)
        raise RuntimeError(f"could not move compacted files into {folder}")
    return spark.read.schema(schema).parquet(folder), aside
