"""Erasing devices from stored Parquet folders: landing folders, raw tables and marts.

Only files that hold a row of a requested device are rewritten. Each gets a clean copy
under the same name, put in its place in one step, so a folder keeps its file names, its
stream's commit log stays right, and a reader sees the old file or the new one. One task
copies one file, next to the list of devices, so stored rows are not shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.plans.warehouse import FACT_TRIP_SCHEMA, MART, Warehouse
from fleetlake.schemas import feed_schema, raw_schema
from fleetlake.session import materialize, new_work_dir, one_task_per_file
from fleetlake.sources import files

#: A list of at most so many devices is sent to every task; for a longer one the rows are shuffled.
BROADCAST_DEVICES = 2_000_000


@dataclass
class Erased:
    """What an erasure did: files rewritten, and (file, clean copy) pairs it was not allowed to swap."""

    rewritten: list[str] = field(default_factory=list)
    pending: list[tuple[str, str]] = field(default_factory=list)


def requested(devices: DataFrame, device: Column) -> DataFrame:
    """Distinct device names to erase, without outer spaces."""
    return devices.select(F.trim(device).alias("erased_device")).where("erased_device IS NOT NULL").distinct()


def erase_from_folder(spark: SparkSession, folder: str, schema: T.StructType, names: DataFrame) -> Erased:
    """Erase all rows of the devices in ``names`` (see :func:`requested`) from the Parquet files of ``folder``.

    A row belongs to a device if its ``deviceId`` is the same without outer spaces; rows without
    one stay. Files that this run did not make are not touched: their clean copies are left in the
    work folder and listed as pending, for whoever owns the folder to put in place.
    """
    stored = spark.read.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder)
    file = F.col("_metadata.file_path")
    belongs = F.trim("deviceId") == F.col("erased_device")
    few = names.count() <= BROADCAST_DEVICES
    names = F.broadcast(names) if few else names
    holding = stored.select(file.alias("file"), "deviceId").join(names, belongs, "left_semi").select("file").distinct()
    # File names, not rows: as many as the folder has files.
    found = sorted(r["file"] for r in holding.collect())
    if not found:
        return Erased()
    work = new_work_dir(spark, "erase")
    numbers = F.broadcast(spark.createDataFrame(list(enumerate(found)), "file_number int, file string"))
    paths = [files.from_uri(spark, path) for path in found]
    with one_task_per_file(spark):
        rows = spark.read.schema(schema).parquet(*paths).select("*", file.alias("file")).join(numbers, "file").drop("file")
        left = rows.join(names, belongs, "left_anti")
        left = left if few else left.repartition(len(found), "file_number")
        left.write.partitionBy("file_number").parquet(f"{work}/files")
    spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{work}/none")
    nothing = _only_file(spark, f"{work}/none", schema)
    erased = Erased()
    for i, path in enumerate(paths):
        copy = _only_file(spark, f"{work}/files/file_number={i}", schema)
        if copy is None:
            copy = f"{work}/none/{i}.parquet"
            files.copy(spark, nothing, copy)
        if files.made_here(path):
            files.move(spark, copy, path, replace=True)
            erased.rewritten.append(path)
        else:
            erased.pending.append((path, copy))
    spark.catalog.refreshByPath(folder)
    return erased


def _only_file(spark: SparkSession, folder: str, schema: T.StructType) -> str | None:
    """The Parquet file of a folder; several, as a session's limits on file sizes leave them, are joined into one."""
    names = [name for name in files.list_files(spark, folder) if name.endswith(".parquet")]
    if len(names) > 1:
        parts, folder = spark.read.schema(schema).parquet(folder), f"{folder}-joined"
        parts.coalesce(1).write.option("maxRecordsPerFile", 0).parquet(folder)
        names = [name for name in files.list_files(spark, folder) if name.endswith(".parquet")]
    return f"{folder}/{names[0]}" if names else None


def erase_devices(warehouse: Warehouse, landing_folders: dict[str, str], devices: DataFrame, device_col: str = "deviceId") -> Erased:
    """Erase devices from everything stored: landing folders (by feed), raw tables and fact_trip.

    Older versions of the warehouse and folders that no version uses are cleaned as well, so
    neither a restored version nor a later refresh brings a row back. A fact row comes from readings of
    one device only, so what is left of fact_trip equals a rebuild over what is left of the feeds.
    Running it again finds nothing more.
    """
    spark = warehouse.spark
    names = materialize(requested(devices, F.col(device_col)))
    places = {files.plain(folder): (folder, feed_schema(feed)) for feed, folder in landing_folders.items()}
    tables = [pair for stored in warehouse.versions().stored.values() for pair in stored.items()]
    tables += [(table, folder) for folder in warehouse.unused_folders() for table in [folder.rsplit("/", 2)[1]]]
    for table, folder in tables:
        places.setdefault(files.plain(folder), (folder, FACT_TRIP_SCHEMA if table == MART else raw_schema(table)))
    total = Erased()
    for folder, schema in places.values():
        erased = erase_from_folder(spark, folder, schema, names)
        total.rewritten += erased.rewritten
        total.pending += erased.pending
    for table in {table for table, _ in tables}:
        if spark.catalog.tableExists(warehouse.name(table)):
            spark.catalog.refreshTable(warehouse.name(table))
    return total
