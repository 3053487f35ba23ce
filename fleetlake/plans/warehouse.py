"""The warehouse: raw tables, staging views and the fact_trip mart.

Raw tables (bronze) hold everything landed per feed with the declared
warehouse schema. Staging views (silver) are SQL views over them, so they
always read the current raw rows. The ``fact_trip`` mart (gold) is rebuilt
from the views.

Tables are external Parquet tables under ``root``; each replace writes a new
folder and moves the table's location to it, a metadata-only swap. A refresh
publishes all tables together as one numbered version: everything is written
first, then the tables move, and last one small file under ``root/_versions`` makes
the version current. :meth:`Warehouse.snapshot` reads the tables of one version, so a
reader never sees a mix, and :meth:`Warehouse.restore` sets an earlier version back.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.timeparts import MICROS_PER_DAY, utc_date
from fleetlake.operators.fact import join_staged
from fleetlake.operators.staging import stg_gps, stg_vehicle, stg_weather
from fleetlake.schemas import FACT_TRIP_SCHEMA, FEEDS, feed_schema, raw_schema
from fleetlake.session import dynamic_partition_overwrite
from fleetlake.sources import files
from fleetlake.sources.landing import lake_scan, read_landing, stream_landing

_EPOCH = dt.date(1970, 1, 1)

#: Staging view name per raw table, and the SQL that defines it.
STAGING_VIEWS = {
    "vehicle_data": (
        "stg_vehicle_data",
        "SELECT id, deviceId, timestamp, speed, direction, make, model, year "
        "FROM {db}.vehicle_data WHERE speed > 0 AND NOT isnan(speed)",
    ),
    "gps_data": (
        "stg_gps_data",
        "SELECT deviceId, timestamp, vehicleType, location FROM {db}.gps_data",
    ),
    "weather_data": (
        "stg_weather_data",
        "SELECT deviceId, location, temperature, weatherCondition, timestamp, "
        "precipitation, humidity, windSpeed FROM {db}.weather_data WHERE temperature IS NOT NULL",
    ),
}

MART = "fact_trip"
MART_BY_DAY = "fact_trip_by_day"
FACT_BY_DAY_SCHEMA = T.StructType(FACT_TRIP_SCHEMA.fields + [T.StructField("trip_date", T.DateType())])


def conform(frame: DataFrame, schema: T.StructType) -> DataFrame:
    """``frame`` in ``schema``: columns by exact name, declared order and types.

    Columns the frame lacks become null; extra columns are dropped.
    """
    present = set(frame.columns)
    return frame.select(
        *[
            (F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def union_batches(frames: list[DataFrame], schema: T.StructType | None = None) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates.

    Columns a batch lacks are null. With ``schema`` the result has exactly
    its columns and types; otherwise the union of the batches' columns.
    """
    if schema is not None:
        frames = [conform(f, schema) for f in frames]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def conform_schema(feed: str, frames: list[DataFrame]) -> DataFrame:
    """The batches of ``feed`` unioned in the feed's raw warehouse schema.

    An unknown feed name raises :class:`~fleetlake.schemas.UnknownFeedError`.
    """
    return union_batches(frames, raw_schema(feed))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


@dataclass(frozen=True)
class Versions:
    """Stored versions (number -> table -> folder) and the current one; None before the first refresh."""

    current: int | None
    stored: dict[int, dict[str, str]]


@dataclass
class Warehouse:
    """Raw tables, views and marts of one database, stored under ``root``."""

    spark: SparkSession
    root: str
    database: str = "fleet"

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def _new_location(self, table: str) -> str:
        return files.note_made(f"{self.root.rstrip('/')}/{table}/v-{uuid.uuid4().hex[:12]}")

    def read(self, table_or_view: str) -> DataFrame:
        """A raw table, staging view or mart of this warehouse, by name."""
        return self.spark.table(self.name(table_or_view))

    def ensure_database(self) -> None:
        """Create the database, located under ``root`` rather than the default warehouse."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root.rstrip('/')}/_database'"
        )

    def create_table(
        self, table: str, schema: T.StructType, partition_by: str | None = None, location: str | None = None
    ) -> None:
        """Create ``table`` with its declared schema if absent.

        Unpartitioned tables list their folder recursively, Parquet files
        only, so a table can sit directly on a landing folder.
        """
        self.ensure_database()
        part = f" PARTITIONED BY ({partition_by})" if partition_by else ""
        opts = "" if partition_by else " OPTIONS (recursiveFileLookup 'true', pathGlobFilter '*.parquet')"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl(schema)}) USING parquet{opts}{part} "
            f"LOCATION '{location or self._new_location(table)}'"
        )

    def create_raw_table(self, feed: str) -> None:
        self.create_table(feed, raw_schema(feed))

    def _stage(self, table: str, frame: DataFrame, schema: T.StructType) -> str:
        location = self._new_location(table)
        conform(frame, schema).write.mode("errorifexists").parquet(location)
        return location

    def _point(self, table: str, location: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{location}'")

    def replace_raw_tables(self, frames: dict[str, DataFrame]) -> None:
        """Replace the whole contents of raw tables, all or none.

        Every new version is written before any table is repointed, so an
        error while writing leaves every table as it was.
        """
        for feed in frames:
            raw_schema(feed)
        staged = {feed: self._stage(feed, frame, raw_schema(feed)) for feed, frame in frames.items()}
        for feed in staged:
            self.create_raw_table(feed)
        for feed, location in staged.items():
            self._point(feed, location)

    def replace_raw_table(self, feed: str, frame: DataFrame) -> DataFrame:
        """Replace one raw table's contents, keeping its declared types."""
        self.replace_raw_tables({feed: frame})
        return self.spark.table(self.name(feed))

    def replace_table(self, table: str, frame: DataFrame) -> DataFrame:
        """Store ``frame`` as a table of its own columns, in place of what the table held."""
        self.create_table(table, frame.schema)
        self._point(table, self._stage(table, frame, frame.schema))
        return self.read(table)

    def load_raw(self, landing_folders: list[str], copy: bool = True) -> None:
        """Load everything landed into the raw tables named by the folders."""
        if copy:
            self.replace_raw_tables(lake_scan(self.spark, landing_folders))
        else:
            frames = lake_scan(self.spark, landing_folders)
            self.load_raw_feeds({feed: folder for feed, folder in zip(frames, landing_folders)}, copy=False)

    def load_raw_feeds(self, folders: dict[str, str], copy: bool = True) -> None:
        """Load each feed's landing folder (``feed -> folder``) into its raw table.

        All folders are resolved first: a missing one raises before any
        table is replaced. With ``copy=False`` nothing is rewritten: each raw
        table is pointed at its landing folder, read with the declared schema
        (``year`` widens from INT to BIGINT on read), so the table always
        holds everything committed there. That keeps an hourly refresh of a
        large history from copying the raw data each time.
        """
        frames = {feed: read_landing(self.spark, folder, feed) for feed, folder in folders.items()}
        if copy:
            self.replace_raw_tables(frames)
            return
        for feed, folder in folders.items():
            self.create_table(feed, raw_schema(feed), location=folder)
        for feed, folder in folders.items():
            self._point(feed, folder)

    def publish_staging_views(self) -> dict[str, str]:
        """(Re)create the three staging views; they read the raw tables live."""
        self.ensure_database()
        names = {}
        for feed, (view, sql) in STAGING_VIEWS.items():
            self.create_raw_table(feed)
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {sql.format(db=self.database)}")
            names[feed] = self.name(view)
        return names

    def staged_fact_trip(self) -> DataFrame:
        """fact_trip over the staging views."""
        v, g, w = (self.spark.table(self.name(STAGING_VIEWS[f][0])) for f in FEEDS)
        return join_staged(v, g, w)

    def rebuild_mart(self) -> DataFrame:
        """Rebuild the fact_trip table in full from the staging views."""
        self.create_table(MART, FACT_TRIP_SCHEMA)
        location = self._stage(MART, self.staged_fact_trip(), FACT_TRIP_SCHEMA)
        self._point(MART, location)
        return self.spark.table(self.name(MART))

    def refresh(self, landing_folders: list[str] | dict[str, str], copy: bool = True, keep: int = 3) -> DataFrame:
        """Rebuild raw tables, views and the mart from everything landed, all or none.

        The result is published as one version (:meth:`publish`): a step that fails
        leaves tables, views and mart as they were and removes what it wrote.

        ``landing_folders`` is a list of folders named after their feeds, or
        a mapping from feed to folder. Safe to repeat: a run without new
        landed rows gives the same tables. ``copy=False`` attaches the raw
        tables to the landing folders instead of copying them.
        """
        if isinstance(landing_folders, dict):
            folders = landing_folders
            frames = {feed: read_landing(self.spark, folder, feed) for feed, folder in folders.items()}
        else:
            frames = lake_scan(self.spark, landing_folders)
            folders = dict(zip(frames, landing_folders))
        written: list[str] = []
        try:
            if copy:
                folders = {}
                for feed, frame in frames.items():
                    folders[feed] = self._stage(feed, frame, raw_schema(feed))
                    written.append(folders[feed])
            current = {f: self.read(f) for f in FEEDS if f not in folders and self.spark.catalog.tableExists(self.name(f))}
            empty = {f: self.spark.createDataFrame([], raw_schema(f)) for f in FEEDS}
            raw = empty | current | {f: self._read_folder(f, folder) for f, folder in folders.items()}
            fact = join_staged(stg_vehicle(raw["vehicle_data"]), stg_gps(raw["gps_data"]), stg_weather(raw["weather_data"]))
            mart = self._stage(MART, fact, FACT_TRIP_SCHEMA)
            written.append(mart)
            self.publish({**folders, MART: mart}, keep)
        except BaseException:
            for folder in written:
                files.remove(self.spark, folder)
            raise
        return self.read(MART)

    def _read_folder(self, table: str, folder: str) -> DataFrame:
        schema = FACT_TRIP_SCHEMA if table == MART else raw_schema(table)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        return reader.parquet(folder)

    def versions(self) -> Versions:
        """The versions that are stored, and which one is current."""
        log = f"{self.root.rstrip('/')}/_versions"
        entries = [name for name in files.list_files(self.spark, log) if name.endswith(".json")]
        if not entries:
            return Versions(None, {})
        entry = json.loads(files.read_text(self.spark, f"{log}/{entries[-1]}"))
        return Versions(entry["current"], {int(n): tables for n, tables in entry["stored"].items()})

    def _write_versions(self, versions: Versions) -> None:
        """Add an entry to the log: the last one counts. Two writers at once cannot both add it."""
        log = f"{self.root.rstrip('/')}/_versions"
        entries = [name for name in files.list_files(self.spark, log) if name.endswith(".json")]
        number = int(entries[-1].removesuffix(".json")) + 1 if entries else 1
        files.write_text(self.spark, f"{log}/{number:012}.json", json.dumps({"current": versions.current, "stored": versions.stored}))

    def publish(self, folders: dict[str, str], keep: int = 3) -> int:
        """Make new folders of tables current, together, as the next version; returns its number.

        Tables not in ``folders`` stay as the current version has them. Only the
        newest ``keep`` versions stay stored, and the current one. Folders of older ones are
        removed if this run wrote them; :meth:`unused_folders` lists the others.
        """
        known = self.versions()
        number = max(known.stored, default=0) + 1
        tables = known.stored.get(known.current, {}) | folders
        stored = known.stored | {number: tables}
        stored = {n: t for n, t in stored.items() if n > number - keep or n == number}
        self._switch(tables, Versions(number, stored))
        used = {folder for tables in stored.values() for folder in tables.values()}
        for folder in {folder for tables in known.stored.values() for folder in tables.values()} - used:
            if self._in_warehouse(folder):
                files.remove(self.spark, folder)
        return number

    def restore(self, version: int) -> None:
        """Set all tables back to a stored version, which becomes the current one."""
        known = self.versions()
        if version not in known.stored:
            raise ValueError(f"version {version} is not stored; stored are {sorted(known.stored)}")
        self._switch(known.stored[version], Versions(version, known.stored))

    def snapshot(self, version: int | None = None) -> dict[str, DataFrame]:
        """Raw tables, staging frames and mart of one version (the current one by default), by name."""
        known = self.versions()
        tables = {t: self._read_folder(t, folder) for t, folder in known.stored[version or known.current].items()}
        cleaned = {"vehicle_data": stg_vehicle, "gps_data": stg_gps, "weather_data": stg_weather}
        return tables | {STAGING_VIEWS[feed][0]: clean(tables[feed]) for feed, clean in cleaned.items() if feed in tables}

    def version_sizes(self) -> DataFrame:
        """Rows of every table in every stored version: ``version``, ``table_name``, ``row_count``, ``is_current``."""
        known = self.versions()
        sizes = None
        for number, tables in sorted(known.stored.items()):
            for table, folder in tables.items():
                counted = self._read_folder(table, folder).agg(F.count(F.lit(1)).alias("row_count"))
                named = counted.select(
                    F.lit(number).cast("long").alias("version"), F.lit(table).alias("table_name"), "row_count", F.lit(number == known.current).alias("is_current")
                )
                sizes = named if sizes is None else sizes.unionAll(named)
        return sizes

    def _in_warehouse(self, folder: str) -> bool:
        return files.plain(folder).startswith(files.plain(self.root) + "/")

    def unused_folders(self) -> list[str]:
        """Folders of tables that no stored version and no table uses, for a retention job to remove."""
        root = self.root.rstrip("/")
        used = {files.plain(folder) for tables in self.versions().stored.values() for folder in tables.values()}
        used |= {files.plain(self._location(t)) for t in (*FEEDS, MART) if self.spark.catalog.tableExists(self.name(t))}
        written = [f"{root}/{t}/{name}" for t in (*FEEDS, MART) for name in files.list_files(self.spark, f"{root}/{t}")]
        return [folder for folder in written if files.plain(folder) not in used]

    def _location(self, table: str) -> str:
        details = self.spark.sql(f"DESCRIBE FORMATTED {self.name(table)}").where("col_name = 'Location'")
        return details.first()["data_type"]

    def _switch(self, folders: dict[str, str], versions: Versions) -> None:
        """Move tables to ``folders``, publish the views and log ``versions``; all or none."""
        exists = {t: self.spark.catalog.tableExists(self.name(t)) for t in folders}
        before = {t: self._location(t) for t in folders if exists[t]}
        try:
            for table, folder in folders.items():
                self.create_table(table, FACT_TRIP_SCHEMA if table == MART else raw_schema(table), location=folder)
                self._point(table, folder)
            self.publish_staging_views()
            self._write_versions(versions)
        except BaseException:
            for table in folders:
                if exists[table]:
                    self._point(table, before[table])
                else:
                    self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
            raise

    def _fact_by_day(self) -> DataFrame:
        fact = self.staged_fact_trip()
        return fact.withColumn("trip_date", utc_date(F.col("trip_timestamp")))

    def rebuild_fact_trip_by_day(self) -> DataFrame:
        """Store fact_trip partitioned by UTC day, replacing the whole table."""
        self.create_table(MART_BY_DAY, FACT_BY_DAY_SCHEMA, partition_by="trip_date")
        self._fact_by_day().hint("rebalance", "trip_date").write.insertInto(self.name(MART_BY_DAY), overwrite=True)
        return self.spark.table(self.name(MART_BY_DAY))

    def merge_fact_trip_by_day(self, new_rows: dict[str, DataFrame]) -> DataFrame:
        """Bring the day-partitioned mart up to date after ``new_rows`` landed.

        The raw tables must already hold the new rows. A fact row depends only
        on raw rows with its own timestamp, so only the UTC days the new rows
        touch (and the null day, for rows without a time) can change. Those
        days are recomputed from the views and overwritten partition by
        partition; other days are not touched. The touched days are a short
        list of dates; merging the same rows again rewrites the same days with
        the same rows.
        """
        for feed in new_rows:
            feed_schema(feed)
        return self._recompute_days(reduce(DataFrame.union, [rows.select("timestamp") for rows in new_rows.values()]))

    def load_new_files(self, folders: dict[str, str]) -> DataFrame:
        """Bring the day-partitioned mart up to date with the files landed since the last call.

        ``folders`` maps every feed to its landing folder; the raw tables are attached
        to them. A stream over the folders remembers, in a checkpoint under ``root``, which files it
        has seen: the first call builds the whole mart, later ones read the times
        in new files and recompute only the UTC days these touch. A call that fails
        is repeated by the next one, with the same result.
        """
        self.load_raw_feeds(folders, copy=False)
        self.publish_staging_views()
        self.create_table(MART_BY_DAY, FACT_BY_DAY_SCHEMA, partition_by="trip_date")

        def merge(batch: DataFrame, batch_id: int) -> None:
            if batch_id == 0:
                self.rebuild_fact_trip_by_day()
            else:
                self._recompute_days(batch)

        times = [stream_landing(self.spark, folder, feed).select("timestamp") for feed, folder in folders.items()]
        writer = reduce(DataFrame.union, times).writeStream.foreachBatch(merge).trigger(availableNow=True)
        writer.option("checkpointLocation", f"{self.root.rstrip('/')}/_loaded").start().awaitTermination()
        return self.spark.table(self.name(MART_BY_DAY))

    def _recompute_days(self, times: DataFrame) -> DataFrame:
        """Overwrite the UTC days of the day-partitioned mart that hold a ``timestamp`` of ``times``."""
        # Raw tables attached to landing folders gain files without a
        # replace; drop any cached file listing so the new rows are seen.
        for feed in FEEDS:
            if self.spark.catalog.tableExists(self.name(feed)):
                self.spark.catalog.refreshTable(self.name(feed))
        day_list = [r["d"] for r in times.select(utc_date(F.col("timestamp")).alias("d")).distinct().collect()]
        if not day_list:
            return self.spark.table(self.name(MART_BY_DAY))
        ts = F.col("trip_timestamp")
        keep = F.lit(False)
        for d in day_list:
            if d is None:
                keep = keep | ts.isNull()
            else:
                start = (d - _EPOCH).days * MICROS_PER_DAY
                keep = keep | (
                    (ts >= F.timestamp_micros(F.lit(start)))
                    & (ts < F.timestamp_micros(F.lit(start + MICROS_PER_DAY)))
                )
        changed = self._fact_by_day().where(keep)
        with dynamic_partition_overwrite(self.spark):
            changed.hint("rebalance", "trip_date").write.insertInto(self.name(MART_BY_DAY), overwrite=True)
        return self.spark.table(self.name(MART_BY_DAY))


__all__ = ["Warehouse", "conform", "conform_schema", "union_batches"]
