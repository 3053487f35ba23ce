"""Session settings and the shared work area.

Jobs that write (landing folders, checkpoints, warehouse tables) take their
folders as arguments. Runs started from a bare ``(spark, data_dir)`` call
put them under the session's shared checkpoint folder, the one the cluster
names in ``spark.checkpoint.dir``, so every executor sees the same files.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetlake.sources.files import note_made

#: Settings fleetlake is tuned for; a cluster sets its own partition counts.
#: Joins are never broadcast on the planner's estimate from file sizes;
#: AQE broadcasts a side only after its shuffle output has been measured
#: under the adaptive threshold.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = "local[*]", shuffle_partitions: int | None = 8, **conf: str
) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`.

    ``master=None`` leaves the master to ``spark-submit``; a
    ``shuffle_partitions`` of None keeps the cluster's own setting.
    """
    builder = SparkSession.builder.appName("fleetlake")
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set, as in a local run, a fresh local folder is made
    and registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    registered = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = registered
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="fleetlake-")
    if not registered:
        # checkpoint() needs the folder registered with the context.
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder path under :func:`shared_dir` for one run."""
    return note_made(f"{shared_dir(spark)}/fleetlake/{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    For an intermediate result that several later steps read: it is computed
    once, and a lost executor later on does not send Spark back through the
    steps that produced it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextlib.contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Within the block, an overwriting insert replaces only the partitions it writes."""
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


@contextlib.contextmanager
def one_task_per_file(spark: SparkSession):
    """Within the block, every task of a scan reads one whole file, and writes it on without sorting it first."""
    whole = str(1 << 50)
    settings = {
        "spark.sql.files.maxPartitionBytes": whole,
        "spark.sql.files.openCostInBytes": whole,
        "spark.sql.maxConcurrentOutputFileWriters": "2",
    }
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
