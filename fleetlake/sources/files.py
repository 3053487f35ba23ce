"""Files and folders in whatever store a path names: small texts, atomic moves, removal.

Only what this run made itself can be replaced or removed. Folders that the library
makes are noted with :func:`note_made`; :func:`remove` leaves everything else alone and says so.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_MADE: set[str] = set()


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _store(spark: SparkSession, path: str):
    jvm_path = _path(spark, path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def plain(path: str) -> str:
    """``path`` without scheme, host and closing slash, to compare paths that one store returned in several forms."""
    if "://" in path:
        path = "/" + path.split("://", 1)[1].partition("/")[2]
    elif path.startswith("file:/"):
        path = path[len("file:") :]
    return path.rstrip("/")


def note_made(folder: str) -> str:
    """Remember that this run makes ``folder``; returns it."""
    _MADE.add(plain(folder))
    return folder


def made_here(path: str) -> bool:
    """Whether this run made ``path`` or a folder around it."""
    path = plain(path)
    return any(path == folder or path.startswith(folder + "/") for folder in _MADE)


def from_uri(spark: SparkSession, uri: str) -> str:
    """The path that a URI with escaped characters stands for, as Spark reports files of a scan."""
    return _path(spark, spark._jvm.java.net.URI(uri)).toString()


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder``, sorted; none if it doesn't exist."""
    store, path = _store(spark, folder)
    return sorted(s.getPath().getName() for s in store.listStatus(path)) if store.exists(path) else []


def read_text(spark: SparkSession, file: str) -> str:
    store, path = _store(spark, file)
    stream = store.open(path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Write a small new file; readers see it whole or not at all. An existing one raises."""
    store, path = _store(spark, f"{file}.writing")
    stream = store.create(path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, f"{file}.writing", file)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy one file to a new place."""
    store, path = _store(spark, source)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(store, path, store, _path(spark, target), False, spark._jsc.hadoopConfiguration())


def move(spark: SparkSession, source: str, target: str, replace: bool = False) -> None:
    """Rename a file in one step. An existing target raises, or with ``replace`` gives way if this run made it."""
    rename = spark._jvm.org.apache.hadoop.fs.Options.Rename
    if replace and not made_here(target):
        raise PermissionError(f"{target} was not made by this run")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE if replace else rename.NONE
    path = _path(spark, target)
    context = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(path.toUri(), spark._jsc.hadoopConfiguration())
    context.rename(context.makeQualified(_path(spark, source)), context.makeQualified(path), options)


def remove(spark: SparkSession, path: str) -> bool:
    """Remove a file or folder that this run made; False, and nothing removed, if it didn't."""
    if not made_here(path):
        return False
    store, jvm_path = _store(spark, path)
    store.delete(jvm_path, True)
    return True
