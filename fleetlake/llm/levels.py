"""Batches of documents and the family of sorted arrays that finds what repeats between them.

Documents are dealt into batches in the order of their ids. Each batch turns its
contents into one sorted array of fingerprints, and Spark splits all arrays into the
same ranges of values. Per range, the arrays are merge-scanned in the order of their
batches against the levels that hold all earlier ones, then become levels themselves;
levels of about equal size merge, so there are never more than a logarithm of them.
What goes back to a batch is one bit per entry of its array.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 16 << 20
PACKED = "range long, batch long, entries binary"


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def contains(level: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which ``values`` a sorted array holds."""
    if not len(level):
        return np.zeros(len(values), bool)
    at = np.searchsorted(level, values)
    at[at == len(level)] = 0
    return level[at] == values


def scan_levels(arrays: list[np.ndarray]) -> list[np.ndarray]:
    """For each sorted array in turn, which entries an earlier one holds."""
    levels: list[np.ndarray] = []
    found = []
    for array in arrays:
        seen = np.zeros(len(array), bool)
        for level in levels:
            seen |= contains(level, array)
        found.append(seen)
        new = array[~seen]
        while levels and len(levels[-1]) <= 2 * len(new):
            new = np.sort(np.concatenate([levels.pop(), new]), kind="stable")
        if len(new):
            levels.append(new)
    return found


def _pack(values: np.ndarray) -> bytes:
    """Sorted integers as compressed planes of the bytes of their differences."""
    import zstandard

    steps = np.diff(values, prepend=np.uint64(0)).astype("<u8")
    return zstandard.ZstdCompressor(level=1).compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    import zstandard

    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel(), dtype=np.uint64)


def in_ranges(batch: int, values: np.ndarray, bits: int, ranges: int) -> pa.Table:
    """A sorted array as one packed row per range of its values."""
    part = ((values >> np.uint64(bits - 32)) * np.uint64(ranges)) >> np.uint64(32)
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(values) else np.zeros(0, np.int64)
    rows = [_pack(v) for v in np.split(values, cuts[1:])] if len(values) else []
    return pa.table(
        {
            "range": pa.array(part[cuts].astype(np.int64)),
            "batch": pa.array([batch] * len(rows), pa.int64()),
            "entries": pa.array(rows, pa.binary()),
        }
    )


def flags(table: pa.Table, step: int) -> np.ndarray:
    """The bits that came back for one array of a batch, in the order of its entries."""
    rows = table.filter(pc.equal(table["step"], step)).sort_by("range")
    bits = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(rows["bits"].to_pylist(), rows["n"].to_pylist())]
    return np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)


def judge(arrays: DataFrame, step: int, rule: Callable[[list[np.ndarray]], list[np.ndarray]]) -> DataFrame:
    """Apply ``rule`` to the arrays of every range, in the order of their batches; one bit per entry goes back."""

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("batch")
        found = rule([_unpack(e) for e in table["entries"].to_pylist()])
        return pa.table(
            {
                "batch": table["batch"],
                "step": pa.array([step] * len(found), pa.int32()),
                "range": table["range"],
                "n": pa.array([len(f) for f in found], pa.int64()),
                "bits": pa.array([np.packbits(f).tobytes() for f in found], pa.binary()),
            }
        )

    return arrays.groupBy("range").applyInArrow(answer, "batch long, step int, range long, n long, bits binary")


def in_batches(docs: DataFrame, id_col: str, text_col: str, batch_bytes: int, *more: Column) -> tuple[DataFrame, int]:
    """Rows ``batch``, ``id``, ``text`` and ``more``, and the number of ranges to split arrays into.

    Every id of a batch is smaller than those of the next. Rows without an id come last.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), *more)
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = math.ceil(total / batch_bytes) or 1
    cuts = texts.approxQuantile("id", [i / count for i in range(1, count)], 0.2 / count) if count > 1 else []
    splits = [-math.inf, *sorted(set(cuts) or {0.0}), math.inf]
    placed = Bucketizer(splits=splits, inputCol="key", outputCol="place", handleInvalid="keep").transform(
        texts.withColumn("key", F.col("id").cast("double"))
    )
    late = F.lit(count + 1) + F.pmod(F.xxhash64("text"), F.lit(count))
    batch = F.when(F.col("id").isNull(), late).otherwise(F.col("place").cast("long"))
    return placed.select(batch.alias("batch"), *texts.columns), count
