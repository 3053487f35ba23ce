"""What a new batch changes in ``fact_trip``: rows to remove from copies of it, and rows to add."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.fact import JOIN_KEYS, fact_trip
from fleetlake.schemas import FACT_TRIP_SCHEMA, FEEDS
from fleetlake.session import materialize


def fact_trip_changes(landed: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """``change`` (``add`` or ``remove``), ``copies`` and the fact row, for each row whose number changes.

    ``landed`` and ``new`` hold the rows of every feed before the batch and in it. A new row only
    changes facts of its own device and time, so landed rows are first cut to the batch's span of time, a
    filter that reaches the Parquet scan, and then to its devices and times. What remains
    grows with the batch, not with the history. Rows without a device or time match nothing; new ones are only added.
    """
    keys = materialize(reduce(DataFrame.union, [rows.select(*JOIN_KEYS) for rows in new.values()]).dropna().distinct())
    first, last = keys.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    span = F.col("timestamp").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))) if first is not None else F.lit(False)
    touched = {feed: materialize(landed[feed].where(span).join(keys, list(JOIN_KEYS), "left_semi")) for feed in FEEDS}
    before = fact_trip(*[touched[feed] for feed in FEEDS])
    after = fact_trip(*[touched[feed].unionByName(new[feed]) for feed in FEEDS])
    counted = before.withColumn("n", F.lit(-1)).union(after.withColumn("n", F.lit(1)))
    columns = FACT_TRIP_SCHEMA.fieldNames()
    changed = counted.groupBy(*columns).agg(F.sum("n").alias("n")).where("n != 0")
    return changed.select(F.when(F.col("n") > 0, "add").otherwise("remove").alias("change"), F.abs("n").alias("copies"), *columns)
