"""Splitting wide telemetry into the three feeds that share device and time.

Each wide reading gives one vehicle, one GPS and one weather reading with
the same ``deviceId`` and timestamp, each with its own repeatable id. GPS
readings default ``vehicleType`` to ``'private'``; GPS and weather readings
carry the position as compact location text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import location_text
from fleetlake.functions.ids import reading_id
from fleetlake.schemas import FEEDS, GPS_DATA, VEHICLE_DATA, feed_schema

#: vehicleType given to GPS readings whose wide row has none.
DEFAULT_VEHICLE_TYPE = "private"


def split_feed_rows(wide: DataFrame, key: str = "event_id") -> DataFrame:
    """The three readings of every wide row, stacked: one row per (feed, key).

    ``wide`` has ``key``, ``deviceId``, ``timestamp``, ``vehicleType``,
    ``latitude`` and ``longitude``. Output: ``feed, <key>, id, deviceId,
    timestamp, vehicleType, location``; ``id`` depends only on feed and key.
    """
    feeds = F.array(*[F.lit(f) for f in FEEDS])
    rows = wide.select(
        key, "deviceId", "timestamp", "vehicleType", "latitude", "longitude", F.explode(feeds).alias("feed")
    )
    feed = F.col("feed")
    return rows.select(
        "feed",
        key,
        reading_id(feed, F.col(key)).alias("id"),
        "deviceId",
        "timestamp",
        F.when(feed == GPS_DATA, F.coalesce(F.col("vehicleType"), F.lit(DEFAULT_VEHICLE_TYPE))).alias(
            "vehicleType"
        ),
        F.when(
            feed != VEHICLE_DATA,
            location_text(F.col("latitude").cast("double"), F.col("longitude").cast("double")),
        ).alias("location"),
    )


def split_feeds(wide: DataFrame, key: str = "event_id") -> dict[str, DataFrame]:
    """Three feed frames in their declared schemas from one wide frame.

    ``wide`` carries every feed field (speed, direction, make, model, year,
    vehicleType, latitude, longitude and the five weather fields).
    """
    out = {}
    for feed in FEEDS:
        cols = []
        for f in feed_schema(feed).fields:
            if f.name == "id":
                cols.append(reading_id(F.lit(feed), F.col(key)).alias("id"))
            elif f.name == "location":
                cols.append(
                    location_text(F.col("latitude").cast("double"), F.col("longitude").cast("double")).alias(
                        "location"
                    )
                )
            elif f.name == "vehicleType":
                cols.append(F.coalesce(F.col("vehicleType"), F.lit(DEFAULT_VEHICLE_TYPE)).alias("vehicleType"))
            else:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        out[feed] = wide.select(*cols)
    return out
