"""Declared schemas of the three feeds, the broker records and the mart.

Schemas are fixed and written by hand; nothing is inferred. The feed
schemas are what the ingest decodes against; the raw schemas are the
warehouse tables' declared column types (``year`` widens to BIGINT there).
"""

from __future__ import annotations

from pyspark.sql import types as T

VEHICLE_DATA = "vehicle_data"
GPS_DATA = "gps_data"
WEATHER_DATA = "weather_data"

#: Feed names, which are also the broker topics and landing folder names.
FEEDS = (VEHICLE_DATA, GPS_DATA, WEATHER_DATA)

VEHICLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("deviceId", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("direction", T.StringType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)

GPS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("deviceId", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("vehicleType", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("deviceId", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("weatherCondition", T.StringType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("windSpeed", T.DoubleType()),
    ]
)

#: Schema each feed is decoded against and landed with.
FEED_SCHEMAS = {
    VEHICLE_DATA: VEHICLE_SCHEMA,
    GPS_DATA: GPS_SCHEMA,
    WEATHER_DATA: WEATHER_SCHEMA,
}

#: Declared warehouse schema of each raw table.
RAW_SCHEMAS = {
    VEHICLE_DATA: T.StructType(
        [
            f if f.name != "year" else T.StructField("year", T.LongType())
            for f in VEHICLE_SCHEMA.fields
        ]
    ),
    GPS_DATA: GPS_SCHEMA,
    WEATHER_DATA: WEATHER_SCHEMA,
}

#: Records as a Kafka source returns them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

#: The two coordinates packed in a ``location``.
LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

FACT_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("deviceId", T.StringType()),
        T.StructField("trip_timestamp", T.TimestampType()),
        T.StructField("vehicle_speed", T.DoubleType()),
        T.StructField("vehicle_direction", T.StringType()),
        T.StructField("vehicle_make", T.StringType()),
        T.StructField("vehicle_model", T.StringType()),
        T.StructField("vehicle_year", T.LongType()),
        T.StructField("gps_location", T.StringType()),
        T.StructField("weather_location", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("weatherCondition", T.StringType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("windSpeed", T.DoubleType()),
    ]
)


class UnknownFeedError(ValueError):
    """Raised for a feed name that is not one of :data:`FEEDS`."""


def feed_schema(feed: str) -> T.StructType:
    """Decode/landing schema of ``feed``; names are matched exactly."""
    try:
        return FEED_SCHEMAS[feed]
    except (KeyError, TypeError):
        raise UnknownFeedError(
            f"unknown feed {feed!r}; expected one of {', '.join(FEEDS)}"
        ) from None


def raw_schema(feed: str) -> T.StructType:
    """Declared warehouse schema of the raw table of ``feed``."""
    feed_schema(feed)
    return RAW_SCHEMAS[feed]
