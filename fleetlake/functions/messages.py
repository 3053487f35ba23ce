"""Broker message codecs as column expressions.

Decoding reads the UTF-8 JSON value of a record against a feed's fixed
schema with ``from_json``: names match exactly, a wrong-typed or missing
field nulls only that field, and a value that is not a JSON object gives an
all-null row. Timestamps are zone-less ISO-8601 read as UTC whatever the
session time zone, so the same bytes always give the same instant.

Encoding is the inverse: each row becomes a message keyed by its id, with
every field written (nulls as null), timestamps with six fraction digits
and ``location`` as a nested object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.schemas import LOCATION_SCHEMA, feed_schema

#: Zone of the zone-less timestamps on the wire.
WIRE_TIME_ZONE = "UTC"
#: Timestamp layout written on the wire: ISO-8601, no zone, microseconds.
WIRE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_DECODE_OPTIONS = {"timeZone": WIRE_TIME_ZONE}
_ENCODE_OPTIONS = {
    "timeZone": WIRE_TIME_ZONE,
    "timestampFormat": WIRE_TIMESTAMP_FORMAT,
    "timestampNTZFormat": WIRE_TIMESTAMP_FORMAT,
    "ignoreNullFields": "false",
}


def iso_timestamp_text(ts: Column) -> Column:
    """``ts`` as zone-less ISO-8601 UTC text with six fraction digits.

    Built from epoch microseconds, so the session time zone never shifts it.
    """
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(86_400_000_000))
    rest = micros - day * F.lit(86_400_000_000)
    return F.format_string(
        "%sT%02d:%02d:%02d.%06d",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.floor(rest / F.lit(3_600_000_000)),
        F.floor(F.pmod(rest, F.lit(3_600_000_000)) / F.lit(60_000_000)),
        F.floor(F.pmod(rest, F.lit(60_000_000)) / F.lit(1_000_000)),
        F.pmod(rest, F.lit(1_000_000)),
    )


def message_text(value: Column | str) -> Column:
    """Binary message value as UTF-8 text (invalid bytes become U+FFFD)."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast(T.StringType())


#: Bare non-finite number tokens that the decoder accepts (NaN, Infinity);
#: they are masked before the completeness check, which rejects them.
_NON_FINITE = r"(?<![\w.])[+-]?(NaN|Infinity|INF)(?![\w.])"


def is_complete_object(text: Column) -> Column:
    """True when the whole of ``text`` is one complete JSON object.

    Cut-off, empty and non-object text gives false, and so do text after the
    object, a second object and single-quoted strings. Bare NaN and Infinity
    numbers count as numbers.
    """
    masked = F.when(
        text.contains("NaN") | text.contains("Inf") | text.contains("INF"),
        F.regexp_replace(text, _NON_FINITE, "0"),
    ).otherwise(text)
    # The parsers stop after the first value, so the text is read inside an
    # array: what follows the object makes it invalid or longer. Text that
    # closes the array itself is read once more, inside an object.
    alone = F.json_array_length(F.concat(F.lit("["), masked, F.lit("]"))) == 1
    inside = F.size(F.json_object_keys(F.concat(F.lit('{"x":'), masked, F.lit("}")))) == 1
    double_quoted = F.try_parse_json(masked).isNotNull()
    return F.coalesce(
        F.ltrim(masked).startswith("{")
        & alone
        & F.when(masked.contains("]"), inside).otherwise(F.lit(True))
        & F.when(masked.contains("'"), double_quoted).otherwise(F.lit(True)),
        F.lit(False),
    )


_ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 date-time text as an instant, UTC unless it names an offset; any other text is null."""
    utc = F.when(text.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_ISO_TIMESTAMP), utc.try_cast("timestamp"))


def parse_record(text: Column, schema: T.StructType) -> Column:
    """Parse the JSON object ``text`` against ``schema``; times are read by :func:`iso_timestamp`."""
    is_time = {f.name: isinstance(f.dataType, T.TimestampType) for f in schema.fields}
    read = T.StructType([T.StructField(n, T.StringType()) if t else schema[n] for n, t in is_time.items()])

    def typed(record: Column) -> Column:
        return F.struct(*[(iso_timestamp(record[n]) if t else record[n]).alias(n) for n, t in is_time.items()])

    return F.transform(F.array(F.from_json(text, read, _DECODE_OPTIONS)), typed)[0]


def json_record(text: Column, schema: T.StructType) -> Column:
    """Parse JSON ``text`` against ``schema`` into one struct column.

    A value that is not one complete JSON object gives null, so a cut-off
    record never yields the fields read before the cut; within a complete
    object a missing or wrong-typed field nulls only that field.
    """
    return F.when(is_complete_object(text), parse_record(text, schema))


def decode_feed(
    messages: DataFrame, feed: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Decode broker records of ``feed`` into the feed's typed columns.

    ``messages`` has the broker record columns (``value`` binary); it may be
    a batch or a streaming frame and should already hold only this feed's
    topic. ``keep`` names record columns (``partition``, ``offset``, ...) to
    carry in front of the decoded fields. One row comes out per record.

    Each record is parsed once, in a projection of its own.
    """
    schema = feed_schema(feed)
    parsed = messages.select(*keep, json_record(message_text("value"), schema).alias("_record"))
    return parsed.select(*keep, *[F.col("_record")[f.name].alias(f.name) for f in schema.fields])


def all_null(columns: list[str]) -> Column:
    """True when every one of ``columns`` is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNull()
    return cond


def location_object(location_text: Column) -> Column:
    """Unpack compact location text into a ``{latitude, longitude}`` struct.

    Text that is not a JSON object gives null, so it is written as a JSON
    null rather than a half-filled object.
    """
    parsed = F.from_json(location_text, LOCATION_SCHEMA)
    return F.when(
        parsed.isNotNull()
        & (parsed["latitude"].isNotNull() | parsed["longitude"].isNotNull()),
        parsed,
    )


def encode_feed(rows: DataFrame, feed: str) -> DataFrame:
    """Turn landed rows of ``feed`` into broker messages ``(topic, key, value)``.

    ``key`` is the id text; ``value`` is a JSON object with every field of
    the feed schema in declared order. Wholly null rows carry no reading and
    are not turned into messages.
    """
    schema = feed_schema(feed)
    names = [f.name for f in schema.fields]
    fields = [
        location_object(F.col(n)).alias(n) if n == "location" else F.col(n)
        for n in names
    ]
    return rows.where(~all_null(names)).select(
        F.lit(feed).alias("topic"),
        F.col("id").alias("key"),
        F.to_json(F.struct(*fields), _ENCODE_OPTIONS).alias("value"),
    )
