"""Message decoding, validation and event-time parsing.

A message decodes when its bytes are valid UTF-8 holding exactly one JSON
object. The four fields are matched by exact name; a string is kept as sent
(escapes resolved), another scalar becomes its JSON text, and null or absent
becomes null. Anything else decodes to four nulls. Works unchanged on a
static table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from searchlens.functions.time import date_utc, hour_utc, parse_event_time
from searchlens.schemas import MESSAGE_FIELDS

_MALFORMED = "_malformed"
# Only what the JSON standard allows.
_STRICT = {
    "columnNameOfCorruptRecord": _MALFORMED,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_MEMBER_SCHEMA = StructType([StructField("v", StringType()), StructField(_MALFORMED, StringType())])
# Whatever lies before a number outside strings, then the number. Matches follow each other without a gap.
_BARE_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Numbers that the parser may have written in another way. Other whole numbers stay as they are.
_REWRITTEN_NUMBER = r'\A("-?Infinity"|-?Infinity|-?0|-?[0-9]+\.[0-9]+(E-?[0-9]+)?)\z'
# JSON's insignificant white space.
_JSON_SPACE = " \t\r\n"


def _parse_schema(fields: tuple[str, ...]) -> StructType:
    return StructType([StructField(name, StringType()) for name in fields] + [StructField(_MALFORMED, StringType())])


def _as_written(value: Column, text: Column, name: str) -> Column:
    """``value`` with a number as the message has it; the parser would give 1.1 for 1.10, 100.0 for 1e2 and 0 for -0.

    Where a value may be such a number, the field is read again from the message
    with all its numbers put in quotes. A string reads the same both ways.
    """
    quoted = F.regexp_replace(text, _BARE_NUMBER, '$1"$2"')
    again = F.from_json(quoted, StructType([StructField(name, StringType())]), _STRICT).getField(name)
    return F.when(value.rlike(_REWRITTEN_NUMBER), again).otherwise(value)


def with_decoded(messages: DataFrame, value_col: str = "value", fields: tuple[str, ...] = MESSAGE_FIELDS) -> DataFrame:
    """Add the event ``fields`` and a ``decodable`` flag to each message row.

    The JSON text is parsed once into a staging column; the checks read that
    column, so the parser runs once per message. Whether a message decodes
    does not depend on ``fields``: the parser reads the whole object either
    way, but converts only the fields asked for, so a job that needs only
    the term parses faster (Spark does not narrow this schema by itself).
    """
    value = F.col(value_col)
    text = value.cast("string")
    staged = messages.withColumns(
        {
            "_event": F.from_json(text, _parse_schema(fields), _STRICT),
            "_body": F.trim(text, F.lit(_JSON_SPACE)),
        }
    )
    event = F.col("_event")
    body = F.col("_body")
    decodable = (
        value.isNotNull()
        & F.is_valid_utf8(value)
        & body.startswith("{")
        & body.endswith("}")
        & event.isNotNull()
        & event.getField(_MALFORMED).isNull()
        # Exactly one value: the parser stops after the first object, so
        # "{..}{..}" or "{..}, {..}" must be caught. When the text's first
        # '}' is its last character, the object closes there and nothing
        # follows. Other texts are parsed twice more: once as the elements
        # of an array (there must be one) and once as the value of an
        # object member. The first needs ']' after the object, the second
        # '}' or ','; both succeed only when nothing follows the object.
        & (
            (F.locate("}", body) == F.length(body))
            | (
                (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1)
                & F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), _MEMBER_SCHEMA, _STRICT)
                .getField(_MALFORMED).isNull()
            )
        )
    )
    flagged = staged.withColumn("decodable", F.coalesce(decodable, F.lit(False)))
    return flagged.withColumns(
        {name: F.when(F.col("decodable"), _as_written(event.getField(name), body, name)) for name in fields}
    ).drop("_event", "_body")


def decode_messages(
    messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset"), fields: tuple[str, ...] = MESSAGE_FIELDS
) -> DataFrame:
    """One row per message, malformed ones included: ``keep`` columns plus the event ``fields``.

    ``fields`` defaults to all four; counting jobs pass the ones they read
    (``search`` must be among them for validation).
    """
    return with_decoded(messages, fields=fields).select(*keep, *fields)


def keep_where(frame: DataFrame, condition: Column) -> DataFrame:
    """Rows for which ``condition`` is true (null counts as false).

    A row is kept by exploding a one-element array and dropped by exploding
    an empty one. A filter would keep the same rows, but Catalyst moves a
    filter below the projection that computes its columns, so an expensive
    column such as a decoded message field would be computed twice (once to
    filter, once to output); a generator stays where it is written.
    """
    present = F.when(condition, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    return frame.select("*", F.explode(present).alias("_kept")).drop("_kept")


def valid_searches(events: DataFrame) -> DataFrame:
    """Events whose search term is present; the stream's only validation."""
    return keep_where(events, F.col("search").isNotNull())


def valid_events(
    messages: DataFrame,
    keep: tuple[str, ...] = ("partition", "offset", "ingest_ts"),
    fields: tuple[str, ...] = MESSAGE_FIELDS,
) -> DataFrame:
    """Decode the message log and keep the valid events (every delivery counts)."""
    return valid_searches(decode_messages(messages, keep=keep, fields=fields))


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Messages that carry no decodable event, with the reason and the raw bytes.

    ``reason`` is ``null_value`` for a null value, else ``not_json``.
    """
    # Only the flag is needed, so no field is converted.
    return (
        with_decoded(messages, fields=())
        .where(~F.col("decodable"))
        .select(
            "partition",
            "offset",
            "ingest_ts",
            F.when(F.col("value").isNull(), F.lit("null_value")).otherwise(F.lit("not_json")).alias("reason"),
            "value",
        )
    )


def with_event_time(events: DataFrame, text_col: str = "timestamp", out: str = "event_ts") -> DataFrame:
    """Add the parsed event time of each message (see :func:`parse_event_time`)."""
    return events.withColumn(out, parse_event_time(F.col(text_col)))


def with_time_bucket(events: DataFrame, time: Column | str | None = None) -> DataFrame:
    """Add UTC ``hour`` and ``date`` buckets.

    ``time`` defaults to the processing clock, as the live job does; pass a
    column (such as ``ingest_ts``) to make a replay repeat its buckets.
    """
    t = F.current_timestamp() if time is None else (F.col(time) if isinstance(time, str) else time)
    return events.withColumns({"hour": hour_utc(t), "date": date_utc(t)})


def encode_events(events: DataFrame, out: str = "value") -> DataFrame:
    """Serialise the four event fields to one JSON object per row; null fields are omitted."""
    return events.withColumn(out, F.to_json(F.struct(*[F.col(n) for n in MESSAGE_FIELDS])))


def events_roundtrip(messages: DataFrame) -> DataFrame:
    """Decode, encode and decode again: the result must equal the first decoding."""
    first = valid_searches(decode_messages(messages))
    encoded = encode_events(first, out="_json").select("partition", "offset", F.col("_json").cast("binary").alias("value"))
    return decode_messages(encoded)
