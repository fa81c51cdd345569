"""Time expressions.

Every bucket is computed from epoch seconds, so hours and dates are UTC
whatever ``spark.sql.session.timeZone`` says.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400

# 13 digits: epoch milliseconds (the documented message form).
EPOCH_MILLIS_PATTERN = r"\A[0-9]{13}\z"
# 'yyyy-MM-dd HH:mm:ss' or ISO-8601 with 'T', optional seconds and fraction
# and an optional 'Z' or numeric offset in hours or hours and minutes.
ISO_INSTANT_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
    r"(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)
_ZONE_SUFFIX = r"[T ].*(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 or 'yyyy-MM-dd HH:mm:ss' text as an instant; zone-less text is UTC.

    Text of any other shape gives null. Appending 'Z' to zone-less text makes
    the result independent of the session time zone.
    """
    zoned = F.when(text.rlike(_ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    # Spark reads a zone only behind seconds.
    full = F.regexp_replace(zoned, r"\A(.{11}[0-9]{2}:[0-9]{2})(?=[Z+-])", "$1:00")
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(full))


def parse_event_time(text: Column) -> Column:
    """Event time of a message's ``timestamp`` field.

    13 digits are epoch milliseconds; ISO-8601 text is read by
    :func:`parse_iso_instant`; anything else (``n/a``, null, other numbers)
    is null.
    """
    return F.when(
        text.rlike(EPOCH_MILLIS_PATTERN), F.timestamp_millis(text.cast("long"))
    ).otherwise(parse_iso_instant(text))


def _epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def hour_utc(ts: Column) -> Column:
    """Hour of day 0-23 of an instant, in UTC."""
    s = _epoch_seconds(ts)
    of_day = F.pmod(s, F.lit(_SECONDS_PER_DAY))
    return ((of_day - F.pmod(of_day, F.lit(_SECONDS_PER_HOUR))) / _SECONDS_PER_HOUR).cast("int")


def date_utc(ts: Column) -> Column:
    """Calendar date of an instant, in UTC."""
    s = _epoch_seconds(ts)
    days = ((s - F.pmod(s, F.lit(_SECONDS_PER_DAY))) / _SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def hour_start_utc(ts: Column) -> Column:
    """The instant at the start of the UTC hour holding ``ts``."""
    s = _epoch_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(_SECONDS_PER_HOUR)))


def utc_instant(text: str) -> Column:
    """A literal instant from 'yyyy-MM-dd HH:mm:ss' UTC text."""
    return parse_iso_instant(F.lit(text))


def utc_wall_time(ts: Column) -> Column:
    """An instant's date and time in UTC, without a zone.

    Counted from the epoch: by way of the session zone's own clock, the hour
    that a change from summer time repeats would be ambiguous.
    """
    seconds = F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1000000)
    since = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since


def iso_utc_text(ts: Column) -> Column:
    """An instant as ISO-8601 UTC text with microseconds and 'Z'."""
    return F.date_format(utc_wall_time(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
