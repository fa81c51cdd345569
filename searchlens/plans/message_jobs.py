"""Jobs over the raw message log (``search_messages``)."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.time import utc_instant
from searchlens.operators import counts, demand, forecast, messages, rankings, sketches, summaries, trends
from searchlens.schemas import TERM_FIELDS, TERM_REGION_FIELDS, TERM_SENT_FIELDS
from searchlens.session import job_folder
from searchlens.sources.tables import read_messages
from searchlens.sources.topics import write_quarantine

# Decoding in SQL: valid UTF-8 holding exactly one JSON object; fields by
# exact name; everything else four nulls. ``valid`` keeps a present search.
DECODED_MESSAGES_SQL = """
WITH raw AS (
    SELECT "partition", "offset", ingest_ts, value, try(decode(value)) AS txt
    FROM search_messages
), checked AS (
    SELECT *, coalesce(try(json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'), false) AS ok
    FROM raw
), decoded AS (
    SELECT "partition", "offset", ingest_ts, value, ok,
           CASE WHEN ok THEN json_extract_string(txt, '$.search') END AS search,
           CASE WHEN ok THEN json_extract_string(txt, '$.region') END AS region,
           CASE WHEN ok THEN json_extract_string(txt, '$.current_ts') END AS current_ts,
           CASE WHEN ok THEN json_extract_string(txt, '$.timestamp') END AS "timestamp"
    FROM checked
), valid AS (
    SELECT * FROM decoded WHERE search IS NOT NULL
)
"""

# Event time in SQL: 13 digits are epoch milliseconds, ISO text an instant
# (zone-less read as UTC), anything else null.
EVENT_TIME_SQL = """
CASE
    WHEN regexp_full_match("timestamp", '[0-9]{13}')
        THEN timezone('UTC', epoch_ms(CAST("timestamp" AS BIGINT)))
    WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?')
        THEN timezone('UTC', try_cast(replace("timestamp", 'T', ' ') AS TIMESTAMP))
    WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})')
        THEN try_cast("timestamp" AS TIMESTAMPTZ)
END
"""


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message decoded into the four event fields; malformed ones all null."""
    return messages.decode_messages(read_messages(spark, base_dir))


DECODE_MESSAGES_SQL = DECODED_MESSAGES_SQL + """
SELECT "partition", "offset", search, region, current_ts, "timestamp" FROM decoded
"""


def valid_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded events whose search is present, with search and region unchanged."""
    return messages.valid_events(read_messages(spark, base_dir), ("partition", "offset"), TERM_REGION_FIELDS).select(
        "partition", "offset", "search", "region"
    )


VALID_SEARCHES_SQL = DECODED_MESSAGES_SQL + """
SELECT "partition", "offset", search, region FROM valid
"""


def undecodable_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine: messages carrying no decodable event, written with their raw bytes.

    The rows are written to a fresh quarantine folder and read back from it.
    """
    folder = f"{job_folder(spark, 'undecodable_messages')}/quarantine"
    write_quarantine(messages.undecodable_messages(read_messages(spark, base_dir)), folder)
    return spark.read.parquet(folder).select("partition", "offset", "ingest_ts", "reason")


UNDECODABLE_MESSAGES_SQL = DECODED_MESSAGES_SQL + """
SELECT "partition", "offset", ingest_ts,
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'not_json' END AS reason
FROM decoded WHERE NOT ok
"""


def message_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid event's raw timestamp text and its parsed instant."""
    valid = messages.valid_events(read_messages(spark, base_dir), ("partition", "offset"), TERM_SENT_FIELDS)
    return messages.with_event_time(valid).select("partition", "offset", "timestamp", "event_ts")


MESSAGE_EVENT_TIME_SQL = DECODED_MESSAGES_SQL + f"""
SELECT "partition", "offset", "timestamp", {EVENT_TIME_SQL} AS event_ts FROM valid
"""


def events_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events encoded to JSON and decoded again (must equal the first decoding)."""
    return messages.events_roundtrip(read_messages(spark, base_dir))


EVENTS_ROUNDTRIP_SQL = DECODED_MESSAGES_SQL + """
SELECT "partition", "offset", search, region, current_ts, "timestamp" FROM valid
"""


def time_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid event's UTC hour and date of arrival (``ingest_ts``)."""
    valid = messages.valid_events(read_messages(spark, base_dir), ("partition", "offset", "ingest_ts"), TERM_FIELDS)
    return messages.with_time_bucket(valid, "ingest_ts").select("partition", "offset", "hour", "date")


TIME_BUCKETS_SQL = DECODED_MESSAGES_SQL + """
SELECT "partition", "offset",
       CAST(hour(timezone('UTC', ingest_ts)) AS INTEGER) AS hour,
       CAST(timezone('UTC', ingest_ts) AS DATE) AS date
FROM valid
"""


def _events(spark: SparkSession, base_dir: str, fields: tuple[str, ...]) -> DataFrame:
    return messages.decode_messages(read_messages(spark, base_dir), keep=("ingest_ts",), fields=fields)


def search_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events per exact term over the whole log."""
    return counts.search_counts(_events(spark, base_dir, TERM_FIELDS))


SEARCH_COUNTS_SQL = DECODED_MESSAGES_SQL + """
SELECT search, count(*) AS count FROM valid GROUP BY search
"""


def region_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events per region, the null region included."""
    return counts.region_counts(_events(spark, base_dir, TERM_REGION_FIELDS))


REGION_COUNTS_SQL = DECODED_MESSAGES_SQL + """
SELECT region, count(*) AS count FROM valid GROUP BY region
"""


def time_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events per UTC (date, hour) of arrival."""
    return counts.time_counts(_events(spark, base_dir, TERM_FIELDS), "ingest_ts").select("date", "hour", "count")


TIME_COUNTS_SQL = DECODED_MESSAGES_SQL + """
SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS date,
       CAST(hour(timezone('UTC', ingest_ts)) AS INTEGER) AS hour,
       count(*) AS count
FROM valid GROUP BY 1, 2
"""


def clean_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per trimmed, non-blank term."""
    return counts.clean_term_counts(_events(spark, base_dir, TERM_FIELDS))


# White space class of the trimming, in RE2 syntax (same characters).
TRIM_SQL_PATTERN = "^[\\x{0009}-\\x{000D}\\x{0085}\\p{Z}\\x{FEFF}]+|[\\x{0009}-\\x{000D}\\x{0085}\\p{Z}\\x{FEFF}]+$"

CLEAN_TERM_COUNTS_SQL = DECODED_MESSAGES_SQL + f"""
, cleaned AS (SELECT regexp_replace(search, '{TRIM_SQL_PATTERN}', '', 'g') AS search FROM valid)
SELECT search, count(*) AS count FROM cleaned WHERE search <> '' GROUP BY search
"""


def top_searches_from_messages(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """The ten most-searched exact terms straight from the raw log, ranked 1..10."""
    top = rankings.top_k(counts.search_counts(_events(spark, base_dir, TERM_FIELDS)), "search", limit)
    return top.select(F.col("rank").cast("int"), "search", "count")


TOP_SEARCHES_FROM_MESSAGES_SQL = DECODED_MESSAGES_SQL + """
, counted AS (SELECT search, count(*) AS count FROM valid GROUP BY search)
SELECT CAST(row_number() OVER (ORDER BY count DESC, search ASC) AS INTEGER) AS rank, search, count
FROM counted ORDER BY count DESC, search ASC LIMIT 10
"""


def region_leaderboard_from_messages(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """The dashboard's region table computed from the raw log."""
    return rankings.leaderboard(counts.region_counts(_events(spark, base_dir, TERM_REGION_FIELDS)), "region", limit)


def leaderboard_sql(source: str, key: str, limit: int = 10) -> str:
    """SQL of a leaderboard over ``source`` (a relation with ``key`` and ``count``)."""
    return f"""
, top_rows AS (
    SELECT {key} AS name, count AS value FROM {source}
    ORDER BY count DESC, {key} ASC NULLS LAST LIMIT {limit}
), shown AS (
    SELECT name, value, sum(value) OVER () AS s FROM top_rows
    WHERE name IS NOT NULL AND name <> '' AND value > 0
), tenths AS (
    SELECT *,
           (value * 20 + 1000) // 2000 AS k10,
           (value * 20 + 1000000) // 2000000 AS m10
    FROM shown
)
SELECT CAST(row_number() OVER (ORDER BY value DESC, name ASC) AS INTEGER) AS rank,
       name, value,
       CASE WHEN value < 1000 THEN CAST(value AS VARCHAR)
            WHEN value < 1000000 THEN CAST(k10 // 10 AS VARCHAR) || '.' || CAST(k10 % 10 AS VARCHAR) || 'K'
            ELSE CAST(m10 // 10 AS VARCHAR) || '.' || CAST(m10 % 10 AS VARCHAR) || 'M' END AS value_label,
       CAST(CASE WHEN s > 0 THEN ((value * 2000 + s) // (2 * s)) / 10.0 ELSE 0 END AS DOUBLE) AS share_pct
FROM tenths
"""


REGION_LEADERBOARD_FROM_MESSAGES_SQL = (
    DECODED_MESSAGES_SQL
    + ", region_counted AS (SELECT region, count(*) AS count FROM valid GROUP BY region)"
    + leaderboard_sql("region_counted", "region")
)


def hourly_profile_from_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """24 hour-of-day totals of valid events by arrival hour, zero-filled."""
    series = counts.time_counts(_events(spark, base_dir, TERM_FIELDS), "ingest_ts")
    return trends.hourly_profile(series)


HOURLY_PROFILE_FROM_MESSAGES_SQL = DECODED_MESSAGES_SQL + """
, hours AS (SELECT CAST(h AS INTEGER) AS hour FROM range(24) t(h)),
by_hour AS (SELECT CAST(hour(timezone('UTC', ingest_ts)) AS INTEGER) AS hour, count(*) AS n FROM valid GROUP BY 1)
SELECT hours.hour, lpad(CAST(hours.hour AS VARCHAR), 2, '0') || ':00' AS label,
       CAST(coalesce(n, 0) AS BIGINT) AS count
FROM hours LEFT JOIN by_hour USING (hour)
"""


def daily_trend_from_messages(spark: SparkSession, base_dir: str, as_of: str = trends.DEFAULT_AS_OF) -> DataFrame:
    """Seven days of valid events by arrival date ending on ``as_of``, zero-filled and labelled.

    The seven-day range is applied to ``ingest_ts`` first, so the scan
    skips row groups outside it.
    """
    start, end = trends.day_window(as_of, 7)
    recent = trends.in_time_range(_events(spark, base_dir, TERM_FIELDS), "ingest_ts", start, end)
    return trends.daily_trend(counts.time_counts(recent, "ingest_ts"), as_of)


def daily_trend_sql(counts_relation: str, as_of: str = trends.DEFAULT_AS_OF) -> str:
    """SQL of the seven-day chart over a relation of (date, n)."""
    return f"""
, days AS (
    SELECT CAST(d AS DATE) AS date
    FROM range(CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL 6 DAY,
               CAST(TIMESTAMP '{as_of}' AS DATE) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT days.date,
       CAST(day(days.date) AS VARCHAR) || ' ' ||
       ['Oca', 'Şub', 'Mar', 'Nis', 'May', 'Haz', 'Tem', 'Ağu', 'Eyl', 'Eki', 'Kas', 'Ara'][month(days.date)] AS label,
       CAST(coalesce(n, 0) AS BIGINT) AS count
FROM days LEFT JOIN {counts_relation} USING (date)
"""


DAILY_TREND_FROM_MESSAGES_SQL = (
    DECODED_MESSAGES_SQL
    + ", by_date AS (SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS date, count(*) AS n FROM valid GROUP BY 1)"
    + daily_trend_sql("by_date")
)


def event_time_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events per UTC date of their own timestamp field (null date a row)."""
    return counts.event_date_counts(_events(spark, base_dir, TERM_SENT_FIELDS))


EVENT_TIME_DAILY_COUNTS_SQL = DECODED_MESSAGES_SQL + f"""
, timed AS (SELECT {EVENT_TIME_SQL} AS event_ts FROM valid)
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date, count(*) AS count FROM timed GROUP BY 1
"""


def approx_distinct_terms_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct exact terms per UTC arrival date (HyperLogLog++, 1 % error)."""
    return sketches.approx_distinct_terms_per_day(_events(spark, base_dir, TERM_FIELDS))


def heavy_hitter_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms holding at least 1 % of all valid searches."""
    return sketches.heavy_hitters(_events(spark, base_dir, TERM_FIELDS), 0.01)


HEAVY_HITTER_TERMS_SQL = DECODED_MESSAGES_SQL + """
, counted AS (SELECT search, count(*) AS n FROM valid GROUP BY search)
SELECT search, CAST(n AS BIGINT) AS approx_count FROM counted
WHERE n >= 0.01 * (SELECT count(*) FROM valid)
"""


def late_message_share(spark: SparkSession, base_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per arrival date: valid, late, ahead and untimed events, late share and largest delay."""
    return counts.lateness_by_day(_events(spark, base_dir, TERM_SENT_FIELDS), late_after_seconds)


LATE_MESSAGE_SHARE_SQL = DECODED_MESSAGES_SQL + f"""
, timed AS (
    SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS date,
           epoch_us(ingest_ts) - epoch_us({EVENT_TIME_SQL}) AS delay_us,
           {EVENT_TIME_SQL} IS NULL AS untimed
    FROM valid
), per_day AS (
    SELECT date, count(*) AS n,
           count(*) FILTER (WHERE delay_us > CAST(3600 AS BIGINT) * 1000000) AS late,
           count(*) FILTER (WHERE delay_us < 0) AS ahead,
           count(*) FILTER (WHERE untimed) AS untimed,
           max(delay_us) AS max_delay_us
    FROM timed GROUP BY date
)
SELECT date, n AS valid_events, late AS late_events, ahead AS ahead_events, untimed AS untimed_events,
       CAST(CASE WHEN n > 0 THEN ((late * 2000 + n) // (2 * n)) / 10.0 ELSE 0 END AS DOUBLE) AS late_share_pct,
       CAST(floor(max_delay_us / 1000000) AS BIGINT) AS max_delay_seconds
FROM per_day
"""


def rising_terms(spark: SparkSession, base_dir: str, as_of: str | None = None, limit: int = 10) -> DataFrame:
    """Trending now: the terms that grew most in the 24 hours up to ``as_of`` against the 24 hours before.

    ``as_of`` is UTC text; without it, the day ends with the newest message.
    """
    until = None if as_of is None else utc_instant(trends.checked_time(as_of))
    recent = demand.last_two_days(read_messages(spark, base_dir), until)
    events = messages.decode_messages(recent, keep=("is_recent",), fields=TERM_FIELDS)
    return demand.rising_terms(events, limit)


RISING_TERMS_SQL = DECODED_MESSAGES_SQL + """
, ages AS (
    SELECT search, (SELECT max(epoch_us(ingest_ts)) FROM search_messages) - epoch_us(ingest_ts) AS age
    FROM valid
), counted AS (
    SELECT search,
           count(*) FILTER (WHERE age < 86400000000) AS recent,
           count(*) FILTER (WHERE age >= 86400000000 AND age < 172800000000) AS previous
    FROM ages GROUP BY search
)
SELECT CAST(row_number() OVER (ORDER BY recent - previous DESC, search) AS INTEGER) AS rank,
       search, recent, previous, recent - previous AS growth
FROM counted WHERE recent > previous
ORDER BY rank LIMIT 10
"""


def top_terms_by_region(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """Each region's most-searched terms and their share of the region's searches."""
    events = messages.decode_messages(read_messages(spark, base_dir), keep=(), fields=TERM_REGION_FIELDS)
    return demand.top_terms_by_region(events, limit)


TOP_TERMS_BY_REGION_SQL = DECODED_MESSAGES_SQL + """
, counted AS (SELECT region, search, count(*) AS count FROM valid GROUP BY region, search)
SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY count DESC, search) AS INTEGER) AS rank, search, count,
       CAST(100 AS DOUBLE) * count / CAST(sum(count) OVER (PARTITION BY region) AS DOUBLE) AS share_pct
FROM counted QUALIFY rank <= 10
"""


def traffic_alerts(spark: SparkSession, base_dir: str, factor: float = 2.0) -> DataFrame:
    """Hours with unusually many or few searches, to notice surges and outages."""
    return demand.traffic_alerts(demand.arrival_hour_counts(_events(spark, base_dir, TERM_FIELDS)), factor)


TRAFFIC_ALERTS_SQL = DECODED_MESSAGES_SQL + """
, counted AS (SELECT epoch_us(ingest_ts) // 3600000000 AS h, count(*) AS n FROM valid GROUP BY 1),
hours AS (SELECT unnest(range((SELECT min(h) FROM counted), (SELECT max(h) FROM counted))) AS h),
filled AS (SELECT h, CAST(coalesce(n, 0) AS BIGINT) AS count FROM hours LEFT JOIN counted USING (h)),
compared AS (
    SELECT now.h, any_value(now.count) AS count, avg(past.count) AS usual
    FROM filled AS now JOIN filled AS past ON past.h < now.h AND past.h >= now.h - 168 AND (now.h - past.h) % 24 = 0
    GROUP BY now.h HAVING count(*) = 7
)
SELECT make_timestamptz(h * 3600000000) AS hour_start, count, usual,
       CASE WHEN count > 2 * usual THEN 'high' WHEN count < usual / 2 THEN 'low' ELSE 'none' END AS alert
FROM compared
"""


def _stored(spark: SparkSession, summary: DataFrame, job: str, folder: str | None) -> DataFrame:
    """``summary`` written to ``folder`` (default: a fresh one of the shared storage folder) and read back."""
    target = f"{folder or job_folder(spark, job)}/summaries"
    summary.write.parquet(target)
    return spark.read.schema(summary.schema).parquet(target)


def top_terms_of_period(
    spark: SparkSession,
    base_dir: str,
    start: datetime.datetime = datetime.datetime(2024, 1, 8, tzinfo=datetime.timezone.utc),
    end: datetime.datetime = datetime.datetime(2024, 1, 15, tzinfo=datetime.timezone.utc),
    limit: int = 20,
    folder: str | None = None,
) -> DataFrame:
    """The most-searched terms from ``start`` up to ``end``, out of one stored summary per hour of the log."""
    events = messages.valid_events(read_messages(spark, base_dir), ("ingest_ts",), TERM_FIELDS)
    stored = _stored(spark, summaries.hourly_term_summaries(events), "top_terms_of_period", folder)
    return summaries.top_terms_of_period(stored, start, end, limit)


def delivery_delays(
    spark: SparkSession,
    base_dir: str,
    first_day: datetime.date = datetime.date(2024, 1, 8),
    last_day: datetime.date = datetime.date(2024, 1, 14),
    folder: str | None = None,
) -> DataFrame:
    """Delay percentiles per day and for ``first_day`` to ``last_day``, out of one stored summary per day."""
    events = messages.valid_events(read_messages(spark, base_dir), ("ingest_ts",), TERM_SENT_FIELDS)
    stored = _stored(spark, summaries.daily_delay_summaries(events), "delivery_delays", folder)
    return summaries.delay_percentiles(stored, first_day, last_day)


def shared_vocabulary(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """For each pair of regions, about how many distinct terms they have in common."""
    events = messages.valid_events(read_messages(spark, base_dir), (), TERM_REGION_FIELDS)
    stored = _stored(spark, summaries.region_vocabularies(events), "shared_vocabulary", folder)
    return summaries.shared_vocabulary(stored)


def hourly_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts of the next 24 hours' searches, with the same method's errors on the last seven days."""
    events = messages.valid_events(read_messages(spark, base_dir), ("ingest_ts",), TERM_FIELDS)
    return forecast.hourly_forecast(counts.arrival_hour_counts(events))
