"""Jobs over the search box's raw submissions (``search_history``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import history, related
from searchlens.plans.message_jobs import TRIM_SQL_PATTERN
from searchlens.session import job_folder
from searchlens.sources.tables import read_history
from searchlens.sources.topics import publish_messages


def clean_history_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submissions with their trimmed, non-blank search; repeats kept."""
    return history.clean_history_terms(read_history(spark, base_dir))


CLEAN_HISTORY_TERMS_SQL = f"""
SELECT client_id, entered_at, trimmed AS search
FROM (SELECT client_id, entered_at, regexp_replace(search, '{TRIM_SQL_PATTERN}', '', 'g') AS trimmed
      FROM search_history)
WHERE trimmed <> ''
"""


def recent_searches(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Each client's last 20 accepted entries, newest first."""
    return history.recent_searches(read_history(spark, base_dir), n)


RECENT_SEARCHES_SQL = f"""
WITH accepted AS (
    SELECT client_id, entered_at, regexp_replace(search, '{TRIM_SQL_PATTERN}', '', 'g') AS search, region
    FROM search_history
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY client_id
                                 ORDER BY entered_at DESC, search ASC, region ASC NULLS LAST) AS position
    FROM accepted WHERE search <> ''
)
SELECT client_id, CAST(position AS INTEGER) AS position, search, region, entered_at
FROM ranked WHERE position <= 20
"""


def publish_search_events(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Submissions serialised as keyless JSON messages and written, one per line, to ``target``.

    ``target`` defaults to a fresh folder under the session's shared storage
    folder. Returns client_id, entered_at and value of each message.
    """
    published = history.publish_search_events(read_history(spark, base_dir))
    folder = target or f"{job_folder(spark, 'publish_search_events')}/topic"
    publish_messages(published, folder)
    return published


def related_searches(spark: SparkSession, base_dir: str, limit: int = 5) -> DataFrame:
    """For each term, the terms that most of its clients also searched for."""
    return related.related_searches(read_history(spark, base_dir), limit)


RELATED_SEARCHES_SQL = f"""
WITH entered AS (
    SELECT DISTINCT client_id, regexp_replace(search, '{TRIM_SQL_PATTERN}', '', 'g') AS search FROM search_history
), terms AS (SELECT * FROM entered WHERE search <> ''),
pairs AS (
    SELECT a.search, b.search AS related, count(*) AS clients
    FROM terms AS a JOIN terms AS b ON a.client_id = b.client_id AND a.search <> b.search
    GROUP BY a.search, b.search HAVING count(*) > 1
)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY clients DESC, related) AS INTEGER) AS rank,
       related, clients
FROM pairs QUALIFY rank <= 5
"""
