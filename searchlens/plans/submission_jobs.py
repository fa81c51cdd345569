"""Jobs over the search box's submissions as received (``search_submissions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import suggestions, visits
from searchlens.plans.message_jobs import TRIM_SQL_PATTERN
from searchlens.sources.tables import read_submissions

# Each submission once, as first delivered, with its trimmed term.
SEARCHES_SQL = f"""
WITH first_deliveries AS (
    SELECT * FROM search_submissions QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), searches AS (
    SELECT * REPLACE (regexp_replace(search, '{TRIM_SQL_PATTERN}', '', 'g') AS search) FROM first_deliveries
    WHERE regexp_replace(search, '{TRIM_SQL_PATTERN}', '', 'g') <> ''
), terms AS (SELECT search, count(*) AS count FROM searches GROUP BY search)
"""

# The same searches numbered by visit, with the search right before.
VISITS_SQL = SEARCHES_SQL + """
, ordered AS (
    SELECT *, lag(search) OVER client AS last, received_at - lag(received_at) OVER client < INTERVAL 30 MINUTE AS goes_on
    FROM searches WINDOW client AS (PARTITION BY client_id ORDER BY received_at, event_id)
), visits AS (
    SELECT *, CASE WHEN goes_on THEN last END AS before,
           count(*) FILTER (WHERE goes_on IS NOT TRUE)
               OVER (PARTITION BY client_id ORDER BY received_at, event_id ROWS UNBOUNDED PRECEDING) AS visit
    FROM ordered
)
"""


def _searches(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.first_searches(read_submissions(spark, base_dir))


def search_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = visits.GAP_MINUTES) -> DataFrame:
    """Each client's searches grouped into visits, with their terms in order and the refinements among them."""
    return visits.search_sessions(_searches(spark, base_dir), gap_minutes)


SEARCH_SESSIONS_SQL = VISITS_SQL + r"""
, worded AS (
    SELECT *, regexp_split_to_array(search, '\s+') AS words, regexp_split_to_array(before, '\s+') AS words_before FROM visits
)
SELECT client_id, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS searches,
       list(search ORDER BY received_at, event_id) AS terms,
       count(*) FILTER (WHERE list_has_all(words, words_before) AND NOT list_has_all(words_before, words)) AS refinements
FROM worded GROUP BY client_id, visit
"""


def search_paths(spark: SparkSession, base_dir: str, share: float = 0.0005) -> DataFrame:
    """Sequences of terms that many visits go through in the same order."""
    return visits.search_paths(_searches(spark, base_dir), share)


def next_searches(spark: SparkSession, base_dir: str, limit: int = 5, weight: int = 5) -> DataFrame:
    """For each term, the terms that most probably follow it."""
    return visits.next_searches(_searches(spark, base_dir), limit, weight)


NEXT_SEARCHES_SQL = VISITS_SQL + """
, steps AS (SELECT before AS search, search AS next, count(*) AS steps FROM visits WHERE before <> search GROUP BY ALL),
reaching AS (SELECT next, sum(steps)::BIGINT AS reaching FROM steps GROUP BY next),
leaving AS (SELECT search, sum(steps)::BIGINT AS leaving FROM steps GROUP BY search),
total AS (SELECT sum(steps)::BIGINT AS total FROM steps),
ranked AS (
    SELECT t.search, r.next, coalesce(s.steps, 0) AS steps, reaching, coalesce(leaving, 0) AS leaving, total,
           row_number() OVER (PARTITION BY t.search ORDER BY coalesce(s.steps, 0) * total + 5 * reaching DESC, r.next) AS rank
    FROM terms t JOIN reaching r ON r.next <> t.search CROSS JOIN total
    LEFT JOIN steps s ON s.search = t.search AND s.next = r.next
    LEFT JOIN leaving l ON l.search = t.search
    QUALIFY rank <= 5
)
SELECT search, CAST(rank AS INTEGER) AS rank, next, steps, (steps + 5 * (reaching / total)) / (leaving + 5) AS probability
FROM ranked
"""


def spelling_corrections(spark: SparkSession, base_dir: str, edits: int = 2, factor: int = 10) -> DataFrame:
    """Did you mean: the far more popular term that was probably meant by a rarely searched one."""
    return suggestions.spelling_corrections(suggestions.term_counts(_searches(spark, base_dir)), edits, factor)


def search_completions(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """Completions while typing: the most-searched terms behind each beginning of a term."""
    return suggestions.search_completions(suggestions.term_counts(_searches(spark, base_dir)), limit)


SEARCH_COMPLETIONS_SQL = SEARCHES_SQL + """
, beginnings AS (
    SELECT substring(search, 1, chars) AS prefix, search, count
    FROM (SELECT *, unnest(range(1, length(search) + 1)) AS chars FROM terms)
)
SELECT prefix, CAST(row_number() OVER (PARTITION BY prefix ORDER BY count DESC, search) AS INTEGER) AS rank, search, count
FROM beginnings QUALIFY rank <= 10
"""
