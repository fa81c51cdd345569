"""Jobs over the snapshot stores (``search_stats``, ``region_stats``, ``time_stats``).

"Newest snapshot" means: rows of the largest batch_id, one per key, with
the largest count stored for it there (replayed writes repeat rows).
Cumulative versions are never summed.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.operators import rankings, reports, snapshots, trends, variants
from searchlens.operators.messages import decode_messages
from searchlens.plans.message_jobs import DECODED_MESSAGES_SQL, TRIM_SQL_PATTERN, daily_trend_sql, leaderboard_sql
from searchlens.schemas import REPORT_SCHEMA, TERM_REGION_FIELDS
from searchlens.session import job_folder
from searchlens.sources.tables import read_messages, read_stats, table_path
from searchlens.sources.topics import append_report, preview
from searchlens.streaming.pipeline import SHARED_SETS, shared_counts

DEFAULT_DAY = "2024-01-15"
DEFAULT_TERM = "kışlık mont"


def _newest(spark: SparkSession, base_dir: str, table: str, key: str) -> DataFrame:
    return snapshots.newest_snapshot(read_stats(spark, base_dir, table), key)


def _search_snap(spark: SparkSession, base_dir: str) -> DataFrame:
    return _newest(spark, base_dir, "search_stats", "search")


def _region_snap(spark: SparkSession, base_dir: str) -> DataFrame:
    return _newest(spark, base_dir, "region_stats", "region")


def _time_snap(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.newest_time_snapshot(read_stats(spark, base_dir, "time_stats"))


def newest_snapshot_sql(table: str, key: str) -> str:
    """SQL of the newest snapshot of a keyed store, as relation ``<key>_newest``."""
    return f"""
{key}_newest AS (
    SELECT {key}, max(count) AS count, batch_id FROM {table}
    WHERE batch_id = (SELECT max(batch_id) FROM {table})
    GROUP BY {key}, batch_id
)"""


NEWEST_TIME_SNAPSHOT_SQL = """
time_newest AS (
    SELECT CAST(date AS DATE) AS date, hour, max(count) AS count, batch_id FROM time_stats
    WHERE batch_id = (SELECT max(batch_id) FROM time_stats)
    GROUP BY 1, 2, 4
)"""

SEARCH_NEWEST_SQL = "WITH " + newest_snapshot_sql("search_stats", "search")
REGION_NEWEST_SQL = "WITH " + newest_snapshot_sql("region_stats", "region")
BOTH_NEWEST_SQL = SEARCH_NEWEST_SQL + "," + newest_snapshot_sql("region_stats", "region")
TIME_NEWEST_SQL = "WITH " + NEWEST_TIME_SNAPSHOT_SQL


def newest_search_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The term store as its newest complete version, replayed copies removed."""
    return snapshots.newest_written(read_stats(spark, base_dir, "search_stats")).drop("written_at")


NEWEST_SEARCH_SNAPSHOT_SQL = SEARCH_NEWEST_SQL + """
SELECT search, count, batch_id FROM search_newest
"""


def dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 terms and regions in one result stamped with the query time."""
    return rankings.dashboard(_search_snap(spark, base_dir), _region_snap(spark, base_dir))


def summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total searches, unique terms, unique regions and whether anything was counted."""
    return reports.summary(_search_snap(spark, base_dir), _region_snap(spark, base_dir))


SUMMARY_SQL = BOTH_NEWEST_SQL + """
SELECT CAST(coalesce((SELECT sum(count) FROM search_newest), 0) AS BIGINT) AS total_searches,
       (SELECT count(*) FROM search_newest) AS unique_terms,
       (SELECT count(*) FROM region_newest) AS unique_regions,
       coalesce((SELECT sum(count) FROM search_newest), 0) > 0 AS is_active
"""


def top_searches(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """Most-searched terms of the live snapshot: search, count, rank."""
    top = rankings.top_k(_search_snap(spark, base_dir), "search", limit)
    return top.select("search", "count", F.col("rank").cast("int"))


def top_k_sql(relation: str, key: str, count_col: str = "count", limit: int = 10, extra: str = "") -> str:
    """SQL of a ranked top-k over ``relation``."""
    order = f"{count_col} DESC, {key} ASC NULLS LAST"
    return f"""
SELECT {key}, {count_col}{extra}, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank
FROM {relation} ORDER BY {order} LIMIT {limit}
"""


TOP_SEARCHES_SQL = SEARCH_NEWEST_SQL + top_k_sql("search_newest", "search")


def top_regions(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """Most-active regions of the live snapshot; a null region may take a slot."""
    top = rankings.top_k(_region_snap(spark, base_dir), "region", limit)
    return top.select("region", "count", F.col("rank").cast("int"))


TOP_REGIONS_SQL = REGION_NEWEST_SQL + top_k_sql("region_newest", "region")


def all_time_top_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch job's top 10 terms by total count."""
    return reports.all_time_top(_search_snap(spark, base_dir), "search", 10)


ALL_TIME_TOP_SEARCHES_SQL = (
    SEARCH_NEWEST_SQL
    + ", totals AS (SELECT search, CAST(sum(count) AS BIGINT) AS total_count FROM search_newest GROUP BY search)"
    + top_k_sql("totals", "search", "total_count")
)


def all_time_top_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch job's top 10 regions by total count."""
    return reports.all_time_top(_region_snap(spark, base_dir), "region", 10)


ALL_TIME_TOP_REGIONS_SQL = (
    REGION_NEWEST_SQL
    + ", totals AS (SELECT region, CAST(sum(count) AS BIGINT) AS total_count FROM region_newest GROUP BY region)"
    + top_k_sql("totals", "region", "total_count")
)


def newest_first_searches(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """First rows of the term store by batch then count, running into older batches."""
    versions = snapshots.deduplicated_versions(read_stats(spark, base_dir, "search_stats"), "search")
    return rankings.newest_first(versions, "search", limit)


def newest_first_sql(table: str, key: str, limit: int = 10) -> str:
    """SQL of the newest-first listing of a store."""
    order = f"batch_id DESC, count DESC, {key} ASC NULLS LAST"
    return f"""
WITH versions AS (SELECT {key}, batch_id, max(count) AS count FROM {table} GROUP BY {key}, batch_id)
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position, {key}, count, batch_id
FROM versions ORDER BY {order} LIMIT {limit}
"""


NEWEST_FIRST_SEARCHES_SQL = newest_first_sql("search_stats", "search")


def newest_first_regions(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """First rows of the region store by batch then count, running into older batches."""
    versions = snapshots.deduplicated_versions(read_stats(spark, base_dir, "region_stats"), "region")
    return rankings.newest_first(versions, "region", limit)


NEWEST_FIRST_REGIONS_SQL = newest_first_sql("region_stats", "region")


def latest_batch_searches(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """Top terms of the newest stored batch only."""
    top = rankings.top_k(_search_snap(spark, base_dir), "search", limit)
    return top.select(F.col("rank").cast("int"), "search", "count", "batch_id")


def latest_batch_sql(key: str, limit: int = 10) -> str:
    order = f"count DESC, {key} ASC NULLS LAST"
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, {key}, count, batch_id
FROM {key}_newest ORDER BY {order} LIMIT {limit}
"""


LATEST_BATCH_SEARCHES_SQL = SEARCH_NEWEST_SQL + latest_batch_sql("search")


def latest_batch_regions(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """Top regions of the newest stored batch only."""
    top = rankings.top_k(_region_snap(spark, base_dir), "region", limit)
    return top.select(F.col("rank").cast("int"), "region", "count", "batch_id")


LATEST_BATCH_REGIONS_SQL = REGION_NEWEST_SQL + latest_batch_sql("region")


def search_leaderboard(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """The dashboard's term table: rank, name, value, value_label, share_pct."""
    return rankings.leaderboard(_search_snap(spark, base_dir), "search", limit)


SEARCH_LEADERBOARD_SQL = SEARCH_NEWEST_SQL + leaderboard_sql("search_newest", "search")


def region_leaderboard(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """The dashboard's region table; a null region takes a slot, then is hidden."""
    return rankings.leaderboard(_region_snap(spark, base_dir), "region", limit)


REGION_LEADERBOARD_SQL = REGION_NEWEST_SQL + leaderboard_sql("region_newest", "region")


def leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five entries of the term and region leaderboards."""
    return rankings.leaders(
        {
            "search": rankings.leaderboard(_search_snap(spark, base_dir), "search"),
            "region": rankings.leaderboard(_region_snap(spark, base_dir), "region"),
        }
    )


def _top5_sql(key: str) -> str:
    return f"""
SELECT '{key}' AS board, CAST(row_number() OVER (ORDER BY count DESC, {key} ASC) AS INTEGER) AS rank, {key} AS name
FROM (SELECT * FROM {key}_newest ORDER BY count DESC, {key} ASC NULLS LAST LIMIT 10)
WHERE {key} IS NOT NULL AND {key} <> '' AND count > 0
QUALIFY rank <= 5
"""


LEADERS_SQL = BOTH_NEWEST_SQL + _top5_sql("search") + " UNION ALL " + _top5_sql("region")


def totals_by_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total count per term in the newest term snapshot."""
    return reports.totals_by(_search_snap(spark, base_dir), "search")


TOTALS_BY_SEARCH_SQL = SEARCH_NEWEST_SQL + """
SELECT search, CAST(sum(count) AS BIGINT) AS total_count FROM search_newest GROUP BY search
"""


def totals_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total count per region in the newest region snapshot, null region included."""
    return reports.totals_by(_region_snap(spark, base_dir), "region")


TOTALS_BY_REGION_SQL = REGION_NEWEST_SQL + """
SELECT region, CAST(sum(count) AS BIGINT) AS total_count FROM region_newest GROUP BY region
"""


def avg_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unweighted mean of the per-batch mean counts of the term store."""
    return reports.avg_per_batch(read_stats(spark, base_dir, "search_stats"))


AVG_PER_BATCH_SQL = f"""
SELECT avg(batch_mean) AS overall_avg
FROM (SELECT batch_id, avg(count) AS batch_mean FROM search_stats GROUP BY batch_id)
"""


def distinct_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct search values ever stored."""
    value = reports.distinct_value(read_stats(spark, base_dir, "search_stats"), "search")
    return value.select(F.col("value").alias("unique_terms"))


DISTINCT_TERMS_SQL = """
SELECT count(*) AS unique_terms FROM (SELECT DISTINCT search FROM search_stats)
"""


def distinct_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct region values ever stored, null counting as one."""
    value = reports.distinct_value(read_stats(spark, base_dir, "region_stats"), "region")
    return value.select(F.col("value").alias("unique_regions"))


DISTINCT_REGIONS_SQL = """
SELECT count(*) AS unique_regions FROM (SELECT DISTINCT region FROM region_stats)
"""


def batch_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of batch versions in the term store."""
    value = reports.distinct_value(read_stats(spark, base_dir, "search_stats"), "batch_id")
    return value.select(F.col("value").alias("batch_count"))


BATCH_COUNT_SQL = """
SELECT count(*) AS batch_count FROM (SELECT DISTINCT batch_id FROM search_stats)
"""


def grand_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searches counted by the newest term and region snapshots."""
    return reports.grand_total(_search_snap(spark, base_dir), _region_snap(spark, base_dir))


GRAND_TOTAL_SQL = BOTH_NEWEST_SQL + """
SELECT CAST(coalesce((SELECT sum(count) FROM search_newest), 0) AS BIGINT) AS search_total,
       CAST(coalesce((SELECT sum(count) FROM region_newest), 0) AS BIGINT) AS region_total
"""


def record_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows stored in the term and region stores."""
    return reports.record_count(read_stats(spark, base_dir, "search_stats"), read_stats(spark, base_dir, "region_stats"))


RECORD_COUNT_SQL = """
SELECT (SELECT count(*) FROM search_stats) AS search_rows, (SELECT count(*) FROM region_stats) AS region_rows
"""


def total_for_term(spark: SparkSession, base_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Total count of one exact term in the newest snapshot; no row when absent."""
    return reports.total_for_term(_search_snap(spark, base_dir), term)


TOTAL_FOR_TERM_SQL = SEARCH_NEWEST_SQL + f"""
SELECT search, CAST(sum(count) AS BIGINT) AS total_count FROM search_newest
WHERE search = '{DEFAULT_TERM}' GROUP BY search
"""


def snapshot_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of each stored term-store batch: rows, keys, total, copies, write range."""
    return snapshots.snapshot_versions(read_stats(spark, base_dir, "search_stats"), "search")


SNAPSHOT_VERSIONS_SQL = """
WITH pairs AS (
    SELECT batch_id, search, count, count(*) AS n,
           min(CAST(updated_at AS TIMESTAMPTZ)) AS f, max(CAST(updated_at AS TIMESTAMPTZ)) AS l
    FROM search_stats GROUP BY 1, 2, 3
), per_key AS (
    SELECT batch_id, search, sum(n) AS copies, sum(count) AS total, min(f) AS f, max(l) AS l
    FROM pairs GROUP BY 1, 2
)
SELECT batch_id, CAST(sum(copies) AS BIGINT) AS "rows", CAST(count(search) AS BIGINT) AS keys,
       CAST(sum(total) AS BIGINT) AS total, CAST(max(copies) AS BIGINT) AS copies,
       min(f) AS first_written, max(l) AS last_written
FROM per_key GROUP BY batch_id
"""


def snapshot_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the newest term, region and hour snapshots count the same searches."""
    return snapshots.snapshot_agreement(
        _search_snap(spark, base_dir), _region_snap(spark, base_dir), _time_snap(spark, base_dir)
    )


SNAPSHOT_AGREEMENT_SQL = BOTH_NEWEST_SQL + "," + NEWEST_TIME_SNAPSHOT_SQL + """
, totals AS (
    SELECT CAST(coalesce((SELECT sum(count) FROM search_newest), 0) AS BIGINT) AS search_total,
           CAST(coalesce((SELECT sum(count) FROM region_newest), 0) AS BIGINT) AS region_total,
           CAST(coalesce((SELECT sum(count) FROM time_newest), 0) AS BIGINT) AS time_total
)
SELECT *, search_total = region_total AND region_total = time_total AS agree FROM totals
"""


def hourly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored counts rolled up to hour of day over all dates."""
    return trends.hourly_totals(_time_snap(spark, base_dir))


HOURLY_TOTALS_SQL = TIME_NEWEST_SQL + """
SELECT hour, CAST(sum(count) AS BIGINT) AS count FROM time_newest GROUP BY hour
"""


def daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored counts rolled up to dates."""
    return trends.daily_totals(_time_snap(spark, base_dir))


DAILY_TOTALS_SQL = TIME_NEWEST_SQL + """
SELECT date, CAST(sum(count) AS BIGINT) AS count FROM time_newest GROUP BY date
"""


def hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly 24 rows: each hour of day, its label and its total over every stored date."""
    return trends.hourly_profile(_time_snap(spark, base_dir))


HOURLY_PROFILE_SQL = TIME_NEWEST_SQL + """
, hours AS (SELECT CAST(h AS INTEGER) AS hour FROM range(24) t(h)),
by_hour AS (SELECT hour, sum(count) AS n FROM time_newest GROUP BY hour)
SELECT hours.hour, lpad(CAST(hours.hour AS VARCHAR), 2, '0') || ':00' AS label,
       CAST(coalesce(n, 0) AS BIGINT) AS count
FROM hours LEFT JOIN by_hour USING (hour)
"""


def daily_trend(spark: SparkSession, base_dir: str, as_of: str = trends.DEFAULT_AS_OF) -> DataFrame:
    """Seven days ending on the date of ``as_of``, zero-filled, with Turkish labels."""
    return trends.daily_trend(_time_snap(spark, base_dir), as_of)


DAILY_TREND_SQL = (
    TIME_NEWEST_SQL
    + ", by_date AS (SELECT date, sum(count) AS n FROM time_newest GROUP BY date)"
    + daily_trend_sql("by_date")
)


def trailing_hours(spark: SparkSession, base_dir: str, as_of: str = trends.DEFAULT_AS_OF) -> DataFrame:
    """The 24 hourly buckets ending with the hour of ``as_of``, zero-filled."""
    return trends.trailing_hours(_time_snap(spark, base_dir), as_of)


TRAILING_HOURS_SQL = TIME_NEWEST_SQL + f"""
, starts AS (
    SELECT s FROM range(date_trunc('hour', TIMESTAMP '{trends.DEFAULT_AS_OF}') - INTERVAL 23 HOUR,
                        date_trunc('hour', TIMESTAMP '{trends.DEFAULT_AS_OF}') + INTERVAL 1 HOUR,
                        INTERVAL 1 HOUR) t(s)
)
SELECT CAST(s AS DATE) AS date, CAST(hour(s) AS INTEGER) AS hour, CAST(coalesce(t.count, 0) AS BIGINT) AS count
FROM starts LEFT JOIN time_newest t ON t.date = CAST(s AS DATE) AND t.hour = hour(s)
"""


def hours_of_date(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The stored hourly buckets of one date, without gap filling."""
    return trends.hours_of_date(_time_snap(spark, base_dir), day)


HOURS_OF_DATE_SQL = TIME_NEWEST_SQL + f"""
SELECT date, hour, count FROM time_newest WHERE date = DATE '{DEFAULT_DAY}'
"""


def latest_buckets(spark: SparkSession, base_dir: str, limit: int = 24) -> DataFrame:
    """The 24 newest non-empty hourly buckets."""
    return trends.latest_buckets(_time_snap(spark, base_dir), limit)


LATEST_BUCKETS_SQL = TIME_NEWEST_SQL + """
SELECT CAST(row_number() OVER (ORDER BY date DESC, hour DESC) AS INTEGER) AS position, date, hour, count
FROM time_newest ORDER BY date DESC, hour DESC LIMIT 24
"""


def time_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole stored hourly series, newest bucket first."""
    return trends.latest_buckets(_time_snap(spark, base_dir), None)


TIME_SERIES_SQL = TIME_NEWEST_SQL + """
SELECT row_number() OVER (ORDER BY date DESC, hour DESC) AS position, date, hour, count FROM time_newest
"""


def batch_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch job's scalar figures for both stores, as one row."""
    search_stats = read_stats(spark, base_dir, "search_stats")
    region_stats = read_stats(spark, base_dir, "region_stats")
    return reports.batch_overview(
        search_stats,
        region_stats,
        snapshots.newest_snapshot(search_stats, "search"),
        snapshots.newest_snapshot(region_stats, "region"),
    )


BATCH_OVERVIEW_SQL = BOTH_NEWEST_SQL + f"""
SELECT (SELECT count(*) FROM search_stats) AS search_rows,
       (SELECT count(*) FROM region_stats) AS region_rows,
       (SELECT count(*) FROM (SELECT DISTINCT search FROM search_stats)) AS unique_terms,
       (SELECT count(*) FROM (SELECT DISTINCT region FROM region_stats)) AS unique_regions,
       CAST(coalesce((SELECT sum(count) FROM search_newest), 0) AS BIGINT) AS search_total,
       CAST(coalesce((SELECT sum(count) FROM region_newest), 0) AS BIGINT) AS region_total,
       (SELECT count(*) FROM (SELECT DISTINCT batch_id FROM search_stats)) AS batch_count,
       (SELECT avg(m)
          FROM (SELECT avg(count) AS m FROM search_stats GROUP BY batch_id)) AS overall_avg
"""


def batch_report(spark: SparkSession, base_dir: str, report_log: str | None = None) -> DataFrame:
    """The nightly batch job: top 10 terms and regions appended to the report log.

    Both reports are previewed on the console; the rows written by this run
    are read back from the log. ``report_log`` defaults to a fresh folder
    under the session's shared storage folder.
    """
    search_snap = _search_snap(spark, base_dir)
    region_snap = _region_snap(spark, base_dir)
    run_at = datetime.datetime.now(datetime.timezone.utc)
    report = reports.batch_report(search_snap, region_snap, generated_at=F.lit(run_at))
    folder = report_log or f"{job_folder(spark, 'batch_report')}/reports"
    append_report(report, folder)
    written = spark.read.schema(REPORT_SCHEMA).parquet(folder).where(F.col("generated_at") == F.lit(run_at))
    for kind in reports.REPORT_TYPES.values():
        preview(written.where(F.col("report_type") == kind).orderBy(F.col("total_count").desc()), 10)
    return written.select("search", "region", "total_count", "report_type", "generated_at")


def term_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored terms that differ only by padding, case or Unicode form, beside the form they share."""
    return variants.term_variants(_search_snap(spark, base_dir))


TERM_VARIANTS_SQL = SEARCH_NEWEST_SQL + f"""
, forms AS (
    SELECT search, count,
           lower(regexp_replace(nfc_normalize(regexp_replace(search, '{TRIM_SQL_PATTERN}', '', 'g')),
                                '[I\u0130\u0131i]\u0307?', 'i', 'g')) AS cleaned
    FROM search_newest
)
SELECT search, cleaned, count, count(*) OVER same AS variants, CAST(sum(count) OVER same AS BIGINT) AS total
FROM forms WINDOW same AS (PARTITION BY cleaned) QUALIFY variants > 1
"""


def prune_snapshots(spark: SparkSession, base_dir: str, keep: int = 2, target: str | None = None) -> DataFrame:
    """Write the three stores with their ``keep`` newest versions only, and report what each version lost.

    The pruned stores go to the new folder ``target`` (by default one under the
    session's shared storage folder), which every store job can read like
    ``base_dir``; the given stores stay as they are. By default the newest
    version stays, and the one before it for readers at work.
    """
    target = target or job_folder(spark, "prune_snapshots")
    report = None
    for store, (keys, _) in SHARED_SETS.items():
        stats = read_stats(spark, base_dir, store)
        snapshots.pruned(stats, keep, *keys).write.parquet(table_path(target, store))
        part = snapshots.pruning_report(stats, read_stats(spark, target, store)).select(F.lit(store).alias("store"), "*")
        report = part if report is None else report.union(part)
    return report


def _pruning_sql(store: str, keys: str) -> str:
    return f"""
SELECT '{store}' AS store, batch_id, newest <= 2 AS kept, count(*) AS rows_before,
       CASE WHEN newest <= 2 THEN count(DISTINCT {keys}) ELSE 0 END AS rows_after
FROM (SELECT *, dense_rank() OVER (ORDER BY batch_id DESC) AS newest FROM {store}) GROUP BY batch_id, newest
"""


PRUNE_SNAPSHOTS_SQL = " UNION ALL ".join(
    [
        _pruning_sql("search_stats", "row(search)"),
        _pruning_sql("region_stats", "row(region)"),
        _pruning_sql("time_stats", "row(date, hour)"),
    ]
)


def reconcile_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every term, region and hour whose newest stored count differs from a recount of the message log.

    Run it once the streams have drained: a difference is a lost or doubled
    event. The log is read and decoded once for all three recounts.
    """
    keys = {
        "search_stats": F.col("search"),
        "region_stats": F.col("region"),
        "time_stats": F.concat(F.col("date").cast("string"), F.lit(" "), F.lpad(F.col("hour").cast("string"), 2, "0")),
    }
    events = decode_messages(read_messages(spark, base_dir), keep=("ingest_ts",), fields=TERM_REGION_FIELDS)
    store, key, stored = F.lit(None), F.lit(None), None
    for name, (columns, grouping) in SHARED_SETS.items():
        is_own = F.col("grouping") == grouping
        store, key = F.when(is_own, name).otherwise(store), F.when(is_own, keys[name]).otherwise(key)
        newest = snapshots.newest_snapshot(read_stats(spark, base_dir, name), *columns)
        part = newest.select(F.lit(name).alias("store"), keys[name].alias("key"), "count")
        stored = part if stored is None else stored.union(part)
    recounted = shared_counts(events, "ingest_ts").select(store.alias("store"), key.alias("key"), "count")
    return snapshots.count_differences(stored, recounted)


RECONCILE_STORES_SQL = DECODED_MESSAGES_SQL + f"""
, {newest_snapshot_sql("search_stats", "search")}, {newest_snapshot_sql("region_stats", "region")},
hour_newest AS (
    SELECT date || ' ' || lpad(CAST(hour AS VARCHAR), 2, '0') AS key, max(count) AS count FROM time_stats
    WHERE batch_id = (SELECT max(batch_id) FROM time_stats) GROUP BY 1
), sides AS (
    SELECT 'search_stats' AS store, search AS key, count AS stored, 0 AS recounted FROM search_newest
    UNION ALL SELECT 'region_stats', region, count, 0 FROM region_newest
    UNION ALL SELECT 'time_stats', key, count, 0 FROM hour_newest
    UNION ALL SELECT 'search_stats', search, 0, 1 FROM valid
    UNION ALL SELECT 'region_stats', region, 0, 1 FROM valid
    UNION ALL SELECT 'time_stats', strftime(timezone('UTC', ingest_ts), '%Y-%m-%d %H'), 0, 1 FROM valid
)
SELECT store, key, CAST(sum(stored) AS BIGINT) AS stored, CAST(sum(recounted) AS BIGINT) AS recounted,
       CAST(sum(stored) - sum(recounted) AS BIGINT) AS difference
FROM sides GROUP BY store, key HAVING sum(stored) <> sum(recounted)
"""
