"""Physical plans: built-in expressions only, ordered limits, group limits, pruned scans."""

from __future__ import annotations

from searchlens.plans import history_jobs, message_jobs, store_jobs


def plan_text(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def _no_python(plan: str) -> None:
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_flagship_is_an_ordered_limit_over_a_pruned_scan(spark, sf001):
    plan = plan_text(message_jobs.top_searches_from_messages(spark, sf001))
    _no_python(plan)
    assert "TakeOrderedAndProject" in plan
    assert "HashAggregate" in plan
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "ReadSchema: struct<value:binary>" in scan


def test_recent_searches_limit_each_client_before_the_shuffle(spark, sf001):
    plan = plan_text(history_jobs.recent_searches(spark, sf001))
    _no_python(plan)
    assert "WindowGroupLimit" in plan


def test_newest_snapshot_filters_by_one_scalar(spark, sf001):
    plan = plan_text(store_jobs.top_searches(spark, sf001))
    _no_python(plan)
    assert "Subquery" in plan and "TakeOrderedAndProject" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_no_job_uses_python_or_cartesian_products(spark, sf001):
    for module in (message_jobs, store_jobs):
        for name in ("search_counts", "region_counts", "summary", "batch_overview", "leaders", "snapshot_agreement"):
            job = getattr(module, name, None)
            if job is None:
                continue
            plan = plan_text(job(spark, sf001))
            _no_python(plan)
            assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_daily_trend_from_messages_pushes_the_window_to_the_scan(spark, sf001):
    plan = plan_text(message_jobs.daily_trend_from_messages(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "GreaterThanOrEqual(ingest_ts" in scan.split("PushedFilters:")[1]


def test_message_jobs_decode_each_message_once(spark, sf001):
    """No filter holds the JSON parser, so it runs once per message."""
    for job in (message_jobs.search_counts, message_jobs.region_counts, message_jobs.time_counts,
                message_jobs.clean_term_counts, message_jobs.heavy_hitter_terms, message_jobs.valid_searches,
                message_jobs.message_event_time, message_jobs.time_buckets, message_jobs.late_message_share):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        filters = [line for line in plan.splitlines() if "Filter" in line]
        assert not any("from_json" in line for line in filters), job.__name__


def test_vocabulary_is_shuffled_once_and_scanned_few_times(spark, sf001):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert plan_text(store_jobs.totals_by_search(spark, sf001)).count("Exchange hashpartitioning(search") == 1
        assert plan_text(store_jobs.summary(spark, sf001)).count("FileScan") < 5
        assert plan_text(store_jobs.batch_overview(spark, sf001)).count("FileScan") < 10
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
