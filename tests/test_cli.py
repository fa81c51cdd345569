"""The command-line runner."""

from __future__ import annotations

import pytest

from searchlens.__main__ import jobs, main
from searchlens.plans import message_jobs


def test_runner_knows_every_job_and_no_helper():
    known = jobs()
    assert {"search_counts", "batch_report", "stream_search_counts", "recent_searches"} <= set(known)
    assert not any(name.endswith("_sql") for name in known)


def test_runner_writes_a_result(spark, odd, scratch_dir):
    out = f"{scratch_dir}/counts"
    main(["search_counts", odd, "--out", out])
    written = spark.read.parquet(out)
    want = message_jobs.search_counts(spark, odd)
    assert written.exceptAll(want).count() == 0 and want.exceptAll(written).count() == 0


def test_runner_rejects_unknown_jobs(odd):
    with pytest.raises(SystemExit):
        main(["no_such_job", odd])
