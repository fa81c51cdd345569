"""Run one job from the command line.

    python -m searchlens JOB TABLES [--out PATH] [--show N] [--master URL]

JOB is a job name (``search_counts``, ``batch_report``, ...), TABLES the folder
holding the input tables. With ``--out`` the result is written there as
Parquet (the write fails if the path exists); otherwise its first rows are
printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from searchlens.plans import history_jobs, message_jobs, store_jobs, stream_jobs, submission_jobs
from searchlens.session import build_session

JOB_MODULES = (message_jobs, store_jobs, history_jobs, stream_jobs, submission_jobs)


def jobs() -> dict[str, Callable]:
    """Every job function of the plan modules: public, defined there, taking (spark, base_dir, ...)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def live(argv: list[str]) -> None:
    """``python -m searchlens live``: the streaming job over a folder of message files."""
    parser = argparse.ArgumentParser(prog="python -m searchlens live", description="Keep the snapshot stores up to date.")
    parser.add_argument("source", help="folder that message files arrive in, or the broker's address with --topic")
    parser.add_argument("folder", help="shared folder of the stores and the checkpoint; the same one resumes")
    parser.add_argument("--topic", help="read this Kafka topic")
    parser.add_argument("--max-per-batch", type=int, help="most files, or records of a topic, in a micro-batch")
    parser.add_argument("--retain", type=int, default=3, help="versions to keep of each store (default 3)")
    parser.add_argument("--once", action="store_true", help="stop when all present messages are counted")
    parser.add_argument("--master", help="Spark master URL; by default the session's own")
    args = parser.parse_args(argv)
    spark = build_session(args.master, "searchlens-live")
    trigger = {"availableNow": True} if args.once else None
    if args.topic:
        options = {"kafka.bootstrap.servers": args.source, "subscribe": args.topic, "startingOffsets": "earliest"}
        if args.max_per_batch:
            options["maxOffsetsPerTrigger"] = str(args.max_per_batch)
        stream_jobs.run_live(spark, args.source, args.folder, "kafka", options, None, args.retain, trigger)
    else:
        stream_jobs.run_live(spark, args.source, args.folder, "parquet", None, args.max_per_batch, args.retain, trigger)


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["live"]:
        return live(argv[1:])
    parser = argparse.ArgumentParser(prog="python -m searchlens", description="Run one search-analytics job.")
    parser.add_argument("job", help="job name, one of: " + ", ".join(sorted(jobs())))
    parser.add_argument("tables", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--master", help="Spark master URL; by default the session's own")
    args = parser.parse_args(argv)
    known = jobs()
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}")
    spark = build_session(args.master, f"searchlens-{args.job}")
    result = known[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
