"""Message topics and append-only logs: publish, quarantine, report log."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_messages(messages: DataFrame, target: str, fmt: str = "text", options: dict | None = None) -> None:
    """Write keyless messages (a string ``value`` column), one JSON text per message.

    ``fmt="kafka"`` publishes to a topic (``options`` carry ``topic`` and the
    ``kafka.*`` producer settings); ``fmt="text"`` appends one line per
    message to the folder ``target``.
    """
    frame = messages.select("value")
    if fmt == "kafka":
        frame.write.format("kafka").options(**(options or {})).save()
    else:
        frame.write.mode("append").options(**(options or {})).format(fmt).save(target)


def write_quarantine(rejected: DataFrame, folder: str) -> None:
    """Append quarantined messages, raw value kept, to their own folder."""
    rejected.write.mode("append").parquet(folder)


def append_report(report: DataFrame, folder: str) -> None:
    """Append report rows to the report log, partitioned by report_type."""
    report.write.mode("append").partitionBy("report_type").parquet(folder)


def preview(frame: DataFrame, rows: int = 10) -> None:
    """Console sink: print the first ``rows`` rows untruncated."""
    frame.show(rows, truncate=False)
