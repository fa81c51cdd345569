"""Column expressions shared by the operators (all built-in Spark functions)."""

from searchlens.functions.labels import count_label, share_pct, turkish_day_label, hour_label
from searchlens.functions.text import trim_space
from searchlens.functions.time import (
    hour_start_utc,
    hour_utc,
    iso_utc_text,
    parse_event_time,
    parse_iso_instant,
    date_utc,
    utc_instant,
)

__all__ = [
    "count_label",
    "share_pct",
    "turkish_day_label",
    "hour_label",
    "trim_space",
    "hour_start_utc",
    "hour_utc",
    "iso_utc_text",
    "parse_event_time",
    "parse_iso_instant",
    "date_utc",
    "utc_instant",
]
