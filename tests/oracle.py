"""Comparison of a job's DataFrame with its DuckDB statement."""

from __future__ import annotations

import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("search_messages", "search_stats", "region_stats", "time_stats", "search_history", "search_submissions")


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base_dir}/{table}.parquet')")
    return con


def _normal(value):
    if isinstance(value, datetime.datetime):
        return value.astimezone(datetime.timezone.utc) if value.tzinfo else value.replace(tzinfo=datetime.timezone.utc)
    # Sums of doubles depend on their order in the last digits.
    return float(f"{value:.12g}") if isinstance(value, float) else value


def normal_rows(table) -> list[tuple]:
    rows = [tuple(_normal(v) for v in row.values()) for row in table.to_pylist()]
    return sorted(rows, key=repr)


def assert_matches_sql(frame: DataFrame, sql: str, base_dir: str) -> None:
    """Same column names, same arrow types and the same rows (as a multiset)."""
    ours = frame.toArrow()
    theirs = duckdb_over(base_dir).sql(sql).to_arrow_table()
    assert ours.column_names == theirs.column_names
    for a, b in zip(ours.schema, theirs.schema):
        assert _type_family(a.type) == _type_family(b.type), (a, b)
    got, want = normal_rows(ours), normal_rows(theirs)
    assert len(got) == len(want)
    assert got == want


def _type_family(t) -> str:
    if pa.types.is_list(t):
        return f"list of {_type_family(t.value_type)}"
    text = str(t)
    if text.startswith("timestamp"):
        return "timestamp"
    return {"large_string": "string", "string_view": "string"}.get(text, text)
