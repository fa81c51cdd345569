"""searchlens: search-event analytics on Spark.

Decodes the raw search-event log, keeps running counts per term, region and
hour (in batch or with Structured Streaming), stores them as versioned
snapshots, and answers the dashboard and report questions built on them:
top searches and regions, ranked shares, gap-filled hourly and daily trends,
each client's recent searches, summaries and batch reports.

Every operator is a plain function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst can push filters and prune columns.
"""

__version__ = "0.1.0"
