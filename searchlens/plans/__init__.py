"""Named jobs: each reads the tables of a folder and returns its result.

Every job is a function of ``(spark, base_dir)``; parameters have the
defaults the dashboard and the batch job use. Where a job's result can be
stated in SQL, the statement sits beside it as a constant named for what it
computes; the tests run it on DuckDB over the same Parquet tables.
"""
