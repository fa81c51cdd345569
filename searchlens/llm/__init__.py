"""Preparation of language-model training data: cleaning, scoring, de-duplication, sharding, tokens.

Each module holds one operator (DataFrames or columns in, DataFrame or column
out) and the job that applies it to a folder of Parquet tables.
"""
