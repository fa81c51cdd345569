"""Stored terms that are one term to a reader: padding, case and Unicode form aside."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from searchlens.functions.text import trim_space

# The Turkish and English letters I, İ, ı and i, each with a combining dot above.
ANY_I = "[I\u0130\u0131i]\u0307?"


def _composed(text: Column) -> Column:
    """``text`` in Unicode's composed form (NFC), for which Spark has no function."""

    @pandas_udf("string")
    def compose(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    return compose(text)


def cleaned_form(term: Column) -> Column:
    """The form that all variants of a term share: trimmed, composed, every i alike, lower case."""
    return F.lower(F.regexp_replace(_composed(trim_space(term)), ANY_I, "i"))


def term_variants(snapshot: DataFrame) -> DataFrame:
    """The terms of ``snapshot`` (search, count) whose cleaned form another term shares.

    ``variants`` and ``total`` are the number of terms with that form and the
    sum of their counts.
    """
    same = Window.partitionBy("cleaned")
    return (
        snapshot.select("search", cleaned_form(F.col("search")).alias("cleaned"), "count")
        .withColumns({"variants": F.count(F.lit(1)).over(same), "total": F.sum("count").over(same)})
        .where("variants > 1")
    )
