"""Display labels of languages: the data says C#, the search query and page say CSharp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Data value to query/display name where they differ.
LABEL_OVERRIDES = {"C#": "CSharp"}


def label_for(col: Column | str, labels: DataFrame | None = None) -> Column:
    """The display label of a language value; unknown values keep themselves."""
    c = F.col(col) if isinstance(col, str) else col
    expr = c
    for value, label in LABEL_OVERRIDES.items():
        expr = F.when(c == F.lit(value), F.lit(label)).otherwise(expr)
    return expr


def language_label(languages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach the lookup table's label to each language; absent ones keep their own value.

    The lookup holds one row per known language (a small, fixed dimension),
    so Spark broadcasts it once its measured size is under the join threshold.
    """
    lk = lookup.select(F.col("language").alias("_lk_language"), F.col("label").alias("_lk_label"))
    return (languages.join(lk, languages["language"] == lk["_lk_language"], "left")
            .withColumn("label", F.coalesce("_lk_label", "language"))
            .drop("_lk_language", "_lk_label"))
