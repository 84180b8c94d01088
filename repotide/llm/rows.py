"""Rows that repeat an identifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_id(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Of rows that share an identifier, keep the one with the longest text (of equally long ones, the greatest).

    Rows without an identifier all stay. A table without repeats, as is usual, is
    returned as it is, after a count of its identifiers alone.
    """
    key = F.col(id_col)
    named = docs.where(key.isNotNull())
    if named.groupBy(key).count().where("count > 1").isEmpty():
        return docs
    order = F.struct(F.coalesce(F.char_length(text_col), F.lit(-1)), F.col(text_col))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    kept = named.groupBy(key.alias("_key")).agg(F.max_by(row, order).alias("_row")).select("_row.*")
    return kept.unionByName(docs.where(key.isNull()))
