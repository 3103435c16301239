"""Keeping chosen rows of a table whose ids may be NULL or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def text_key() -> Column:
    """A 64-bit key of the text; with the id it names a row, up to rows equal in both."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def retain(documents: DataFrame, winners: DataFrame) -> DataFrame:
    """The rows of ``documents`` named by ``winners``, with their columns.

    ``winners`` has ``doc_id``, ``text_key`` and how many ``copies`` of that row there are. Of rows that agree in id and text one stays. Only those rows are grouped;
    all others pass with a single join.
    """
    found = (documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_key().alias("key"))
             .join(winners, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))))
    single = found.where("copies = 1").select("row.*")
    tied = found.where("copies > 1").groupBy("id", "key").agg(F.first("row").alias("row")).select("row.*")
    return single.unionByName(tied)
