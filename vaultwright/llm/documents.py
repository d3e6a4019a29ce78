"""Helpers for joining results back to their source document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_hash() -> Column:
    """Return the `text_hash` column, which disambiguates rows with a null or duplicate `doc_id`."""
    return F.xxhash64("text").alias("text_hash")


def join_results(documents: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join results to documents on `doc_id` (null-safe) and `text_hash`.

    The document columns are nested in a `document` struct to avoid column name collisions.
    """
    nested_df = documents.select(F.struct("*").alias("document"))
    same_id = F.col("document.doc_id").eqNullSafe(F.col("doc_id"))
    return nested_df.join(
        results, same_id & (F.xxhash64("document.text") == F.col("text_hash")), how
    )
