"""Union DataFrames and deduplicate them by key.

Deduplication uses aggregates rather than windows, so partial aggregation reduces a hot key to one
row per input partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by` ascending with nulls first.

    The remaining columns break ties, so the result does not depend on input order.
    """
    tiebreakers = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    first_row = F.min(F.struct(*order_by, *tiebreakers)).alias("first")
    output_columns = [name if name in keys else f"first.{name}" for name in df.columns]
    return df.groupBy(*keys).agg(first_row).select(*output_columns)


def latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the latest row per key. Rows with the same key and `load_date` must be identical."""
    latest_values = [
        F.max_by(name, "load_date").alias(name) for name in df.columns if name != key
    ]
    return df.groupBy(key).agg(*latest_values)
