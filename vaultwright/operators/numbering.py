"""Assign gapless row numbers without a global window.

Rows are materialized with their position in their partition, so the numbers are stable across task
retries. Only one count per partition is collected to compute the offsets. Inputs must have a
deterministic read order, as file sources do.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from vaultwright.functions.columns import array_literal
from vaultwright.operators.sizing import repartition_if_small
from vaultwright.session import materialize

# monotonically_increasing_id() stores the row index in the lower 33 bits and the partition ID above.
INDEX_BITS = 33


def number_rows(table: DataFrame) -> DataFrame:
    """Prepend a `row_id` column numbered from 1 to N in read order."""
    return _numbered(repartition_if_small(_with_row_positions(table)))


def number_rows_by_content(table: DataFrame) -> DataFrame:
    """Number rows like `number_rows`, but sorted by all columns ascending with nulls last.

    Duplicate rows get consecutive numbers. The original row position is the last sort key, so a
    large group of duplicates is split across several range partitions.
    """
    order_by = [F.asc_nulls_last(name) for name in table.columns]
    return _numbered(
        _with_row_positions(_with_row_positions(table).orderBy(*order_by, "_place"))
    )


def _with_row_positions(df: DataFrame) -> DataFrame:
    return df.withColumn("_place", F.monotonically_increasing_id())


def _numbered(indexed_df: DataFrame) -> DataFrame:
    indexed_df = materialize(indexed_df, "numbered")
    partition_id = F.shiftright("_place", INDEX_BITS).cast("int")
    row_index = F.col("_place").bitwiseAND(2**INDEX_BITS - 1)

    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    preceding_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    partition_offsets = array_literal(
        accumulate(preceding_sizes, initial=1), LongType()
    )
    row_id = F.get(partition_offsets, partition_id) + row_index
    return indexed_df.select(row_id.alias("row_id"), "*").drop("_place")
