"""Repartition rows by hash key without shuffling hashes as strings.

Hashes do not compress, so they would dominate the shuffle write size of vault rows. They are either
packed before the shuffle or computed after it. Results are partitioned by key, so aggregates,
windows and bucketed writes on that key need no further shuffle. Pre-aggregate hot keys first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.hashing import pack_hash, unpack_hash
from vaultwright.operators.frames import union_all


def repartition_by_key(
    df: DataFrame, key: str, hash_columns: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition by `key`, packing hashes for the shuffle. `key` must be one of `hash_columns`."""
    packed_df = df.withColumns({name: pack_hash(name) for name in hash_columns})
    shuffled_df = packed_df.repartition(num_partitions, unpack_hash(key))
    return shuffled_df.withColumns({name: unpack_hash(name) for name in hash_columns})


def repartition_with_source(
    df: DataFrame,
    source_df: DataFrame,
    derived_columns: Mapping[str, Column],
    key: str,
    hash_columns: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Union `df` with the `derived_columns` of `source_df`, partitioned as in `repartition_by_key`.

    Only the source columns that `derived_columns` depend on are shuffled. Columns missing from
    either side are filled with nulls.
    """
    packed_columns = [
        (pack_hash(name) if name in hash_columns else F.col(name)).alias(name)
        for name in df.columns
    ]

    def build_output_column(name: str) -> Column:
        existing_value = None
        if name in df.columns:
            existing_value = (
                unpack_hash(F.col("_row")[name])
                if name in hash_columns
                else F.col("_row")[name]
            )
        return F.when(F.isnull("_row"), derived_columns.get(name)).otherwise(
            existing_value
        )

    combined_df = union_all(
        [source_df, df.select(F.struct(*packed_columns).alias("_row"))]
    )
    names = dict.fromkeys([*df.columns, *derived_columns])
    return (
        combined_df.repartition(num_partitions, build_output_column(key))
        .select(*map(build_output_column, names))
        .toDF(*names)
    )
