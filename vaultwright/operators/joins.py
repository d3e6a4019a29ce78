"""Lookup joins that handle skewed join keys on the fact side."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.columns import timestamp_ntz_literal
from vaultwright.operators.sizing import is_small
from vaultwright.operators.skew import find_hot_keys, may_have_long_histories

LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
MAX_FILTER_KEYS = 1_000


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    profile: DataFrame | None = None,
    salt_by: Sequence[str] | None = None,
    lookup_profile: DataFrame | None = None,
) -> DataFrame:
    """Compute `facts_df.join(lookup_df, on, how)` without sending a hot key to a single task.

    The lookup is broadcast if its inputs fit the broadcast threshold. Otherwise fact rows with hot
    keys are salted across tasks, and only the lookup rows for those keys are replicated.

    Args:
        facts_df: the side with many rows per key. Salting cannot split exact duplicates, so
            deduplicate or aggregate them first.
        lookup_df: the side with few rows per key. Must not be larger than its input tables.
        on: the join keys.
        how: one of `LOOKUP_JOIN_TYPES`.
        profile: a cheaper DataFrame with the key distribution of `facts_df`, usually its base table.
        salt_by: columns that distinguish fact rows with the same key; all columns by default.
        lookup_profile: a DataFrame with the key distribution of `lookup_df`, if it may be skewed too.
            Its hot keys are then salted, and matching fact rows are replicated for each salt value.
    """
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(f"a lookup join cannot be of type {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    if is_small(lookup_df):
        return facts_df.join(F.broadcast(lookup_df), keys, how)

    hot_fact_keys = find_hot_keys(facts_df if profile is None else profile, keys)
    salt_columns = []
    can_salt_lookup = lookup_profile is not None and how in ("inner", "left")
    if can_salt_lookup and (hot_lookup_keys := find_hot_keys(lookup_profile, keys)):
        lookup_df = lookup_df.withColumn(
            "_part", hot_lookup_keys.salt(*lookup_df.columns)
        )
        lookup_salts_df = (
            lookup_df.filter(hot_lookup_keys.is_hot()).select(*keys, "_part").distinct()
        )
        facts_df = facts_df.join(F.broadcast(lookup_salts_df), keys, "left").fillna(
            {"_part": 0}
        )
        salt_columns.append("_part")
    if hot_fact_keys:
        facts_df = facts_df.withColumn(
            "_salt", hot_fact_keys.salt(*(salt_by or facts_df.columns))
        )
        lookup_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), hot_fact_keys.salts() - 1))
        )
        salt_columns.append("_salt")
    return facts_df.join(lookup_df, [*keys, *salt_columns], how).drop(*salt_columns)


def history_join(
    versions_df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: str = "inner",
    *,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join like `lookup_join`, for rows unique per key and load date, which rarely need salting."""
    profile = versions_df if profile is None else profile
    if is_small(lookup_df) or may_have_long_histories(profile):
        return lookup_join(
            versions_df, lookup_df, on, how, profile=profile, salt_by=["load_date"]
        )
    return versions_df.join(lookup_df, on, how)


def anti_join(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `existing_df`. Expects `rows` to be unique per key.

    If only `rows` is small, `existing_df` is prefiltered on the first join key to avoid shuffling
    all of it.
    """
    keys, existing_df = list(keys), existing_df.select(*keys)
    if is_small(existing_df):
        return rows.join(F.broadcast(existing_df), keys, "left_anti")
    if is_small(rows):
        [existing_df] = filter_by_keys([existing_df], rows, keys[0])
    return rows.join(existing_df.distinct(), keys, "left_anti")


def filter_by_keys(
    tables: Sequence[DataFrame], filter_df: DataFrame, key: str
) -> list[DataFrame]:
    """Filter each table to the rows whose `key` is in `filter_df`, preserving duplicates.

    A short key list becomes a predicate pushed down to the file scan, which avoids a shuffle.
    Longer lists fall back to `skew_aware_semi_join`.
    """
    values = [
        row[key] for row in filter_df.select(key).distinct().take(MAX_FILTER_KEYS + 1)
    ]
    if len(values) > MAX_FILTER_KEYS:
        return [skew_aware_semi_join(table, filter_df, key) for table in tables]
    literals = [
        timestamp_ntz_literal(value) if isinstance(value, datetime) else value
        for value in values
    ]
    predicate = F.col(key).isin(literals)
    return [table.filter(predicate) for table in tables]


def skew_aware_semi_join(df: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Semi-join a DataFrame that may contain exact duplicates, which salting cannot split.

    The few hot keys present in `filter_df` are broadcast, so their rows are never shuffled.
    """

    def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        return rows.join(keys_df, key, "left_semi").select(*df.columns)

    keys_df = filter_df.select(key).distinct()
    if is_small(keys_df):
        return semi_join(df, F.broadcast(keys_df))
    if not (hot_keys := find_hot_keys(df, [key])):
        return semi_join(df, keys_df)
    hot_matches_df = semi_join(df, F.broadcast(keys_df.filter(hot_keys.is_hot())))
    return hot_matches_df.union(semi_join(df.filter(~hot_keys.is_hot()), keys_df))
