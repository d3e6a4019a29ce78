"""Data skew detection and hot key salting.

All statistics here are estimates. They affect how work is distributed, never the results. Each
statistic is computed once per DataFrame and cached for reuse across joins and windows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from vaultwright.functions.columns import array_literal
from vaultwright.operators.sizing import is_small, shuffle_partitions, stored_bytes

SAMPLE_BYTES = 8 * 1024 * 1024
HOT_SHARE_OF_A_TASK = 0.5
MIN_HOT_ROWS = 1_000
MAX_HOT_KEYS = 1_000
SALTS_PER_TASK = 16
LONG_HISTORY = 20_000

_profiles: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of `columns`. `parts` maps each key's hash to its number of salt buckets."""

    columns: Sequence[str]
    parts: Mapping[int, int]

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return F.xxhash64(*self.columns).isin(*self.parts)

    def salts(self) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if the key is not hot."""
        hashes = array_literal(self.parts, LongType())
        counts = F.map_from_arrays(
            hashes, array_literal(self.parts.values(), IntegerType())
        )
        return F.when(
            self.is_hot(), F.element_at(counts, F.xxhash64(*self.columns))
        ).otherwise(1)

    def salts_sql(self, alias: str) -> str:
        """Return the SQL equivalent of `salts` for the given table alias."""
        key = ", ".join(f"{alias}.{column}" for column in self.columns)
        map_entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.parts.items()
        )
        return f"coalesce(try_element_at(map({map_entries}), xxhash64({key})), 1)"

    def salt(self, *columns: str) -> Column:
        """Return a row's salt bucket. Hashing keeps it deterministic across task retries."""
        return F.pmod(F.hash(*columns), self.salts())


def sample_fraction(rows: DataFrame) -> float:
    """Return the sampling fraction that yields about `SAMPLE_BYTES` of data."""
    size = stored_bytes(rows)
    return SAMPLE_BYTES / size if SAMPLE_BYTES < size < math.inf else 1.0


def find_hot_keys(rows: DataFrame, columns: Sequence[str]) -> HotKeys | None:
    """Sample the rows and return the keys that would dominate a shuffle partition, if any.

    Any key outside the `MAX_HOT_KEYS` most frequent accounts for less than 0.1% of the rows.
    """
    fraction = sample_fraction(rows)
    profile = _profiles.setdefault(rows, {})
    if (cache_key := (*columns, fraction, MAX_HOT_KEYS)) not in profile:
        sample = rows.select(F.xxhash64(*columns).alias("key")).sample(fraction, seed=0)
        ranked_keys = sample.rollup("key").count().orderBy(F.desc("count"))
        profile[cache_key] = ranked_keys.take(MAX_HOT_KEYS + 1)
    key_counts = dict(profile[cache_key])

    rows_per_task = key_counts.pop(None, 0) / shuffle_partitions(rows.sparkSession)
    salt_counts = {
        key: math.ceil(SALTS_PER_TASK * count / rows_per_task)
        for key, count in key_counts.items()
        if count > max(HOT_SHARE_OF_A_TASK * rows_per_task, MIN_HOT_ROWS * fraction)
    }
    return HotKeys(columns, salt_counts) if salt_counts else None


def may_have_long_histories(rows: DataFrame, time_col: str = "load_date") -> bool:
    """Return whether a key could still be hot after deduplicating by key and time.

    A warehouse normally has a few thousand load dates, which rules this out at any data volume.
    Only the time column is read, so pass the rows before deduplication.
    """
    if is_small(rows):
        return False
    if time_col not in (profile := _profiles.setdefault(rows, {})):
        profile[time_col] = rows.select(F.approx_count_distinct(time_col)).first()[0]
    return profile[time_col] > LONG_HISTORY
