"""Exact set membership over a known key universe, using a Bloom filter cascade.

The first level stores the member keys. The second stores the first level's false positives from the
universe, the third the second level's false positives among the members, and so on until a level
has none (Larisch et al., "CRLite", IEEE S&P 2017). Keys are compared by 128-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwright.llm.tasks import ship_library
from vaultwright.session import materialize, working_space

# Each hash halves the false positive rate. Favor fewer levels over fewer bits: levels cost Spark jobs.
MIN_HASHES = 7


def fingerprint(key: Column) -> Column:
    """Hash a key into the 128-bit fingerprint struct that a cascade expects."""
    return F.struct(
        F.xxhash64(F.lit(1), key).alias("high"), F.xxhash64(F.lit(2), key).alias("low")
    )


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter in the cascade, with hash functions unique to its level."""

    depth: int
    hashes: int
    words: np.ndarray

    def accepts(self, keys: pa.StructArray) -> np.ndarray:
        """Return a boolean mask of the fingerprints whose bits are all set."""
        accepted = np.ones(len(keys), bool)
        for word_idx, mask in _iter_probes(
            keys, self.depth, self.hashes, len(self.words)
        ):
            accepted &= self.words[word_idx] & mask != 0
        return accepted


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternate between member and non-member keys."""

    levels: Sequence[BloomLevel]

    def contains(self, keys: pa.StructArray) -> np.ndarray:
        """Test each fingerprint for membership. Results are exact within the cascade's universe."""
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level in self.levels:
            candidates = candidates[level.accepts(keys.take(candidates))]
            is_member[candidates] = level.depth % 2 == 0
        return is_member


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade from two DataFrames with a `fingerprint` column `key`; duplicates are allowed.

    The universe is scanned twice, but only the distinct keys that pass the first level are shuffled.
    The cascade's size is linear in the member count and only logarithmic in the universe size.
    """
    spark = members.sparkSession
    ship_library(spark)
    with working_space(spark):
        included = materialize(members.select("key").distinct(), "keys")
        n_members = included.count()
        if not n_members:
            return BloomCascade([])
        ratio = (
            universe.select(F.approx_count_distinct("key.high")).first()[0] / n_members
        )
        levels = [
            _build_level(included, n_members, 0, MIN_HASHES + int(ratio).bit_length())
        ]
        excluded = _filter_by_level(universe, levels[0]).distinct().subtract(included)
        excluded = materialize(excluded, "keys")
        while n_false_positives := excluded.count():
            levels.append(
                _build_level(excluded, n_false_positives, len(levels), MIN_HASHES)
            )
            included, excluded = excluded, materialize(
                _filter_by_level(included, levels[-1]), "keys"
            )
        return BloomCascade(levels)


def _build_level(keys: DataFrame, n_keys: int, depth: int, n_hashes: int) -> BloomLevel:
    n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)

    def build_partial_filter(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        words = np.zeros(n_words, np.int64)
        for batch in batches:
            for word_idx, mask in _iter_probes(batch["key"], depth, n_hashes, n_words):
                np.bitwise_or.at(words, word_idx, mask)
        nonzero_idx = np.flatnonzero(words)
        yield pa.record_batch({"word": nonzero_idx, "bits": words[nonzero_idx]})

    partial_filters = keys.mapInArrow(build_partial_filter, "word long, bits long")
    merged = (
        partial_filters.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return BloomLevel(depth, n_hashes, words)


def _filter_by_level(keys: DataFrame, level: BloomLevel) -> DataFrame:
    broadcast_level = keys.sparkSession.sparkContext.broadcast(level)

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.filter(broadcast_level.value.accepts(batch["key"]))
            for batch in batches
        )

    return keys.select("key").mapInArrow(
        filter_batches, "key struct<high: long, low: long>"
    )


def _iter_probes(
    keys: pa.StructArray, depth: int, n_hashes: int, n_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the keys' word indices and bit masks for each hash function, using the SplitMix64 mixer."""
    high, low = (
        keys.field(name).to_numpy().view(np.uint64) for name in ("high", "low")
    )
    for hash_idx in range(n_hashes):
        hashed = high + (low | 1) * np.uint64(depth << 8 | hash_idx)
        hashed = (hashed ^ hashed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        hashed = (hashed ^ hashed >> 27) * np.uint64(0x94D049BB133111EB)
        bit_idx = ((hashed ^ hashed >> 31) % np.uint64(64 * n_words)).astype(np.int64)
        yield bit_idx >> 6, 1 << (bit_idx & 63)
