"""Hashed word shingle sets for documents, and counts of the shingles unique to each text."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from vaultwright.llm.ragged import Ragged, lengths_to_bounds, is_run_start
from vaultwright.llm.tasks import Columns, arrow_schema, map_texts
from vaultwright.llm.words import NOT_SPACE, lower_ascii, split_words
from vaultwright.operators.sizing import shuffle_partitions, stored_bytes

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INPUT_BYTES_PER_BUCKET = 8 * 1024 * 1024
MULTIPLE_TEXTS = 0
PRIVATE_COUNTS_SCHEMA = "bucket int, holders binary, counts binary"


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than `width`
    words produces one shingle, and a text with no words produces none.
    """
    words = split_words(lower_ascii(Ragged.from_bytes(texts)), NOT_SPACE)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    padding = np.where(
        words.ids.lengths > 0, np.maximum(width - words.ids.lengths, 0), 0
    )
    sequences = Ragged(word_hashes.take(words.ids.values), words.ids.bounds).padded(
        0, padding
    )

    rolling_hashes = sequences.values.copy()
    for offset in range(1, width):
        rolling_hashes *= MULTIPLIER
        rolling_hashes[:-offset] += sequences.values[offset:]
    starts = sequences.window_starts(width)
    shingles = Ragged(rolling_hashes.take(starts.values), starts.bounds)
    for row in shingles:
        row.sort()
    is_first = is_run_start(shingles.values)
    is_first[shingles.bounds[:-1][shingles.lengths > 0]] = True
    return Ragged(
        shingles.values[is_first], lengths_to_bounds(shingles.count(is_first))
    )


def count_private_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Count the shingles unique to each text in a DataFrame of (`text_hash`, `text`) rows.

    Shingles are shuffled as packed arrays of truncated hashes. Each batch emits a shingle once,
    with its sole owner or the `MULTIPLE_TEXTS` sentinel, so common passages do not skew a bucket.
    Collisions between truncated hashes can only lower a count.

    Returns:
        `text_hash` and `n_private` for texts with a nonzero count.
    """
    n_partitions = shuffle_partitions(texts.sparkSession)
    input_bytes = stored_bytes(texts)
    n_buckets = (
        n_partitions
        if input_bytes == math.inf
        else max(n_partitions, math.ceil(input_bytes / INPUT_BYTES_PER_BUCKET))
    )

    def partition_shingles(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"], width)
        owners = np.repeat(batch["text_hash"].to_numpy(), sets.lengths)
        shingles, owners = _find_unique_owners(sets.values, owners)
        return _pack_buckets(
            shingles, n_buckets, shingles=shingles.astype(np.uint32), holders=owners
        )

    def count_by_owner(bucket: pa.Table) -> pa.Table:
        _, owners = _find_unique_owners(
            *_unpack_bucket(bucket, shingles=np.uint32, holders=np.uint64)
        )
        owners, counts = np.unique(owners[owners != MULTIPLE_TEXTS], return_counts=True)
        partial_counts = _pack_buckets(
            owners, n_buckets, holders=owners, counts=counts.astype(np.uint32)
        )
        return pa.table(partial_counts).cast(counts_schema)

    def sum_counts(bucket: pa.Table) -> pa.Table:
        owners, counts = _unpack_bucket(bucket, holders=np.int64, counts=np.uint32)
        owners, owner_indices = np.unique(owners, return_inverse=True)
        totals = np.bincount(owner_indices, counts).astype(np.int64)
        return pa.table({"text_hash": owners, "n_private": totals})

    counts_schema = arrow_schema(PRIVATE_COUNTS_SCHEMA)
    by_shingle = map_texts(
        texts, partition_shingles, "bucket int, shingles binary, holders binary"
    )
    by_owner = by_shingle.groupBy("bucket").applyInArrow(
        count_by_owner, PRIVATE_COUNTS_SCHEMA
    )
    return by_owner.groupBy("bucket").applyInArrow(
        sum_counts, "text_hash long, n_private long"
    )


def _pack_buckets(keys: np.ndarray, n_buckets: int, **arrays: np.ndarray) -> Columns:
    """Range-partition sorted 64-bit keys into one row per bucket, with array slices as bytes."""
    bucket_ids = (keys >> 32) * n_buckets >> 32
    starts = np.flatnonzero(is_run_start(bucket_ids))
    bounds = np.append(starts, len(keys))
    packed_columns = {
        name: Ragged(values, bounds).to_bytes() for name, values in arrays.items()
    }
    return {"bucket": bucket_ids[starts], **packed_columns}


def _unpack_bucket(bucket: pa.Table, **dtypes: type) -> list[np.ndarray]:
    return [
        Ragged.from_bytes(bucket[name].combine_chunks(), dtypes[name]).values
        for name in dtypes
    ]


def _find_unique_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles, each with its sole owner or `MULTIPLE_TEXTS`."""
    order = np.argsort(shingles)
    shingles = shingles.take(order)
    owners = owners.take(order)
    is_first = is_run_start(shingles)
    starts = np.flatnonzero(is_first)
    conflicts = np.flatnonzero(is_run_start(owners) & ~is_first)
    unique_owners = owners.take(starts)
    unique_owners[np.searchsorted(starts, conflicts) - 1] = MULTIPLE_TEXTS
    return shingles.take(starts), unique_owners
