"""Detect and remove benchmark contamination, using one FM-index per training shard.

Each task splits its documents into shards of a few megabytes and builds a word-level index of each.
Benchmark windows (word n-grams) are found by backward search, and the matches are located and merged
into spans. The corpus is never shuffled, so large sources or duplicate clusters cannot cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwright.llm.fm_index import FMIndex
from vaultwright.llm.ragged import Ragged, lists_by_row, concat_ranges
from vaultwright.llm.tasks import Columns, make_text_udf
from vaultwright.llm.words import (
    NOT_SPACE_OR_PUNCTUATION,
    code_point_offsets,
    lower_ascii,
    split_words,
)
from vaultwright.session import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 16 * 1024 * 1024
SPANS = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
LEAKS = f"n_words long, n_hit long, spans {SPANS}, item_ids array<string>"


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Find and remove every occurrence of `window_size` consecutive words from a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A shorter item
    forms a single window. Null or empty texts have no words and never match. Items are deduplicated;
    an item with a null id produces spans but is omitted from `item_ids`. Each document row yields one
    output row, including duplicates and rows with a null id. Other columns are ignored.

    Args:
        documents: DataFrame with `doc_id` and `text`.
        benchmark: DataFrame with `item_id` and `text`. It is broadcast in blocks of about
            `BLOCK_BYTES`, and each block requires one pass over the documents.
        window_size: number of words per window.

    Returns:
        `doc_id`, `n_words`, `n_hit` (words covered by a match), `spans` (maximal runs of matched
        words, as word and code point offsets, end-exclusive), `item_ids` (as sorted strings) and
        `clean_text` (the text with the spans removed).
    """
    return _with_contamination(
        documents.select("doc_id", "text"), benchmark, window_size
    ).select(
        "document.doc_id",
        "leaks.n_words",
        "leaks.n_hit",
        "leaks.spans",
        F.sort_array(F.array_compact("item_ids")).alias("item_ids"),
        _remove_spans(F.col("document.text"), F.col("leaks.spans")).alias("clean_text"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents in which `decontaminate` finds no matches, preserving all columns."""
    return (
        _with_contamination(documents, benchmark, window_size)
        .filter("leaks.n_hit = 0")
        .select("document.*")
    )


@dataclass(frozen=True)
class _BenchmarkWindows:
    """Sliding windows over a benchmark block, as slices of `words` (indices into `vocabulary`)."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, block: pa.Table, window_size: int) -> _BenchmarkWindows:
        texts = Ragged.from_bytes(block["text"].combine_chunks())
        words = split_words(lower_ascii(texts), NOT_SPACE_OR_PUNCTUATION)
        widths = np.minimum(words.ids.lengths, window_size)
        window_counts = (words.ids.lengths - widths + 1) * (widths > 0)
        item_idx = np.repeat(np.arange(len(block)), window_counts)
        starts = concat_ranges(words.ids.bounds[:-1], window_counts)
        item_ids = block["item_id"].combine_chunks()
        return cls(
            words.vocabulary,
            words.ids.values,
            starts,
            widths[item_idx],
            item_idx,
            item_ids,
        )


def _with_contamination(
    documents: DataFrame, benchmark: DataFrame, window_size: int
) -> DataFrame:
    if window_size < 1:
        raise ValueError("a window has at least one word")
    spark = documents.sparkSession
    df = documents.select(
        F.struct("*").alias("document"),
        F.struct(F.array().cast(SPANS).alias("spans")).alias("leaks"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    broadcast_windows = None
    for block in _iter_benchmark_blocks(benchmark):
        if broadcast_windows is not None:
            df = materialize(df, "leaks")
            broadcast_windows.unpersist()
        broadcast_windows = spark.sparkContext.broadcast(
            _BenchmarkWindows.of(block, window_size)
        )
        search_udf = make_text_udf(
            spark, partial(_search_shard, broadcast_windows), LEAKS
        )
        df = df.withColumn("leaks", search_udf("document.text", "leaks.spans"))
        df = df.withColumn("item_ids", F.array_union("item_ids", "leaks.item_ids"))
    return df


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter("text != ''")
        .distinct()
    )
    total_bytes = items.select(
        F.sum(F.octet_length(F.concat_ws("", "item_id", "text")))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / BLOCK_BYTES)
    for block in range(n_blocks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block
        ).toArrow()


def _search_shard(
    block: Broadcast[_BenchmarkWindows], column: pa.Array, known_spans: pa.Array
) -> Columns:
    windows = block.value
    texts = Ragged.from_bytes(column)
    words = split_words(lower_ascii(texts), NOT_SPACE_OR_PUNCTUATION)
    # End each document with a sentinel that no window contains, so matches cannot span documents.
    shard = words.ids.padded(len(words.vocabulary))
    symbols = pc.index_in(windows.vocabulary, words.vocabulary).fill_null(-1).to_numpy()
    starts, ends, matches = _find_occurrences(shard, symbols[windows.words], windows)

    prior_spans = known_spans.flatten()
    doc_offsets = np.repeat(shard.bounds[:-1], known_spans.value_lengths())
    starts, ends = _merge_intervals(
        np.append(starts, doc_offsets + prior_spans.field("first_word").to_numpy()),
        np.append(ends, doc_offsets + prior_spans.field("end_word").to_numpy()),
    )
    rows = shard.rows_at(starts)
    byte_offsets = np.stack([words.starts[starts - rows], words.ends[ends - rows - 1]])
    spans = pa.StructArray.from_arrays(
        [
            starts - shard.bounds[rows],
            ends - shard.bounds[rows],
            *code_point_offsets(texts, rows, byte_offsets),
        ],
        ["first_word", "end_word", "start", "end"],
    )
    item_ids = windows.item_ids.take(matches["item"].to_numpy())
    return {
        "n_words": words.ids.lengths,
        "n_hit": np.bincount(rows, ends - starts, len(texts)),
        "spans": lists_by_row(rows, spans, len(texts)),
        "item_ids": lists_by_row(matches["row"].to_numpy(), item_ids, len(texts)),
    }


def _find_occurrences(
    shard: Ragged, symbols: np.ndarray, windows: _BenchmarkWindows
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Return all match start and end offsets, and the distinct (`row`, `item`) pairs sorted by row.

    A phrase shared by multiple windows is located only once.
    """
    index = FMIndex(shard.values)
    first_rows, counts = index.search(symbols, windows.starts, windows.lengths)
    matched_idx = np.flatnonzero(counts)
    matches = np.stack(
        [first_rows[matched_idx], counts[matched_idx], windows.lengths[matched_idx]]
    )
    distinct_matches, window_phrase_ids = np.unique(
        matches, axis=1, return_inverse=True
    )
    first_rows, counts, lengths = distinct_matches

    starts = index.locate(concat_ranges(first_rows, counts))
    phrase_ids = np.repeat(np.arange(len(counts)), counts)
    phrase_rows = _distinct(
        pa.table({"phrase": phrase_ids, "row": shard.rows_at(starts)})
    )
    phrase_items = _distinct(
        pa.table({"phrase": window_phrase_ids, "item": windows.items[matched_idx]})
    )
    pairs = phrase_rows.join(phrase_items, "phrase", use_threads=False).drop_columns(
        "phrase"
    )
    return starts, starts + lengths[phrase_ids], _distinct(pairs).sort_by("row")


def _distinct(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    gap_before = np.ones(len(starts) + 1, bool)
    gap_before[1:-1] = starts[1:] > ends[:-1]
    return starts[gap_before[:-1]], ends[gap_before[1:]]


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(text)))
    parts = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.when(F.size(spans) == 0, text).otherwise(F.array_join(parts, ""))
