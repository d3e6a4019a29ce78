"""Test the FM-index and benchmark decontamination against brute-force implementations."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    split_normalized_words,
    generate_text,
)
from tests.support import to_multiset, create_df, plan_of
from vaultwright.llm import decontamination, jobs
from vaultwright.llm.decontamination import decontaminate, drop_contaminated
from vaultwright.llm.fm_index import FMIndex, WaveletTree, build_suffix_array

BENCHMARK_ITEMS = [
    (2, generate_text(1, 30)),
    (10, generate_text(1, 30)),
    (10, generate_text(1, 30)),
    (3, "What is 6 x 7?"),
    (4, ""),
    (5, None),
    (6, "?!"),
    (None, "an item without id"),
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, "item_id long, text string", items)


def reference_contamination(rows, items):
    """Yield (doc_id, n_words, n_hit, item_ids) using a dictionary lookup for each word n-gram."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_normalized_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = split_normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(map(str, matched_ids - {None}))
        )


@given(st.lists(st.integers(1, 3), max_size=200))
def test_suffix_array_matches_naive_sort(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@given(st.lists(st.integers(0, 40), min_size=1, max_size=200))
def test_wavelet_rank_counts_preceding_occurrences(symbols):
    tree = WaveletTree(np.array(symbols))
    positions = np.arange(len(symbols))
    expected = [
        symbols[:position].count(symbol) for position, symbol in enumerate(symbols)
    ]
    assert tree.rank(np.array(symbols), positions).tolist() == expected
    assert [array.tolist() for array in tree.access_and_rank(positions)] == [
        symbols,
        expected,
    ]


@given(
    st.lists(st.integers(0, 3), max_size=300),
    st.lists(st.integers(-1, 5), min_size=1, max_size=3),
)
def test_fm_index_locates_all_occurrences(text, phrase):
    index = FMIndex(np.array(text, np.int32))
    (first,), (count,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 150])
def test_edge_cases_match_reference(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    item_words = generate_text(1, 30).split()
    rows = [
        *EDGE_CASE_ROWS,
        (
            1,
            f"{generate_text(2, 20_000)} {', '.join(item_words[5:17]).replace('t', 'T')}",
        ),
        (2, " ".join(item_words[:9])),
        (3, " ".join(item_words[9:14])),
        (4, "so WHAT is 6 x 7 - what is 6 x 7; an item without id"),
    ]
    result = decontaminate(
        documents(spark, rows).coalesce(1), create_benchmark_df(spark)
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in result
    ]
    assert to_multiset(actual) == to_multiset(
        reference_contamination(rows, BENCHMARK_ITEMS)
    )


def test_spans_are_merged_and_removed_by_code_point_offset(spark):
    rows = [(1, "Ünï 😀 What is 6 x 7? What is 6 x 7! é what is 6 x 7."), (2, None)]
    contaminated_row, null_row = decontaminate(
        documents(spark, rows), create_benchmark_df(spark)
    ).collect()
    assert list(map(tuple, contaminated_row.spans)) == [
        (2, 12, 6, 34),
        (13, 18, 38, 51),
    ]
    assert (contaminated_row.clean_text, null_row.clean_text) == ("Ünï 😀 ! é .", None)


def test_preserves_clean_rows_without_shuffle(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, "what is 6 x 7")])
    clean_df = drop_contaminated(docs, create_benchmark_df(spark))
    assert "Exchange" not in plan_of(clean_df)
    assert to_multiset(clean_df) == to_multiset(documents(spark, EDGE_CASE_ROWS))


def test_handles_empty_corpus_or_benchmark(spark):
    assert decontaminate(documents(spark, []), create_benchmark_df(spark)).isEmpty()
    result_df = decontaminate(
        documents(spark, [(1, "a b"), (2, "")]), create_benchmark_df(spark, [])
    )
    assert to_multiset(result_df.select("n_words", "n_hit")) == to_multiset(
        [(2, 0), (0, 0)]
    )


def test_job_matches_reference(spark, sample_folder, sample_rows):
    items = jobs.read_benchmark(spark, sample_folder).collect()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in reference_contamination(sample_rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(
        jobs.benchmark_leaks(spark, sample_folder).drop("spans")
    ) == to_multiset(expected)
