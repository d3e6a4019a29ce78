"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    split_on_whitespace,
)
from tests.support import actions, to_multiset, plan_of
from vaultwright.llm import jobs, line_dedup, prefix_join
from vaultwright.llm.line_dedup import dedupe_lines
from vaultwright.session import materialize


def reference_line_dedup(rows, percent=80):
    """Compute (doc_id, text, n_lines, n_removed) using all-pairs Jaccard similarity of lines."""
    inverted_index = defaultdict(list)
    set_sizes = []
    results = {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            tokens = set(split_on_whitespace(line.lower()))
            overlaps = np.zeros(len(set_sizes), int)
            for token in tokens:
                overlaps[inverted_index[token]] += 1
                inverted_index[token].append(len(set_sizes))
            union_sizes = np.array(set_sizes) + len(tokens) - overlaps
            if not (tokens and (100 * overlaps >= percent * union_sizes).any()):
                retained_lines.append(line)
            set_sizes.append(len(tokens))
        results[doc_id, text] = (
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return [(row[0], *results[row]) for row in rows]


def run_line_dedup(spark, rows, percent=80):
    result_df = dedupe_lines(documents(spark, rows), percent)
    return result_df.select("document.doc_id", "text", "n_lines", "n_removed")


def generate_similar_documents(seed):
    """Generate documents by repeatedly mutating lines to similarities around the threshold."""
    rng = random.Random(seed)
    lines = [
        rng.sample(range(600), size) for size in (2, 4, 5, 9, 20, 58, 64, 70, 128, 260)
    ]
    while len(lines) < 1200:
        parent = rng.choice(lines)
        n_removed, n_added = (rng.randint(0, 1 + len(parent) // 4) for _ in range(2))
        retained_tokens = rng.sample(parent, max(len(parent) - n_removed, 1))
        lines.append(retained_tokens + rng.sample(range(600), n_added))
    rng.shuffle(lines)
    texts = [" ".join(f"w{token}" for token in line) for line in lines]
    return [
        (start, "\n".join(texts[start : start + 6]))
        for start in range(0, len(texts), 6)
    ]


@pytest.fixture
def pair_counts(monkeypatch):
    """Record the number of candidate pairs the operator verifies at each step."""
    counts = []

    def materialize_spy(df, label, **options):
        materialized_df = materialize(df, label, **options)
        if label == "pairs":
            counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    return counts


def test_removes_later_duplicates_and_preserves_other_data(spark):
    rows = [
        (2, "A b  c d e\n\nb c d e f\nthe end\r\nend the"),
        (1, "a b c d\n \n"),
        (3, "a b c d e f"),
        (4, None),
    ]
    result_df = dedupe_lines(documents(spark, rows))
    assert to_multiset(
        result_df.select("document.doc_id", "text", "n_removed", "emptied")
    ) == to_multiset(
        [
            (1, "a b c d\n \n", 0, False),
            (2, "\nb c d e f\nthe end\r", 2, False),
            (3, "", 1, True),
            (4, None, 0, False),
        ]
    )
    assert to_multiset(result_df.select("document.*")) == to_multiset(
        documents(spark, rows)
    )


def test_edge_cases_and_skewed_tokens_match_reference(spark, monkeypatch, large_plans):
    monkeypatch.setattr(prefix_join, "CROWD", 10)
    monkeypatch.setattr(prefix_join, "LINES_PER_LANE", 8)
    rows = [*EDGE_CASE_ROWS, *generate_similar_documents(1)]
    assert to_multiset(run_line_dedup(spark, rows)) == to_multiset(
        reference_line_dedup(rows)
    )


@pytest.mark.parametrize("percent", [65, 100])
def test_custom_thresholds_match_reference(spark, percent):
    rows = generate_similar_documents(percent)
    assert to_multiset(run_line_dedup(spark, rows, percent)) == to_multiset(
        reference_line_dedup(rows, percent)
    )


def test_near_threshold_pairs_match_reference_across_length_buckets(spark):
    lines = []
    for size in (8, 9, 16, 32, 33, 64, 70, 128, 129, 256, 300):
        min_overlap = -(-size * 80 // 100)
        for n_shared in (min_overlap - 1, min_overlap, size - 2, size - 1):
            for n_added in (0, 1, size // 10):
                words = [f"w{len(lines)}x{i}" for i in range(size + n_added)]
                lines += [" ".join(words[:size]), " ".join(words[size - n_shared :])]
    rows = list(enumerate(lines))
    assert to_multiset(run_line_dedup(spark, rows)) == to_multiset(
        reference_line_dedup(rows)
    )


def test_near_duplicates_need_few_candidate_pairs_and_no_python_udfs(
    spark, pair_counts
):
    line = generate_text(1, 60).replace("\n", " ")
    with actions(spark) as executed:
        result_df = run_line_dedup(
            spark,
            [(doc_id, replace_random_words(line, doc_id, 2)) for doc_id in range(1000)],
        )
        assert result_df.where("text != ''").count() == 1
    assert sum(pair_counts) < 10_000
    assert not re.search("Python|Pandas|Arrow", "".join(map(plan_of, executed)))


def test_handles_empty_input(spark):
    assert run_line_dedup(spark, []).isEmpty()


def test_job_matches_reference(spark, sample_folder, sample_rows):
    assert to_multiset(jobs.line_dedup(spark, sample_folder)) == to_multiset(
        reference_line_dedup(sample_rows)
    )
