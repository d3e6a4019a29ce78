"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    lower_ascii,
    generate_text,
    split_on_whitespace,
)
from tests.support import to_multiset, create_df
from vaultwright.llm import jobs, metric_join, voronoi
from vaultwright.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from vaultwright.llm.ragged import Ragged
from vaultwright.session import materialize


def shingles(text):
    words = split_on_whitespace(lower_ascii(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_similar_pairs(sets, percent=75):
    return [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if left
        and 100 * min(len(left), len(right)) >= percent * max(len(left), len(right))
        if (100 + percent) * len(left & right) >= percent * (len(left) + len(right))
    ]


def reference_component_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return [min(components[node]) for node in nodes]


def reference_near_duplicates(rows):
    ids = [doc_id for doc_id, _ in rows]
    sets = [shingles(text) for _, text in rows]
    edges = [
        (ids[i], ids[j])
        for i, j in find_similar_pairs(sets)
        if None not in (ids[i], ids[j])
    ]
    return zip(ids, map(len, sets), reference_component_ids(ids, edges))


def generate_similar_sets(seed, n_sets):
    """Generate sets by repeated mutation around the similarity threshold, with some outliers."""
    rng, sets = random.Random(seed), [set(range(40))]
    while len(sets) < n_sets:
        parent = sorted(rng.choice(sets))
        n_edits = rng.choice([0, 1, 3, 5, 6, 7, 8, 25])
        retained_elements = rng.sample(parent, max(len(parent) - n_edits, 1))
        sets.append({*retained_elements, *rng.sample(range(400), n_edits)})
    rng.shuffle(sets)
    return sets


def to_ragged(sets):
    return Ragged.from_lists(pa.array(map(sorted, sets)))


@pytest.mark.parametrize("percent", [50, 75, 90])
@pytest.mark.parametrize("seed", range(8))
def test_region_clustering_matches_reference(seed, percent):
    sets = generate_similar_sets(seed, 20 + 40 * seed)
    expected = reference_component_ids(
        range(len(sets)), find_similar_pairs(sets, percent)
    )
    assert (
        voronoi.cluster_region(to_ragged(sets), 1 - percent / 100).tolist() == expected
    )


@pytest.mark.parametrize("seed", range(8))
def test_overlapping_partitions_colocate_all_similar_pairs(seed):
    sets = generate_similar_sets(seed, 300)
    space = voronoi.SetSpace(to_ragged(sets))
    distances = np.array([space.distances(pivot, space.sets) for pivot in range(16)])
    membership = voronoi.split(distances, 0.25).holds
    assert len(sets) < membership.sum() and membership.sum(axis=1).max() < len(sets)
    assert all(
        (membership[:, i] & membership[:, j]).any() for i, j in find_similar_pairs(sets)
    )


def test_splitting_or_tiling_oversized_regions_preserves_components(spark, monkeypatch):
    def assign_single_region(sets_df, percent):
        return sets_df.selectExpr("set_id", "0L AS region")

    monkeypatch.setattr(metric_join, "TASK_SETS", 32)
    monkeypatch.setattr(metric_join, "_first_regions", assign_single_region)
    sets = generate_similar_sets(3, 250)
    rows = [(set_id, set_id, sorted(elements)) for set_id, elements in enumerate(sets)]
    input_df = materialize(
        create_df(spark, "set_id long, node long, elements array<long>", rows), "sets"
    )
    edges = metric_join.find_spanning_edges(input_df, 75).collect()
    nodes = range(len(sets))
    assert reference_component_ids(nodes, edges) == reference_component_ids(
        nodes, find_similar_pairs(sets)
    )


def test_edge_cases_transitive_chains_and_dense_clusters_match_reference(
    spark, monkeypatch, large_plans
):
    monkeypatch.setattr(metric_join, "TASK_SETS", 32)
    words = generate_text(5, 200).split()
    shared_prefix = generate_text(6, 80)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (100 + n, replace_random_words(generate_text(4, 100), n, n % 5))
            for n in range(80)
        ),
        *((200 + n, " ".join(words[10 * n : 10 * n + 100])) for n in range(10)),
        *(
            (300 + n, f"{shared_prefix} {generate_text(300 + n, 2 * n)}")
            for n in range(20)
        ),
        *(
            (400, "a b c d e f g"),
            (401, "A B\tc d e f g h"),
            (402, "a b c d e f g x y"),
        ),
        *(
            (403, "ONE"),
            (404, ""),
            (405, "é"),
            (406, "É"),
            (None, "one"),
            (407, generate_text(9011, 60)),
        ),
    ]
    result_df = find_near_duplicates(documents(spark, rows)).drop("text_hash")
    assert to_multiset(result_df) == to_multiset(reference_near_duplicates(rows))


def test_keeps_one_row_per_duplicate_cluster(spark):
    text = generate_text(1, 80)
    expected = [
        (1, text),
        (4, None),
        (5, None),
        (6, generate_text(2, 80)),
        (None, text),
    ]
    rows = [*expected, (1, text), (2, text), (3, replace_random_words(text, 0, 1))]
    assert to_multiset(drop_near_duplicates(documents(spark, rows))) == to_multiset(
        documents(spark, expected)
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_reference(spark, sample_folder, sample_rows):
    assert to_multiset(jobs.near_duplicates(spark, sample_folder)) == to_multiset(
        reference_near_duplicates(sample_rows)
    )
