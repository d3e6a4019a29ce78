"""Test sequence packing for token preservation, all three capacity limits and efficiency."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    pack_token_ids,
)
from tests.support import to_multiset
from vaultwright.llm import jobs, packing
from vaultwright.llm.packing import (
    PackingRules,
    assemble_sequences,
    pack_best_fit,
    tokenize_into_pieces,
    pack_pieces,
)


def reference_pieces(rows):
    for doc_id, text in rows:
        token_ids = [*reference_token_ids(text), 0]
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            yield doc_id, piece_index, start, len(piece_tokens), pack_token_ids(
                piece_tokens
            )


def validate_sequences(pieces):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= 2048
        sequences[piece.sequence_id].append(piece)
    return sequences


@pytest.mark.parametrize("score", ["norm", "dot"])
@given(lengths=st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_respects_capacities_and_prefers_existing_sequences(score, lengths):
    def fits_capacity(sizes):
        return sum(sizes) <= 20 and len(sizes) <= 3 and sum(n * n for n in sizes) <= 200

    rules = PackingRules(20, 3, 0.5, (1, 1, 1), score)
    sequences = defaultdict(list)
    for length, sequence_id, offset in zip(
        lengths, *pack_best_fit(np.array(lengths, int), rules)
    ):
        candidate_ids = [
            key for key, sizes in sequences.items() if fits_capacity([*sizes, length])
        ]
        assert sequence_id in (candidate_ids or [len(sequences)])
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)


@pytest.mark.parametrize("score", ["norm", "dot"])
@pytest.mark.parametrize(
    ("weights", "chosen"), [((1, 0, 0), 1), ((0, 1, 0), 0), ((0, 0, 1), 2)]
)
def test_weights_determine_sequence_assignment(score, weights, chosen):
    lengths = np.array([20, 20, 20, 45, 45, 70, 5])
    sequence_ids, _ = pack_best_fit(lengths, PackingRules(100, 10, 1.0, weights, score))
    assert sequence_ids.tolist() == [0, 0, 0, 1, 1, 2, chosen]


def test_packs_edge_cases_across_pools_without_token_loss(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_POOL", 20)
    rows = [*EDGE_CASE_ROWS, (1, "a " * 2047), (2, "a " * 2048)]
    packed_df = pack_pieces(tokenize_into_pieces(documents(spark, rows)))
    pieces = packed_df.collect()
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(
        reference_pieces(rows)
    )
    sequences = validate_sequences(pieces)
    expected = {
        sequence_id: b"".join(part.ids for part in parts)
        for sequence_id, parts in sequences.items()
    }
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == expected
    )


def test_handles_empty_input(spark):
    assert pack_pieces(tokenize_into_pieces(documents(spark, []))).isEmpty()


def test_job_sequence_count_is_within_one_percent_of_lower_bound(
    spark, sample_folder, sample_rows
):
    pieces = jobs.packed_sequences(spark, sample_folder).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_pieces(sample_rows)
    ]
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(expected)
    lower_bound = math.ceil(sum(piece.length for piece in pieces) / 2048)
    assert len(validate_sequences(pieces)) <= 1.01 * lower_bound
