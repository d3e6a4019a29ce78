"""Compare cached encoding and BPE token counts with the tokenizer library run on full texts."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
)
from tests.support import to_multiset
from vaultwright.llm import jobs, tokens
from vaultwright.llm.token_counts import TokenCounter, count_merges, count_tokens
from vaultwright.llm.tokens import Encoder, FragmentCache, resident, vocabulary_path

VOCABULARIES = ("byte_bpe_50k.json", "word_bpe_49k.json")
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'<|>aJs7é\u030c\u0338\u00a0\u0085\u2003\u3000\x1cΣ漢",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.one_of(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        st.text(),
        st.none(),
    )
)


def reference_token_counts(rows):
    for doc_id, text in rows:
        n_tokens = len(reference_token_ids(text, "byte_bpe_50k.json"))
        yield doc_id, len((text or "").encode()), n_tokens, n_tokens > 512


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=400)
@given(texts=TEXTS)
@example(texts=["ends in spaces\n\n", "", "next"])
def test_fragment_encoding_matches_full_text_encoding(name, texts):
    encoded = resident(Encoder, vocabulary_path(name)).encode(
        pa.array(texts, pa.string()), 7
    )
    assert [ids.tolist() for ids in encoded] == [
        [*reference_token_ids(text, name), 7] for text in texts
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=400)
@given(texts=TEXTS)
@example(texts=["ends in spaces\n\n", "", "next"])
def test_token_counter_matches_reference_tokenizer(name, texts):
    counts = resident(TokenCounter, vocabulary_path(name)).count(
        pa.array(texts, pa.string())
    )
    assert counts["n_tokens"].tolist() == [
        len(reference_token_ids(text, name)) for text in texts
    ]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1


def test_unsupported_tokenizer_encodes_full_texts_but_is_rejected_by_counter(tmp_path):
    config = json.loads(
        Path(vocabulary_path(VOCABULARIES[0])).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    text = "one.\ntwo, three"
    (ids,) = Encoder(str(path)).encode(pa.array([text]), 0)
    assert ids.tolist() == [*reference_token_ids(text, str(path)), 0]
    with pytest.raises(ValueError, match="not a plain"):
        TokenCounter(str(path))


def test_full_cache_reduces_recomputation_and_stays_correct(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BITS", 3)
    miss_counts = []

    def fake_encode(texts):
        miss_counts.append(len(texts))
        return [[*range(len(text) % 12)] for text in texts]

    cache = FragmentCache(fake_encode)
    fragments = pa.array([bytes(size) for size in range(30)])
    for _ in range(2):
        actual = [row.tolist() for row in cache.look_up(fragments)]
        assert actual == [[*range(size % 12)] for size in range(30)]
    assert miss_counts[0] == 30 > miss_counts[1] >= 22


def test_count_tokens_handles_edge_cases_and_multi_megabyte_batch(spark):
    long_text = generate_text(1, 2_000)
    rows = [*EDGE_CASE_ROWS, (1, " a" * 512), (2, " a" * 513)]
    result = count_tokens(documents(spark, rows + [(3, long_text)] * 700).coalesce(1))
    assert to_multiset(result) == to_multiset(
        [
            *reference_token_counts(rows),
            *[*reference_token_counts([(3, long_text)])] * 700,
        ]
    )


def test_count_tokens_handles_empty_input(spark):
    assert count_tokens(documents(spark, [])).isEmpty()


def test_token_counts_job_matches_reference_tokenizer(
    spark, sample_folder, sample_rows
):
    assert to_multiset(jobs.token_counts(spark, sample_folder)) == to_multiset(
        reference_token_counts(sample_rows)
    )
