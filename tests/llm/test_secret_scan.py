"""Test the secret scanner's multi-pattern automaton against `re`. All credentials are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import to_multiset
from vaultwright.llm import jobs
from vaultwright.llm.automaton import compile_finder, compile_matcher
from vaultwright.llm.secret_scan import (
    FORMAT_RULES,
    GENERIC_RULES,
    SecretScanner,
    scan_secrets,
)

SCANNER = SecretScanner(GENERIC_RULES + FORMAT_RULES)
KEY_NAMES = "password|passwd|secret|token|api_?key"
# Maps each secret kind to its regex and the minimum length of its last capture group.
GENERIC = {
    "assign": (rf"""(?ai)(?:{KEY_NAMES})["']? *[:=] *["']?([\w+/.=-]+)""", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
TEXT_FRAGMENTS = [
    "token",
    "PassWD",
    "api_Key",
    "to\u212aen",
    "AKIA",
    "01234567",
    "abcdef01",
    *"=: \"'xZé😀",
]


def reference_generic_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in GENERIC.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(texts):
    spans_per_text = SCANNER.scan(pa.array(texts, pa.string()))["spans"].to_pylist()
    return [[tuple(span.values()) for span in spans] for spans in spans_per_text]


@pytest.mark.parametrize("seed", range(3))
def test_single_reverse_scan_finds_all_match_starts(seed):
    patterns = ["a(b|cd)*a", "(?i)A[^ab]{2,3}", "(ab?)+c{2,}", "(a*|b)+d", "x[a-d]*y"]
    rng = random.Random(seed)
    text = "".join(rng.choices("abcdxy", [300, 300, 300, 300, 1, 1], k=6_000)).encode()
    finder = compile_finder(patterns)
    accept_masks = finder.accepts[finder.run(text[::-1])[::-1]]
    for pattern_index, pattern in enumerate(
        re.compile(pattern.encode()) for pattern in patterns
    ):
        expected = [bool(pattern.match(text, start)) for start in range(len(text))]
        assert (accept_masks >> pattern_index & 1).tolist() == expected


def test_automata_are_minimal():
    assert len(compile_matcher(["(a|b)*abb"]).transitions) == 5
    assert len(compile_matcher(["xay|xby|x[ab]y"]).transitions) == 5


@pytest.mark.parametrize("pattern", ["a*", r"\bkey", "a+?", r"(a)\1", "a(?=b)"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_finder([pattern])


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_generic_spans_match_reference(texts):
    assert scan_texts(texts) == [reference_generic_spans(text) for text in texts]


def test_match_below_min_length_still_consumes_input():
    texts = [
        "token=token: abcdefgh",
        "token=abcde",
        "token==abcde",
        "token=",
        "abcdefgh",
    ]
    assert scan_texts(texts) == [[], [], [("assign", 0, 12)], [], []]


@pytest.mark.parametrize(
    ("secret", "kinds"),
    [
        ("ghp_" + "x" * 36, ["github"]),
        ("ghp_" + "x" * 35, []),
        ("laughs_" + "x" * 40, []),
        ("-----BEGIN EC PRIVATE KEY-----\nbm90IGEga2V5", ["private_key"]),
        ("://nobody:made-up@", ["url_login"]),
        ("eyJ" + "x" * 20 + ".eyJ" + "y" * 20 + ".zzz", ["web_token"]),
    ],
)
def test_detects_known_credential_formats(secret, kinds):
    assert scan_texts([f"é {secret} é"]) == [
        [(kind, 2, 2 + len(secret)) for kind in kinds]
    ]


def test_edge_cases_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{generate_text(1, 20_000)} secret: '{'0f' * 2_000}AKIA{'7' * 30}'"),
    ]
    result = scan_secrets(documents(spark, rows)).collect()
    expected = [(doc_id, *reference_generic_spans(text)) for doc_id, text in rows]
    assert to_multiset(
        (row.doc_id, *map(tuple, row.spans)) for row in result
    ) == to_multiset(expected)


def test_handles_empty_input(spark):
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_job_matches_reference(spark, sample_folder, sample_rows):
    expected = []
    for doc_id, text in sample_rows:
        spans = reference_generic_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in GENERIC]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert to_multiset(jobs.secret_report(spark, sample_folder)) == to_multiset(
        expected
    )
