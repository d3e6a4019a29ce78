"""Test license keyword prefilters, overlap resolution and key phrase matching."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    split_normalized_words,
    generate_text,
)
from tests.support import to_multiset
from vaultwright.llm import jobs
from vaultwright.llm.licenses import (
    LicenseScanner,
    Match,
    default_rules,
    resolve,
    scan_licenses,
)

RULES = default_rules()
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_phrase_matches(rows):
    for doc_id, text in rows:
        words = split_normalized_words(text)
        matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start, word in enumerate(words)
            if phrase.startswith(word)
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        first = min(starts, default=None)
        last = max(starts, default=None)
        yield doc_id, len(words), len(matches), first, last, ",".join(labels)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under CC BY-NC-SA 4.0.", ["cc-by-nc-sa"]),
        ("Creative Commons Attribution-NonCommercial-NoDerivatives", ["cc-by-nc-nd"]),
        ("the GNU General Public License, version 3.", ["gpl-3"]),
        ("the GNU Lesser General Public License, version 3", ["lgpl-3"]),
        ("released under the GPL v2", ["gpl-2"]),
        ("// SPDX-License-Identifier: MIT-0", ["mit-0"]),
        (
            "https://www.apache.org/licenses/LICENSE-2.0 or the ISC license",
            ["apache-2", "isc"],
        ),
        ("This file is not in the public domain.", [""]),
        ("© 2021. Tous droits réservés.", ["copyright", "all-rights-reserved"]),
        ("Sie kam mit dem Zug. Submit licenses for the Apache helicopter.", []),
    ],
)
def test_most_specific_detection_takes_precedence(text, labels):
    (detections,) = (
        LicenseScanner(RULES).scan(pa.array([text]))["detections"].to_pylist()
    )
    assert [
        detection["label"] for detection in detections if detection["stands"]
    ] == labels


def test_containment_takes_precedence_over_priority():
    outer = Match(0, 5, 3)
    inner = Match(1, 3, 0)
    same_span = Match(0, 5, 4)
    overlapping = Match(4, 8, 2)
    assert resolve([inner, same_span, outer]) == {outer}
    assert resolve([outer, overlapping, Match(8, 9, 9)]) == {
        overlapping,
        Match(8, 9, 9),
    }


@settings(max_examples=1500)
@given(st.data())
def test_every_match_contains_a_rule_keyword(data):
    rule = data.draw(st.sampled_from(RULES))
    text = data.draw(st.from_regex(re.compile(rule.pattern), fullmatch=True))
    assert split_normalized_words(text) == text.split(" ")
    assert set(rule.keywords) & set(split_normalized_words(text))


def test_edge_cases_match_reference(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        (
            1,
            f"CC cc-BY_nc {generate_text(1, 20_000)} Apache License,\nVersion 2.0; cc by nc sa",
        ),
        (2, "not released under the MIT license"),
        (3, "thunder the mit license, apache license version 20, cc by ncé"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = jobs.license_report(spark, str(tmp_path)).collect()
    assert to_multiset(row[:6] for row in report) == to_multiset(
        reference_phrase_matches(rows)
    )
    results_by_id = {row.doc_id: (row.labels, row.score) for row in report}
    assert results_by_id[1] == ("apache-2,cc-by-nc,cc-by-nc-sa", 0.85)
    assert (results_by_id[2], results_by_id[9001]) == (("mit", 0.85), ("", 0.0))


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_job_matches_reference(spark, sample_folder, sample_rows):
    report = jobs.license_report(spark, sample_folder).collect()
    assert to_multiset(row[:6] for row in report) == to_multiset(
        reference_phrase_matches(sample_rows)
    )
