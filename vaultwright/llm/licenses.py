"""Detect license terms using prioritized regex rules.

A vectorized keyword prefilter selects the candidate rules for each text in a batch. Overlapping
matches are then resolved: a match contained in another is suppressed, and any remaining overlap is
decided by rule priority. No shuffle is required.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from importlib.resources import files
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.llm.ragged import Ragged
from vaultwright.llm.tasks import Columns, arrow_schema, make_text_udf
from vaultwright.llm.words import (
    NOT_SPACE_OR_PUNCTUATION,
    Words,
    lower_ascii,
    split_words,
)

# Confidence score for each tier, also used as its priority.
TIER_CONFIDENCE = {
    "tag": 1.0,
    "text": 0.95,
    "url": 0.9,
    "phrase": 0.85,
    "name": 0.8,
    "family": 0.6,
    "hint": 0.3,
}
# Tier for plain key phrases. Their labels are reported even when the match is suppressed.
PHRASE_TIER = "phrase"
DETECTIONS_SCHEMA = (
    "detections array<struct<label: string, tier: string, confidence: double, "
    "first_word: long, end_word: long, stands: boolean>>"
)


@dataclass(frozen=True)
class LicenseRule:
    """A regex over lowercase words, applied only to texts that contain one of its keywords."""

    label: str
    tier: str
    keywords: tuple[str, ...]
    pattern: str


class Match(NamedTuple):
    """The word span matched by a rule. A lower `precedence` means a higher priority."""

    first_word: int
    end_word: int
    precedence: int


def parse_rules(text: str) -> list[LicenseRule]:
    """Parse rules from text in the `license_rules.txt` format."""
    rules, label = [], ""
    for line in map(str.strip, text.splitlines()):
        if line.startswith("["):
            label = line.strip("[]")
        elif line and not line.startswith("#"):
            tier, keywords, pattern = line.split(maxsplit=2)
            if tier not in TIER_CONFIDENCE:
                raise ValueError(f"unknown tier in the rule {line!r}")
            rules.append(LicenseRule(label, tier, tuple(keywords.split("|")), pattern))
    return rules


def default_rules() -> list[LicenseRule]:
    """Load the rules bundled with the library."""
    return parse_rules(
        files(__package__).joinpath("license_rules.txt").read_text("utf-8")
    )


def scan_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Detect the licenses named or quoted anywhere in each document's `text`.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. A
    null or empty text has no words or labels. Each input row produces one output row, including
    duplicates and rows with a null id. Other columns are ignored.

    Returns:
        `doc_id`, `n_words`, all `detections` in text order (`stands` is false if suppressed), the
        sorted `labels` of unsuppressed or key-phrase detections, and their maximum confidence as
        `score`.
    """
    scanner = LicenseScanner(default_rules() if rules is None else rules)
    scan_udf = make_text_udf(
        documents.sparkSession, scanner.scan, f"n_words long, {DETECTIONS_SCHEMA}"
    )
    scanned = documents.select("doc_id", scan_udf("text").alias("scan")).select(
        "doc_id", "scan.*"
    )
    reportable = F.filter(
        "detections",
        lambda match: (match.stands | (match.tier == PHRASE_TIER))
        & (match.label != ""),
    )
    return scanned.withColumns(
        {
            "labels": F.sort_array(F.array_distinct(reportable["label"])),
            "score": F.coalesce(F.array_max(reportable["confidence"]), F.lit(0.0)),
        }
    )


def resolve(matches: Iterable[Match]) -> set[Match]:
    """Drop nested matches, then greedily select non-overlapping matches in priority order."""
    outermost, max_end = [], 0
    for match in sorted(
        matches, key=lambda m: (m.first_word, -m.end_word, m.precedence)
    ):
        if match.end_word > max_end:
            outermost.append(match)
            max_end = match.end_word

    selected, covered = set(), np.zeros(max_end, bool)
    for match in sorted(outermost, key=lambda m: m.precedence):
        if not covered[match.first_word : match.end_word].any():
            covered[match.first_word : match.end_word] = True
            selected.add(match)
    return selected


class LicenseScanner:
    """Matches texts against license rules, sorted by priority and indexed by keyword."""

    def __init__(self, rules: Sequence[LicenseRule]) -> None:
        self._rules = sorted(rules, key=lambda rule: -TIER_CONFIDENCE[rule.tier])
        rule_index = defaultdict(list)
        for precedence, rule in enumerate(self._rules):
            for keyword in rule.keywords:
                rule_index[keyword.encode()].append(precedence)
        self._keywords = pa.array(rule_index, pa.large_binary())
        self._gated = list(rule_index.values())
        self._type = arrow_schema(DETECTIONS_SCHEMA).field(0).type

    def scan(self, column: pa.Array) -> Columns:
        """Return `n_words` and `detections` for each text."""
        words = split_words(
            lower_ascii(Ragged.from_bytes(column)), NOT_SPACE_OR_PUNCTUATION
        )
        detections = [[] for _ in range(len(column))]
        for row, precedences in self._open_rules(words).items():
            row_words = words.vocabulary.take(words.ids[row]).to_numpy(
                zero_copy_only=False
            )
            text = b" ".join(row_words).decode(errors="replace")
            matches = sorted(self._matches(text, precedences))
            selected = resolve(matches)
            for match in matches:
                rule = self._rules[match.precedence]
                detection = (
                    rule.label,
                    rule.tier,
                    TIER_CONFIDENCE[rule.tier],
                    *match[:2],
                    match in selected,
                )
                detections[row].append(detection)
        return {
            "n_words": words.ids.lengths,
            "detections": pa.array(detections, self._type),
        }

    def _open_rules(self, words: Words) -> dict[int, set[int]]:
        """Map each row that contains a keyword to the precedences of its candidate rules."""
        keyword_ids = (
            pc.index_in(words.vocabulary, self._keywords).fill_null(-1).to_numpy()
        )
        keyword_ids = keyword_ids.take(words.ids.values)
        positions = np.flatnonzero(keyword_ids >= 0)
        candidate_rules = defaultdict(set)
        for row, keyword_id in np.unique(
            [words.ids.rows_at(positions), keyword_ids[positions]], axis=1
        ).T:
            candidate_rules[row].update(self._gated[keyword_id])
        return candidate_rules

    def _matches(self, text: str, precedences: Iterable[int]) -> Iterator[Match]:
        offsets = accumulate((len(word) + 1 for word in text.split(" ")), initial=0)
        offset_to_word = {offset: index for index, offset in enumerate(offsets)}
        padded = f" {text} "
        for precedence in precedences:
            for match in re.finditer(
                f" (?:{self._rules[precedence].pattern})(?= )", padded
            ):
                yield Match(
                    offset_to_word[match.start()],
                    offset_to_word[match.end()],
                    precedence,
                )
