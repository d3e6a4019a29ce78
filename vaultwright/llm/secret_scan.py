"""Credential detection using one combined automaton for all rules.

A single reverse pass over the bytes finds the start of every match. Only the matches are then
scanned forward to find their ends. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vaultwright.llm.automaton import SEPARATOR, compile_finder, compile_matcher
from vaultwright.llm.ragged import Ragged, lists_by_row
from vaultwright.llm.tasks import Columns, make_text_udf
from vaultwright.llm.words import code_point_offsets

SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret, using non-overlapping leftmost-longest matching.

    A match that fails a condition is discarded but still consumes its text.

    Attributes:
        kind: the label reported in the output.
        pattern: an ASCII regular expression without anchors, lookarounds or backreferences.
        min_length: the minimum match length in bytes. Counted repetition in the pattern would
            multiply the number of automaton states.
        confirm: a second regular expression that must match the entire span.
        starts_word: whether to reject matches preceded by a letter or digit.
    """

    kind: str
    pattern: str
    min_length: int = 1
    confirm: str | None = None
    starts_word: bool = False


_ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[a-z0-9+/_.=-]"""
)

GENERIC_RULES = (
    SecretRule(
        "assign", _ASSIGNMENT_PATTERN + "+", confirm=_ASSIGNMENT_PATTERN + "{6,}"
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials that can be identified by their documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN ((RSA|DSA|EC|OPENSSH|ENCRYPTED|PGP) )?PRIVATE KEY( BLOCK)?-----"
        r"([\r\n]+[A-Za-z0-9+/=]+)*",
    ),
    SecretRule("url_login", r"://[A-Za-z0-9._~%-]+:[A-Za-z0-9._~%!$&*+=-]+@"),
    SecretRule(
        "authorization", r"(Bearer|Authorization: Basic) [A-Za-z0-9._~+/=-]+", 32
    ),
    SecretRule(
        "web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40
    ),
    SecretRule("aws_session", r"ASIA[A-Z0-9]+", 20, starts_word=True),
    SecretRule("azure_storage", r"AccountKey=[A-Za-z0-9+/]+==", 99),
    SecretRule("github", r"(gh[oprsu]|github_pat)_[A-Za-z0-9_]+", 40, starts_word=True),
    SecretRule("gitlab", r"glpat-[A-Za-z0-9_-]+", 26),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39, starts_word=True),
    SecretRule("npm", r"npm_[A-Za-z0-9]+", 40, starts_word=True),
    SecretRule("pypi", r"pypi-AgE[A-Za-z0-9_-]+", 60),
    SecretRule("slack", r"xox[abprs]-[0-9][A-Za-z0-9-]+", 24, starts_word=True),
    SecretRule("stripe", r"[rs]k_(live|test)_[A-Za-z0-9]+", 32, starts_word=True),
)


def scan_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = GENERIC_RULES + FORMAT_RULES
) -> DataFrame:
    """Scan the full `text` of each document for secrets.

    Spans from different rules may overlap. Null or empty texts have no spans. Each input row
    produces one output row, including duplicates and rows without an ID. Other columns are ignored.

    Returns:
        `doc_id` and `spans`. Each span has a `kind` and the code point offsets `start` and `end`
        (exclusive). Spans are sorted by start offset, then by rule order.
    """
    scan_udf = make_text_udf(
        documents.sparkSession, SecretScanner(rules).scan, SPANS_SCHEMA
    )
    return documents.select("doc_id", scan_udf("text")["spans"].alias("spans"))


class SecretScanner:
    """Scans texts with rules that are compiled once and serialized to tasks as arrays."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        patterns = [rule.pattern for rule in rules]
        all_patterns = patterns + [rule.confirm for rule in rules if rule.confirm]
        self._rules = tuple(rules)
        self._confirms = [
            all_patterns.index(rule.confirm or rule.pattern) for rule in rules
        ]
        self._finder = compile_finder(patterns)
        self._matcher = compile_matcher(all_patterns)

    def scan(self, column: pa.Array) -> Columns:
        """Return the `spans` of the secrets in each text."""
        texts = Ragged.from_bytes(column).padded(SEPARATOR)
        matches = list(self._matches(texts.values.tobytes()))
        rule_indices, *byte_offsets = np.array(matches, np.int64).reshape(-1, 3).T
        rows = texts.rows_at(byte_offsets[0])
        kinds = pa.array([rule.kind for rule in self._rules], pa.string()).take(
            rule_indices
        )
        starts, ends = code_point_offsets(texts, rows, np.stack(byte_offsets))
        spans = pa.StructArray.from_arrays(
            [kinds, starts, ends], ["kind", "start", "end"]
        )
        return {"spans": lists_by_row(rows, spans, len(texts))}

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield (rule index, start, end) for each match that meets its rule's conditions."""
        states = self._finder.run(data[::-1])
        accepting = np.flatnonzero((self._finder.accepts != 0).take(states))[::-1]
        starts = len(data) - 1 - accepting
        rule_masks = self._finder.accepts[states[accepting]]
        consumed_until = [0] * len(self._rules)
        for start, rule_mask in zip(starts.tolist(), rule_masks.tolist(), strict=True):
            for rule_index, rule in enumerate(self._rules[: rule_mask.bit_length()]):
                if rule_mask >> rule_index & 1 and start >= consumed_until[rule_index]:
                    end, accept_mask = self._longest(data, start, rule_index)
                    consumed_until[rule_index] = end
                    inside_word = rule.starts_word and data[start - 1 : start].isalnum()
                    confirmed = accept_mask >> self._confirms[rule_index] & 1
                    if confirmed and end - start >= rule.min_length and not inside_word:
                        yield rule_index, start, end

    def _longest(self, data: bytes, start: int, rule_index: int) -> tuple[int, int]:
        """Return the end offset and accepting-pattern mask of a rule's longest match at `start`."""
        matcher = self._matcher
        state = 0
        longest_match = (start, 0)
        dead_state = matcher.transitions.item(0, matcher.classes[SEPARATOR])
        for offset in range(start, len(data)):
            state = matcher.transitions.item(state, matcher.classes[data[offset]])
            if state == dead_state:
                break
            if (accept_mask := matcher.accepts.item(state)) >> rule_index & 1:
                longest_match = offset + 1, accept_mask
        return longest_match
