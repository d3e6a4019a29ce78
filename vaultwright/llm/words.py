"""Split a batch of UTF-8 texts into dictionary-encoded words."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from vaultwright.llm.ragged import Ragged, lengths_to_bounds


class ByteClass:
    """The set of bytes matched by a single-character regular expression."""

    def __init__(self, pattern: bytes) -> None:
        self._table = bytes(
            bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256)
        )

    def marks(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to the class."""
        return np.frombuffer(data.tobytes().translate(self._table), bool)


NOT_SPACE = ByteClass(rb"[^\x20\x09-\x0D]")
NOT_SPACE_OR_PUNCTUATION = ByteClass(rb"[0-9A-Za-z\x80-\xFF]")
CONTINUATION = ByteClass(rb"[\x80-\xBF]")


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts.

    Attributes:
        ids: each text's words as indices into `vocabulary`.
        vocabulary: the distinct words of the batch, as bytes.
        starts: each word's start byte offset in the batch.
        ends: each word's end byte offset (exclusive).
    """

    ids: Ragged
    vocabulary: pa.Array
    starts: np.ndarray
    ends: np.ndarray


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase the ASCII letters in each text, preserving byte offsets."""
    return Ragged(np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.bounds)


def split_words(texts: Ragged, word_bytes: ByteClass) -> Words:
    """Split each text into words, defined as maximal runs of `word_bytes`."""
    in_word = word_bytes.marks(texts.values)
    continues_word = np.zeros(len(in_word) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    words = (
        Ragged(texts.values[in_word], lengths_to_bounds(ends - starts))
        .to_bytes()
        .dictionary_encode()
    )
    ids = Ragged(words.indices.to_numpy(), np.searchsorted(starts, texts.bounds))
    return Words(ids, words.dictionary, starts, ends)


def code_point_offsets(
    texts: Ragged, row_indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets in the batch to code point offsets within their rows."""
    continuations = np.flatnonzero(CONTINUATION.marks(texts.values))
    starts = texts.bounds[row_indices]
    return (
        offsets
        - starts
        - (
            np.searchsorted(continuations, offsets)
            - np.searchsorted(continuations, starts)
        )
    )
