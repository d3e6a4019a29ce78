"""Fast corpus tokenization that caches the results for repeated text fragments.

A BPE tokenizer never merges across pre-tokenizer boundaries. Texts are split only at positions
guaranteed to be such boundaries, so the fragments produce the same tokens as the full text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from vaultwright.llm.ragged import Ragged, lengths_to_bounds
from vaultwright.llm.words import ByteClass

Tool = TypeVar("Tool")

# The cache has 2**CACHE_BITS entries of 32-bit words: a string key followed by its integer values.
CACHE_BITS, KEY_WORDS, VALUE_WORDS = 20, 6, 10

# Tokenizer configurations for which `split_fragments` splits only at pre-token boundaries.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
WORD_WISE_PRE_TOKENIZERS = (
    [BYTE_LEVEL | {"use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        BYTE_LEVEL | {"use_regex": False},
    ],
)
WORD_WISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)

SPACE = ByteClass(rb"[ \n]")
LETTER = ByteClass(rb"[A-Za-z]")
STOP = ByteClass(rb"[.,;:!?]")
# "<" may start a special token, and the lead bytes C2 and E1 to E3 may start Unicode whitespace.
OPENS_WORD = ByteClass(rb"[^\x00-\x20<\xC2\xE1-\xE3]")


def vocabulary_path(name: str) -> str:
    """Resolve a vocabulary path or a file name in `$TOKENIZER_DIR`. It must exist on every node."""
    if os.path.dirname(name):
        return name
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"give {name} with its folder, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def resident(tool: Callable[..., Tool], *paths: str) -> Tool:
    """Return the worker's cached instance of `tool`. Only one is cached, to bound memory use."""
    return tool(*paths)


class FragmentCache:
    """A 64 MB direct-mapped cache for an expensive function from short strings to integer lists.

    A string's hash selects its slot. Entries store the full key, so collisions cause no false hits.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[Sequence[int]]]) -> None:
        self._compute = compute
        self._entries = np.zeros((2**CACHE_BITS, KEY_WORDS + VALUE_WORDS), np.uint32)
        self._multipliers = np.random.default_rng(0).integers(
            2**64, size=KEY_WORDS, dtype="u8"
        )

    def look_up(self, fragments: pa.Array) -> Ragged:
        """Return the values for an array of distinct UTF-8 strings, computing any cache misses."""
        keys = _to_length_prefixed_rows(
            Ragged.from_bytes(fragments), 4 * KEY_WORDS
        ).view(np.uint32)
        slots = keys @ self._multipliers >> 64 - CACHE_BITS
        entries = self._entries[slots]
        is_hit = (keys[:, 0] > 0) & (entries[:, :KEY_WORDS] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        strings = fragments.take(misses).to_numpy(zero_copy_only=False)
        computed = self._compute(
            [string.decode(errors="replace") for string in strings]
        )
        computed = Ragged.from_lists(pa.array(computed, pa.list_(pa.uint32())))
        new_entries = np.hstack(
            [keys[misses], _to_length_prefixed_rows(computed, VALUE_WORDS)]
        )
        is_cacheable = new_entries[:, [0, KEY_WORDS]].all(axis=1)
        self._entries[slots[misses[is_cacheable]]] = new_entries[is_cacheable]

        lengths = entries[hits, KEY_WORDS] - 1
        cached = entries[hits, KEY_WORDS + 1 :]
        values = np.append(
            cached[np.arange(VALUE_WORDS - 1) < lengths[:, None]], computed.values
        )
        combined = Ragged(
            values, lengths_to_bounds(np.append(lengths, computed.lengths))
        )
        return combined.take(np.argsort(np.append(hits, misses), kind="stable"))


def _to_length_prefixed_rows(rows: Ragged, width: int) -> np.ndarray:
    """Prefix each row with its length plus one and zero-pad it. Oversized rows become all zeros."""
    fits = rows.lengths < width
    matrix = np.zeros((len(rows), width), rows.values.dtype)
    matrix[:, 0] = (rows.lengths + 1) * fits
    value_mask = np.arange(width - 1) < (rows.lengths * fits)[:, None]
    matrix[:, 1:][value_mask] = rows.values[np.repeat(fits, rows.lengths)]
    return matrix


def load_tokenizer(path: str) -> tuple[Tokenizer, dict]:
    """Load a tokenizer and its config from a `tokenizers` file, with truncation and padding off."""
    description = Path(path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(description)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, json.loads(description)


def supports_word_splitting(description: dict) -> bool:
    """Return whether a tokenizer is known to encode the fragments of a text independently."""

    def get_steps(key: str, steps_key: str) -> list[dict]:
        return (
            description[key].get(steps_key, [description[key]])
            if description[key]
            else []
        )

    def is_split_safe(token: dict) -> bool:
        bracketed = (
            token["content"].startswith("<")
            and token["content"].strip("<|/>").isalnum()
        )
        return bracketed and not (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    return (
        get_steps("pre_tokenizer", "pretokenizers") in WORD_WISE_PRE_TOKENIZERS
        and all(
            step in WORD_WISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(map(is_split_safe, description["added_tokens"]))
    )


def split_fragments(column: pa.Array, word_by_word: bool) -> tuple[Ragged, pa.Array]:
    """Split texts before the space preceding a word, and between a word and trailing punctuation.

    Unless `word_by_word` is set, each text is one fragment.

    Returns:
        Each text's fragments as dictionary indices, and the dictionary of distinct fragments.
    """
    texts = Ragged.from_bytes(column)
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    if word_by_word:
        is_boundary[:-2] = SPACE.marks(data[:-1]) & OPENS_WORD.marks(data[1:])
        is_boundary[1:-1] |= LETTER.marks(data[:-1]) & STOP.marks(data[1:])
        # Do not split before a text's last byte, where the lookahead reads into the next text.
        is_boundary[texts.bounds - 1] = False
    is_boundary[texts.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    fragments = Ragged(data, boundaries).to_bytes().dictionary_encode()
    indices = Ragged(
        fragments.indices.to_numpy(), np.searchsorted(boundaries, texts.bounds)
    )
    return indices, fragments.dictionary


class Encoder:
    """Produces the same token IDs as the `tokenizers` library, without adding special tokens."""

    def __init__(self, path: str) -> None:
        tokenizer, description = load_tokenizer(path)
        self._word_by_word = supports_word_splitting(description)
        self._cache = FragmentCache(
            lambda texts: (
                tokenizer.encode(text, add_special_tokens=False).ids for text in texts
            )
        )

    def encode(self, texts: pa.Array, eos_token_id: int) -> Ragged:
        """Encode each full text as 32-bit IDs and append `eos_token_id`. Nulls count as empty."""
        indices, fragments = split_fragments(texts, self._word_by_word)
        ids = self._cache.look_up(fragments).take(indices.values)
        return Ragged(ids.values, ids.bounds[indices.bounds]).padded(eos_token_id)
