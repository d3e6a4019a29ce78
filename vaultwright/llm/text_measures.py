"""Text metrics covering repetition and token statistics from public tokenizers."""

from __future__ import annotations

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor

from vaultwright.llm.ragged import Ragged
from vaultwright.llm.tasks import Columns
from vaultwright.llm.tokens import FragmentCache
from vaultwright.llm.words import CONTINUATION, NOT_SPACE, ByteClass, Words, split_words

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "script string, n_tokens long, chars_per_token double, chars_per_byte_token double, "
    "fallback_share double, token_entropy double"
)
SYMBOL = ByteClass(rb"[#*$%&|<>]")
# The published pre-tokenization pattern for the byte-level rank files.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# UTF-8 leading bytes for each script. A mixed-script word counts toward the one listed last.
SCRIPTS = {
    "none": ByteClass(rb"[\x00-\xFF]"),
    "latin": ByteClass(rb"[A-Za-z\xC3-\xC9]"),
    "greek": ByteClass(rb"[\xCE\xCF]"),
    "cyrillic": ByteClass(rb"[\xD0-\xD3]"),
    "armenian": ByteClass(rb"\xD5"),
    "hebrew": ByteClass(rb"\xD7"),
    "arabic": ByteClass(rb"[\xD8-\xDB]"),
    "brahmic": ByteClass(rb"\xE0"),
    "han_kana": ByteClass(rb"[\xE3-\xE9]"),
    "hangul": ByteClass(rb"[\xEA-\xED]"),
}


class TextMetricsCalculator:
    """Computes text metrics using a byte-fallback SentencePiece model and a byte-level rank file.

    Each word is tokenized as if preceded by a space, so whitespace itself adds no tokens.
    """

    def __init__(self, model_file: str, rank_file: str) -> None:
        sp_model = SentencePieceProcessor(model_file=model_file)
        lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        byte_encoding = tiktoken.Encoding(
            "ranks",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

        def encode_with_byte_token_count(word: str) -> list[int]:
            return [
                *sp_model.encode(word),
                len(byte_encoding.encode_ordinary(f" {word}")),
            ]

        self._cache = FragmentCache(
            lambda words: map(encode_with_byte_token_count, words)
        )
        self._is_fallback = np.array(
            [sp_model.is_byte(piece) for piece in range(len(sp_model))]
        )

    def measure(self, column: pa.Array) -> Columns:
        """Compute the `METRICS_SCHEMA` columns per text. Ratios are zero if it has no tokens."""
        texts = Ragged.from_bytes(column)
        words = split_words(texts, NOT_SPACE)
        vocab_bytes = Ragged.from_bytes(words.vocabulary)
        word_lengths = vocab_bytes.count(~CONTINUATION.marks(vocab_bytes.values)).take(
            words.ids.values
        )
        word_chars = words.ids.total(word_lengths)
        return {
            "n_words": words.ids.lengths,
            "word_chars": word_chars,
            "n_symbols": texts.count(SYMBOL.marks(texts.values)),
            "n_dup_lines": [_count_duplicate_lines(text.tobytes()) for text in texts],
            "n_repeat_words": _count_words_in_repeated_trigrams(words.ids),
            "script": _detect_dominant_scripts(words, vocab_bytes, word_lengths),
            **self._fertility(words, word_chars),
        }

    def _fertility(self, words: Words, word_chars: np.ndarray) -> Columns:
        entries = self._cache.look_up(words.vocabulary)
        last_indices = entries.bounds[1:] - 1
        n_byte_tokens = words.ids.total(
            entries.values[last_indices].take(words.ids.values)
        )
        ids = Ragged(
            np.delete(entries.values, last_indices),
            entries.bounds - np.arange(len(entries) + 1),
        )
        ids = ids.take(words.ids.values)
        ids = Ragged(ids.values, ids.bounds[words.ids.bounds])

        n_tokens = np.maximum(ids.lengths, 1)
        vocab_size = len(self._is_fallback)
        keys, counts = np.unique(
            ids.row_numbers() * vocab_size + ids.values, return_counts=True
        )
        rows = keys // vocab_size
        probabilities = counts / n_tokens[rows]
        return {
            "n_tokens": ids.lengths,
            "chars_per_token": word_chars / n_tokens,
            "chars_per_byte_token": word_chars / np.maximum(n_byte_tokens, 1),
            "fallback_share": ids.count(self._is_fallback.take(ids.values)) / n_tokens,
            "token_entropy": np.bincount(
                rows, -probabilities * np.log2(probabilities), len(ids)
            ),
        }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_words_in_repeated_trigrams(word_ids: Ragged) -> np.ndarray:
    def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return pc.dictionary_encode(
            left.astype(np.int64) << 32 | right
        ).indices.to_numpy()

    windows = word_ids.window_starts(3)
    starts = windows.values
    ngram_ids = windows.row_numbers()
    for offset in range(3):
        ngram_ids = encode_pairs(ngram_ids, word_ids.values.take(starts + offset))
        is_repeated = np.bincount(ngram_ids).take(ngram_ids) > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(word_ids.values), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return word_ids.count(is_covered)


def _detect_dominant_scripts(
    words: Words, vocab_bytes: Ragged, word_lengths: np.ndarray
) -> pa.Array:
    script_by_byte = np.zeros(256, np.uint8)
    for script_id, leading_bytes in enumerate(SCRIPTS.values()):
        script_by_byte[leading_bytes.marks(np.arange(256, dtype=np.uint8))] = script_id
    script_by_word = np.maximum.reduceat(
        script_by_byte.take(vocab_bytes.values), vocab_bytes.bounds[:-1]
    )
    script_ids = script_by_word.take(words.ids.values)
    bin_indices = words.ids.row_numbers() * len(SCRIPTS) + script_ids
    char_counts = np.bincount(
        bin_indices, word_lengths * (script_ids > 0), len(words.ids) * len(SCRIPTS)
    )
    return pa.array(list(SCRIPTS)).take(
        char_counts.reshape(-1, len(SCRIPTS)).argmax(axis=1)
    )
