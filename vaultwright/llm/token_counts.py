"""BPE token counting with a heap and a linked list, without generating token IDs."""

from __future__ import annotations

import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.llm import tokens
from vaultwright.llm.tasks import Columns, make_text_udf


def count_tokens(
    documents: DataFrame, vocabulary: str = "byte_bpe_50k.json", max_tokens: int = 512
) -> DataFrame:
    """Count the tokens in each full `text`, matching the `tokenizers` library, without a shuffle.

    Special tokens in the text count as one token each, and none are added. Null text is treated as
    empty. Each input row produces one output row, including duplicates and rows without an ID.
    Other columns are ignored.

    Args:
        documents: a DataFrame with `doc_id` and `text` columns.
        vocabulary: a byte-level BPE file in the `tokenizers` format.
        max_tokens: the token count above which a document is flagged as `over_limit`.

    Returns:
        `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `over_limit`.
    """
    path = tokens.vocabulary_path(vocabulary)

    def count_batch(texts: pa.Array) -> Columns:
        return tokens.resident(TokenCounter, path).count(texts)

    n_tokens = make_text_udf(documents.sparkSession, count_batch, "n_tokens long")(
        "text"
    )["n_tokens"]
    return documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > max_tokens)


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count BPE merges, always merging the lowest-ranked adjacent pair (leftmost on ties).

    The symbols form a doubly linked list between two empty sentinel nodes. Mergeable pairs are
    pushed onto the heap as they become adjacent, and stale entries are skipped when popped.
    """
    nodes = ["", *symbols, ""]
    prev_index = list(range(-1, len(nodes) - 1))
    next_index = list(range(1, len(nodes) + 1))
    initial_ranks = enumerate(map(ranks.get, pairwise(symbols)), 1)
    heap = [(rank, left) for left, rank in initial_ranks if rank is not None]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks.get((nodes[left], nodes[right])) != rank:
            continue
        n_merges += 1
        merged = nodes[left] = nodes[left] + nodes[right]
        nodes[right] = ""
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        if (rank := ranks.get((nodes[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := ranks.get((merged, nodes[successor]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Counts tokens with `count_merges`, using `tokenizers` only to normalize and pre-tokenize."""

    def __init__(self, path: str) -> None:
        tokenizer, config = tokens.load_tokenizer(path)
        model = config["model"]
        is_plain_bpe = model["type"] == "BPE" and not any(
            map(model.get, ("continuing_subword_prefix", "ignore_merges", "dropout"))
        )
        if not (is_plain_bpe and tokens.supports_word_splitting(config)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), reverse=True
        )

        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._normalize = (
            tokenizer.normalizer.normalize_str if config["normalizer"] else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._cache = tokens.FragmentCache(
            lambda texts: ([self._count(text)] for text in texts)
        )

    def count(self, texts: pa.Array) -> Columns:
        """Return `n_tokens` for each text."""
        fragment_ids, fragments = tokens.split_fragments(texts, word_by_word=True)
        return {
            "n_tokens": fragment_ids.total(
                self._cache.look_up(fragments).values[fragment_ids.values]
            )
        }

    def _count(self, fragment: str) -> int:
        parts = self._special.split(fragment)
        total = len(parts) - 1
        for part in parts:
            for word, _ in self._pre_tokenize(self._normalize(part)):
                symbols = list(word)
                symbols[-1] += self._word_end
                total += len(symbols) - count_merges(symbols, self._ranks)
        return total
