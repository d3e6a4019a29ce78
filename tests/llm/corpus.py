"""Small test corpora and text helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import create_df
from vaultwright.llm.tokens import vocabulary_path

Rows = list[tuple[int | None, str | None]]

SYLLABLES = ("ka", "lo", "mi", "ren", "sto", "vu", "é", "tion", "an", "er", "th", "ou")
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    *(
        "document",
        "text_hash",
        "n_words",
        "n_tokens",
        "kept",
        "size",
        "tokens",
        "line",
        "lines",
    ),
    *(
        "spans",
        "leaks",
        "item_ids",
        "ids",
        "length",
        "start",
        "region",
        "key",
        "host",
        "_salt",
    ),
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate `n_words` synthetic words, twelve per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


EDGE_CASE_ROWS: Rows = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n "),
    (9004, "one"),
    (
        9005,
        "Ünïcödé ΣΑΣ 漢字かな 😀 e\u0301 no\u00a0break\u2003em\x00nul\x1fsep İ\u0085",
    ),
    (9006, "it's  'll\n\n<|endoftext|>  x <|startoftext|>.\r\n don't... 3.14 a.b ,"),
    (9007, generate_text(9007, 30_000)),
    (9008, "x" * 5_000),
    (9009, generate_text(9009, 70)),
    (9009, generate_text(9009, 70)),
    (9010, generate_text(9010, 60)),
    (9010, generate_text(9011, 60)),
    (None, generate_text(9012, 60)),
    (-5, generate_text(9013, 55)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with extra columns to expose name collisions in operators."""
    conflicting_cols = {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
    extra_cols = {
        "lang": F.lit("en"),
        "source": F.lit(None).cast("string"),
        **conflicting_cols,
    }
    return create_df(spark, "doc_id long, text string", rows).withColumns(extra_cols)


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, leaving other characters unchanged."""
    return (text or "").encode().lower().decode()


def split_normalized_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace and punctuation."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


@cache
def tokenizer(name: str) -> Tokenizer:
    """Load the reference tokenizer directly with the `tokenizers` library."""
    return Tokenizer.from_file(vocabulary_path(name))


def reference_token_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    """Encode the full text with the reference tokenizer and return its token IDs."""
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(token_ids: list[int]) -> bytes:
    """Serialize token IDs as little-endian unsigned 32-bit integers."""
    return np.array(token_ids, "<u4").tobytes()
