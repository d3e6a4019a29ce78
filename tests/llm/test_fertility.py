"""Test token fertility metrics against pure Python, and filtering against held-out labels."""

from __future__ import annotations

import base64
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    split_on_whitespace,
)
from tests.support import to_multiset
from vaultwright.llm import jobs
from vaultwright.llm.fertility import FertilityRules, drop_rejected, rate_documents
from vaultwright.llm.text_measures import TextMetricsCalculator
from vaultwright.llm.tokens import resident, vocabulary_path

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
TO_CYRILLIC = str.maketrans("aeéhiklmnorstuv", "аеэхиклмнорстув")


def measure_texts(texts):
    paths = map(vocabulary_path, (FertilityRules.piece_model, FertilityRules.rank_file))
    return pa.table(
        resident(TextMetricsCalculator, *paths).measure(pa.array(texts, pa.string()))
    ).to_pylist()


def reference_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_base_results(rows):
    for doc_id, text in rows:
        counts = reference_counts(text)
        yield doc_id, *counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0]


def add_symbol_noise(text):
    """Append symbols to every word to simulate low-quality text."""
    return " ".join(word + ("#$%", "&|<")[n % 2] for n, word in enumerate(text.split()))


def generate_base64_text(seed, n_words):
    """Generate low-quality text from base64-encoded random bytes."""
    rng = random.Random(seed)
    return " ".join(base64.b64encode(rng.randbytes(3)).decode() for _ in range(n_words))


def stuffed(seed, n_words):
    """Simulate keyword stuffing by repeating a few ordinary words in random order."""
    return " ".join(
        random.Random(seed).choices(generate_text(3, 16).split(), k=n_words)
    )


def get_rejected_ids(docs):
    return {row.doc_id for row in rate_documents(docs).filter("NOT kept").collect()}


@given(
    st.lists(
        st.one_of(st.text("ab #é \n\r\x0b\x1c\u00a0", max_size=60), st.none()),
        min_size=1,
    )
)
def test_counts_match_reference(texts):
    actual = [
        tuple(row[name] for name in COUNT_COLUMNS) for row in measure_texts(texts)
    ]
    assert actual == [reference_counts(text) for text in texts]


def test_fertility_metrics_match_full_text_tokenization():
    text = "Plain words, plain words and \U00013000\U00013001 signs."
    model = SentencePieceProcessor(
        model_file=vocabulary_path(FertilityRules.piece_model)
    )
    token_ids = model.encode(text)
    probabilities = [count / len(token_ids) for count in Counter(token_ids).values()]
    (row,) = measure_texts([text])
    assert row["chars_per_token"] == len(text.replace(" ", "")) / len(token_ids)
    assert row["fallback_share"] == 8 / len(token_ids)
    assert row["token_entropy"] == pytest.approx(
        -sum(p * math.log2(p) for p in probabilities)
    )


def test_detects_dominant_script():
    texts = ["abc где-то здесь", "漢字かな交じり a", "λόγος", "12 + 3", "élan", None]
    scripts = ["cyrillic", "han_kana", "greek", "none", "latin", "none"]
    assert [row["script"] for row in measure_texts(texts)] == scripts


def test_base_rules_match_reference_on_edge_cases(spark):
    rated_df = rate_documents(documents(spark, EDGE_CASE_ROWS))
    assert to_multiset(
        rated_df.select("doc_id", *COUNT_COLUMNS, "base_failed")
    ) == to_multiset(reference_base_results(EDGE_CASE_ROWS))
    valid_rows = [
        row
        for row, result in zip(EDGE_CASE_ROWS, reference_base_results(EDGE_CASE_ROWS))
        if not result[-1]
    ]
    assert to_multiset(drop_rejected(documents(spark, EDGE_CASE_ROWS))) == to_multiset(
        documents(spark, valid_rows)
    )


def test_bands_are_per_script_and_robust_to_near_duplicates(spark, either_plan):
    # Simulate encoding corruption with rare characters.
    garbled_text = " ".join(
        f"{word}{chr(0x13000 + n)}"
        for n, word in enumerate(generate_text(0, 50).split())
    )
    numeric_text = " ".join(f"{7 * n:03}" for n in range(85))
    rows = [
        *((n, generate_text(n, n // 2)) for n in range(120, 600)),
        *((n, generate_text(n, 120).translate(TO_CYRILLIC)) for n in range(41, 81)),
        *((n, replace_random_words(numeric_text, n, 1)) for n in range(1000, 1200)),
        (81, garbled_text),
        (82, garbled_text),
    ]
    docs = documents(spark, rows).withColumn(
        "lang", F.when(F.col("doc_id") != 82, "en")
    )
    rejected_rows = rate_documents(docs).filter("NOT kept AND doc_id < 1000").collect()
    assert {row.doc_id for row in rejected_rows} == {81, 82}
    assert all("fallback_share" in row.outside for row in rejected_rows)


def test_quality_filter_applies_to_unusually_long_documents(spark):
    rows = [
        *((n, generate_text(n, n)) for n in range(100, 200)),
        (1, generate_text(1, 20_000)),
        *((n, add_symbol_noise(generate_text(2, 5_000))) for n in range(2, 32)),
    ]
    assert get_rejected_ids(documents(spark, rows)) == set(range(2, 32))


@pytest.mark.parametrize("n_latin", [0, 40])
def test_rare_script_falls_back_to_fixed_thresholds(spark, n_latin):
    clean_text = generate_text(1, 120).translate(TO_CYRILLIC)
    # Simulate encoding corruption with rare characters.
    garbled_text = " ".join(
        word + 2 * chr(0x13000 + n) for n, word in enumerate(clean_text.split())
    )
    rare_chars = " ".join(3 * chr(0x13000 + n) for n in range(120))
    rows = [
        (1, clean_text),
        (2, garbled_text),
        (3, rare_chars),
        *((9 + n, generate_text(n, 120)) for n in range(n_latin)),
    ]
    assert get_rejected_ids(documents(spark, rows)) == {2, 3}


@pytest.mark.parametrize(
    ("junk", "source"),
    [
        (
            lambda n: replace_random_words(
                add_symbol_noise(generate_text(1, 80)), n, 1
            ),
            "CAST(NULL AS string)",
        ),
        (lambda n: replace_random_words(stuffed(1, 200), n, 1), "doc_id % 5"),
        (
            lambda n: generate_base64_text(n, n - 940),
            "if(doc_id < 1000, 'web', 'dump')",
        ),
        (lambda n: stuffed(n, n - 900), "if(doc_id < 1000, 'web', 'spam')"),
    ],
    ids=[
        "near copies",
        "near copies in all sources",
        "base64 source",
        "stuffed source",
    ],
)
def test_bands_are_robust_to_one_third_low_quality_rows(spark, junk, source):
    rows = [
        *((n, generate_text(n, n)) for n in range(80, 480)),
        *((n, junk(n)) for n in range(1000, 1200)),
    ]
    # Low-quality rows make up half of their language group, unless two sources would then tie.
    lang = (
        "'en'"
        if "web" in source
        else "if(doc_id < 1000 AND doc_id % 2 = 0, 'de', 'en')"
    )
    docs = documents(spark, rows).withColumns(
        {"source": F.expr(source), "lang": F.expr(lang)}
    )
    assert get_rejected_ids(docs) == set(range(1000, 1200))


def test_bands_follow_majority_of_sources_not_largest_source(spark, either_plan):
    rows = [
        *((n, generate_text(n, 100 + n % 150)) for n in range(400)),
        *((n, generate_base64_text(n, 70 + n % 150)) for n in range(1000, 1600)),
    ]
    docs = documents(spark, rows).withColumn(
        "source", F.expr("if(doc_id < 1000, doc_id % 4, 4)")
    )
    assert get_rejected_ids(docs) == set(range(1000, 1600))


def test_near_duplicates_of_valid_text_cause_no_rejections(spark):
    rows = [
        *((n, generate_text(n, n)) for n in range(80, 480)),
        *(
            (n, replace_random_words(generate_text(1, 150), n, 1))
            for n in range(1000, 1400)
        ),
    ]
    assert get_rejected_ids(documents(spark, rows).drop("source")) == set()


def test_handles_empty_input(spark):
    assert rate_documents(documents(spark, [])).isEmpty()


def test_job_matches_reference_counts_and_quality_labels(
    spark, sample_folder, sample_rows
):
    report_df = jobs.quality_report(spark, sample_folder)
    assert to_multiset(
        report_df.select("doc_id", *COUNT_COLUMNS, "base_failed")
    ) == to_multiset(reference_base_results(sample_rows))
    assert report_df.filter("base_failed AND kept").isEmpty()
    labels_df = spark.read.parquet(f"{sample_folder}/labels.parquet")
    evaluation_df = report_df.filter("NOT base_failed").join(labels_df, "doc_id")
    pass_rates = dict(
        evaluation_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.3, pass_rates
