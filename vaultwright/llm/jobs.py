"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains `documents.parquet`, `benchmark.parquet` and `pages.parquet`. Jobs report
digests of large outputs such as token ids; the underlying operators return the full results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwright.llm.decontamination import decontaminate
from vaultwright.llm.fertility import rate_documents
from vaultwright.llm.licenses import PHRASE_TIER, scan_licenses
from vaultwright.llm.line_dedup import dedupe_lines
from vaultwright.llm.near_duplicates import find_near_duplicates
from vaultwright.llm.packing import tokenize_into_pieces, pack_pieces
from vaultwright.llm.secret_scan import GENERIC_RULES, scan_secrets
from vaultwright.llm.token_counts import count_tokens
from vaultwright.llm.token_files import read_token_files, write_token_files
from vaultwright.llm.url_filter import filter_urls
from vaultwright.operators.sizing import repartition_if_small
from vaultwright.session import new_scratch_path

# URL allowlist and blocklist for the crawl.
URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/documents.parquet"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items to exclude from training: `item_id` and `text`."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark items, including the matched spans."""
    return decontaminate(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs at 75% Jaccard similarity of 5-word shingles."""
    return find_near_duplicates(read_documents(spark, data_dir)).drop("text_hash")


def token_export(spark: SparkSession, data_dir: str, target: str = "") -> DataFrame:
    """Write the corpus as token files, then read them back and report a checksum per document."""
    target = target or new_scratch_path(spark, "tokens")
    write_token_files(read_documents(spark, data_dir), target)
    return with_ids_checksum(read_token_files(spark, target))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near-duplicates of an earlier line in the corpus."""
    deduped_df = dedupe_lines(read_documents(spark, data_dir))
    return deduped_df.select("document.doc_id", "text", "n_lines", "n_removed")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality filter result with the underlying counts and tokenizer metrics."""
    rated_df = rate_documents(read_documents(spark, data_dir)).drop("text_hash")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return rated_df.select(
        *leading_cols, *(c for c in rated_df.columns if c not in leading_cols)
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's key license phrase positions and the labels of all matching rules."""
    phrases = F.filter("detections", lambda detection: detection.tier == PHRASE_TIER)
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["first_word"]).alias("first_word"),
        F.array_max(phrases["first_word"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(phrases["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents, or chunks of long ones, into 2048-token sequences and report their positions."""
    return pack_pieces(
        with_ids_checksum(tokenize_into_pieces(read_documents(spark, data_dir)))
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those over 512 tokens."""
    return count_tokens(read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to `URL_RULES`."""
    rule_map = F.create_map(
        *(F.lit(part) for entry in URL_RULES.items() for part in entry)
    )
    rules = spark.range(1, numPartitions=1).select(
        F.explode(rule_map).alias("rule", "verdict")
    )
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's generic secrets, plus the spans of all secrets."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def with_ids_checksum(df: DataFrame) -> DataFrame:
    """Replace the `ids` column with its CRC32 checksum, `ids_crc32`."""
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
