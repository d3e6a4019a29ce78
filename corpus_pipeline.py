"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. Its output is
materialized to shared scratch storage before the next stage starts, so losing an executor never
triggers recomputation of an earlier stage. Every stage except the last preserves its input
columns. See the operator docstrings for how null, empty and duplicate rows are handled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwright.llm.decontamination import drop_contaminated
from vaultwright.llm.fertility import drop_rejected
from vaultwright.llm.jobs import read_benchmark, read_documents
from vaultwright.llm.line_dedup import dedupe_lines
from vaultwright.llm.near_duplicates import drop_near_duplicates
from vaultwright.llm.packing import tokenize_into_pieces, pack_pieces
from vaultwright.session import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outside their token fertility bands."""
    return drop_rejected(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that lose all their words."""
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        document = document.withField("n_chars", n_chars)
    deduped_df = dedupe_lines(docs).filter("NOT emptied")
    return deduped_df.select(document.alias("document")).select("document.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact or near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`.

    The entire document is dropped because text around a leaked question often contains the answer.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each piece, with its `ids`, to a sequence and offset."""
    return pack_pieces(tokenize_into_pieces(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` in order on the documents in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
