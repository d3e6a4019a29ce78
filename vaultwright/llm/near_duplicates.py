"""Cluster near-duplicate documents using an exact Jaccard join on word shingles."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.llm.documents import join_results, text_hash
from vaultwright.llm.metric_join import find_spanning_edges
from vaultwright.llm.ragged import Ragged, lengths_to_bounds
from vaultwright.llm.shingles import count_private_shingles, shingle_sets
from vaultwright.llm.tasks import Columns, map_texts
from vaultwright.operators.components import connected_components
from vaultwright.operators.joins import lookup_join
from vaultwright.session import materialize, working_space

PROFILE_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, digest binary, elements array<long>"
)


def find_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Cluster documents connected by a shingle Jaccard similarity of at least `percent`.

    Text is split on ASCII whitespace, with ASCII letters lowercased. A text with fewer than `width`
    words forms a single shingle. Null and blank texts have no shingles and match nothing. Rows with
    a null id also match nothing and get a null component. Each input row produces one output row,
    and rows with the same id share a component. Other columns are ignored. Shingles are compared
    by 64-bit hash.

    Identical sets are deduplicated before the join. Sets with too many shingles unique to their
    text cannot reach the similarity threshold and are pruned.

    Returns:
        `doc_id`, `text_hash`, `n_shingles` and `component_id` (the smallest id in the component).
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle has words, and the similarity is a whole percentage above 0"
        )
    with working_space(documents.sparkSession):
        profiles = materialize(_build_profiles(documents, width, percent), "profiles")
        sets = profiles.filter("doc_id IS NOT NULL AND n_shingles > 0")
        distinct_sets = sets.groupBy("digest").agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            F.max_by("elements", F.size("elements")).alias("elements"),
        )
        distinct_sets = distinct_sets.filter("copies > 1 OR size(elements) > 0")
        distinct_sets = materialize(
            distinct_sets.withColumn("set_id", F.monotonically_increasing_id()), "sets"
        )

        duplicated_sets = distinct_sets.filter("copies > 1").select(
            "digest", F.col("node").alias("other")
        )
        members = sets.select("digest", F.col("doc_id").alias("member"))
        exact_edges = lookup_join(members, duplicated_sets, "digest")
        candidates = distinct_sets.filter("size(elements) > 0").select(
            "set_id", "node", "elements"
        )
        edges = find_spanning_edges(candidates, percent).unionByName(
            exact_edges.drop("digest")
        )
        components = connected_components(edges.filter("member != other"))

        joined = profiles.join(components, F.col("doc_id") == F.col("member"), "left")
        component_id = F.coalesce("master", "doc_id").alias("component_id")
        result = joined.select("doc_id", "text_hash", "n_shingles", component_id)
        return materialize(result, "components", keep=True)


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate cluster, preserving all columns.

    Rows with a null id belong to no cluster and are deduplicated by exact text.
    """
    canonical = find_near_duplicates(documents, width, percent).filter(
        "doc_id <=> component_id"
    )
    null_id_text_hash = F.when(F.isnull("doc_id"), F.col("text_hash"))
    canonical_keys = canonical.groupBy("doc_id", null_id_text_hash).agg(
        F.min("text_hash").alias("text_hash")
    )
    joined = join_results(
        documents, canonical_keys.select("doc_id", "text_hash"), "inner"
    )
    return joined.dropDuplicates(["doc_id", "text_hash"]).select("document.*")


def _build_profiles(documents: DataFrame, width: int, percent: int) -> DataFrame:
    texts = documents.select("doc_id", text_hash(), "text")
    private_counts = materialize(
        count_private_shingles(texts.drop("doc_id"), width), "private"
    )
    texts = lookup_join(texts, private_counts, "text_hash", "left", salt_by=["doc_id"])
    return map_texts(
        texts.fillna({"n_private": 0}),
        partial(_profile_batch, width, percent),
        PROFILE_SCHEMA,
    )


def _profile_batch(width: int, percent: int, batch: pa.RecordBatch) -> Columns:
    """Compute each shingle set's size, digest and `elements` (empty if the set is pruned)."""
    sets = shingle_sets(batch["text"], width)
    is_candidate = (
        100 * (sets.lengths - batch["n_private"].to_numpy()) >= percent * sets.lengths
    )
    elements = sets.values.view(np.int64)[np.repeat(is_candidate, sets.lengths)]
    return {
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "n_shingles": sets.lengths,
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "elements": Ragged(
            elements, lengths_to_bounds(sets.lengths * is_candidate)
        ).to_lists(),
    }
