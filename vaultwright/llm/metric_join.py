"""Exact set-similarity self-join under Jaccard distance, using recursive Voronoi partitioning.

Spark splits regions that are too large for one task, one level at a time (Silva and Reed,
"MRSimJoin", SIGMOD 2012). Once a region fits in a task, partitioning continues locally. Edges are
derived from the distances computed during partitioning.

Unrelated documents are all at distance 1 from each other, so pivots sampled from the whole corpus
cannot partition it. The initial pivots are therefore chosen using rare elements shared by sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultwright.llm import voronoi
from vaultwright.llm.ragged import Ragged
from vaultwright.llm.tasks import arrow_schema, ship_library
from vaultwright.operators.frames import union_all
from vaultwright.operators.joins import lookup_join
from vaultwright.session import materialize

# A region fits in one task if it is within the set and element limits, or has at most FEW_SETS sets.
TASK_SETS, TASK_ELEMENTS, FEW_SETS = 512, 2**20, 8

MEMBER = ("set_id", "node", "elements")
SPLIT = (
    "region long, part int, is_home boolean, is_core boolean, linked array<long>, "
    "set_id long, node long, elements array<long>"
)


def find_spanning_edges(sets: DataFrame, percent: int) -> DataFrame:
    """Find edges that yield the same connected components as the full similarity graph.

    Args:
        sets: a materialized table with a unique `set_id`, the `node` to report, and `elements`, a
            non-empty array of distinct longs.
        percent: the minimum Jaccard similarity, as a percentage.

    Returns:
        (`member`, `other`) node pairs. A group of n similar sets produces about n edges.
    """
    ship_library(sets.sparkSession)
    radius = 1 - percent / 100
    regions = materialize(_first_regions(sets, percent).join(sets, "set_id"), "regions")
    leaf_regions, edges = [], []
    while True:
        weights = regions.groupBy("region").agg(F.sum(_task_weight()).alias("weight"))
        oversized = materialize(weights.filter("weight > 1"), "large")
        if oversized.isEmpty():
            break
        leaf_regions.append(_with_region(regions, oversized, "left_anti"))
        subregions = materialize(
            _split_regions(_with_region(regions, oversized), oversized, radius), "parts"
        )
        edges.append(
            subregions.select("node", F.explode("linked")).toDF("member", "other")
        )

        dense_regions = materialize(_find_dense_regions(subregions), "dense")
        leaf_regions.append(
            _assign_tiles(_with_region(subregions.filter("is_home"), dense_regions))
        )
        remaining = _with_region(subregions, dense_regions, "left_anti")
        regions = remaining.select(
            F.xxhash64("region", "part").alias("region"), *MEMBER
        )

    def find_region_edges(region: pa.Table) -> pa.Table:
        sets = Ragged.from_lists(region["elements"].combine_chunks())
        nodes = region["node"].to_numpy()
        return pa.table(
            {"member": nodes, "other": nodes[voronoi.cluster_region(sets, radius)]}
        )

    grouped_leaves = union_all([*leaf_regions, regions]).groupBy("region")
    edges.append(
        grouped_leaves.applyInArrow(find_region_edges, "member long, other long")
    )
    return union_all(edges).filter("member != other")


def _first_regions(sets: DataFrame, percent: int) -> DataFrame:
    """Return initial (`set_id`, `region`) assignments in which any two similar sets share a region.

    Similar sets must share a rare element: one outside the most frequent `percent` of each set.
    Each rare element's pivot is the smallest `set_id` containing it. Each pivot's region is then
    remapped to that pivot's own smallest pivot, so a near-duplicate group spans few regions.
    """
    postings = sets.select("set_id", F.size("elements").alias("size"), "elements")
    postings = postings.select("set_id", "size", F.explode("elements").alias("element"))
    shared_elements = postings.groupBy("element").agg(F.count("*"), F.min("set_id"))
    shared_elements = shared_elements.toDF("element", "holders", "pivot")
    shared_elements = materialize(shared_elements.filter("holders > 1"), "shared")
    postings = lookup_join(postings, shared_elements, "element")
    element_counts = postings.groupBy("set_id", "size", "holders", "pivot").count()

    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("holders"), F.desc("pivot")
    )
    is_rare = 100 * F.sum("count").over(frequency_window) >= percent * F.col(
        "size"
    ).cast("long")
    pivots = (
        element_counts.withColumn("is_rare", is_rare)
        .filter("is_rare")
        .select("set_id", "pivot")
    )
    pivots = materialize(pivots.distinct(), "pivots")
    pivot_regions = pivots.groupBy("set_id").min("pivot").toDF("pivot", "region")
    remapped = lookup_join(pivots, pivot_regions, "pivot", "left")
    return remapped.select(
        "set_id", F.coalesce("region", "pivot").alias("region")
    ).distinct()


def _task_weight() -> Column:
    """Return the fraction of a task's capacity that a set uses."""
    size_weight = F.greatest(F.size("elements") / TASK_ELEMENTS, F.lit(1 / TASK_SETS))
    return F.least(size_weight, F.lit(1 / FEW_SETS))


def _with_region(rows: DataFrame, regions: DataFrame, how: str = "inner") -> DataFrame:
    return lookup_join(rows, regions, "region", how, salt_by=["set_id"])


def _split_regions(members: DataFrame, regions: DataFrame, radius: float) -> DataFrame:
    """Apply `voronoi.split` to task-sized slices, using the same sample for all slices of a region."""
    sample_hash = F.xxhash64("region", "set_id")
    samples = members.groupBy("region", F.pmod(sample_hash, voronoi.SAMPLE_SIZE))
    samples = samples.agg(F.min_by(F.struct(*MEMBER), sample_hash).alias("set")).select(
        "region", "set.*"
    )
    slices = F.sequence(F.lit(0), F.ceil("weight") - 1)
    samples = samples.join(regions, "region").withColumn("slice", F.explode(slices))
    members = members.withColumn(
        "slice", F.pmod(F.xxhash64("set_id"), F.ceil("weight"))
    )

    def split_cogroup(rows: pa.Table, sample: pa.Table) -> pa.Table:
        return _split_slice(rows, sample.sort_by("set_id"), radius).cast(schema)

    schema = arrow_schema(SPLIT)
    grouped = [
        df.groupBy("region", "slice")
        for df in (members, materialize(samples, "samples"))
    ]
    return grouped[0].cogroup(grouped[1]).applyInArrow(split_cogroup, SPLIT)


def _split_slice(rows: pa.Table, sample: pa.Table, radius: float) -> pa.Table:
    """Partition a slice, returning one row per set and assigned subregion.

    `is_core` marks sets with an edge to the sample's largest connected component.
    """
    elements = pa.concat_arrays(
        [table["elements"].combine_chunks() for table in (sample, rows)]
    )
    space = voronoi.SetSpace(Ragged.from_lists(elements))
    sample_size = len(sample)
    distances = np.array(
        [space.distances(pivot, space.sets) for pivot in range(sample_size)]
    )
    within_radius = distances <= radius + voronoi.TOLERANCE
    components = np.arange(sample_size)
    for neighbors in within_radius[:, :sample_size]:
        voronoi.merge_classes(components, neighbors)
    adjacency = (components == np.arange(sample_size)[:, None]) @ within_radius[
        :, sample_size:
    ]
    edge_rows, edge_components = np.nonzero(adjacency.T)
    bounds = np.searchsorted(edge_rows, np.arange(len(rows) + 1))
    linked_nodes = Ragged(sample["node"].to_numpy()[edge_components], bounds)

    regions = voronoi.split(distances, radius)
    subregion_ids, row_indices = np.nonzero(regions.holds[:, sample_size:])
    return pa.table(
        {
            "region": rows["region"].take(row_indices),
            "part": subregion_ids,
            "is_home": regions.homes[sample_size:][row_indices] == subregion_ids,
            "is_core": adjacency[np.bincount(components).argmax()][row_indices],
            "linked": linked_nodes.take(row_indices).to_lists(),
            **{name: rows[name].take(row_indices) for name in MEMBER},
        }
    )


def _find_dense_regions(subregions: DataFrame) -> DataFrame:
    """Find regions that pivots cannot split effectively, with `chunks` and `rim_chunks` counts."""

    def sum_weight_where(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), _task_weight()).otherwise(0))

    def count_chunks(weight_col: str) -> Column:
        return F.ceil(2 * F.sum(weight_col))

    weights = subregions.groupBy("region", "part").agg(
        F.sum(_task_weight()).alias("all"),
        sum_weight_where("is_home AND is_core").alias("core"),
        sum_weight_where("is_home AND NOT is_core").alias("rim"),
    )
    regions = weights.groupBy("region").agg(
        (F.sum(F.pow("all", 2)) / F.pow(F.sum("core") + F.sum("rim"), 2)).alias(
            "share"
        ),
        count_chunks("rim").alias("rim_chunks"),
        (count_chunks("rim") + count_chunks("core")).alias("chunks"),
    )
    return regions.filter(F.col("share") > voronoi.MIN_SPLIT_BENEFIT_THRESHOLD)


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Tile a dense region into chunk pairs, skipping pairs within the already connected core."""
    id_hash = F.xxhash64("set_id")
    n_rim = F.col("rim_chunks")
    n_chunks = F.col("chunks")
    chunk_id = F.when(
        F.col("is_core"), n_rim + F.pmod(id_hash, n_chunks - n_rim)
    ).otherwise(F.pmod(id_hash, n_rim))
    partner_chunks = F.sequence(
        F.lit(0), F.when(F.col("is_core"), n_rim).otherwise(n_chunks) - 1
    )
    paired = members.filter(n_rim > 0).withColumn("partner", F.explode(partner_chunks))
    tile_id = F.xxhash64(
        "region", F.least(chunk_id, "partner"), F.greatest(chunk_id, "partner")
    )
    return paired.select(tile_id.alias("region"), *MEMBER)
