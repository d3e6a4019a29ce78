"""Find connected components of members linked directly or transitively by shared attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.columns import stack
from vaultwright.operators.joins import lookup_join
from vaultwright.session import materialize

PLAIN_PASSES = 3


def group_by_shared_attributes(attributes_df: DataFrame) -> DataFrame:
    """Group the members of (`member`, `trait`) rows by shared attribute. Nulls never match.

    Members that share an attribute are linked to the minimum member rather than to each other, so
    an attribute shared by n members produces n - 1 edges.

    Returns:
        One row per member: `member`, `master` (the minimum member of its group) and `group_size`.
    """
    attributes_df = materialize(
        attributes_df.select("member", "trait").distinct(), "traits"
    )
    non_null_df = attributes_df.filter(F.isnotnull("trait"))
    shared_df = (
        non_null_df.groupBy("trait")
        .agg(F.min("member").alias("other"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges_df = lookup_join(non_null_df, shared_df, "trait").filter("member != other")
    components_df = connected_components(edges_df.select("member", "other"))
    members_df = attributes_df.select("member").distinct()
    return members_df.join(components_df, "member", "left").select(
        "member",
        F.coalesce("master", "member").alias("master"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Find the connected component of every node in a (`member`, `other`) edge list.

    Returns:
        One row per node: `member`, `master` (the minimum member of its component) and `size`.
    """
    roots_df = _component_roots(edges_df)
    components_df = roots_df.groupBy("root").agg(
        F.min("member").alias("master"), F.count("*").alias("size")
    )
    return lookup_join(roots_df, components_df, "root").drop("root")


def _component_roots(edges_df: DataFrame) -> DataFrame:
    """Label every node in a (`member`, `other`) edge list with its component's `root`.

    Uses randomized contraction (Boegeholz, Brand and Todor, ICDE 2020). Each pass maps every node
    to the node with the lowest hash among itself and its neighbors. This is expected to remove a
    constant fraction of nodes for any graph shape, and converged components drop out of later passes.
    The first `PLAIN_PASSES` passes use the minimum node ID instead, which resolves shallow components.
    """
    mappings: list[DataFrame] = []
    edges_df = materialize(edges_df, "edges")
    while not edges_df.isEmpty():
        mapping_df = materialize(
            _lowest_neighbors(edges_df, seed=len(mappings)), "moves"
        )
        mappings.append(mapping_df)
        edges_df = materialize(_contract_edges(edges_df, mapping_df), "edges")
    if not mappings:
        return edges_df.toDF("member", "root")

    roots_df = mappings.pop()
    for mapping_df in reversed(mappings):
        joined_df = lookup_join(
            mapping_df, roots_df.toDF("root", "final_root"), "root", "left"
        )
        roots_df = joined_df.select(
            "member", F.coalesce("final_root", "root").alias("root")
        )
    return materialize(roots_df, "roots")


def _lowest_neighbors(edges_df: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node: str) -> Column:
        priority = F.xxhash64(F.lit(seed), node) if seed >= PLAIN_PASSES else F.lit(0)
        return F.struct(priority.alias("draw"), F.col(node).alias("node"))

    min_endpoint = F.least(build_sort_key("member"), build_sort_key("other")).alias(
        "lower_end"
    )
    endpoints_df = edges_df.select(
        min_endpoint, stack([{"member": "member"}, {"member": "other"}])
    )
    return endpoints_df.groupBy("member").agg(F.min("lower_end")["node"].alias("root"))


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    mapped_df = edges_df
    for endpoint in ("member", "other"):
        mapped_df = lookup_join(
            mapped_df,
            mapping_df.toDF(endpoint, f"{endpoint}_root"),
            endpoint,
            profile=edges_df,
        )
    root_columns = ("member_root", "other_root")
    remaining_df = mapped_df.filter("member_root != other_root")
    return remaining_df.select(
        F.least(*root_columns).alias("member"), F.greatest(*root_columns).alias("other")
    ).distinct()
