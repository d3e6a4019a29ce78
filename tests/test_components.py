"""Compare connected components over shared attributes with a pure Python reference."""

from __future__ import annotations

import random

from tests.support import to_multiset, create_df
from vaultwright.operators.components import group_by_shared_attributes


def reference_components(edges: list[tuple]) -> list[tuple]:
    groups = [{member} for member in {member for member, _ in edges}]
    for shared_attribute in {attribute for _, attribute in edges} - {None}:
        members = {
            member for member, attribute in edges if attribute == shared_attribute
        }
        merged = set().union(*(group for group in groups if group & members))
        groups = [merged, *(group for group in groups if not group & members)]
    return [(member, min(group), len(group)) for group in groups for member in group]


def assert_components_match(spark, edges: list[tuple]) -> None:
    components_df = group_by_shared_attributes(
        create_df(spark, "member int, trait string", edges)
    )
    assert to_multiset(components_df) == to_multiset(reference_components(edges))


def test_long_chain_forms_single_component(spark):
    assert_components_match(
        spark,
        [(member, f"tie {member + step}") for member in range(600) for step in (0, 1)],
    )


def test_handles_star_graph_random_edges_and_isolated_members(spark, either_plan):
    rng = random.Random(0)
    star_edges = [(member, "popular") for member in range(1000, 1150)]
    random_edges = [
        (rng.randrange(150), f"trait {rng.randrange(150)}") for _ in range(150)
    ]
    singletons = [(2000, None), (2001, None), (2002, "own"), (2002, "own")]
    assert_components_match(spark, star_edges + random_edges + singletons)


def test_members_without_shared_attributes_are_singletons(spark):
    assert_components_match(spark, [(1, "a"), (2, "b"), (3, None)])
