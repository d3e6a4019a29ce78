"""Tests for out-of-order, failed and retried load runs."""

from __future__ import annotations

import pytest

from tests.support import to_multiset
from vaultwright.loads.feed import load_run
from vaultwright.loads.merge import merge_into
from vaultwright.plans.retail import (
    FEED_PLAN,
    HUB_CUSTOMER,
    SAT_CUSTOMER,
    SAT_ORDER_PRODUCT,
)
from vaultwright.sources.warehouse import Warehouse

PLAN = FEED_PLAN.into(HUB_CUSTOMER, SAT_CUSTOMER, SAT_ORDER_PRODUCT)

SPLITS = {
    "in order": [f"year(load_date) = {year}" for year in (2022, 2023, 2024)],
    "newest first": [f"year(load_date) = {year}" for year in (2024, 2023, 2022)],
    "scattered, with an empty run": ["row_id % 2 = 0", "false", "row_id % 2 != 0"],
}


def content(warehouse: Warehouse) -> list:
    """Return the warehouse data that must not depend on how the feed is split into runs.

    Hub load metadata is excluded because it reflects which run first loaded a key.
    """
    table_names = [
        *(satellite.name for satellite in PLAN.satellites),
        PLAN.quarantine_table,
        PLAN.unreadable_table,
    ]
    hub_keys_df = warehouse.read(HUB_CUSTOMER.name).select(HUB_CUSTOMER.key)
    return [
        to_multiset(hub_keys_df),
        *(to_multiset(warehouse.read(table)) for table in table_names),
    ]


@pytest.fixture(scope="module")
def single_load(spark, messy_feed) -> list:
    warehouse = Warehouse.at(spark)
    merge_into(warehouse, messy_feed, PLAN)
    return content(warehouse)


def test_rejects_reusing_run_name_with_different_input(messy_feed, target):
    counts = to_multiset(load_run(messy_feed.filter("row_id < 70"), target, "monday"))
    assert (
        to_multiset(load_run(messy_feed.filter("row_id < 70"), target, "monday"))
        == counts
    )
    with pytest.raises(ValueError, match="give these a new name"):
        load_run(messy_feed.filter("row_id >= 70"), target, "monday")
