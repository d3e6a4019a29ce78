"""Tests for declaring a vault model in TOML and loading it without custom code."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import to_multiset, create_df, md5_key
from vaultwright.loads.jobs import declared_model_load
from vaultwright.plans.declaration import read_declaration
from vaultwright.plans.retail import TABLES

MODEL = """
[hubs.hub_shop]
business_key = "shop_id"

[hubs.hub_item]
business_key = "item_id"

[links.link_offer]
hubs = ["hub_shop", "hub_item"]

[satellites.sat_offer]
parent = "link_offer"
attributes = { price = "decimal(6,2)" }

[sources.prices]
tables = ["hub_shop", "hub_item", "link_offer", "sat_offer"]
sequence = "line"
columns = { shop_id = "shop", item_id = "item", load_date = "day", record_source = "'list'" }
"""


def test_retail_model_matches_stored_table_schemas(spark, sample_folder):
    for table in TABLES:
        stored_df = spark.read.parquet(f"{sample_folder}/{table.name}.parquet")
        assert table.schema.simpleString() == stored_df.schema.simpleString()


def test_declared_model_loads_with_history_quarantine_and_parse_error_log(
    spark, tmp_path, target
):
    prices = [
        (1, "north", 7, "2024-01-01", "1.00"),
        (2, "NORTH ", 7, "2024-01-01", "1.255"),
        (3, "north", 7, "2024-01-02", "1.255"),
        (4, "north", 7, "2024-01-03", "ask"),
        (5, None, 8, "2024-01-03", "2"),
        (6, "south", 9, "last week", "2"),
    ]
    schema_ddl = "line int, shop string, item int, day string, price string"
    create_df(spark, schema_ddl, prices).write.parquet(str(tmp_path / "prices.parquet"))
    model_file = tmp_path / "model.toml"
    model_file.write_text(MODEL)

    for _ in range(2):
        counts_df = declared_model_load(
            spark, str(tmp_path), target.root, str(model_file)
        )
        assert to_multiset(counts_df.drop("record_source")) == to_multiset(
            [
                ("hub_shop", 1, 1),
                ("hub_item", 2, 2),
                ("link_offer", 1, 1),
                ("sat_offer", 2, 1),
            ]
        )
    offer_key = md5_key(md5_key("north"), md5_key(7))
    jan_1 = datetime(2024, 1, 1)
    jan_3 = datetime(2024, 1, 3)
    assert to_multiset(target.read("sat_offer")) == to_multiset(
        [
            (offer_key, jan_1, jan_3, md5_key("1.255"), Decimal("1.26"), "list"),
            (offer_key, jan_3, None, md5_key("ask"), None, "list"),
        ]
    )
    error_columns = ("line", "faulty_columns")
    quarantine_df = target.read("quarantine_prices")
    assert to_multiset(quarantine_df.select(*error_columns)) == to_multiset(
        [(5, "shop_id"), (6, "load_date")]
    )
    assert to_multiset(
        target.read("unreadable_prices").select(*error_columns)
    ) == to_multiset([(4, "price")])


def test_shared_key_takes_record_source_from_first_source(
    spark, messy_rows, messy_folder, target
):
    def get_place_keys(table: str) -> set[str]:
        places = [
            (row["country"], row["state"], row["city"]) for row in messy_rows[table]
        ]
        return {md5_key("|".join(place)) for place in places if None not in place}

    declared_model_load(spark, messy_folder, target.root)
    hub_df = target.read("hub_place").selectExpr(
        "hub_place_id", "record_source != 'sales_extract'"
    )
    feed_keys = get_place_keys("order_feed")
    assert to_multiset(hub_df) == to_multiset(
        (key, key in feed_keys) for key in feed_keys | get_place_keys("sales_extract")
    )


@pytest.mark.parametrize(
    "sound, faulty, message",
    [
        ("[hubs.hub_item]", "[hub.hub_item]", "unknown section"),
        ('business_key = "item_id"', "", "lacks"),
        ("sequence =", "sequenze =", "unknown fields"),
        ('"shop_id"', '"shop id"', "lower-case name"),
        ('hubs = ["hub_shop", "hub_item"]', 'hubs = ["hub_shop"]', "at least two hubs"),
        (
            'parent = "link_offer"',
            'parent = "link_order"',
            "not a declared hub or link",
        ),
        ("[satellites.sat_offer]", "[satellites.hub_shop]", "declared twice"),
        ('{ price = "decimal(6,2)" }', "{}", "at least one attribute"),
        ("{ price =", "{ hash_diff =", "names a column twice"),
    ],
)
def test_invalid_declaration_raises_descriptive_error(spark, sound, faulty, message):
    with pytest.raises(ValueError, match=message):
        read_declaration(MODEL.replace(sound, faulty))
