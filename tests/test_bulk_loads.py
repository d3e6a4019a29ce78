"""Bulk loads produce the same tables as small loads and shuffle few hashes. Data is synthetic."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST,
    actions,
    to_multiset,
    create_df,
    max_partition_share,
    md5_key,
    plan_of,
    get_shuffle_columns,
)
from vaultwright.loads.merge import merge_into
from vaultwright.loads.stage import Stage
from vaultwright.operators.gather import repartition_by_key
from vaultwright.plans.retail import (
    FEED_PLAN,
    HUB_CUSTOMER,
    HUB_PRODUCT,
    LINK_ORDER_PRODUCT,
    SAT_CUSTOMER,
    SAT_ORDER_PRODUCT,
)
from vaultwright.session import settings
from vaultwright.sources.warehouse import Warehouse
from vaultwright.vault import Vault

POSITIONS_PLAN = FEED_PLAN.into(LINK_ORDER_PRODUCT, SAT_ORDER_PRODUCT)


def test_key_packing_preserves_non_hash_keys(spark):
    key = md5_key("a")
    values = [
        None,
        "",
        key,
        key.upper(),
        key[1:],
        f"{key}\n",
        "sixteen letters!",
        "\0" * 16,
        "Weiß",
    ]
    df = create_df(spark, "key string", [(value,) for value in values])
    repartitioned_df = repartition_by_key(df, "key", ["key"], 4)
    assert to_multiset(repartitioned_df) == to_multiset(df)
    assert len(get_shuffle_columns(repartitioned_df.groupBy("key").count())) == 1


def test_hot_customer_key_does_not_skew_partitions(spark, target):
    source_df = spark.range(9_000).selectExpr(
        "id AS row_id",
        "string(if(id % 3 = 0, 0, id)) AS customer_id",
        "string(id) AS customer_name",
        "'Consumer' AS segment",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS load_date",
        "'shop' AS record_source",
    )
    with settings(spark, NO_BROADCAST):
        stage = Stage(source_df, FEED_PLAN.into(HUB_CUSTOMER, SAT_CUSTOMER))
        stored = Vault.from_warehouse(target).stored(SAT_CUSTOMER)
        entries_df = stage.gathered(stored, SAT_CUSTOMER, buckets=8)
        assert entries_df.count() == 6_001 and max_partition_share(entries_df) < 0.2
        assert "Join" not in plan_of(entries_df)


def test_initial_bulk_load_materializes_hashes_only_in_vault_tables(
    spark, messy_feed, target
):
    baseline = Warehouse.at(spark)
    merge_into(baseline, messy_feed, POSITIONS_PLAN)
    with settings(spark, NO_BROADCAST), actions(spark) as executed_dfs:
        merge_into(target, messy_feed, POSITIONS_PLAN)
    hashed_dfs = [df for df in executed_dfs if LINK_ORDER_PRODUCT.key in df.columns]
    assert [len(get_shuffle_columns(df)) for df in hashed_dfs] == [1, 1]
    for table in POSITIONS_PLAN.tables:
        assert to_multiset(target.read(table.name)) == to_multiset(
            baseline.read(table.name)
        )


def test_highly_compressible_source_is_sorted_in_small_partitions(spark, target):
    source_df = spark.range(2_000_000, numPartitions=4).selectExpr(
        "string(id div 500) AS customer_id",
        "'PR-1' AS product_id",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS load_date",
        "'shop' AS record_source",
    )
    with settings(spark, NO_BROADCAST):
        stage = Stage(source_df, FEED_PLAN.into(HUB_CUSTOMER, HUB_PRODUCT))
        entries_df = stage.gathered(
            Vault.from_warehouse(target).stored(HUB_CUSTOMER), HUB_CUSTOMER
        )
        partition_sizes = dict(
            entries_df.groupBy(F.spark_partition_id()).count().collect()
        )
    assert sum(partition_sizes.values()) == 2_000_000
    assert max(partition_sizes.values()) < 600_000
