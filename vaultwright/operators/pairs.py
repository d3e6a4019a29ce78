"""Find all item pairs that co-occur in at least two baskets, without a full self-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.operators.joins import lookup_join
from vaultwright.operators.sizing import is_small, task_count
from vaultwright.session import materialize, run_concurrently

ITEMS_PER_BLOCK = 500


def frequent_pairs(df: DataFrame) -> DataFrame:
    """Find the item pairs in (`basket`, `item`) rows that share two or more baskets.

    Uses a set-overlap join with a prefix filter (Chaudhuri, Ganti and Kaushik, ICDE 2006). If two
    items share two baskets, the smaller one cannot be either item's largest basket. Each item can
    therefore be excluded from its largest basket during candidate generation without losing any
    pairs. A single oversized basket yields no candidates and is only probed for pairs found elsewhere.

    Returns:
        `item_a` < `item_b`, `together`, `baskets_a`, `baskets_b` and `lift`.
    """
    basket_items_df = materialize(df.select("basket", "item").distinct(), "baskets")
    basket_sizes_df = basket_items_df.groupBy("basket").agg(F.count("*").alias("size"))
    item_stats_df = (
        lookup_join(basket_items_df, basket_sizes_df, "basket")
        .groupBy("item")
        .agg(
            F.count("*").alias("baskets"),
            F.max(F.struct("size", "basket")).alias("largest"),
        )
    )
    items_df, total_baskets = run_concurrently(
        basket_items_df.sparkSession,
        [lambda: materialize(item_stats_df, "items"), basket_sizes_df.count],
    )
    pairs_df = _count_shared_baskets(basket_items_df, items_df).filter("together >= 2")
    for item_column, count_column in [("item_a", "baskets_a"), ("item_b", "baskets_b")]:
        counts_df = items_df.select("item", "baskets").toDF(item_column, count_column)
        pairs_df = lookup_join(
            pairs_df,
            counts_df,
            item_column,
            profile=basket_items_df.withColumnRenamed("item", item_column),
        )

    count_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = (F.col("together") * float(total_baskets) / count_product).alias("lift")
    return pairs_df.select(
        "item_a", "item_b", "together", "baskets_a", "baskets_b", lift
    )


def _count_shared_baskets(basket_items_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return the exact number of shared baskets for each pair that passes the prefix filter."""
    prefixes_df = (
        lookup_join(basket_items_df, items_df, "item")
        .filter("basket != largest.basket")
        .select("basket", F.struct("largest", "item").alias("entry"))
    )
    # Only the smaller of the two excluded baskets can contain both items, so one probe is enough.
    candidates_df = (
        _generate_pairs_by_block(materialize(prefixes_df, "prefixes"))
        .select("lesser.item", "lesser.largest.basket", "greater.item")
        .toDF("partner", "basket", "item")
        .groupBy("partner", "basket", "item")
        .count()
    )
    lookup_df = basket_items_df.withColumn("found", F.lit(1))
    candidates_df = (
        candidates_df
        if is_small(lookup_df)
        else materialize(candidates_df, "candidates")
    )
    probed_df = lookup_join(candidates_df, lookup_df, ["basket", "item"], "left")
    return probed_df.select(
        F.least("item", "partner").alias("item_a"),
        F.greatest("item", "partner").alias("item_b"),
        (F.col("count") + F.zeroifnull("found")).alias("together"),
    )


def _generate_pairs_by_block(prefixes_df: DataFrame) -> DataFrame:
    """Self-join each basket's prefix entries in blocks to spread large baskets across tasks."""
    block = F.col("block")
    num_blocks = F.col("blocks")
    basket_sizes_df = prefixes_df.groupBy("basket").count().filter("count > 1")
    block_counts_df = basket_sizes_df.select(
        "basket", F.ceil(F.col("count") / ITEMS_PER_BLOCK).alias("blocks")
    )
    blocked_df = lookup_join(prefixes_df, block_counts_df, "basket").withColumn(
        "block", F.pmod(F.xxhash64("entry.item"), num_blocks)
    )
    left_df = blocked_df.select(
        "basket", block, F.explode(F.sequence(block, num_blocks - 1)), "entry"
    )
    right_df = blocked_df.select(
        "basket", F.explode(F.sequence(F.lit(0), block)), block, "entry"
    )

    # Set the partition count explicitly: Spark would size tasks by the join's input, not its output.
    join_keys = ["basket", "low", "high"]
    num_partitions = task_count(prefixes_df)
    left_df = left_df.toDF(*join_keys, "one").repartition(num_partitions, *join_keys)
    right_df = right_df.toDF(*join_keys, "other").repartition(
        num_partitions, *join_keys
    )
    return (
        left_df.join(right_df.hint("merge"), join_keys)
        .filter("low < high OR one.item < other.item")
        .select(F.least("one", "other"), F.greatest("one", "other"))
        .toDF("lesser", "greater")
    )
