"""Exact item co-occurrence counts that avoid a quadratic self-join on the largest baskets.

Uses prefix filtering, as in set-similarity joins. A frequent pair shares at least `min_support` baskets,
so after excluding each item's `min_support - 1` largest baskets, it still co-occurs in at least one.
Candidates come only from the remaining baskets. Excluded baskets are probed to complete the candidates'
counts, so even a basket with a third of all rows needs only lookups rather than a self-join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.operators.joins import lookup_join
from shopwright.session import checkpoint


def find_frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    small_basket_threshold: int = 32,
    block_size: int = 512,
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that share at least `min_support` baskets, with their `support`.

    `basket_items` must have distinct, non-null (`basket`, `item`) rows. Baskets of up to `small_basket_threshold`
    items are cheaper to self-join than to probe. Remaining large baskets are self-joined in blocks of about
    `block_size` items, with a separate join key per pair of blocks. Neither setting affects the result.
    """
    large_baskets = (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > small_basket_threshold)
    )
    items_with_size = checkpoint(lookup_join(basket_items, large_baskets, "basket"))
    large_basket_items = items_with_size.where(F.col("size").isNotNull())
    # Spark also applies the rank filter before the shuffle, so each task shuffles few rows even for a hot item.
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    excluded_df = checkpoint(
        large_basket_items.withColumn("rank", F.row_number().over(size_window))
        .where(F.col("rank") < min_support)
        .select("basket", "item")
    )
    remaining_df = large_basket_items.join(excluded_df, ["basket", "item"], "left_anti")
    candidates = checkpoint(
        _count_pairs(
            items_with_size.where(F.col("size").isNull()).unionByName(remaining_df),
            block_size,
        )
    )

    def probe_excluded_baskets(item_col: str, other_col: str) -> DataFrame:
        probes = candidates.join(
            excluded_df.withColumnRenamed("item", item_col), item_col
        )
        matches = probes.join(
            large_basket_items.withColumnRenamed("item", other_col),
            ["basket", other_col],
            "left_semi",
        )
        return matches.select("item_a", "item_b", "basket")

    probed_df = (
        probe_excluded_baskets("item_a", "item_b")
        .union(probe_excluded_baskets("item_b", "item_a"))
        .distinct()
    )
    return (
        candidates.unionByName(
            probed_df.select("item_a", "item_b", F.lit(1).alias("support"))
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("support").alias("support"))
        .where(F.col("support") >= min_support)
    )


def _count_pairs(items_with_size: DataFrame, block_size: int) -> DataFrame:
    num_blocks = F.ceil(F.coalesce("size", F.lit(1)) / block_size)
    block_id = F.pmod(F.xxhash64("item"), num_blocks)
    all_block_ids = F.explode(F.sequence(F.lit(0), num_blocks - 1))

    def build_join_side(side: str, other_side: str) -> DataFrame:
        item = F.col("item").alias(f"item_{side}")
        return items_with_size.select(
            "basket", item, block_id.alias(side), all_block_ids.alias(other_side)
        )

    pairs = (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["basket", "a", "b"])
        .where("item_a < item_b")
    )
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("support"))
