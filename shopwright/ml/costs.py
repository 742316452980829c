"""Estimates a product's cost from its retail price and the median cost ratio of similar products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import finite_or_null
from shopwright.operators.joins import lookup_join

# Minimum number of known costs a peer group needs for its median ratio to be used.
MIN_PEERS = 3

# Columns that define peer groups, in priority order. The garment type is usually the last word of the product name.
PEER_GROUPS = ("category", "garment", "department")


def with_cost_estimates(products: DataFrame, training_products: DataFrame) -> DataFrame:
    """Add `estimated_cost`: retail price times the median cost-to-price ratio of peers in `training_products`.

    Uses the first of PEER_GROUPS with enough peers, falling back to the global median. Medians and absolute
    prices make the estimate robust to sign errors and misplaced digits in the catalog.
    """
    garment = F.substring_index(F.lower(F.trim("name")), " ", -1)
    retail_price = F.abs(finite_or_null(F.col("retail_price")))
    ratios = training_products.withColumns(
        {
            "garment": garment,
            "ratio": F.try_divide(finite_or_null(F.col("cost")), retail_price),
        }
    )
    median = F.percentile_approx("ratio", 0.5)
    enriched = products.withColumn("garment", garment)
    for group in PEER_GROUPS:
        peer_ratios = ratios.groupBy(group).agg(
            F.when(F.count("ratio") >= MIN_PEERS, median).alias(f"{group}_ratio")
        )
        enriched = lookup_join(enriched, peer_ratios, group)
    ratio = F.coalesce(
        *(f"{group}_ratio" for group in PEER_GROUPS), ratios.agg(median).scalar()
    )
    return enriched.select(
        *products.columns, F.zeroifnull(retail_price * ratio).alias("estimated_cost")
    )
