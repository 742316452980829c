"""Product and brand sales, profitability and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions.columns import all_not_null, sum_or_zero, to_cents
from shopwright.functions.links import normalize_brand, extract_brand_key
from shopwright.functions.times import month_start
from shopwright.models.events import get_latest_events
from shopwright.models.mart import with_margins
from shopwright.models.sales import build_item_sales, join_sales_to_orders
from shopwright.models.staging import stage_order_items
from shopwright.operators.joins import lookup_join
from shopwright.operators.pairs import find_frequent_pairs
from shopwright.operators.temporal import version_at
from shopwright.session import checkpoint


def rank_best_sellers(
    orders: DataFrame, items: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products by revenue per month and department, breaking ties by lowest product id."""
    sales = join_sales_to_orders(
        build_item_sales(items, products, "department"),
        orders,
        month_start("created_at").alias("order_month"),
    )
    totals = (
        sales.where(all_not_null("order_month", "department"))
        .groupBy("order_month", "department", "product_id")
        .agg(
            F.sum("units").alias("units"),
            to_cents(sum_or_zero("revenue")).alias("revenue"),
            sum_or_zero("profit").alias("profit"),
        )
    )
    # Spark also applies the rank filter before the shuffle, so each task shuffles only its local top N per group.
    rank_window = Window.partitionBy("order_month", "department").orderBy(
        F.desc("revenue"), "product_id"
    )
    ranked = totals.withColumn("sales_rank", F.row_number().over(rank_window)).where(
        F.col("sales_rank") <= top_n
    )
    rank = F.col("sales_rank").cast("long")
    return ranked.select(
        "order_month", "department", rank, "product_id", "units", "revenue", "profit"
    )


def compute_brand_earnings(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute units, returns, discounts, and profit before and after returns per brand and department."""
    status = F.col("status")
    sales = join_sales_to_orders(
        build_item_sales(items, products, "brand", "department"),
        orders.where(~status.eqNullSafe("Cancelled")),
        status.eqNullSafe("Returned").alias("returned"),
    )
    units = F.sum("units")
    returned_units = sum_or_zero(F.when(F.col("returned"), F.col("units")))
    return sales.groupBy("brand", "department").agg(
        units.alias("units"),
        returned_units.alias("returned_units"),
        (returned_units / units).alias("return_rate"),
        *(
            sum_or_zero(amount).alias(amount)
            for amount in ("revenue", "discount", "profit")
        ),
        sum_or_zero(F.when(~F.col("returned"), F.col("profit"))).alias("kept_profit"),
        (units - F.sum("units_with_profit")).alias("units_without_profit"),
    )


def compute_brand_interest(
    deliveries: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute page views and sales per month and brand. Brand names are normalized to match their URL form."""
    month = month_start("created_at").alias("activity_month")
    deliveries_with_brand = deliveries.withColumn("brand_key", extract_brand_key("uri"))
    views = (
        get_latest_events(
            deliveries_with_brand, "created_at", "session_id", "brand_key"
        )
        .groupBy(month, "brand_key")
        .agg(
            F.count("*").alias("views"),
            F.count_distinct("session_id").alias("viewing_sessions"),
        )
    )
    catalog = products.withColumn("brand_key", normalize_brand(F.col("brand")))
    sales = join_sales_to_orders(
        build_item_sales(items, catalog, "brand_key"), orders, month
    )
    return (
        views.unionByName(sales, allowMissingColumns=True)
        .where(all_not_null("activity_month") & (F.col("brand_key") != ""))
        .groupBy("activity_month", "brand_key")
        .agg(
            *(
                sum_or_zero(column).alias(column)
                for column in ("views", "viewing_sessions", "units", "revenue")
            )
        )
    )


def find_frequent_product_pairs(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` orders, with association rule confidence and lift."""
    valid_items = items.where(all_not_null("order_id", "product_id"))
    basket_items = checkpoint(
        valid_items.select(
            F.col("order_id").alias("basket"), F.col("product_id").alias("item")
        ).distinct()
    )
    basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
    item_counts = basket_items.groupBy("item").count()
    pairs = find_frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            item_counts.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    confidence = F.col("pair_orders") / F.col("orders_a")
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        confidence.alias("confidence"),
        (confidence * basket_count / F.col("orders_b")).alias("lift"),
    )


def compute_margins_at_order_time(
    items: DataFrame, orders: DataFrame, extracts: DataFrame
) -> DataFrame:
    """Compute each item's margins from the latest catalog extract containing its product as of the order time."""
    order_times = orders.groupBy("order_id").agg(
        F.min("created_at").alias("order_created_at")
    )
    versions = extracts.select(
        F.col("id").alias("product_id"),
        F.col("extracted_at").alias("version_at"),
        F.col("cost").alias("product_cost"),
        F.col("retail_price").alias("product_retail_price"),
    )
    dated_items = lookup_join(stage_order_items(items), order_times, "order_id").drop(
        "order_id", "user_id"
    )
    item_margins = with_margins(
        version_at(
            dated_items, versions, "product_id", "order_created_at", "version_at"
        )
    )
    return item_margins.drop("item_sale_price")
