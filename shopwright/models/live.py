"""Models computed as views over the sources, for reports that need no materialized table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import COPY_COUNT_COLUMN
from shopwright.models import mart, staging
from shopwright.models.events import deduplicate_events
from shopwright.models.tables import DEPARTMENTS
from shopwright.operators.joins import lookup_join
from shopwright.sources.seeds import center_seed
from shopwright.sources.shop import Sources


class LiveModels:
    """Warehouse-style reader that computes each table on demand, without validation and with fixed departments."""

    def __init__(self, sources: Sources):
        self.sources = sources

    def read(self, name: str) -> DataFrame:
        """Return the rows that table `name` would contain after a full build."""
        match name:
            case "stg_events":
                return staging.stage_events(
                    deduplicate_events(self.sources["web_events"])
                )
            case "stg_orders":
                return staging.stage_orders(self.sources["shop_orders"])
            case "stg_order_items":
                return staging.stage_order_items(self.sources["order_items"])
            case "stg_products":
                return staging.stage_products(self.sources["products"])
            case "order_items_products":
                return mart.price_items(
                    self.read("stg_order_items"), self.read("stg_products")
                )
            case "first_order_created":
                return mart.get_first_orders(self.read("stg_orders"))
            case "dim_orders":
                return mart.order_mart(
                    self.read("stg_orders"), self.summable_items(), DEPARTMENTS
                )
            case "center_seed":
                return center_seed(self.sources)
        raise KeyError(f"there is no model called {name}")

    def summable_items(self) -> DataFrame:
        """Return priced items that are valid only for sums but avoid join fan-out on duplicate product ids."""
        return mart.summable_items(
            self.sources["order_items"], self.sources["products"]
        )

    def units_sold(self) -> DataFrame:
        """The `units` sold of each product, with its `product_department`. Items are counted before the join."""
        item_counts = self.read("stg_order_items").groupBy("product_id").count()
        products = item_counts.join(self.read("stg_products"), "product_id", "left")
        return products.selectExpr("department AS product_department", "count AS units")


class CountedModels(LiveModels):
    """LiveModels for count-only checks: identical product rows become item weights to avoid join fan-out."""

    def read(self, name: str) -> DataFrame:
        if name != "order_items_products":
            return super().read(name)
        catalog = mart.select_product_attributes(self.read("stg_products"))
        priced_items = lookup_join(
            self.read("stg_order_items"),
            catalog.groupBy(*catalog.columns).count(),
            "product_id",
        )
        return (
            mart.with_margins(priced_items)
            .withColumn(COPY_COUNT_COLUMN, F.coalesce("count", F.lit(1)))
            .drop("count")
        )
