"""Deduplicates streamed events, keeping the first delivery of each.

Duplicates can arrive at any time, so ids can never expire. To avoid unbounded growth of Spark's state store,
each job tracks seen ids in a table partitioned by id range. A batch reads only the ranges that cover its ids.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import all_not_null
from shopwright.functions.times import interval
from shopwright.models.events import ARRIVAL_ORDER
from shopwright.models.tables import STG_EVENTS
from shopwright.session import checkpoint
from shopwright.storage.table import Table
from shopwright.storage.warehouse import Batch, Warehouse

ALLOWED_LATENESS = timedelta(days=3)
DELIVERY_COLUMNS = ("id", "created_at", *ARRIVAL_ORDER)


def is_within_allowed_lateness() -> Column:
    """Return a predicate matching rows that have a creation time and were loaded within ALLOWED_LATENESS of it."""
    return F.col("loaded_at") <= F.col("created_at") + interval(ALLOWED_LATENESS)


def timely_events(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that have a non-null id and arrived within ALLOWED_LATENESS."""
    return deliveries.where(all_not_null("id") & is_within_allowed_lateness())


def deduplicate_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, batch: Batch
) -> DataFrame:
    """Return the first delivery of each id not seen in the job's earlier batches, and record those ids as seen.

    Retrying a batch returns the same rows.
    """
    seen_ids_table = Table(
        f"{batch.job}_seen_ids",
        "The batch that first delivered each event.",
        partition_by="id_range",
        ids_per_range=STG_EVENTS.ids_per_range,
    )
    value_columns = deliveries.drop("id", *ARRIVAL_ORDER).columns
    first_delivery = F.min(F.struct(*ARRIVAL_ORDER, *value_columns)).alias("first")
    new_events = deliveries.where(all_not_null("id")).groupBy("id").agg(first_delivery)
    new_events = new_events.withColumn(
        seen_ids_table.partition_by, warehouse.id_range(seen_ids_table, "id")
    )
    warehouse.resume(seen_ids_table.name)
    if warehouse.exists(seen_ids_table.name):
        seen_ids = warehouse.read_beside(seen_ids_table, deliveries, "id").where(
            F.col("batch") < batch.number
        )
        new_events = new_events.join(seen_ids, "id", "left_anti")
    new_events = checkpoint(new_events)
    warehouse.add_rows(
        seen_ids_table,
        new_events.select("id", batch.column(), seen_ids_table.partition_by),
        batch,
    )
    return new_events.select("id", "first.*")
