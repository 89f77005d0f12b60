"""Streams that populate the lake's layers: Bronze partitions, Silver orders and the live catalogue."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.datasets import (
    DATE,
    LONG,
    ORDERS,
    PRICE,
    PRODUCTS,
    TEXT,
    TIMESTAMP,
    Dataset,
    build_schema,
)
from cartlake.functions.dates import month_start
from cartlake.functions.money import cast_money
from cartlake.functions.text import is_not_blank
from cartlake.plans.silver.jobs import read_silver_parents
from cartlake.plans.silver.rules import Parents, clean_prescreened, has_valid_values
from cartlake.sources.changes import plan_restatement, plan_upsert
from cartlake.sources.daily import collect_distinct_days
from cartlake.sources.keyed import KeyedTable
from cartlake.sources.lake import Lake
from cartlake.streaming.runner import (
    Inbox,
    start_foreach_batch,
    get_stream_id,
    create_checkpointed_writer,
)
from cartlake.workspace import materialize

log = logging.getLogger(__name__)


def start_ingest(lake: Lake, inbox: Inbox, dataset: Dataset) -> StreamingQuery:
    """Ingest raw rows into Bronze exactly once, partitioned by `partition_date`.

    Each batch is appended atomically under its batch ID, so a replay is a no-op. A batch writes about
    one file per day. Between runs, the table can be compacted or appended to like any other.
    """
    table = lake.bronze(dataset)
    stream_name = f"ingest_{dataset.name}"

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append_once(batch_df, f"{get_stream_id(lake, stream_name)}/{batch_id}")

    stream_df = inbox.stream(lake.spark, dataset)
    return (
        create_checkpointed_writer(stream_df, lake, inbox, stream_name)
        .foreachBatch(append_batch)
        .start()
    )


def start_silver_orders(
    lake: Lake, inbox: Inbox, parents: Parents | None = None
) -> StreamingQuery:
    """Maintain `silver/orders` so it matches the daily job's output for the rows received so far.

    Foreign keys are validated against `parents`, which defaults to the Silver tables as of each batch.
    """
    static_parents = {
        parent: materialize(parent_df.select(parent.key, "partition_date"))
        for parent, parent_df in (parents or {}).items()
    }

    def process_batch(lake: Lake, orders: DataFrame) -> None:
        upsert_orders_to_silver(
            lake, orders, static_parents or read_silver_parents(lake, ORDERS)
        )

    return start_foreach_batch(
        inbox.stream(lake.spark, ORDERS), lake, inbox, "silver_orders", process_batch
    )


def upsert_orders_to_silver(lake: Lake, orders: DataFrame, parents: Parents) -> None:
    """Clean and upsert one batch. A late row with an earlier timestamp replaces the stored row."""
    # Track each ID's earliest timestamp per day separately from Silver, because later duplicates
    # must be dropped even when the earliest row was rejected.
    keys = ["order_id", "partition_date"]
    schema = orders.select(*keys, "created_at").schema
    state_table = lake.keyed_table(
        "state/first_order_of_day", schema, "partition_date", keys
    )
    earliest_row = F.min_by(F.struct(*state_table.schema.names), "created_at")
    state_changes = plan_upsert(
        state_table, orders.where(is_not_blank("order_id")), earliest_row
    )
    if not state_changes:
        return
    silver_table = lake.silver(ORDERS)
    cleaned_df = clean_prescreened(orders, ORDERS, lake.vocabulary, parents)
    # Deduplicating against earlier batches is only needed if a day has been seen before.
    if set(state_table.days()) & set(collect_distinct_days(orders, "partition_date")):
        cleaned_df = cleaned_df.join(state_changes.new, keys, "left_semi")
    counts = plan_restatement(
        silver_table,
        keys,
        stored=silver_table.read(state_changes.days).join(
            state_changes.new, keys, "left_semi"
        ),
        restated=cleaned_df,
    ).apply()
    state_changes.apply()
    upserted_count = counts.inserted + counts.updated
    log.info(
        "orders: %d rows before cleaning, %d after", orders.count(), upserted_count
    )


def catalog_table(lake: Lake) -> KeyedTable:
    schema = build_schema(
        product_id=TEXT,
        sku=TEXT,
        cost_price=PRICE,
        selling_price=PRICE,
        stock_quantity=LONG,
        updated_at=TIMESTAMP,
        lowest_price=PRICE,
        highest_price=PRICE,
        listed_month=DATE,
    )
    key = PRODUCTS.key
    return lake.keyed_table(
        "current/products", schema, "listed_month", [key], index=key
    )


def start_catalog(lake: Lake, inbox: Inbox) -> StreamingQuery:
    """Maintain each product's current price, stock level and historical price range."""
    products = inbox.stream(lake.spark, PRODUCTS)
    return start_foreach_batch(products, lake, inbox, "catalog", apply_catalog_changes)


def apply_catalog_changes(lake: Lake, products: DataFrame) -> None:
    """Upsert one batch. A row with an invalid price never overwrites a valid one."""
    price = cast_money("selling_price")
    updates_df = products.where(
        is_not_blank("product_id") & has_valid_values(PRODUCTS)
    ).withColumns(
        {
            "cost_price": cast_money("cost_price"),
            **dict.fromkeys(("selling_price", "lowest_price", "highest_price"), price),
            "updated_at": F.col("created_at"),
            "listed_month": month_start("created_at"),
        }
    )
    catalog = catalog_table(lake)
    merged_row = (
        F.max_by(F.struct(*catalog.schema.names), "updated_at")
        .withField("lowest_price", F.min("lowest_price"))
        .withField("highest_price", F.max("highest_price"))
        .withField("listed_month", F.min("listed_month"))
    )
    plan_upsert(catalog, updates_df, merged_row).apply()
