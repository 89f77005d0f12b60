"""Daily jobs that append a new batch to each raw feed."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cartlake.datasets import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS, RETURNS, Dataset
from cartlake.plans.bronze.generators import (
    Run,
    new_customers,
    generate_orders,
    generate_payments,
    new_products,
    generate_returns,
)
from cartlake.sources.lake import Lake

# Default number of rows per batch.
DEFAULT_CUSTOMERS = 1000
DEFAULT_PRODUCTS = 500
DEFAULT_ORDERS = 5000

ORDERS_PER_CUSTOMER = DEFAULT_ORDERS // DEFAULT_CUSTOMERS
TYPICAL_RETURN_RATE = 0.05

log = logging.getLogger(__name__)


class AppendResult(NamedTuple):
    """The path of the target partition and its row count after the append."""

    path: str
    total_rows: int


def append_customers(
    lake: Lake, run: Run, count: int = DEFAULT_CUSTOMERS
) -> AppendResult:
    """Append new customers to the run date's partition."""
    return _append(lake, CUSTOMERS, run, new_customers(lake.spark, count, run))


def append_products(
    lake: Lake, run: Run, count: int = DEFAULT_PRODUCTS
) -> AppendResult:
    """Append new products to the run date's partition."""
    return _append(
        lake, PRODUCTS, run, new_products(lake.spark, count, run, lake.vocabulary)
    )


def append_orders(
    lake: Lake, run: Run, count: int = DEFAULT_ORDERS, day: date | None = None
) -> AppendResult:
    """Append orders for customers and products sampled from `day` (default: each feed's latest)."""
    customers = _read_required_partition(lake, CUSTOMERS, day)
    products = _read_required_partition(lake, PRODUCTS, day)
    return _append(
        lake,
        ORDERS,
        run,
        generate_orders(customers, products, count, run, lake.vocabulary),
    )


def append_payments(lake: Lake, run: Run, day: date | None = None) -> AppendResult:
    """Append a payment for each order in the `day` partition (default: latest)."""
    return _append(
        lake,
        PAYMENTS,
        run,
        generate_payments(_read_required_partition(lake, ORDERS, day), run),
    )


def append_returns(
    lake: Lake, run: Run, rate: float | None = None, day: date | None = None
) -> AppendResult:
    """Append returns for `rate` (default: 2-8%) of the delivered orders in `day` (default: latest)."""
    orders = _read_required_partition(lake, ORDERS, day)
    return _append(
        lake, RETURNS, run, generate_returns(orders, run, lake.vocabulary, rate)
    )


def _read_required_partition(
    lake: Lake, dataset: Dataset, day: date | None
) -> DataFrame:
    feed = lake.feed(dataset)
    return feed.read(feed.require(day and [day]))


def _append(lake: Lake, dataset: Dataset, run: Run, df: DataFrame) -> AppendResult:
    table = lake.bronze(dataset)
    total_rows = table.append_to_day(df, run.run_date)
    log.info("%s now holds %d rows", table.day_path(run.run_date), total_rows)
    return AppendResult(table.day_path(run.run_date), total_rows)


def _read_bronze(lake: Lake, dataset: Dataset) -> DataFrame:
    return lake.bronze(dataset).read().to(dataset.clean_schema)


def bronze_customers_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one new customer per row in the feed, using its latest day as the run date."""
    lake = Lake.scratch(spark, data_dir)
    feed = lake.feed(CUSTOMERS)
    append_customers(lake, Run(feed.latest_day()), feed.read().count())
    return _read_bronze(lake, CUSTOMERS)


def bronze_products_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one new product per row in the feed, using its latest day as the run date."""
    lake = Lake.scratch(spark, data_dir)
    feed = lake.feed(PRODUCTS)
    append_products(lake, Run(feed.latest_day()), feed.read().count())
    return _read_bronze(lake, PRODUCTS)


def bronze_orders_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate five orders per customer row, sampling from the latest customers and products."""
    lake = Lake.scratch(spark, data_dir)
    customers = lake.feed(CUSTOMERS)
    run = Run(max(customers.latest_day(), lake.feed(PRODUCTS).latest_day()))
    append_orders(lake, run, ORDERS_PER_CUSTOMER * customers.read().count())
    return _read_bronze(lake, ORDERS)


def bronze_payments_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate payments for the latest orders partition."""
    lake = Lake.scratch(spark, data_dir)
    append_payments(lake, Run(lake.feed(ORDERS).latest_day()))
    return _read_bronze(lake, PAYMENTS)


def bronze_returns_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate returns for 5% of the delivered orders in the latest partition."""
    lake = Lake.scratch(spark, data_dir)
    append_returns(lake, Run(lake.feed(ORDERS).latest_day()), TYPICAL_RETURN_RATE)
    return _read_bronze(lake, RETURNS)
