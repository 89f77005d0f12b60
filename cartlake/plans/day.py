"""End-to-end daily pipeline: generate the five Bronze feeds and clean them into Silver."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.datasets import CUSTOMERS, DATASETS
from cartlake.operators.joins import union_all
from cartlake.plans.bronze import jobs as bronze
from cartlake.plans.bronze.generators import Run
from cartlake.plans.silver.jobs import clean_concurrently
from cartlake.plans.silver.run_log import CleanedDay, RunLog
from cartlake.sources.lake import Lake, open_feed, read_vocabulary
from cartlake.workspace import run_concurrently, new_scratch_path


def generate_bronze_day(
    lake: Lake,
    run: Run,
    customers: int = bronze.DEFAULT_CUSTOMERS,
    products: int = bronze.DEFAULT_PRODUCTS,
    orders: int = bronze.DEFAULT_ORDERS,
    return_rate: float | None = None,
) -> None:
    """Run the five Bronze jobs in dependency order.

    Each stage reads the output of earlier stages, and a failure stops the remaining stages.
    """
    run_date = run.run_date
    stages = [
        [
            lambda: bronze.append_customers(lake, run, customers),
            lambda: bronze.append_products(lake, run, products),
        ],
        [lambda: bronze.append_orders(lake, run, orders, run_date)],
        [
            lambda: bronze.append_payments(lake, run, run_date),
            lambda: bronze.append_returns(lake, run, return_rate, run_date),
        ],
    ]
    for stage in stages:
        run_concurrently(lake.spark, lambda job: job(), stage)


def run_daily_pipeline(
    lake: Lake, run: Run, *sizes: int, **options: float
) -> list[CleanedDay]:
    """Run `generate_bronze_day` with the given arguments, then the five Silver cleaning jobs."""
    generate_bronze_day(lake, run, *sizes, **options)
    return clean_concurrently(lake, dict.fromkeys(DATASETS, [run.run_date]))


def seed_history(
    lake: Lake,
    first: date,
    last: date,
    *sizes: int,
    seed: int = Run.seed,
    **options: float,
) -> None:
    """Backfill an empty lake by running `generate_bronze_day` from `first` to `last` inclusive.

    Each row gets its own `created_at` timestamp. Days are independent and run concurrently.
    """
    if any(lake.bronze(dataset).days() for dataset in DATASETS):
        raise FileExistsError(f"{lake.root} already holds raw feeds")
    days = (first + timedelta(offset) for offset in range((last - first).days + 1))
    runs = [Run(day, seed, time_of_day=None) for day in days]
    run_concurrently(
        lake.spark, lambda run: generate_bronze_day(lake, run, *sizes, **options), runs
    )


def _create_scratch_lake(spark: SparkSession, data_dir: str) -> Lake:
    return Lake(
        spark,
        new_scratch_path(spark, "lake"),
        vocabulary=read_vocabulary(spark, data_dir),
    )


def _default_sizes(customers: int) -> dict[str, float]:
    return {
        "customers": customers,
        "products": (customers + 1) // 2,
        "orders": bronze.ORDERS_PER_CUSTOMER * customers,
        "return_rate": bronze.TYPICAL_RETURN_RATE,
    }


def bronze_to_silver_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline in an empty lake and return its row counts.

    Generates one customer per row of the input customer feed.
    """
    feed = open_feed(spark, data_dir, CUSTOMERS)
    lake = _create_scratch_lake(spark, data_dir)
    run_daily_pipeline(
        lake, Run(feed.latest_day()), **_default_sizes(feed.read().count())
    )
    counts = RunLog(lake).read()
    return counts.withColumn(
        "rows_rejected", F.col("rows_before") - F.col("rows_after")
    )


def seed_lake_history(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Backfill an empty lake with `days` days of Bronze data and return the generated records.

    Generates about one customer per row of the input customer feed, split evenly across the days.
    """
    feed = open_feed(spark, data_dir, CUSTOMERS)
    lake = _create_scratch_lake(spark, data_dir)
    end_date = feed.latest_day()
    customers_per_day = -(-feed.read().count() // days)
    seed_history(
        lake,
        end_date - timedelta(days - 1),
        end_date,
        **_default_sizes(customers_per_day),
    )
    records = union_all(
        lake.bronze(dataset)
        .read()
        .withColumns({"dataset": F.lit(dataset.name), "record_id": F.col(dataset.key)})
        for dataset in DATASETS
    )
    id_cols = ["dataset", "record_id", "customer_id", "product_id", "order_id"]
    return records.select(*id_cols, "order_status", "created_at", "partition_date")
