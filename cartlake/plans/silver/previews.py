"""Previews of individual cleaning rules on raw feeds, for fixing a source or reviewing a rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.datasets import CUSTOMERS, ORDERS, Dataset
from cartlake.functions.text import title_case
from cartlake.operators.joins import union_all
from cartlake.plans.silver.rules import (
    CLEANING_RULES,
    deduplicate_per_day,
    has_valid_values,
    value_checks,
)
from cartlake.sources.lake import read_feed, read_feed_map


def list_failed_checks(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row per raw record and failed column check, flagging whether the value is null."""
    check_structs = [
        F.struct(
            F.lit(column_name).alias("column_name"),
            F.col(column_name).isNull().alias("is_missing"),
            is_valid.alias("passes"),
        )
        for column_name, is_valid in value_checks(dataset).items()
    ]
    check_results = raw.where(~has_valid_values(dataset)).select(
        F.lit(dataset.name).alias("dataset"),
        F.col(dataset.key).alias("record_id"),
        "created_at",
        "partition_date",
        F.inline(F.array(*check_structs)),
    )
    return check_results.where(~F.col("passes")).drop("passes")


def list_spelling_changes(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return each name or location that title-casing changes, with its new value and row count."""
    unpivoted = raw.unpivot(
        [], list(CLEANING_RULES[dataset].proper_names), "column_name", "raw_value"
    )
    value_counts = unpivoted.groupBy("column_name", "raw_value").agg(
        title_case("raw_value").alias("standard_value"), F.count("*").alias("row_count")
    )
    return value_counts.where(F.col("raw_value") != F.col("standard_value"))


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw orders, keeping the earliest row per non-blank ID and day."""
    return deduplicate_per_day(read_feed(spark, data_dir, ORDERS), ORDERS)


def failed_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed emails and non-positive quantities or amounts, by record and column."""
    feeds = read_feed_map(spark, data_dir)
    return union_all(list_failed_checks(raw, dataset) for dataset, raw in feeds.items())


def text_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customer names, cities and states that cleaning changes, with their new values."""
    return list_spelling_changes(read_feed(spark, data_dir, CUSTOMERS), CUSTOMERS)
