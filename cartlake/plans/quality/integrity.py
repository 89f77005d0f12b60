"""Integrity checks for duplicate keys, foreign keys and date ordering."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.datasets import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS, RETURNS, Dataset
from cartlake.functions.draws import null_safe_hash_inputs
from cartlake.functions.text import blank_to_null, is_not_blank, normalize_whitespace
from cartlake.operators.joins import distinct_ids, lookup, salted_lookup, union_all
from cartlake.plans.views import current
from cartlake.sources.lake import read_feed, read_feed_map

# Foreign key relationships as (child, parent) dataset pairs.
FOREIGN_KEYS = (
    (ORDERS, CUSTOMERS),
    (ORDERS, PRODUCTS),
    (PAYMENTS, ORDERS),
    (PAYMENTS, CUSTOMERS),
    (RETURNS, ORDERS),
    (RETURNS, CUSTOMERS),
    (RETURNS, PRODUCTS),
)

# Columns that look like unique keys, but whose values may be shared by different records.
UNIQUE_CODE_COLUMNS = {"sku": PRODUCTS, "transaction_id": PAYMENTS}


class DateRule(NamedTuple):
    """A constraint that a record's date must not precede a date on its parent record."""

    dataset: Dataset
    record_date: str
    parent: Dataset
    parent_date: str


DATE_RULES = {
    "order_before_signup": DateRule(ORDERS, "order_date", CUSTOMERS, "signup_date"),
    "order_before_launch": DateRule(ORDERS, "order_date", PRODUCTS, "launch_date"),
    "payment_before_order": DateRule(PAYMENTS, "payment_date", ORDERS, "order_date"),
    "return_before_order": DateRule(RETURNS, "return_date", ORDERS, "order_date"),
}


def find_duplicate_ids(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the IDs that occur in multiple rows, classified as `copy`, `resent` or `changed`."""
    ingestion_cols = ["created_at", "partition_date"]
    content_cols = [
        name for name in dataset.schema.names[1:] if name not in ingestion_cols
    ]
    # Compare rows by a 64-bit hash to avoid shuffling their content.
    hashed_df = raw.where(is_not_blank(dataset.key)).withColumn(
        "digest", F.xxhash64(*null_safe_hash_inputs(*content_cols))
    )
    differs = {name: F.min(name) != F.max(name) for name in ["digest", *ingestion_cols]}
    duplicate_kind = (
        F.when(differs["digest"], "changed")
        .when(differs["created_at"] | differs["partition_date"], "resent")
        .otherwise("copy")
    )
    return (
        hashed_df.groupBy(
            F.lit(dataset.name).alias("dataset"), F.col(dataset.key).alias("record_id")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("partition_date").alias("day_count"),
            F.min("partition_date").alias("first_date"),
            F.max("partition_date").alias("last_date"),
            duplicate_kind.alias("kind"),
        )
        .where(F.col("row_count") > 1)
    )


def find_orphan_keys(raw: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the `key` values with no matching parent ID, grouping all blanks under one null."""
    key_stats_df = raw.groupBy(blank_to_null(key).alias(key)).agg(
        F.count("*").alias("row_count"),
        F.min("partition_date").alias("first_date"),
        F.max("partition_date").alias("last_date"),
    )
    orphans_df = key_stats_df.join(distinct_ids(parents, key), key, "left_anti")
    return orphans_df.withColumnRenamed(key, "missing_id")


def filter_valid_references(
    raw: DataFrame, parents_by_key: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the rows in which every foreign key matches an ID in its parent dataset."""
    valid_df = raw
    for key, parents in parents_by_key.items():
        valid_df = salted_lookup(
            valid_df, distinct_ids(parents, key), key, "left_semi", raw=raw
        )
    return valid_df.select(*raw.columns)


def find_duplicate_codes(raw: DataFrame, dataset: Dataset, code_col: str) -> DataFrame:
    """Return one row per `code` and `record_id` for codes shared by `id_count` >= 2 records."""
    codes_df = (
        raw.where(is_not_blank(code_col) & is_not_blank(dataset.key))
        .select(
            F.upper(normalize_whitespace(code_col)).alias("code"),
            F.col(dataset.key).alias("record_id"),
        )
        .distinct()
    )
    duplicates_df = (
        codes_df.groupBy("code")
        .agg(F.count("*").alias("id_count"))
        .where("id_count > 1")
    )
    return lookup(codes_df, duplicates_df, "code")


def find_date_violations(feeds: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return the current records dated before their current parent, according to `DATE_RULES`."""
    required_cols = {dataset: set() for dataset in feeds}
    for rule in DATE_RULES.values():
        required_cols[rule.dataset] |= {rule.record_date, rule.parent.key}
        required_cols[rule.parent] |= {rule.parent_date}
    current_dfs = {
        dataset: current(raw, dataset, *sorted(required_cols[dataset]))
        for dataset, raw in feeds.items()
    }

    def check_rule(name: str, rule: DateRule) -> DataFrame:
        child_df = current_dfs[rule.dataset].select(
            rule.dataset.key, rule.parent.key, rule.record_date
        )
        parent_df = current_dfs[rule.parent].select(rule.parent.key, rule.parent_date)
        joined_df = lookup(
            child_df.toDF("record_id", "parent_id", "record_date"),
            parent_df.toDF("parent_id", "parent_date"),
            "parent_id",
        )
        return joined_df.where(F.col("record_date") < F.col("parent_date")).select(
            F.lit(name).alias("rule_name"),
            "record_id",
            "parent_id",
            "record_date",
            "parent_date",
            F.datediff("parent_date", "record_date").alias("days_early"),
        )

    return union_all(check_rule(name, rule) for name, rule in DATE_RULES.items())


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate IDs in every feed, distinguishing copies from conflicting rows."""
    feeds = read_feed_map(spark, data_dir)
    return union_all(find_duplicate_ids(raw, dataset) for dataset, raw in feeds.items())


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orphaned values of all seven foreign keys between the feeds."""
    feeds = read_feed_map(spark, data_dir)
    return union_all(
        find_orphan_keys(feeds[child], feeds[parent], parent.key).select(
            F.lit(child.name).alias("dataset"),
            F.lit(parent.key).alias("column_name"),
            "*",
        )
        for child, parent in FOREIGN_KEYS
    )


def valid_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw order rows whose customer and product both exist in their raw feeds."""
    parents = {
        parent.key: read_feed(spark, data_dir, parent)
        for parent in (CUSTOMERS, PRODUCTS)
    }
    return filter_valid_references(read_feed(spark, data_dir, ORDERS), parents)


def code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the SKUs and transaction codes shared by multiple records, with the record IDs.

    All IDs for a code are collected into one row. If a placeholder code may be shared by more
    records than fit in a row, use `code_collision_members` instead.
    """
    members_df = code_collision_members(spark, data_dir)
    record_ids = F.sort_array(F.collect_list("record_id")).alias("record_ids")
    return members_df.groupBy("code_type", "code", "id_count").agg(record_ids)


def code_collision_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records with a duplicate SKU or transaction code, one row per record and code."""
    return union_all(
        find_duplicate_codes(
            read_feed(spark, data_dir, dataset), dataset, code_col
        ).select(F.lit(code_col).alias("code_type"), "code", "record_id", "id_count")
        for code_col, dataset in UNIQUE_CODE_COLUMNS.items()
    )


def date_sequence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders dated before signup or launch, and payments or returns before their order."""
    return find_date_violations(read_feed_map(spark, data_dir))
