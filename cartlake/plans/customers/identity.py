"""Deterministic matching of duplicate accounts that deduplication by id misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.datasets import CUSTOMERS
from cartlake.functions.text import normalize_email, normalize_phone
from cartlake.operators.graphs import connected_components, build_star_edges
from cartlake.operators.joins import distinct_ids, lookup
from cartlake.operators.similarity import (
    find_spelling_neighbours,
    find_pairs_within_one_edit,
)
from cartlake.plans.views import current, versions
from cartlake.sources.lake import read_feed
from cartlake.workspace import materialize


def cluster_accounts(customers: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively linked by any current or past email or phone."""
    # Only normalized emails contain an @, so emails and phones can share a column without colliding.
    contact = F.explode(
        F.array(normalize_email("email"), normalize_phone("phone"))
    ).alias("contact")
    contacts = versions(customers, CUSTOMERS, "email", "phone").select(
        "customer_id", contact
    )
    edges = build_star_edges(
        contacts.dropna().distinct(), "customer_id", ["contact"]
    ).drop("contact")
    accounts = connected_components(
        distinct_ids(customers, "customer_id"), edges, "cluster_id"
    )
    cluster_sizes = accounts.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return lookup(accounts, cluster_sizes, "cluster_id").select(
        "customer_id", "cluster_id", "cluster_size"
    )


def pair_similar_names(customers: DataFrame) -> DataFrame:
    """Return account pairs in the same city and state whose names are within edit distance 1."""
    accounts = current(customers, CUSTOMERS, "customer_name", "city", "state")
    pairs = find_pairs_within_one_edit(
        accounts, "customer_id", "customer_name", ["city", "state"]
    )
    return pairs.toDF("customer_a", "customer_b", "city", "state", "name_distance")


def group_similar_names(customers: DataFrame) -> DataFrame:
    """Return one row for each account that `pair_similar_names` would pair with another.

    `spelling_id` is the minimum customer id with the same name, city and state. `group_id` is the
    minimum customer id in that city and state reachable through a chain of single-character edits.
    """
    spelling_cols = ["city", "state", "customer_name"]
    accounts = materialize(
        current(customers, CUSTOMERS, *spelling_cols).drop("created_at").dropna()
    )
    spellings = materialize(
        accounts.groupBy(*spelling_cols).agg(
            F.min("customer_id").alias("spelling_id"),
            F.count("*").alias("spelling_size"),
        )
    )
    links = find_spelling_neighbours(spellings, "customer_name", ["city", "state"])
    edges = links.select(
        "one.spelling_id", F.col("other.spelling_id").alias("other_id")
    )
    nodes = spellings.select("spelling_id", "spelling_size", *spelling_cols)
    components = connected_components(nodes, edges, "group_id")
    group_sizes = components.groupBy("group_id").agg(
        F.sum("spelling_size").alias("group_size")
    )
    duplicate_groups = lookup(
        components, group_sizes.where("group_size > 1"), "group_id"
    )
    group_cols = ["spelling_id", "spelling_size", "group_id", "group_size"]
    return lookup(accounts, duplicate_groups, spelling_cols).select(
        "customer_id", "city", "state", *group_cols
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return identity clusters of accounts transitively linked by shared emails or phone numbers."""
    return cluster_accounts(read_feed(spark, data_dir, CUSTOMERS))


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate account pairs with the same location and nearly the same name."""
    return pair_similar_names(read_feed(spark, data_dir, CUSTOMERS))


def similar_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate accounts as groups, avoiding quadratic output for common names."""
    return group_similar_names(read_feed(spark, data_dir, CUSTOMERS))
