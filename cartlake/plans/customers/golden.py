"""Build one golden record per person by fuzzy matching accounts on name, location and contacts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.datasets import CUSTOMERS
from cartlake.functions.text import (
    normalize_email,
    normalize_label,
    is_valid_email,
    is_not_blank,
    normalize_phone,
    normalize_whitespace,
    title_case,
)
from cartlake.operators.graphs import connected_components
from cartlake.operators.joins import lookup
from cartlake.operators.linkage import MatchField, link_records
from cartlake.sources.lake import Lake
from cartlake.workspace import materialize

MATCH_THRESHOLD = 0.9

ACCOUNTS_TABLE = "identity/accounts"
PEOPLE_TABLE = "identity/people"

MATCH_FIELDS = (
    MatchField("name", "contact", strangers=1, same=0.8, near=0.17),
    MatchField("place", "name", strangers=1, same=0.8),
    MatchField("email", "name", strangers=0.01, same=0.55, near=0.03, crowding=2),
    MatchField("phone", "name", strangers=0.01, same=0.55, crowding=2),
)

# Household members share a location and often an email or phone, so those don't identify a person.
IDENTIFYING_FIELD_SETS = ({"name"}, {"email", "phone"})


def _latest_non_null(value: Column) -> Column:
    """Aggregate to the latest non-null value by `created_at`."""
    return F.max_by(value, F.when(value.isNotNull(), F.col("created_at")))


def build_comparison_fields(customers: DataFrame) -> DataFrame:
    """Return each account's latest non-null normalized values for matching.

    `contact` combines email and phone to distinguish people with the same name.
    """
    fields = {
        "name": normalize_label("customer_name"),
        "place": F.concat(
            normalize_label("city"), F.lit("\n"), normalize_label("state")
        ),
        "email": normalize_email("email"),
        "phone": normalize_phone("phone"),
    }
    return (
        customers.where(is_not_blank("customer_id"))
        .withColumns(fields)
        .groupBy("customer_id")
        .agg(*(_latest_non_null(F.col(name)).alias(name) for name in fields))
        .withColumn("contact", F.concat_ws(" ", "email", "phone"))
    )


def match_accounts(
    customers: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Assign each account a `person_id` and the `match_probability` of its best link, if any."""
    accounts = materialize(build_comparison_fields(customers))
    links = materialize(
        link_records(
            accounts, "customer_id", MATCH_FIELDS, IDENTIFYING_FIELD_SETS, threshold
        )
    )
    people = connected_components(
        accounts.select("customer_id"),
        links.select("customer_id", "anchor"),
        "person_id",
    )
    best_links = (
        links.withColumn("customer_id", F.explode(F.array("customer_id", "anchor")))
        .groupBy("customer_id")
        .agg(F.max("probability").alias("match_probability"))
    )
    return people.join(best_links, "customer_id", "left")


def build_golden_records(customers: DataFrame, people: DataFrame) -> DataFrame:
    """Merge matched accounts into one golden record per person.

    The name is the spelling used by the most accounts, with ties going to the oldest. Email, phone,
    location and loyalty level take the latest valid value. `match_probability` is the minimum
    across the person's accounts.
    """
    records = lookup(
        customers.distinct(), people.select("customer_id", "person_id"), "customer_id"
    )
    name_variants = (
        records.where(is_not_blank("customer_name"))
        .groupBy("person_id", title_case("customer_name").alias("name"))
        .agg(
            F.count_distinct("customer_id").alias("votes"),
            F.min("created_at").alias("since"),
        )
    )
    canonical_names = name_variants.groupBy("person_id").agg(
        F.min(F.struct(-F.col("votes"), "since", "name"))["name"].alias("customer_name")
    )
    location = F.struct(
        title_case("city").alias("city"), title_case("state").alias("state")
    )
    loyalty_level = F.when(is_not_blank("loyalty_level"), title_case("loyalty_level"))
    attributes = records.groupBy("person_id").agg(
        _latest_non_null(
            F.when(is_valid_email("email"), F.lower(normalize_whitespace("email")))
        ).alias("email"),
        _latest_non_null(normalize_phone("phone")).alias("phone"),
        _latest_non_null(
            F.when(is_not_blank("city") & is_not_blank("state"), location)
        ).alias("place"),
        _latest_non_null(loyalty_level).alias("loyalty_level"),
        F.min("signup_date").alias("signup_date"),
        F.max("created_at").alias("last_seen"),
    )
    match_stats = people.groupBy("person_id").agg(
        F.count("*").alias("account_count"),
        F.min("match_probability").alias("match_probability"),
    )
    return (
        match_stats.join(attributes, "person_id")
        .join(canonical_names, "person_id", "left")
        .select(
            *match_stats.columns,
            "customer_name",
            "email",
            "phone",
            "place.*",
            "loyalty_level",
            "signup_date",
            "last_seen",
        )
    )


def write_golden_records(lake: Lake) -> DataFrame:
    """Write `identity/accounts` (the account-to-person mapping) and `identity/people`."""
    customers = lake.feed(CUSTOMERS).read()
    people = lake.save(ACCOUNTS_TABLE, match_accounts(customers))
    return lake.save(PEOPLE_TABLE, build_golden_records(customers, people))


def customer_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer accounts to people and return one golden record per person."""
    return write_golden_records(Lake.scratch(spark, data_dir))
