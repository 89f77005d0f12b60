"""Pseudonymized copies of the production feeds, for development and load testing.

Synthetic feeds are uniform and clean. A masked copy preserves the difficult properties of real
data: skewed accounts, duplicates, late-arriving rows and broken foreign keys.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.datasets import CUSTOMERS, DATASETS, Dataset
from cartlake.functions.contacts import generate_contact_columns
from cartlake.functions.draws import RandomColumnGenerator
from cartlake.functions.text import (
    normalize_label,
    is_valid_email,
    is_not_blank,
    normalize_phone,
)
from cartlake.sources.lake import Lake, read_feed
from cartlake.workspace import run_concurrently


def mask_pii(raw: DataFrame, secret: str) -> DataFrame:
    """Pseudonymize the ids, transaction codes and contact details in a feed.

    A given `secret` maps each value to the same pseudonym in every row and feed, which preserves
    foreign keys, contact details shared between accounts, and address changes. Blank values are
    unchanged, and invalid emails and phone numbers remain invalid. Amounts, dates and free-text
    return reasons are not masked, so the result is pseudonymous rather than anonymous.
    """
    if not secret:
        raise ValueError("Masking needs a secret")

    def make_rng(name: str, value: Column) -> RandomColumnGenerator:
        # The generator uses a fast hash that could be reversed, so only pass it a keyed digest.
        return RandomColumnGenerator(name, F.sha2(F.concat(F.lit(secret), value), 256))

    contacts = {
        name: normalize_label(name)
        for name in ("customer_name", "email", "city", "state")
    }
    contacts["phone"] = normalize_phone("phone")
    pseudonyms: dict[str, Column] = {
        **{
            dataset.key: make_rng(dataset.key, F.col(dataset.key)).uuid("id")
            for dataset in DATASETS
        },
        **{
            name: generate_contact_columns(make_rng(name, value))[name]
            for name, value in contacts.items()
        },
        "transaction_id": make_rng("transaction", F.col("transaction_id")).code(
            "code", "TXN", 8
        ),
    }
    pseudonyms["email"] = F.when(
        is_valid_email("email"), pseudonyms["email"]
    ).otherwise("malformed")
    pseudonyms["phone"] = F.nvl2(
        contacts["phone"], pseudonyms["phone"], F.lit("unusable")
    )
    return raw.withColumns(
        {
            name: F.when(is_not_blank(name), pseudonyms[name]).otherwise(F.col(name))
            for name in raw.columns
            if name in pseudonyms
        }
    )


def write_masked_copy(source: Lake, target: Lake, secret: str | None = None) -> None:
    """Write all raw partitions, masked, to an empty lake. The default secret is random and not stored."""
    if any(target.bronze(dataset).days() for dataset in DATASETS):
        raise FileExistsError(f"{target.root} already holds raw feeds")
    secret = secret or secrets.token_hex()

    def copy_dataset(dataset: Dataset) -> None:
        target.bronze(dataset).append(mask_pii(source.feed(dataset).read(), secret))

    run_concurrently(source.spark, copy_dataset, DATASETS)


def masked_customers(spark: SparkSession, data_dir: str, secret: str) -> DataFrame:
    """Return all raw customer rows with PII masked."""
    return mask_pii(read_feed(spark, data_dir, CUSTOMERS), secret)
