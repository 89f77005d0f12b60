"""Cleaning and validation rules for each feed.

Each date partition is cleaned independently. A row is rejected with the first matching reason:

1. `null_key`: its id is blank.
2. `duplicate_key`: the partition has an earlier row with that id, even if it fails a later rule.
3. `invalid_value`: an email is malformed, or a quantity or rounded amount is not positive.
4. `orphan_customer`, `orphan_product`: no clean parent has that id on the same or an earlier date.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.datasets import (
    CUSTOMERS,
    MONEY_TYPES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
    Dataset,
)
from cartlake.functions.money import cast_money
from cartlake.functions.text import (
    is_valid_email,
    is_not_blank,
    normalize_whitespace,
    title_case,
)
from cartlake.operators.joins import lookup, union_all
from cartlake.operators.membership import (
    flag_possible_matches,
    find_duplicate_hashes,
    build_hash_filter,
    split_by_hash_filter,
)
from cartlake.operators.records import earliest_per_key
from cartlake.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from cartlake.workspace import materialize

NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"
INVALID_VALUE = "invalid_value"
ORPHAN_REASONS = {CUSTOMERS: "orphan_customer", PRODUCTS: "orphan_product"}
REJECT_REASONS = (NULL_KEY, DUPLICATE_KEY, INVALID_VALUE, *ORPHAN_REASONS.values())

# Maps each parent dataset to its clean rows. Only the id and `partition_date` columns are read.
Parents = Mapping[Dataset, DataFrame]
NO_PARENTS: Parents = MappingProxyType({})


@dataclass(frozen=True)
class CleaningRules:
    """The columns to standardise and validate for a feed."""

    proper_names: tuple[str, ...] = ()
    labels: tuple[str, ...] = ()
    emails: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    parents: tuple[Dataset, ...] = ()

    @property
    def checked_columns(self) -> tuple[str, ...]:
        return (*self.emails, *self.positive, *(parent.key for parent in self.parents))


CLEANING_RULES = {
    CUSTOMERS: CleaningRules(
        proper_names=("customer_name", "city", "state"), emails=("email",)
    ),
    PRODUCTS: CleaningRules(
        labels=("category", "brand"), positive=("cost_price", "selling_price")
    ),
    ORDERS: CleaningRules(
        labels=("order_status",),
        positive=("quantity", "total_amount"),
        parents=(CUSTOMERS, PRODUCTS),
    ),
    PAYMENTS: CleaningRules(
        labels=("payment_method", "payment_status"), positive=("amount",)
    ),
    RETURNS: CleaningRules(
        labels=("return_reason", "refund_status"), positive=("refund_amount",)
    ),
}


def value_checks(dataset: Dataset) -> dict[str, Column]:
    """Map each validated column to a non-null predicate that is true for valid values."""
    rules = CLEANING_RULES[dataset]
    numeric_cols = {
        name: cast_money(name) if name in MONEY_TYPES else F.col(name)
        for name in rules.positive
    }
    return {
        **{name: is_valid_email(name) for name in rules.emails},
        **{
            name: F.coalesce(col > 0, F.lit(False))
            for name, col in numeric_cols.items()
        },
    }


def has_valid_values(dataset: Dataset) -> Column:
    return reduce(operator.and_, value_checks(dataset).values())


def standardize(df: DataFrame, dataset: Dataset, vocabulary: Vocabulary) -> DataFrame:
    """Standardise the name, email, money and label columns."""
    rules = CLEANING_RULES[dataset]
    standardized_cols = {
        **{name: title_case(name) for name in rules.proper_names},
        **{name: normalize_whitespace(name) for name in rules.emails},
        **{
            name: cast_money(name)
            for name in dataset.schema.names
            if name in MONEY_TYPES
        },
    }
    return vocabulary.standardize(df.withColumns(standardized_cols), *rules.labels)


def deduplicate_per_day(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the earliest row for each non-blank id and partition date."""
    return earliest_per_key(
        raw.where(is_not_blank(dataset.key)), [dataset.key, "partition_date"]
    )


def known_on(parent: Dataset) -> str:
    """Return the name of the column that `with_parent_first_seen` adds for a parent."""
    return f"{parent.record}_known_on"


def _required_parents(dataset: Dataset, parents: Parents) -> tuple[Dataset, ...]:
    for parent in CLEANING_RULES[dataset].parents:
        if parent not in parents:
            raise ValueError(f"Cleaning {dataset.name} needs the clean {parent.name}")
    return CLEANING_RULES[dataset].parents


def with_parent_first_seen(
    df: DataFrame,
    dataset: Dataset,
    parents: Parents,
    join_fn: Callable[..., DataFrame] = lookup,
    sieve: DataFrame | None = None,
) -> DataFrame:
    """Add the date each of a row's parents first appears in the clean layer, or null if absent.

    `sieve` is an optional hash filter from `prescreen`. When given, only rows and parents whose ids
    match it are joined. Foreign keys that don't match get the row's own `partition_date`.
    """
    required_parents = _required_parents(dataset, parents)
    if required_parents and sieve is not None:
        suspect_df, passed_df = split_by_hash_filter(
            df, sieve, *(F.xxhash64(parent.key) for parent in required_parents)
        )
        passed_with_dates_df = passed_df.withColumns(
            dict.fromkeys(map(known_on, required_parents), F.col("partition_date"))
        )
        for parent in required_parents:
            fk_hash = F.xxhash64(parent.key)
            col_name = known_on(parent)
            matched_parent_df, _ = split_by_hash_filter(
                parents[parent].select(parent.key, "partition_date"), sieve, fk_hash
            )
            joined_df = join_fn(
                suspect_df,
                _first_seen_dates(matched_parent_df, parent),
                parent.key,
                "left",
            )
            flagged_df = flag_possible_matches(joined_df, sieve, "_is_suspect", fk_hash)
            first_seen = F.when(F.col("_is_suspect"), F.col(col_name)).otherwise(
                F.col("partition_date")
            )
            suspect_df = flagged_df.withColumn(col_name, first_seen).drop("_is_suspect")
        return suspect_df.unionByName(passed_with_dates_df)
    for parent in required_parents:
        df = join_fn(df, _first_seen_dates(parents[parent], parent), parent.key, "left")
    return df


def _first_seen_dates(df: DataFrame, parent: Dataset) -> DataFrame:
    return df.groupBy(parent.key).agg(F.min("partition_date").alias(known_on(parent)))


def orphan_reason(dataset: Dataset) -> Column:
    """Return the reject reason for the first parent missing as of the row's date, or null.

    Requires the columns added by `with_parent_first_seen`.
    """
    reasons = [
        F.when(F.col(known_on(parent)) <= F.col("partition_date"), None).otherwise(
            reason
        )
        for parent, reason in ORPHAN_REASONS.items()
        if parent in CLEANING_RULES[dataset].parents
    ]
    return F.coalesce(*reasons, F.lit(None).cast("string"))


def validation_failure_reason(dataset: Dataset) -> Column:
    """Return the reject reason for a failed value or foreign key check, or null if all pass.

    Requires the columns added by `with_parent_first_seen`.
    """
    return F.when(has_valid_values(dataset), orphan_reason(dataset)).otherwise(
        INVALID_VALUE
    )


def clean_deduplicated(
    deduplicated_df: DataFrame,
    dataset: Dataset,
    vocabulary: Vocabulary,
    parents: Parents,
) -> DataFrame:
    """Validate and standardise rows that are already deduplicated by id and partition date."""
    valid_df = deduplicated_df.where(has_valid_values(dataset))
    accepted_df = with_parent_first_seen(valid_df, dataset, parents).where(
        orphan_reason(dataset).isNull()
    )
    return standardize(accepted_df, dataset, vocabulary).select(*dataset.schema.names)


def clean_dataset(
    raw: DataFrame,
    dataset: Dataset,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    parents: Parents = NO_PARENTS,
) -> DataFrame:
    """Deduplicate, validate and standardise a feed's rows. This operation is idempotent."""
    return clean_deduplicated(
        deduplicate_per_day(raw, dataset), dataset, vocabulary, parents
    )


class PrescreenResult(NamedTuple):
    """Raw rows split by `prescreen`, with the hash filter used to split them.

    Attributes:
        doubtful: Suspect rows that need full validation.
        sound: Rows guaranteed to pass every rule.
        sieve: Hash filter of duplicate ids and potentially orphaned foreign keys.
    """

    doubtful: DataFrame
    sound: DataFrame
    sieve: DataFrame


def prescreen(
    raw: DataFrame, dataset: Dataset, parents: Parents, watched: DataFrame | None = None
) -> PrescreenResult:
    """Split raw rows into suspect rows that may be rejected and rows guaranteed to pass all rules.

    Rows with the same id and partition date stay together, and are suspect if that pair is in
    `watched`. Triggers a Spark job that shuffles only hashes and foreign keys, never full rows.
    """
    key_hash = F.xxhash64(dataset.key, "partition_date")
    suspect_hash_dfs = [find_duplicate_hashes(raw, key_hash)]
    if watched is not None:
        suspect_hash_dfs.append(watched.select(key_hash.alias("hash")))
    fk_hashes = {
        parent: F.xxhash64(parent.key) for parent in _required_parents(dataset, parents)
    }
    for parent, fk_hash in fk_hashes.items():
        orphan_keys_df = _find_early_references(raw, parents[parent], parent.key)
        suspect_hash_dfs.append(orphan_keys_df.select(fk_hash.alias("hash")))
    hash_filter = materialize(build_hash_filter(union_all(suspect_hash_dfs)))
    is_invalid = ~(is_not_blank(dataset.key) & has_valid_values(dataset)).eqNullSafe(
        True
    )
    return PrescreenResult(
        *split_by_hash_filter(
            raw, hash_filter, key_hash, *fk_hashes.values(), also=is_invalid
        ),
        hash_filter,
    )


def _find_early_references(
    child_df: DataFrame, parent: DataFrame, key: str
) -> DataFrame:
    partition_date = F.col("partition_date")
    parent_dates_df = parent.dropna(subset=key).select(
        key, partition_date.alias("known")
    )
    key_dates_df = union_all(
        [child_df.select(key, partition_date.alias("used")), parent_dates_df]
    )
    first_seen_df = key_dates_df.groupBy(key).agg(
        *(F.min(name).alias(name) for name in ("used", "known"))
    )
    return first_seen_df.where("known IS NULL OR known > used")


def clean_prescreened(
    raw: DataFrame,
    dataset: Dataset,
    vocabulary: Vocabulary,
    parents: Parents,
    rebalance_by_date: bool = False,
    prescreen_result: PrescreenResult | None = None,
) -> DataFrame:
    """Return the same rows as `clean_dataset`, shuffling only the suspect ones.

    `raw` is scanned multiple times. With `rebalance_by_date`, the suspect rows are rebalanced by
    `partition_date`; the other rows stay in their input splits. Pass `prescreen_result` if
    `prescreen` has already been run on `raw`.
    """
    suspect_df, passed_df, hash_filter = prescreen_result or prescreen(
        raw, dataset, parents
    )
    if CLEANING_RULES[dataset].parents:
        # Rows with a null date are always orphans, so drop them up front. Otherwise Spark pushes
        # this predicate down only on the branch that misses the hash filter, and the two branches
        # are scanned and shuffled separately.
        suspect_df = suspect_df.where(F.col("partition_date").isNotNull())
    valid_df = deduplicate_per_day(suspect_df, dataset).where(has_valid_values(dataset))
    with_parent_dates_df = with_parent_first_seen(
        valid_df, dataset, parents, sieve=hash_filter
    )
    accepted_df = with_parent_dates_df.where(orphan_reason(dataset).isNull()).select(
        *raw.columns
    )
    if rebalance_by_date:
        accepted_df = accepted_df.hint("rebalance", "partition_date")
    return standardize(passed_df.union(accepted_df), dataset, vocabulary).select(
        *dataset.schema.names
    )
