"""Controlled vocabulary of canonical labels such as statuses, categories and brands."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.text import normalize_whitespace
from cartlake.operators.joins import lookup


class Vocabulary:
    """Canonical terms for each field, and the product names in each category."""

    def __init__(
        self,
        terms: Mapping[str, Sequence[str]],
        products_by_category: Mapping[str, Sequence[str]],
    ):
        self.terms = terms
        self.products_by_category = products_by_category

    def terms_of(self, spark: SparkSession, field: str) -> DataFrame:
        """Return a DataFrame with one row per `term` of a field."""
        terms = F.lit(list(self.terms.get(field, ()))).cast("array<string>")
        return spark.range(1, numPartitions=1).select(F.explode(terms).alias("term"))

    def with_term(
        self, df: DataFrame, field: str, input_col: str, output_col: str
    ) -> DataFrame:
        """Add the `field` term matching `input_col`, ignoring case and extra whitespace, or null."""
        terms_df = self.terms_of(df.sparkSession, field)
        lookup_df = terms_df.groupBy(F.lower("term").alias("_spelling")).agg(
            F.min("term").alias(output_col)
        )
        normalized_df = df.withColumn(
            "_spelling", F.lower(normalize_whitespace(input_col))
        )
        return lookup(normalized_df, lookup_df, "_spelling", "left").drop("_spelling")

    def standardize(self, df: DataFrame, *fields: str) -> DataFrame:
        """Map the given columns to canonical terms. Unknown labels only have whitespace normalized."""
        for field in fields:
            df = self.with_term(df, field, field, "_term")
            df = df.withColumn(
                field, F.coalesce("_term", normalize_whitespace(field))
            ).drop("_term")
        return df


class StoredVocabulary(Vocabulary):
    """A vocabulary backed by a table of `term_id`, `field_name`, `term` and `parent_term`.

    Cleaning joins against the table, so it can be any size. Only the data generators, which sample
    from lists of terms, collect it to the driver.
    """

    def __init__(self, table: DataFrame):
        self._table = table

    def terms_of(self, spark: SparkSession, field: str) -> DataFrame:
        return self._table.where(F.col("field_name") == field).select("term")

    @cached_property
    def terms(self) -> Mapping[str, Sequence[str]]:
        return _collect_terms_by(self._table, "field_name")

    @cached_property
    def products_by_category(self) -> Mapping[str, Sequence[str]]:
        return _collect_terms_by(
            self._table.where("field_name = 'product_name'"), "parent_term"
        )


def _collect_terms_by(table: DataFrame, group_col: str) -> dict[str, list[str]]:
    terms_by_group = {}
    for _, group, term in sorted(
        table.select("term_id", group_col, "term").dropna().collect()
    ):
        terms_by_group.setdefault(group, []).append(term)
    return terms_by_group


# Expected share of each payment status, in percent.
PAYMENT_STATUS_WEIGHTS = {"Success": 85, "Pending": 7, "Failed": 5, "Refunded": 3}

# The built-in catalogue: product names by category.
_PRODUCTS_BY_CATEGORY = {
    "Electronics": (
        "Laptop",
        "Mobile Phone",
        "Smart Watch",
        "Tablet",
        "Headphones",
        "Power Bank",
    ),
    "Home Appliances": (
        "Microwave",
        "Refrigerator",
        "Washing Machine",
        "Mixer",
        "Air Conditioner",
    ),
    "Fashion": ("Shirt", "Jeans", "Jacket", "Shoes", "T-Shirt"),
    "Books": (
        "Novel",
        "Programming Book",
        "Data Science Book",
        "Biography",
        "Business Book",
    ),
    "Sports": ("Cricket Bat", "Football", "Badminton Racket", "Gym Gloves", "Yoga Mat"),
}

# Fallback used when a lake has no vocabulary table.
DEFAULT_VOCABULARY = Vocabulary(
    terms={
        "loyalty_level": ("Bronze", "Silver", "Gold", "Platinum"),
        "category": tuple(_PRODUCTS_BY_CATEGORY),
        "product_name": tuple(
            name for names in _PRODUCTS_BY_CATEGORY.values() for name in names
        ),
        "brand": (
            "TechMax",
            "PrimeTech",
            "EliteStore",
            "FutureTech",
            "SmartCart",
            "MegaBrand",
            "UltraGear",
            "NextGen",
        ),
        "supplier": (
            "ABC Distributors",
            "Prime Suppliers",
            "National Traders",
            "Tech Wholesale",
            "Global Supply Co",
        ),
        "order_status": (
            "Placed",
            "Confirmed",
            "Packed",
            "Shipped",
            "Delivered",
            "Cancelled",
        ),
        "payment_status": tuple(PAYMENT_STATUS_WEIGHTS),
        "payment_method": ("UPI", "Credit Card", "Debit Card", "Net Banking", "Wallet"),
        "return_reason": (
            "Damaged Product",
            "Wrong Item",
            "Defective Product",
            "Customer Changed Mind",
            "Late Delivery",
            "Quality Issue",
            "Size Issue",
        ),
        "refund_status": ("Pending", "Approved", "Processed", "Completed"),
    },
    products_by_category=_PRODUCTS_BY_CATEGORY,
)
