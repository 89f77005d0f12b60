"""Shared reporting views over the raw feeds: current records, sales and date ranges."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.datasets import MONEY_TYPES, ORDERS, PAYMENTS, RETURNS, TEXT, Dataset
from cartlake.functions.dates import day_literal, explode_date_range
from cartlake.functions.money import cast_money, positive
from cartlake.functions.text import blank_to_null, normalize_label, is_not_blank
from cartlake.operators.records import earliest_per_key, latest_per_key


def normalize_column(dataset: Dataset, name: str) -> Column:
    """Normalise a raw column for comparison in reports.

    Blank strings become null, ids are otherwise unchanged, and other strings have their case and
    whitespace normalised. Money is cast to decimal and is null unless positive.
    """
    if name in MONEY_TYPES:
        return positive(cast_money(name)).alias(name)
    if dataset.schema[name].dataType != TEXT:
        return F.col(name)
    return (
        blank_to_null(name) if name.endswith("_id") else normalize_label(name)
    ).alias(name)


def versions(raw: DataFrame, dataset: Dataset, *columns: str) -> DataFrame:
    """Select the raw id, `created_at` and `columns` from every row with a non-blank id."""
    return raw.where(is_not_blank(dataset.key)).select(
        dataset.key, "created_at", *columns
    )


def current(raw: DataFrame, dataset: Dataset, *columns: str) -> DataFrame:
    """Return the id, `created_at` and normalised `columns` of the latest row for each id."""
    latest_df = latest_per_key(versions(raw, dataset, *columns), [dataset.key])
    return latest_df.withColumns(
        {name: normalize_column(dataset, name) for name in columns}
    )


def get_earliest_records(raw: DataFrame, dataset: Dataset, *columns: str) -> DataFrame:
    """Return the id, `created_at` and normalised `columns` of the earliest row for each id."""
    earliest_df = earliest_per_key(versions(raw, dataset, *columns), [dataset.key])
    return earliest_df.withColumns(
        {name: normalize_column(dataset, name) for name in columns}
    )


def get_booked_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Return current orders with a valid `total_amount`, including it and `order_status`."""
    current_df = current(orders, ORDERS, "total_amount", "order_status", *columns)
    return current_df.where(F.col("total_amount").isNotNull())


def get_booked_payments(payments: DataFrame, *columns: str) -> DataFrame:
    """Return current payments with a valid `amount`, including it and `payment_status`."""
    current_df = current(payments, PAYMENTS, "amount", "payment_status", *columns)
    return current_df.where(F.col("amount").isNotNull())


def get_booked_returns(returns: DataFrame, *columns: str) -> DataFrame:
    """Return current returns with a valid `refund_amount`, including it and `order_id`."""
    current_df = current(returns, RETURNS, "refund_amount", "order_id", *columns)
    return current_df.where(F.col("refund_amount").isNotNull())


def is_cancelled() -> Column:
    """Check whether the normalised `order_status` is "cancelled". Never null."""
    return F.col("order_status").eqNullSafe("cancelled")


def is_successful() -> Column:
    """Check whether the normalised `payment_status` is "success". Never null."""
    return F.col("payment_status").eqNullSafe("success")


def is_failed() -> Column:
    """Check whether the normalised `payment_status` is "failed". Never null."""
    return F.col("payment_status").eqNullSafe("failed")


def is_refunded() -> Column:
    """Check whether the normalised `refund_status` indicates that the refund was paid out."""
    return F.col("refund_status").isin("processed", "completed")


def get_non_cancelled_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Return booked orders that aren't cancelled."""
    return get_booked_orders(orders, *columns).where(~is_cancelled())


def get_successful_payments(payments: DataFrame, *columns: str) -> DataFrame:
    """Return booked payments that succeeded."""
    return get_booked_payments(payments, *columns).where(is_successful())


class FeedDateRange(NamedTuple):
    """A feed's first and last partition dates as literals. Both are null for an empty feed."""

    first: Column
    last: Column

    @classmethod
    def of(cls, raw: DataFrame) -> FeedDateRange:
        bounds = raw.agg(F.min("partition_date"), F.max("partition_date")).first()
        return cls(*map(day_literal, bounds))

    def contains(self, date_col: str) -> Column:
        return F.col(date_col).between(self.first, self.last)

    def days_before_end(self, days: int) -> Column:
        return F.date_sub(self.last, days)

    def fill_gaps(
        self, daily_df: DataFrame, keys: list[str], date_col: str
    ) -> DataFrame:
        """Return one row per non-null key and calendar day, with nulls where `daily_df` has no row."""
        date_spine_df = (
            daily_df.select(*keys)
            .distinct()
            .withColumn(date_col, explode_date_range(self.first, self.last))
        )
        return date_spine_df.join(daily_df, [*keys, date_col], "left")
