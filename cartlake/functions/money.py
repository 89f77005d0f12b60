"""Exact decimal arithmetic for money. Unrepresentable values become null instead of raising."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.datasets import AMOUNT, MONEY_TYPES, PRICE, TOTAL
from cartlake.functions import ColumnOrName, as_column

CENT = Decimal("0.01")

# Wide enough for any bigint, so that arithmetic on counts and percentages can't overflow.
INTEGER_DECIMAL_TYPE = "decimal(20,0)"


def cast_money(column_name: str) -> Column:
    """Cast a money column to decimal, rounding half up to cents; null on NaN, inf or overflow."""
    return F.col(column_name).try_cast(MONEY_TYPES[column_name])


def positive(value: ColumnOrName) -> Column:
    """Return the value if it is greater than zero, otherwise null."""
    value = as_column(value)
    return F.when(value > 0, value)


def markup_price(cost: ColumnOrName, percent: ColumnOrName) -> Column:
    """Apply a percentage markup to a decimal cost, rounding half up to cents."""
    factor = (as_column(percent).cast(INTEGER_DECIMAL_TYPE) + 100) * F.lit(CENT)
    return (as_column(cost) * factor).try_cast(PRICE)


def line_total(quantity: ColumnOrName, unit_price: ColumnOrName) -> Column:
    """Multiply quantity by a decimal unit price, without tax or discount."""
    return (
        as_column(quantity).cast(INTEGER_DECIMAL_TYPE) * as_column(unit_price)
    ).try_cast(AMOUNT)


def coalesce_amount(amount: ColumnOrName) -> Column:
    """Replace a null amount with zero and cast to the `TOTAL` type."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate function: sum the amounts, returning zero if there are none."""
    return coalesce_amount(F.sum(amount))


def sum_units(quantity: ColumnOrName) -> Column:
    """Aggregate function: sum the quantities, treating null and negative values as zero."""
    return F.try_sum(F.greatest(quantity, F.lit(0)))


def compare_amounts(
    actual: ColumnOrName,
    expected: ColumnOrName,
    match_label: str,
    tolerance: Decimal = Decimal(0),
) -> Column:
    """Label `actual` as `above` or `below` `expected`, or as `match_label` within `tolerance`.

    The label is `unknown` if either amount is null.
    """
    difference = as_column(actual) - as_column(expected)
    return (
        F.when(difference.isNull(), "unknown")
        .when(difference > F.lit(tolerance), "above")
        .when(difference < F.lit(-tolerance), "below")
        .otherwise(match_label)
    )
