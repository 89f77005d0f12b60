"""Whitespace and case normalization and format validation for string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.functions import ColumnOrName, as_column

# Space, tab, line feed, carriage return, form feed, vertical tab and no-break space.
WHITE_SPACE = " \t\n\r\f\x0b\xa0"

# Possessive quantifiers keep Java's matcher from recursing once per dot of a very long address.
EMAIL_PATTERN = (
    r"\A[A-Za-z0-9_%+-]++(?:\.[A-Za-z0-9_%+-]++)*+@(?:[A-Za-z0-9-]++\.)++[A-Za-z]{2,}\z"
)


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return F.trim(F.regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


def is_not_blank(text: ColumnOrName) -> Column:
    """Return false for null, empty or whitespace-only text, otherwise true. Never null."""
    text = as_column(text)
    return text.isNotNull() & text.rlike(f"[^{WHITE_SPACE}]")


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace blank text with null, leaving other values unchanged. Used to compare IDs."""
    return F.when(is_not_blank(text), as_column(text))


def normalize_label(text: ColumnOrName) -> Column:
    """Normalize whitespace and lowercase the text; null if blank. Used to compare labels."""
    return F.when(is_not_blank(text), F.lower(normalize_whitespace(text)))


def title_case(text: ColumnOrName) -> Column:
    """Normalize whitespace, uppercase the first letter of each word and lowercase the rest."""
    return F.initcap(normalize_whitespace(text))


def is_valid_email(text: ColumnOrName) -> Column:
    """Check whether the trimmed text is a well-formed email address. Never null."""
    return F.coalesce(normalize_whitespace(text).rlike(EMAIL_PATTERN), F.lit(False))


def normalize_email(email: ColumnOrName) -> Column:
    """Normalize case and whitespace; null if there is no `@`, as it can't identify a customer."""
    return F.when(as_column(email).contains("@"), normalize_label(email))


def normalize_phone(phone: ColumnOrName) -> Column:
    """Return the last ten digits, or null if there are fewer than ten or all ten are identical."""
    digits = F.substring(F.regexp_replace(phone, "[^0-9]+", ""), -10, 10)
    return F.when(digits.rlike(r"\A(?!([0-9])\1{9})[0-9]{10}\z"), digits)
