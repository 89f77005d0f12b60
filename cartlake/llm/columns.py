"""Text and row-level column expressions shared by several operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions import ColumnOrName


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def utf8(text: ColumnOrName) -> Column:
    """Encode the text as UTF-8 bytes, treating null as an empty string."""
    return null_to_empty(text).cast("binary")


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: ColumnOrName) -> Column:
    """Count words delimited by ASCII whitespace; 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def quoted(name: str) -> Column:
    """Reference a column by its backtick-quoted name, so dots aren't parsed as nested fields."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it doesn't collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's own columns."""
    return F.struct(*map(quoted, df.columns))


def row_hash(df: DataFrame, text: str) -> Column:
    """Hash all columns, regardless of type, to distinguish rows that share an ID."""
    other_columns = [quoted(name) for name in df.columns if name != text]
    return F.xxhash64(text, F.to_json(F.struct(F.isnull(text), *other_columns)))
