"""Reproducible random columns.

Spark's `rand` and `uuid` depend on partitioning, even with a seed. Each value here is derived from
a hash of a seed, a tag and the row key, so it is stable across repartitioning and task retries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.functions import ColumnOrName, as_column


def null_safe_hash_inputs(*columns: ColumnOrName) -> list[Column]:
    """Pair each column with a null flag, since (null, x) and (x, null) collide in Spark hashes."""
    return [
        expr for column in map(as_column, columns) for expr in (column.isNull(), column)
    ]


class RandomColumnGenerator:
    """Generate random columns keyed by `row_key`. Different tags yield independent values."""

    def __init__(self, seed: int | str, *row_key: ColumnOrName):
        self._seed = seed
        self._row_key = null_safe_hash_inputs(*row_key) if len(row_key) > 1 else row_key

    def bits(self, tag: str) -> Column:
        """Return 64 random bits."""
        digest = hashlib.blake2b(f"{self._seed}|{tag}".encode(), digest_size=8).digest()
        return F.xxhash64(
            F.lit(int.from_bytes(digest, "big", signed=True)), *self._row_key
        )

    def index(self, tag: str, size: int | Column) -> Column:
        """Return a uniform random integer in [0, `size`)."""
        return F.pmod(self.bits(tag), size)

    def integer(self, tag: str, low: int, high: int) -> Column:
        """Return a uniform random integer in [`low`, `high`]."""
        return self.index(tag, high - low + 1) + low

    def decimal(
        self, tag: str, low: Decimal | int, high: Decimal | int, places: int
    ) -> Column:
        """Return a uniform random decimal in [`low`, `high`] with `places` decimal places."""
        step = Decimal(1).scaleb(-places)
        return self.integer(tag, int(low / step), int(high / step)) * F.lit(step)

    def day(self, tag: str, start_date: date, end_date: date) -> Column:
        """Return a uniform random date in [`start_date`, `end_date`]."""
        return F.date_add(
            F.lit(start_date),
            self.index(tag, (end_date - start_date).days + 1).cast("int"),
        )

    def choice(self, tag: str, values: Sequence[str]) -> Column:
        """Sample uniformly from `values`."""
        if not values:
            raise ValueError(f"There are no values to draw {tag} from")
        return F.get(F.lit(list(values)), self.index(tag, len(values)).cast("int"))

    def weighted_choice(self, tag: str, weights: Mapping[str, int]) -> Column:
        """Sample a key of `weights` with probability proportional to its weight."""
        random_index = self.index(tag, sum(weights.values()))
        upper_bounds = zip(weights, accumulate(weights.values()))
        return F.coalesce(
            *(F.when(random_index < bound, value) for value, bound in upper_bounds)
        )

    def dependent_choice(
        self,
        tag: str,
        parent: ColumnOrName,
        values_by_parent: Mapping[str, Sequence[str]],
    ) -> Column:
        """Sample from the values listed for the row's `parent`; null if the parent is unlisted."""
        choices = [
            F.when(as_column(parent) == parent_value, self.choice(tag, values))
            for parent_value, values in values_by_parent.items()
        ]
        return F.coalesce(*choices, F.lit(None).cast("string"))

    def code(self, tag: str, prefix: str, num_digits: int) -> Column:
        """Return `prefix` followed by `num_digits` random digits. Uniqueness is not guaranteed."""
        return F.concat(
            F.lit(prefix), F.lpad(self.index(tag, 10**num_digits), num_digits, "0")
        )

    def uuid(self, tag: str) -> Column:
        """Return a lowercase version 4 UUID."""

        def generate_hex_group(
            position: int, width: int, low: int, high: int
        ) -> Column:
            return F.lpad(
                F.hex(self.integer(f"{tag}.{position}", low, high)), width, "0"
            )

        groups = [
            generate_hex_group(1, 8, 0, 0xFFFFFFFF),
            generate_hex_group(2, 4, 0, 0xFFFF),
            generate_hex_group(3, 4, 0x4000, 0x4FFF),
            generate_hex_group(4, 4, 0x8000, 0xBFFF),
            generate_hex_group(5, 12, 0, 0xFFFFFFFFFFFF),
        ]
        return F.lower(F.concat_ws("-", *groups))
