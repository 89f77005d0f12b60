"""Cache of prescreen results shared by the Silver, quarantine and held orders tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from typing import Self

from cartlake.datasets import Dataset
from cartlake.operators.joins import union_all
from cartlake.operators.membership import merge_hash_filters
from cartlake.plans.silver.rules import PrescreenResult
from cartlake.workspace import release_materialized, materialize


class PrescreenCache:
    """Context manager that caches prescreen results from Silver writes for downstream layers.

    Within the context, each partition must be cleaned at most once, and parents before orders.
    Suspect rows may contain personal data, so they are released on exit.
    """

    def __init__(self) -> None:
        self._kept: list[tuple[Dataset, Collection[date], PrescreenResult]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        release_materialized(*(result.doubtful for _, _, result in self._kept))
        self._kept.clear()

    def keep(
        self, dataset: Dataset, days: Collection[date], result: PrescreenResult
    ) -> PrescreenResult:
        """Cache the result, materializing its suspect rows to avoid rescanning the raw partitions."""
        result = result._replace(doubtful=materialize(result.doubtful))
        self._kept.append((dataset, days, result))
        return result

    def of(self, dataset: Dataset, days: Collection[date]) -> PrescreenResult | None:
        """Return the dataset's combined result, or None unless `days` exactly match the cached dates."""
        entries = [
            (cached_days, result)
            for cached_dataset, cached_days, result in self._kept
            if cached_dataset is dataset
        ]
        if not entries or sorted(
            day for cached_days, _ in entries for day in cached_days
        ) != sorted(days):
            return None
        suspect_dfs, passed_dfs, hash_filters = zip(*(result for _, result in entries))
        return PrescreenResult(
            union_all(suspect_dfs),
            union_all(passed_dfs),
            merge_hash_filters(hash_filters),
        )
