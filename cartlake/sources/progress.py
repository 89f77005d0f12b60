"""Checkpoint the partition versions that each incremental job has already processed."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from cartlake.sources.daily import DailySource
from cartlake.sources.lake import Lake
from cartlake.sources.storage import Storage


@contextmanager
def catching_up(
    lake: Lake, job: str, source: DailySource, days: Collection[date] | None = None
) -> Iterator[list[date]]:
    """Yield the given days, or by default those that are new or changed since `job` processed them.

    Their versions are captured on entry and checkpointed only if the block exits without an error.
    """
    checkpoint_dir = lake.path(f"logs/{job}")
    storage = Storage(lake.spark, checkpoint_dir)
    last_checkpoint_id = max(
        (int(name) for name in storage.names(checkpoint_dir) if name.isdigit()),
        default=0,
    )
    lines = (
        storage.read_text(f"{checkpoint_dir}/{last_checkpoint_id}").splitlines()
        if last_checkpoint_id
        else []
    )
    processed = {
        date.fromisoformat(day): version for day, version in map(str.split, lines)
    }
    versions = source.versions()
    if days is None:
        pending = {
            day: version
            for day, version in versions.items()
            if version != processed.get(day)
        }
    else:
        pending = {
            day: versions[day]
            for day in days and source.require(days)
            if day in versions
        }
    yield sorted(pending)
    if pending:
        checkpoint = "".join(
            f"{day} {version}\n" for day, version in (processed | pending).items()
        )
        storage.create_text(f"{checkpoint_dir}/{last_checkpoint_id + 1}", checkpoint)
