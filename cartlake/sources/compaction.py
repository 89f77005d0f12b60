"""Merging the small files that repeated appends leave in a day."""

from __future__ import annotations

import logging
import math
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.sources.daily import DailyTable

TARGET_FILE_BYTES = 128 * 1024 * 1024

log = logging.getLogger(__name__)


def find_fragmented_days(
    table: DailyTable, target_bytes: int = TARGET_FILE_BYTES
) -> dict[date, int]:
    """The days with at least twice the files that their size calls for, and that number."""
    wanted = {}
    for day in table.days():
        files = table.files(day)
        needed = max(1, math.ceil(sum(file.size for file in files) / target_bytes))
        if len(files) >= 2 * needed:
            wanted[day] = needed
    return wanted


def compact(table: DailyTable, target_bytes: int = TARGET_FILE_BYTES) -> list[date]:
    """Rewrite the fragmented days into files of about `target_bytes`, and return those days.

    No file is replaced before a copy of its day with the same row count has been stored, and a run
    that follows a stop finishes from that copy.
    """
    table.recover()
    wanted = find_fragmented_days(table, target_bytes)
    days = sorted(wanted)
    if days:
        table.rewrite(
            table.read(days),
            days,
            check=partial(_validate_row_counts, table, days),
            arrange=partial(_repartition_to_target_files, table.day_column, wanted),
        )
    log.info("Compacted %d days of %s", len(days), table.path)
    return days


def _validate_row_counts(table: DailyTable, days: list[date], copy: DataFrame) -> None:
    expected = dict(table.row_counts(days).collect())
    copied = dict(copy.groupBy(table.day_column).count().collect())
    if copied != expected:
        raise RuntimeError(
            f"{table.path} changed during compaction; no file was replaced"
        )


def _repartition_to_target_files(
    day_column: str, wanted: dict[date, int], rows: DataFrame
) -> DataFrame:
    """One partition per wanted file. Rows are dealt by their place on disk, so copies spread."""
    starts = accumulate(wanted.values(), initial=0)
    entries = (
        f"DATE '{day}', array({start}, {wanted[day]})"
        for day, start in zip(wanted, starts)
    )
    share = F.expr(f"map({', '.join(entries)})")[F.col(day_column)]
    place = F.col("_metadata.row_index") + F.hash("_metadata.file_name")
    partition = share[0] + F.pmod(place, share[1]).cast("int")
    return rows.repartitionById(sum(wanted.values()), partition)
