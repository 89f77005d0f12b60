"""Date and timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.functions import ColumnOrName, as_column

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def day_literal(day: date | None) -> Column:
    """Return a date literal for any year, or a date-typed null if `day` is None."""
    return F.lit(day and day.isoformat()).cast("date")


def expand_dates(days: Iterable[date], *offsets: int) -> set[date]:
    """Return `days` plus the dates at the given offsets, skipping out-of-range dates."""
    ordinals = {day.toordinal() + offset for day in days for offset in (0, *offsets)}
    return {date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()}


def is_in_dates(column_name: str, days: Iterable[date]) -> Column:
    """Build an IN predicate on a date column, in a form that supports partition pruning."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
    return F.expr(f"`{column_name}` IN ({literals})") if literals else F.lit(False)


def truncate_to_date(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(truncate_to_date(day), "week")


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(truncate_to_date(day), "month")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return truncate_to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def explode_date_range(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Generate one row per day from `start_date` to `end_date`, inclusive."""
    return F.explode(F.sequence(start_date, end_date))


def minutes_interval(minutes: int) -> Column:
    """Return an interval of the given number of minutes, for timestamp arithmetic."""
    return F.expr(f"INTERVAL {minutes:d} MINUTES")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("long")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole seconds since the Unix epoch, without time zone conversion."""
    return seconds_between(F.expr(_EPOCH), timestamp)


def from_epoch_nanos(nanos: ColumnOrName) -> Column:
    """Convert nanoseconds since the Unix epoch to a timestamp, rounded down to microseconds."""
    micros = F.call_function("div", as_column(nanos) - F.pmod(nanos, 1000), F.lit(1000))
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * micros
