"""Per-key time series operators: as-of joins, sessionization and sliding window counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import union_all
from cartlake.operators.ordered import (
    sort_within_groups,
    last_non_null,
    lag_struct,
    running_sum,
)


def as_of_join(
    events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event time.

    The version columns are null if there is no match. Both sides are unioned into one timeline and
    forward-filled, so cost does not scale with events times versions for a hot key.
    """
    version_cols = [name for name in versions.columns if name != key]
    timeline = union_all(
        [
            events.withColumns({"_time": F.col(event_time), "_is_event": F.lit(True)}),
            versions.dropna(subset=[key, version_time]).select(
                key,
                F.col(version_time).alias("_time"),
                F.lit(False).alias("_is_event"),
                F.struct(*version_cols).alias("_version"),
            ),
        ]
    )
    forward_filled = sort_within_groups(
        timeline, [key], ["_time", "_is_event"]
    ).measure(_in_force=last_non_null("_version"))
    return (
        forward_filled.rows().where("_is_event").select(*events.columns, "_in_force.*")
    )


def with_session_start(
    events: DataFrame, key: str, time_col: str, max_gap: Column
) -> DataFrame:
    """Add `session_start`, where a session is a sequence of events at most `max_gap` apart."""
    same_session = F.col(time_col) <= F.col("_before")[time_col] + max_gap
    return (
        sort_within_groups(events, [key], [time_col])
        .measure(_before=lag_struct(time_col))
        .measure(
            session_start=last_non_null(
                F.when(same_session, None).otherwise(F.col(time_col))
            )
        )
        .rows()
        .select(*events.columns, "session_start")
    )


def with_trailing_count(
    events: DataFrame, key: str, time_col: str, lookback: Column, output_col: str
) -> DataFrame:
    """Add the per-key event count over the trailing `lookback` window, including both bounds.

    Each event contributes +1 when it occurs and -1 when it expires, and the count is the running
    sum. Unlike a self-join, this stays linear for bursts of events.
    """
    # At equal timestamps, apply all increments first, then read the count, then apply expirations.
    deltas = [
        (F.col(time_col), 1),
        (F.col(time_col), 0),
        (F.col(time_col) + lookback, -1),
    ]
    delta_structs = [
        F.struct(
            timestamp.alias("_time"),
            F.lit(sort_order).alias("_turn"),
            F.lit(delta).alias("_step"),
        )
        for sort_order, (timestamp, delta) in enumerate(deltas)
    ]
    timeline = sort_within_groups(
        events.select("*", F.inline(F.array(*delta_structs))), [key], ["_time", "_turn"]
    )
    counts = (
        timeline.measure(**{output_col: running_sum("_step")})
        .rows()
        .where(F.col("_step") == 0)
    )
    return counts.select(*events.columns, output_col)
