"""Star schema with SCD Type 2 customer and product dimensions and order, payment and return facts.

Each Silver customer or product row is a dimension version with a stable surrogate key. A fact is a
record's latest row and references the dimension versions in effect when the record was first seen.
Loads are incremental: they read new or reprocessed Silver partitions and restate only the facts
affected by those partitions or by a late-arriving dimension version. Facts are written before the
tables used for change detection, so an interrupted load detects the same changes on retry.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from contextlib import ExitStack
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.datasets import (
    AMOUNT,
    CUSTOMERS,
    DATASETS,
    DATE,
    LONG,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
    TEXT,
    TIMESTAMP,
    Dataset,
    build_schema,
    get_column_types,
)
from cartlake.functions.dates import is_in_dates, week_start
from cartlake.operators.joins import lookup, union_all
from cartlake.operators.membership import build_hash_filter, split_by_hash_filter
from cartlake.operators.ordered import add_row_number
from cartlake.operators.records import latest_per_key
from cartlake.plans.incremental.progress import INCREMENT_DAYS
from cartlake.plans.silver.jobs import clean_history
from cartlake.sources.changes import ChangeCounts, ChangeSet, plan_restatement
from cartlake.sources.keyed import KeyedTable
from cartlake.sources.lake import Lake
from cartlake.sources.progress import catching_up
from cartlake.workspace import run_concurrently, materialize

# Surrogate key = batch number * KEYS_PER_LOAD + row number in the batch, so keys are never reused.
KEYS_PER_LOAD = 10**12

# The attributes of each dimension that the denormalized view includes.
DIMENSIONS = {
    CUSTOMERS: ("state", "loyalty_level"),
    PRODUCTS: ("category", "cost_price"),
}


class FactColumns(NamedTuple):
    business_date: str
    status: str
    amount: str


FACTS = {
    ORDERS: FactColumns("order_date", "order_status", "total_amount"),
    PAYMENTS: FactColumns("payment_date", "payment_status", "amount"),
    RETURNS: FactColumns("return_date", "refund_status", "refund_amount"),
}

_RECORD_ID = "record_id"


class _FactLoad(NamedTuple):
    """The `stored` facts to restate and their replacement `facts`, before surrogate key lookup."""

    sightings: ChangeSet
    stored: DataFrame
    facts: DataFrame


def dimension_table(lake: Lake, dataset: Dataset) -> KeyedTable:
    schema = build_schema(
        **{_surrogate_key_name(dataset): LONG},
        **get_column_types(dataset.clean_schema),
        week=DATE,
    )
    keys = [dataset.key, "created_at"]
    return lake.keyed_table(
        f"gold/dim_{dataset.name}", schema, "week", keys, index=dataset.key
    )


def fact_table(lake: Lake, dataset: Dataset) -> KeyedTable:
    foreign_keys = {
        _surrogate_key_name(dim): LONG for dim in _referenced_dimensions(dataset)
    }
    schema = build_schema(
        **_fact_column_types(dataset), first_seen=TIMESTAMP, **foreign_keys, week=DATE
    )
    indexed_ids = F.explode(
        F.array(_RECORD_ID, *(dim.key for dim in _referenced_dimensions(dataset)))
    )
    return lake.keyed_table(
        f"gold/fact_{dataset.name}", schema, "week", [_RECORD_ID], index=indexed_ids
    )


def load_star_schema(
    lake: Lake, days: Collection[date] | None = None
) -> dict[Dataset, ChangeCounts]:
    """Load the given Silver partitions, by default all that changed since they were last loaded."""
    with ExitStack() as stack:
        pending_days = {}
        for dataset in DATASETS:
            silver = lake.silver(dataset)
            selected_days = None if days is None else set(days) & set(silver.days())
            progress = catching_up(lake, f"gold/{dataset.name}", silver, selected_days)
            pending_days[dataset] = stack.enter_context(progress)

        def map_datasets(job, datasets: Collection[Dataset]) -> dict:
            return dict(zip(datasets, run_concurrently(lake.spark, job, datasets)))

        dim_changes = map_datasets(
            lambda dim: _plan_dimension_changes(lake, dim, pending_days[dim]),
            DIMENSIONS,
        )
        has_facts = any(fact_table(lake, dataset).days() for dataset in FACTS)
        changed_dims = [dim for dim in DIMENSIONS if has_facts and dim_changes[dim]]
        ranges = map_datasets(
            lambda dim: _affected_ranges(dim, dim_changes[dim]), changed_dims
        )
        loads = map_datasets(
            lambda dataset: _plan_fact_load(
                lake, dataset, pending_days[dataset], ranges
            ),
            FACTS,
        )
        timelines = map_datasets(
            lambda dim: _build_version_timelines(dim, dim_changes[dim], loads),
            DIMENSIONS,
        )
        fact_counts = map_datasets(
            lambda dataset: _load_facts(lake, dataset, loads[dataset], timelines), FACTS
        )
        return (
            map_datasets(lambda dim: dim_changes[dim].apply(), DIMENSIONS) | fact_counts
        )


def denormalize_facts(lake: Lake) -> DataFrame:
    """Return all stored facts joined to the main attributes of the dimension versions they reference."""
    columns = ["dataset", _RECORD_ID, "first_seen", *FactColumns._fields]
    dim_dfs = {}
    for dataset, attributes in DIMENSIONS.items():
        dim_cols = [_surrogate_key_name(dataset), *attributes]
        dim_dfs[dataset] = dimension_table(lake, dataset).read().select(*dim_cols)
        columns += dim_cols

    def join_dimensions(dataset: Dataset) -> DataFrame:
        facts = fact_table(lake, dataset).read()
        for dim in _referenced_dimensions(dataset):
            facts = lookup(facts, dim_dfs[dim], _surrogate_key_name(dim), "left")
        return facts.withColumn("dataset", F.lit(dataset.name))

    return union_all(map(join_dimensions, FACTS)).select(*columns)


def update_star(lake: Lake) -> DataFrame:
    """Load pending Silver changes and return the denormalized facts."""
    load_star_schema(lake)
    return denormalize_facts(lake)


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized facts after an initial load and an incremental load of the last days."""
    lake = Lake.scratch(spark, data_dir)
    cleaned_days = clean_history(
        lake, *(dataset for dataset in DATASETS if lake.feed(dataset).days())
    )
    load_star_schema(
        lake, sorted({day.partition_date for day in cleaned_days})[:-INCREMENT_DAYS]
    )
    return update_star(lake)


def _surrogate_key_name(dim: Dataset) -> str:
    return f"{dim.record}_key"


def _referenced_dimensions(dataset: Dataset) -> list[Dataset]:
    return [dim for dim in DIMENSIONS if dim.key in dataset.schema.names]


def _fact_column_types(dataset: Dataset) -> dict:
    id_types = dict.fromkeys(
        [_RECORD_ID, *(dim.key for dim in _referenced_dimensions(dataset))], TEXT
    )
    return id_types | {"business_date": DATE, "status": TEXT, "amount": AMOUNT}


def _read_rows_loaded_from(table: KeyedTable, days: Collection[date]) -> DataFrame:
    """Read the rows of a week-partitioned table that were loaded from the given Silver partitions."""
    weeks = [
        week for week in table.days() if any(0 <= (day - week).days < 7 for day in days)
    ]
    return table.read(weeks).where(is_in_dates("partition_date", days))


def _plan_dimension_changes(
    lake: Lake, dataset: Dataset, days: Collection[date]
) -> ChangeSet:
    table = dimension_table(lake, dataset)
    surrogate_key = _surrogate_key_name(dataset)
    existing = _read_rows_loaded_from(table, days)
    incoming = (
        lake.silver(dataset)
        .read(days)
        .join(existing.select(surrogate_key, *table.keys), table.keys, "left")
    )
    new_key = F.col("_number") + table.next_batch() * KEYS_PER_LOAD
    with_keys = add_row_number(incoming, table.keys, "_number").withColumns(
        {
            surrogate_key: F.coalesce(surrogate_key, new_key),
            "week": week_start("partition_date"),
        }
    )
    return plan_restatement(table, table.keys, existing, with_keys)


def _plan_observation_changes(
    lake: Lake, dataset: Dataset, days: Collection[date]
) -> ChangeSet:
    """Plan changes to the state table that holds every Silver row of each record.

    The full history is kept because an earlier row becomes current again if a later one is deleted.
    """
    time_types = {"created_at": TIMESTAMP, "partition_date": DATE, "week": DATE}
    schema = build_schema(**_fact_column_types(dataset), **time_types)
    keys = [_RECORD_ID, "partition_date"]
    table = lake.keyed_table(
        f"state/gold_{dataset.name}", schema, "week", keys, index=_RECORD_ID
    )
    column_mapping = {
        name: F.col(source) for name, source in FACTS[dataset]._asdict().items()
    }
    incoming = (
        lake.silver(dataset)
        .read(days)
        .withColumns(column_mapping | {_RECORD_ID: F.col(dataset.key)})
    )
    incoming = incoming.withColumn("week", week_start("partition_date"))
    return plan_restatement(table, keys, _read_rows_loaded_from(table, days), incoming)


def _changed_rows(changes: ChangeSet) -> DataFrame:
    """Return the rows that the change set removes or adds."""
    if changes.counts.updated or changes.counts.deleted:
        return changes.old.unionByName(changes.new)
    return changes.new


def _affected_ranges(dim: Dataset, dim_changes: ChangeSet) -> DataFrame:
    """Return each changed natural key with `since`, the time from which its facts are affected.

    `since` is null if no older version remains, in which case all of the key's facts are affected.
    """
    key, changed = dim.key, _changed_rows(dim_changes)
    oldest = (
        dim_changes.rows_with(key, changed)
        .groupBy(key)
        .agg(F.min("created_at").alias("oldest"))
    )
    range_starts = (
        changed.groupBy(key)
        .agg(F.min("created_at").alias("start"))
        .join(oldest, key, "left")
    )
    since = F.when(F.col("oldest") < F.col("start"), F.col("start")).alias("since")
    return materialize(range_starts.select(key, since))


def _plan_fact_load(
    lake: Lake,
    dataset: Dataset,
    days: Collection[date],
    ranges_by_dim: Mapping[Dataset, DataFrame],
) -> _FactLoad:
    table = fact_table(lake, dataset)
    observation_changes = _plan_observation_changes(lake, dataset, days)
    changed = _changed_rows(observation_changes)
    columns = [*_fact_column_types(dataset), "first_seen"]
    history = observation_changes.new.unionByName(
        observation_changes.kept_with(_RECORD_ID, changed)
    )
    latest = latest_per_key(
        history, [_RECORD_ID], first_seen=F.min("created_at")
    ).select(*columns)
    if not table.days():
        # The initial load has no stored versions to look up, so it reads its facts only once.
        return _FactLoad(observation_changes, table.read([]), latest)
    ranges = [
        ranges_by_dim[dim]
        for dim in _referenced_dimensions(dataset)
        if dim in ranges_by_dim
    ]
    existing = materialize(_affected_facts(table, changed, ranges))
    unchanged = existing.join(changed, _RECORD_ID, "left_anti").select(*columns)
    return _FactLoad(
        observation_changes, existing, materialize(latest.union(unchanged))
    )


def _affected_facts(
    table: KeyedTable, changed: DataFrame, ranges: list[DataFrame]
) -> DataFrame:
    """Return the stored facts affected by changed records or changed dimension versions."""
    weekly_ranges = (
        range_df.withColumn("since", week_start("since")) for range_df in ranges
    )
    record_weeks, *range_weeks = table.days_holding_each(
        [changed.select(_RECORD_ID), *weekly_ranges]
    )
    to_rekey = map(_facts_to_rekey, map(table.read, range_weeks), ranges)
    return union_all(
        [table.rows_with(_RECORD_ID, changed, record_weeks), *to_rekey]
    ).distinct()


def _facts_to_rekey(facts: DataFrame, reach: DataFrame) -> DataFrame:
    """Return the facts whose surrogate key may be stale, given the affected ranges in `reach`.

    These are a natural key's facts first seen at or after `since`, or all of them if it is null.
    """
    key = reach.columns[0]
    prefiltered, _ = split_by_hash_filter(
        facts, build_hash_filter(reach.select(F.xxhash64(key))), F.xxhash64(key)
    )
    candidates = lookup(prefiltered, reach, key)
    return candidates.where("since IS NULL OR first_seen >= since").drop("since")


def _build_version_timelines(
    dim: Dataset, dim_changes: ChangeSet, loads: Mapping[Dataset, _FactLoad]
) -> DataFrame:
    """Build a sorted `timeline` of versions for each natural key that the fact loads reference."""
    fact_dfs = (
        load.facts
        for dataset, load in loads.items()
        if dim in _referenced_dimensions(dataset)
    )
    referenced_keys = union_all(facts.select(dim.key) for facts in fact_dfs)
    versions = dim_changes.new.unionByName(
        dim_changes.kept_with(dim.key, referenced_keys)
    )
    # Silver has one row per key and day, which bounds the array size regardless of fact count.
    timeline = F.sort_array(
        F.collect_list(F.struct("created_at", _surrogate_key_name(dim)))
    )
    return materialize(versions.groupBy(dim.key).agg(timeline.alias("timeline")))


def _load_facts(
    lake: Lake,
    dataset: Dataset,
    load: _FactLoad,
    timelines: Mapping[Dataset, DataFrame],
) -> ChangeCounts:
    table = fact_table(lake, dataset)
    restated = load.facts
    for dim in _referenced_dimensions(dataset):
        restated = _add_dimension_key(restated, dim, timelines[dim])
    restated = restated.withColumn("week", week_start("first_seen"))
    counts = plan_restatement(table, table.keys, load.stored, restated).apply()
    load.sightings.apply()
    return counts


def _add_dimension_key(
    facts: DataFrame, dim: Dataset, timelines: DataFrame
) -> DataFrame:
    """Add the surrogate key of the version as of `first_seen`, falling back to the earliest version."""
    surrogate_key = _surrogate_key_name(dim)
    joined = lookup(facts, timelines, dim.key, "left")
    prior_versions = F.filter(
        "timeline", lambda version: version["created_at"] <= F.col("first_seen")
    )
    version = F.coalesce(
        F.try_element_at(prior_versions, F.lit(-1)), F.get("timeline", 0)
    )
    return joined.withColumn(surrogate_key, version[surrogate_key]).drop("timeline")
