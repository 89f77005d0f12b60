"""Incremental customer master (SCD Type 1) and customer history (SCD Type 2) tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.datasets import (
    BOOLEAN,
    CUSTOMERS,
    DATE,
    INT,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from cartlake.functions.dates import month_start
from cartlake.functions.text import blank_to_null, normalize_label, is_not_blank
from cartlake.operators.ordered import (
    sort_within_groups,
    lead_struct,
    lag_struct,
    group_row_number,
)
from cartlake.plans.incremental.progress import IncrementalTable
from cartlake.plans.views import versions
from cartlake.sources.changes import ChangeCounts, plan_restatement, plan_upsert
from cartlake.sources.keyed import KeyedTable
from cartlake.sources.lake import Lake

MASTER_ATTRIBUTES = (
    "customer_name",
    "email",
    "phone",
    "city",
    "state",
    "loyalty_level",
)
TRACKED_ATTRIBUTES = ("city", "state", "loyalty_level")

_CUSTOMER_KEY = CUSTOMERS.key

# Store a timestamp per attribute so that a late-arriving row can't overwrite a newer value.
_RECORDED_AT_COLUMNS = {name: f"{name}_recorded_at" for name in MASTER_ATTRIBUTES}


def to_master_rows(customers: DataFrame) -> DataFrame:
    """Convert raw customer rows to the master table schema."""
    recorded_at = F.col("created_at")
    return versions(customers, CUSTOMERS, *MASTER_ATTRIBUTES, "signup_date").select(
        "customer_id",
        *(blank_to_null(name).alias(name) for name in MASTER_ATTRIBUTES),
        "signup_date",
        recorded_at.alias("first_seen"),
        recorded_at.alias("last_seen"),
        *(
            F.when(is_not_blank(name), recorded_at).alias(ts_col)
            for name, ts_col in _RECORDED_AT_COLUMNS.items()
        ),
        month_start(recorded_at).alias("first_month"),
    )


def _merged_master_row() -> Column:
    return F.struct(
        "customer_id",
        *(
            F.max_by(name, ts_col).alias(name)
            for name, ts_col in _RECORDED_AT_COLUMNS.items()
        ),
        F.min("signup_date").alias("signup_date"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *(F.max(ts_col).alias(ts_col) for ts_col in _RECORDED_AT_COLUMNS.values()),
        F.min("first_month").alias("first_month"),
    )


def master_table(lake: Lake) -> KeyedTable:
    schema = build_schema(
        customer_id=TEXT,
        **dict.fromkeys(MASTER_ATTRIBUTES, TEXT),
        signup_date=DATE,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        **dict.fromkeys(_RECORDED_AT_COLUMNS.values(), TIMESTAMP),
        first_month=DATE,
    )
    return lake.keyed_table(
        "current/customers", schema, "first_month", [_CUSTOMER_KEY], index=_CUSTOMER_KEY
    )


def _merge_into_master(lake: Lake, customers: DataFrame) -> ChangeCounts:
    return plan_upsert(
        master_table(lake), to_master_rows(customers), _merged_master_row()
    ).apply()


CUSTOMER_MASTER = IncrementalTable(
    "customer_master", CUSTOMERS, master_table, _merge_into_master
)


def sightings_table(lake: Lake) -> KeyedTable:
    """Return the state table holding every observed customer record.

    Unchanged records are kept too, since a late-arriving row can make one start a new version.
    """
    tracked_types = dict.fromkeys(TRACKED_ATTRIBUTES, TEXT)
    schema = build_schema(
        customer_id=TEXT, created_at=TIMESTAMP, **tracked_types, month=DATE
    )
    keys = [_CUSTOMER_KEY, "created_at"]
    return lake.keyed_table(
        "state/customer_sightings", schema, "month", keys, index=_CUSTOMER_KEY
    )


def history_table(lake: Lake) -> KeyedTable:
    schema = build_schema(
        customer_id=TEXT,
        version_no=INT,
        **dict.fromkeys(TRACKED_ATTRIBUTES, TEXT),
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        is_current=BOOLEAN,
        valid_from_month=DATE,
    )
    keys = [_CUSTOMER_KEY, "valid_from"]
    return lake.keyed_table(
        "history/customers", schema, "valid_from_month", keys, index=_CUSTOMER_KEY
    )


def build_scd2_versions(observations: DataFrame) -> DataFrame:
    """Collapse a customer's consecutive rows with equal tracked values into numbered versions."""
    has_changed = ~F.struct(*TRACKED_ATTRIBUTES).eqNullSafe(F.col("before"))
    version_starts = (
        sort_within_groups(observations, ["customer_id"], ["created_at"])
        .measure(before=lag_struct(*TRACKED_ATTRIBUTES))
        .where(has_changed)
        .measure(version_no=group_row_number(), successor=lead_struct("created_at"))
    )
    return version_starts.rows().select(
        "customer_id",
        F.col("version_no").cast("int"),
        *TRACKED_ATTRIBUTES,
        F.col("created_at").alias("valid_from"),
        F.col("successor.created_at").alias("valid_to"),
        F.col("successor").isNull().alias("is_current"),
    )


def _merge_into_history(lake: Lake, customers: DataFrame) -> ChangeCounts:
    state = sightings_table(lake)
    history = history_table(lake)
    updates = versions(customers, CUSTOMERS, *TRACKED_ATTRIBUTES).withColumns(
        {
            **{name: normalize_label(name) for name in TRACKED_ATTRIBUTES},
            "month": month_start("created_at"),
        }
    )
    state_changes = plan_upsert(state, updates, F.first(F.struct(*state.schema.names)))
    if not state_changes:
        return ChangeCounts()
    restated = build_scd2_versions(
        state_changes.rows_with(_CUSTOMER_KEY, state_changes.new)
    )
    counts = plan_restatement(
        history,
        history.keys,
        stored=history.rows_with(_CUSTOMER_KEY, state_changes.new),
        restated=restated.withColumn("valid_from_month", month_start("valid_from")),
    ).apply()
    state_changes.apply()
    return counts


CUSTOMER_HISTORY = IncrementalTable(
    "customer_history", CUSTOMERS, history_table, _merge_into_history
)


def upsert_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with the latest non-blank value of each attribute."""
    return CUSTOMER_MASTER.build(spark, data_dir).drop(
        *_RECORDED_AT_COLUMNS.values(), "first_month"
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each customer's city, state and loyalty level."""
    return CUSTOMER_HISTORY.build(spark, data_dir).drop("valid_from_month")
