"""Erase customer PII from every table in the lake that contains it.

Ids, amounts and dates are retained to preserve referential integrity and totals. Valid emails are
replaced with a fixed valid placeholder, so cleaning accepts and rejects the same raw rows as before.

Sources can resend records, so the lake stores the erased ids and also erases data that arrives for
them later. A returning customer needs a new account.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.datasets import (
    CUSTOMERS,
    DATE,
    ORDERS,
    PRODUCTS,
    TEXT,
    Dataset,
    build_schema,
)
from cartlake.functions.dates import is_in_dates
from cartlake.functions.text import is_valid_email, is_not_blank
from cartlake.operators.joins import lookup, union_all
from cartlake.plans.customers.golden import ACCOUNTS_TABLE, PEOPLE_TABLE
from cartlake.plans.gold.star import dimension_table
from cartlake.plans.incremental.customers import (
    history_table,
    master_table,
    sightings_table,
)
from cartlake.plans.incremental.orders import current_table
from cartlake.plans.silver.jobs import clean_history, read_silver_parents
from cartlake.plans.silver.orphans import held_orders_table, released_orders_table
from cartlake.plans.silver.rejects import quarantine_days, quarantine_table
from cartlake.plans.silver.screenings import PrescreenCache
from cartlake.sources.daily import DailyTable, as_they_lie, collect_distinct_days
from cartlake.sources.dated_files import DatedFiles
from cartlake.sources.lake import Lake
from cartlake.sources.progress import catching_up
from cartlake.sources.storage import Storage
from cartlake.workspace import run_concurrently, materialize

PII_COLUMNS = ("customer_name", "email", "phone", "city", "state")
ERASED_EMAIL = "erased@example.invalid"

# Broadcast up to this many ids. Larger sets use a shuffle join.
MAX_BROADCAST_SUBJECTS = 100_000

log = logging.getLogger(__name__)


def erasure_requests_table(lake: Lake) -> DailyTable:
    """Return the table of erasure requests: each `customer_id` with its first request date."""
    schema = build_schema(customer_id=TEXT, requested_on=DATE)
    return lake.table("state/erased_customers", schema, "requested_on")


def erase_customers(lake: Lake, *customer_ids: str) -> dict[str, list[date]]:
    """Erase customers' PII from the lake and return the rewritten partition dates by table path.

    Only partitions in which a value changes are rewritten, including superseded rows. Data is
    redacted before it is staged, and an interrupted job can safely be rerun. Staging directories
    left by other interrupted jobs are not deleted: this job fails at the end if any of them still
    contain the customers' PII.
    """
    if not customer_ids:
        raise ValueError("Name at least one customer to erase")
    ids = F.explode(F.array_distinct(F.lit(list(customer_ids)))).alias("customer_id")
    subjects = materialize(lake.spark.range(1, numPartitions=1).select(ids))
    _record_requests(lake, subjects)
    return _erase_subjects(lake, subjects)


def erase_reingested_customers(lake: Lake) -> int:
    """Erase previously erased customers whose PII was reingested, and return their count.

    Only raw partitions added or modified since the last call are scanned.
    """
    requests = erasure_requests_table(lake)
    if not requests.days():
        return 0
    customers = lake.feed(CUSTOMERS)
    orders = lake.feed(ORDERS)
    with (
        catching_up(lake, "erasure/customers", customers) as customer_days,
        catching_up(lake, "erasure/orders", orders) as order_days,
    ):
        new_batches = customers.read(customer_days), orders.read(order_days)
        ids_with_pii = union_all(
            _filter_rows_with_pii(rows).select("customer_id") for rows in new_batches
        ).distinct()
        subjects = materialize(
            ids_with_pii.join(requests.read(), "customer_id", "left_semi")
        )
        if count := subjects.count():
            _erase_subjects(lake, subjects)
        return count


def top_buyer_ids(orders: DataFrame, count: int) -> list[str]:
    """Return the `count` customer ids with the most raw order rows, breaking ties by lowest id."""
    order_counts = (
        orders.where(is_not_blank("customer_id")).groupBy("customer_id").count()
    )
    return [
        key
        for key, _ in order_counts.orderBy(F.desc("count"), "customer_id").take(count)
    ]


def erase_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the second most active buyer and return the customer and order rows of three layers."""
    source = Lake.scratch(spark, data_dir)
    lake = Lake(spark, source.root, vocabulary=source.vocabulary)

    def write_bronze(dataset: Dataset) -> None:
        lake.bronze(dataset).append(source.feed(dataset).read())

    def write_quarantine(dataset: Dataset) -> None:
        days = lake.feed(dataset).days()
        parents = read_silver_parents(lake, dataset)
        quarantine_days(lake, dataset, days, parents, prescreen_cache.of(dataset, days))

    # Partition rows by day once, for bronze, then derive silver and quarantine from that layer.
    run_concurrently(spark, write_bronze, (CUSTOMERS, ORDERS))
    clean_history(source, PRODUCTS)
    with PrescreenCache() as prescreen_cache:
        clean_history(lake, CUSTOMERS, ORDERS, screenings=prescreen_cache)
        run_concurrently(spark, write_quarantine, (CUSTOMERS, ORDERS))
    subjects = top_buyer_ids(source.feed(ORDERS).read(), 2)[1:]
    rewritten_days = erase_customers(lake, *subjects) if subjects else {}

    def read_layer_rows(layer: str, dataset: Dataset, table: DailyTable) -> DataFrame:
        labels = {"layer": F.lit(layer), "dataset": F.lit(dataset.name)}
        was_rewritten = is_in_dates(
            table.day_column, rewritten_days.get(table.path, ())
        )
        return table.read().withColumns(
            labels | {"record_id": F.col(dataset.key), "day_rewritten": was_rewritten}
        )

    layers = {"bronze": lake.bronze, "silver": lake.silver}
    layers["quarantine"] = partial(quarantine_table, lake)
    rows = union_all(
        read_layer_rows(layer, dataset, get_table(dataset))
        for layer, get_table in layers.items()
        for dataset in (CUSTOMERS, ORDERS)
    )
    id_cols = ["layer", "dataset", "record_id", "customer_id"]
    time_cols = ["created_at", "partition_date"]
    return rows.select(*id_cols, *PII_COLUMNS, *time_cols, "day_rewritten")


def _erase_subjects(lake: Lake, subjects: DataFrame) -> dict[str, list[date]]:
    """Erase any number of distinct `customer_id`s in a single pass over the lake."""
    layout_fn = None
    if subjects.count() <= MAX_BROADCAST_SUBJECTS:
        subjects, layout_fn = F.broadcast(subjects), as_they_lie
    redact = partial(_redact_subjects, subjects=subjects)

    def erase_from_store(store: DailyTable | DatedFiles) -> list[date]:
        if isinstance(store, DailyTable):
            store.recover()
        if not store.days():
            return []
        days = collect_distinct_days(
            _find_unerased_rows(store.read(), subjects), store.day_column
        )
        if isinstance(store, DatedFiles):
            store.transform(days, redact)
        elif days:
            store.rewrite(redact(store.read(days)), days, arrange=layout_fn)
        log.info("%s: %d days rewritten", store.path, len(days))
        return days

    stores, rewritten_days = _pii_stores(lake), {}
    for store, days in zip(
        stores, run_concurrently(lake.spark, erase_from_store, stores)
    ):
        if days:
            rewritten_days[store.path] = sorted(
                {*rewritten_days.get(store.path, ()), *days}
            )
    _erase_golden_records(lake, subjects)
    tables = (store for store in stores if isinstance(store, DailyTable))
    if stale_paths := [
        path
        for table in tables
        for path in _find_leftover_paths_with_pii(table, subjects)
    ]:
        raise FileExistsError(
            f"Remove these folders of stopped jobs to finish: {', '.join(stale_paths)}"
        )
    return rewritten_days


def _record_requests(lake: Lake, subjects: DataFrame) -> None:
    requests = erasure_requests_table(lake)
    new_requests = subjects.join(requests.read(), "customer_id", "left_anti")
    if not new_requests.isEmpty():
        requests.append(new_requests.withColumn("requested_on", F.current_date()))


def _pii_stores(lake: Lake) -> list[DailyTable | DatedFiles]:
    stores = [
        held_orders_table(lake),
        released_orders_table(lake),
        dimension_table(lake, CUSTOMERS).log,
    ]
    for get_table in (master_table, sightings_table, history_table, current_table):
        stores.append(get_table(lake).log)
    for dataset in (CUSTOMERS, ORDERS):
        bronze = lake.bronze(dataset)
        stores += [bronze.partitions, bronze.dated_files]
        stores += [lake.silver(dataset), quarantine_table(lake, dataset)]
    return stores


def _pii_replacements(rows: DataFrame) -> dict[str, Column]:
    replacements = dict.fromkeys(PII_COLUMNS, F.lit(None).cast("string"))
    replacements["email"] = F.when(is_valid_email("email"), ERASED_EMAIL)
    return {name: value for name, value in replacements.items() if name in rows.columns}


def _filter_rows_with_pii(rows: DataFrame) -> DataFrame:
    """Return the rows that would change if their customer were erased."""
    replacements = _pii_replacements(rows)
    return rows.where(F.array(*replacements) != F.array(*replacements.values()))


def _redact_subjects(
    rows: DataFrame, subjects: DataFrame, key: str = "customer_id"
) -> DataFrame:
    """Return all rows, with PII redacted for the given data subjects."""
    flagged = lookup(rows, subjects.withColumn("_is_subject", F.lit(True)), key, "left")
    redacted_columns = {
        name: F.when(F.col("_is_subject"), replacement).otherwise(F.col(name))
        for name, replacement in _pii_replacements(rows).items()
    }
    return flagged.withColumns(redacted_columns).select(*rows.columns)


def _find_unerased_rows(
    rows: DataFrame, subjects: DataFrame, key: str = "customer_id"
) -> DataFrame:
    return lookup(_filter_rows_with_pii(rows), subjects, key, "left_semi")


def _find_leftover_paths_with_pii(table: DailyTable, subjects: DataFrame) -> list[str]:
    reader = table.spark.read.schema(table.schema)
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    reader = reader.option("ignoreCorruptFiles", True)
    leftovers = ((path, reader.parquet(f"{path}/*")) for path in table.leftovers())
    return [
        path
        for path, rows in leftovers
        if not _find_unerased_rows(rows, subjects).isEmpty()
    ]


def _erase_golden_records(lake: Lake, subjects: DataFrame) -> None:
    """Redact all PII in the subjects' golden records, as it may come from any linked account."""
    if not Storage(lake.spark, lake.root).exists(f"{lake.path(PEOPLE_TABLE)}/_SUCCESS"):
        return
    accounts = lake.spark.read.parquet(lake.path(ACCOUNTS_TABLE))
    person_ids = (
        lookup(accounts, subjects, "customer_id", "left_semi")
        .select("person_id")
        .distinct()
    )
    people = lake.spark.read.parquet(lake.path(PEOPLE_TABLE))
    if not _find_unerased_rows(people, person_ids, "person_id").isEmpty():
        lake.save(
            PEOPLE_TABLE, materialize(_redact_subjects(people, person_ids, "person_id"))
        )
