"""Run the jobs of a shop's daily data lake."""

from __future__ import annotations

import argparse
import logging
import os
import sys
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from functools import partial

from cartlake.datasets import (
    CUSTOMERS,
    DATASETS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
    Dataset,
)
from cartlake.plans.bronze import jobs as bronze
from cartlake.plans.bronze.generators import Run
from cartlake.plans.bronze.masking import write_masked_copy
from cartlake.plans.customers.erasure import erase_customers
from cartlake.plans.customers.golden import write_golden_records
from cartlake.plans.day import run_daily_pipeline, seed_history
from cartlake.plans.finance.accounts import write_order_fact
from cartlake.plans.gold.star import (
    DIMENSIONS,
    FACTS,
    dimension_table,
    fact_table,
    update_star,
)
from cartlake.plans.incremental.customers import (
    history_table,
    master_table,
    sightings_table,
)
from cartlake.plans.incremental.orders import current_table
from cartlake.plans.models import forecast, recommendations, risks, segments
from cartlake.plans.refresh import MAINTAINED_TABLES, refresh
from cartlake.plans.silver.backfill import DAYS_PER_STEP, backfill
from cartlake.plans.silver.jobs import clean_concurrently, read_silver_parents
from cartlake.plans.silver.orphans import hold_and_release
from cartlake.plans.silver.rejects import quarantine_days, write_audit
from cartlake.plans.silver.run_log import CleanedDay
from cartlake.plans.sketches import summaries
from cartlake.reports import REPORTS
from cartlake.session import build_session
from cartlake.sources.compaction import compact
from cartlake.sources.daily import MissingPartitionError
from cartlake.sources.dated_files import DatedFiles
from cartlake.sources.lake import Lake
from cartlake.streaming import layers, payments, sessions
from cartlake.streaming.runner import Inbox, await_stream

DATASETS_BY_NAME = {dataset.name: dataset for dataset in DATASETS}

MAINTAINED_TABLES_BY_NAME = {table.name: table for table in MAINTAINED_TABLES}

BUILD_JOBS = {
    "cleaning_audit": write_audit,
    "order_fact": write_order_fact,
    "star_schema": update_star,
    "golden_records": write_golden_records,
    "active_buyers": summaries.update_active_buyers,
    "unknown_orders": summaries.screen_for_unknown_orders,
    "return_risk": risks.score_return_risk,
    "payment_failure": risks.score_payment_failures,
    "repeat_purchase": risks.score_repeat_purchases,
    "segments": segments.segment_buyers,
    "recommendations": recommendations.recommend,
    "demand_forecast": forecast.forecast_demand,
}

STREAMING_JOBS = {
    "silver_orders": layers.start_silver_orders,
    "catalog": layers.start_catalog,
    "payment_health": payments.start_health,
    "failed_payment_alerts": payments.start_alerts,
    "order_payments": payments.start_matching,
    "shopping_sessions": sessions.start_sessions,
}

KEYED_TABLES = (
    master_table,
    sightings_table,
    history_table,
    current_table,
    *(partial(dimension_table, dataset=dataset) for dataset in DIMENSIONS),
    *(partial(fact_table, dataset=dataset) for dataset in FACTS),
    layers.catalog_table,
    payments.alerts_table,
    payments.matches_table,
    sessions.sessions_table,
)

Options = argparse.Namespace


def generate_command(lake: Lake, options: Options) -> None:
    """Append a new batch to one raw feed."""
    dataset = DATASETS_BY_NAME[options.dataset]
    job = {
        CUSTOMERS: bronze.append_customers,
        PRODUCTS: bronze.append_products,
        ORDERS: bronze.append_orders,
        PAYMENTS: bronze.append_payments,
        RETURNS: bronze.append_returns,
    }[dataset]
    sizes = {
        name: value
        for name, value in vars(options).items()
        if name in ("count", "rate")
    }
    appended = job(lake, _build_run(lake, dataset, options), **sizes)
    print(f"{appended.path}: {appended.total_rows} rows")


def day_command(lake: Lake, options: Options) -> None:
    """Produce and clean all five feeds for one day."""
    sizes = options.customers, options.products, options.orders
    _print_row_counts(
        run_daily_pipeline(lake, _build_run(lake, CUSTOMERS, options), *sizes)
    )


def seed_command(lake: Lake, options: Options) -> None:
    """Fill an empty lake with a range of raw days."""
    sizes = options.customers, options.products, options.orders
    seed_history(lake, options.first, options.last, *sizes, seed=options.seed)


def clean_command(lake: Lake, options: Options) -> None:
    """Clean the latest raw day, or named days, into Silver."""
    _print_row_counts(
        clean_concurrently(
            lake, dict.fromkeys(_get_selected_datasets(options), options.dates)
        )
    )


def backfill_command(lake: Lake, options: Options) -> None:
    """Clean every raw day that has no finished Silver day."""
    _print_row_counts(backfill(lake, options.days_per_step))


def refresh_command(lake: Lake, options: Options) -> None:
    """Carry new days and late batches through Silver and every maintained table."""
    counts = refresh(lake).groupBy("dataset", "change_type").count().collect()
    for dataset, change, count in sorted(counts):
        print(f"{dataset} {change}: {count} rows")


def erase_command(lake: Lake, options: Options) -> None:
    """Remove customers' personal data from every layer."""
    for path, days in sorted(erase_customers(lake, *options.customer_ids).items()):
        print(f"{path}: {len(days)} days rewritten")


def quarantine_command(lake: Lake, options: Options) -> None:
    """Store the rows that cleaning rejects, with their reasons."""
    for dataset in _get_selected_datasets(options):
        quarantine_days(lake, dataset, options.dates)


def release_command(lake: Lake, options: Options) -> None:
    """Hold orders that lack a customer or product, and release those that now have both."""
    hold_and_release(lake, read_silver_parents(lake, ORDERS), options.dates)


def update_command(lake: Lake, options: Options) -> None:
    """Apply new and grown raw days, or named ones, to a maintained table."""
    counts = MAINTAINED_TABLES_BY_NAME[options.name].update(lake, options.dates)
    print(
        f"{counts.inserted} inserted, {counts.updated} updated, {counts.deleted} deleted"
    )


def import_command(lake: Lake, options: Options) -> None:
    """Load a folder of YYYY-MM-DD.parquet files into a raw feed."""
    dataset = DATASETS_BY_NAME[options.dataset]
    files = DatedFiles(lake.spark, options.folder, dataset)
    print(
        f"{len(files.import_into(lake.bronze(dataset), options.dates))} days imported"
    )


def export_command(lake: Lake, options: Options) -> None:
    """Write a raw feed as a folder of YYYY-MM-DD.parquet files."""
    dataset = DATASETS_BY_NAME[options.dataset]
    feed = lake.feed(dataset)
    days = feed.require(options.dates or feed.days())
    DatedFiles(lake.spark, options.folder, dataset).write(
        feed.read(days), options.as_folders
    )


def mask_command(lake: Lake, options: Options) -> None:
    """Copy the raw feeds to a new lake, with invented ids and contact details."""
    write_masked_copy(lake, Lake(lake.spark, options.target))


def compact_command(lake: Lake, options: Options) -> None:
    """Merge the small files of fragmented raw days, and if asked those of the keyed tables."""
    for dataset in _get_selected_datasets(options):
        print(
            f"{dataset.name}: {len(compact(lake.bronze(dataset).partitions))} days compacted"
        )
    for table in (open_table(lake) for open_table in KEYED_TABLES if options.keyed):
        if table.days():
            print(f"{table.path}: {len(table.compact())} days compacted")


def ingest_command(lake: Lake, options: Options) -> None:
    """Land arriving files in a raw feed, each row exactly once."""
    await_stream(
        layers.start_ingest(
            lake, _build_inbox(options), DATASETS_BY_NAME[options.dataset]
        )
    )


def stream_command(lake: Lake, options: Options) -> None:
    """Keep a table current from arriving files."""
    await_stream(STREAMING_JOBS[options.name](lake, _build_inbox(options)))


def build_command(lake: Lake, options: Options) -> None:
    """Compute a table, sketch or model and store it in the lake."""
    BUILD_JOBS[options.name](lake).show()


def report_command(lake: Lake, options: Options) -> None:
    """Show the first rows of a report, or write all of it as Parquet."""
    result = REPORTS[options.name](lake.spark, lake.data_dir)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show()


def _get_selected_datasets(options: Options) -> list[Dataset]:
    return [DATASETS_BY_NAME[name] for name in options.datasets or DATASETS_BY_NAME]


def _build_inbox(options: Options) -> Inbox:
    return Inbox(options.inbox, options.files_per_batch, options.poll)


def _build_run(lake: Lake, dataset: Dataset, options: Options) -> Run:
    if options.batch is not None:
        return Run(options.date, options.seed, options.batch)
    # The rows that the day already holds give every further run a batch number of its own.
    batch = lake.bronze(dataset).read([options.date]).count()
    return Run(options.date, options.seed, batch, datetime.now().time())


def _print_row_counts(days: Iterable[CleanedDay]) -> None:
    for day in days:
        print(
            f"{day.dataset} {day.partition_date}: {day.rows_before} raw, {day.rows_after} clean"
        )


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    groups = {
        name: argparse.ArgumentParser(add_help=False)
        for name in ("run", "dates", "dataset", "datasets", "inbox")
    }
    run, inbox = groups["run"], groups["inbox"]
    run.add_argument(
        "--date", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    run.add_argument("--seed", type=int, default=Run.seed)
    run.add_argument(
        "--batch", type=int, help="the same seed and batch give the same rows"
    )
    groups["dates"].add_argument("--dates", type=date.fromisoformat, nargs="+")
    groups["dataset"].add_argument("dataset", choices=DATASETS_BY_NAME)
    groups["datasets"].add_argument(
        "--datasets", choices=DATASETS_BY_NAME, nargs="+", help="default: all"
    )
    inbox.add_argument(
        "--inbox", required=True, help="has a folder of Parquet files per dataset"
    )
    inbox.add_argument("--files-per-batch", type=int, default=Inbox.files_per_batch)
    inbox.add_argument(
        "--poll", help="keep watching at this interval, such as '1 minute'"
    )
    return groups


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartlake", description=__doc__)
    parser.add_argument("--lake", required=True, help="the lake's root folder or URL")
    parser.add_argument(
        "--data-dir", help="read the raw feeds from here instead of the lake"
    )
    parser.add_argument(
        "--master", help="default: that of spark-submit, or else local[*]"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = _build_parent_parsers()

    def add(
        command: Callable[[Lake, Options], None], *groups: str
    ) -> argparse.ArgumentParser:
        name = command.__name__.removesuffix("_command")
        parents = [shared[g] for g in groups]
        added = commands.add_parser(name, parents=parents, help=command.__doc__)
        added.set_defaults(command=command)
        return added

    default_rows = {
        CUSTOMERS: bronze.DEFAULT_CUSTOMERS,
        PRODUCTS: bronze.DEFAULT_PRODUCTS,
        ORDERS: bronze.DEFAULT_ORDERS,
    }
    feeds = add(generate_command).add_subparsers(dest="dataset", required=True)
    generators = {
        feed: feeds.add_parser(feed.name, parents=[shared["run"]]) for feed in DATASETS
    }
    generators[RETURNS].add_argument(
        "--rate", type=float, help="default: drawn from 0.02 to 0.08"
    )
    whole_day = add(day_command, "run")
    history = add(seed_command)
    history.add_argument("first", type=date.fromisoformat)
    history.add_argument("last", type=date.fromisoformat)
    history.add_argument("--seed", type=int, default=Run.seed)
    for dataset, rows in default_rows.items():
        generators[dataset].add_argument("--rows", dest="count", type=int, default=rows)
        for command in (whole_day, history):
            command.add_argument(f"--{dataset.name}", type=int, default=rows)
    add(clean_command, "datasets", "dates")
    add(backfill_command).add_argument(
        "--days-per-step", type=int, default=DAYS_PER_STEP
    )
    add(refresh_command)
    add(erase_command).add_argument("customer_ids", nargs="+")
    add(quarantine_command, "datasets", "dates")
    add(release_command, "dates")
    add(update_command, "dates").add_argument("name", choices=MAINTAINED_TABLES_BY_NAME)
    add(import_command, "dataset", "dates").add_argument("folder")
    export = add(export_command, "dataset", "dates")
    export.add_argument("folder")
    export.add_argument(
        "--as-folders", action="store_true", help="for days too large for one file"
    )
    add(mask_command).add_argument("target")
    compaction = add(compact_command, "datasets")
    compaction.add_argument(
        "--keyed", action="store_true", help="also drop superseded rows"
    )
    add(ingest_command, "dataset", "inbox")
    add(stream_command, "inbox").add_argument("name", choices=STREAMING_JOBS)
    add(build_command).add_argument("name", choices=BUILD_JOBS)
    report = add(report_command)
    report.add_argument("name", choices=REPORTS)
    report.add_argument("--out", help="a new folder for the whole result")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)
    submitted = "PYSPARK_GATEWAY_PORT" in os.environ
    spark = build_session(options.master or (None if submitted else "local[*]"))
    try:
        options.command(Lake(spark, options.lake, options.data_dir), options)
    except (MissingPartitionError, FileExistsError, PermissionError) as error:
        print(f"cartlake: {error}", file=sys.stderr)
        return 1
    return 0
