"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import random
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake.datasets import (
    CUSTOMERS,
    DATASETS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
    Dataset,
)
from cartlake.sources.daily import DailyTable
from cartlake.sources.lake import VOCABULARY_SCHEMA, Lake
from cartlake.vocabulary import DEFAULT_VOCABULARY

FIRST_DAY = date(2024, 3, 4)
LARGE_TEXT_LENGTH = 4000

# Valid rows to vary. The people and addresses are made up for the tests.
VALID_VALUES = {
    CUSTOMERS: {
        "customer_name": "Asha Rao",
        "email": "asha@example.com",
        "city": "Pune",
        "state": "Maharashtra",
        "loyalty_level": "Gold",
    },
    PRODUCTS: {"category": "Books", "cost_price": 100.0, "selling_price": 120.0},
    ORDERS: {
        "customer_id": "c1",
        "product_id": "p1",
        "category": "Books",
        "quantity": 1,
        "unit_price": 120.0,
        "total_amount": 120.0,
        "order_status": "Placed",
        "order_date": FIRST_DAY,
    },
    PAYMENTS: {
        "order_id": "o1",
        "customer_id": "c1",
        "payment_method": "UPI",
        "payment_status": "Success",
        "amount": 120.0,
    },
    RETURNS: {"order_id": "o1", "refund_amount": 120.0, "refund_status": "Completed"},
}

Feeds = Mapping[Dataset, Sequence[dict]]


def day(number: int) -> date:
    return FIRST_DAY + timedelta(number)


def timestamp_at(
    day_number: int, hours: float = 0, minutes: float = 0, micros: int = 0
) -> datetime:
    offset = timedelta(day_number, hours=hours, minutes=minutes, microseconds=micros)
    return datetime(FIRST_DAY.year, FIRST_DAY.month, FIRST_DAY.day) + offset


def make_row(
    dataset: Dataset, key: str | None, created_at: datetime = timestamp_at(0), **values
) -> dict:
    """A valid raw row, delivered on the day it was recorded, except as `values` say."""
    identity = {
        dataset.key: key,
        "created_at": created_at,
        "partition_date": created_at.date(),
    }
    return (
        dict.fromkeys(dataset.schema.names) | VALID_VALUES[dataset] | identity | values
    )


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: Dataset | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """A DataFrame of a dataset's rows, or of tuples under a DDL schema."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema.schema
    named = (
        one if isinstance(one, dict) else dict(zip(struct.names, one)) for one in rows
    )
    return spark.createDataFrame(make_arrow_table(struct, named), struct)


def write_feeds(folder: Path, feeds: Feeds) -> str:
    """Write a folder of exports with the built-in vocabulary. Feeds not given are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for dataset in DATASETS:
        table = make_arrow_table(dataset.schema, feeds.get(dataset, []))
        pq.write_table(table, folder / f"bronze_{dataset.name}.parquet")
    terms = [
        (field, term)
        for field, terms in DEFAULT_VOCABULARY.terms.items()
        for term in terms
    ]
    entries = (
        {"term_id": n, "field_name": f, "term": t} for n, (f, t) in enumerate(terms)
    )
    pq.write_table(
        make_arrow_table(VOCABULARY_SCHEMA, entries), folder / "vocabulary.parquet"
    )
    return str(folder)


def write_stream_input(inbox: Path, dataset: Dataset, rows: Iterable[dict]) -> None:
    """Add one file to a stream's inbox. It stays hidden until it is complete."""
    folder = inbox / dataset.name
    folder.mkdir(parents=True, exist_ok=True)
    name = f"{len(list(folder.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(dataset.schema, rows), folder / f".{name}")
    (folder / f".{name}").rename(folder / name)


def list_part_files(folder: Path | str) -> set[Path]:
    return set(Path(folder).rglob("part-*.parquet"))


def _sort_key(values: tuple) -> tuple[str, str]:
    return repr(
        [None if isinstance(value, float) else value for value in values]
    ), repr(values)


def collect_dicts(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """The rows, or those columns of them, in the order of their printed form."""
    found = collect_dicts(rows.select(*columns) if columns else rows)
    return sorted((tuple(one.values()) for one in found), key=_sort_key)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """The column names and rows of a DuckDB statement over a folder of exports."""
    with duckdb.connect() as database:
        for table in Path(data_dir).glob("*.parquet"):
            database.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
        result = database.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Compare as multisets. Doubles may differ by rounding, and NaN equals NaN."""
    if isinstance(expected, DataFrame):
        expected = collect_sorted_tuples(expected)
    found = collect_sorted_tuples(actual)
    wanted = sorted(expected, key=_sort_key)
    for one, other in zip(found, wanted):
        assert len(one) == len(other) and all(
            map(_same_value, one, other)
        ), f"{one} != {other}"
    assert len(found) == len(wanted), f"{len(found)} rows instead of {len(wanted)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert actual.columns == columns, f"{actual.columns} != {columns}"
    assert_same_rows(actual, rows)


def assert_matches_distribution(values: Iterable, weights: Mapping | Iterable) -> None:
    """Every value is an allowed one, and occurs within five standard deviations of its share."""
    weights = weights if isinstance(weights, Mapping) else dict.fromkeys(weights, 1)
    counts = Counter(values)
    assert set(counts) <= set(weights), set(counts) - set(weights)
    for value, weight in weights.items():
        share = weight / sum(weights.values())
        expected = counts.total() * share
        assert abs(counts[value] - expected) <= 5 * math.sqrt(
            expected * (1 - share)
        ), value


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Change session settings for a block."""
    before = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def get_final_plan(rows: DataFrame) -> str:
    """The physical plan as adaptive execution ran it."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """How many bytes the Spark jobs that `job` starts write to shuffles."""
    return sum(stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, job))


def measure_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """How many rows the Spark jobs that `job` starts read from files."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, job))


def measure_rows_written(spark: SparkSession, job: Callable[[], object]) -> int:
    """How many rows the Spark jobs that `job` starts write to files."""
    return sum(stage.outputRecords() for stage in _run_and_get_stages(spark, job))


def _run_and_get_stages(spark: SparkSession, job: Callable[[], object]) -> list:
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        job()
    finally:
        context.removeJobTag(tag)
    core = context._jsc.sc()
    tracker = context.statusTracker()
    core.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, core.statusTracker().getJobIdsForTag(tag))
    stages = {
        stage for one in jobs for stage in one.stageIds if tracker.getStageInfo(stage)
    }
    return [core.statusStore().lastStageAttempt(stage) for stage in stages]


def make_incompressible_text(number: int) -> str:
    """A made-up text of `BULK` characters that a shuffle can't compress."""
    return random.Random(number).randbytes(LARGE_TEXT_LENGTH // 2).hex()


@contextmanager
def stopping_after_write(number: int = 1) -> Iterator[None]:
    """Interrupt a job as soon as it has made that many changes to the lake's daily tables."""
    finished = count(1)

    def then_stop(write: Callable) -> Callable:
        def write_and_stop(table: DailyTable, *arguments, **options):
            write(table, *arguments, **options)
            if "/_" not in table.path and next(finished) >= number:
                raise InterruptedError("stopped by the test")

        return write_and_stop

    writes = (
        DailyTable.append,
        DailyTable.append_once,
        DailyTable.replace,
        DailyTable.rewrite,
    )
    with mock.patch.multiple(
        DailyTable, **{write.__name__: then_stop(write) for write in writes}
    ):
        yield


@contextmanager
def unreadable(*folders: Path | str) -> Iterator[None]:
    """Fill the stored files with made-up bytes for a block, so that opening any of them fails."""
    contents = {
        file: file.read_bytes()
        for folder in folders
        for file in list_part_files(folder)
    }
    assert contents
    for file, content in contents.items():
        file.write_bytes(b"?" * len(content))
    yield
    for file, content in contents.items():
        file.write_bytes(content)


def append_raw_rows(lake: Lake, dataset: Dataset, *rows: dict) -> None:
    """Append raw rows to a lake."""
    lake.bronze(dataset).append(make_df(lake.spark, dataset, rows))
