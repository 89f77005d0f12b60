"""Data lake directory layout and access to its tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake.datasets import DATASETS, LONG, TEXT, Dataset, build_schema
from cartlake.functions import ColumnOrName
from cartlake.sources.daily import (
    DailySource,
    DailyTable,
    UnpartitionedTable,
    MissingPartitionError,
)
from cartlake.sources.dated_files import RawTable
from cartlake.sources.keyed import KeyedTable
from cartlake.sources.storage import Storage
from cartlake.vocabulary import DEFAULT_VOCABULARY, StoredVocabulary, Vocabulary
from cartlake.workspace import compressed_writer, new_scratch_path

VOCABULARY_SCHEMA = build_schema(
    term_id=LONG, field_name=TEXT, term=TEXT, parent_term=TEXT
)


class Lake:
    """The tables under `root`: `bronze/<dataset>`, `silver/<dataset>` and derived tables.

    Jobs read the raw feeds and the vocabulary from `data_dir`, which defaults to `root`. It may be
    another lake, or a directory of exports named `bronze_<dataset>.parquet`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        data_dir: str | None = None,
        vocabulary: Vocabulary | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.data_dir = str(data_dir or root).rstrip("/")
        self._vocabulary = vocabulary
        self._feeds: dict[Dataset, DailySource] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, data_dir: str) -> Lake:
        """Create a lake in the shared scratch directory to run jobs without changing `data_dir`."""
        return cls(spark, new_scratch_path(spark, "lake"), data_dir)

    def path(self, name: str) -> str:
        """Return a table's path, rejecting names that could resolve to the root or outside it."""
        if not re.fullmatch(r"\w+(/\w+)*", name):
            raise ValueError(f"{name!r} is not a table name")
        return f"{self.root}/{name}"

    def table(
        self, name: str, schema: StructType, day_column: str = "partition_date"
    ) -> DailyTable:
        return DailyTable(self.spark, self.path(name), schema, day_column)

    def keyed_table(
        self,
        name: str,
        schema: StructType,
        day_column: str,
        keys: Sequence[str],
        index: ColumnOrName | None = None,
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, day_column, keys, index)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the unpartitioned table `name` with `df` and read it back."""
        compressed_writer(df).mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def bronze(self, dataset: Dataset) -> RawTable:
        return RawTable(self.spark, self.path(f"bronze/{dataset.name}"), dataset)

    def silver(self, dataset: Dataset) -> DailyTable:
        return self.table(f"silver/{dataset.name}", dataset.clean_schema)

    def feed(self, dataset: Dataset) -> DailySource:
        """Return the raw input source for `dataset`, opening it on first use."""
        if dataset not in self._feeds:
            self._feeds[dataset] = open_feed(self.spark, self.data_dir, dataset)
        return self._feeds[dataset]

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return self._vocabulary or read_vocabulary(self.spark, self.data_dir)


def read_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """The terms of `vocabulary.parquet`, or the built-in ones if there is no such table."""
    path = f"{data_dir}/vocabulary.parquet"
    if not Storage(spark, path).exists(path):
        return DEFAULT_VOCABULARY
    return StoredVocabulary(spark.read.schema(VOCABULARY_SCHEMA).parquet(path))


def open_feed(spark: SparkSession, data_dir: str, dataset: Dataset) -> DailySource:
    """Open a feed from its export if one exists, otherwise from partitions and dated files."""
    export_path = f"{data_dir}/bronze_{dataset.name}.parquet"
    if Storage(spark, export_path).exists(export_path):
        return UnpartitionedTable(spark, export_path, dataset.schema)
    return Lake(spark, data_dir).bronze(dataset)


def read_feed(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read all raw rows of a feed from a lake or a directory of exports."""
    feed = open_feed(spark, data_dir, dataset)
    if isinstance(feed, DailyTable) and not feed.days():
        raise MissingPartitionError(f"{data_dir} holds no {dataset.name}")
    return feed.read()


def read_feeds(
    spark: SparkSession, data_dir: str, *datasets: Dataset
) -> list[DataFrame]:
    """Read several raw feeds and return them in the requested order."""
    return [read_feed(spark, data_dir, dataset) for dataset in datasets]


def read_feed_map(spark: SparkSession, data_dir: str) -> dict[Dataset, DataFrame]:
    """Read all five raw feeds into a dict keyed by dataset."""
    return {dataset: read_feed(spark, data_dir, dataset) for dataset in DATASETS}
