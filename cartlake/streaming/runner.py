"""Helpers for reading the landing zone and for starting and awaiting streaming queries."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartlake.datasets import Dataset
from cartlake.sources.lake import Lake
from cartlake.sources.storage import Storage
from cartlake.workspace import short_lived_results

PROGRESS_INTERVAL_SECONDS = 10

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Inbox:
    """A directory where raw Parquet files arrive, under `<folder>/<dataset>`.

    Files must appear atomically, e.g. via rename. If `poll` is set, e.g. to `"1 minute"`, a stream
    keeps running with that trigger interval. Otherwise it processes the available files and stops.
    """

    folder: str
    files_per_batch: int = 1000
    poll: str | None = None

    def stream(self, spark: SparkSession, dataset: Dataset) -> DataFrame:
        reader = spark.readStream.schema(dataset.schema)
        reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(f"{self.folder}/{dataset.name}")


def create_checkpointed_writer(
    df: DataFrame, lake: Lake, inbox: Inbox, name: str
) -> DataStreamWriter:
    """Create a stream writer that checkpoints to the lake, so a restart resumes where it stopped."""
    trigger = {"processingTime": inbox.poll} if inbox.poll else {"availableNow": True}
    return df.writeStream.option(
        "checkpointLocation", _checkpoint_path(lake, name)
    ).trigger(**trigger)


def get_stream_id(lake: Lake, name: str) -> str:
    """Return a started stream's query ID, which is stable across restarts from the same checkpoint."""
    metadata_path = f"{_checkpoint_path(lake, name)}/metadata"
    return json.loads(Storage(lake.spark, metadata_path).read_text(metadata_path))["id"]


def start_foreach_batch(
    df: DataFrame,
    lake: Lake,
    inbox: Inbox,
    name: str,
    process_batch: Callable[[Lake, DataFrame], None],
) -> StreamingQuery:
    """Start a stream that calls `process_batch` on each batch, replaying the last after a failure."""

    def handle_batch(batch_df: DataFrame, _: int) -> None:
        with short_lived_results(lake.spark):
            process_batch(lake, batch_df)

    return (
        create_checkpointed_writer(df, lake, inbox, name)
        .foreachBatch(handle_batch)
        .start()
    )


def await_stream(query: StreamingQuery) -> dict[int, int]:
    """Wait for a stream to terminate, logging and returning the input row count per batch ID.

    For ingestion, this is the number of rows ingested. A job that rescans its batch counts the rows again.
    """
    row_counts: dict[int, int] = {}
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(PROGRESS_INTERVAL_SECONDS)
        for progress in query.recentProgress:
            if progress.numInputRows and progress.batchId not in row_counts:
                row_counts[progress.batchId] = progress.numInputRows
                log.info(
                    "Batch %d read %d rows", progress.batchId, progress.numInputRows
                )
    return row_counts


def _checkpoint_path(lake: Lake, name: str) -> str:
    return lake.path(f"checkpoints/{name}")
