"""Change the number or capacities of a table's shards with minimal data movement.

A shard is a list of Parquet files. Resharding is modeled as a minimum-cost flow from the old shards
to the new capacities, with one block per file: leaving a block in place is free, and moving it
costs its size in bytes. Only files that lose rows are reread and rewritten, without a shuffle. The
new layout references all other files in place, and the old layout remains valid. The driver holds
one record per file, as it does for any Spark scan.

A row's size is the UTF-8 byte length of its text plus 1, so null or empty text has size 1. Rows are
never split, regardless of size. They are identified by file path and row index, so nulls, ties and
duplicates are preserved. All columns are preserved whatever their names, including partition
columns that exist only in directory names. An empty table produces shards with no files.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import starmap
from typing import Literal, NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake.llm.columns import quoted, unique_column_name, utf8
from cartlake.llm.min_cost_flow import Arc, min_cost_flow
from cartlake.operators.joins import union_all
from cartlake.operators.ordered import sort_within_groups, running_sum

# File metadata tables up to this size use a broadcast join; larger ones use a shuffle join.
MAX_BROADCAST_BYTES = 128 << 20

SizeUnit = Literal["rows", "bytes"]


class Block(NamedTuple):
    """Metadata for one file in a shard. `path` is a URI."""

    shard: int
    path: str
    rows: int
    bytes: int


class Transfer(NamedTuple):
    """A range `[start, end)` of a file, in rows or bytes, to move to `shard`."""

    path: str
    start: int
    end: int
    shard: int


@dataclass(frozen=True)
class ShardedTable:
    """A sharded table. `like` provides the schema; the `text` column determines row size."""

    like: DataFrame
    blocks: Sequence[Block]
    text: str = "text"

    @classmethod
    def of_files(cls, df: DataFrame, text_col: str = "text") -> ShardedTable:
        """Create one shard per file of a Parquet table, numbered in path order."""
        blocks = [
            Block(shard, *stats)
            for shard, stats in enumerate(_collect_file_stats(df, text_col))
        ]
        return cls(df, blocks, text_col)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, text_col: str = "text"
    ) -> ShardedTable:
        """Load the layout that `reshard` wrote to `folder`."""
        blocks = [
            Block(*row) for row in spark.read.parquet(f"{folder}/manifest").collect()
        ]
        return cls(spark.read.parquet(f"{folder}/schema"), sorted(blocks), text_col)

    def loads(self, unit: SizeUnit) -> Counter:
        """Return the size of each shard in rows or bytes."""
        shard_sizes = Counter()
        for block in self.blocks:
            shard_sizes[block.shard] += getattr(block, unit)
        return shard_sizes

    def even_capacities(self, num_shards: int, unit: SizeUnit) -> list[int]:
        """Return `num_shards` capacities that sum to the table size and differ by at most 1."""
        base_capacity, remainder = divmod(self.loads(unit).total(), num_shards)
        return [base_capacity + (shard < remainder) for shard in range(num_shards)]

    def read(self) -> DataFrame:
        """Return each `row` as a struct, with its `size`, `shard` and 0-based in-shard `slot`."""
        row_counts, file_offsets = Counter(), []
        for block in sorted(self.blocks):
            file_offsets.append((block.path, block.shard, row_counts[block.shard]))
            row_counts[block.shard] += block.rows
        offsets_df = self._table(
            file_offsets, "path string, shard int, first_slot long"
        )
        rows_df = self._scan(self.blocks).join(offsets_df, "path", "left")
        slot = F.col("first_slot") + F.col("row_index")
        return rows_df.select("shard", slot.alias("slot"), "size", "row")

    def reshard(
        self, capacities: Sequence[int], unit: SizeUnit, folder: str
    ) -> ShardedTable:
        """Reshard to `capacities`, writing the changed files and the layout to a new `folder`.

        Row capacities are met exactly. With byte capacities, each row is assigned by its midpoint,
        so a shard may be off by half a row per split point.
        """
        transfers = plan_transfers(self.blocks, capacities, unit)
        affected_paths = {transfer.path for transfer in transfers}
        blocks = [block for block in self.blocks if block.path not in affected_paths]
        if transfers:
            blocks += self._rewrite(transfers, unit, f"{folder}/files")
        self.like.limit(0).write.parquet(f"{folder}/schema")
        manifest_df = self._table(
            blocks, "shard int, path string, rows long, bytes long"
        )
        manifest_df.write.parquet(f"{folder}/manifest")
        return replace(self, blocks=sorted(blocks))

    def _rewrite(
        self, transfers: Sequence[Transfer], unit: SizeUnit, folder: str
    ) -> list[Block]:
        affected_paths = {transfer.path for transfer in transfers}
        affected_blocks = [
            block for block in self.blocks if block.path in affected_paths
        ]
        rows_df = self._scan(affected_blocks)
        position = F.col("row_index")
        if unit == "bytes":
            transfers = self._in_rows(transfers, rows_df)
        source_shards_df = self._table(
            [(b.path, b.shard) for b in affected_blocks], "path string, home int"
        )
        transfers_df = self._table(
            transfers, "file string, start long, end long, shard int"
        )
        assigned_df = rows_df.join(source_shards_df, "path").join(
            transfers_df, _is_within_transfer(position), "left"
        )
        shard_col = unique_column_name(self.like, "shard")
        assigned_df = assigned_df.select(
            "row.*", F.coalesce("shard", "home").alias(shard_col)
        )
        assigned_df.write.partitionBy(shard_col).parquet(folder)
        file_stats = _collect_file_stats(
            self.like.sparkSession.read.parquet(folder), self.text
        )
        return [
            Block(int(re.findall(r"=(\d+)/", stats[0])[-1]), *stats)
            for stats in file_stats
        ]

    def _in_rows(
        self, transfers: Sequence[Transfer], rows_df: DataFrame
    ) -> list[Transfer]:
        """Convert byte ranges to row ranges, assigning each row by its midpoint."""
        sorted_sizes = sort_within_groups(
            rows_df.select("path", "row_index", "size"), ["path"], ["row_index"]
        )
        midpoint = F.col("upto") - F.col("size") / 2
        transfers_df = self._table(
            transfers, "file string, start long, end long, shard int"
        )
        transfer_rows = sorted_sizes.measure(upto=running_sum("size")).rows()
        transfer_rows = transfer_rows.join(
            transfers_df, _is_within_transfer(midpoint)
        ).groupBy("path", "shard")
        bounds = transfer_rows.agg(F.min("row_index"), F.max("row_index") + 1).collect()
        return [Transfer(path, start, end, shard) for path, shard, start, end in bounds]

    def _scan(self, blocks: Sequence[Block]) -> DataFrame:
        columns = self.like.columns
        paths_by_root = defaultdict(list)
        for path in (unquote(block.path) for block in blocks):
            paths_by_root[_find_partition_root(path, columns)].append(
                _escape_glob(path)
            )

        def read_files(root: str | None, paths: list[str]) -> DataFrame:
            reader = self.like.sparkSession.read.schema(self.like.schema)
            df = (reader.option("basePath", root) if root else reader).parquet(*paths)
            return _with_row_locations(df, self.text, columns)

        return (
            union_all(starmap(read_files, paths_by_root.items()))
            if paths_by_root
            else read_files(None, [])
        )

    def _table(self, rows: Iterable[tuple], schema: str) -> DataFrame:
        spark_schema = StructType.fromDDL(schema)
        records = [dict(zip(spark_schema.names, row)) for row in rows]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
        df = self.like.sparkSession.createDataFrame(arrow_table, spark_schema)
        return F.broadcast(df) if arrow_table.nbytes <= MAX_BROADCAST_BYTES else df


def plan_transfers(
    blocks: Sequence[Block], capacities: Sequence[int], unit: SizeUnit
) -> list[Transfer]:
    """Return the transfers that fit `blocks` into `capacities` while moving the fewest bytes.

    The cost of a partial block is based on its average row size. All transfers pass through one hub
    node, so the network needs one arc per block and a few per shard rather than one per pair.
    """
    shard_sizes = Counter()
    outbound_arcs = []
    for block in blocks:
        block_size = getattr(block, unit)
        shard_sizes[block.shard] += block_size
        outbound_arcs.append(
            Arc(block.shard, "moving", block_size, round(block.bytes / block_size))
        )
    if shard_sizes.total() > sum(capacities):
        raise ValueError(
            f"{shard_sizes.total()} {unit} don't fit into capacities of {sum(capacities)}"
        )
    inbound_arcs = [
        Arc("moving", shard, capacity) for shard, capacity in enumerate(capacities)
    ]
    source_arcs = [Arc("old", shard, size) for shard, size in shard_sizes.items()]
    sink_arcs = [
        Arc(shard, "new", capacity) for shard, capacity in enumerate(capacities)
    ]
    flows = min_cost_flow(
        [*outbound_arcs, *inbound_arcs, *source_arcs, *sink_arcs], "old", "new"
    )

    targets = deque(
        [arc.head, flow]
        for arc, flow in zip(inbound_arcs, flows[len(blocks) :])
        if flow
    )
    transfers = []
    for block, arc, flow in zip(blocks, outbound_arcs, flows):
        start = arc.capacity - flow
        while start < arc.capacity:
            shard, demand = targets.popleft()
            end = min(start + demand, arc.capacity)
            transfers.append(Transfer(block.path, start, end, shard))
            if end - start < demand:
                targets.appendleft([shard, demand - (end - start)])
            start = end
    return transfers


def _is_within_transfer(position: Column) -> Column:
    in_range = (position >= F.col("start")) & (position < F.col("end"))
    return (F.col("path") == F.col("file")) & in_range


def _find_partition_root(path: str, columns: Sequence[str]) -> str | None:
    """Return the base path for partition discovery, or None if no partition key is in `columns`."""
    root = path.rpartition("/")[0]
    partition_cols = set()
    while partition_match := re.fullmatch(r"(.*)/([^/=]+)=[^/]*", root):
        root = partition_match[1]
        partition_cols.add(unquote(partition_match[2]))
    return None if partition_cols.isdisjoint(columns) else root


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _with_row_locations(
    df: DataFrame, text_col: str, columns: Sequence[str]
) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    size = F.length(utf8(text_col)).cast("long") + 1
    row = F.struct(*map(quoted, columns))
    rows_df = df.select(metadata["file_path"], metadata["row_index"], size, row)
    return rows_df.toDF("path", "row_index", "size", "row")


def _collect_file_stats(df: DataFrame, text_col: str) -> list[tuple[str, int, int]]:
    """Return the path, row count and total row size in bytes of each non-empty file."""
    rows_by_file = _with_row_locations(df, text_col, [text_col]).groupBy("path")
    return sorted(rows_by_file.agg(F.count("*"), F.sum("size")).collect())
