"""Test the min-cost flow solver against brute force and check that resharding preserves data."""

from collections import Counter
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import sql
from cartlake.llm.min_cost_flow import Arc, min_cost_flow
from cartlake.llm.queries import document_shards
from cartlake.llm.resharding import Block, ShardedTable, Transfer, plan_transfers
from tests.llm.corpora import CONFLICTING_COLUMNS, documents
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    collect_dicts,
    collect_sorted_tuples,
)

NODE_STRATEGY = st.integers(0, 3)


def write_files(spark, table_dir, rows_by_file: list[list[tuple]]) -> ShardedTable:
    table_dir.mkdir()
    for file_index, rows in enumerate(rows_by_file):
        columns = {"doc_id": pa.array([row[0] for row in rows], pa.int64())}
        columns["text"] = pa.array([row[1] for row in rows], pa.string())
        columns |= {
            name: pa.repeat(name, len(rows))
            for name in (*CONFLICTING_COLUMNS, "_metadata")
        }
        pq.write_table(
            pa.table(columns),
            table_dir / f"{file_index:02d} [x]%41.parquet",
            row_group_size=7,
        )
    return ShardedTable.of_files(spark.read.parquet(str(table_dir)))


def assert_contiguous(df) -> Counter:
    positions = collect_sorted_tuples(df, "shard", "slot")
    counts = Counter(shard for shard, _ in positions)
    assert set(positions) == {
        (shard, slot) for shard, n in counts.items() for slot in range(n)
    }
    return counts


@settings(deadline=None)
@given(
    st.lists(
        st.builds(
            Arc, NODE_STRATEGY, NODE_STRATEGY, st.integers(0, 2), st.integers(0, 5)
        ),
        max_size=7,
    )
)
def test_finds_min_cost_max_flow(arcs):
    def score_flows(flows):
        net_inflow = Counter()
        for arc, flow in zip(arcs, flows):
            net_inflow[arc.head] += flow
            net_inflow[arc.tail] -= flow
        cost = sum(arc.cost * flow for arc, flow in zip(arcs, flows))
        return bool(net_inflow[1] or net_inflow[2]), -net_inflow[3], cost

    best_score = min(
        map(score_flows, product(*(range(arc.capacity + 1) for arc in arcs)))
    )
    assert score_flows(min_cost_flow(arcs, 0, 3)) == best_score


def test_reroutes_flow_through_residual_arcs():
    arcs = [
        Arc(0, 1, 1, 1),
        Arc(1, 2, 1, 1),
        Arc(2, 3, 1, 1),
        Arc(0, 2, 1, 5),
        Arc(1, 3, 1, 5),
    ]
    assert min_cost_flow(arcs, 0, 3) == [1, 0, 1, 1, 1]


def test_transfers_only_excess_rows_smallest_first():
    blocks = [
        Block(0, "large", 10, 9000),
        Block(0, "small", 4, 40),
        Block(0, "middle", 10, 500),
    ]
    blocks.append(Block(1, "other", 5, 50))
    assert plan_transfers(blocks, [18, 6, 5], "rows") == [
        Transfer("small", 0, 1, 1),
        Transfer("small", 1, 4, 2),
        Transfer("middle", 8, 10, 2),
    ]
    assert plan_transfers(blocks, [30, 30, 30], "rows") == []
    with pytest.raises(ValueError, match="don't fit"):
        plan_transfers(blocks, [28], "rows")


def test_splits_corpus_into_eight_balanced_shards(spark, shop_dir):
    shards_df = document_shards(spark, shop_dir)
    counts = assert_contiguous(shards_df)
    assert (
        sorted(counts) == list(range(8))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    assert_matches_sql(shards_df.select("doc_id", "size"), shop_dir, sql.DOCUMENT_SIZES)


def test_changing_shard_count_preserves_edge_case_rows_and_reuses_unchanged_files(
    spark, tmp_path
):
    edge_case_rows = [(None, None), (1, ""), (1, ""), (2, "é" * 500_000)]
    rows_by_file = [
        [(n, "a") for n in range(5)],
        edge_case_rows * 8,
        [],
        [(n, "b") for n in range(11)],
    ]
    original = write_files(spark, tmp_path / "old", rows_by_file)
    scaled_down = original.reshard(
        original.even_capacities(2, "rows"), "rows", str(tmp_path / "fewer")
    )
    assert assert_contiguous(scaled_down.read()) == {0: 24, 1: 24}
    assert (
        original.blocks[0] in scaled_down.blocks
        and original.blocks[1] not in scaled_down.blocks
    )

    reloaded = ShardedTable.load(spark, str(tmp_path / "fewer"))
    scaled_up = reloaded.reshard([24, 10, 14], "rows", str(tmp_path / "more"))
    assert assert_contiguous(scaled_up.read()) == {0: 24, 1: 10, 2: 14}
    assert {block for block in scaled_down.blocks if block.shard == 0} < set(
        scaled_up.blocks
    )
    assert_same_rows(scaled_up.read().select("row.*"), original.like)


def test_byte_capacities_are_met_within_one_row(spark, tmp_path):
    rows_by_file = [
        [(n, "x" * (n * 37 % 100)) for n in range(count)] for count in (400, 20)
    ]
    original = write_files(spark, tmp_path / "old", rows_by_file)
    capacities = original.even_capacities(4, "bytes")
    shard_bytes = Counter()
    for row in collect_dicts(
        original.reshard(capacities, "bytes", str(tmp_path / "new")).read()
    ):
        shard_bytes[row["shard"]] += len(row["row"]["text"]) + 1
    assert shard_bytes.total() == sum(capacities)
    assert all(
        abs(shard_bytes[shard] - capacity) <= 100
        for shard, capacity in enumerate(capacities)
    )


def test_empty_input_produces_empty_shards(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "old"))
    original = ShardedTable.of_files(spark.read.parquet(str(tmp_path / "old")))
    resharded = original.reshard(
        original.even_capacities(8, "rows"), "rows", str(tmp_path / "new")
    )
    assert resharded.read().isEmpty()


def test_preserves_partition_columns(spark, tmp_path):
    sources = ["web", "a/b = c%", "007", None]
    rows = [(n, f"text {n}", sources[n % 4], n % 3) for n in range(120)]
    docs_df = make_df(spark, "doc_id long, text string, source string, year int", rows)
    docs_df.coalesce(1).write.partitionBy("source", "year").parquet(
        str(tmp_path / "old")
    )
    table = ShardedTable.of_files(spark.read.parquet(str(tmp_path / "old")))
    for num_shards in (8, 5):
        table.reshard(
            table.even_capacities(num_shards, "rows"),
            "rows",
            str(tmp_path / str(num_shards)),
        )
        table = ShardedTable.load(spark, str(tmp_path / str(num_shards)))
        assert Counter(collect_sorted_tuples(table.read().select("row.*"))) == Counter(
            rows
        )
    assert any("/old/" in block.path for block in table.blocks)
