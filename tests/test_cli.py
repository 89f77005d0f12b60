from pathlib import Path

import pytest

from cartlake import cli
from cartlake.datasets import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS
from cartlake.plans.incremental.orders import current_table
from cartlake.sources.lake import Lake
from cartlake.streaming.layers import catalog_table
from tests.support import (
    assert_same_rows,
    timestamp_at,
    write_stream_input,
    append_raw_rows,
    make_row,
    collect_sorted_tuples,
)


@pytest.fixture
def run(spark, lake, capsys, monkeypatch):
    """Provide a helper that runs a CLI command in the test Spark session and returns its output."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(command, root=lake.root, status=0):
        assert cli.main(["--lake", str(root), *command.split()]) == status
        return "".join(capsys.readouterr())

    return run_command


def test_two_day_pipeline_end_to_end(spark, lake, run, tmp_path):
    assert "orders 2024-03-04: 300 raw, 300 clean" in run(
        "day --date 2024-03-04 --orders 300"
    )
    for total in (40, 80):
        assert run("generate orders --date 2024-03-05 --rows 40").endswith(
            f": {total} rows\n"
        )
    assert run("generate payments --date 2024-03-05").endswith(": 80 rows\n")
    assert run("generate returns --date 2024-03-05 --rate 0").endswith(": 0 rows\n")
    assert run("compact --datasets orders") == "orders: 1 days compacted\n"
    assert run("clean --datasets orders") == "orders 2024-03-05: 80 raw, 80 clean\n"
    assert len(run("backfill").splitlines()) == 2
    assert run("quarantine --datasets orders") == run("release") == ""
    assert run("update current_orders") == "380 inserted, 0 updated, 0 deleted\n"
    assert "net_amount" in run("build order_fact")
    run(f"report orphan_references --out {tmp_path}/orphans")
    assert spark.read.parquet(f"{tmp_path}/orphans").count() == 0
    assert lake.silver(ORDERS).read().select("order_id").distinct().count() == 380


def test_seed_refresh_and_erase_customer(lake, run):
    run("seed 2024-03-04 2024-03-05 --customers 1 --products 2 --orders 20")
    assert "orders insert: 40 rows" in run("refresh")
    output = run(f"erase {lake.bronze(CUSTOMERS).read_latest().first().customer_id}")
    assert "silver/orders: 1 days rewritten" in output
    assert lake.silver(ORDERS).read().where("customer_name IS NULL").count() == 20


def test_export_import_round_trips_feed_via_daily_files(spark, lake, run, tmp_path):
    assert run("generate customers --date 2024-03-04").endswith(": 1000 rows\n")
    run(f"export customers {tmp_path}/files")
    assert Path(tmp_path, "files", "2024-03-04.parquet").is_file()
    assert (
        run(f"import customers {tmp_path}/files", tmp_path / "copy")
        == "1 days imported\n"
    )
    target_lake = Lake(spark, str(tmp_path / "copy"))
    assert_same_rows(
        target_lake.bronze(CUSTOMERS).read(), lake.bronze(CUSTOMERS).read()
    )


def test_streams_process_available_data_and_terminate(lake, run, tmp_path):
    write_stream_input(tmp_path / "inbox", PAYMENTS, [make_row(PAYMENTS, "y1")])
    write_stream_input(tmp_path / "inbox", PRODUCTS, [make_row(PRODUCTS, "p1")])
    run(f"ingest payments --inbox {tmp_path}/inbox")
    run(f"stream catalog --inbox {tmp_path}/inbox")
    assert run("clean --datasets payments") == "payments 2024-03-04: 1 raw, 1 clean\n"
    assert collect_sorted_tuples(catalog_table(lake).read(), "product_id") == [("p1",)]


def test_compacted_keyed_table_matches_direct_parquet_read(spark, lake, run):
    for day_offset, status in enumerate(["Placed", "Shipped"]):
        append_raw_rows(
            lake,
            ORDERS,
            make_row(ORDERS, "o1", timestamp_at(day_offset), order_status=status),
        )
        run("update current_orders")
    table = current_table(lake)
    assert spark.read.parquet(table.path).count() == 3
    assert run("compact --keyed").endswith("current/orders: 1 days compacted\n")
    for df in (table.read(), spark.read.parquet(table.path)):
        assert collect_sorted_tuples(df, "order_id", "order_status") == [
            ("o1", "Shipped")
        ]
    assert run("compact --keyed").endswith("current/orders: 0 days compacted\n")
    append_raw_rows(
        lake, ORDERS, make_row(ORDERS, "o1", timestamp_at(2), order_status="Delivered")
    )
    assert run("update current_orders") == "0 inserted, 1 updated, 0 deleted\n"
    assert collect_sorted_tuples(table.read(), "order_status") == [("Delivered",)]


def test_missing_input_exits_with_error_message(run):
    assert "bronze/customers has no daily partition" in run("generate orders", status=1)
