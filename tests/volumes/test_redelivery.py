"""Rows that come back after an erasure are erased without shuffling their days."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartlake.datasets import ORDERS
from cartlake.plans.customers.erasure import erase_customers, erase_reingested_customers
from cartlake.sources.compaction import find_fragmented_days
from cartlake.sources.daily import as_they_lie
from cartlake.sources.storage import Storage
from tests.support import (
    LARGE_TEXT_LENGTH,
    timestamp_at,
    make_incompressible_text,
    day,
    append_raw_rows,
    make_row,
    measure_shuffle_bytes,
    collect_sorted_tuples,
    measure_rows_written,
)


def test_redelivered_days_are_not_shuffled(spark, lake):
    erase_customers(lake, "c2", "c3")
    others = [
        make_row(ORDERS, f"o{n}", timestamp_at(n % 2), city=make_incompressible_text(n))
        for n in range(200)
    ]
    back = [
        make_row(ORDERS, f"s{n}", timestamp_at(n), customer_id=f"c{n + 2}", city="Pune")
        for n in range(2)
    ]
    append_raw_rows(lake, ORDERS, *others, *back)
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: erase_reingested_customers(lake))
        < 50 * LARGE_TEXT_LENGTH
    )
    stored = lake.bronze(ORDERS).read()
    assert stored.count() == 202
    assert collect_sorted_tuples(stored.where("city IS NULL"), "order_id") == [
        ("s0",),
        ("s1",),
    ]


def test_redelivered_days_are_written_once_and_get_no_further_file(spark, lake):
    erase_customers(lake, "c2")
    others = [
        make_row(ORDERS, f"o{n}", timestamp_at(n % 3), city="Agra") for n in range(30)
    ]
    back = [
        make_row(ORDERS, f"s{n}", timestamp_at(n), customer_id="c2", city="Pune")
        for n in range(2)
    ]
    append_raw_rows(lake, ORDERS, *others, *back)
    table = lake.bronze(ORDERS)
    before = table.versions()
    # Two days of eleven rows, and the one id to erase.
    assert (
        measure_rows_written(spark, lambda: erase_reingested_customers(lake))
        == 2 * 11 + 1
    )
    assert (
        collect_sorted_tuples(table.read(), "city") == [("Agra",)] * 30 + [(None,)] * 2
    )
    assert [held for held, now in table.versions().items() if now == before[held]] == [
        day(2)
    ]
    assert find_fragmented_days(table) == {}


@pytest.mark.parametrize("moves", range(7))
def test_moved_files_replace_their_days_whole_wherever_that_stops(
    spark, lake, monkeypatch, moves
):
    append_raw_rows(
        lake, ORDERS, *(make_row(ORDERS, f"a{n}", timestamp_at(n)) for n in range(4))
    )
    append_raw_rows(
        lake, ORDERS, *(make_row(ORDERS, f"b{n}", timestamp_at(n)) for n in range(2))
    )
    table, done = lake.bronze(ORDERS), []
    changed = table.read().withColumn("quantity", F.lit(2))
    parts = [changed.where(f"order_id IN ('{x}0', '{x}1', '{x}3')") for x in "ab"]
    rewritten = [("a0", 2), ("a1", 2), ("a3", 1), ("b0", 2), ("b1", 2)]
    expected = (
        rewritten
        if moves
        else collect_sorted_tuples(table.read(), "order_id", "quantity")
    )

    def unless_stopped(move):
        def move_or_stop(*arguments):
            if len(done) == moves:
                raise InterruptedError
            done.append(move(*arguments))

        return move_or_stop

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        for move in (Storage.rename, Storage.replace_content):
            patch.setattr(Storage, move.__name__, unless_stopped(move))
        table.rewrite(
            parts[0].union(parts[1]), [day(0), day(1), day(2)], arrange=as_they_lie
        )
    assert collect_sorted_tuples(table.read(), "order_id", "quantity") == expected
    table.recover()
    assert (
        collect_sorted_tuples(spark.read.parquet(table.path), "order_id", "quantity")
        == expected
    )
    assert collect_sorted_tuples(table.read(), "order_id", "quantity") == expected
    assert table.days() == [day(n) for n in range(4)]


def test_files_are_also_moved_into_a_day_whose_folder_holds_none(lake):
    append_raw_rows(lake, ORDERS, make_row(ORDERS, "o1"))
    table = lake.bronze(ORDERS)
    Path(table.day_path(day(1))).mkdir()
    later = table.read().withColumn("partition_date", F.lit(day(1)))
    table.rewrite(later, [day(0), day(1)], arrange=as_they_lie)
    assert collect_sorted_tuples(table.read(), "order_id", "partition_date") == [
        ("o1", day(1))
    ]
