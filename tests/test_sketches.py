"""Test approximate queries against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from cartlake.datasets import ORDERS
from cartlake.plans.sketches import sql, summaries
from cartlake.sources.lake import Lake
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    make_row,
    run_sql,
    list_part_files,
    collect_sorted_tuples,
    write_feeds,
)


def test_active_buyer_estimates_are_within_two_percent(spark, data_dir):
    _, expected = run_sql(data_dir, sql.ACTIVE_BUYERS)
    actual = collect_sorted_tuples(summaries.approx_active_buyers(spark, data_dir))
    estimates = {day: counts for day, *counts in actual}
    assert estimates == {
        day: pytest.approx(counts, rel=0.02) for day, *counts in expected
    }


def test_days_without_buyers_have_zero_count(spark, tmp_path):
    orders = [
        make_row(ORDERS, "a", timestamp_at(0)),
        make_row(ORDERS, "b", timestamp_at(40), customer_id=" "),
    ]
    buyers = summaries.approx_active_buyers(
        spark, write_feeds(tmp_path, {ORDERS: orders})
    )
    expected = [
        (timestamp_at(n).date(), int(n < 1), int(n < 7), int(n < 28)) for n in range(41)
    ]
    assert_same_rows(buyers, expected)


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    _, groups = run_sql(data_dir, sql.SORTED_ORDER_VALUES)
    amounts_by_group = {(state, category): values for state, category, values in groups}
    actual = collect_sorted_tuples(
        summaries.approx_order_value_quantiles(spark, data_dir)
    )
    assert len(actual) == len(amounts_by_group)
    for state, category, count, *quantiles in actual:
        values = amounts_by_group[state, category]
        assert count == len(values) and quantiles == sorted(quantiles)
        for fraction, value in zip(summaries.VALUE_QUANTILES.values(), quantiles):
            assert value in values
            assert bisect_left(values, value) <= (fraction + 0.001) * count
            assert bisect_right(values, value) >= (fraction - 0.001) * count


def test_hot_keys_match_exact_result_at_one_percent_threshold(spark, data_dir):
    assert_matches_sql(
        summaries.approx_hot_keys(spark, data_dir), data_dir, sql.HOT_KEYS
    )


def test_hot_key_at_threshold_is_detected_across_many_partitions(spark):
    df = spark.range(100_000, numPartitions=16)
    keys = df.selectExpr("if(id % 100 = 0, 'hot', string(id)) AS k")
    assert collect_sorted_tuples(summaries.find_hot_keys(keys, ["k"])) == [
        ("k", "hot", 1000, 100_000)
    ]


def test_reference_screen_flags_only_unknown_orders_with_high_recall(spark, data_dir):
    _, unknown_orders = run_sql(data_dir, sql.UNKNOWN_ORDERS)
    flagged = set(
        collect_sorted_tuples(summaries.approx_reference_screen(spark, data_dir))
    )
    assert (
        flagged <= set(unknown_orders)
        and len(flagged) >= 0.99 * len(unknown_orders) - 1
    )


def test_stored_bloom_filter_uses_under_three_bytes_per_order_row(
    spark, lake, test_data
):
    lake = Lake(spark, lake.root, str(test_data / "sf0.1"))
    summaries.build_order_id_bloom_filter(lake)
    size_bytes = sum(file.stat().st_size for file in list_part_files(lake.root))
    assert size_bytes < 3 * lake.feed(ORDERS).read().count()
