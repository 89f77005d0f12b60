"""Sessionization needs one shuffle, except for skewed customers whose orders must be split up."""

from cartlake.streaming import sessions
from tests.support import (
    LARGE_TEXT_LENGTH,
    assert_same_rows,
    timestamp_at,
    make_incompressible_text,
    make_df,
    measure_shuffle_bytes,
)

SCHEMA = "customer_id string, created_at timestamp_ntz, product_id string"


def test_non_skewed_customers_are_shuffled_once(spark):
    orders_df = make_df(
        spark,
        SCHEMA,
        [(f"c{n}", timestamp_at(0), make_incompressible_text(n)) for n in range(200)],
    )
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: sessions.sessionize_orders(orders_df).collect()
        )
        < 300 * LARGE_TEXT_LENGTH
    )


def test_skewed_and_non_skewed_customers_use_same_session_gap(spark, monkeypatch):
    monkeypatch.setattr(sessions, "ORDERS_PER_WINDOW", 3)
    start = timestamp_at(0)
    within_gap = timestamp_at(0, minutes=30)
    beyond_gap = timestamp_at(0, minutes=60, micros=1)
    orders = [
        (customer_id, created_at, "p1")
        for customer_id in ("a", "b", "b")
        for created_at in (start, within_gap, beyond_gap)
    ]
    expected = [("a", start, within_gap, 2, 1), ("a", beyond_gap, beyond_gap, 1, 1)]
    expected += [("b", start, within_gap, 4, 1), ("b", beyond_gap, beyond_gap, 2, 1)]
    assert_same_rows(
        sessions.sessionize_orders(make_df(spark, SCHEMA, orders)), expected
    )
