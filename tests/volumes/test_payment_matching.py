"""Matching shuffles payments to store them, join them to orders and select the first per order."""

from cartlake.datasets import ORDERS, PAYMENTS
from cartlake.streaming.payments import matches_table, start_matching
from cartlake.streaming.runner import Inbox, await_stream
from tests.support import (
    LARGE_TEXT_LENGTH,
    assert_same_rows,
    timestamp_at,
    make_incompressible_text,
    write_stream_input,
    make_row,
    measure_shuffle_bytes,
)


def test_payments_are_shuffled_three_times_and_replays_are_deduplicated(
    spark, lake, tmp_path
):
    payments = [
        make_row(
            PAYMENTS, make_incompressible_text(n), timestamp_at(0, 1), order_id=f"o{n}"
        )
        for n in range(200)
    ]
    write_stream_input(
        tmp_path / "inbox", ORDERS, [make_row(ORDERS, f"o{n}") for n in range(200)]
    )
    write_stream_input(tmp_path / "inbox", PAYMENTS, [*payments, payments[0]])
    landing_zone = Inbox(str(tmp_path / "inbox"))
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: await_stream(start_matching(lake, landing_zone))
        )
        < 700 * LARGE_TEXT_LENGTH
    )
    matches_df = matches_table(lake).read().select("order_id", "payment_id")
    assert_same_rows(
        matches_df, [(row["order_id"], row["payment_id"]) for row in payments]
    )
