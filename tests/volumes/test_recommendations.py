"""Recommendations count each product pair once and do not depend on how rows are partitioned."""

import random
from collections import Counter

import pytest

from cartlake.plans.models import recommendations
from tests.support import (
    LARGE_TEXT_LENGTH,
    timestamp_at,
    make_incompressible_text,
    make_df,
    measure_shuffle_bytes,
    collect_sorted_tuples,
)


def test_product_transition_is_shuffled_once_for_both_directions(spark):
    transitions = [(make_incompressible_text(n), f"p{n}", f"q{n}") for n in range(200)]
    transitions = make_df(
        spark,
        "customer_id string, product_id string, previous_product string",
        transitions,
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: recommendations.find_related_products(transitions).collect()
    )
    assert 0 < shuffle_bytes < 300 * LARGE_TEXT_LENGTH


def test_top_scores_match_brute_force_with_small_pages_and_large_accounts(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "COMMON_REACH", 5)
    monkeypatch.setattr(recommendations, "PLACES_PER_PAGE", 2)
    rng = random.Random(1)
    purchase_histories = {
        f"c{n}": rng.sample("abcdefghij", rng.randint(1, 7)) for n in range(60)
    }
    sales_counts = Counter(
        product for history in purchase_histories.values() for product in history
    )
    pair_counts = Counter(
        pair
        for history in purchase_histories.values()
        for pair in zip(history, history[1:])
    )
    pair_counts += Counter(
        {(b, a): buyer_count for (a, b), buyer_count in pair_counts.items()}
    )
    smoothed_totals = {
        a: sum(pair_counts[a, b] for b in sales_counts) + recommendations.SMOOTHING
        for a in sales_counts
    }
    expected = []
    for _, history in sorted(purchase_histories.items()):
        lifts = {
            b: max(0, *((pair_counts[a, b] - 1) / smoothed_totals[a] for a in history))
            for b in sales_counts
        }
        scores = [
            sales_counts[b] / sales_counts.total() + lifts[b]
            for b in sales_counts
            if b not in history
        ]
        expected += sorted(scores, reverse=True)[:2]

    rows = [
        (n, timestamp_at(0, n), customer_id, product_id)
        for customer_id, history in purchase_histories.items()
        for n, product_id in enumerate(history)
    ]
    schema = (
        "order_id int, created_at timestamp_ntz, customer_id string, product_id string"
    )
    candidates_df = recommendations.score_candidates(make_df(spark, schema, rows), 2)
    top_rows = sorted(
        collect_sorted_tuples(
            recommendations.top_n_per_customer(candidates_df, "score", 2)
        )
    )
    assert [row[-1] for row in top_rows] == pytest.approx(expected)
