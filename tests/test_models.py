"""Test the models for holdout accuracy and target leakage."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from cartlake.datasets import CUSTOMERS, DATASETS, ORDERS, PAYMENTS, RETURNS
from cartlake.plans.customers import golden
from cartlake.plans.incremental.sql import CUSTOMER_MASTER
from cartlake.plans.models import abuse, forecast, recommendations, risks, segments, sql
from cartlake.plans.sales.paths import product_path_rank
from cartlake.sources.lake import Lake
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    collect_dicts,
    make_row,
    run_sql,
    collect_sorted_tuples,
    write_feeds,
)

LABEL_SQL_BY_MODEL = {
    risks.return_risk_model: sql.RETURN_LABELS,
    risks.payment_failure_model: sql.FAILURE_LABELS,
    risks.repeat_purchase_model: sql.REPEAT_LABELS,
}


@pytest.fixture
def shop(spark, lake, shop_dir):
    return Lake(spark, lake.root, shop_dir)


@pytest.fixture
def shop_rows(shop_dir):
    return {
        d: pq.read_table(f"{shop_dir}/bronze_{d.name}.parquet").to_pylist()
        for d in DATASETS
    }


def filter_recent_rows(rows, days):
    cutoff = max(row["partition_date"] for row in rows) - timedelta(days)
    return [row for row in rows if row["created_at"].date() > cutoff]


def read_model_metrics(lake, model_name):
    return lake.spark.read.parquet(lake.path(f"models/{model_name}/1/quality")).first()


def area_under_roc(labels, scores):
    ranks = pd.Series(scores).rank()
    num_positives = sum(labels)
    u_statistic = ranks[list(labels)].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


@pytest.mark.parametrize("model", LABEL_SQL_BY_MODEL)
def test_classifiers_score_exactly_the_holdout_records(
    spark, data_dir, shop_dir, model
):
    scored_df = model(spark, data_dir)
    assert_same_rows(
        scored_df.drop(scored_df.columns[2]),
        run_sql(data_dir, LABEL_SQL_BY_MODEL[model])[1],
    )
    assert all(0 <= score <= 1 for *_, score in collect_sorted_tuples(scored_df))
    if data_dir == shop_dir:
        _, labels, scores = zip(*collect_sorted_tuples(scored_df))
        assert area_under_roc(labels, scores) >= 0.72


def test_holdout_returns_do_not_leak_into_return_risk_scores(
    spark, shop, shop_rows, tmp_path
):
    scored_rows = collect_sorted_tuples(risks.score_return_risk(shop))
    holdout_ids, labels, scores = zip(*scored_rows)
    reported_auc = read_model_metrics(shop, "return_risk").area_under_roc
    assert reported_auc == pytest.approx(area_under_roc(labels, scores), abs=0.005)
    non_holdout_returns = [
        row for row in shop_rows[RETURNS] if row["order_id"] not in holdout_ids
    ]
    rescored_df = risks.return_risk_model(
        spark, write_feeds(tmp_path, shop_rows | {RETURNS: non_holdout_returns})
    )
    assert [score for *_, score in collect_sorted_tuples(rescored_df)] == pytest.approx(
        scores
    )


def test_payment_score_is_independent_of_own_status_and_later_rows(
    spark, shop_dir, shop_rows, tmp_path
):
    def score_payments(data_dir):
        return dict(
            collect_sorted_tuples(
                risks.payment_failure_model(spark, data_dir).drop("has_failed")
            )
        )

    payments = sorted(shop_rows[PAYMENTS], key=lambda row: row["created_at"])
    rows_per_id = Counter(row["payment_id"] for row in payments)
    relabeled_rows = [
        row
        for row in payments[-300:]
        if rows_per_id[row["payment_id"]] == 1 and row["payment_status"] == "Success"
    ]
    for row in relabeled_rows:
        row["payment_status"] = "Failed"
    before = score_payments(shop_dir)
    after = score_payments(write_feeds(tmp_path, shop_rows))
    unaffected_ids = {
        row["payment_id"]
        for row in payments
        if row["created_at"] <= relabeled_rows[0]["created_at"]
    }
    assert relabeled_rows[0]["payment_id"] in before and before != after
    assert all(
        after[key] == pytest.approx(before[key]) for key in unaffected_ids & set(before)
    )


def test_resent_payments_do_not_change_other_scores_or_leak_previous_status(
    spark, shop_dir, shop_rows, tmp_path
):
    def score_payments(data_dir):
        return dict(
            collect_sorted_tuples(
                risks.payment_failure_model(spark, data_dir).drop("has_failed")
            )
        )

    payments = sorted(shop_rows[PAYMENTS], key=lambda row: row["created_at"])
    rows_per_id = Counter(row["payment_id"] for row in payments)
    failures = [row for row in payments if row["payment_status"] == "Failed"]
    earliest_failures = [
        row for row in failures if rows_per_id[row["payment_id"]] == 1
    ][:50]
    latest_time_fields = {
        name: payments[-1][name] for name in ("created_at", "partition_date")
    }
    shop_rows[PAYMENTS] += [
        row | latest_time_fields | {"payment_status": "Success"}
        for row in earliest_failures
    ]
    before = score_payments(shop_dir)
    after = score_payments(write_feeds(tmp_path / "resent", shop_rows))
    assert len(after) == len(before) + 50
    assert {key: after[key] for key in before} == pytest.approx(before)
    earliest_failures[0]["payment_status"], key = (
        "Success",
        earliest_failures[0]["payment_id"],
    )
    assert score_payments(write_feeds(tmp_path / "flipped", shop_rows))[
        key
    ] == pytest.approx(after[key])


def test_holdout_purchases_do_not_leak_into_repeat_purchase_scores(
    spark, shop_dir, shop_rows, tmp_path
):
    for row in filter_recent_rows(shop_rows[ORDERS], 21):
        row["customer_id"] = None
    for row in filter_recent_rows(shop_rows[CUSTOMERS], 21):
        row["loyalty_level"] = "Platinum"
    before, after = (
        dict(
            collect_sorted_tuples(
                risks.repeat_purchase_model(spark, input_dir).drop("bought_again")
            )
        )
        for input_dir in (shop_dir, write_feeds(tmp_path, shop_rows))
    )
    assert after == pytest.approx(before)


def test_segmentation_has_low_within_cluster_variance_and_saves_model(shop):
    segments_df = segments.segment_buyers(shop)
    assert_same_rows(
        segments_df.drop("segment"), run_sql(shop.data_dir, sql.RFM_METRICS)[1]
    )

    labeled_rfm = np.array(
        [values for _, *values in collect_sorted_tuples(segments_df)], dtype=float
    )
    log_features = np.log1p(labeled_rfm[:, :3])
    labels = labeled_rfm[:, 3].astype(int)
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = np.array(
        [scaled_features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.3 * (
        scaled_features**2
    ).sum()
    scaler, cluster_model = PipelineModel.load(
        shop.path("models/segments/1/model")
    ).stages
    assert list(scaler.mean) == pytest.approx(log_features.mean(axis=0))
    assert np.array(cluster_model.clusterCenters()) == pytest.approx(
        centroids, abs=0.05
    )


def test_recommendations_match_exact_top_ten_and_beat_popularity_baseline(shop):
    history = defaultdict(list)
    holdout = defaultdict(list)
    for customer, product, is_holdout in run_sql(shop.data_dir, sql.PURCHASES_IN_ORDER)[
        1
    ]:
        (holdout if is_holdout else history)[customer].append(product)
    buyer_counts = Counter(
        product for purchases in history.values() for product in set(purchases)
    )
    neighbour_counts = defaultdict(Counter)
    for purchases in history.values():
        for source, target in {*pairwise(purchases), *pairwise(reversed(purchases))}:
            neighbour_counts[source][target] += source != target

    def get_top_ten(scores, purchases):
        return sorted(set(scores) - set(purchases), key=lambda p: (-scores[p], p))[:10]

    expected = {}
    popularity = {
        product: n / buyer_counts.total() for product, n in buyer_counts.items()
    }
    for customer, purchases in history.items():
        scores = dict(popularity)
        for product in set(purchases):
            for neighbour, count in neighbour_counts[product].items():
                confidence = (count - 1) / (neighbour_counts[product].total() + 10)
                scores[neighbour] = max(
                    scores[neighbour], popularity[neighbour] + confidence
                )
        expected[customer] = get_top_ten(scores, purchases)

    expected_rows = [
        (c, rank, p)
        for c, top_products in expected.items()
        for rank, p in enumerate(top_products, start=1)
    ]
    assert_same_rows(recommendations.recommend(shop).drop("score"), expected_rows)
    hits = sum(
        bool({*holdout[c]} & {*top_products}) for c, top_products in expected.items()
    )
    baseline_hits = sum(
        bool({*holdout[c]} & {*get_top_ten(buyer_counts, purchases)})
        for c, purchases in history.items()
    )
    assert (
        read_model_metrics(shop, "recommendations") == (hits, baseline_hits)
        and hits > baseline_hits
    )


def test_forecast_error_is_at_most_half_of_mean_baseline_error(spark, lake, test_data):
    shop = Lake(spark, lake.root, str(test_data / "sf0.1"))
    forecast_rows = collect_sorted_tuples(forecast.forecast_demand(shop))
    _, daily_rows = run_sql(shop.data_dir, sql.DAILY_UNITS)
    units = Counter({(category, day): total for category, day, total in daily_rows})
    horizon_start = min(day for _, day, *_ in forecast_rows)
    model_error = baseline_error = 0
    for category, day, actual, predicted in forecast_rows:
        assert actual == units[category.lower(), day]
        baseline = (
            sum(
                units[category.lower(), horizon_start - timedelta(n)]
                for n in range(1, 29)
            )
            / 28
        )
        model_error = model_error + abs(predicted - actual)
        baseline_error = baseline_error + abs(baseline - actual)
    assert len(forecast_rows) == 5 * 14 and model_error <= 0.5 * baseline_error
    assert read_model_metrics(shop, "demand") == pytest.approx(
        (model_error, baseline_error)
    )


def test_holdout_demand_does_not_leak_into_forecast(
    spark, shop_dir, shop_rows, tmp_path
):
    for row in filter_recent_rows(shop_rows[ORDERS], 14):
        row["quantity"] = 50
    modified_df = forecast.demand_forecast(spark, write_feeds(tmp_path, shop_rows))
    original_df = forecast.demand_forecast(spark, shop_dir)
    assert_same_rows(modified_df.drop("actual_units"), original_df.drop("actual_units"))


def test_product_path_rank_matches_closed_form_pagerank(spark, data_dir):
    paths = defaultdict(list)
    for customer, product, _ in run_sql(data_dir, sql.PURCHASES_IN_ORDER)[1]:
        paths[customer].append(product)
    product_index = {
        p: n
        for n, p in enumerate({product for path in paths.values() for product in path})
    }
    weights = np.zeros((len(product_index), len(product_index)))
    for path in paths.values():
        for source, target in pairwise(path):
            weights[product_index[source], product_index[target]] += source != target
    in_weights = weights.sum(axis=0)
    out_weights = weights.sum(axis=1)
    damped_transitions = 0.85 * weights.T / np.maximum(out_weights, 1)
    scores = np.linalg.solve(
        np.eye(len(product_index)) - damped_transitions, np.ones(len(product_index))
    )
    scores /= scores.sum()
    actual = {
        product: values
        for product, *values in collect_sorted_tuples(
            product_path_rank(spark, data_dir)
        )
    }
    assert set(actual) == set(product_index)
    for product, n in product_index.items():
        assert actual[product] == pytest.approx(
            [in_weights[n], out_weights[n], scores[n]], rel=1e-7
        )


def test_abusive_accounts_rank_above_high_volume_legitimate_account(spark, tmp_path):
    buyers = (
        ["guest"] * 600
        + ["abuser"] * 5
        + ["unlucky"] * 6
        + [f"c{n}" for n in range(200)] * 2
    )
    orders = [
        make_row(ORDERS, f"o{n}", customer_id=buyer)
        for n, buyer in enumerate([*buyers, None])
    ]
    payments = [
        (
            make_row(PAYMENTS, f"y{n}", customer_id=buyer, payment_status="Failed")
            if buyer == "unlucky" or n % 15 == 0
            else make_row(PAYMENTS, f"y{n}", customer_id=buyer)
        )
        for n, buyer in enumerate(buyers)
    ]
    returned_order_indices = [
        *range(0, 600, 12),
        *range(611, 1011, 19),
        *range(600, 605),
        *range(600, 603),
    ]
    returns = [
        make_row(RETURNS, f"r{n}", order_id=f"o{order_index}")
        for n, order_index in enumerate(returned_order_indices)
    ]
    input_dir = write_feeds(
        tmp_path, {ORDERS: orders, PAYMENTS: payments, RETURNS: returns * 2}
    )
    review_queue = collect_dicts(
        abuse.refund_abuse_scores(spark, input_dir).orderBy("review_rank")
    )
    assert [row["review_rank"] for row in review_queue] == list(range(1, 204))
    assert [row["customer_id"] for row in review_queue[:2]] == ["abuser", "unlucky"]
    assert [review_queue[0][name] for name in abuse.SIGNALS] == [5, 3, 3, 1]
    assert (review_queue[1]["main_signal"], review_queue[-1]["main_signal"]) == (
        "failed_payments",
        None,
    )


def test_linkage_finds_injected_duplicates_despite_shared_names_relatives_and_placeholders(
    spark,
):
    # The people, typos and contact details are synthetic.
    rng = random.Random(3)

    def make_account(key):
        return make_row(
            CUSTOMERS,
            key,
            customer_name=f"given{rng.randrange(60)} family{rng.randrange(150)}",
            email=f"{rng.choice([key, key, 'none'])}@example.com",
            phone=f"000{rng.randrange(10**7):07}",
            city=f"city{rng.randrange(40)}",
        )

    originals = [make_account(f"a{n}") for n in range(1500)]
    duplicates = []
    for original in originals[:300]:
        shared_field = (
            "phone" if "none" in original["email"] else rng.choice(["email", "phone"])
        )
        duplicate = make_account(f"{original['customer_id']}-twin") | {
            shared_field: original[shared_field]
        }
        duplicate["customer_name"] = original["customer_name"].upper() + rng.choice(
            ["", "", "x"]
        )
        duplicates.append(
            duplicate | ({"city": original["city"]} if rng.random() < 0.8 else {})
        )

    relatives = [
        make_account(f"r{household}-{n}")
        | {
            "customer_name": f"given{household + n} clan{household}",
            "city": f"village{household}",
        }
        for household in range(50)
        for n in range(10)
    ]
    matched_df = golden.match_accounts(
        make_df(spark, CUSTOMERS, originals + duplicates + relatives)
    )
    linked_pairs = collect_sorted_tuples(
        matched_df.where("customer_id != person_id"), "customer_id", "person_id"
    )
    true_positives = sum(key == f"{person_id}-twin" for key, person_id in linked_pairs)
    assert true_positives >= 0.95 * len(duplicates) and true_positives >= 0.99 * len(
        linked_pairs
    )


def test_linkage_compares_full_names_tolerates_typos_and_has_no_cluster_size_limit(
    spark, shop_rows
):
    # The people, typos and contact details are synthetic.
    def make_account(key, name, local_part, phone, city="Pune"):
        contacts = {"email": f"{local_part}@example.com", "phone": f"000{phone:07}"}
        return make_row(CUSTOMERS, f"~{key}", customer_name=name, city=city, **contacts)

    injected_accounts = [
        make_account("sharma 0", "Ravi Kumar Sharma", "sharma", 1),
        make_account("patel 0", "Ravi Kumar Patel", "patel", 2),
        make_account("typo 0", "Zubin Quereshy", "zubinq", 3),
        make_account("typo 1", "Zubin Quereshi", "zubing", 4),
        *(
            make_account(f"few {n}", "Ila Vohra", "ila", 5, f"town {n}")
            for n in range(21)
        ),
        *(
            make_account(f"many {n}", "Om Zaveri", "om", 6, f"town {n}")
            for n in range(5000)
        ),
    ]
    names = (
        sorted({row["customer_name"] or "" for row in shop_rows[CUSTOMERS]})[::10] * 2
    )
    injected_accounts += [
        make_account(f"s{n} 0", name, "none", 100 + n, f"v{n}")
        for n, name in enumerate(names)
    ]
    matched_df = golden.match_accounts(
        make_df(spark, CUSTOMERS, shop_rows[CUSTOMERS] + injected_accounts)
    )
    person_ids = dict(
        collect_sorted_tuples(
            matched_df.where("customer_id LIKE '~%'"), "customer_id", "person_id"
        )
    )
    assert person_ids == {key: f"{key.split()[0]} 0" for key in person_ids} and len(
        person_ids
    ) == len(injected_accounts)


def test_golden_record_uses_most_frequent_name_and_latest_valid_values(spark):
    # The person and contact details are synthetic.
    accounts = [
        make_row(
            CUSTOMERS,
            "a",
            timestamp_at(0),
            customer_name="Asha Roa",
            phone="+91 00000 12345",
        ),
        make_row(
            CUSTOMERS,
            "b",
            timestamp_at(1),
            customer_name="asha  RAO",
            email="New@example.com",
            city="agra",
        ),
        make_row(
            CUSTOMERS,
            "c",
            timestamp_at(2),
            email="broken@",
            phone="0000000000",
            city=None,
        ),
    ]
    links = [("a", "a", 0.95), ("b", "a", 1.0), ("c", "a", 1.0)]
    links_df = make_df(
        spark, "customer_id string, person_id string, match_probability double", links
    )
    golden_df = golden.build_golden_records(
        make_df(spark, CUSTOMERS, accounts), links_df
    )
    assert collect_sorted_tuples(golden_df, "account_count", "match_probability") == [
        (3, 0.95)
    ]
    actual = collect_sorted_tuples(golden_df, "customer_name", "email", "phone", "city")
    assert actual == [("Asha Rao", "new@example.com", "0000012345", "Agra")]


def test_golden_records_cover_all_accounts(spark, data_dir):
    account_counts = collect_sorted_tuples(
        golden.customer_golden_record(spark, data_dir), "account_count"
    )
    _, accounts = run_sql(data_dir, CUSTOMER_MASTER)
    assert sum(count for (count,) in account_counts) == len(accounts)


@pytest.mark.parametrize(
    "model",
    [
        segments.customer_segments,
        recommendations.product_recommendations,
        forecast.demand_forecast,
        abuse.refund_abuse_scores,
        golden.customer_golden_record,
        product_path_rank,
        *LABEL_SQL_BY_MODEL,
    ],
)
@pytest.mark.parametrize("rows_per_feed", [0, 1])
def test_model_outputs_are_finite_for_empty_and_single_row_inputs(
    spark, tmp_path, model, rows_per_feed
):
    feeds = {
        dataset: [make_row(dataset, "only")] * rows_per_feed for dataset in DATASETS
    }
    output_rows = collect_sorted_tuples(model(spark, write_feeds(tmp_path, feeds)))
    float_values = [
        value for row in output_rows for value in row if isinstance(value, float)
    ]
    assert np.isfinite(float_values).all()
