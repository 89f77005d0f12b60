"""Test operators against brute-force results, with one hot key that spans many tasks."""

import math
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartlake.functions.dates import minutes_interval
from cartlake.functions.draws import RandomColumnGenerator
from cartlake.operators import graphs, ordered, similarity
from cartlake.operators.copies import number_duplicates, replicate_rows
from cartlake.operators.graphs import connected_components, page_rank
from cartlake.operators.joins import lookup, semi_join_parents
from cartlake.operators.membership import build_bloom_filter, filter_definitely_absent
from cartlake.operators.quantiles import exact_quantiles
from cartlake.operators.records import earliest_per_key, flag_duplicates, latest_per_key
from cartlake.operators.sampling import assign_random_parents, exact_sample
from cartlake.operators.timelines import (
    as_of_join,
    with_session_start,
    with_trailing_count,
)
from tests.support import (
    assert_matches_distribution,
    assert_same_rows,
    timestamp_at,
    make_df,
    collect_dicts,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("many_tasks")

SKEWED_KEYS = ("hot",) * 6 + ("a", "b", "z", None)


@pytest.fixture
def chance():
    return random.Random(5)


@pytest.fixture
def events(chance):
    return [
        (n, chance.choice(SKEWED_KEYS), timestamp_at(0, minutes=chance.randrange(600)))
        for n in range(300)
    ]


EVENTS_SCHEMA = "id bigint, key string, time timestamp_ntz"


def test_latest_and_earliest_per_key_return_whole_rows(spark):
    rows = [
        ("a", timestamp_at(0), 1),
        ("a", timestamp_at(2), None),
        ("a", timestamp_at(2), None),
        ("b", timestamp_at(1), 3),
    ]
    versions = make_df(spark, "key string, created_at timestamp_ntz, value int", rows)
    assert collect_sorted_tuples(latest_per_key(versions, ["key"])) == [
        rows[1],
        rows[3],
    ]
    assert collect_sorted_tuples(
        earliest_per_key(versions, ["key"], n=F.count("*"))
    ) == [(*rows[0], 3), (*rows[3], 1)]


def test_flag_duplicates_flags_all_but_one_earliest_row_across_partitions(spark):
    rows = (
        [("hot", timestamp_at(1))] * 40
        + [("hot", timestamp_at(0))] * 40
        + [("a", timestamp_at(3)), (None, timestamp_at(0))]
    )
    versions = make_df(spark, "key string, created_at timestamp_ntz", rows).repartition(
        7
    )
    counts = Counter(
        collect_sorted_tuples(flag_duplicates(versions, ["key"], "is_repeat"))
    )
    assert counts == {
        ("hot", timestamp_at(0), False): 1,
        ("hot", timestamp_at(0), True): 39,
        ("hot", timestamp_at(1), True): 40,
        ("a", timestamp_at(3), False): 1,
        (None, timestamp_at(0), False): 1,
    }


def test_semi_join_parents_ignores_blank_and_duplicate_parent_keys(spark):
    facts = make_df(spark, "n int, key string", enumerate(["a", "a", "A", "", None]))
    parents = make_df(spark, "key string", [("a",), ("a",), ("",), (None,)])
    assert collect_sorted_tuples(semi_join_parents(facts, parents, "key")) == [
        (0, "a"),
        (1, "a"),
    ]


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        lookup(spark.range(3), make_df(spark, "id int", [(1,)]), "id")


@pytest.mark.parametrize("keys", [["key"], []])
def test_measures_match_builtin_window_functions(spark, chance, keys):
    rows = [
        (n, chance.choice(SKEWED_KEYS), n if n % 97 == 50 or n > 350 else None)
        for n in range(400)
    ]
    df = make_df(spark, "n int, key string, value int", rows)
    measured = ordered.sort_within_groups(df, keys, ["n"]).measure(
        number=ordered.group_row_number(),
        so_far=ordered.running_sum("value"),
        total=ordered.group_sum("value"),
        before=ordered.lag_struct("value"),
        after=ordered.lead_struct("value"),
        known=ordered.last_non_null("value"),
    )
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("n")
    expected = df.select(
        "*",
        F.row_number().over(ordered_window),
        F.sum("value").over(ordered_window),
        F.sum("value").over(group_window),
        F.lag(F.struct("value")).over(ordered_window),
        F.lead(F.struct("value")).over(ordered_window),
        F.last("value", ignorenulls=True).over(ordered_window),
    )
    assert_same_rows(measured.rows(), expected)


def test_measures_span_partitions_emptied_by_filter(spark):
    descending = ordered.sort_within_groups(spark.range(800), [], [F.desc("id")])
    filtered = descending.where(F.col("id").isin(5, 400, 790))
    actual = filtered.measure(
        n=ordered.group_row_number(), before=ordered.lag_struct("id")
    ).rows()
    assert_same_rows(
        actual, [(790, 1, None), (400, 2, {"id": 790}), (5, 3, {"id": 400})]
    )


def test_add_row_number_is_consecutive_with_ties(spark):
    df = spark.range(1000).select(F.greatest("id", F.lit(600)).alias("value"))
    expected = zip(
        sorted((max(n, 600) for n in range(1000)), reverse=True), range(1, 1001)
    )
    assert_same_rows(ordered.add_row_number(df, [F.desc("value")], "n"), expected)
    assert ordered.add_row_number(df.limit(0), ["value"], "n").count() == 0


def test_exact_quantiles_use_nearest_rank_method(spark, chance):
    rows = [
        (chance.choice(SKEWED_KEYS), chance.choice([None, *range(60)]))
        for _ in range(500)
    ]
    fractions = {"median": Fraction(1, 2), "p90": Fraction(9, 10), "top": Fraction(1)}
    groups = {
        key: sorted(v for k, v in rows if k == key and v is not None)
        for key in SKEWED_KEYS
    }
    expected = [
        (
            key,
            len(group),
            *(group[math.ceil(q * len(group)) - 1] for q in fractions.values()),
        )
        for key, group in groups.items()
    ]
    df = make_df(spark, "key string, value int", rows)
    assert_same_rows(exact_quantiles(df, ["key"], "value", fractions, "n"), expected)


def test_as_of_join_matches_latest_version_at_or_before_event_time(spark, events):
    versions = {(key, time): event_id for event_id, key, time in events[::9]}

    def get_version_as_of(key, time):
        candidates = [
            (t, price)
            for (k, t), price in versions.items()
            if key and k == key and t <= time
        ]
        return max(candidates, default=(None, None))

    price_rows = [(*version, price) for version, price in versions.items()]
    prices = make_df(spark, "key string, since timestamp_ntz, price bigint", price_rows)
    joined = as_of_join(
        make_df(spark, EVENTS_SCHEMA, events), prices, "key", "time", "since"
    )
    assert_same_rows(
        joined, [(*event, *get_version_as_of(*event[1:])) for event in events]
    )


def test_session_continues_when_gap_equals_timeout(spark, events):
    def get_session_start(key, time):
        earlier_times = [
            t
            for _, k, t in events
            if k == key and time - timedelta(minutes=9) <= t < time
        ]
        return get_session_start(key, min(earlier_times)) if earlier_times else time

    actual = with_session_start(
        make_df(spark, EVENTS_SCHEMA, events), "key", "time", minutes_interval(9)
    )
    assert_same_rows(
        actual, [(*event, get_session_start(*event[1:])) for event in events]
    )


def test_trailing_count_includes_both_bounds_and_simultaneous_events(spark, events):
    def count_in_window(key, time):
        return sum(
            k == key and time - timedelta(minutes=10) <= t <= time for _, k, t in events
        )

    actual = with_trailing_count(
        make_df(spark, EVENTS_SCHEMA, events), "key", "time", minutes_interval(10), "n"
    )
    assert_same_rows(
        actual, [(*event, count_in_window(*event[1:])) for event in events]
    )


def test_replicate_rows_indexes_consecutively_across_chunks(spark):
    counts = {"none": 0, "one": 1, "full": 10, "over": 11, "many": 95}
    replicated = replicate_rows(
        make_df(spark, "key string, n bigint", counts.items()), "n", "i", chunk=10
    )
    assert_same_rows(
        replicated, [(key, i) for key, n in counts.items() for i in range(n)]
    )


def test_number_duplicates_is_null_and_nan_safe(spark):
    df = make_df(
        spark, "key string, value double", [(None, math.nan)] * 2 + [("a", 1.0)]
    )
    expected = [(None, math.nan, 0), (None, math.nan, 1), ("a", 1.0, 0)]
    assert_same_rows(number_duplicates(df, "n"), expected)


@pytest.mark.parametrize(
    ("rows", "fraction", "size"),
    [(0, 0.05, 0), (10, 0.05, 0), (50, 0.05, 2), (70, 0.05, 4), (9, 1, 9)],
)
def test_sample_size_is_rounded_half_to_even(spark, rows, fraction, size):
    assert (
        len(
            set(
                collect_sorted_tuples(exact_sample(spark.range(rows), fraction, seed=1))
            )
        )
        == size
    )


def test_sample_counts_duplicate_rows_and_is_independent_of_partitioning(spark):
    df = spark.range(30_000).select(F.greatest(F.col("id"), F.lit(9999)).alias("value"))
    sample = collect_sorted_tuples(exact_sample(df, 0.1, seed=1))
    assert len(sample) == 3000
    assert_matches_distribution((value // 10_000 for (value,) in sample), range(3))
    assert sample == collect_sorted_tuples(exact_sample(df.repartition(5), 0.1, seed=1))
    assert sample != collect_sorted_tuples(exact_sample(df, 0.1, seed=2))


def test_random_parents_are_uniform_over_rows_and_independent_of_partitioning(spark):
    parents = make_df(spark, "parent string", [("a",), ("a",), ("b",), (None,)])
    facts = spark.range(8000)
    random_bits = RandomColumnGenerator(1, "id").bits("parent")
    assigned = collect_sorted_tuples(assign_random_parents(facts, parents, random_bits))
    assert len(assigned) == 8000
    assert_matches_distribution(
        (parent for _, parent in assigned), {"a": 2, "b": 1, None: 1}
    )
    assert assigned == collect_sorted_tuples(
        assign_random_parents(facts.repartition(3), parents.repartition(3), random_bits)
    )
    with pytest.raises(ValueError, match="no parents"):
        assign_random_parents(facts, parents.limit(0), random_bits)


def test_connected_components_handles_long_chains_stars_and_cycles(spark, chance):
    nodes = chance.sample(range(1000), 300)
    chain = nodes[:200]
    star = nodes[200:280]
    cycle = nodes[280:290]
    isolated = nodes[290:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1]), (isolated[0], None)]
    actual = connected_components(
        make_df(spark, "node int", zip(nodes)),
        make_df(spark, "a int, b int", edges),
        "component",
    )
    components = [chain, star, cycle, *zip(isolated)]
    assert_same_rows(
        actual,
        [(node, min(component)) for component in components for node in component],
    )


@pytest.mark.parametrize("edge_count", [0, 120])
def test_page_rank_matches_closed_form_solution(spark, chance, edge_count, monkeypatch):
    monkeypatch.setattr(graphs, "NODES_PER_RELAY", 3)
    node_count = 30
    weights = np.zeros((node_count, node_count))
    for _ in range(edge_count):
        weights[
            chance.randrange(node_count - 5),
            chance.choice([0, chance.randrange(node_count - 1)]),
        ] += 1
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / node_count
    )
    expected = np.linalg.solve(
        np.eye(node_count) - 0.85 * transition_matrix.T,
        np.full(node_count, 0.15 / node_count),
    )

    edges = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]
    edges = make_df(spark, "source bigint, target bigint, weight bigint", edges)
    ranked = collect_dicts(page_rank(spark.range(node_count), edges).orderBy("id"))
    assert [node["score"] for node in ranked] == pytest.approx(expected, rel=1e-8)
    assert [node["in_weight"] for node in ranked] == weights.sum(axis=0).tolist()
    assert [node["out_weight"] for node in ranked] == weights.sum(axis=1).tolist()


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(right):
            costs.append(
                min(prev_costs[j] + (a != b), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def test_find_pairs_within_one_edit_matches_brute_force(spark, chance, monkeypatch):
    monkeypatch.setattr(similarity, "PIECE_LENGTH", 3)
    monkeypatch.setattr(similarity, "RECORDS_PER_CHUNK", 4)

    def apply_random_edit(text):
        position = chance.randrange(len(text) + 1)
        return (
            text[:position]
            + chance.choice(["", *"aé𝄞"])
            + text[position + chance.randrange(2) :]
        )

    base_texts = ["", "a", "aé𝄞", "aaéa𝄞a", "éaa𝄞aéa", "aaaaaaaaaa"]
    texts = (
        [
            apply_random_edit(apply_random_edit(chance.choice(base_texts)))
            for _ in range(200)
        ]
        + ["aé𝄞"] * 30
        + [None]
    )
    rows = [
        (n, text, chance.choice(["x", "x", "y", None])) for n, text in enumerate(texts)
    ]
    expected = [
        (left_id, right_id, left_city, edit_distance(left, right))
        for (left_id, left, left_city), (right_id, right, right_city) in combinations(
            rows, 2
        )
        if None not in (left, right, left_city)
        and left_city == right_city
        and edit_distance(left, right) <= 1
    ]
    people = make_df(spark, "id int, name string, city string", rows)
    assert_same_rows(
        similarity.find_pairs_within_one_edit(people, "id", "name", ["city"]), expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids = spark.range(60_000).select("id", F.col("id").cast("string").alias("key"))
    bloom = build_bloom_filter(ids.where("id < 30000"), "key", capacity=30_000)
    absent_ids = [
        row_id
        for row_id, _ in collect_sorted_tuples(
            filter_definitely_absent(ids, "key", bloom)
        )
    ]
    assert min(absent_ids) >= 30_000
    assert len(absent_ids) >= 0.997 * 30_000
    assert (
        filter_definitely_absent(
            ids, "key", build_bloom_filter(ids.limit(0), "key", 0)
        ).count()
        == 60_000
    )


def test_find_spelling_neighbours_returns_pairs_one_edit_apart(spark, chance):
    texts = {
        ("".join(chance.choices("ab", k=chance.randrange(6))), n % 2) for n in range(80)
    }
    spellings = make_df(spark, "text string, group int", [*texts, (None, 0)])
    pairs = spellings.toDF("one", "group").join(
        spellings.toDF("other", "group"), "group"
    )
    actual = similarity.find_spelling_neighbours(spellings, "text", ["group"])
    expected = pairs.where("levenshtein(one, other) = 1")
    assert_same_rows(
        actual.selectExpr("one.group", "one.text", "other.text AS other"), expected
    )
