"""Test the parity-sketch Jaccard join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import jaccard_join
from cartlake.llm.jaccard_join import (
    TilingConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from cartlake.llm.parity_sketch import SimilarityConfig, build_bit_sketch
from cartlake.llm.queries import near_duplicates
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, collect_sorted_tuples


def brute_force_clusters(
    texts: dict, width: int = 5, threshold: Fraction = Fraction(4, 5)
) -> set[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - width, 0) + 1 if tokens else 0)
        shingles[doc_id] = {
            b" ".join(tokens[start : start + width]) for start in starts
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[left_id]), len(shingles[right_id])))
        if (
            min_size
            and min_size >= threshold * max_size
            and labels[left_id] != labels[right_id]
        ):
            intersection_size = len(shingles[left_id] & shingles[right_id])
            if intersection_size >= threshold * (
                min_size + max_size - intersection_size
            ):
                min_label, max_label = sorted((labels[left_id], labels[right_id]))
                labels = {
                    key: min_label if label == max_label else label
                    for key, label in labels.items()
                }
    return {(doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles}


def apply_random_edits(original: list[str], num_edits: int, rng: random.Random) -> str:
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randrange(2)] = [
            f"e{rng.randrange(50)}"
        ] * rng.randrange(2)
    return " ".join(edited)


def test_corpus_near_duplicates_match_brute_force(spark, shop_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(shop_dir, "documents")
    }
    assert set(
        collect_sorted_tuples(near_duplicates(spark, shop_dir))
    ) == brute_force_clusters(texts)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from([0.3, 0.8, 1.0]),
    st.integers(0, 99),
)
def test_pairs_at_threshold_share_a_prefix_key(
    num_shared, split_fraction, threshold, seed
):
    similarity = SimilarityConfig(threshold=threshold)
    num_different = int(num_shared / similarity.threshold) - num_shared
    hashes = np.random.default_rng(seed).integers(
        1 << 64, size=num_shared + num_different, dtype=np.uint64
    )
    split_index = int(split_fraction * num_different)
    left = np.sort(hashes[: num_shared + split_index])
    right = np.sort(hashes[split_index:])
    prefix_keys = [
        {
            key
            for _, max_distance, keys in similarity.block_keys(doc_hashes)
            for key in sorted(keys)[: max_distance + 1]
        }
        for doc_hashes in (left, right)
    ]
    assert prefix_keys[0] & prefix_keys[1]
    assert (
        np.bitwise_count(build_bit_sketch(left, 3) ^ build_bit_sketch(right, 3)).sum()
        <= num_different
    )


@pytest.mark.parametrize(
    ("width", "threshold"), [(5, Fraction(4, 5)), (2, Fraction(2, 5))]
)
def test_dense_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, many_tasks, width, threshold
):
    rng = random.Random(width)
    texts = [
        apply_random_edits(words(120, 0), rng.randrange(7), rng) for _ in range(120)
    ]
    texts += [
        f"{generate_text(60, 1)} {generate_text(rng.randrange(20), 100 + n)}"
        for n in range(80)
    ]
    texts += [
        " ".join(words(500, 2)[start : start + 100]) for start in range(0, 400, 10)
    ]
    texts += [
        " ".join(words(300, 3)[:length])
        for length in (*range(1, 24), 64, 79, 80, 100, 124)
    ]
    texts += [
        apply_random_edits(words(n, n), rng.randrange(3), rng)
        for n in range(4, 70)
        for _ in range(2)
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts),
        similarity=SimilarityConfig(width, threshold),
        tiling=TilingConfig(sets=8),
    )
    assert set(collect_sorted_tuples(groups_df)) == brute_force_clusters(
        dict(enumerate(texts)), width, threshold
    )


def test_large_near_duplicate_cluster_takes_linear_work_with_bounded_task_size(
    spark, monkeypatch
):
    original = words(200, 0)
    texts = [
        " ".join([*original[: n % 200], f"own{n}", *original[n % 200 :]])
        for n in range(1500)
    ]
    task_sizes = []
    original_compare = jaccard_join._compare

    def compare_spy(assignments_df, *args):
        task_sizes.extend(
            row["count"]
            for row in assignments_df.groupBy("group", "task").count().collect()
        )
        return original_compare(assignments_df, *args)

    monkeypatch.setattr(jaccard_join, "_compare", compare_spy)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), tiling=TilingConfig(sets=50)
    )
    assert set(collect_sorted_tuples(groups_df, "component_id")) == {(0,)}
    assert max(task_sizes) < 150 and sum(task_sizes) < 3 * len(texts)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(100_000, 0)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t"),
        (5, "Two Words"),
        (6, "two\nwords"),
    ]
    rows += [
        (7, "É"),
        (8, "é"),
        (9, long_text),
        (10, f"{long_text} more"),
        (None, "two words"),
    ]
    rows += [(11, generate_text(50, 1))] * 2 + [
        (12, f"a {generate_text(50, 2)}"),
        (12, generate_text(50, 1)),
    ]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    components = dict(
        collect_sorted_tuples(
            find_near_duplicate_groups(docs_df), "doc_id", "component_id"
        )
    )
    assert components == {n: n for n, _ in rows} | {6: 5, 10: 9, 12: 11}
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(collect_sorted_tuples(deduplicated_df, "doc_id"), key=str) == sorted(
        ((n,) for n in set(components.values())), key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
