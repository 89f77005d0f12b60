"""Test exact deduplication against reference SQL, with and without heavy hitters."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartlake.llm import sql
from cartlake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    misra_gries,
    text_digest,
)
from cartlake.llm.queries import exact_duplicates
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents, with_conflicting_columns
from tests.support import assert_matches_sql, make_df, collect_sorted_tuples


def test_corpus_duplicates_match_sql(spark, shop_dir):
    assert_matches_sql(
        exact_duplicates(spark, shop_dir), shop_dir, sql.DUPLICATE_GROUPS
    )


@given(st.lists(st.integers(0, 12)), st.integers(1, 5))
def test_misra_gries_respects_size_and_error_bounds(values, counters):
    summary = misra_gries(values, counters)
    assert len(summary) <= counters
    for value, count in Counter(values).items():
        assert 0 <= count - summary[value] <= len(values) / (counters + 1)


def test_only_verified_heavy_hitters_are_broadcast(spark):
    docs_df = documents(
        spark, ["hot" if n % 3 == 0 else f"text {n // 2}" for n in range(900)]
    )
    digests_df = docs_df.select("doc_id", text_digest("text").alias("digest"))
    assert collect_sorted_tuples(
        find_heavy_hitters(digests_df, counters=8), "keep_id", "group_size"
    ) == [(897, 300)]


@pytest.mark.parametrize("counters", [1, 3, 100])
def test_broadcast_and_shuffle_paths_agree_on_edge_case_rows(spark, counters):
    long_text = "x" * 2_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, "Ab"),
        (4, "aB"),
        (4, "aB"),
        (None, "ab"),
        (5, "É"),
        (6, "é"),
    ]
    rows += [(7, long_text + "a"), (8, long_text + "b"), (None, "alone")]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    )
    actual = collect_sorted_tuples(
        find_exact_duplicates(docs_df, counters=counters),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )
    assert Counter(actual) == Counter(
        [(1, 2, 2, False), (2, 2, 2, True), (3, 4, 4, False), (None, 4, 4, False)]
        + [(4, 4, 4, True)] * 2
        + [(n, n, 1, True) for n in (5, 6, 7, 8, None)]
    )
    deduplicated_df = drop_exact_duplicates(docs_df, counters=counters)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (n,) for n in (2, 4, 5, 6, 7, 8, None)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
