"""Test source mixing against targets computed with exact arithmetic."""

import re
from collections import Counter
from fractions import Fraction

import pytest

from cartlake.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    sample_copy_counts,
    mix_sources,
)
from cartlake.llm.queries import source_mix
from tests.llm.corpora import (
    get_executed_plan,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_dicts, collect_sorted_tuples

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_exact_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {source: i % 3 + 1 for i, source in enumerate(sources)}, {}
    while weights:
        scale = Fraction(sizes.total() - sum(targets.values()), sum(weights.values()))
        if not (
            capped := [
                source
                for source in weights
                if scale * weights[source] > 3 * sizes[source]
            ]
        ):
            break
        targets |= {source: 3 * sizes[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
    return targets | {source: scale * weight for source, weight in weights.items()}


def assert_meets_targets(sampled_rows: list[dict], docs: list[dict]) -> None:
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"] or ""))
    assert len(sampled_rows) == len(docs)
    for source, target in compute_exact_targets(sizes).items():
        rows = [row for row in sampled_rows if row["source"] == source]
        sampled_size = sum(row["size"] * row["copies"] for row in rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in rows)
        for row in rows:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            assert abs(row["copies"] - target / max(sizes[source], 1)) < 1


def test_corpus_mix_meets_targets_without_python_udfs(spark, shop_dir):
    mixed_df = source_mix(spark, shop_dir)
    assert_meets_targets(
        collect_dicts(mixed_df), read_table_rows(shop_dir, "documents")
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(mixed_df))


def test_handles_edge_case_rows_and_successively_capped_sources(spark, many_tasks):
    rows = [(n, generate_text(20, n), "big") for n in range(300)] + [
        (300, generate_text(50_000, 0), "big")
    ]
    rows += [
        (301, None, "empty"),
        (302, "", "empty"),
        (303, "a\xa0b\x0bc", None),
        (None, "x", "é"),
    ]
    rows += [(304, generate_text(1500, 1), "mid")] * 3
    docs_df = with_conflicting_columns(make_df(spark, SOURCE_DOCUMENTS_SCHEMA, rows))
    weights_df = assign_cyclic_weights(docs_df)
    copy_counts_df = sample_copy_counts(docs_df.repartition(5), weights_df)
    assert_meets_targets(collect_dicts(copy_counts_df), collect_dicts(docs_df))

    mixed_df = mix_sources(docs_df.coalesce(1), weights_df)
    assert mixed_df.columns == docs_df.columns
    expected_counts = Counter(
        row["doc_id"]
        for row in collect_dicts(copy_counts_df)
        for _ in range(row["copies"])
    )
    assert Counter(row["doc_id"] for row in collect_dicts(mixed_df)) == expected_counts


def test_seed_changes_sampled_documents_but_not_sample_size(spark):
    docs_df = make_df(
        spark,
        SOURCE_DOCUMENTS_SCHEMA,
        [(n, "one word", "ab"[n % 2]) for n in range(200)],
    )
    weights_df = make_df(spark, WEIGHTS_SCHEMA, [("a", 1.0), ("absent", 5.0)])
    first_sample, second_sample = (
        collect_sorted_tuples(
            mix_sources(docs_df, weights_df, MixConfig(0.125, seed=seed))
        )
        for seed in (1, 2)
    )
    assert (
        len(first_sample) == len(second_sample) == 25 and first_sample != second_sample
    )
    assert {source for _, _, source in first_sample} == {"a"}


def test_empty_input_returns_no_rows(spark):
    docs_df = make_df(spark, SOURCE_DOCUMENTS_SCHEMA, [])
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df)).isEmpty()
