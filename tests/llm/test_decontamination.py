"""Test automaton-based decontamination against a brute-force n-gram search."""

import hashlib
import random
import re

import pytest

from cartlake.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_overlaps,
)
from cartlake.llm.queries import benchmark_overlaps
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    get_executed_plan,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, collect_dicts, collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"


def split(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_overlaps(
    texts: list, items: list[tuple], window: int = 13
) -> list[tuple]:
    ids_by_ngram = {}
    for item_id, text in items:
        item_words = split(text)
        for start in range(max(len(item_words) - window, 0) + 1 if item_words else 0):
            ids_by_ngram.setdefault(item_words[start : start + window], set()).add(
                str(item_id)
            )
    results = []
    for doc_words in map(split, texts):
        matched_positions, matched_ids = set(), set()
        for length in {len(ngram) for ngram in ids_by_ngram}:
            for start in range(len(doc_words) - length + 1):
                if ids := ids_by_ngram.get(doc_words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids
        results.append((len(doc_words), len(matched_positions), sorted(matched_ids)))
    return results


def test_corpus_overlaps_match_brute_force(spark, shop_dir):
    docs = read_table_rows(shop_dir, "documents")
    items = [
        (item["item_id"], item["text"])
        for item in read_table_rows(shop_dir, "benchmark")
    ]
    expected = {
        (
            doc["doc_id"],
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
        )
        + (n_hit > 0 and 20 * n_hit >= n_words,)
        for doc, (n_words, n_hit, ids) in zip(
            docs, brute_force_overlaps([doc["text"] for doc in docs], items)
        )
    }
    assert set(collect_sorted_tuples(benchmark_overlaps(spark, shop_dir))) == expected
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize(
    ("window", "max_bytes"), [(1, 9999), (4, 9999), (13, 9999), (13, 400)]
)
def test_overlapping_and_short_items_match_brute_force_for_any_index_partitioning(
    spark, window, max_bytes
):
    rng = random.Random(window)
    items = [
        (n, " ".join(words(rng.randrange(5, 30), n, vocabulary=2))) for n in range(25)
    ]
    texts = [
        ",  ".join(words(rng.randrange(60), 100 + n, vocabulary=2)) for n in range(200)
    ]
    index = BenchmarkIndex(
        make_df(spark, ITEMS_SCHEMA, items), window=window, max_bytes=max_bytes
    )
    actual = collect_dicts(
        find_overlaps(documents(spark, texts), index).orderBy("doc_id")
    )
    expected = brute_force_overlaps(texts, items, window)
    assert [(row["n_words"], row["n_hit"], row["items"]) for row in actual] == expected


def test_question_and_answer_spans_use_original_text_offsets(spark):
    item = "q1", "Où est Paris?", "in FRANCE"
    benchmark_df = make_df(spark, "id string, q string, a string", [item])
    index = BenchmarkIndex(benchmark_df, key="id", texts=["q", "a"])
    text = "😀 é... Où -- EST\n\nparis! Not within France, but In, France."
    (overlap,) = collect_dicts(find_overlaps(documents(spark, [text]), index))
    passages = [text[span["start"] : span["end"]] for span in overlap["spans"]]
    assert (passages, overlap["items"]) == (
        ["Où -- EST\n\nparis", "In, France"],
        ["q1"],
    )


def test_filters_edge_case_rows_independently_without_shuffle(spark):
    items = [(1, "secret"), (1, "secret"), (2, None), (3, "?!"), (None, "hidden")]
    index = BenchmarkIndex(make_df(spark, ITEMS_SCHEMA, items))
    rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_text(19, 0)} secret"),
        (4, f"{generate_text(20, 0)} secret"),
    ]
    rows += [
        (5, "hidden"),
        *[(None, "secrets")] * 2,
        (6, f"{generate_text(300_000, 1)} secret"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    clean_df = drop_contaminated(docs_df, index)
    assert clean_df.columns == docs_df.columns and "Exchange" not in get_executed_plan(
        clean_df
    )
    assert collect_sorted_tuples(clean_df, "doc_id") == [
        (n,) for n in (1, 2, 4, 6, None, None)
    ]
    matched_df = find_overlaps(docs_df, index).where("n_hit > 0")
    assert collect_sorted_tuples(matched_df, "doc_id", "items") == [
        (3, ["1"]),
        (4, ["1"]),
        (5, []),
        (6, ["1"]),
    ]


def test_handles_empty_benchmark_and_corpus(spark):
    index = BenchmarkIndex(make_df(spark, ITEMS_SCHEMA, []))
    assert collect_sorted_tuples(
        find_overlaps(documents(spark, ["a b"]), index), "n_words", "n_hit"
    ) == [(2, 0)]
    assert drop_contaminated(documents(spark, []), index).isEmpty()
