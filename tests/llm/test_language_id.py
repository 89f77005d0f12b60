"""Test language identification on held-out documents and mixtures of synthetic languages."""

import zlib

import numpy as np
import pytest

from cartlake.llm.language_id import (
    fit_mixture,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from cartlake.llm.queries import document_languages
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    documents,
    generate_language_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_dicts, collect_sorted_tuples

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(lang, 200, seed), lang)
        for lang in SYLLABLES
        for seed in range(1, 6)
    ]
    rows += [
        (None, "aa"),
        ("123", "digits"),
        (generate_language_text("bb", 500), None),
        (generate_language_text("bb", 5), "und"),
    ]
    return train_language_model(
        with_conflicting_columns(make_df(spark, LABELLED_SCHEMA, rows).repartition(3))
    )


def predict_languages(spark, model, texts) -> list[dict]:
    return collect_dicts(
        identify_languages(documents(spark, texts), model).orderBy("doc_id")
    )


def test_classifies_held_out_documents_accurately(spark, shop_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(shop_dir, "documents")
    }
    predictions = collect_dicts(document_languages(spark, shop_dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(labels)
    for row in predictions:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1
    assert (
        np.mean(
            [
                r["lang_pred"] == labels[r["doc_id"]]
                for r in predictions
                if r["held_out"]
            ]
        )
        > 0.97
    )


def test_fit_mixture_finds_maximum_likelihood_proportions():
    likelihoods = np.random.default_rng(0).random((500, 2)) ** 6
    grid = np.linspace(0.001, 0.999, 999)
    expected = grid[
        np.log(likelihoods @ np.stack([grid, 1 - grid])).sum(axis=0).argmax()
    ]
    assert fit_mixture(likelihoods)[0][0] == pytest.approx(expected, abs=0.01)


def test_estimates_mixture_shares_without_spurious_languages(spark, model):
    mixtures = [{"aa": 100}, {"bb": 70, "aa": 30}, {"cc": 50, "aa": 35, "bb": 15}]
    texts = [
        " ".join(generate_language_text(lang, n) for lang, n in mixture.items()).upper()
        for mixture in mixtures
    ]
    for mixture, row in zip(mixtures, predict_languages(spark, model, texts)):
        shares = {
            component["lang"]: 100 * component["share"] for component in row["mixture"]
        }
        assert shares == pytest.approx(mixture, abs=3) and row["lang"] == next(
            iter(mixture)
        )


def test_long_text_is_not_truncated(spark, model):
    (row,) = predict_languages(
        spark,
        model,
        [
            f"{generate_language_text('aa', 40_000)} {generate_language_text('bb', 60_000)}"
        ],
    )
    assert (row["lang"], row["score"]) == ("bb", pytest.approx(0.6, abs=0.01))


def test_non_alphabetic_text_is_undetermined_and_unseen_letters_have_low_confidence(
    spark, model
):
    assert model.languages == ("aa", "bb", "cc")
    *non_alphabetic, unseen = predict_languages(
        spark, model, [None, "", " 12 — ¿? ½", "語"]
    )
    assert {(row["lang"], row["score"]) for row in non_alphabetic} == {("und", 0.0)}
    assert (unseen["lang"], unseen["score"]) == ("aa", pytest.approx(1 / 3))


def test_language_filter_preserves_matching_rows_and_columns(spark, model):
    rows = [
        (1, generate_language_text("aa", 9)),
        (1, generate_language_text("aa", 9)),
        (None, generate_language_text("bb", 9)),
        (3, None),
        (4, "語"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_sorted_tuples(
        filtered_df, "doc_id"
    ) == [(1,), (1,), (None,)]
    assert collect_sorted_tuples(
        filter_by_language(docs_df, model, languages=["bb"]), "doc_id"
    ) == [(None,)]


def test_handles_empty_corpus_and_training_data(spark, model):
    assert predict_languages(spark, model, []) == []
    empty_model = train_language_model(make_df(spark, LABELLED_SCHEMA, []))
    assert predict_languages(spark, empty_model, ["some words"])[0]["lang"] == "und"
    assert filter_by_language(documents(spark, ["some words"]), empty_model).isEmpty()
