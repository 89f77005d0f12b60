"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed byte n-grams, which gives a likelihood for
every word. A document is modelled as a mixture of languages: expectation-maximisation estimates the
proportions, and a language is included only if it improves the log-likelihood by more than a
penalty (based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of
Multilingual Documents", 2014).

Null texts and texts without letters are labelled `und` with score 0, as is every text if the model
is empty. Texts are never truncated, and a row's prediction depends only on its text. Ties between
languages are broken by code point order. Empty input produces an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.columns import utf8, row_struct
from cartlake.llm.tasks import map_batches, map_values, iter_batch_rows

UNDETERMINED_LANGUAGE = "und"
MIN_SCORE = 0.5

# The model takes 0.5 MB per language, regardless of the amount of training data.
BUCKET_BITS = 17
MAX_LANGUAGES = 512

# Penalty for each additional language, scaled by the log of the document's word count.
LANGUAGE_PENALTY = 1.5

# Masks that extract 2-, 3- and 4-grams from a four-byte window, and an odd hash multiplier for each.
_NGRAM_ORDER_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_HASH_MULTIPLIERS = np.array([[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D]], np.uint32)

# Overlapping n-grams are correlated, so down-weight them to avoid overcounting evidence.
_NGRAM_WEIGHT = 0.2
_SMOOTHING = 0.01
_WORDS_PER_BATCH = 4096
_CONVERGENCE_TOLERANCE = 1e-3
_MIN_LOG_LIKELIHOOD = -30.0

_NON_LETTER_BYTES = bytes(code for code in range(128) if not chr(code).isalpha())
_LETTERS_ONLY_TABLE = bytes.maketrans(_NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES))
_PREDICTION_SCHEMA = (
    "lang string, score double, mixture array<struct<lang:string,share:double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Weighted log-probabilities, with one row per n-gram bucket and one column per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def predict(
        self, spark: SparkSession, text: str, penalty: float = LANGUAGE_PENALTY
    ) -> Column:
        """Return a struct of the top `lang`, its `score` and the `mixture` by descending word share.

        The score is the top language's share multiplied by the probability that the words
        attributed to it are in that language.
        """
        languages = self.languages
        log_probs_bc = spark.sparkContext.broadcast(self.log_probabilities)
        text_bytes = utf8(F.when(has_letter(text), F.col(text)))
        return map_values(
            text_bytes,
            lambda raw: _predict_language(raw, languages, log_probs_bc.value, penalty),
            _PREDICTION_SCHEMA,
        )


def has_letter(text: str) -> Column:
    return F.col(text).rlike(r"\p{L}")


def train_language_model(
    docs: DataFrame, text: str = "text", label: str = "lang"
) -> LanguageModel:
    """Train a model on the n-gram counts of all labelled rows. Duplicate rows are each counted."""
    labelled = docs.select(F.col(label).cast("string"), utf8(text)).toDF("lang", "text")
    labelled = labelled.where(F.col("lang") != UNDETERMINED_LANGUAGE)
    if (num_languages := labelled.select("lang").distinct().count()) > MAX_LANGUAGES:
        raise ValueError(
            f"{label} has {num_languages} values, but a model holds {MAX_LANGUAGES} languages"
        )
    partial_counts = map_batches(
        labelled, _count_ngrams, "lang string, bucket long, n long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = pc.unique(totals["lang"]).sort()
    counts = np.zeros((1 << BUCKET_BITS, len(languages)))
    if not len(languages):
        return LanguageModel((), counts)
    counts[
        totals["bucket"].to_numpy(), pc.index_in(totals["lang"], languages).to_numpy()
    ] = totals["n"]
    frequencies = counts / counts.sum(axis=0)
    # Smooth with a shared background distribution so that unseen n-grams favour no language.
    background = (frequencies.mean(axis=1, keepdims=True) + 1 / len(frequencies)) / 2
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING * background
    return LanguageModel(
        tuple(languages.to_pylist()), np.float32(_NGRAM_WEIGHT * np.log(smoothed))
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's `doc_id` with its predicted `lang`, `score` and `mixture`."""
    prediction = model.predict(docs.sparkSession, text).alias("prediction")
    return docs.select(F.col(key).alias("doc_id"), prediction).select(
        "doc_id", "prediction.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, that reach `min_score` in one of `languages` (default: any)."""
    prediction = model.predict(docs.sparkSession, text).alias("prediction")
    is_allowed = F.col("prediction.lang").isin(
        *(model.languages if languages is None else languages)
    )
    scored = docs.select(row_struct(docs).alias("row"), prediction)
    return scored.where(is_allowed & (F.col("prediction.score") >= min_score)).select(
        "row.*"
    )


def fit_mixture(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit proportions to a word-by-language matrix by EM and return them with the log-likelihood."""
    num_words, num_languages = likelihoods.shape
    shares = np.full(num_languages, 1 / num_languages)
    delta = 1.0
    while delta > _CONVERGENCE_TOLERANCE and num_languages > 1:
        updated = shares * ((1 / (likelihoods @ shares)) @ likelihoods) / num_words
        shares, delta = updated, np.abs(updated - shares).max()
    return shares, float(np.log(likelihoods @ shares).sum())


def select_languages(
    likelihoods: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices with the best penalised likelihood, and their proportions.

    Languages are added greedily by descending proportion in the mixture of all languages. That
    mixture's likelihood is an upper bound, used to stop once no larger set can offset its penalty.
    """
    all_shares, upper_bound = fit_mixture(likelihoods)
    order = np.argsort(-all_shares, kind="stable")
    scaled_penalty = penalty * np.log(len(likelihoods) + 1)
    best, best_score = None, -np.inf
    for size in range(1, len(order) + 1):
        if upper_bound - scaled_penalty * size <= best_score:
            break
        shares, log_likelihood = fit_mixture(likelihoods[:, order[:size]])
        if log_likelihood - scaled_penalty * size > best_score:
            best = (order[:size], shares)
            best_score = log_likelihood - scaled_penalty * size
    return best


def _hash_ngrams(raw: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram buckets (by order and position) and word offsets for each chunk of a text."""
    words = (
        raw.decode(errors="replace")
        .lower()
        .encode()
        .translate(_LETTERS_ONLY_TABLE)
        .split()
    )
    for chunk in batched(words, _WORDS_PER_BATCH):
        padded = b" ".join([b"", *chunk, b"  "])
        four_grams = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,)).copy()
        buckets = ((four_grams & _NGRAM_ORDER_MASKS) * _HASH_MULTIPLIERS) >> (
            32 - BUCKET_BITS
        )
        yield buckets, np.flatnonzero((four_grams & 0xFF) == ord(" "))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
    for lang, raw in iter_batch_rows(batches):
        for buckets, _ in _hash_ngrams(raw):
            np.add.at(counts_by_lang[lang], buckets.ravel(), 1)
    for lang, counts in counts_by_lang.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero)),
                "bucket": nonzero,
                "n": counts[nonzero],
            }
        )


def _predict_language(
    raw: bytes, languages: tuple[str, ...], log_probs: np.ndarray, penalty: float
) -> tuple:
    if not raw or not languages:
        return UNDETERMINED_LANGUAGE, 0.0, []
    word_log_probs = np.concatenate(
        [
            np.add.reduceat(log_probs.take(buckets, axis=0).sum(axis=0), word_starts)
            for buckets, word_starts in _hash_ngrams(raw)
        ]
    ).astype(np.float64, order="F")
    word_log_probs = np.maximum(
        word_log_probs - word_log_probs.max(axis=1, keepdims=True), _MIN_LOG_LIKELIHOOD
    )
    likelihoods = np.exp(word_log_probs)
    selected, shares = select_languages(likelihoods, penalty)
    mixture = sorted(
        zip(selected.tolist(), shares.tolist()), key=lambda pair: (-pair[1], pair[0])
    )
    top_index, top_share = mixture[0]
    evidence = (
        top_share * likelihoods[:, top_index] / (likelihoods[:, selected] @ shares)
    ) @ word_log_probs
    odds = np.exp(evidence - evidence.max())
    score = min(top_share * odds[top_index] / odds.sum(), 1.0)
    return (
        languages[top_index],
        score,
        [(languages[index], share) for index, share in mixture],
    )
