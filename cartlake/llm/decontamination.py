"""Detect benchmark questions and answers in documents using an Aho-Corasick automaton.

Words are runs of ASCII letters, digits and non-ASCII characters, compared after lowercasing A-Z.
An n-gram is `window` consecutive words of a benchmark item, or the entire item if it is shorter.
Each item is split into non-overlapping half-length chunks, and every n-gram contains at least one
of them. The automaton stores only these chunks, so its size is that of the benchmark rather than
`window` times larger. Each document is scanned once, and the n-grams around each match are
verified exactly.

Null or empty text has no words, is never contaminated and, as a benchmark item, matches nothing.
Text is never truncated. Rows are evaluated independently, so duplicate rows and null ids are
preserved. An empty benchmark matches nothing, and an empty corpus produces an empty result.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.columns import utf8, row_struct
from cartlake.llm.tasks import chunk_by_weight, map_values
from cartlake.operators.joins import lookup, union_all
from cartlake.workspace import materialize

NGRAM_SIZE = 13
CONTAMINATION_THRESHOLD = Fraction(1, 20)

# An automaton and its n-gram index use about 100 bytes of worker memory per byte of benchmark data.
MAX_AUTOMATON_BYTES = 4 << 20

_RANGES_TYPE = "array<struct<start:long,end:long>>"
_OVERLAP_SCHEMA = f"n_words long, n_hit long, items array<string>, runs {_RANGES_TYPE}, spans {_RANGES_TYPE}"
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


class BenchmarkIndex:
    """Searchable index of a benchmark, broadcast in batches of at most `max_bytes` plus one item.

    A typical benchmark fits in a single automaton. Larger ones require one scan per batch.

    Each column in `texts` is matched independently, and rows that share an id form one item. Items
    with a null id count toward matched words but are omitted from the reported item ids.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        key: str = "item_id",
        texts: Sequence[str] = ("text",),
        window: int = NGRAM_SIZE,
        max_bytes: int = MAX_AUTOMATON_BYTES,
    ):
        items = benchmark.select(
            F.col(key).cast("string").alias("id"), F.explode(F.array(*map(utf8, texts)))
        ).toDF("id", "text")
        self._items = items.where(F.length("text") > 0).distinct()
        self._window, self._max_bytes = window, max_bytes

    def scan(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Return each row of `docs` as a `row` struct, along with its benchmark `overlap`.

        `overlap` contains `n_words`, `n_hit`, the sorted ids of the matched `items`, and the
        matched passages as half-open ranges: `runs` in word offsets and `spans` in code point
        offsets into the original text.
        """
        rows = docs.select(row_struct(docs), utf8(text), F.sha2(utf8(text), 256))
        rows = rows.toDF("row", "text", "digest")
        batches = map(
            list,
            chunk_by_weight(
                self._items.toLocalIterator(), _item_bytes, self._max_bytes
            ),
        )
        batch, previous_matches = next(batches, []), []
        for next_batch in batches:
            matches = rows.select("digest", self._overlap(batch).alias("hits")).where(
                "hits.n_hit > 0"
            )
            previous_matches.append(materialize(matches))
            batch = next_batch
        if not previous_matches:
            return rows.select("row", self._overlap(batch).alias("overlap"))
        matches_by_digest = (
            union_all(previous_matches)
            .groupBy("digest")
            .agg(F.collect_set("hits").alias("earlier"))
        )
        rows = lookup(rows, matches_by_digest, "digest", "left")
        return rows.select("row", self._overlap(batch, "earlier").alias("overlap"))

    def _overlap(self, items: list[tuple], *extra_cols: str) -> Column:
        window = self._window
        broadcast_index = self._items.sparkSession.sparkContext.broadcast(
            _build_automaton(items, window)
        )
        return map_values(
            F.struct("text", *extra_cols),
            lambda row: _scan(*broadcast_index.value, window, **row),
            _OVERLAP_SCHEMA,
        )


def is_contaminated(
    overlap: Column, threshold: Fraction = CONTAMINATION_THRESHOLD
) -> Column:
    """Return whether the fraction of matched words is nonzero and at least `threshold`."""
    n_hit = overlap["n_hit"]
    n_words = overlap["n_words"]
    return (n_hit > 0) & (
        n_hit * threshold.denominator >= n_words * threshold.numerator
    )


def find_overlaps(
    docs: DataFrame,
    index: BenchmarkIndex,
    key: str = "doc_id",
    text: str = "text",
    threshold: Fraction = CONTAMINATION_THRESHOLD,
) -> DataFrame:
    """Return the `doc_id`, overlap fields and `contaminated` flag for each row."""
    contaminated = is_contaminated(F.col("overlap"), threshold).alias("contaminated")
    return index.scan(docs, text).select(
        F.col("row")[key].alias("doc_id"), "overlap.*", contaminated
    )


def drop_contaminated(
    docs: DataFrame,
    index: BenchmarkIndex,
    text: str = "text",
    threshold: Fraction = CONTAMINATION_THRESHOLD,
) -> DataFrame:
    """Filter out contaminated rows without a shuffle, preserving all columns."""
    return (
        index.scan(docs, text)
        .where(~is_contaminated(F.col("overlap"), threshold))
        .select("row.*")
    )


def _item_bytes(item: tuple) -> int:
    return sum(len(value or "") for value in item)


def _split_words(raw: bytes) -> list[bytes]:
    return raw.translate(_NORMALIZATION_TABLE).split()


def _join_with_padding(words: list[bytes]) -> str:
    """Join words into automaton input, padded with spaces so that only whole words match."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automaton(
    items: Iterable[tuple], window: int
) -> tuple[ahocorasick.Automaton, dict]:
    """Build the automaton (chunk to word count) and the inverted index (n-gram to item ids)."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    ngram_index = defaultdict(list)
    for item_id, raw in items:
        if not (words := _split_words(bytes(raw))):
            continue
        chunk_size = (window + 1) // 2 if len(words) >= window else len(words)
        for start in range(0, len(words) - chunk_size + 1, chunk_size):
            automaton.add_word(
                _join_with_padding(words[start : start + chunk_size]), chunk_size
            )
        for start in range(max(len(words) - window, 0) + 1):
            ngram_index[b" ".join(words[start : start + window])].append(item_id)
    automaton.make_automaton()
    return automaton, dict(ngram_index)


def _find_candidate_ranges(
    words: list[bytes], automaton: ahocorasick.Automaton, window: int
) -> Iterator[tuple[int, int]]:
    """Yield candidate word ranges: each matched chunk and every full n-gram that contains it."""
    padded_text = _join_with_padding(words)
    offset = 0
    end = 0
    for last_space, chunk_size in automaton.iter(padded_text):
        end = end + padded_text.count(" ", offset, last_space)
        offset = last_space
        yield end - chunk_size, end
        for start in range(
            max(end - window, 0), min(end - chunk_size, len(words) - window) + 1
        ):
            yield start, start + window


def _scan(
    automaton: ahocorasick.Automaton,
    ngram_index: dict,
    window: int,
    text: bytes,
    earlier: list[dict] | None = None,
) -> tuple:
    """Compute a text's overlap, merged with the `earlier` overlaps from other benchmark batches."""
    words = _split_words(text)
    matched_ngrams = set()
    runs = []
    matched_ranges = [
        (run["start"], run["end"])
        for overlap in earlier or ()
        for run in overlap["runs"]
    ]
    item_ids = {item_id for overlap in earlier or () for item_id in overlap["items"]}
    for start, end in (
        _find_candidate_ranges(words, automaton, window) if ngram_index else ()
    ):
        if (ngram := b" ".join(words[start:end])) in ngram_index:
            matched_ngrams.add(ngram)
            matched_ranges.append((start, end))
    item_ids.update(*map(ngram_index.get, matched_ngrams))
    for start, end in sorted(matched_ranges):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(runs[-1][1], end)
        else:
            runs.append((start, end))
    word_spans = (
        [word.span() for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))]
        if runs
        else []
    )
    spans = [(word_spans[start][0], word_spans[end - 1][1]) for start, end in runs]
    return (
        len(words),
        sum(end - start for start, end in runs),
        sorted(item_ids - {None}),
        runs,
        spans,
    )
