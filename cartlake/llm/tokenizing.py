"""Encoding a task's texts with a tokenizer of the `tokenizers` library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cartlake.llm.tasks import chunk_by_weight

_TEXT_BYTES_PER_BATCH = 2 << 20
_WORD_CACHE_SIZE = 500_000

# Latin, Greek and Cyrillic letters, none of which combines with its neighbours, and then ASCII
# punctuation that can't be part of a contraction or a special token.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PUNCTUATION_REGEX = r"[!-&(-/:;=?@]*"

_PROBE_TEXT = " Two  WORDS,\tit's unbelievable?!\n\n42 caf\xe9 \u0301 I.\r\n"


@dataclass(frozen=True)
class TokenizerConfig:
    """A tokenizer file and the id that ends a document.

    Set `by_word` for a tokenizer that drops white space and cuts between letters and punctuation.
    Each different word is then encoded once, which gives the same ids several times as fast.
    """

    tokenizer_file: str
    end_id: int
    by_word: bool = False

    def load(self) -> Tokenizer:
        """The tokenizer, set to encode texts whole. Fails if `by_word` changes a probe's ids."""
        tokenizer = Tokenizer.from_file(self.tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encoder = Encoder(tokenizer.to_str(), self, np.dtype(np.uint32))
        ((_, ids),) = encoder.documents([(0, _PROBE_TEXT.encode())])
        if (
            ids[:-1].tolist()
            != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"{self.tokenizer_file} can't be cut at white space and punctuation"
            )
        return tokenizer


def get_word_bpe_config(folder: str | None = None) -> TokenizerConfig:
    """The 49k word BPE in `folder`, by default `TOKENIZER_DIR`, with 1 after each document."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return TokenizerConfig(
        os.path.join(folder, "word_bpe_49k.json"), end_id=1, by_word=True
    )


class Encoder:
    """One task's tokenizer, with the packed ids of the words that it has met."""

    def __init__(self, definition: str, encoding: TokenizerConfig, id_type: np.dtype):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._encoding = encoding
        self._id_type = id_type
        self._known = {}
        self._pieces = {}
        forms = {letter: self._model_inputs(letter) for letter in _LETTERS}
        plain = {
            letter: pieces[0] for letter, pieces in forms.items() if len(pieces) == 1
        }
        self._as_model_input = str.maketrans(plain)
        self._plain_word = re.compile(f"([{''.join(plain)}]+)({_PUNCTUATION_REGEX})")

    def documents(
        self, rows: Iterable[tuple]
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Each row's id with the ids of its UTF-8 text and the end id."""
        end = self._packed([self._encoding.end_id])
        for run in chunk_by_weight(
            rows, lambda row: len(row[1]) + 64, _TEXT_BYTES_PER_BATCH
        ):
            doc_ids, texts = zip(*run)
            packed = (
                self._by_word(texts)
                if self._encoding.by_word
                else map(self._whole, texts)
            )
            yield from zip(
                doc_ids, (np.frombuffer(ids + end, self._id_type) for ids in packed)
            )

    def _by_word(self, texts: Sequence[bytes]) -> list[bytes]:
        split = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = split.flatten().dictionary_encode()
        different = words.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False)
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known, self._pieces = {}, {}
        for word in filterfalse(self._known.__contains__, different):
            self._learn(word)
        ids = pa.array(list(map(self._known.get, different)), pa.binary()).take(
            words.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(split.offsets, ids), b""
        ).to_pylist()

    def _learn(self, word: bytes) -> None:
        # Normalising and splitting cost more than the model does, and letters can be done singly.
        if plain := self._plain_word.fullmatch(word.decode(errors="replace")):
            letters = plain[1].translate(self._as_model_input)
            self._known[word] = self._piece(letters) + self._piece(plain[2])
        else:
            self._known[word] = self._whole(word)

    def _piece(self, piece: str) -> bytes:
        if (ids := self._pieces.get(piece)) is None:
            tokens = self._model.tokenize(piece)
            ids = self._pieces[piece] = self._packed([token.id for token in tokens])
        return ids

    def _model_inputs(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in splitter.pre_tokenize_str(text)]
            if splitter
            else [text]
        )

    def _whole(self, text: bytes) -> bytes:
        decoded = [text.decode(errors="replace")]
        (encoded,) = self._tokenizer.encode_batch_fast(
            decoded, add_special_tokens=False
        )
        return self._packed(encoded.ids)

    def _packed(self, ids: list[int]) -> bytes:
        return array(self._id_type.char, ids).tobytes()
