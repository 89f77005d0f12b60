"""Test token files against a reference tokenization of the full texts."""

import os
import pickle
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from cartlake.llm.queries import token_checksums
from cartlake.llm.token_files import (
    TokenFileLayout,
    TokenFile,
    TokenDataset,
    read_documents,
    write_tokens,
)
from cartlake.llm.tokenizing import Encoder, TokenizerConfig, get_word_bpe_config
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_dicts, collect_sorted_tuples

SMALL_LAYOUT = TokenFileLayout(
    sequence_length=16, sequences_per_batch=3, tokens_per_file=200, pad_id=7
)


def byte_bpe_encoding(**options) -> TokenizerConfig:
    return TokenizerConfig(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), **options
    )


def encode(config: TokenizerConfig, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(config.tokenizer_file)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, config.end_id] for encoding in encodings]


def test_token_checksums_match_reference_tokenizer(spark, shop_dir):
    docs = sorted(read_table_rows(shop_dir, "documents"), key=lambda doc: doc["doc_id"])
    expected, offset = set(), 0
    for doc, ids in zip(
        docs, encode(get_word_bpe_config(), [doc["text"] for doc in docs])
    ):
        expected.add(
            (doc["doc_id"], offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        offset += len(ids)
    assert set(collect_sorted_tuples(token_checksums(spark, shop_dir))) == expected


@pytest.mark.parametrize("by_word", [True, False])
def test_edge_case_rows_round_trip(spark, many_tasks, tmp_path, by_word):
    config = get_word_bpe_config() if by_word else byte_bpe_encoding(end_id=70_000)
    texts = [
        None,
        "",
        " \n",
        '"" is the end id',
        "ΟΔΟΣ İ é ́a\xa0b\x1c\x85c\x0b'S <|endoftext|>",
    ]
    rows = [
        *enumerate([*texts, generate_text(20_000, 0), "a " * 47]),
        (9, "twice"),
        (9, "twice"),
    ]
    rows = [(None, "no id"), (-5, "negative"), *rows]
    output_dir = str(tmp_path / "some tokens")
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows[::-1]))
    write_tokens(docs_df, output_dir, config, SMALL_LAYOUT)
    actual = collect_dicts(read_documents(spark, output_dir).orderBy("start"))
    expected = encode(config, [text for _, text in rows])
    assert [row["doc_id"] for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in actual] == expected
    assert [row["start"] for row in actual] == np.cumsum([0, *map(len, expected)])[
        :-1
    ].tolist()


@pytest.fixture(scope="module")
def word_encoders():
    tokenizer = get_word_bpe_config().load()
    return tokenizer, Encoder(
        tokenizer.to_str(), get_word_bpe_config(), np.dtype(np.uint16)
    )


@settings(deadline=None, max_examples=500)
@given(st.text() | st.text("aAsStJ.,!?'-1 \t\x0b\x1c\xa0\u030c"))
def test_per_word_encoding_matches_full_text_encoding(word_encoders, text):
    tokenizer, encoder = word_encoders
    ((_, ids),) = encoder.documents([(0, text.encode())])
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_token_file_supports_zero_copy_random_access(spark, tmp_path):
    texts = [generate_text(n, n) for n in range(30)]
    manifest_df = write_tokens(
        documents(spark, texts), str(tmp_path), get_word_bpe_config(), SMALL_LAYOUT
    )
    tokens, sequence_count = [], 0
    for entry in collect_dicts(manifest_df.orderBy("first_token")):
        assert (entry["first_token"], entry["first_sequence"]) == (
            len(tokens),
            sequence_count,
        )
        with TokenFile(entry["path"]) as token_file:
            reversed_sequences = [
                token_file[index] for index in reversed(range(len(token_file)))
            ]
            for ids, mask in reversed(reversed_sequences):
                is_token = mask.to_numpy(zero_copy_only=False)
                assert (
                    len(ids) == 16
                    and not ids.flags.owndata
                    and set(ids[~is_token]) <= {7}
                )
                tokens += ids[is_token].tolist()
            assert all(mask.false_count == 0 for _, mask in reversed_sequences[1:])
        sequence_count += len(reversed_sequences)
    assert manifest_df.count() > 3
    assert tokens == [
        token for ids in encode(get_word_bpe_config(), texts) for token in ids
    ]


def test_dataset_spans_files_and_views_remain_valid_after_close(spark, tmp_path):
    texts = [generate_text(12, n) for n in range(150)]
    layout = TokenFileLayout(
        sequence_length=16, sequences_per_batch=2, tokens_per_file=1
    )
    assert (
        write_tokens(
            documents(spark, texts), str(tmp_path), get_word_bpe_config(), layout
        ).count()
        == 150
    )
    dataset = pickle.loads(pickle.dumps(TokenDataset(str(tmp_path))))
    views = list(dataset)
    tokens = np.concatenate(
        [ids[mask.to_numpy(zero_copy_only=False)] for ids, mask in views]
    )
    assert tokens.tolist() == [
        token for ids in encode(get_word_bpe_config(), texts) for token in ids
    ]
    assert len(views) == len(dataset) and not any(ids.flags.owndata for ids, _ in views)
    assert dataset[-1][0].tolist() == views[-1][0].tolist()


def test_ignores_orphan_files_and_rejects_overwrite(spark, tmp_path):
    write_tokens(documents(spark, ["one"]), str(tmp_path), get_word_bpe_config())
    (tmp_path / "part-0000000-00000-lost.arrow").write_bytes(b"left by a lost executor")
    with pytest.raises(AnalysisException):
        write_tokens(
            documents(spark, ["two", "three"]), str(tmp_path), get_word_bpe_config()
        )
    assert read_documents(spark, str(tmp_path)).count() == 1


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="white space"):
        write_tokens(
            documents(spark, ["a"]),
            str(tmp_path),
            byte_bpe_encoding(end_id=1, by_word=True),
        )


def test_empty_input_writes_no_token_files(spark, tmp_path):
    assert write_tokens(
        documents(spark, []), str(tmp_path), get_word_bpe_config()
    ).isEmpty()
    assert read_documents(spark, str(tmp_path)).isEmpty()
    assert list(TokenDataset(str(tmp_path))) == []
