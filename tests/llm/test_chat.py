"""Round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from cartlake.llm import sql
from cartlake.llm.chat import (
    ESCAPE,
    INSTRUCT_TEMPLATE,
    RoleFormat,
    format_conversations,
    compute_audit_digests,
    validate_conversations,
)
from cartlake.llm.queries import read_table
from tests.llm.corpora import get_executed_plan, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    make_df,
    collect_dicts,
    collect_sorted_tuples,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def digest(turns: list[tuple]) -> str:
    return hashlib.sha256(
        "".join(f"{role}\n{text}\n" for role, text in turns).encode()
    ).hexdigest()


def test_audit_digests_match_sql_without_python_udfs(spark, shop_dir):
    audit_df = compute_audit_digests(
        format_conversations(read_table(spark, shop_dir, "conversations"))
    )
    assert_matches_sql(
        audit_df.select(audit_df.columns[:5]), shop_dir, sql.CONVERSATION_DIGESTS
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(audit_df))


def test_loss_mask_covers_only_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "No </s>"),
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "Hi"),
    ]
    (chunk,) = collect_dicts(format_conversations(make_df(spark, TURNS_SCHEMA, rows)))
    assert chunk["text"] == f"[SYS]Be brief[/SYS][INST]Hi[/INST]<s>No <{ESCAPE}/s></s>"
    assert [segment["text"] for segment in chunk["segments"] if segment["loss"]] == [
        f"No <{ESCAPE}/s>"
    ]


def test_escaping_prevents_turn_injection(spark):
    rng = random.Random(0)
    fragments = [
        *INSTRUCT_TEMPLATE.control_strings,
        ESCAPE,
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "$1",
        "\\",
        "😀",
    ]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(600)
    ]
    turns = [
        (rng.choice(["user", "assistant", text[::-1], text]), text)
        for text in adversarial_texts
    ]
    chunks_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, [(0, n, *t) for n, t in enumerate(turns)])
    )
    (chunk,) = collect_dicts(
        chunks_df.withColumn("parsed", INSTRUCT_TEMPLATE.parse(F.col("text")))
    )
    assert [tuple(turn.values()) for turn in chunk["parsed"]] == turns
    assert chunk["text"].count("</s>") == sum(role == "assistant" for role, _ in turns)


@pytest.mark.parametrize("turns_per_piece", [1, 2, 1024])
def test_role_order_validation_is_independent_of_chunk_size(spark, turns_per_piece):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    sequences = [
        "".join(sequence)
        for length in range(1, 6)
        for sequence in product(roles, repeat=length)
    ]
    rows = [
        (n, t, roles[r], "x")
        for n, sequence in enumerate(sequences)
        for t, r in enumerate(sequence, -2)
    ]
    chunks_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, rows), turns_per_piece=turns_per_piece
    )
    assert set(collect_sorted_tuples(validate_conversations(chunks_df))) == {
        (
            n,
            bool(re.fullmatch("s?(ua)*u?", sequence)),
            bool(re.fullmatch("s?(ua)+", sequence)),
        )
        for n, sequence in enumerate(sequences)
    }


def test_formats_edge_case_rows_and_long_conversations(spark, many_tasks):
    long_text = "long </s> " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, "c"),
    ]
    rows += [(1, 5, "assistant", None)] * 2 + [(None, 0, "assistant", long_text)]
    long_conversation = [(["user", "assistant"][n % 2], str(n)) for n in range(5000)]
    rows += [(2, n, *turn) for n, turn in enumerate(long_conversation)]
    chunks_df = format_conversations(
        with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows).repartition(3))
    )
    assert chunks_df.where("conv_id = 2").count() == 5
    normalized_turns = [
        ("", "c"),
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "")] * 2,
        ("user", "last"),
    ]
    assert collect_sorted_tuples(
        compute_audit_digests(chunks_df),
        "conv_id",
        "turns_sha256",
        "loss_chars",
        "valid",
    ) == [
        (1, digest(normalized_turns), 0, False),
        (
            2,
            digest(long_conversation),
            sum(len(text) for _, text in long_conversation[1::2]),
            True,
        ),
        (None, digest([("assistant", long_text)]), len(long_text), False),
    ]


def test_chunk_size_is_bounded_with_duplicate_or_null_turn_numbers(spark, many_tasks):
    turns = [(0, "user", f"{n:02d}") for n in range(35)] + [
        (1, "assistant", "same")
    ] * 30
    turns += [(50, "user", "alone")] + [
        (None, "assistant", f"{n:02d}") for n in range(25)
    ]
    rows = [(None, *turn) for turn in reversed(turns)] + [(1, 0, "user", "hi")]
    chunks_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, rows).repartition(3), turns_per_piece=10
    )
    assert max(len(chunk["segments"]) for chunk in collect_dicts(chunks_df)) == 3 * 10
    assert collect_sorted_tuples(
        compute_audit_digests(chunks_df), "conv_id", "turns_sha256"
    ) == [
        (1, digest([("user", "hi")])),
        (None, digest([turn[1:] for turn in turns])),
    ]


@pytest.mark.parametrize(
    "role",
    [RoleFormat("[INST]", "END"), RoleFormat("###", "END"), RoleFormat("<u>", "[/INS")],
)
def test_rejects_ambiguous_template(role):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, roles={**INSTRUCT_TEMPLATE.roles, "tool": role})


def test_empty_input_returns_no_rows(spark):
    assert compute_audit_digests(
        format_conversations(make_df(spark, TURNS_SCHEMA, []))
    ).isEmpty()
