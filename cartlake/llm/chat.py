"""Format conversations as training text using a declarative template and only DataFrame operations.

A template is a finite-state machine over roles. Each turn triggers a state transition and emits
three segments, each with a loss flag: the role's opening tag, the escaped text and the closing tag.

A null text or role is treated as an empty string, and text is never truncated. Turns are sorted by
turn number, nulls last, with ties broken by role and text. Duplicate rows are kept as separate
turns, and rows with a null ID form one conversation. A conversation with an invalid role order is
flagged but still formatted. Other columns are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.columns import null_to_empty
from cartlake.operators.joins import null_safe_join
from cartlake.operators.ordered import sort_within_groups, group_row_number
from cartlake.workspace import materialize

# Inserted after the first character of any control string in the text. Escaped by doubling.
ESCAPE = "\N{SYMBOL FOR ESCAPE}"

START, REJECTED = "start", "rejected"
TURNS_PER_CHUNK = 1024


@dataclass(frozen=True)
class RoleFormat:
    """A role's opening and closing tags, and the loss flags for its text and closing tag."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template. `transitions` maps state and role to the next state, starting at `START`.

    A role not in `roles` uses the `other` format, with its name and `name_end` before its text.
    """

    roles: Mapping[str, RoleFormat]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]
    other: RoleFormat = RoleFormat("[ROLE]", "[/ROLE]")
    name_end: str = "[TEXT]"

    def __post_init__(self) -> None:
        openings = [role.opening for role in (*self.roles.values(), self.other)]
        if len(set(openings)) < len(openings):
            raise ValueError("Every role needs an opening of its own")
        for token in self.control_strings:
            other_tokens = [other for other in self.control_strings if other != token]
            suffixes = tuple(token[i:] for i in range(1, len(token)))
            has_overlap = any(
                other.startswith(suffixes) for other in self.control_strings
            )
            if (
                len(token) < 2
                or ESCAPE in token
                or has_overlap
                or any(token in other for other in other_tokens)
            ):
                raise ValueError(
                    f"{token!r} can't be told from a text or another control string"
                )

    @property
    def control_strings(self) -> list[str]:
        roles = (*self.roles.values(), self.other)
        return sorted(
            {self.name_end, *(r.opening for r in roles), *(r.closing for r in roles)}
        )

    @property
    def states(self) -> list[str]:
        target_states = (
            state for targets in self.transitions.values() for state in targets.values()
        )
        return sorted({START, REJECTED, *target_states})

    def step(self, state: Column, role: Column) -> Column:
        """Return the next state after a turn. `REJECTED` is an absorbing state."""
        next_state = F.when(F.lit(False), REJECTED)
        for source_state, targets in self.transitions.items():
            for role_name, target_state in targets.items():
                next_state = next_state.when(
                    (state == source_state) & (role == role_name), target_state
                )
        return next_state.otherwise(REJECTED)

    def emit(self, role: Column, text: Column) -> Column:
        """Return the segments of one turn as an array of (`text`, `loss`) structs."""

        def build_segments(fmt: RoleFormat, opening: Column) -> Column:
            return F.array(
                _build_segment(opening, False),
                _build_segment(self.escape(text), fmt.loss),
                _build_segment(F.lit(fmt.closing), fmt.closing_loss),
            )

        fallback_opening = F.concat(
            F.lit(self.other.opening), self.escape(role), F.lit(self.name_end)
        )
        segments = build_segments(self.other, fallback_opening)
        for role_name, fmt in self.roles.items():
            segments = F.when(
                role == role_name, build_segments(fmt, F.lit(fmt.opening))
            ).otherwise(segments)
        return segments

    def escape(self, text: Column) -> Column:
        """Escape every control string in the text. Reversed by `unescape`."""
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.control_strings
        ]
        return F.regexp_replace(text, "|".join([ESCAPE, *patterns]), f"$0{ESCAPE}")

    def parse(self, formatted_text: Column) -> Column:
        """Parse formatted text into an array of (`role`, `text`) structs, one per turn."""
        formats = (*self.roles.values(), self.other)
        turn_pattern = "|".join(
            f"{re.escape(fmt.opening)}.*?{re.escape(fmt.closing)}" for fmt in formats
        )

        def parse_turn(tagged_turn: Column) -> Column:
            def strip_tags(fmt: RoleFormat) -> Column:
                length = F.length(tagged_turn) - len(fmt.opening) - len(fmt.closing)
                return F.substring(tagged_turn, len(fmt.opening) + 1, length)

            role = unescape(F.substring_index(strip_tags(self.other), self.name_end, 1))
            text = F.substring_index(strip_tags(self.other), self.name_end, -1)
            for role_name, fmt in self.roles.items():
                role = F.when(tagged_turn.startswith(fmt.opening), role_name).otherwise(
                    role
                )
                text = F.when(
                    tagged_turn.startswith(fmt.opening), strip_tags(fmt)
                ).otherwise(text)
            return F.struct(role.alias("role"), unescape(text).alias("text"))

        return F.transform(
            F.regexp_extract_all(formatted_text, F.lit(f"(?s){turn_pattern}"), 0),
            parse_turn,
        )


# An optional system prompt, followed by alternating user and assistant turns.
INSTRUCT_TEMPLATE = ChatTemplate(
    roles={
        "system": RoleFormat("[SYS]", "[/SYS]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("<s>", "</s>", loss=True),
    },
    transitions={
        START: {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final_states=("answered",),
)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, f"{ESCAPE}({ESCAPE}?)", "$1")


def format_conversations(
    df: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    turns_per_piece: int = TURNS_PER_CHUNK,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Return one row per `conv_id` and chunk (`piece`), with its formatted `segments` and `text`.

    A chunk spans `turns_per_piece` turn numbers. Most conversations fit in one chunk, while very
    long ones are distributed across tasks. If duplicate or null turn numbers push a chunk over
    that size, it is split into one row per `part`. `moves` maps each start state to the state
    after the row's turns, so that `validate_conversations` can compose the transitions.
    """
    turn_number = F.col(turn).cast("long")
    message_columns = null_to_empty(role).alias("role"), null_to_empty(text).alias(
        "text"
    )
    turn_struct = F.struct(turn_number.alias("turn"), *message_columns)
    chunk_id = F.call_function("div", turn_number, F.lit(turns_per_piece))
    turns_df = df.select(
        F.col(key).alias("conv_id"), chunk_id.alias("piece"), turn_struct.alias("entry")
    )
    chunks_df = (
        _assign_parts(turns_df, turns_per_piece)
        .groupBy("conv_id", "piece", "part")
        .agg(F.sort_array(F.collect_list("entry")).alias("turns"))
    )
    start_states = F.lit(template.states)
    end_states = F.transform(
        start_states, lambda state: F.reduce("turns.role", state, template.step)
    )
    segments = F.flatten(
        F.transform("turns", lambda t: template.emit(t["role"], t["text"]))
    )
    transitions = F.map_from_arrays(start_states, end_states)
    formatted_df = chunks_df.withColumns(
        {"segments": segments, "moves": transitions}
    ).drop("turns")
    return formatted_df.withColumn("text", F.array_join("segments.text", ""))


def validate_conversations(
    chunks_df: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    **array_columns: Column,
) -> DataFrame:
    """Return one row per `conv_id`, flagging whether its role order is `valid` and `complete`.

    Each of `array_columns` is evaluated per chunk and returned concatenated in chunk order.
    """
    sort_key = F.struct(F.isnull("piece").alias("is_last"), "piece", "part").alias(
        "place"
    )
    content = F.struct(
        sort_key,
        "moves",
        *(column.alias(name) for name, column in array_columns.items()),
    )
    conversations_df = _assemble_conversations(
        chunks_df.select("conv_id", content.alias("content"))
    )
    end_state = F.reduce(
        "pieces.moves", F.lit(START), lambda state, transitions: transitions[state]
    )
    return conversations_df.select(
        "conv_id",
        (end_state != REJECTED).alias("valid"),
        end_state.isin(*template.final_states).alias("complete"),
        *(F.flatten(F.col("pieces")[name]).alias(name) for name in array_columns),
    )


def compute_audit_digests(
    chunks_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Hash each conversation's parsed turns and loss-flagged text, for auditing an export.

    A digest can't be computed per chunk, so unlike formatting this holds a conversation in one row.
    """
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    conversations_df = validate_conversations(
        chunks_df,
        template,
        turns=template.parse(F.col("text")),
        learned=F.transform(loss_texts, unescape),
        lengths=F.array(F.length("text").cast("long")),
    ).withColumn("learned", F.array_join("learned", ""))
    serialized_turns = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return conversations_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.reduce("lengths", F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "formatted_chars"
        ),
        "valid",
        "complete",
    )


def _assign_parts(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add a `part` column that splits each chunk into parts of at most `max_turns` turns."""
    keys = ["conv_id", "piece"]
    oversized_keys_df = materialize(
        turns_df.groupBy(*keys).count().where(F.col("count") > max_turns)
    )
    turns_df = turns_df.withColumn("part", F.lit(0).cast("long"))
    if oversized_keys_df.isEmpty():
        return turns_df
    regular_df, oversized_df = (
        null_safe_join(turns_df, oversized_keys_df, keys, how)
        for how in ("anti", "semi")
    )
    numbered_df = (
        sort_within_groups(oversized_df, keys, ["entry"])
        .measure(place=group_row_number())
        .rows()
    )
    part = F.call_function("div", F.col("place") - 1, F.lit(max_turns))
    return regular_df.unionByName(numbered_df.withColumn("part", part).drop("place"))


def _assemble_conversations(chunks_df: DataFrame) -> DataFrame:
    """Collect each conversation's `content` structs into a sorted `pieces` array.

    Single-chunk conversations bypass the aggregation to avoid a shuffle.
    """

    def compare_chunks(left: Column, right: Column) -> Column:
        return F.when(left["place"] > right["place"], 1).otherwise(-1)

    multi_chunk_ids_df = materialize(
        chunks_df.groupBy("conv_id").count().where("count > 1")
    )
    single_chunk_df, multi_chunk_df = (
        null_safe_join(chunks_df, multi_chunk_ids_df, ["conv_id"], how)
        for how in ("anti", "semi")
    )
    multi_chunk_df = multi_chunk_df.groupBy("conv_id").agg(
        F.array_sort(F.collect_list("content"), compare_chunks)
    )
    return (
        single_chunk_df.select("conv_id", F.array("content"))
        .union(multi_chunk_df)
        .toDF("conv_id", "pieces")
    )


def _build_segment(text: Column, loss: bool) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))
