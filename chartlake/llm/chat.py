"""Chat formatting and role order validation by finite-state machine, using Spark built-ins."""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    lit,
    map_from_arrays,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from chartlake.llm.expressions import or_empty

INVALID = "invalid"

# Transition table of state -> {allowed role: next state}. The first key is the initial state.
ALTERNATING_TURN_TRANSITIONS = {
    "start": {"system": "briefed", "user": "asked"},
    "briefed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "informed"},
    "informed": {"tool": "informed", "assistant": "answered"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """The allowed turn order and the turn format: `turn_start`, role, `role_end`, text, `turn_end`.

    Within a text, the escape character and both turn markers (with or without their surrounding
    whitespace) are replaced by the escape character plus a digit. This prevents turn injection.
    """

    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = "</turn>\n"
    escape: str = "\\"
    loss_roles: Collection[str] = ("assistant",)
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=ALTERNATING_TURN_TRANSITIONS.copy
    )
    final_states: Collection[str] = ("answered",)

    def __post_init__(self):
        markers = [marker for marker, _ in self._codes[1:]]
        has_conflict = any(
            re.search(f"^[0-9]|{re.escape(self.escape)}", marker) for marker in markers
        )
        if (
            len(self.escape) != 1
            or self.escape.isdigit()
            or not all(markers)
            or has_conflict
        ):
            raise ValueError(
                "Markers may not be blank, start with a digit or hold the escape."
            )

    @property
    def _codes(self) -> list[tuple[str, str]]:
        markers = (self.escape, self.turn_start, self.turn_end, self.role_end)
        return [
            (marker.strip(), f"{self.escape}{digit}")
            for digit, marker in enumerate(markers)
        ]

    def escaped(self, text: Column, is_role: bool = False) -> Column:
        for marker, escape_sequence in self._codes if is_role else self._codes[:-1]:
            text = replace(text, lit(marker), lit(escape_sequence))
        return text

    def unescaped(self, text: Column) -> Column:
        for marker, escape_sequence in reversed(self._codes):
            text = replace(text, lit(escape_sequence), lit(marker))
        return text

    def step(self, state: Column, role: Column) -> Column:
        """Return the next state. An out-of-order role leads to the absorbing `INVALID` state."""
        cases = [
            ((state == source) & (role == allowed_role), target)
            for source, targets in self.transitions.items()
            for allowed_role, target in targets.items()
        ]
        return coalesce(
            *(when(condition, target) for condition, target in cases), lit(INVALID)
        )

    def segments(self, turn: Column) -> Column:
        """Return a turn's header, body and footer. Only the body can contribute to the loss."""
        role = self.escaped(turn["role"], is_role=True)
        parts = (
            (concat(lit(self.turn_start), role, lit(self.role_end)), lit(False)),
            (self.escaped(turn["text"]), turn["role"].isin(*self.loss_roles)),
            (lit(self.turn_end), lit(False)),
        )
        return array(
            *(struct(text.alias("text"), loss.alias("loss")) for text, loss in parts)
        )

    def parsed(self, formatted: Column) -> Column:
        """Parse a formatted string back into the original `role` and `text` of each turn."""

        def parse_turn(raw_turn: Column) -> Column:
            fields = split(raw_turn, re.escape(self.role_end), 2)
            role = self.unescaped(substr(fields[0], lit(len(self.turn_start) + 1)))
            return struct(role.alias("role"), self.unescaped(fields[1]).alias("text"))

        raw_turns = F.filter(
            split(formatted, re.escape(self.turn_end)), lambda turn: turn != ""
        )
        return transform(raw_turns, parse_turn)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as `segments` of `text` and `loss`.

    Returns one row per conversation and `part`. A part spans `part_turns` turn numbers, so long
    conversations are distributed across tasks. Each row also has conversation-level columns: the
    number of `parts`, whether the turn order is `valid`, and whether the conversation is also
    `complete` (ends in a final state). Invalid conversations are still formatted in full.

    Null texts and roles are treated as empty, and an empty role is invalid. Null turn numbers sort
    last. Tied and duplicate turns are all kept, ordered by role and text. Rows with a null
    `conv_id` form one conversation. Other columns are ignored, and empty input gives empty output.
    """
    position = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    turns_df = turns_df.select(
        # A struct join key lets null ids match. A null-safe join would reshuffle the texts.
        struct("conv_id").alias("key"),
        floor(position / part_turns).alias("part"),
        position.alias("turn"),
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text")))
    segments = flatten(transform(sorted_turns, lambda turn: template.segments(turn)))
    parts_df = turns_df.groupBy("key", "part").agg(segments.alias("segments"))
    return parts_df.join(
        _compute_final_states(turns_df, template), ["key", "part"]
    ).select(
        "key.conv_id",
        "part",
        "parts",
        "segments",
        (col("state") != INVALID).alias("valid"),
        col("state").isin(*template.final_states).alias("complete"),
    )


def _compute_final_states(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one row per part with its conversation's end `state` and number of `parts`.

    The state machine is run over each part from every possible start state. The resulting small
    start-to-end state maps are then composed in part order.
    """
    states = lit(list(template.transitions))

    def run_state_machine(state: Column) -> Column:
        return aggregate(
            "roles", state, lambda current, role: template.step(current, role)
        )

    def compose(state: Column, part: Column) -> Column:
        transition_map = map_from_arrays(states, part["ends"])
        return coalesce(try_element_at(transition_map, state), lit(INVALID))

    return (
        turns_df.groupBy("key", "part")
        .agg(sort_array(collect_list(struct("turn", "role")))["role"].alias("roles"))
        .withColumn("ends", transform(states, run_state_machine))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("part", "ends"))).alias("parts"))
        .withColumn("state", aggregate("parts", states[0], compose))
        .selectExpr(
            "key", "state", "size(parts) AS parts", "explode(parts.part) AS part"
        )
    )


def merge_conversation_parts(parts_df: DataFrame) -> DataFrame:
    """Merge parts into one row per conversation. Each conversation must fit in a Spark row."""
    sorted_parts = sort_array(collect_list(struct("part", "segments")))
    merged_df = (
        parts_df.filter("parts > 1")
        .groupBy("conv_id", "valid", "complete")
        .agg(flatten(sorted_parts["segments"]).alias("segments"))
    )
    return parts_df.filter("parts = 1").select(*merged_df.columns).union(merged_df)
