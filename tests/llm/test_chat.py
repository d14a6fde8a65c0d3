"""Test chat formatting. All conversations defined here are synthetic."""

import hashlib
import re
from itertools import groupby, product

import pytest

from chartlake.llm.chat import (
    ChatTemplate,
    format_conversations,
    merge_conversation_parts,
)
from chartlake.llm.queries import chat_digests
from chartlake.session import create_local_df
from tests.llm.support import (
    assert_no_python_udfs,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows

TAGGED_TEMPLATE = ChatTemplate(
    "<|start|>", "<|says|>", "<|end|>", "^", ("assistant", "tool")
)


def make_turns_df(spark, rows):
    turns = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(turns)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_segments_and_loss_flags(spark):
    rows = [(1, 1, "assistant", "a ### b\\"), (1, 0, "user", "</turn>")]
    [conversation] = collect_rows(format_conversations(make_turns_df(spark, rows)))
    assert [tuple(segment.values()) for segment in conversation["segments"]] == [
        ("### user: ", False),
        ("\\2", False),
        ("</turn>\n", False),
        ("### assistant: ", False),
        ("a \\1 b\\0", True),
        ("</turn>\n", False),
    ]


def test_state_machine_validates_role_sequences_across_parts(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
    sequences = [
        "".join(sequence)
        for size in range(1, 6)
        for sequence in product(roles, repeat=size)
    ]
    rows = [
        (conv_id, i, roles[r], "")
        for conv_id, sequence in enumerate(sequences)
        for i, r in enumerate(sequence)
    ]
    parts = format_conversations(make_turns_df(spark, rows), part_turns=2)
    assert parts.selectExpr("max(size(segments))").first()[0] == 6

    actual = {
        row["conv_id"]: row for row in collect_rows(merge_conversation_parts(parts))
    }
    for conv_id, sequence in enumerate(sequences):
        valid = bool(re.fullmatch("s|s?u(a(ua|t+a)*(u|t*))?", sequence))
        assert (actual[conv_id]["valid"], actual[conv_id]["complete"]) == (
            valid,
            valid and sequence[-1] == "a",
        )
        assert len(actual[conv_id]["segments"]) == 3 * len(sequence)


@pytest.mark.parametrize("template", [ChatTemplate(), TAGGED_TEMPLATE])
def test_turns_round_trip_exactly(spark, template):
    fragments = [
        "\\",
        "^",
        "0",
        "1",
        "#",
        "### ",
        "</turn>\n",
        "</turn",
        ": ",
        "<|end|>",
        "\n",
        "😀",
    ]
    adversarial_texts = ["".join(triple) for triple in product(fragments, repeat=3)]
    rows = [tuple(row.values()) for row in read_table_rows("conversations")]
    rows += [
        (-1, n, ("user", "assistant")[n % 2], text)
        for n, text in enumerate(adversarial_texts)
    ]
    rows += [(-2, n, role, "odd role") for n, role in enumerate(adversarial_texts)]
    rows += [
        (-3, None, "assistant", "last"),
        (-3, 0, None, None),
        (None, -4, "user", "no id"),
    ]
    rows += [
        (-4, 0, "assistant", text) for text in ("b", "a", "a", "", "long " * 400_000)
    ]

    def sort_key(row):
        return str(row[0]), row[1] is None, row[1], row[2] or "", row[3] or ""

    expected = {}
    for conv_id, group in groupby(sorted(rows, key=sort_key), lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role in template.loss_roles)
        expected[conv_id] = (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )

    digests = chat_digests(make_turns_df(spark, rows), template)
    assert_no_python_udfs(digests)
    assert {row[0]: row[1:5] for row in digests.collect()} == expected


def test_empty_input_returns_no_conversations(spark):
    assert chat_digests(make_turns_df(spark, [])).isEmpty()


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="Markers"):
        ChatTemplate(turn_end="\n")
