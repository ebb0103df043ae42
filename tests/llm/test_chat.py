# All conversations in these tests are synthetic.
import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from claimwright.llm.chat import INSTRUCT_TEMPLATE, Role
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def formatted(spark, rows, template=INSTRUCT_TEMPLATE):
    chats_df = template.format(
        with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    )
    return {
        row.conv_id: row
        for row in chats_df.withColumn(
            "turns", template.parse(col("formatted"))
        ).collect()
    }


def test_state_machine_finds_first_out_of_order_turn(spark):
    expected = {
        "system user assistant": ("complete", None),
        "user assistant tool tool assistant": ("complete", None),
        "user assistant user": ("unfinished", None),
        "assistant": ("out_of_order", 0),
        "user user assistant": ("out_of_order", 1),
        "user assistant system user assistant": ("out_of_order", 2),
        "user narrator": ("out_of_order", 1),
    }
    rows = [
        (i, turn, role, "hi")
        for i, roles in enumerate(expected)
        for turn, role in enumerate(roles.split())
    ]
    chats = formatted(spark, rows[::-1])
    assert [
        (chats[i].status, chats[i].first_bad_turn) for i in range(len(expected))
    ] == list(expected.values())


def test_template_applies_role_markers_and_loss_mask(spark):
    roles = {
        "user": Role("<|user|>\n", "<|end|>\n"),
        "assistant": Role("<|bot|>\n", "<|end|>\n", True, True),
    }
    turns = [(1, 0, "user", "Q <|end|>"), (1, 1, "assistant", "A")]
    chat = formatted(spark, turns, replace(INSTRUCT_TEMPLATE, roles=roles))[1]
    assert chat.formatted == "<|user|>\nQ <\\|end|><|end|>\n<|bot|>\nA<|end|>\n"
    assert [segment.text for segment in chat.segments if segment.loss] == [
        "A",
        "<|end|>\n",
    ]
    assert chat.turns == [("user", "Q <|end|>"), ("assistant", "A")]


def test_escaping_prevents_turn_injection(spark):
    rng = random.Random(0)
    markers = INSTRUCT_TEMPLATE.control_strings
    fragments = [
        part for marker in markers for part in (marker, marker[:-1], marker[1:])
    ] + [*"\\\n<[$a🙂"]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 200_000),
        *("".join(rng.choices(fragments, k=n % 9)) for n in range(900)),
    ]
    turns = [
        (rng.choice([*INSTRUCT_TEMPLATE.roles, None, "x[/ROLE]\\"]), text)
        for text in texts
    ]
    chats = formatted(spark, [(i // 5, i, *turn) for i, turn in enumerate(turns)])
    for conv_id, chat in chats.items():
        assert chat.turns == [
            (role or "", text or "")
            for role, text in turns[5 * conv_id : 5 * conv_id + 5]
        ]
        assert not any(
            marker in segment.text
            for segment in chat.segments[1::3]
            for marker in markers
        )


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    assert [turn.text for turn in formatted(spark, rows)[None].turns] == [
        "a",
        "a",
        "b",
        "last",
    ]
    assert formatted(spark, []) == {}


@pytest.mark.parametrize("reserved", ["<", "[INST]x", "s>>", "a\\b"])
def test_rejects_ambiguous_markers(reserved):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, reserved=[reserved])
