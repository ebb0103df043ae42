"""Check that operations that avoid materializing whole conversations match `format`. All turns are synthetic."""

import random
from dataclasses import replace

from claimwright.llm.chat import INSTRUCT_TEMPLATE
from claimwright.llm.tables import SCHEMAS
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns


def test_check_order_and_segments_match_format_output(spark):
    rng, rows = random.Random(0), []
    for conv_id in [None, *range(60)]:
        turn_step = rng.choice([1, 3_000, 2**27])
        for i, role in enumerate(
            ["user", "assistant", "tool", "assistant", "user"][: rng.randint(1, 5)]
        ):
            turn, role = (
                None if rng.random() < 0.05 else value
                for value in ((i - 2) * turn_step, role)
            )
            n_copies = 40 if role == "tool" or rng.random() < 0.1 else 1
            rows += [
                (conv_id, turn, role, rng.choice([*EDGE_CASE_TEXTS, "</s>"]))
            ] * n_copies
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["conversations"])
    )

    chats = INSTRUCT_TEMPLATE.format(turns_df).collect()
    assert {chat.status for chat in chats} == {"complete", "unfinished", "out_of_order"}
    expected_statuses = {
        (chat.conv_id, chat.first_bad_turn, chat.status) for chat in chats
    }
    assert (
        set(map(tuple, INSTRUCT_TEMPLATE.check_order(turns_df).collect()))
        == expected_statuses
    )

    segment_rows = INSTRUCT_TEMPLATE.segments(turns_df).collect()
    segment_rows.sort(key=lambda row: (row.turn is None, row.turn, row.role, row.text))
    for chat in chats:
        assert [
            seg
            for row in segment_rows
            if row.conv_id == chat.conv_id
            for seg in row.segments
        ] == chat.segments
    assert INSTRUCT_TEMPLATE.check_order(turns_df.limit(0)).isEmpty()


def test_check_order_follows_cyclic_transitions_for_heavily_duplicated_turn(spark):
    three_state_cycle = {
        "start": {"user": "one"},
        "one": {"user": "two"},
        "two": {"user": "start"},
    }
    template = replace(
        INSTRUCT_TEMPLATE, transitions=three_state_cycle, final_states=("start",)
    )
    turns_df = spark.range(599_999).selectExpr(
        "id % 2 AS conv_id", "0L AS turn", "'user' AS role"
    )
    assert sorted(template.check_order(turns_df).collect()) == [
        (0, None, "complete"),
        (1, None, "unfinished"),
    ]
