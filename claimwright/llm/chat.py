"""Format conversations as training text with a declarative template, and validate their turn order.

A template defines each role's markers, its loss mask, and a finite-state machine for the allowed
order of roles. A single pass of the state machine over a conversation finds the first out-of-order
turn, and each turn is rendered as a list of segments.

``format`` returns one row per conversation. If a conversation may be too large for one row, ``segments``
and ``check_order`` give the same results without aggregating it into one.
"""

import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    least,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from claimwright.functions.logic import map_lookup

# The dead state, entered after an out-of-order turn. It has no outgoing transitions.
_REJECTED = ""
# A chunk (the "stretch" column) spans 2**12 turn numbers, and 2**16 chunks are combined at a time.
_STRETCH_BITS, _CHAIN_BITS = 12, 16


@dataclass(frozen=True)
class Role:
    """The markers around a role's text, and whether the text and the closing marker contribute to the loss."""

    opening: str
    closing: str
    loss: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: the markers for each role and a state machine for the turn order.

    ``transitions[state][role]`` is the next state; a conversation may end in any of ``final_states``.

    An unknown role's name is written between the first two ``other_role`` markers, and the third closes
    its text. Markers and ``reserved`` strings inside a text are escaped with a backslash after their first
    character, and backslashes are doubled, so no text can inject a turn and escaping is reversible.
    """

    roles: Mapping[str, Role]
    other_role: tuple[str, str, str]
    transitions: Mapping[str, Mapping[str, str]]
    start_state: str
    final_states: Sequence[str]
    reserved: Sequence[str] = ()

    def __post_init__(self) -> None:
        openings = [self.other_role[0], *(role.opening for role in self.roles.values())]
        if len({opening.strip() for opening in openings}) < len(openings):
            raise ValueError("Each role needs an opening marker of its own")
        for marker, other in product(self.control_strings, repeat=2):
            if len(marker) < 2 or "\\" in marker:
                raise ValueError(
                    f"The marker {marker!r} needs two or more characters and no backslash"
                )
            if (
                marker != other
                and marker in other
                or any(other.startswith(marker[i:]) for i in range(1, len(marker)))
            ):
                raise ValueError(f"The markers {marker!r} and {other!r} overlap")

    @property
    def control_strings(self) -> list[str]:
        markers = [
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        ]
        return sorted(
            {marker.strip() for marker in (*markers, *self.other_role, *self.reserved)}
        )

    def escape(self, text: Column) -> Column:
        return regexp_replace(
            text, rf"(?={_regex_alternation(self.control_strings)}|\\).", r"$0\\"
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def format(self, turns: DataFrame) -> DataFrame:
        """Aggregate ``(conv_id, turn, role, text)`` rows into one formatted row per conversation.

        Returns ``conv_id``, ``segments`` (``text`` and ``loss`` of each), their concatenation ``formatted``,
        ``first_bad_turn`` (zero-based; null if the order is valid) and ``status``: ``complete``,
        ``unfinished`` or ``out_of_order``. Every conversation is formatted, regardless of status.

        Null roles and texts become empty strings, and null ids form one conversation. Null turn numbers
        sort last, ties are broken by role and text, and duplicate rows count as separate turns. A
        conversation is one training example, so it must fit in one row; text length is otherwise
        unlimited. Other columns are ignored, and empty input gives empty output.
        """
        role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
        sorted_turns = sort_array(
            collect_list(struct(col("turn").isNull(), "turn", role, text))
        )
        initial = struct(lit(self.start_state).alias("state"), lit(0).alias("steps"))
        return (
            turns.groupBy("conv_id")
            .agg(sorted_turns.alias("turns"))
            .select(
                "conv_id",
                flatten(transform("turns", self._emit)).alias("segments"),
                aggregate("turns", initial, self._step).alias("run"),
            )
            .select(
                "conv_id",
                "segments",
                array_join("segments.text", "").alias("formatted"),
                *self._verdict(),
            )
        )

    def segments(self, turns: DataFrame) -> DataFrame:
        """Return ``(conv_id, turn, role, text, segments)`` for each row, without a shuffle.

        Nulls are handled as in ``format``.
        """
        role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
        return turns.select(
            "conv_id",
            "turn",
            role,
            text,
            self._emit(struct(role, text)).alias("segments"),
        )

    def check_order(self, turns: DataFrame) -> DataFrame:
        """Return ``(conv_id, first_bad_turn, status)`` as in ``format``, for conversations of any size.

        Duplicate turns are counted before the shuffle. The state machine runs over each chunk of turn numbers
        from every possible state, and only those results are combined, so no task needs more than a chunk at once.
        """
        states = lit(self._states)
        starts = transform(
            states,
            lambda state: struct(
                state.alias("state"), lit(0).cast("long").alias("steps")
            ),
        )

        def lookup_result(results: Column, state: Column) -> Column:
            return element_at(results, array_position(states, state).cast("int"))

        def combine(acc: Column, chunk: Column) -> Column:
            chunk_result = lookup_result(chunk["runs"], acc["state"])
            return struct(
                chunk_result["state"].alias("state"),
                (acc["steps"] + chunk_result["steps"]).alias("steps"),
            )

        def fold(
            df: DataFrame, chunk_id: Column, merge: Callable[[Column, Column], Column]
        ) -> DataFrame:
            sorted_rows = sort_array(
                collect_list(struct(col("turn").isNull(), *df.columns[1:]))
            )
            grouped = df.groupBy("conv_id", chunk_id.alias("stretch")).agg(
                sorted_rows.alias("parts")
            )
            results = transform(starts, lambda start: aggregate("parts", start, merge))
            return grouped.select(
                "conv_id", col("stretch").alias("turn"), results.alias("runs")
            )

        turn_counts = turns.groupBy(
            "conv_id", "turn", coalesce("role", lit("")).alias("role")
        ).count()
        per_chunk = fold(
            turn_counts, shiftright("turn", _STRETCH_BITS), self._step_repeatedly
        )
        per_conversation = fold(
            fold(per_chunk, shiftright("turn", _CHAIN_BITS), combine),
            lit(None),
            combine,
        )
        result = lookup_result(col("runs"), lit(self.start_state))
        return per_conversation.withColumn("run", result).select(
            "conv_id", *self._verdict()
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into the ``role`` and ``text`` of each turn."""
        name_prefix, name_suffix, other_closing = self.other_role
        openings = _regex_alternation([role.opening for role in self.roles.values()])
        closings = _regex_alternation(
            [other_closing, *(role.closing for role in self.roles.values())]
        )
        pattern = f"(?s)(?:({openings})|{re.escape(name_prefix)}(.*?){re.escape(name_suffix)})(.*?)(?:{closings})"
        role_by_opening = {role.opening: name for name, role in self.roles.items()}

        def parse_turn(turn: Column) -> Column:
            opening, name, text = (
                regexp_extract(turn, pattern, group) for group in (1, 2, 3)
            )
            role = coalesce(map_lookup(role_by_opening, opening), self.unescape(name))
            return struct(role.alias("role"), self.unescape(text).alias("text"))

        return transform(regexp_extract_all(formatted, lit(pattern), 0), parse_turn)

    @property
    def _states(self) -> list[str]:
        targets = (
            target
            for transitions in self.transitions.values()
            for target in transitions.values()
        )
        return sorted({_REJECTED, self.start_state, *self.transitions, *targets})

    @property
    def _period(self) -> int:
        """The least common multiple of the lengths of all state cycles formed by repeating a single role."""
        period = 1
        for start, transitions in self.transitions.items():
            for role, state in transitions.items():
                visited = []
                while state not in (start, *visited):
                    visited.append(state)
                    state = self.transitions.get(state, {}).get(role, _REJECTED)
                if state == start:
                    period = math.lcm(period, len(visited) + 1)
        return period

    def _verdict(self) -> tuple[Column, Column]:
        """Derive ``first_bad_turn`` and ``status`` from the ``run`` column."""
        is_rejected = col("run.state") == _REJECTED
        status = when(is_rejected, "out_of_order").when(
            col("run.state").isin(*self.final_states), "complete"
        )
        first_bad_turn = when(is_rejected, col("run.steps"))
        return first_bad_turn.alias("first_bad_turn"), status.otherwise(
            "unfinished"
        ).alias("status")

    def _step_repeatedly(self, acc: Column, turn: Column) -> Column:
        """Apply ``count`` transitions for one role, skipping full cycles after as many steps as there are states."""
        count, n_states = turn["count"], len(self._states)
        n_transitions = least(
            count, n_states + pmod(count - n_states, lit(self._period))
        )

        def finalize_steps(result: Column) -> Column:
            steps = when(result["state"] == _REJECTED, result["steps"]).otherwise(
                acc["steps"] + count
            )
            return struct(result["state"].alias("state"), steps.alias("steps"))

        return aggregate(
            array_repeat(turn, n_transitions.cast("int")),
            acc,
            self._step,
            finalize_steps,
        )

    def _step(self, acc: Column, turn: Column) -> Column:
        """Apply one transition, incrementing the step count if the turn is in order."""
        cases = (
            when((acc["state"] == state) & (turn["role"] == role), target)
            for state, targets in self.transitions.items()
            for role, target in targets.items()
        )
        state = coalesce(*cases, lit(_REJECTED))
        return struct(
            state.alias("state"),
            (acc["steps"] + (state != _REJECTED).cast("int")).alias("steps"),
        )

    def _emit(self, turn: Column) -> Column:
        def render(opening: Column, role: Role) -> Column:
            texts = (opening, self.escape(turn["text"]), lit(role.closing))
            segments = zip(texts, (False, role.loss, role.loss_on_closing))
            return array(
                *(
                    struct(text.alias("text"), lit(loss).alias("loss"))
                    for text, loss in segments
                )
            )

        name_prefix, name_suffix, closing = self.other_role
        fallback_opening = concat(
            lit(name_prefix), self.escape(turn["role"]), lit(name_suffix)
        )
        cases = (
            when(turn["role"] == name, render(lit(role.opening), role))
            for name, role in self.roles.items()
        )
        return coalesce(*cases, render(fallback_opening, Role(name_prefix, closing)))


def _regex_alternation(strings: Sequence[str]) -> str:
    return "|".join(map(re.escape, strings))


INSTRUCT_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>\n"),
        "user": Role("[INST]", "[/INST]\n"),
        "assistant": Role("[ANSWER]", "</s>\n", loss=True),
        "tool": Role("[TOOL]", "[/TOOL]\n"),
    },
    other_role=("[ROLE]", "[/ROLE]", "[/TURN]\n"),
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    start_state="start",
    final_states=("answered",),
    reserved=("<s>",),
)
