"""Format conversations as training text segments with loss flags, using a declarative chat template."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from votemart.operators.numbering import add_row_numbers_per_group
from votemart.operators.skew import join_dimension
from votemart.session import materialize_with_count

# Initial state, before the first turn. Every other state is the role of the previous turn.
START_STATE = None

TURNS_PER_PART = 1_024

_SEGMENTS_TYPE = pa.list_(pa.struct({"text": pa.string(), "loss": pa.bool_()}))


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format, the roles included in the training loss, and the valid role transitions.

    A turn is rendered as ``opening``, the role, ``after_role``, the text and ``closing``. ``transitions`` is a
    finite-state machine mapping each state to the roles allowed next. A conversation must end in one of
    ``final_states``.
    """

    opening: str
    after_role: str
    closing: str
    controls: tuple[str, ...]
    transitions: Mapping[str | None, frozenset[str]]
    final_states: frozenset[str]
    trained_roles: frozenset[str]
    train_on_closing: bool = False

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )
        if not all(
            any(token in delimiter for token in self.controls)
            for delimiter in (self.opening, self.closing)
        ):
            raise ValueError("opening and closing must each hold a control string")

    @cached_property
    def _inside_control(self) -> re.Pattern:
        """Pattern matching the position after a control token's first character, even if backslashes follow it."""
        return re.compile(
            "|".join(
                rf"(?<={re.escape(token[0])})(?=\\*{re.escape(token[1:])})"
                for token in self.controls
            )
        )

    def escape(self, text: str) -> str:
        """Insert one backslash into each control token, including already escaped ones. Other text is unchanged."""
        may_contain_token = any(token[1:] in text for token in self.controls)
        return self._inside_control.sub(r"\\", text) if may_contain_token else text

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        return (
            re.sub(rf"(?:{self._inside_control.pattern})\\", "", text)
            if "\\" in text
            else text
        )

    def render(
        self,
        turns: Iterable[tuple[str, str]],
        state: str | None = START_STATE,
        is_last: bool = True,
    ) -> dict:
        """Render (role, text) pairs from ``state``, returning their ``segments`` and the first ``error``, if any.

        A turn with an invalid role transition is still rendered, and validation continues from its role.
        """
        segments, errors = [], []
        for role, text in turns:
            if role not in self.transitions.get(state, ()):
                errors.append(
                    f"{role!r} may not "
                    + ("begin" if state is START_STATE else f"follow {state!r}")
                )
            state = role
            is_trained = role in self.trained_roles
            segments += [
                (self.opening + quote(role, safe="") + self.after_role, False),
                (self.escape(text), is_trained),
                (self.closing, is_trained and self.train_on_closing),
            ]
        if is_last and state not in self.final_states:
            errors.append(f"{state!r} may not end")
        return {"segments": segments, "error": errors[0] if errors else None}

    def parse(self, formatted_text: str) -> list[tuple[str, str]]:
        """Parse concatenated segments back into (role, text) pairs."""
        turns = (
            turn.removeprefix(self.opening).partition(self.after_role)
            for turn in formatted_text.split(self.closing)
        )
        return [
            (unquote(role), self.unescape(text))
            for role, separator, text in turns
            if separator
        ]


CHATML = ChatTemplate(
    opening="<|im_start|>",
    after_role="\n",
    closing="<|im_end|>\n",
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    transitions={
        START_STATE: frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user", "tool"}),
        "tool": frozenset({"assistant", "tool"}),
    },
    final_states=frozenset({"assistant", "user"}),
    trained_roles=frozenset({"assistant"}),
)


def _group_short_conversations(turns_df: DataFrame) -> DataFrame:
    sorted_turns = sort_array(
        collect_list(struct(col("turn").isNull(), "turn", "role", "text"))
    )
    grouped_df = turns_df.groupBy("key").agg(sorted_turns.alias("turns"))
    part_cols = (
        lit(0).cast("long").alias("part"),
        lit(1).cast("long").alias("n_parts"),
    )
    return grouped_df.select(
        "key",
        *part_cols,
        lit(START_STATE).cast("string").alias("state"),
        "turns.role",
        "turns.text",
    )


def _split_long_conversations(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long conversations into parts, setting each part's initial ``state`` to the preceding turn's role."""
    numbered_df = add_row_numbers_per_group(
        turns_df, "key", [col("turn").asc_nulls_last(), "role", "text"], "position"
    )
    current_part, next_part = (
        floor((col("position") + offset) / turns_per_part) for offset in (-1, 0)
    )
    n_parts = ceil(col("count") / turns_per_part).alias("n_parts")
    exploded_df = numbered_df.select(
        "*", n_parts, explode(sequence(current_part, next_part)).alias("part")
    )
    is_current_part = col("part") == current_part
    grouped = exploded_df.filter(col("part") < col("n_parts")).groupBy(
        "key", "part", "n_parts"
    )
    parts_df = grouped.agg(
        F.max(when(~is_current_part, col("role"))).alias("state"),
        sort_array(
            collect_list(when(is_current_part, struct("position", "role", "text")))
        ).alias("turns"),
    )
    return parts_df.select(
        "key", "part", "n_parts", "state", "turns.role", "turns.text"
    )


def _build_conversation_parts(
    conversations_df: DataFrame, turns_per_part: int
) -> DataFrame:
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    # Wrap the id in a struct to make the join key null-safe.
    turns_df = conversations_df.select(
        struct("conv_id").alias("key"), "turn", role, text
    )
    long_keys_df, long_count = materialize_with_count(
        turns_df.groupBy("key").count().filter(col("count") > turns_per_part)
    )
    if not long_count:
        return _group_short_conversations(turns_df)
    short_df, long_df = (
        join_dimension(
            turns_df,
            long_keys_df,
            "key",
            spread_by="text",
            how=how,
            dimension_rows=long_count,
        )
        for how in ("left_anti", "inner")
    )
    return _group_short_conversations(short_df).unionByName(
        _split_long_conversations(long_df, turns_per_part)
    )


def format_conversations(
    conversations_df: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns ``conv_id``, ``part`` (0-based), ``n_parts``, ``segments`` (text and loss flag) and ``error`` (the first
    role-order violation, or null). Each conversation yields one row unless it has more than ``turns_per_part`` turns.

    All turns are kept, including duplicates. Turns are ordered by ``turn`` with nulls last, then by role and text.
    A null role or text becomes an empty string, and rows with a null ``conv_id`` form a single conversation.
    """

    @arrow_udf("segments array<struct<text: string, loss: boolean>>, error string")
    def render(
        roles: pa.Array, texts: pa.Array, states: pa.Array, is_last_flags: pa.Array
    ) -> pa.Array:
        parts = (
            [value.as_py() for value in part]
            for part in zip(roles, texts, states, is_last_flags)
        )
        rendered = [
            template.render(zip(role, text), state, is_last)
            for role, text, state, is_last in parts
        ]
        return pa.array(
            rendered, pa.struct({"segments": _SEGMENTS_TYPE, "error": pa.string()})
        )

    rendered_col = render("role", "text", "state", col("part") == col("n_parts") - 1)
    parts_df = _build_conversation_parts(conversations_df, turns_per_part).withColumn(
        "rendered", rendered_col
    )
    return parts_df.select("key.conv_id", "part", "n_parts", "rendered.*")
