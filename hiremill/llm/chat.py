"""Conversations as training examples: one per assistant turn, with all turns before it as context.

Only built-in functions are used. A conversation's turns are rendered once, in *parts* of a bounded number
of turns, and each part then emits its share of every example that reaches into it. So the texts are
shuffled once, and a very long conversation spreads over many tasks. ``format_examples`` gives whole
examples, and ``expand_replies`` their parts, for readers that can stream them.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremill.frames import column_named
from hiremill.llm.inputs import sanitize_text

TURNS_PER_PART = 64
_PART_KEYS = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn reads ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Where a role or text holds one of these marks or of the ``reserved`` strings, its first character is
    written as a numeric reference: ``</s>`` becomes ``&#60;/s>``. So is the ``&`` of ``&#``, which makes
    the escape reversible.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        inner = "&#;0123456789" + "".join(control[1:] for control in self.controls)
        if any(
            not control or control[0] in inner or "&" in control
            for control in self.controls
        ):
            raise ValueError(
                "a control string must start with a sign found inside none of them, and hold no '&'"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        for control in ("&#", *self.controls):
            text = F.replace(
                text, F.lit(control), F.lit(f"&#{ord(control[0])};{control[1:]}")
            )
        return text

    def unescape(self, text: Column) -> Column:
        for sign in dict.fromkeys(control[0] for control in (*self.controls, "&#")):
            text = F.replace(text, F.lit(f"&#{ord(sign)};"), F.lit(sign))
        return text

    def render(self, role: Column, text: Column) -> Column:
        header = F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(self.role_end)
        )
        return F.concat(header, self.escape(text), F.lit(self.turn_end))

    def parse(self, formatted: Column) -> Column:
        """The ``role`` and ``text`` of each turn in a row of rendered turns."""

        def read(turn: Column) -> Column:
            body = F.split_part(turn, F.lit(self.turn_end), F.lit(1))
            role, text = (
                self.unescape(F.split_part(body, F.lit(self.role_end), F.lit(field)))
                for field in (1, 2)
            )
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_start)), ""), read
        )


def format_examples(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), **options
) -> DataFrame:
    """One row per example, however long: ``conv_id``, ``example``, ``formatted``, ``loss_start`` and ``loss_length``.

    The ``options`` and the treatment of odd rows are those of ``expand_replies``. Only the examples of
    conversations with several parts are shuffled again, each to a task of its own.
    """
    parts = expand_replies(turns, template, **options)
    formatted = F.array_join(
        F.sort_array(F.collect_list(F.struct("part", "formatted")))["formatted"], ""
    )
    joined = (
        parts.filter("n_parts > 1")
        .groupBy("conv_id", "example")
        .agg(formatted, F.max("loss_length"))
    )
    whole = (
        parts.filter("n_parts = 1")
        .select("conv_id", "example", "formatted", "loss_length")
        .union(joined)
    )
    return whole.select(
        "conv_id", "example", "formatted", _loss_start_offset(template), "loss_length"
    )


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    keep_unanswered: bool = False,
    assistant: str = "assistant",
    part_turns: int = TURNS_PER_PART,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Make an example of every ``assistant`` turn, in which only that turn's text is trainable.

    Returns ``conv_id``, ``example`` (from 0), ``n_examples``, ``part``, ``n_parts`` (of the conversation),
    ``formatted``, and the loss mask as ``loss_start`` (from 0) and ``loss_length`` in code points. An
    example is the ``formatted`` of its rows in the order of ``part``, which is the turn number divided by
    ``part_turns``; so it is a single row unless the conversation is long. Rows of mere context have a
    null mask. With ``keep_unanswered``, a conversation that does not end in a reply gets a last
    example without a mask, so that no turn is missing from the output.

    Turns are ordered by number, nulls first, then by role and text; repeated rows are repeated turns.
    A null role or text is empty, and long texts are not cut. Rows without a conversation are left out,
    and other columns are ignored. An empty table gives no rows.
    """
    rows = turns.filter(column_named(id_column).isNotNull()).select(
        column_named(id_column).alias("conv_id"),
        column_named(turn_column).cast("bigint").alias("turn"),
        sanitize_text(role_column).alias("role"),
        sanitize_text(text_column).alias("text"),
    )
    rows = rows.withColumn(
        "part", F.call_function("div", F.greatest("turn", F.lit(0)), F.lit(part_turns))
    )
    parts = _render_parts(rows, template, assistant).join(
        _map_examples_to_parts(rows, assistant, keep_unanswered), _PART_KEYS
    )
    reached = parts.filter("first_example < n_examples")
    examples = reached.withColumn(
        "example", F.explode(F.sequence("first_example", F.col("n_examples") - 1))
    )

    reply = F.get(
        "replies",
        F.least(F.col("example") - F.col("first_example"), F.size("replies")).cast(
            "int"
        ),
    )
    formatted = F.array_join(
        F.slice("rendered", 1, F.coalesce(reply["n_turns"], F.size("rendered"))), ""
    )
    masked = examples.withColumns(
        {"formatted": formatted, "loss_length": reply["length"]}
    )
    placed = ["conv_id", "example", "n_examples", "part", "n_parts"]
    return masked.select(
        *placed, "formatted", _loss_start_offset(template), "loss_length"
    )


def _loss_start_offset(template: ChatTemplate) -> Column:
    """The trainable reply is always the last turn."""
    return (
        F.length("formatted") - len(template.turn_end) - F.col("loss_length")
    ).alias("loss_start")


def _render_parts(rows: DataFrame, template: ChatTemplate, assistant: str) -> DataFrame:
    """Each part's ``rendered`` turns, and for each of its ``replies`` the turns up to it and its escaped length."""

    def reply(turn: Column, index: Column) -> Column:
        span = F.struct(
            (index + 1).alias("n_turns"),
            F.length(template.escape(turn["text"])).alias("length"),
        )
        return F.when(turn["role"] == assistant, span)

    parts = rows.groupBy(*_PART_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    return parts.select(
        *_PART_KEYS,
        F.transform(
            "turns", lambda turn: template.render(turn["role"], turn["text"])
        ).alias("rendered"),
        F.array_compact(F.transform("turns", reply)).alias("replies"),
    )


def _map_examples_to_parts(
    rows: DataFrame, assistant: str, keep_unanswered: bool
) -> DataFrame:
    """Which examples reach into each part, worked out from one small row per part and without the texts."""
    parts = rows.groupBy(*_PART_KEYS).agg(
        F.count_if(F.col("role") == assistant).alias("n_replies"),
        F.max(F.struct("turn", "role")).alias("last"),
    )
    whole = Window.partitionBy("conv_id")
    unanswered = F.lit(keep_unanswered) & (
        F.max("last").over(whole)["role"] != assistant
    )
    return parts.select(
        *_PART_KEYS,
        (F.sum("n_replies").over(whole.orderBy("part")) - F.col("n_replies")).alias(
            "first_example"
        ),
        (F.sum("n_replies").over(whole) + unanswered.cast("int")).alias("n_examples"),
        F.count("*").over(whole).alias("n_parts"),
    )
