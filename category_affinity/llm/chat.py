"""Chat formatting: conversations rendered as training text with a loss mask.

A finite-state machine over the roles checks the order of turns, and a
declarative template turns each conversation into text segments, each flagged
as trained on or not.  All of it is Spark SQL expressions over one row per
conversation.

Texts cannot forge a marker.  Wherever a text holds ``<turn`` or ``</turn``
(with any number of backslashes after the ``<``) one more backslash is put
after the ``<``, and reading back takes it out again.  Other backslashes stay
as they are.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers, allowed role order and trained roles of a chat format."""

    open_role: str = '<turn role="'
    close_role: str = '">\n'
    close_turn: str = "</turn>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    next_roles: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    last_roles: tuple[str, ...] = ("assistant",)


TEMPLATE = ChatTemplate()


def escape_text(text: Column) -> Column:
    """Text that holds neither ``<turn`` nor ``</turn``."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", r"<$1")


def _escape_role(role: Column) -> Column:
    return F.regexp_replace(escape_text(role), r'"(\\*>)', r'"\\$1')


def _unescape_role(role: Column) -> Column:
    return unescape_text(F.regexp_replace(role, r'"\\(\\*>)', r'"$1'))


def _final_state(turns: Column, template: ChatTemplate) -> Column:
    """State after the last turn; null once a role appears where it is not allowed."""
    moves = F.create_map(
        *(F.lit(part) for a, roles in template.next_roles.items() for b in roles for part in (f"{a}>{b}", b))
    )
    return F.aggregate(
        turns, F.lit(START), lambda state, turn: F.try_element_at(moves, F.concat(state, F.lit(">"), turn["role"]))
    )


def format_conversations(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """One row per conversation: ``conv_id, valid_order, segments, formatted``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    ``segments`` is an array of (text, loss) whose texts joined are
    ``formatted``; loss is true exactly on the texts of trained roles.
    Conversations whose roles break the order are formatted too, with
    ``valid_order`` false.  A null text or role counts as empty, rows are
    ordered by turn (null first), then role, then text, repeated rows are kept,
    and an empty table gives an empty result.
    """
    empty = F.lit("")
    rows = turns.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
                )
            )
        ).alias("turns")
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def render(turn: Column) -> Column:
        header = F.concat(F.lit(template.open_role), _escape_role(turn["role"]), F.lit(template.close_role))
        return F.array(
            segment(header, F.lit(False)),
            segment(escape_text(turn["text"]), turn["role"].isin(*template.trained_roles)),
            segment(F.lit(template.close_turn), F.lit(False)),
        )

    return (
        rows.withColumn(
            "valid_order", F.coalesce(_final_state(F.col("turns"), template).isin(*template.last_roles), F.lit(False))
        )
        .withColumn("segments", F.flatten(F.transform("turns", render)))
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
        .drop("turns")
    )


def parse_formatted(formatted: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """The (role, text) turns read back from formatted text."""
    parts = F.split(formatted, template.close_turn)
    start = len(template.open_role) + 1

    def read(part: Column) -> Column:
        rest = F.substring(part, F.lit(start), F.length(part))
        role = F.substring_index(rest, template.close_role, 1)
        text = F.substring(rest, F.length(role) + len(template.close_role) + 1, F.length(rest))
        return F.struct(_unescape_role(role).alias("role"), unescape_text(text).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), read)


def conversation_digests(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """Format every conversation and digest what can be read back from the output."""
    read = format_conversations(turns, template).select(
        "conv_id",
        "valid_order",
        parse_formatted(F.col("formatted"), template).alias("turns"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape_text(s["text"])), ""
        ).alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "valid_order",
    )
