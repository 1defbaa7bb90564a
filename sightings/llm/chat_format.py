"""Chat conversations as training text, with a flag on each segment for the loss.

A template declares the roles, which role may follow which, and the text around a turn. The
roles of a conversation drive a small state machine: its state is the last role seen, and a turn
is valid if the template allows its role there. All of it runs on Spark's own functions.

Control strings inside a turn can't be taken for real ones: wherever `<|` could be read, a
backslash goes between the two characters, and reading the output takes it away again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """What surrounds a turn, which roles may follow which, and whose words are learned.

    `after` maps a role to those allowed next; the empty string stands for the beginning.
    `begin`, `end` start with `<|`, which never occurs in an escaped text.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    after: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    may_end: tuple[str, ...] = ("assistant",)
    learned: tuple[str, ...] = ("assistant",)


CHAT = Template()
_SEGMENTS = "array<struct<text:string,loss:boolean>>"


def escape(text: Column) -> Column:
    r"""Add a backslash to each `<|`, `<\|`, `<\\|` and so on, so that no `<|` remains."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role ends at the first line break, so its own line breaks are written as %0A."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_chats(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per conversation: `conv_id`, `valid` and `segments` of (text, loss).

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by
    `turn` (NULL first), ties by role and text, and repeated rows stay. NULL roles and texts
    are empty. Invalid conversations are formatted too, so a caller decides what to do with
    them. The joined segment texts are the training text.
    """
    row = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def segments(turn: Column) -> Column:
        return F.array(
            F.struct(
                F.concat(F.lit(template.begin), escape_role(turn["role"]), F.lit("\n")).alias("text"),
                F.lit(False).alias("loss"),
            ),
            F.struct(escape(turn["text"]).alias("text"), turn["role"].isin(*template.learned).alias("loss")),
            F.struct(F.lit(template.end + "\n").alias("text"), F.lit(False).alias("loss")),
        )

    return chats.select(
        "conv_id",
        valid_order(F.transform("turns", lambda turn: turn["role"]), template).alias("valid"),
        F.flatten(F.transform("turns", segments)).cast(_SEGMENTS).alias("segments"),
    )


def valid_order(roles: Column, template: Template = CHAT) -> Column:
    """Run the template's state machine over the roles; a forbidden step ends in no state."""
    steps = F.create_map(
        *[F.lit(x) for state, allowed in template.after.items() for x in (state, ",".join(allowed))]
    )

    def step(state: Column, role: Column) -> Column:
        allowed = F.split(F.try_element_at(steps, state), ",")
        return F.when(F.array_contains(allowed, role), role)

    return F.aggregate(roles, F.lit(""), step, lambda state: F.coalesce(state.isin(*template.may_end), F.lit(False)))


def training_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda x: x["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped segment by segment, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda x: x["loss"]), lambda x: unescape(x["text"])), "")


def read_turns(text: Column, template: Template = CHAT) -> Column:
    """The turns of a formatted text: array of (role, text), exactly as they went in."""
    parts = F.filter(F.split(text, _quoted(template.begin), -1), lambda part, i: i > 0)

    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        body = F.substring(part, line + 1, F.char_length(part) - line - len(template.end) - 1)
        return F.struct(
            unescape_role(F.substring(part, F.lit(1), line - 1)).alias("role"), unescape(body).alias("text")
        )

    return F.transform(parts, turn)


def _quoted(text: str) -> str:
    return "\\Q" + text + "\\E"


def chat_digests(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Per conversation: counts and digests of the turns and learned text in its training text.

    Everything is read back from the formatted output, so equal digests before and after show
    that nothing was lost. turns_sha256 covers role, line break, text, line break of each turn.
    """
    formatted = format_chats(turns, template).select(
        "conv_id", "valid", training_text(F.col("segments")).alias("text"), learned_text(F.col("segments")).alias("learned")
    )
    read = formatted.withColumn("turns", read_turns(F.col("text"), template))
    joined = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"),
        "valid",
    )
