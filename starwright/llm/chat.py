"""Chat formatting with Spark expressions only.

The turns of a conversation are collected as structs, sorted, and written as
one string.  Adjacent turns of the same role share one block:

    <|start|>user<|text|>first<|next|>second<|end|>\\n

Marks are the only places where ``<`` is followed by ``|``.  A text that holds
``<|`` gets a backslash between the two characters, and a text that already
holds ``<\\|`` gets one more, so each text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>\n"


def escaped(text: Column) -> Column:
    """``text`` with a backslash more in each ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(
    turns: DataFrame,
    conversation: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    learn_from: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``conversation``, ``segments`` and ``formatted``.

    ``formatted`` is the conversation as one string.  ``segments`` is the same
    string cut into structs ``(text, loss)``; ``loss`` is true for exactly the
    texts of the role ``learn_from``, without marks.

    Turns are sorted by ``order`` (null first), then by role and text, so ties
    and repeated rows have a fixed place; repeated rows are all kept.  A null
    role or text counts as empty.  A null conversation id is a conversation of
    its own.  Other columns are ignored.
    """
    rows = turns.select(
        F.col(conversation).alias("_conv"),
        F.struct(
            F.col(order).alias("at"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        ).alias("_turn"),
    )
    sorted_turns = rows.groupBy("_conv").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    roles = F.col("_turns.role")
    same_as_before = F.zip_with(
        roles,
        F.concat(F.array(F.lit(None).cast("string")), F.slice(roles, 1, F.size(roles) - 1)),
        lambda now, before: now.eqNullSafe(before),
    )
    mark = lambda turn, joined: F.when(joined, F.lit(NEXT)).otherwise(
        F.concat(F.lit(START), escaped(turn["role"]), F.lit(TEXT))
    )
    pairs = F.zip_with(
        "_turns",
        same_as_before,
        lambda turn, joined: F.array(
            F.struct(mark(turn, joined).alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(turn["text"]).alias("text"), (turn["role"] == learn_from).alias("loss")),
        ),
    )
    # a block ends where the next turn starts another one, or with the conversation
    closed = F.zip_with(
        pairs,
        F.concat(F.slice(same_as_before, 2, F.size(roles)), F.array(F.lit(False))),
        lambda pair, goes_on: F.when(goes_on, pair).otherwise(
            F.concat(pair, F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss"))))
        ),
    )
    return sorted_turns.select(F.col("_conv").alias(conversation), F.flatten(closed).alias("segments")).select(
        conversation, "segments", F.array_join("segments.text", "").alias("formatted")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of structs ``(role, text)``."""
    blocks = F.split(formatted, r"<\|end\|>\n", -1)
    blocks = F.slice(blocks, 1, F.size(blocks) - 1)  # nothing follows the last end mark

    def turns_of(block: Column) -> Column:
        halves = F.split(F.substring(block, len(START) + 1, 2**31 - 1), r"<\|text\|>", 2)
        return F.transform(
            F.split(halves[1], r"<\|next\|>", -1),
            lambda part: F.struct(unescaped(halves[0]).alias("role"), unescaped(part).alias("text")),
        )

    return F.flatten(F.transform(blocks, turns_of))


def chat_digest(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return counts and digests of what was read.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``:
    the first digest covers role and text of every turn, the second one all
    text that a model would learn from.
    """
    chats = format_chats(turns)
    learned = F.array_join(
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), ""
    )
    read = chats.select("conv_id", read_turns(F.col("formatted")).alias("_read"), learned.alias("_loss"), "formatted")
    lines = F.transform("_read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("_read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
