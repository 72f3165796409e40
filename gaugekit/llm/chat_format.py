"""Format conversations as training text, with DataFrame functions only.

A declarative template says how turns are marked, which roles may follow each other and whose text
is trained on. A finite-state machine over the roles checks the order of turns. The result is a list
of text segments with a loss flag each; joined, they are the formatted conversation.

Control strings inside a role or text get one more backslash after their first character, also where
they already have some, so they can neither end a turn nor get lost: taking one backslash away again
restores the text exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """How a conversation is written. A turn is turn_open, role, role_close, text, turn_close."""

    turn_open: str = "<|turn|>"
    role_close: str = "\n"
    turn_close: str = "<|end|>"
    #: Strings that never appear inside a formatted role or text.
    controls: tuple[str, ...] = ("<|turn|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]")
    loss_roles: tuple[str, ...] = ("assistant",)
    #: For each state (the last role, or the start) the roles that may come next.
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )

    def __post_init__(self) -> None:
        if not {self.turn_open, self.turn_close} <= set(self.controls):
            raise ValueError("turn_open and turn_close must be control strings")
        for a in self.controls:
            for i in range(1, len(a)):
                if any(a[i:].startswith(b) or b.startswith(a[i:]) for b in self.controls):
                    raise ValueError(f"a control string begins inside {a!r}")

    def _escape_pattern(self, backslashes: str) -> str:
        return "|".join(f"(?<={re.escape(c[0])}){backslashes}(?=\\\\*{re.escape(c[1:])})" for c in sorted(set(self.controls)))

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self._escape_pattern("")), F.lit("\\\\"))

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self._escape_pattern("\\\\")), F.lit(""))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conv_id: segments (text, loss), in_order, and first_misplaced, a place from 0 or null.

    Turns are ordered by turn; those without a number come first, and equal numbers are ordered by
    role and text. A null role or text counts as empty, and repeated rows are turns of their own. A
    conversation in the wrong order is formatted all the same. Rows with a null conv_id form one
    conversation. A conversation becomes one row, so it has to fit in a task's memory.
    """
    clean = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(
            F.col("turn").cast("long").alias("turn"),
            F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        ).alias("said"),
    )
    steps = [f"{state}>{role}" for state, roles in template.order.items() for role in roles]

    def step(seen: Column, said: Column) -> Column:
        allowed = F.concat(seen["state"], F.lit(">"), said["role"]).isin(steps)
        return F.struct(
            said["role"].alias("state"),
            (seen["place"] + 1).alias("place"),
            F.when(seen["wrong"].isNull() & ~allowed, seen["place"]).otherwise(seen["wrong"]).alias("wrong"),
        )

    def segments(said: Column) -> Column:
        before = F.concat(F.lit(template.turn_open), template.escape(said["role"]), F.lit(template.role_close))
        return F.array(
            F.struct(before.alias("text"), F.lit(False).alias("loss")),
            F.struct(template.escape(said["text"]).alias("text"), said["role"].isin(*template.loss_roles).alias("loss")),
            F.struct(F.lit(template.turn_close).alias("text"), F.lit(False).alias("loss")),
        )

    start = F.struct(F.lit(START).alias("state"), F.lit(0).alias("place"), F.lit(None).cast("int").alias("wrong"))
    told = clean.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    checked = told.withColumn("first_misplaced", F.aggregate("said", start, step, lambda end: end["wrong"]))
    return checked.select(
        "conv_id", F.flatten(F.transform("said", segments)).alias("segments"), F.col("first_misplaced").isNull().alias("in_order"), "first_misplaced"
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation, each as role, role_close and text, restored exactly."""
    parts = F.split(formatted, re.escape(template.turn_open))
    turns = F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0)))
    return F.transform(turns, lambda t: template.unescape(F.substring(t, F.lit(1), F.char_length(t) - len(template.turn_close))))


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Sizes and checksums of each conversation, read back from its formatted text and loss segments."""
    formatted = format_conversations(turns, template).withColumn("formatted", formatted_text(F.col("segments")))
    read = formatted.withColumn("turns", read_turns(F.col("formatted"), template)).withColumn(
        "trained", F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
        "first_misplaced",
    )
