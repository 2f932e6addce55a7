"""Format conversations for training with a declarative template and a loss mask.

A finite-state machine over the roles walks each conversation in the order of
its turns, checks that the order is allowed and emits the text as segments,
each with a flag that says whether the model learns from it.  Control strings
inside a turn are escaped with a backslash, so the formatted text can be read
back without loss.

Rows arrive sorted and are handled one by one: a conversation is never held
in memory as a whole, however long it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.executor import ship_by_value

ship_by_value(__name__)


@dataclass(frozen=True)
class Template:
    """Strings around the turns of each role, the roles to learn from, and the allowed order of roles."""

    turns: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST] ", " [/INST]"),
        "assistant": ("<s>", "</s>"),
    })
    #: Around any other role; the role itself stands before the separator.
    other: tuple[str, str, str] = ("<<ROLE>>", "<</ROLE>>", "<</TURN>>")
    learned: frozenset[str] = frozenset({"assistant"})
    #: Roles that may follow each role; "" is the start.
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    })

    def controls(self) -> list[str]:
        """Every control string, without white space around it."""
        marks = [mark.strip() for pair in (*self.turns.values(), self.other) for mark in pair]
        return sorted(set(marks), key=lambda m: (-len(m), m))

    def pattern(self) -> re.Pattern[str]:
        return re.compile("|".join(map(re.escape, self.controls())))

    def segments(self, role: str, text: str, controls: re.Pattern[str]) -> list[tuple[str, bool]]:
        """A turn as (text, learned) pieces."""
        escaped = escape(text, controls)
        if role in self.turns:
            before, after = self.turns[role]
        else:
            before, after = self.other[0] + escape(role, controls) + self.other[1], self.other[2]
        return [(before, False), (escaped, role in self.learned), (after, False)]

    def read(self, formatted: str, controls: re.Pattern[str]) -> tuple[str, str]:
        """The role and text of one formatted turn."""
        for role, (before, after) in self.turns.items():
            if formatted.startswith(before):
                return role, unescape(formatted[len(before) : -len(after)])
        role_end = controls.search(formatted, len(self.other[0]))
        role = formatted[len(self.other[0]) : role_end.start()]
        return unescape(role), unescape(formatted[role_end.end() : -len(self.other[2])])


def escape(text: str, controls: re.Pattern[str]) -> str:
    """Double every backslash and put one after the first character of each control string."""
    return controls.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_task(template: Template):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        controls, conversation, state, place = template.pattern(), None, "", 0
        for rows in batches:
            out = []
            for conv_id, known, role, text in zip(rows["conv_id"], rows["known"], rows["role"], rows["text"]):
                if (known, conv_id if known else 0) != conversation:
                    conversation, state, place = (known, conv_id if known else 0), "", 0
                allowed = role in template.follows.get(state, ())
                segments = [{"text": t, "learned": learned} for t, learned in template.segments(role, text, controls)]
                out.append((conv_id if known else None, place, segments, allowed))
                state, place = role, place + 1
            frame = pd.DataFrame(out, columns=["conv_id", "place", "segments", "allowed"])
            yield frame.astype({"conv_id": "Int64"})

    return run


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per turn, in order within its partition: ``conv_id``, ``place`` from 0, ``segments`` and ``allowed``.

    ``allowed`` is false where the role may not follow the one before.  A null
    role or text counts as empty, turns with a null ``conv_id`` are one
    conversation, and turns of the same number are ordered by role and text.
    """
    rows = turns.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(0)).alias("conv_id"), F.col("conv_id").isNotNull().alias("known"),
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = rows.repartition("conv_id", "known").sortWithinPartitions("conv_id", "known", "turn", "role", "text")
    return ordered.mapInPandas(format_task(template), "conv_id long, place long, segments array<struct<text:string,learned:boolean>>, allowed boolean")


def summarize_task(template: Template):
    """Read the formatted turns back, one conversation after the other."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        controls, current = template.pattern(), None
        columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid_order"]

        def row(c: dict) -> tuple:
            return c["conv_id"], c["turns"], c["read"].hexdigest(), c["loss_chars"], c["loss"].hexdigest(), c["chars"], c["valid"]

        for rows in batches:
            done = []
            for conv_id, place, segments, allowed in zip(rows["conv_id"], rows["place"], rows["segments"], rows["allowed"]):
                if place == 0:
                    if current:
                        done.append(row(current))
                    current = {"conv_id": None if pd.isna(conv_id) else int(conv_id), "turns": 0, "read": sha256(), "loss": sha256(), "loss_chars": 0, "chars": 0, "valid": True}
                formatted = "".join(s["text"] for s in segments)
                role, text = template.read(formatted, controls)
                current["read"].update(f"{role}\n{text}\n".encode())
                current["turns"] += 1
                current["chars"] += len(formatted)
                current["valid"] &= bool(allowed)
                learned = unescape("".join(s["text"] for s in segments if s["learned"]))
                current["loss"].update(learned.encode())
                current["loss_chars"] += len(learned)
            yield pd.DataFrame(done, columns=columns).astype({"conv_id": "Int64"})
        if current:
            yield pd.DataFrame([row(current)], columns=columns).astype({"conv_id": "Int64"})

    return run


def summarize_formatted(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation of ``format_conversations``: digests of what reads back and of what is learned."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid_order boolean"
    return formatted.mapInPandas(summarize_task(template), schema)
