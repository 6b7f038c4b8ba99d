"""Chat formatting that treats the template as a black box.

The conversation is rendered turn by turn. Where each output starts with the
one before, the new part is the new turn; a template that changes what it wrote
before is found out. Two renderings of the same turn with different one-letter
texts show where in the turn the text itself stands.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]  # role and text
Template = Callable[[Turns], str]

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without any ``<|``: one more backslash inside each ``<|``, ``<\\|``, ``<\\\\|``..."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def chatml(turns: Turns) -> str:
    """Each turn between ``<|im_start|>role`` and ``<|im_end|>``; roles and texts are escaped."""
    line = [escape(role).replace("\\", "\\\\").replace("\n", "\\n") for role, _ in turns]
    return "".join(f"<|im_start|>{role}\n{escape(text)}<|im_end|>\n" for role, (_, text) in zip(line, turns))


def read_chatml(formatted: str) -> Turns:
    """The turns that ``chatml`` was given."""
    turns = []
    for role, text in _TURN.findall(formatted):
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        turns.append((unescape(role), unescape(text)))
    return turns


def locate_turns(turns: Turns, template: Template) -> tuple[str, list[tuple[int, int, int, int]], list[int]]:
    """The formatted conversation; per turn, where it starts and ends and where
    its text does; and the turns at which the template rewrote its history."""
    before, spans, rewritten = "", [], []
    for i, (role, _) in enumerate(turns):
        output = template(turns[: i + 1])
        start = len(before)
        if not output.startswith(before):
            rewritten.append(i)
            start = _common(before, output)
            spans = [tuple(min(place, start) for place in span) for span in spans]
        probe, other = (template([*turns[:i], (role, letter)]) for letter in "xy")
        text = _common(probe, other)
        spans.append((start, len(output), text, len(output) - (len(probe) - text - 1)))
        before = output
    return before, spans, rewritten


def _common(a: str, b: str) -> int:
    """The length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def format_conversations(
    rows: DataFrame, template: Template = chatml, learn_from: str = "assistant",
    conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``turns`` (array of ``role``, ``start``,
    ``end``, ``text_start``, ``text_end``, in code points), ``loss`` (the text ranges of the role
    to learn from) and ``rewritten`` (turns at which the template changed earlier output).

    Turns are taken by ``turn``, then role and text, nulls first, so ties and
    repeated rows have one order. Null roles and texts are empty. Rows without
    a conversation id form one conversation. Other columns are not read.
    """

    def render(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for conversation_id, messages in zip(frame["conv_id"], frame["messages"]):
                turns = [(m["role"] or "", m["text"] or "") for m in messages]
                formatted, spans, rewritten = locate_turns(turns, template)
                named = [(r, *span) for (r, _), span in zip(turns, spans)]
                out.append((conversation_id, formatted, named, [s[3:] for s in named if s[0] == learn_from], rewritten))
            yield pd.DataFrame(out, columns=["conv_id", "formatted", "turns", "loss", "rewritten"])

    messages = F.array_sort(F.collect_list(F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))))
    id_type = rows.schema[conversation].dataType.simpleString()
    return rows.groupBy(F.col(conversation).alias("conv_id")).agg(messages.alias("messages")).mapInPandas(
        render,
        f"conv_id {id_type}, formatted string, "
        "turns array<struct<role: string, start: long, end: long, text_start: long, text_end: long>>, "
        "loss array<struct<start: long, end: long>>, rewritten array<long>",
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Every conversation formatted and read back from the formatted text: its
    turns, what a model learns from, and how long it is."""

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for conversation_id, formatted, loss in zip(frame["conv_id"], frame["formatted"], frame["loss"]):
                turns = read_chatml(formatted)
                learned = "".join(unescape(formatted[s["start"] : s["end"]]) for s in loss)
                out.append(
                    (conversation_id, len(turns), _sha256("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), _sha256(learned), len(formatted))
                )
            yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    formatted = format_conversations(rows).select("conv_id", "formatted", "loss")
    return formatted.mapInPandas(
        digest,
        f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long",
    )


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
