"""Chats as training text, with the place of every answer in it.

The template is a black box that turns a list of turns into text. It renders a conversation again
after each turn, and what an output has beyond the one before it is the new turn's part. Where an
output does not begin with the one before it, the template has rewritten history, and the turn is
marked. Rendering a stand-in for an answer's text shows which of its characters are the text itself.

What a template does with earlier turns cannot be told from outside, so each turn is rendered with all
turns before it. That takes long for very long conversations. Whoever knows how far back a template looks
can say so, and then no more turns than these are rendered again.
"""

from __future__ import annotations

import hashlib
import os.path
import re
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .chats import in_batches, in_turn_order, rows_of

Turn = tuple[str, str]
ANSWERS = "assistant"
# A character for private use stands in for a text.
_STAND_IN = "\ue000"
_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")


def escape(text: str) -> str:
    """Put a backslash, or one more, into every control string of the template."""
    return _CONTROL.sub(r"\1\\\2\3", text) if "s>" in text or "INST]" in text else text


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2\3", text) if "\\" in text else text


def instructions(turns: list[Turn]) -> str:
    """Turns as ``[INST]role, line feed, text[/INST]``, answers as ``text</s>``."""
    return "".join(
        f"{escape(text)}</s>" if role == ANSWERS else
        f"[INST]{escape(role.replace('\\', '\\\\').replace('\n', '\\n'))}\n{escape(text)}[/INST]"
        for role, text in turns)


def read_instruction(part: str) -> Turn:
    """The role and text of one turn as ``instructions`` wrote it."""
    if not part.startswith("[INST]"):
        return ANSWERS, unescape(part.removesuffix("</s>"))
    role, _, text = part.removeprefix("[INST]").removesuffix("[/INST]").partition("\n")
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text)


class Chat:
    """One conversation while its turns are rendered.

    ``looks_back`` is the number of turns before a turn that can change its part, or that it can change. None
    stands for all of them.
    """

    def __init__(self, template: Callable[[list[Turn]], str], looks_back: int | None = None) -> None:
        self.template = template
        # Many templates add something to the first turn, so a later one is never rendered alone.
        self.kept = None if looks_back is None else max(looks_back, 1)
        self.turns: list[Turn] = []
        self.shown = ""

    def add(self, role: str, text: str, answer: bool) -> tuple[str, int | None, int | None, bool]:
        """The next turn's part, the range of an answer's text in it, and whether history changed."""
        if self.kept is not None and len(self.turns) > self.kept:
            self.turns = self.turns[-self.kept:]
            self.shown = self.template(self.turns)
        self.turns.append((role, text))
        output = self.template(self.turns)
        kept = output.startswith(self.shown)
        at = len(self.shown if kept else os.path.commonprefix([output, self.shown]))
        part, self.shown = output[at:], output
        start = end = None
        if answer:
            probe = self.template([*self.turns[:-1], (role, _STAND_IN)])
            head, found, tail = probe[at:].partition(_STAND_IN)
            if found and probe[:at] == output[:at] and part.startswith(head) and part.endswith(tail):
                start, end = len(head), len(part) - len(tail)
        return part, start, end, not kept


def format_turns(turns: DataFrame, template: Callable[[list[Turn]], str] = instructions,
                 conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", looks_back: int | None = None) -> DataFrame:
    """Add to every row ``formatted``, the turn's part of the training text.

    A conversation's parts in order make up its text. ``loss_start`` and ``loss_end`` are the range
    of an answer's text within its part, null for other turns and where the template hides it.
    ``rewrites`` says that rendering this turn changed what earlier turns had given: such a
    conversation has no fixed parts, and its turns before that are not to be trained on. ``looks_back`` is
    as in ``Chat``; ``instructions`` is known to render each turn by itself.

    A null role or text counts as empty. Rows come out by conversation and turn, nulls first, rows of
    one turn by role and text; repeated rows each are a turn. Columns with the added names are replaced.
    """
    added = {"formatted": T.StringType(), "loss_start": T.IntegerType(), "loss_end": T.IntegerType(),
             "rewrites": T.BooleanType()}
    names = [c for c in turns.columns if c.lower() not in added]
    conv, turn, role, text = (f"c{names.index(c)}" for c in (conv_col, turn_col, role_col, text_col))
    rows = in_turn_order(turns.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)]),
                         conv, turn, role, text)

    if template is instructions:
        looks_back = 0

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, current = Chat(template, looks_back), None
        for batch in batches:
            found = []
            for key, who, said in zip(*(batch.column(c).to_pylist() for c in (conv, role, text)),
                                      strict=True):
                if (key,) != current:
                    chat, current = Chat(template, looks_back), (key,)
                found.append(chat.add(who or "", said or "", who == ANSWERS))
            if found:
                new = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (
                    pa.string(), pa.int32(), pa.int32(), pa.bool_()), strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *new],
                                                 names=[*batch.schema.names, *added])

    schema = T.StructType([*rows.schema.fields, *(T.StructField(n, t) for n, t in added.items())])
    return rows.mapInArrow(formatted, schema).toDF(*names, *added)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations with ``instructions`` and read them back: sizes and digests for each.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``. ``turns_sha256`` covers every
    turn's role and text, each followed by a line feed; ``loss_chars`` and ``loss_sha256`` cover the
    answers' texts, without anything between them; ``formatted_chars`` is the length of the output.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                        ("formatted_chars", pa.int64())])

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            for conv, parts in groupby(rows_of(batches), itemgetter(0)):
                n = loss_chars = chars = 0
                turns_hash, loss_hash = hashlib.sha256(), hashlib.sha256()
                for _, part, start, end in parts:
                    role, text = read_instruction(part)
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    if start is not None:
                        answer = unescape(part[start:end])
                        loss_hash.update(answer.encode())
                        loss_chars += len(answer)
                    n, chars = n + 1, chars + len(part)
                yield conv, n, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars

        return in_batches(conversations(), schema)

    # Arrow functions keep the order of rows, which is by conversation and turn.
    return format_turns(turns.select("conv_id", "turn", "role", "text")).select(
        "conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
        "loss_sha256 string, formatted_chars long")
