"""Conversations rebuilt from an event log and rendered as training text with a loss mask.

The log holds what a chat service records: a message is started, text streams in as deltas, a
user edits it, an answer is generated anew. Each conversation's events are sorted inside one
partition and folded message by message, so a worker holds one message at a time however long
a conversation is.

A rendered turn is ``<|im_start|>role`` newline text ``<|im_end|>`` newline. Texts can spell
these marks themselves, so every ``<``, backslashes, ``|`` in a text gets one more backslash;
taking one away restores the text exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrow_rows import batches_of, rows_of

START, DELTA, EDIT, REGENERATE = "start", "delta", "edit", "regenerate"
_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>\n"

RENDERED = "conv_id long, message long, formatted string, loss_start long, loss_end long"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn and the span of it that the loss covers: an assistant's text."""
    # A role stays on its own line.
    head = f"{_OPEN}{escape(role).replace('%', '%25').replace(chr(10), '%0A')}\n"
    body = escape(text)
    end = len(head) + len(body) if role == "assistant" else len(head)
    return f"{head}{body}{_CLOSE}", len(head), end


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a rendered turn."""
    role, _, body = formatted.removeprefix(_OPEN).removesuffix(_CLOSE).partition("\n")
    return unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(body)


def render_log(events: DataFrame) -> DataFrame:
    """One row per message of an event log, in order inside each partition; all messages of a
    conversation lie in one partition, one after another. Put together, a conversation's
    ``formatted`` texts are its training text; loss_start and loss_end count code points in it
    from the message's start.

    ``events``: conv_id, message (its place in the conversation), seq (order of its events),
    kind, role, text. ``start`` and ``edit`` set the text, ``delta`` adds to it, ``regenerate``
    empties it. A role given later replaces the earlier one. Nulls count as empty text and
    role; a null kind or one not known is an error; null places and seqs come first; other
    columns are ignored."""
    wanted = events.select(
        F.col("conv_id").cast("long"), F.col("message").cast("long"), "seq", "kind", "role", "text"
    )
    ordered = wanted.repartition("conv_id").sortWithinPartitions("conv_id", "message", "seq", "kind", "text")
    return ordered.mapInArrow(_fold, RENDERED)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("conv_id", pa.int64()), ("message", pa.int64()), ("formatted", pa.string()), ("loss_start", pa.int64()),
         ("loss_end", pa.int64())]
    )

    def messages() -> Iterator[tuple]:
        place, role, parts = None, "", []
        for conv_id, message, _, kind, new_role, text in rows_of(batches):
            if place != (conv_id, message):
                if place:
                    yield (*place, *render(role, "".join(parts)))
                place, role, parts = (conv_id, message), "", []
            if kind in (START, EDIT, REGENERATE):
                parts = []
            elif kind != DELTA:
                raise ValueError(f"unknown kind of chat event: {kind!r}")
            role = new_role or role
            parts.append(text or "")
        if place:
            yield (*place, *render(role, "".join(parts)))

    return batches_of(messages(), schema)
