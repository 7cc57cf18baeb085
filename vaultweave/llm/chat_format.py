"""Chat transcripts rebuilt from event logs and rendered for training.

A conversation is logged as events: pieces of streamed text, edits and regenerations.
Each message's events are folded in order into its final text.  Messages are rendered in a
template whose control strings can't occur inside a text, because those that do are
escaped; the escape can be undone.  Only assistant texts count towards the training loss.

Messages are folded and rendered one by one, so a very long conversation is spread over
many tasks.  Its rendered messages in order are the formatted conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Turn marks of this template and of other common ones, which a tokenizer may know too.
_CONTROL = r"(?:\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"
_ESCAPE = re.compile(rf"([<\[])(\\*)(?={_CONTROL})")
_UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={_CONTROL})")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", re.DOTALL)
_MESSAGE = "conv_id long, message long, role string, formatted string, loss_start long, loss_length long"
_KINDS = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]


def escape(text: str) -> str:
    """``text`` with a backslash inside every control string; one more if it has some already."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _UNESCAPE.sub(r"\1\2", text)


def render(role: str | None, text: str) -> tuple[str, int, int]:
    """A formatted message, and where its text under the loss mask starts and how long it is."""
    name = escape((role or "").replace("%", "%25").replace("\n", "%0A"))
    head, body = f"<|im_start|>{name}\n", escape(text)
    return f"{head}{body}<|im_end|>\n", len(head), len(body) if role == "assistant" else 0


def parse(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted message; a null role comes back empty."""
    name, body = _TURN.fullmatch(formatted).groups()
    return unescape(name).replace("%0A", "\n").replace("%25", "%"), unescape(body)


def _batch(rows: list[tuple], schema: str, kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      names=[column.split()[0] for column in schema.split(", ")])


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold events, sorted by message and sequence, into rendered messages."""
    message, role, parts = None, None, []
    for batch in batches:
        rows = []
        for conv_id, number, kind, own_role, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if message != (conv_id, number):
                if message is not None:
                    rows.append((*message, role, *render(role, "".join(parts))))
                message, role, parts = (conv_id, number), None, []
            if kind in ("edit", "regenerate"):
                parts = []
            role = role if own_role is None else own_role
            parts.append(text or "")
        yield _batch(rows, _MESSAGE, _KINDS)
    if message is not None:
        yield _batch([(*message, role, *render(role, "".join(parts)))], _MESSAGE, _KINDS)


def format_conversations(events: DataFrame) -> DataFrame:
    """Rebuild and render every message of an event log.

    ``events`` needs ``conv_id``, ``message`` (its place in the conversation), ``seq``,
    ``kind``, ``role`` and ``text``.  ``delta`` adds its text to the message, ``edit``
    replaces all text so far by its own and ``regenerate`` starts over, with its own text
    if it has one.  Any other or null kind counts as ``delta``.  A null text is empty; the
    last role that isn't null holds.  Events with equal ``seq`` are taken by kind and text.
    Null conversations and messages are keys of their own.  An empty log gives no messages.

    Returns ``conv_id``, ``message``, ``role``, ``formatted`` and the span of it under the
    loss mask, ``loss_start`` and ``loss_length``.
    """
    keys = ["conv_id", "message"]
    return (events.select(F.col("conv_id").cast("long"), F.col("message").cast("long"), "kind", "role", "text", "seq")
            .repartition(*keys).sortWithinPartitions(*keys, "seq", "kind", "text", "role").drop("seq")
            .mapInArrow(_fold, _MESSAGE))


_SUMMARY = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
            "formatted_chars long")


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    open_id: list = []
    turns = loss = None
    counts = [0, 0, 0]

    def summary() -> tuple:
        return open_id[0], counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]

    for batch in batches:
        rows = []
        for conv_id, formatted, start, length in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if open_id != [conv_id]:
                if open_id:
                    rows.append(summary())
                open_id, turns, loss, counts = [conv_id], hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            role, text = parse(formatted)
            learned = unescape(formatted[start:start + length])
            turns.update(f"{role}\n{text}\n".encode())
            loss.update(learned.encode())
            counts = [counts[0] + 1, counts[1] + len(learned), counts[2] + len(formatted)]
        yield _batch(rows, _SUMMARY, kinds)
    if open_id:
        yield _batch([summary()], _SUMMARY, kinds)


def summarize_conversations(messages: DataFrame) -> DataFrame:
    """Read formatted conversations back and describe each by counts and digests.

    ``turns_sha256`` covers role, line feed, text and line feed of every message in order,
    ``loss_sha256`` the unescaped text under the loss mask.  Messages stream through the
    hashes, so no conversation is ever held as a whole.
    """
    return (messages.select("conv_id", "formatted", "loss_start", "loss_length", "message")
            .repartition("conv_id").sortWithinPartitions("conv_id", "message").drop("message")
            .mapInArrow(_read_back, _SUMMARY))
