"""Formats conversations of typed content parts into one training string each.

A visitor turns the parts of a turn into text.  Text parts are escaped; images, audio
and documents become numbered placeholders, with their references and the number of
tokens they expand to kept beside the string.  The format can be read back exactly.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
#: What a part has besides ``kind`` and ``text``, both strings.
ATTACHED = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
FORMATTED = ("struct<formatted: string, loss: array<struct<start: int, stop: int>>, "
             "attachments: array<struct<place: int, kind: string, ref: string, tokens: long>>>")
_ATTACHMENT = pa.struct([("place", pa.int32()), ("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())])
_FORMATTED_ARROW = pa.struct([
    ("formatted", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
    ("attachments", pa.list_(_ATTACHMENT))])
READ = "struct<turns: array<struct<role: string, text: string>>, learned: string>"
_READ_ARROW = pa.struct([
    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learned", pa.string())])

# Starts of control strings, of this format and of other common ones.
_CONTROL = r"(?=\||/?s>|/?INST\])"
_RAW = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)


def escape(text: str) -> str:
    """Break every control string with one backslash after its first character."""
    return _RAW.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(r"\1\2", text)


class PartVisitor:
    """Flattens content parts in order and records what they attach.

    An image takes a token for each square of 28 pixels, audio 25 a second and a
    document 512 a page; an attachment takes one at least.  Unknown kinds are refused.
    """

    def __init__(self) -> None:
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> str:
        """The part as it stands in the formatted string."""
        method = getattr(self, f"visit_{part['kind']}", None)
        if method is None:
            raise ValueError(f"unknown kind of content part: {part['kind']!r}")
        return method(part)

    def visit_text(self, part: dict) -> str:
        return escape(part["text"] or "")

    def visit_image(self, part: dict) -> str:
        return self._attach(part, math.ceil((part["width"] or 0) / 28) * math.ceil((part["height"] or 0) / 28))

    def visit_audio(self, part: dict) -> str:
        return self._attach(part, math.ceil((part["seconds"] or 0) * 25))

    def visit_document(self, part: dict) -> str:
        return self._attach(part, (part["pages"] or 0) * 512)

    def _attach(self, part: dict, tokens: int) -> str:
        place = len(self.attachments)
        self.attachments.append({"place": place, "kind": part["kind"], "ref": part["ref"], "tokens": max(1, tokens)})
        return f"<|{part['kind']}:{place}|>"


def format_turns(turns: list[dict]) -> dict:
    """Formatted string of turns with ``role`` and ``parts``; what the assistant says is under the loss mask."""
    visitor, out, loss, size = PartVisitor(), [], [], 0
    for turn in turns:
        role = turn["role"] or ""
        head = TURN + escape(role) + BODY
        body = "".join(visitor.visit(p) for p in turn["parts"] or () if p)
        if role == "assistant":
            loss.append({"start": size + len(head), "stop": size + len(head) + len(body)})
        size += len(head) + len(body) + len(END)
        out += [head, body, END]
    return {"formatted": "".join(out), "loss": loss, "attachments": visitor.attachments}


def read_turns(formatted: str, loss: list[dict]) -> dict:
    """Roles and texts of a formatted string, and all text under its loss mask."""
    turns = []
    for block in formatted.split(TURN)[1:]:
        role, _, body = block.removesuffix(END).partition(BODY)
        turns.append({"role": unescape(role), "text": unescape(body)})
    return {"turns": turns, "learned": "".join(unescape(formatted[s["start"]:s["stop"]]) for s in loss)}


def format_conversations(messages: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss, attachments``: one string for each conversation.

    ``messages`` has ``conv_id, turn, role`` and either ``parts`` (an array of typed
    parts) or ``text``, which counts as one text part.  Turns are put in order of
    ``turn``, then role and content; null turns come first.  Null roles and texts are
    empty, repeated rows are repeated turns, and other columns are ignored.
    """
    if "parts" not in messages.columns:
        messages = messages.withColumn("parts", F.array(F.struct(
            F.lit("text").alias("kind"), "text", *[F.lit(None).cast(t).alias(c) for c, t in ATTACHED.items()])))

    @F.arrow_udf(FORMATTED)
    def formatted(turns: pa.Array) -> pa.Array:
        return pa.array([format_turns(t) for t in turns.to_pylist()], _FORMATTED_ARROW)

    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "parts")))
    return (messages.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", formatted("turns").alias("out")).select("conv_id", "out.*"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of what formatted conversations say when they are read back."""
    @F.arrow_udf(READ)
    def read(formatted: pa.Array, loss: pa.Array) -> pa.Array:
        return pa.array([read_turns(f, m) for f, m in zip(formatted.to_pylist(), loss.to_pylist())], _READ_ARROW)

    said = F.array_join(F.transform("read.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (conversations.select("conv_id", "formatted", read("formatted", "loss").alias("read"))
            .select("conv_id", F.size("read.turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("read.learned").cast("long").alias("loss_chars"),
                    F.sha2("read.learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
