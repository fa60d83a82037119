r"""Chat formatting for training: one example per assistant turn.

Every assistant turn becomes an example of its own: all turns before it are the
context and only that reply is trained on. The text of an example is a beginning of
the conversation's formatted text, so a conversation's examples share one copy of
it: each row holds the ``text`` that it adds to the example before it and
``context_chars``, the length of what comes before; ``reply`` tells whether it ends in one. Long conversations so take space
in proportion to their length, not to its square. ``with_context`` writes the texts out.

A turn is ``<|role|>`` role ``<|text|>`` text ``<|end|>``. Inside roles and texts
``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|`` and so on, which ``unescape`` undoes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)
EXAMPLE = pa.schema([("conv_id", pa.int64()), ("example", pa.int64()), ("context_chars", pa.int64()),
                     ("loss_start", pa.int64()), ("loss_end", pa.int64()), ("text", pa.string()), ("reply", pa.bool_())])
_SPARK = "conv_id long, example long, context_chars long, loss_start long, loss_end long, text string, reply boolean"


def escape(text: str) -> str:
    """Keep control strings in a text from acting as such."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, chars: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, str))
        if size > chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        conv, begun, before, example, parts, size = None, False, 0, 0, [], 0
        for conv_id, role, text in _rows(batches):
            if begun and conv_id != conv and parts:
                yield conv, example, before, before + size, before + size, "".join(parts), False
            if not begun or conv_id != conv:
                conv, begun, before, example, parts, size = conv_id, True, 0, 0, [], 0
            head, body = f"<|role|>{escape(role or '')}<|text|>", escape(text or "")
            parts += [head, body, "<|end|>"]
            if role == "assistant":
                start = before + size + len(head)
                yield conv, example, before, start, start + len(body), "".join(parts), True
                before, example, parts, size = before + size + len(head) + len(body) + 7, example + 1, [], 0
            else:
                size += len(head) + len(body) + 7
        if parts:
            yield conv, example, before, before + size, before + size, "".join(parts), False
    yield from _in_batches(rows(), EXAMPLE)


def training_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn, and one without loss for turns after the last
    reply, from rows ``(conv_id, turn, role, text)``. Rows of one conversation are
    read in turn order as a stream, so none is held as a whole. Null roles and texts
    are empty; turns that share a number are in the order of role and text."""
    return (conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
            .mapInArrow(_expand, _SPARK))


def with_context(examples: DataFrame, unanswered: bool = False) -> DataFrame:
    """``(conv_id, example, text, loss_start, loss_end)`` with the full text of every
    example that ends in a reply, be it an empty one. With ``unanswered``, turns after the last reply
    have a row too, after all that came before them and without loss."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            prefix = ""
            for conv_id, example, context, start, end, text, reply in _rows(batches):
                prefix = prefix + text if context else text
                if reply or unanswered:
                    yield conv_id, example, prefix, start, end
        yield from _in_batches(rows(), pa.schema([EXAMPLE.field(0), EXAMPLE.field(1), EXAMPLE.field(5),
                                                  EXAMPLE.field(3), EXAMPLE.field(4)]))
    return (examples.repartition("conv_id").sortWithinPartitions("conv_id", "context_chars")
            .mapInArrow(run, "conv_id long, example long, text string, loss_start long, loss_end long"))


DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of what the examples of ``training_examples`` hold:
    the turns parsed from the formatted text, and the text under the loss mask. Takes
    the rows in the order in which that function returns them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            conv, turns = None, None
            for conv_id, _, context, start, end, text, _ in _rows(batches):
                if not context:
                    if turns is not None:
                        yield conv, n, turns.hexdigest(), chars, loss.hexdigest(), total
                    conv, n, chars, total, turns, loss = conv_id, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                for role, body in _TURN.findall(text):
                    turns.update(f"{unescape(role)}\n{unescape(body)}\n".encode())
                    n += 1
                trained = unescape(text[start - context:end - context])
                loss.update(trained.encode())
                chars, total = chars + len(trained), total + len(text)
            if turns is not None:
                yield conv, n, turns.hexdigest(), chars, loss.hexdigest(), total
        yield from _in_batches(rows(), DIGEST)
    return examples.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long")


def read_examples(full: DataFrame) -> DataFrame:
    """What ``read_back`` returns, read from the rows of ``with_context`` with ``unanswered``: the text under
    the loss mask of every example, and the turns of the last one, which has them all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summary():
            n, turns = 0, hashlib.sha256()
            for n, turn in enumerate(_TURN.finditer(last), 1):
                turns.update(f"{unescape(turn[1])}\n{unescape(turn[2])}\n".encode())
            return conv, n, turns.hexdigest(), chars, loss.hexdigest(), len(last)
        conv, last, chars, loss = None, None, 0, hashlib.sha256()

        def rows():
            nonlocal conv, last, chars, loss
            for conv_id, example, text, start, end in _rows(batches):
                if example == 0:
                    if last is not None:
                        yield summary()
                    conv, chars, loss = conv_id, 0, hashlib.sha256()
                trained = unescape(text[start:end])
                loss.update(trained.encode())
                last, chars = text, chars + len(trained)
            if last is not None:
                yield summary()
        yield from _in_batches(rows(), DIGEST)
    return full.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                "loss_sha256 string, formatted_chars long")
