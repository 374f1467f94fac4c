"""Formatting conversations as training text, assembled as columns of bytes.

Template, for each turn: ``<|im_start|>role``, a line feed, the text,
``<|im_end|>``, a line feed.  Inside roles and texts every ``<|`` gets a
backslash between its two characters (and ``<\\|`` one more), so control
strings in a text can't end a turn, and reading back restores them exactly.
Roles also write backslash and line feed as ``\\\\`` and ``\\n``.

Turns of a conversation lie next to each other in sorted partitions.  For a
batch of turns the lengths of all segments give their offsets in the output,
and contents are scattered into one preallocated buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
BATCH_TURNS = 4096

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(roles: pa.Array) -> pa.Array:
    roles = pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n")
    return escape(roles)


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def assemble(segments: list[pa.Array | bytes]) -> tuple[pa.Buffer, np.ndarray]:
    """Joins the segments of each row into one buffer; returns it with the rows' byte offsets.

    A segment is a column of strings or a constant that every row gets.
    """
    n = next(len(s) for s in segments if not isinstance(s, bytes))
    parts, lengths = [], np.zeros((len(segments), n), np.int64)
    for k, s in enumerate(segments):
        if isinstance(s, bytes):
            parts.append((np.frombuffer(s, np.uint8), None))
            lengths[k] = len(s)
        else:
            s = s.cast(pa.large_string())
            offsets = np.frombuffer(s.buffers()[1], np.int64)[s.offset:s.offset + n + 1]
            parts.append((np.frombuffer(s.buffers()[2] or b"", np.uint8), offsets))
            lengths[k] = np.diff(offsets)
    ends = np.cumsum(lengths.T.ravel())
    starts = (ends - lengths.T.ravel()).reshape(n, len(segments))
    out = np.empty(int(ends[-1]) if n else 0, np.uint8)
    for k, (data, offsets) in enumerate(parts):
        if offsets is None:
            out[(starts[:, k, None] + np.arange(len(data))).ravel()] = np.tile(data, n)
        else:
            shift = np.repeat(starts[:, k] - offsets[:-1], lengths[k])
            out[np.arange(offsets[0], offsets[-1]) + shift] = data[offsets[0]:offsets[-1]]
    return pa.py_buffer(out), np.concatenate([[0], ends[len(segments) - 1::len(segments)]]) if n else np.zeros(1, np.int64)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Slices of sorted batches that hold whole conversations."""
    waiting: list[pa.Table] = []
    for batch in batches:
        for part in (batch.slice(k, BATCH_TURNS) for k in range(0, batch.num_rows, BATCH_TURNS)):
            conv = part.column("conv_id")
            last = conv[-1].as_py()
            same = pc.fill_null(pc.equal(conv, pa.scalar(last, conv.type)), False).to_numpy(zero_copy_only=False) \
                if last is not None else conv.is_null().to_numpy(zero_copy_only=False)
            cut = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
            table = pa.Table.from_batches([part])
            if waiting and (cut or waiting[-1].column("conv_id")[-1].as_py() != last):
                waiting.append(table.slice(0, cut))
                yield pa.concat_tables(waiting).combine_chunks()
                waiting = []
            elif cut:
                yield table.slice(0, cut).combine_chunks()
            waiting.append(table.slice(cut))
    if waiting:
        yield pa.concat_tables(waiting).combine_chunks()


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for turns in _runs(batches):
        if not turns.num_rows:
            continue
        conv = turns.column("conv_id").combine_chunks()
        role, text = (turns.column(c).combine_chunks().fill_null("") for c in ("role", "text"))
        role_out, text_out = _escape_role(role), escape(text)
        data, offsets = assemble([START.encode(), role_out, b"\n", text_out, END.encode() + b"\n"])
        codes = pc.rank(conv, "ascending", null_placement="at_start", tiebreaker="min").to_numpy()
        first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        bounds = np.append(first, len(conv))

        # Loss: code points of assistant texts, counted from the start of the conversation's text.
        text_chars = pc.utf8_length(text_out).to_numpy().astype(np.int64)
        head = pc.utf8_length(role_out).to_numpy().astype(np.int64) + len(START) + 1
        total = head + text_chars + len(END) + 1
        before = np.concatenate([[0], np.cumsum(total)])
        start = before[:-1] + head - np.repeat(before[first], np.diff(bounds))
        taught = pc.equal(role, "assistant").to_numpy(zero_copy_only=False)
        counts = np.concatenate([[0], np.cumsum(taught)])[bounds]
        spans = pa.StructArray.from_arrays([pa.array(start[taught]), pa.array(text_chars[taught])], ["start", "length"])
        yield pa.RecordBatch.from_arrays([
            conv.take(pa.array(first)), pa.array(np.diff(bounds)),
            pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets[bounds].astype(np.int64)), data).cast(pa.string()),
            pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans)], ["conv_id", "n_turns", "formatted", "loss"])


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id, n_turns, formatted, loss`` for each conversation.

    ``loss`` lists the stretches of ``formatted`` (start and length in code
    points) that hold assistant texts, the only ones a model is trained on.
    Rows are taken by turn, nulls first; rows that share a turn, repeated rows
    included, all stay, by role and text.  Null roles and texts count as
    empty.  Rows with a null conv_id form one conversation.  Other columns
    are ignored.
    """
    turns = (conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
             .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return turns.mapInArrow(_format, "conv_id long, n_turns long, formatted string, "
                                     "loss array<struct<start: long, length: long>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def read_loss(formatted: str, loss: list[dict]) -> list[str]:
    """The texts under the loss mask, as they were before formatting."""
    return [unescape(formatted[s["start"]:s["start"] + s["length"]]) for s in loss]
