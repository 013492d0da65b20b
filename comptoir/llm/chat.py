"""Conversations as training text, assembled column by column.

The bytes of a batch of turns are laid out at once: lengths of all segments give their
places by a running sum, and headers and contents are scattered into one buffer, which
becomes the text column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.session import ship_library

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|br|>"
#: Turns laid out at once; contents longer than LONG bytes are copied by themselves.
TURNS, LONG = 2048, 1 << 16
_TURN = re.compile(re.escape(START) + "([^\n]*)\n(.*?)" + re.escape(END), re.DOTALL)


def escaped(texts: pa.Array) -> pa.Array:
    """No result holds ``<|``: a backslash more stands between the two signs than in the text."""
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _put(buffer: np.ndarray, places: np.ndarray, texts: pa.Array) -> None:
    """Copies each text to its place."""
    _, ends, data = texts.buffers()
    if data is None:
        return
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data, sizes = np.frombuffer(data, np.uint8), np.diff(ends)
    for k in np.flatnonzero(sizes > LONG):
        buffer[places[k]:places[k] + sizes[k]] = data[ends[k]:ends[k + 1]]
    short = np.where(sizes > LONG, 0, sizes)
    inside = np.arange(short.sum()) - np.repeat(np.cumsum(short) - short, short)
    buffer[np.repeat(places, short) + inside] = data[np.repeat(ends[:-1], short) + inside]


def laid_out(roles: pa.Array, texts: pa.Array, first: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The text of each conversation, whose turns begin at ``first``, and where each turn's content begins in characters from the first turn."""
    roles, texts = roles.cast(pa.large_string()), texts.cast(pa.large_string())
    marks = [np.frombuffer(mark.encode(), np.uint8) for mark in (START, "\n", END)]
    sizes = np.empty((len(roles), 5), np.int64)
    sizes[:, 0::2] = [len(mark) for mark in marks]
    letters = sizes.copy()
    for k, column in ((1, roles), (3, texts)):
        sizes[:, k], letters[:, k] = pc.binary_length(column), pc.utf8_length(column)
    places = (np.cumsum(sizes) - sizes.ravel()).reshape(sizes.shape)
    buffer = np.empty(int(sizes.sum()), np.uint8)
    for k, mark in zip((0, 2, 4), marks):
        buffer[places[:, k, None] + np.arange(len(mark))] = mark
    _put(buffer, places[:, 1], roles)
    _put(buffer, places[:, 3], texts)
    ends = np.append(places[first, 0], len(buffer))
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends), pa.py_buffer(buffer)), (np.cumsum(letters) - letters.ravel()).reshape(letters.shape)[:, [0, 3]]


FORMATTED = "conv_id long, part int, formatted string, loss array<struct<start:long,end:long>>"


def _format(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Holds the last conversation of a slice back until it ends or fills a part."""
    held, cut, part = None, None, 0
    for batch in batches:
        for at in range(0, batch.num_rows, TURNS):
            table = pa.Table.from_batches([batch.slice(at, TURNS)])
            table = table if held is None else pa.concat_tables([held, table])
            conv = table["conv_id"].to_numpy()
            part = part if conv[0] == cut else 0
            if whole := int(np.searchsorted(conv, conv[-1])):
                yield _texts(table.slice(0, whole), part)
                part = 0
            held = table.slice(whole)
            if held.num_rows >= TURNS:
                yield _texts(held, part)
                held, cut, part = None, conv[-1], part + 1
    if held is not None:
        yield _texts(held, part if held["conv_id"][0].as_py() == cut else 0)


def _texts(table: pa.Table, part: int) -> pa.RecordBatch:
    """Texts of the conversations in ``table``; the first one is at its given part."""
    table = table.combine_chunks()
    conv, role, text = (table[c].combine_chunks() for c in ("conv_id", "role", "text"))
    ids = conv.to_numpy()
    first = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
    content = escaped(text)
    texts, letters = laid_out(pc.replace_substring(escaped(role), "\n", BREAK), content, first)
    counts = np.diff(np.append(first, len(ids)))
    starts = letters[:, 1] - np.repeat(letters[first, 0], counts)
    trained = pc.equal(role, "assistant").to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays([pa.array(starts[trained]), pa.array((starts + pc.utf8_length(content).to_numpy())[trained])], ["start", "end"])
    ends = np.concatenate(([0], np.cumsum(np.add.reduceat(trained.astype(np.int32), first)))).astype(np.int32)
    parts = np.zeros(len(first), np.int32)
    parts[0] = part
    return pa.RecordBatch.from_arrays([pa.array(ids[first]), pa.array(parts), texts.cast(pa.string()), pa.ListArray.from_arrays(ends, spans)], ["conv_id", "part", "formatted", "loss"])


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """The text of each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A turn is ``<|im_start|>role``, a line end, its text and ``<|im_end|>`` with a line end.  The
    spans in ``loss`` hold the texts of the assistant, in characters.  Turns are in the order of
    ``turn`` (null first), then role and text; a null role or text is empty; rows without conv_id are left out.
    A conversation of thousands of turns goes on in further parts, in order and side by
    side, so that no row holds it whole.
    """
    ship_library(turns.sparkSession)
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.select("conv_id", "role", "text").mapInArrow(_format, FORMATTED)


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in DIGESTS.split(", ")]
    rows, conv = [], None
    end = lambda: (conv, count, turns.hexdigest(), trained, loss.hexdigest(), size)
    for batch in batches:
        for conv_id, part, text, spans in zip(*(batch[c].to_pylist() for c in ("conv_id", "part", "formatted", "loss"))):
            if part == 0:
                if conv is not None:
                    rows.append(end())
                conv, count, turns, trained, loss, size = conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0
            for role, content in _TURN.findall(text):
                turns.update(f"{unescaped(role.replace(BREAK, chr(10)))}\n{unescaped(content)}\n".encode())
                count += 1
            for span in spans:
                content = unescaped(text[span["start"]:span["end"]])
                loss.update(content.encode())
                trained += len(content)
            size += len(text)
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows])
            rows = []
    if conv is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(names, end()))])


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and trained texts of each conversation, read from the result of :func:`formatted_conversations`, as counts and digests."""
    return formatted.mapInArrow(_digest, DIGESTS)
