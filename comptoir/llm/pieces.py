"""SentencePiece BPE encoding and decoding with a table of last tokens.

For every prefix of a word the table holds the one token that ends its encoding.  An
automaton names the pieces that end at a position; the right one is the piece that
may follow the last token of the prefix before it.  Whether two tokens may stand side
by side follows from the order of their merges.  The ids are then read backwards.
"""

from __future__ import annotations

import codecs
import functools
import re
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from comptoir.session import ship_library

SPACE = "▁"
#: Words, and pairs of tokens, that a worker remembers before it starts anew.
REMEMBERED, PAIRS = 300_000, 300_000

codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


class PieceModel(dict):
    """Ids of words, as little-endian 32-bit numbers, found on first use."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.names = [library.id_to_piece(i) for i in range(library.vocab_size())]
        self.bytes = {int(name[3:5], 16): i for i, name in enumerate(self.names) if library.is_byte(i)}
        special = {i for i in range(len(self.names)) if library.is_control(i) or library.is_unknown(i) or library.is_unused(i)} | set(self.bytes.values())
        self.score = {name: library.get_score(i) for i, name in enumerate(self.names) if i not in special}
        if any(SPACE in name.lstrip(SPACE) for name in self.score):
            raise ValueError("pieces of this model go on after a word's end")
        self.history: dict[int, tuple] = {}
        self.automaton = ahocorasick.Automaton()
        for i, name in enumerate(self.names):
            if i not in special and (steps := self._merges(name)):
                self.history[i] = steps
                self.automaton.add_word(name, (i, len(name)))
        self.automaton.make_automaton()
        self.letters = {c for name in self.score for c in name}
        line = "" if "\n" in self.letters else "\n"
        self.words = re.compile(f"{SPACE}*[^{SPACE}{line}]+|{SPACE}+|\n")
        self.fits: dict[int, bool] = {}
        self.text = [name.replace(SPACE, " ") for name in self.names]
        for i in special:
            self.text[i] = " ⁇ " if library.is_unknown(i) else ""
        for byte, i in self.bytes.items():
            self.text[i] = chr(byte)
        self.high = np.zeros(len(self.names), bool)
        self.high[[i for byte, i in self.bytes.items() if byte > 127]] = True

    def _merges(self, name: str) -> tuple | None:
        """Scores of the merges that build a piece, with its first and last part before and after each; None if they end elsewhere."""
        parts, scores, firsts, lasts = list(name), [], [name[0]], [name[-1]]
        while len(parts) > 1:
            best, at = max((self.score.get(parts[k] + parts[k + 1], -np.inf), -k) for k in range(len(parts) - 1))
            if best == -np.inf:
                return None
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
            scores.append(best), firsts.append(parts[0]), lasts.append(parts[-1])
        return [*scores, -np.inf], firsts, lasts

    def may_follow(self, one: int, other: int) -> bool:
        """No merge across the border of two tokens comes before their own merges are done."""
        (left, _, lasts), (right, firsts, _) = self.history[one], self.history[other]
        i = j = 0
        while True:
            across = self.score.get(lasts[i] + firsts[j])
            if across is not None and across > left[i] and across >= right[j]:
                return False
            if i == len(left) - 1 and j == len(right) - 1:
                return True
            if left[i] >= right[j]:
                i += 1
            else:
                j += 1

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if self.letters.issuperset(word):
            ids = self._known(word)
        else:
            ids = []
            for known, letters in _runs(word, self.letters):
                ids += self._known(letters) if known else [self.bytes.get(b, 0) for b in letters.encode()]
        self[word] = found = np.array(ids, "<i4").tobytes()
        return found

    def _known(self, word: str) -> list[int]:
        last, length, fits = [0] * (len(word) + 1), [0] * (len(word) + 1), self.fits
        for end, (token, size) in self.automaton.iter(word):
            end += 1
            if length[end]:
                continue
            start = end - size
            if start:
                pair = last[start] << 32 | token
                fit = fits.get(pair)
                if fit is None:
                    if len(fits) >= PAIRS:
                        fits.clear()
                    fit = fits[pair] = self.may_follow(last[start], token)
                if not fit:
                    continue
            last[end], length[end] = token, size
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end -= length[end]
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Ids of a text; a space is put before it, as the library does."""
        if not text:
            return b""
        text = SPACE + text.replace(" ", SPACE)
        if SPACE * 2 in text or "\0" in text or "\n" in self.letters:
            words = self.words.findall(text)
        else:
            words = text.replace(SPACE, "\0" + SPACE).replace("\n", "\0\n\0").split("\0")
        return b"".join(map(self.__getitem__, words))

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids, less the space put before it; bytes that are no UTF-8 become U+FFFD."""
        if self.high[ids].any():
            marks = np.flatnonzero(np.diff(np.concatenate(([False], self.high[ids], [False]))))
            parts, at = [], 0
            for start, end in zip(marks[::2].tolist(), marks[1::2].tolist()):
                parts += map(self.text.__getitem__, ids[at:start].tolist())
                parts.append("".join(map(self.text.__getitem__, ids[start:end].tolist())).encode("latin-1").decode(errors="each_byte"))
                at = end
            text = "".join([*parts, *map(self.text.__getitem__, ids[at:].tolist())])
        else:
            text = "".join(map(self.text.__getitem__, ids.tolist()))
        return text[1:] if len(ids) and self.names[ids[0]].startswith(SPACE) else text


def _runs(word: str, letters: set[str]) -> Iterator[tuple[bool, str]]:
    start = 0
    for k in range(1, len(word) + 1):
        if k == len(word) or (word[k] in letters) != (word[start] in letters):
            yield word[start] in letters, word[start:k]
            start = k


@functools.lru_cache(maxsize=2)
def _model(model: bytes) -> PieceModel:
    return PieceModel(model)


def _with(df: DataFrame, name: str, kind: T.DataType, make: Callable[[PieceModel, pa.Array], Iterator[pa.Array]], source: str, model: bytes) -> DataFrame:
    ship_library(df.sparkSession)
    kept = [k for k, field in enumerate(df.schema.fields) if field.name.lower() != name.lower()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), make(pieces, part[source])], [*(part.schema.names[k] for k in kept), name])

    return df.mapInArrow(run, T.StructType([*(df.schema.fields[k] for k in kept), T.StructField(name, kind)]))


def _encoded(pieces: PieceModel, texts: pa.Array) -> pa.Array:
    found = [pieces.encode(text or "") for text in texts.to_pylist()]
    ends = np.concatenate(([0], np.cumsum([len(x) // 4 for x in found]))).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(found), np.int32)))


def _decoded(pieces: PieceModel, ids: pa.Array) -> pa.Array:
    flat, ends = ids.flatten().to_numpy(), np.concatenate(([0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())))
    return pa.array([pieces.decode(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.string())


def encoded(df: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Adds the column ``ids`` to ``df``: the ids that the model file's bytes give to each whole text.

    A null or empty text has none.  A column of that name is replaced.
    """
    return _with(df, ids, T.ArrayType(T.IntegerType()), _encoded, text, model)


def decoded(df: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Adds the column ``text`` to ``df``: the text that each row's ids stand for (none or null: empty)."""
    return _with(df, text, T.StringType(), _decoded, ids, model)
