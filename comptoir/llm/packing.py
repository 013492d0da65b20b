"""Training sequences of related documents, packed by lexical retrieval.

A shuffle first brings documents with the same telling terms together, wherever the table
has them; then they are read in shards.  A shard's inverted index scores its unused documents
by BM25 against the document that opens a window, and the best ones fill the window in
turn.  The search ends at the shard: a neighbour whose telling terms differ can be missed.  One that is too long goes on in the next window and opens it, so windows are
full but for the last one of a shard.  Terms are token ids; their document counts come
from the whole table.
"""

from __future__ import annotations

import base64
import functools
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.scratch import scratch_table
from comptoir.session import ship_library

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A word with the space or line end before it.  Where a text has white space only between such words, they split apart.
_WORD = re.compile(r"[ \n]?[^\s\x85\xa0]+")
REMEMBERED = 300_000
#: Documents and ids of a shard; constants of BM25.
SHARD_DOCS, SHARD_IDS, K1, B = 1024, 1 << 23, 1.2, 0.75
#: Terms that more than this share of a shard's documents have are scored for all pairs at once, so many at a time.
COMMON, TOGETHER = 1 / 16, 1024
#: Documents whose places tell where the parts of the shuffle begin, about, for each part.
PLACES = 100


class Words(dict):
    """Ids of words as packed numbers, found on first use."""

    def __init__(self, ranks: bytes):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.coder = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={"<|endoftext|>": len(merges)})

        self[""] = b""

    def __missing__(self, word: str) -> bytes:
        if not _WORD.fullmatch(word):
            raise KeyError(word)
        if len(self) >= REMEMBERED:
            self.clear()
            self[""] = b""
        self[word] = ids = self._coded(word)
        return ids

    def _coded(self, text: str) -> bytes:
        return array("H", self.coder.encode(text, allowed_special="all") if "<|" in text else self.coder.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        if "\0" in text:
            return self._coded(text)
        try:
            return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")))
        except KeyError:  # other white space, or several in a row
            return self._coded(text)


@functools.lru_cache(maxsize=2)
def _words(ranks: bytes) -> Words:
    return Words(ranks)


def _tokens(ranks: bytes):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                ids = [words.encode(text or "") + b"\0\0" for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])
    return run


def _document_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, seen = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.uint8)
    for batch in batches:
        for at in range(0, batch.num_rows, 255):  # as many documents as a byte can count
            some = np.zeros(1 << 16, np.uint8)
            for ids in batch["ids"].slice(at, 255):
                ids = np.frombuffer(ids.as_buffer(), np.uint16)
                seen[ids] = 1
                some += seen
                seen[ids] = 0
            counts += some
    terms = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(terms, pa.int64()), pa.array(counts[terms])], ["term", "docs"])


def _places(ids: pa.Array, weight: np.ndarray, mean: float) -> np.ndarray:
    """Where documents belong in the order of their three most telling terms.

    The lowest bits differ from row to row, so documents with the same terms can be split.
    """
    places = np.arange(len(ids), dtype=np.uint64) * np.uint64(40503) & np.uint64(0xFFFF)
    for row, own in enumerate(ids):
        own = np.frombuffer(own.as_buffer(), np.uint16)
        terms, counts = np.unique(own, return_counts=True)
        scores = weight[terms] * counts / (counts + K1 * (1 - B + B * len(own) / mean))
        for k, best in enumerate(np.argsort(-scores, kind="stable")[:3].tolist()):
            if scores[best] > 0:
                places[row] |= np.uint64(int(terms[best]) << 48 - 16 * k)
    return (places >> np.uint64(1)).view(np.int64)


def _placed(weight: np.ndarray, mean: float, starts: np.ndarray | None = None):
    """Places of documents; with ``starts``, where the parts but the first begin, also their parts and the documents."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = _places(batch["ids"], weight, mean)
            if starts is None:
                yield pa.RecordBatch.from_arrays([pa.array(places)], ["place"])
            else:
                part = np.searchsorted(starts, places, "right").astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(places), pa.array(part)], ["doc_id", "ids", "place", "part"])
    return run


def _related_together(tokens: DataFrame, number: int, weight: np.ndarray, mean: float) -> DataFrame:
    """``tokens`` in parts of about equal size, each in the order of its documents' telling terms."""
    parts = min(int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-number // SHARD_DOCS))
    if parts < 1:
        return tokens
    some = tokens.select("ids").sample(min(1.0, PLACES * parts / number), seed=1)
    places = np.sort(some.mapInArrow(_placed(weight, mean), "place long").toArrow()["place"].to_numpy())
    starts = places[np.arange(1, parts) * len(places) // parts] if len(places) else places
    placed = tokens.mapInArrow(_placed(weight, mean, starts), "doc_id long, ids binary, place long, part int")
    return placed.repartitionById(parts, F.col("part")).sortWithinPartitions("place").select("doc_id", "ids")


class Index:
    """Inverted index of one shard: for each term the documents that have it, with their BM25 weights.

    Terms that many documents have are summed beforehand for every pair of documents.
    """

    def __init__(self, docs: list[np.ndarray], weight: np.ndarray, mean: float):
        terms, counts = zip(*(np.unique(ids, return_counts=True) for ids in docs))
        sizes = np.array([len(t) for t in terms])
        self.ends = np.concatenate(([0], np.cumsum(sizes)))
        terms, counts = np.concatenate(terms), np.concatenate(counts)
        length = np.repeat([len(ids) for ids in docs], sizes)
        scores = weight[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * length / mean))
        owner, having = np.repeat(np.arange(len(docs)), sizes), np.bincount(terms, minlength=1 << 16)

        column, common = np.full(1 << 16, -1), np.flatnonzero(having > COMMON * len(docs))
        column[common] = np.arange(len(common))
        self.shared, at = np.zeros((len(docs), len(docs)), np.float32), column[terms]
        for start in range(0, len(common), TOGETHER):
            own = (at >= start) & (at < start + TOGETHER)
            has, score = np.zeros((2, len(docs), min(TOGETHER, len(common) - start)), np.float32)
            has[owner[own], at[own] - start], score[owner[own], at[own] - start] = 1, scores[own]
            self.shared += has @ score.T

        rare = at < 0
        self.terms, owner, scores = terms[rare], owner[rare], scores[rare]
        self.ends = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(docs)))))
        order = np.argsort(self.terms, kind="stable")
        self.docs, self.by_term = owner[order], scores[order]
        self.starts = np.searchsorted(self.terms[order], np.arange((1 << 16) + 1))
        self.free = np.ones(len(docs), bool)

    def neighbours(self, doc: int) -> Iterator[int]:
        """Unused documents, the most similar first, then those that share no term."""
        total = self.shared[doc].astype(float)
        found = [slice(self.starts[t], self.starts[t + 1]) for t in self.terms[self.ends[doc]:self.ends[doc + 1]].tolist()]
        if found:
            total += np.bincount(np.concatenate([self.docs[f] for f in found]), np.concatenate([self.by_term[f] for f in found]), len(total))
        total[~self.free] = -1
        while (best := int(total.argmax())) >= 0 and total[best] >= 0:
            total[best] = -1
            yield best


def _packed(weight: np.ndarray, mean: float, window: int):
    def shard(names: list, docs: list[np.ndarray], first: int) -> tuple[list, int]:
        index, pieces, sequence, room = Index(docs, weight, mean), [], first, window
        following = iter(())
        for seed in range(len(docs)):
            doc = seed if index.free[seed] else None
            while doc is not None:
                index.free[doc] = False
                ids, start = docs[doc], 0
                opens = room == window
                while start < len(ids):
                    size = min(room, len(ids) - start)
                    pieces.append((names[doc], start, size, zlib.crc32(ids[start:start + size].astype("<u4")), len(ids), sequence, window - room))
                    start, room = start + size, room - size
                    if not room:
                        sequence, room, opens = sequence + 1, window, start < len(ids)
                if room == window:
                    break
                if opens:
                    following = index.neighbours(doc)
                doc = next(following, None)
        return pieces, sequence + (room < window)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, names, docs, held = TaskContext.get().partitionId() << 33, [], [], 0
        for batch in batches:
            for name, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                names.append(name), docs.append(np.frombuffer(ids, np.uint16))
                held += len(docs[-1])
                if len(docs) == SHARD_DOCS or held >= SHARD_IDS:
                    pieces, sequence = shard(names, docs, sequence)
                    yield _rows(pieces)
                    names, docs, held = [], [], 0
        if docs:
            yield _rows(shard(names, docs, sequence)[0])
    return run


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _rows(pieces: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pieces)], [x.split()[0] for x in PIECES.split(", ")])


def packed_sequences(docs: DataFrame, ranks: bytes, window: int = 1024) -> DataFrame:
    """Packs every id of ``docs`` (``doc_id``, ``text``) into sequences of ``window`` ids.

    ``ranks`` is the content of a byte-level BPE rank file of less than 2 ** 16 tokens.  A
    document's ids are those of its text (null: none), then id 0.  Returns its pieces: ``doc_id``,
    ``start`` (ids of the document before the piece), ``length``, ``ids_crc32`` (of the ids
    as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset``, the
    piece's place in the sequence.  Rows that repeat a doc_id are packed as documents of their own.
    """
    ship_library(docs.sparkSession)
    tokens = scratch_table(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_tokens(ranks), "doc_id long, ids binary"), "tokens")
    counts = tokens.select("ids").mapInArrow(_document_counts, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    number, length = tokens.agg(F.count("*"), F.sum(F.octet_length("ids")) / 2).first()
    weight, telling, mean = np.zeros(1 << 16), np.zeros(1 << 16), float(length or 0) / max(number, 1)
    for term, having in counts.collect():  # at most one row for each token of the vocabulary
        weight[term] = np.log1p((number - having + 0.5) / (having + 0.5))
        if having >= min(SHARD_DOCS, number / 50):  # rarer terms bring too few documents together
            telling[term] = weight[term]
    return _related_together(tokens, number, telling, mean).mapInArrow(_packed(weight, mean, window), PIECES)
