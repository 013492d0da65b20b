"""Near-duplicate texts by b-bit MinHash.

Texts become sets of word shingles.  Minima of many permutations of a set give band
keys; only the two lowest bits of each minimum are kept as the packed signature.
Texts that share a band are compared by bit counts, corrected for chance matches;
families that this finds are confirmed on their full sets, so no link below the
threshold remains.  With 24 bands of 5 minima a pair at similarity 0.85 is missed
with probability 1e-6, at 0.8 with 1e-4.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.components import connected_components
from comptoir.llm.groups import in_block_pairs, key_groups, spanning_roots
from comptoir.llm.scratch import scratch_table
from comptoir.session import ship_library

WORDS = 5
BANDS, ROWS = 24, 5
#: Rows and shingles of one block of a large group.
BLOCK_ROWS, BLOCK_SHINGLES = 2048, 1 << 20
#: Bytes of text hashed at once.
WINDOW = 1 << 20

_random = np.random.default_rng(20)
_BYTE = _random.integers(1, 1 << 63, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_PLACE = _random.integers(1, 1 << 63, WORDS, np.uint64) | np.uint64(1)
_PERMUTATION = _random.integers(1, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1)
_BAND = _random.integers(1, 1 << 63, (BANDS, ROWS), np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_powers: dict[int, np.ndarray] = {}


def _power(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2 ** 64."""
    if count > WINDOW:
        return np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(count - 1, base, np.uint64))))
    if base not in _powers:
        _powers[base] = np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(WINDOW - 1, base, np.uint64))))
    return _powers[base][:count]


def _windows(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about ``WINDOW`` bytes that end at white space or at the end of a text."""
    start, last = int(ends[0]), int(ends[-1])
    while start < last:
        end = min(start + WINDOW, last)
        if end < last:
            whole = int(ends[np.searchsorted(ends, end, "right") - 1])
            if whole > start:
                end = whole
            else:
                stop = int(ends[np.searchsorted(ends, end)])
                space = np.flatnonzero(_SPACE[data[start:end]])
                while not space.size and end < stop:
                    start_, end = end, min(end + WINDOW, stop)
                    space = np.flatnonzero(_SPACE[data[start_:end]]) + (start_ - start)
                end = start + int(space[-1]) + 1 if space.size and end < stop else end
        yield start, end
        start = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z in lower case) and each text's first word, with the end at last.

    A word's hash is a polynomial in its bytes, taken from running sums over the
    whole buffer, so no word becomes a Python object.
    """
    texts = texts.cast(pa.large_string())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for start, end in _windows(data, ends):
        part = data[start:end]
        space = _SPACE[part]
        cut = np.zeros(len(part) + 1, bool)
        cut[0] = cut[-1] = True
        cut[ends[np.searchsorted(ends, start):np.searchsorted(ends, end, "right")] - start] = True
        word = ~space
        first = np.flatnonzero(word & (cut[:-1] | np.concatenate(([True], space[:-1]))))
        after = np.flatnonzero(word & (cut[1:] | np.concatenate((space[1:], [True])))) + 1
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[part] * _power(_BASE, len(part)), dtype=np.uint64)))
        hashes.append(_mix((sums[after] - sums[first]) * _power(_INVERSE, len(part))[first]))
        places.append(first + start)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), ends)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; a text of fewer words is one shingle."""
    words, first = word_hashes(texts)
    count = max(0, len(words) - WORDS + 1)
    shingles = np.zeros(count, np.uint64)
    for k in range(WORDS):
        shingles += words[k:k + count] * _PLACE[k]
    shingles = _mix(shingles)
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= WORDS:
            yield np.unique(shingles[start:end - WORDS + 1])
        elif end > start:
            yield _mix((words[start:end] * _PLACE[:end - start]).sum(keepdims=True) + np.uint64(end - start))
        else:
            yield words[:0]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each permutation."""
    values, lowest = (shingles >> np.uint64(32)).astype(np.uint32), np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 4096):
        lowest = np.minimum(lowest, np.multiply.outer(_PERMUTATION, values[start:start + 4096]).min(axis=1))
    return lowest


def packed(lowest: np.ndarray) -> bytes:
    """The two low bits of every minimum: 16 bytes of first bits, then 16 of second bits."""
    planes = np.zeros((2, 128), np.uint8)
    planes[0, :len(lowest)], planes[1, :len(lowest)] = lowest & 1, lowest >> 1 & 1
    return np.packbits(planes).tobytes()


def similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity by bit counts of packed signatures (four 64-bit numbers each), less the quarter that matches by chance."""
    differ = one ^ others
    share = 1 - np.bitwise_count(differ[..., :2] | differ[..., 2:]).sum(axis=-1, dtype=np.int64) / (BANDS * ROWS)
    return (share - 0.25) / 0.75


SIGNED = "doc_id long, text_key long, n_shingles long, set_id binary, signature binary, bands array<long>"


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            counts, sets, signatures, bands = [], [], [], []
            for shingles in shingle_sets(part["text"]):
                counts.append(len(shingles))
                if not len(shingles):
                    sets.append(None), signatures.append(None), bands.append(None)
                    continue
                lowest = minima(shingles)
                sets.append(np.array([shingles.sum(), _mix(shingles + _PLACE[0]).sum()]).tobytes())
                signatures.append(packed(lowest))
                keys = _mix((lowest.reshape(BANDS, ROWS).astype(np.uint64) * _BAND).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
                bands.append(keys.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["text_key"], pa.array(counts, pa.int64()), pa.array(sets, pa.binary()), pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "set_id", "signature", "bands"])


def _edges(ids: list[np.ndarray], roots: list[np.ndarray]) -> pa.RecordBatch:
    a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (ids, roots))
    return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])


def _alike(least: float):
    """Links the rows of each band that their signatures call similar."""
    def run(batches):
        for table, bounds in key_groups(batches, ["band", "low", "high"]):
            ids, block = table["node"].to_numpy(), table["block"].to_numpy()
            bits = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint64).reshape(-1, 4)
            crossed = table["low"].to_numpy() != table["high"].to_numpy()
            found = ids.copy()
            pair = bounds[:-1][np.diff(bounds) == 2]
            linked = pair[(similarity(bits[pair], bits[pair + 1]) >= least) & (~crossed[pair] | (block[pair] != block[pair + 1]))]
            found[linked + 1] = ids[linked]
            for start, end in zip(bounds[:-1], bounds[1:]):
                if end - start > 2:
                    own = bits[start:end]
                    roots = spanning_roots(end - start, lambda row, others: similarity(own[row], own[others]) >= least,
                                           block[start:end] if crossed[start] else None)
                    found[start:end] = ids[start:end][roots]
            yield _edges([ids], [found])
    return run


def _confirmed(percent: int):
    """Links the texts of each family whose full sets reach the threshold."""
    def run(batches):
        for table, bounds in key_groups(batches, ["component", "low", "high"]):
            found, ids, block = [], table["node"].to_numpy(), table["block"].to_numpy()
            crossed = table["low"].to_numpy() != table["high"].to_numpy()
            for start, end in zip(bounds[:-1], bounds[1:]):
                sets = list(shingle_sets(table["text"].slice(start, end - start).combine_chunks()))
                sizes = np.array([len(x) for x in sets])
                distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)
                first = np.concatenate(([0], np.cumsum(sizes)))
                own = np.zeros(len(distinct), np.int64)

                def near(row, others):
                    own[flat[first[row]:first[row + 1]]] = 1
                    shared = np.add.reduceat(own[flat], first[:-1])[others]
                    own[flat[first[row]:first[row + 1]]] = 0
                    return 100 * shared >= percent * (sizes[row] + sizes[others] - shared)

                roots = spanning_roots(end - start, near, block[start:end] if crossed[start] else None)
                found.append(ids[start:end][roots])
            yield _edges([ids], found)
    return run


def text_key(text: Column | str = "text") -> Column:
    """Tells texts under one doc_id apart (null counts as empty)."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Classes of texts linked by ``100 * shared shingles >= percent * shingles of both``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns for each
    row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable by
    links), ``kept`` (it is that one) and ``text_key`` (see :func:`text_key`).  A text that is null or without words has no
    shingles and links with nothing.  Rows that repeat a doc_id get the result of each
    of their texts, which link only if they are alike; rows without doc_id link with nothing and are kept.

    Texts with equal sets are one node of the search.  A band or family larger than a
    block is compared block by block in different tasks, so its size changes the amount
    of work but not the memory of a task.
    """
    ship_library(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    signed = scratch_table(docs.mapInArrow(_sign, SIGNED), "signatures")
    usable, row = signed.where("n_shingles > 0 and doc_id is not null"), ["doc_id", "text_key"]
    sets = usable.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min_by("text_key", "doc_id").alias("text_key"))
    sets = scratch_table(sets.withColumn("node", F.monotonically_increasing_id()), "sets")
    nodes = sets.drop("set_id").join(usable.drop("set_id").dropDuplicates(row), row)

    banded = nodes.select("node", "signature", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").count().where("count > 1")
    banded = in_block_pairs(banded.join(shared, "band"), ["band"], "node", F.ceil(F.col("count") / BLOCK_ROWS))
    alike = banded.select("band", "low", "high", "block", "node", "signature").mapInArrow(_alike(percent / 100 - 0.2), "a long, b long")

    families = scratch_table(connected_components(alike).join(nodes.select("node", *row, "n_shingles"), "node"), "families")
    sizes = families.groupBy("component").agg(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES).alias("size"))
    members = families.join(sizes, "component").join(docs.hint("merge"), row)  # members are many where texts are many
    members = in_block_pairs(members, ["component"], "node", F.ceil("size"))
    links = members.select("component", "low", "high", "block", "node", "text").mapInArrow(_confirmed(percent), "a long, b long")

    classes = connected_components(links).join(sets.select("node", "doc_id"), "node")
    names = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    own = sets.select("set_id", "node", F.col("doc_id").alias("first_id")).join(classes.join(names, "component").select("node", "component_id"), "node", "left")
    found = signed.select(*row, "n_shingles", "set_id").join(own.drop("node"), "set_id", "left")
    component = F.coalesce("component_id", "first_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"), "text_key")
