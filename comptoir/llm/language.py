"""Language of texts by character models with interpolated Kneser-Ney smoothing.

Every language has a model of four letters.  The models share one table for each
length: letter groups in sorted hash order with a column of log probabilities for each
language, so one lookup serves all of them.  The language with the lowest cross-entropy
per letter wins; a text that is far less predictable than known texts of its language is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.annotate import annotated
from comptoir.llm.scratch import scratch_table
from comptoir.session import ship_library

ORDER, DISCOUNT = 4, 0.75
#: Labelled documents that the models are fitted on, about.
SAMPLE = 10_000
#: Letters looked up at once.
SLICE = 1 << 19
#: Share of known texts within the rejection limit, and the margin beyond it.
ACCEPTED, MARGIN = 0.999, 2.0
_UNIFORM = -np.log(1 << 16)

_LETTER = np.array([32 if not chr(i).isalpha() and not 0xD800 <= i < 0xE000 else i for i in range(1 << 16)], np.uint64)


def letters(text: str) -> np.ndarray:
    """Codes of the text in lower case after three spaces, with all that lies between words as one space."""
    units = _LETTER[np.frombuffer(("   " + text.lower()).encode("utf-16-le", "surrogatepass"), np.uint16)]
    keep = np.ones(len(units), bool)
    keep[3:] = (units[3:] != 32) | (units[2:-1] != 32)
    return units[keep]


def grams(units: np.ndarray) -> np.ndarray:
    """Each letter with the three before it, 16 bits each."""
    return units[:-3] << np.uint64(48) | units[1:-2] << np.uint64(32) | units[2:-1] << np.uint64(16) | units[3:]


def _hash(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return keys ^ (keys >> np.uint64(32))


class HashTable:
    """Rows of numbers by key, in the order of the keys' hashes; the high bits of a hash tell where to look."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = _hash(keys)
        order = np.argsort(hashes)
        self.hashes, self.values = np.append(hashes[order], np.uint64(0)), values[order].astype(np.float32)
        self.shift = np.uint64(64 - max(1, int(len(keys)).bit_length()))
        self.first = np.searchsorted(hashes[order] >> self.shift, np.arange((1 << (64 - int(self.shift))) + 1, dtype=np.uint64))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, -1 where there is none."""
        hashes = _hash(keys)
        bucket = (hashes >> self.shift).astype(np.int64)
        at, end = self.first[bucket], self.first[bucket + 1]
        found, rest = np.full(len(keys), -1), np.arange(len(keys))
        while len(rest):
            inside = at < end
            rest, at, end = rest[inside], at[inside], end[inside]
            same = self.hashes[at] == hashes[rest]
            found[rest[same]] = at[same]
            rest, at, end = rest[~same], at[~same] + 1, end[~same]
        return found


class CharacterModels:
    """One model for each language, from rows of (language, group of four letters, count)."""

    def __init__(self, languages: list[str], language: np.ndarray, keys: np.ndarray, counts: np.ndarray):
        self.languages, self.limit = languages, np.inf
        self.tables: list[HashTable] = []     # by length: log probability of the last letter
        self.weights: list[HashTable] = []    # by length: log weight of the shorter group after a context
        lower_keys, lower = None, None
        parts = [(keys[language == k], counts[language == k].astype(float)) for k in range(len(languages))]
        levels = [parts]
        for length in range(ORDER - 1, 0, -1):  # how many different letters stand before a shorter group
            mask = np.uint64((1 << 16 * length) - 1)
            levels.append([tuple(x.astype(t) for x, t in zip(np.unique(k & mask, return_counts=True), (np.uint64, float))) for k, _ in levels[-1]])
        for length, parts in zip(range(1, ORDER + 1), reversed(levels)):
            union = np.unique(np.concatenate([k for k, _ in parts]))
            contexts, context = np.unique(union >> np.uint64(16), return_inverse=True)
            probability, weight = np.empty((len(union), len(parts))), np.zeros((len(contexts), len(parts)))
            for k, (own, count) in enumerate(parts):
                seen = np.zeros(len(union))
                seen[np.searchsorted(union, own)] = count
                total, kinds = np.bincount(context, seen), np.bincount(context, seen > 0)
                share = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
                below = np.exp(_UNIFORM) if lower is None else lower[np.searchsorted(lower_keys, union & np.uint64((1 << 16 * (length - 1)) - 1)), k]
                probability[:, k] = np.maximum(seen - DISCOUNT, 0) / np.maximum(total, 1)[context] + share[context] * below
                weight[:, k] = np.log(share)
            lower_keys, lower = union, probability
            self.tables.append(HashTable(union, np.log(probability)))
            self.weights.append(HashTable(contexts, weight))

    def costs(self, keys: np.ndarray) -> np.ndarray:
        """Negative log probability of each group's last letter in every language."""
        cost, rest = np.zeros((len(keys), len(self.languages)), np.float32), np.arange(len(keys))
        for length in range(ORDER, 0, -1):
            own = keys[rest] & np.uint64((1 << 16 * length) - 1)
            row = self.tables[length - 1].find(own)
            found = row >= 0
            cost[rest[found]] -= self.tables[length - 1].values[row[found]]
            rest, own = rest[~found], own[~found]
            if not len(rest):
                return cost
            row = self.weights[length - 1].find(own >> np.uint64(16))
            cost[rest[row >= 0]] -= self.weights[length - 1].values[row[row >= 0]]
        cost[rest] -= _UNIFORM
        return cost

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per letter in every language, and letters, of each text."""
        total, size = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        held, rows = [], []

        def add():
            sizes = np.array([len(x) for x in held])
            cost = self.costs(np.concatenate(held))
            np.add.at(total, np.array(rows), np.add.reduceat(cost, np.cumsum(sizes) - sizes, dtype=np.float64))
            held.clear(), rows.clear()

        for k, text in enumerate(texts):
            keys = grams(letters(text))
            size[k] = len(keys)
            for at in range(0, len(keys), SLICE):
                held.append(keys[at:at + SLICE]), rows.append(k)
                if sum(map(len, held[-64:])) >= SLICE or len(held) >= 256:
                    add()
        if held:
            add()
        return total / np.maximum(size, 1)[:, None], size


def _counts(languages: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, list] = {}
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                found.setdefault(languages.index(lang), []).append(grams(letters(text)))
            for lang, keys in found.items():
                keys, counts = np.unique(np.concatenate(keys), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), lang, np.int64)), pa.array(keys.view(np.int64)), pa.array(counts, pa.int64())], ["lang", "gram", "seen"])
    return run


def _measured(shared):
    """Cross-entropies and letters of texts, under the models that ``shared`` broadcasts."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                entropy, size = shared.value.entropies(batch["text"].slice(at, 512).to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array(list(entropy), pa.list_(pa.float64())), pa.array(size)], ["entropy", "size"])
    return run


def _spread(entropy: np.ndarray, size: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """How far a text's best cross-entropy lies above the usual one of that language, in units that suit any length."""
    best = entropy.argmin(axis=1)
    return (entropy.min(axis=1) - usual[best]) * np.sqrt(np.minimum(size, 400))


def _shares(counts: list[int], sample: int) -> list[float]:
    """Share of each language's rows to draw: as many of each, but all rows of a language that has fewer."""
    shares, left = [1.0] * len(counts), sample
    for place, k in enumerate(sorted(range(len(counts)), key=counts.__getitem__)):
        drawn = min(counts[k], max(1, left // (len(counts) - place)))
        shares[k], left = drawn / counts[k], left - drawn
    return shares


def fitted(labelled: DataFrame, sample: int = SAMPLE) -> CharacterModels | None:
    """Models of all values of ``lang``, from about ``sample`` rows of ``labelled`` (``doc_id``, ``text``, ``lang``).

    Every language gives as many rows, however rare it is; one that has fewer gives all.
    A fifth of these rows is held back to learn which texts to reject.  None if there is no labelled text.
    """
    ship_library(labelled.sparkSession)
    known = labelled.where("lang is not null and text rlike '\\\\p{L}'").select("doc_id", "text", "lang")
    languages = known.groupBy("lang").count().orderBy("lang").collect()  # one row for each language
    names = [r["lang"] for r in languages]
    if not names:
        return None
    limits = [int(share * (1 << 20)) for share in _shares([r["count"] for r in languages], sample)]
    limit = F.element_at(F.create_map(*[F.lit(x) for pair in zip(names, limits) for x in pair]), F.col("lang"))
    chosen = scratch_table(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) <= limit).select("text", "lang", (F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("held_back")), "labelled")
    learned = chosen.where("not held_back")
    if chosen.select("lang", "held_back").distinct().count() < 2 * len(names):  # too few rows to hold any back
        learned, chosen = chosen, chosen.withColumn("held_back", F.lit(True))
    seen = learned.mapInArrow(_counts(names), "lang long, gram long, seen long")
    table = seen.groupBy("lang", "gram").agg(F.sum("seen").alias("seen")).toArrow()
    lang, gram, count = (table[c].to_numpy() for c in ("lang", "gram", "seen"))
    models = CharacterModels(names, lang, gram.view(np.uint64), count)

    shared = labelled.sparkSession.sparkContext.broadcast(models)
    measured = chosen.where("held_back").select("text").mapInArrow(_measured(shared), "entropy array<double>, size long").toArrow()
    entropy, size = np.array(measured["entropy"].to_pylist()).reshape(-1, len(names)), measured["size"].to_numpy()
    best = entropy.argmin(axis=1)
    models.usual = np.array([np.median(entropy[best == k, k]) if (best == k).any() else entropy.min(axis=1).mean() for k in range(len(names))])
    models.limit = MARGIN * max(1.0, float(np.quantile(_spread(entropy, size, models.usual), ACCEPTED)))
    return models


PREDICTED = "lang_pred string, score double, rejected boolean"


def predicted_languages(docs: DataFrame, models: CharacterModels | None, keep: list[str] = ["doc_id"]) -> DataFrame:
    """Language of each row of ``docs``, from its whole ``text``.

    Returns ``record`` with the columns ``keep``, ``lang_pred``, ``score`` (0 to 1: how clearly it
    beats the others) and ``rejected``.  A text that is null or has no letter is ``und``, with score 0, and rejected;
    so is every text where ``models`` is None.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def derive(texts: list[str]) -> list[pa.Array]:
        models = shared.value
        if models is None:
            return [pa.array(["und"] * len(texts)), pa.array([0.0] * len(texts)), pa.array([True] * len(texts))]
        entropy, size = models.entropies(texts)
        none = np.array([not any(map(str.isalpha, text)) for text in texts])
        best = entropy.argmin(axis=1)
        beyond = (entropy - entropy.min(axis=1, keepdims=True)) * np.minimum(size, 40)[:, None]
        names = ["und" if n else models.languages[k] for n, k in zip(none, best)]
        rejected = none | (_spread(entropy, size, models.usual) > models.limit)
        return [pa.array(names), pa.array(np.where(none, 0, 1 / np.exp(-beyond).sum(axis=1))), pa.array(rejected)]

    return annotated(docs, PREDICTED, derive, keep)
