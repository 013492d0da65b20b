"""Severity of toxic language by cumulative-link ordinal regression.

Features are words and word beginnings that toxic documents use far more often than
others.  One weight for each feature serves all grades; ordered thresholds divide the
weighted sum into grades, whose probabilities give the expected severity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.annotate import annotated
from comptoir.llm.minhash import shingle_sets
from comptoir.llm.scratch import scratch_table
from comptoir.session import ship_library

#: Labelled documents that the model is fitted on, about.
SAMPLE = 12_000
#: Toxic documents that must have a feature, and how many times likelier it must be there than elsewhere.
LEAST, RATIO = 3, 20.0
#: Telling words from which a toxic document has grade 1, 2 and 3, where labels give no severity.
GRADES = (0, 3, 6)
REMEMBERED = 200_000
_EDGE = re.compile(r"^\W+|\W+$")


def features_of(word: str) -> list[str]:
    """The word in lower case without signs around it, and its beginnings of 4 to 6 letters."""
    word = _EDGE.sub("", word.lower())
    return [word, *(word[:n] + "*" for n in (4, 5, 6) if len(word) >= n)] if word else []


def _seen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents of a batch each feature occurs."""
    for batch in batches:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for text, grade in zip(batch["text"].to_pylist(), batch["grade"].to_pylist()):
            seen[grade > 0].update({feature for word in set(text.split()) for feature in features_of(word)})
        names = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([side[n] for n in names], pa.int64()) for side in reversed(seen))], ["feature", "toxic", "other"])


def _sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the smallest shingle, which copies mostly share."""
    for batch in batches:
        least = [int(s[0].view(np.int64)) if len(s) else 0 for s in shingle_sets(batch["text"])]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.int64())], ["text", "grade", "sketch"])


class SeverityModel(dict):
    """Numbers of the features in a word, found on first use, with the weights and thresholds of the regression."""

    def __init__(self, features: list[str]):
        self.features = {name: k for k, name in enumerate(features)}
        self.weights, self.thresholds = np.zeros(len(features)), np.zeros(1)

    def __reduce__(self):
        return _restored, (list(self.features), self.weights, self.thresholds)

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = tuple(self.features[f] for f in features_of(word) if f in self.features)
        return found

    def words(self, text: str) -> list[tuple[int, ...]]:
        """Features of the telling words of a text."""
        return list(filter(None, map(self.__getitem__, text.split())))

    def score(self, words: list[tuple[int, ...]]) -> float:
        counts = Counter(f for word in words for f in word)
        return sum(self.weights[f] * np.log1p(n) for f, n in counts.items())

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Probability that the grade lies above each threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - np.asarray(scores)[:, None], -500, 500)))

    def fit(self, documents: list[list[tuple[int, ...]]], grades: np.ndarray, steps: int = 400, penalty: float = 1e-3) -> None:
        """Gradient steps on the likelihood of the grades; thresholds stay in order as a first one and positive gaps."""
        counts = [Counter(f for word in words for f in word) for words in documents]
        row = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
        column = np.array([f for c in counts for f in c], np.int64)
        value = np.log1p(np.array([n for c in counts for n in c.values()], float))
        top = int(grades.max(initial=1))
        free = np.concatenate((np.zeros(len(self.features)), [1.0], np.zeros(top - 1)))
        mean, spread = np.zeros_like(free), np.zeros_like(free)
        balance = np.where(grades > 0, len(grades) / max(1, 2 * (grades > 0).sum()), len(grades) / max(1, 2 * (grades == 0).sum()))
        for step in range(1, steps + 1):
            self.weights, gaps = free[:len(self.features)], np.exp(free[len(self.features) + 1:])
            self.thresholds = free[len(self.features)] + np.concatenate(([0], np.cumsum(gaps)))
            above = np.column_stack((np.ones(len(counts)), self.above(np.bincount(row, self.weights[column] * value, len(counts))), np.zeros(len(counts))))
            k = np.arange(len(counts))
            upper, lower = above[k, grades], above[k, grades + 1]
            likely = np.maximum(upper - lower, 1e-12)
            up, low = upper * (1 - upper) / likely * balance, lower * (1 - lower) / likely * balance
            by_threshold = np.bincount(grades, up, top + 2)[1:top + 1] - np.bincount(grades + 1, low, top + 2)[1:top + 1]
            later = np.cumsum(by_threshold[::-1])[::-1]
            slope = np.concatenate((np.bincount(column, (low - up)[row] * value, len(self.features)), later[:1], later[1:] * gaps)) / max(len(counts), 1)
            slope[:len(self.features)] += penalty * self.weights
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
            free = free - 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)


def _restored(features: list[str], weights: np.ndarray, thresholds: np.ndarray) -> SeverityModel:
    model = SeverityModel(features)
    model.weights, model.thresholds = weights, thresholds
    return model


def fitted(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SeverityModel:
    """A model from the texts of ``docs`` that about ``sample`` rows of ``labels`` judge (``doc_id``, ``toxic`` 0 or 1, or a ``grade`` from 0).

    Without the column ``grade``, toxic rows are graded by their number of telling words.  Of
    texts that are mostly alike, few are used, so that the words of one much copied text don't count as telling.
    """
    spark = docs.sparkSession
    ship_library(spark)
    graded = "grade" in labels.columns
    judged = labels.select("doc_id", F.col("grade" if graded else "toxic").cast("int").alias("grade")).where("grade >= 0")
    share = min(1.0, sample / max(1, judged.count()))
    judged = judged.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) <= int(share * (1 << 20)))
    chosen = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(judged), "doc_id").select("text", "grade")  # as many rows as the sample
    chosen = chosen.mapInArrow(_sketched, "text string, grade int, sketch long").dropDuplicates(["sketch"]).select("text", "grade")
    chosen = scratch_table(chosen, "judged")
    seen = chosen.mapInArrow(_seen, "feature string, toxic long, other long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    totals = {bool(r[0]): r[1] for r in chosen.groupBy(F.col("grade") > 0).count().collect()}
    odds = (F.col("toxic") / max(1, totals.get(True, 0))) / ((F.col("other") + 0.5) / max(1, totals.get(False, 0)))
    telling = seen.where((F.col("toxic") >= LEAST) & (odds >= RATIO)).orderBy("feature")
    model = SeverityModel([r["feature"] for r in telling.select("feature").collect()])

    shared = spark.sparkContext.broadcast(model)

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [[list(w) for w in shared.value.words(text)] for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.list_(pa.list_(pa.int32()))), batch["grade"]], ["words", "grade"])

    examples = chosen.mapInArrow(found, "words array<array<int>>, grade int").toArrow()
    documents, grades = examples["words"].to_pylist(), examples["grade"].to_numpy().astype(np.int64)
    if not graded:
        grades = np.where(grades > 0, np.searchsorted(GRADES, [len(words) for words in documents], "right"), 0)
    model.fit(documents, grades)
    return model


PREDICTED = "grade int, expected_severity double, toxic boolean"


def predicted_severity(docs: DataFrame, model: SeverityModel, keep: list[str] = ["doc_id"]) -> DataFrame:
    """Severity of each row of ``docs``, from its whole ``text``; a null text counts as empty.

    Returns ``record`` with the columns ``keep``, ``grade`` (the likeliest), ``expected_severity`` and
    ``toxic`` (a grade above 0 is likelier than not).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def derive(texts: list[str]) -> list[pa.Array]:
        model = shared.value
        above = model.above([model.score(model.words(text)) for text in texts])
        grade = np.argmax(np.column_stack((np.ones(len(above)), above)) - np.column_stack((above, np.zeros(len(above)))), axis=1)
        return [pa.array(grade, pa.int32()), pa.array(above.sum(axis=1)), pa.array(above[:, 0] >= 0.5)]

    return annotated(docs, PREDICTED, derive, keep)
