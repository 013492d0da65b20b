"""Hard negatives for contrastive training, mined by Fagin's threshold algorithm.

For an anchor's vector, its positives are the most similar rows of the same label; its hard
negatives are rows of other labels that are nearly as similar as a positive.  Rows are read in
blocks.  A block keeps, for each dimension, its rows in the order of their values.  Each anchor
walks down all these lists at once, from the end that its own sign favours, and scores in full
each row that it meets.  The values reached so far bound the score of every row not met yet;
the walk stops once that bound lies strictly below the last score that each search still needs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.llm.scratch import scratch_table
from comptoir.session import ship_library

#: Rows of a block, anchors that visit it in one task, and how far an anchor's first step goes down each list.
ROWS, ANCHORS, STEP = 4096, 4096, 32
#: Components are integers within this bound, so sums of 128 products are exact in double precision.
BOUND = 2 ** 23


class Block:
    """Rows with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order].astype(float)
        self.order = np.argsort(self.vectors, axis=0).T.copy()
        self.values = np.sort(self.vectors, axis=0).T.copy()

    def best(self, vector: np.ndarray, wanted: np.ndarray, spans: list[tuple[float, float]], count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and scores of the ``count`` first ``wanted`` rows with a score in each of ``spans`` (lowest, highest)."""
        size, upward, used = len(self.ids), vector > 0, np.flatnonzero(vector)
        down, up = np.flatnonzero(upward), np.flatnonzero(vector < 0)
        scores, depth = np.full(size, np.nan), 0
        while True:
            until = min(size, max(STEP, 2 * depth))
            met = np.zeros(size, bool)
            met[self.order[down, size - until:size - depth]] = True
            met[self.order[up, depth:until]] = True
            if until == size or not used.size:
                met[:] = True
            new = np.flatnonzero(met & np.isnan(scores))
            scores[new] = self.vectors[new] @ vector
            depth = until
            own = np.flatnonzero(wanted & ~np.isnan(scores))
            found = [own[(scores[own] >= low) & (scores[own] <= high)] for low, high in spans]
            if depth == size or not used.size:
                break
            bound = vector[down] @ self.values[down, size - depth] + vector[up] @ self.values[up, depth - 1]
            if all(bound < (low if len(f) < count else max(low, np.partition(scores[f], -count)[-count])) for f, (low, _) in zip(found, spans)):
                break
        first = [f[np.argsort(-scores[f], kind="stable")[:count]] for f in found]
        return [(f, scores[f]) for f in first]


SCORED = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def _visited(count: int, same_label: bool, low: float, high: float):
    """Lets the anchors of each group, which follow its rows, search them."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows, block = None, [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in ("length", "label_group", "block", "visit", "anchor")], 1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            found: list = []
            for at, end in zip([0, *cuts], [*cuts, len(keys)]):
                *own, anchor = keys[at].tolist()
                part = batch.slice(at, end - at)
                ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
                vectors = part["vector"].flatten().to_numpy().reshape(end - at, -1)
                if own != group:
                    group, rows, block = own, [], None
                if not anchor:
                    rows.append((ids, labels, vectors))
                    continue
                if not rows:
                    continue
                block = block or Block(*map(np.concatenate, zip(*rows)))
                for vec_id, label, vector, positives in zip(ids.tolist(), labels.tolist(), vectors.astype(float), part["positives"].to_pylist()):
                    positives = positives or [{"id": None, "score": None}]
                    spans = [(-np.inf, np.inf) if same_label else (np.ceil(low * p["score"] / 100), np.floor(high * p["score"] / 100)) for p in positives]
                    wanted = (block.labels == label) & (block.ids != vec_id) if same_label else block.labels != label
                    for p, (places, scores) in zip(positives, block.best(vector, wanted, spans, count)):
                        found += [(vec_id, p["id"], p["score"], *x) for x in zip(block.ids[places].tolist(), scores.astype(np.int64).tolist())]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], [x.split()[0] for x in SCORED.split(", ")])
    return run


def _searched(rows: DataFrame, anchors: DataFrame, by_label: bool, count: int, low: float = 0, high: float = 0) -> DataFrame:
    """Best rows for each of ``anchors`` in each block of ``rows``.

    Blocks hold rows of one vector length and, with ``by_label``, of one label.  A group's rows are
    dealt over as many blocks as they fill, and every block is set up again for each part of
    the anchors, so no task holds more than a block or serves more anchors than planned.
    """
    group = F.col("label") if by_label else F.lit(0)
    rows, anchors = (df.withColumn("label_group", group.cast("long")) for df in (rows, anchors))
    key = ["length", "label_group"]
    parts = lambda n, size: F.ceil(F.col(n) / size).cast("int")
    sizes = rows.groupBy(*key).agg(F.count("*").alias("n")).join(anchors.groupBy(*key).agg(F.count("*").alias("m")), key)
    sizes = sizes.select(*key, parts("n", ROWS).alias("blocks"), parts("m", ANCHORS).alias("visits"))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = [*key, "block", "visit", "anchor", "vec_id", "label", "vector", "positives"]
    held = rows.join(sizes, key).withColumn("block", dealt("blocks")).withColumn("visit", every("visits")).withColumn("anchor", F.lit(0))
    asking = anchors.join(sizes, key).withColumn("visit", dealt("visits")).withColumn("block", every("blocks")).withColumn("anchor", F.lit(1))
    if "positives" not in anchors.columns:
        asking = asking.withColumn("positives", F.lit(None).cast("array<struct<id:long,score:long>>"))
    held = held.withColumn("positives", F.lit(None).cast("array<struct<id:long,score:long>>"))
    both = held.select(columns).unionByName(asking.select(columns))
    together = both.repartition(*key, "block", "visit").sortWithinPartitions(*key, "block", "visit", "anchor")
    return together.mapInArrow(_visited(count, by_label, low, high), SCORED)


def _first(found: DataFrame, by: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: float = 50, high: float = 95, scale: float = 256) -> DataFrame:
    """Hard negatives of the rows of ``rows`` (``vec_id``, ``embedding``, ``label``) that ``anchor`` selects.

    Each component is rounded down to ``1 / scale``; scores are inner products of the resulting
    integers.  Rows go by falling score, then by ``vec_id``.  An anchor's positives are the first other rows of
    its label; for each of them, the first rows of other labels are returned whose score is between ``low``
    and ``high`` percent of the positive's: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.

    Rows take no part whose vec_id, label or vector is null or whose vector is empty or has a
    component that isn't finite.  Of rows with one vec_id, that with the smallest label and vector counts.  Vectors of different lengths are
    not compared.  Integers beyond 2 ** 23 count as 2 ** 23.
    """
    ship_library(rows.sparkSession)
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(BOUND))), F.lit(-float(BOUND)))).cast("int"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)).where(finite)
    usable = usable.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"), anchor.alias("asks"))
    usable = usable.groupBy("vec_id").agg(F.min("row").alias("row"), F.max("asks").alias("asks")).select("vec_id", "row.*", F.size("row.vector").alias("length"), "asks")
    usable = scratch_table(usable, "vectors")
    anchors, held = usable.where("asks").drop("asks"), usable.drop("asks")
    best = _first(_searched(held, anchors, True, positives), ["anchor_id"], positives)
    chosen = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("positives"))
    asking = scratch_table(anchors.join(chosen, "vec_id"), "positives")
    found = _first(_searched(held, asking, False, negatives, low, high), ["anchor_id", "positive_id"], negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
