"""Near-duplicate embeddings by an inverted multi-index.

Two codebooks, one for each half of the vectors, form a grid of cells.  A vector visits
the cells near it in the order of its distance to their centres, as far as the target
recall needs, and is compared in full with the vectors that live there.  Equal vectors
are searched as one that knows its number of copies, so a group of copies costs no comparisons.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from comptoir.llm.components import connected_components
from comptoir.llm.groups import in_block_pairs, key_groups, spanning_roots
from comptoir.llm.scratch import scratch_table
from comptoir.session import ship_library

#: Fewest vectors that the codebooks are fitted on, and for each centre; vectors wanted in a cell of one label; most centres of a codebook.
SAMPLE, FITTED, CELL, CENTRES = 8192, 32, 64, 2048
#: Parts that the copies of a vector are dealt over.
PARTS = 64
#: Rows of a block of a large cell.
BLOCK_ROWS = 2048


def _unit(vectors: np.ndarray) -> np.ndarray:
    scale = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / scale
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points ** 2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(axis=1), 0)


def _centres(points: np.ndarray, count: int) -> np.ndarray:
    centres = points[np.random.default_rng(1).choice(len(points), count, replace=False)]
    for _ in range(12):
        nearest = _distances(points, centres).argmin(axis=1)
        for k in np.unique(nearest):
            centres[k] = points[nearest == k].mean(axis=0)
    return centres


class MultiIndex:
    """Codebooks of both halves, and how much farther than the nearest cell a search goes."""

    def __init__(self, sample: np.ndarray, centres: int, threshold: float, recall: float):
        half = sample.shape[1] // 2
        self.books = [_centres(part, min(centres, len(part))) for part in (sample[:, :half], sample[:, half:])]
        self.reach = np.inf
        noise = np.random.default_rng(2).normal(size=(min(len(sample), 4096), sample.shape[1]))
        own = sample[:len(noise)]
        if sample.shape[1] > 1:
            noise = _unit(noise - (noise * own).sum(axis=1, keepdims=True) * own)
            partner = threshold * own + np.sqrt(1 - threshold ** 2) * noise
            mine, other = self.distances(own), self.cells(partner)
            beyond = sum(d[np.arange(len(own)), c] - d.min(axis=1) for d, c in zip(mine, other))
            self.reach = float(np.quantile(beyond, recall))

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        half = vectors.shape[1] // 2
        return [_distances(part, book) for part, book in zip((vectors[:, :half], vectors[:, half:]), self.books)]

    def cells(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [d.argmin(axis=1) for d in self.distances(vectors)]

    def visited(self, first: np.ndarray, second: np.ndarray) -> list[int]:
        """Cells in the order of their distance, up to ``reach`` beyond the nearest one (multi-sequence traversal)."""
        one, two = first.argsort(), second.argsort()
        limit = first[one[0]] + second[two[0]] + self.reach
        front, cells = [(first[one[0]] + second[two[0]], 0, 0)], []
        while front and front[0][0] <= limit:
            _, i, j = heapq.heappop(front)
            cells.append(int(one[i]) * len(two) + int(two[j]))
            if j + 1 < len(two):
                heapq.heappush(front, (first[one[i]] + second[two[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(front, (first[one[i + 1]] + second[two[0]], i + 1, 0))
        return cells


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _visits(index: MultiIndex):
    """One row for a vector's own cell (``home``) and for every later cell that it visits."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                first, second = index.distances(_unit(_matrix(part["embedding"])))
                homes = first.argmin(axis=1) * second.shape[1] + second.argmin(axis=1)
                cells = [[home, *(c for c in index.visited(a, b) if c > home)] for home, a, b in zip(homes.tolist(), first, second)]
                rows = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
                cell = np.concatenate([np.zeros(0, np.int64), *cells]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*part.take(pa.array(rows)).columns, pa.array(cell), pa.array(cell == homes[rows])],
                                                 [*part.schema.names, "cell", "home"])
    return run


def _compared(threshold: float):
    """Links of each vector in a cell, and the first vector that it is connected with there."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in key_groups(batches, ["label", "cell", "low", "high"]):
            ids, home, block, copies = (table[c].to_numpy() for c in ("vec_id", "home", "block", "copies"))
            crossed = table["low"].to_numpy() != table["high"].to_numpy()
            vectors, count, root = _unit(_matrix(table["embedding"])), np.zeros(len(ids), np.int64), ids.copy()
            for start, end in zip(bounds[:-1], bounds[1:]):
                own = slice(start, end)
                near = vectors[own] @ vectors[own].T >= threshold
                near &= home[own] | home[own][:, None]
                np.fill_diagonal(near, False)
                if crossed[start]:
                    near &= block[own] != block[own][:, None]
                if near.any():
                    count[own] = near @ copies[own]
                    root[own] = ids[own][spanning_roots(end - start, lambda row, others: near[row, others])]
            some = count > 0
            yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, root, count)], ["a", "b", "links"])
    return run


def _links(vectors: DataFrame, kind: Row, threshold: float, recall: float) -> DataFrame:
    """Links among the vectors of one length; ``kind`` has its ``size`` and how many ``rows`` and ``labels`` there are."""
    own = vectors.where(F.size("embedding") == kind["size"])
    centres = int(np.clip(round((kind["rows"] / max(kind["labels"], 1) / CELL) ** 0.5), 1, CENTRES))
    fitted = max(SAMPLE, FITTED * centres)
    share = min(1.0, fitted / kind["rows"])
    sample = own.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) <= int(share * (1 << 40))).select("embedding").limit(2 * fitted).toArrow()
    if not sample.num_rows:
        sample = own.select("embedding").limit(fitted).toArrow()
    index = MultiIndex(_unit(_matrix(sample["embedding"])), centres, threshold, recall)

    visits = scratch_table(own.mapInArrow(_visits(index), "vec_id long, embedding array<double>, label long, copies long, cell long, home boolean"), "visits")
    cells = visits.groupBy("label", "cell").agg(F.count("*").alias("rows")).where("rows > 1")
    dealt = in_block_pairs(visits.join(cells, ["label", "cell"]), ["label", "cell"], "vec_id", F.ceil(F.col("rows") / BLOCK_ROWS))
    return scratch_table(dealt.select("label", "cell", "low", "high", "block", "vec_id", "home", "copies", "embedding").mapInArrow(_compared(threshold), "a long, b long, links long"), "near")


def near_embeddings(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.998) -> DataFrame:
    """Links between vectors of equal ``label`` whose cosine reaches ``threshold``.

    ``vectors`` has ``vec_id`` (one row each), ``embedding`` and ``label``.  Returns for each
    row ``vec_id``, ``n_links`` (vectors linked directly), ``component_id`` (the smallest
    vec_id reachable by links) and ``kept`` (it is that one).  Vectors that are null, zero or
    hold null or non-finite numbers link with nothing; nor do rows without label or vec_id, nor
    vectors of different lengths.  ``recall`` is the share of pairs just at the threshold that
    the search must meet; closer pairs are met more often.  No pair below it is ever linked.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("long"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    takes_part = F.coalesce(finite & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))

    # Two hashes of 64 bits stand for a vector; its copies are counted part by part, so no task meets all of them.
    same = ["label", "one", "two"]
    usable = vectors.where(takes_part).withColumns({
        "one": F.xxhash64("embedding"), "two": F.xxhash64(F.lit(1), "embedding"), "part": F.pmod(F.xxhash64("vec_id"), F.lit(PARTS))})
    parts = scratch_table(usable.groupBy(*same, "part").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "copies")
    firsts = parts.groupBy(*same).agg(F.min("first").alias("vec_id"), F.sum("copies").alias("copies"))
    distinct = scratch_table(usable.join(firsts, [*same, "vec_id"]).select("vec_id", "embedding", "label", "copies"), "distinct")

    sizes = distinct.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("rows"), F.approx_count_distinct("label").alias("labels"))
    links = [_links(distinct, kind, threshold, recall) for kind in sizes.orderBy("size").collect()]      # one index for each length
    alone = lambda df: df.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not links:
        return alone(vectors).withColumn("kept", F.lit(True))
    links = reduce(DataFrame.union, links)

    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("others"))
    classes = connected_components(links).withColumnRenamed("node", "vec_id").withColumnRenamed("component", "component_id")
    found = firsts.join(counts, "vec_id", "left").join(classes, "vec_id", "left").select(
        *same, (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    members = usable.select("vec_id", *same, "part").join(parts.select(*same, "part").join(found, same), [*same, "part"])
    return members.select("vec_id", "n_links", "component_id").union(alone(vectors.where(~takes_part))).withColumn(
        "kept", F.col("component_id").eqNullSafe(F.col("vec_id")))
