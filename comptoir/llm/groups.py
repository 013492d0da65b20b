"""Whole groups of rows inside Arrow streams, and large groups split into pairs of blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_block_pairs(df: DataFrame, key: list[str], row_id: str, blocks: Column) -> DataFrame:
    """Deals each group's rows out so that every pair of its rows meets in one task.

    A group of ``blocks`` blocks becomes one smaller group for each pair of blocks
    (``low``, ``high``); a row's block is in ``block``.  Rows compare with the other
    block where the two differ, and with each other where ``low = high``.  The result
    is partitioned and sorted by the key, ``low`` and ``high``.
    """
    dealt = (
        df.withColumn("blocks", blocks.cast("int"))
        .withColumn("block", F.pmod(F.xxhash64(row_id), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("blocks", "other")
    )
    by = [*key, "low", "high"]
    return dealt.repartition(*by).sortWithinPartitions(*by)


def key_groups(batches: Iterable[pa.RecordBatch], key: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables made of whole groups, with the row offsets of the groups, from a stream sorted by ``key``."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        bounds = _bounds(table, key)
        if len(bounds) > 2:
            yield table.slice(0, bounds[-2]), bounds[:-1]
        rest = table.slice(bounds[-2])
    if rest is not None:
        yield rest, np.array([0, rest.num_rows])


def _bounds(table: pa.Table, key: list[str]) -> np.ndarray:
    change = np.zeros(table.num_rows - 1, bool)
    for name in key:
        column = table[name].to_numpy()
        change |= column[1:] != column[:-1]
    return np.concatenate(([0], np.flatnonzero(change) + 1, [table.num_rows]))


def spanning_roots(rows: int, near: Callable[[int, np.ndarray], np.ndarray], side: np.ndarray | None = None) -> np.ndarray:
    """Each row's first connected row, where ``near(row, others)`` tells which others it links with.

    A row compares only with rows that nothing has reached yet, so a group of copies
    costs a few comparisons a row.  With ``side``, rows of one side never link directly.
    """
    root, free, open_ = np.arange(rows), np.ones(rows, bool), np.arange(rows)
    for seed in range(rows):
        if not free[seed]:
            continue
        free[seed] = False
        front = [seed]
        while front:
            row = front.pop()
            open_ = open_[free[open_]]
            others = open_ if side is None else open_[side[open_] != side[row]]
            if not others.size:
                continue
            hit = others[near(row, others)]
            root[hit], free[hit] = seed, False
            front.extend(hit.tolist())
    return root
