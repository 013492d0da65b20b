"""Order-dependent replays ("folds") per key.

Some business rules depend on the order of events and on earlier decisions,
e.g. a credit sale is refused when the balance it would reach exceeds the
limit, and a refused sale does not raise the balance.  Such a rule is not a
prefix sum, so it is replayed event by event.

The replay is distributed by key: events are hash-partitioned on the key and
sorted inside each partition; ``mapInPandas`` then streams each partition's
Arrow batches through a small state machine.  Memory per task is bounded by the
state of one key (a balance, or one branch's stock by product), never by the
number of events of a key, so a hot key (the busiest branch, a contractor
account) is streamed, not collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from comptoir.session import ship_library


def ordered_fold(df: DataFrame, keys: Sequence[str], order: Sequence[str], schema: str,
                 make_folder: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]],
                 partitions: int | None = None) -> DataFrame:
    """Streams ``df`` sorted by ``keys + order`` through ``make_folder()`` in each partition.

    ``make_folder`` returns a function that takes the next batch of sorted rows and
    returns the output rows for it; it keeps its state between batches.
    """
    ship_library(df.sparkSession)
    parts = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    sorted_parts = parts.sortWithinPartitions(*keys, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fold = make_folder()
        for batch in batches:
            out = fold(batch)
            if out is not None and len(out):
                yield out
        tail = fold(None)
        if tail is not None and len(tail):
            yield tail

    return sorted_parts.mapInPandas(run, schema)
