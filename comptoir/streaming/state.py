"""What the stream of offline sales remembers between micro-batches.

Both processors get their first values from a table, in the first micro-batch only.  Calling Python costs far
more than a row's own work, so a call serves a group of keys: deliveries by the hash of their uuid, products of a
branch in blocks of neighbouring ids.  From then on a micro-batch reads and writes the groups of its own rows and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import Row
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from comptoir.plans.offline import PROCESSING_ORDER


def _nulls_first(row: Row, columns: list[str]) -> tuple:
    return tuple((row[c] is not None, row[c]) for c in columns)


def _turn(row: Row) -> tuple:
    """Sort key of a delivery: the order in which the batch ingest takes them, nulls first."""
    lines = row["lines"]
    return (*_nulls_first(row, PROCESSING_ORDER),
            lines is not None, [tuple((x is not None, x) for x in line) for line in lines or ()])


class Deliveries(StatefulProcessor):
    """Gives the first delivery of an offline uuid the status NEW; remembers each uuid for good, as a value of its own."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getMapState("seen", "offline_uuid string", "seen boolean")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        for uuid in initialState["stored"]:
            self.seen.updateValue((uuid,), (True,))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        for row in sorted(rows, key=_turn):
            uuid = (row["offline_uuid"],)
            new = not self.seen.containsKey(uuid)
            if new:
                self.seen.updateValue(uuid, (True,))
            yield Row(**row.asDict(), status="NEW" if new else "DEJA_SYNCHRONISE")

    def close(self) -> None:
        pass


class Shelf(StatefulProcessor):
    """The stock left of neighbouring products at one branch.  Each sale takes what it needs, even where that is missing.

    Rows without a need pass unchanged.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.left = handle.getValueState("left", "product_id array<bigint>, quantity array<bigint>")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.left.update((initialState["product_id"], initialState["quantity"]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        taking = []
        for row in rows:
            if row["needed"] is None:
                yield Row(**row.asDict(), short=None)
            else:
                taking.append(row)
        if not taking:
            return
        left = dict(zip(*self.left.get())) if self.left.exists() else {}
        taking.sort(key=lambda row: _nulls_first(row, ["product_id", "received_at", "attempt", "offline_uuid"]))
        for (product, _), lines in groupby(taking, key=lambda row: (row["product_id"], row["offline_uuid"])):
            lines = list(lines)
            need, there = sum(row["needed"] for row in lines), left.get(product) or 0
            for row in lines:
                yield Row(**row.asDict(), short=there < need)
            left[product] = there - need
        self.left.update((list(left), list(left.values())))

    def close(self) -> None:
        pass
