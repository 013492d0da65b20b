"""Columns derived from texts, beside the other columns of their rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comptoir.session import ship_library


def annotated(docs: DataFrame, columns: str, derive: Callable[[list[str]], list[pa.Array]], keep: list[str]) -> DataFrame:
    """Rows of ``record``, a struct of the columns ``keep``, and the columns that ``derive`` makes of the texts (null: empty).

    Whatever the columns of ``docs`` are called, none clashes with a derived one.
    """
    ship_library(docs.sparkSession)
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in keep]).alias("record"), "text")
    schema = T.StructType([rows.schema["record"], *T._parse_datatype_string(columns).fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                derived = derive([text or "" for text in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["record"], *derived], schema.names)

    return rows.mapInArrow(run, schema)
