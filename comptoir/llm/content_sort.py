"""Exact duplicates by sorting the contents.

Spark samples how texts begin, splits their range there and sorts each part with
spilling to disk, so equal texts end up next to each other and a window compares
neighbours in full.  A hash divides texts that begin alike, and keeps the samples short.  A text with more copies than a part has rows would
fill a task of its own; such texts are counted in partial sums instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters by which the range of texts is split.
BEGINNING = 64


def _dealt(docs: DataFrame) -> tuple[DataFrame, DataFrame, Column]:
    """Rows split by the range of their texts, those of the most frequent texts apart, and the column that restores a row."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != "text"], F.col("text").isNull().alias("no text"))
    rows = docs.select(others.alias("others"), "doc_id", F.coalesce("text", F.lit("")).alias("body"))
    record = F.struct(*[F.when(~F.col("others.no text"), F.col("body")).alias(c) if c == "text" else F.col(f"others.`{c}`") for c in docs.columns]).alias("record")
    hashed = rows.withColumn("hash", F.xxhash64("body"))

    counts = hashed.groupBy("hash").count()
    mean = docs.count() / parts
    frequent = F.broadcast(counts.where(F.col("count") > F.greatest(F.lit(mean), F.lit(1))).select("hash"))  # at most one for each part

    rest = (
        hashed.join(frequent, "hash", "left_anti")
        .withColumn("begins", F.substring("body", 1, BEGINNING))
        .repartitionByRange(parts, "begins", "hash")
    )
    return rest, hashed.join(frequent, "hash", "left_semi"), record


def content_groups(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Groups of rows with identical ``text`` (null counts as empty).

    Returns one row for each row of ``docs``: ``record`` (all its columns), ``doc_id``,
    ``keep_id`` (the smallest or largest doc_id of the group), ``group_size``, ``kept``
    and ``text_sha256``.  Rows that repeat both doc_id and text are one document and
    share its result.  Groups without any doc_id keep all their rows.
    """
    choose = {"smallest": F.min, "largest": F.max}[keep]
    rest, often, record = _dealt(docs)
    same = Window.partitionBy("begins", "hash", "body")
    rest = rest.select(record, "doc_id", choose("doc_id").over(same).alias("keep_id"), F.count("*").over(same).alias("group_size"), F.sha2("body", 256).alias("text_sha256"))
    totals = often.groupBy("body").agg(choose("doc_id").alias("keep_id"), F.count("*").alias("group_size")).select("keep_id", "group_size", F.sha2("body", 256).alias("text_sha256"))
    often = often.select(record, "doc_id", F.sha2("body", 256).alias("text_sha256")).join(F.broadcast(totals), "text_sha256")

    return rest.unionByName(often).select(
        "record", "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def one_of_each(docs: DataFrame) -> DataFrame:
    """Exactly one row of ``docs`` for each ``text`` (null counts as empty): one with the smallest doc_id, if any has one."""
    rest, often, record = _dealt(docs)
    first = Window.partitionBy("begins", "hash", "body").orderBy(F.asc_nulls_last("doc_id"))
    rest = rest.withColumn("place", F.row_number().over(first)).where("place = 1").select(record)
    often = often.groupBy("body").agg(F.min_by("others", F.struct(F.col("doc_id").isNull(), "doc_id")).alias("others")).select(record)
    return rest.unionByName(often).select("record.*")
