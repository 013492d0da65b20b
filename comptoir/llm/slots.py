"""Shards of near-equal bytes over fixed virtual slots.

Rows hash into thousands of slots that never change.  A map gives each slot's shard;
rebalancing writes the map's next version, in which only the slots that a full shard
can't hold have moved.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.llm.scratch import scratch_path, scratch_table

SLOTS = 4096


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """``(virtual_slot, shard)`` before any size is known: slots are dealt out in turn."""
    return spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % shards).cast("int").alias("shard"))


def rebalanced(current: DataFrame, usage: DataFrame, shards: int) -> DataFrame:
    """The map's next version for ``usage(virtual_slot, bytes)``.

    Slots are taken by size, the largest first.  One stays where it is while its shard
    holds no more than an equal share with it; else it moves to the emptiest shard.
    """
    slot = F.struct(-F.coalesce("bytes", F.lit(0)), "virtual_slot", "shard")
    one = current.join(usage, "virtual_slot", "left").agg(
        F.array_sort(F.collect_list(slot)).alias("slots"), F.ceil(F.coalesce(F.sum("bytes"), F.lit(0)) / shards).alias("share"))

    def place(state, item):
        size, home = -item["col1"], item["shard"]
        loads = state["loads"]
        emptiest = (F.array_position(loads, F.array_min(loads)) - 1).cast("int")
        shard = F.when(F.get(loads, home) + size <= F.col("share"), home).otherwise(emptiest)
        return F.struct(
            F.transform(loads, lambda load, k: load + F.when(k == shard, size).otherwise(F.lit(0).cast("long"))).alias("loads"),
            F.concat(state["shards"], F.array(shard)).alias("shards"))

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast("array<int>").alias("shards"))
    placed = one.select(F.explode(F.arrays_zip("slots", F.aggregate("slots", start, place)["shards"].alias("to"))).alias("slot"))
    return placed.select(F.col("slot.slots.virtual_slot").alias("virtual_slot"), F.col("slot.to").alias("shard"))


def stored_map(spark: SparkSession, folder: str) -> tuple[int, DataFrame | None]:
    """The newest version of the map under ``folder`` and its number; 0 and None before the first."""
    try:
        maps = spark.read.schema("virtual_slot int, shard int, version int").parquet(folder)
    except AnalysisException:          # the folder doesn't exist yet
        return 0, None
    newest = maps.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
    return newest, maps.where(F.col("version") == newest).drop("version") if newest else None


def save_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Stores one version of the map and returns it as stored."""
    slot_map.coalesce(1).write.parquet(f"{folder}/version={version}")
    return slot_map.sparkSession.read.parquet(f"{folder}/version={version}")


def balanced_shards(docs: DataFrame, shards: int = 16, slots: int = SLOTS, map_folder: str | None = None) -> DataFrame:
    """Deals ``docs`` (``doc_id``, ``text``) into shards whose bytes are nearly equal.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and one more), ``text_crc32``,
    ``virtual_slot``, ``shard`` and ``slot``, the row's place in its shard, without gaps
    from 0.  A null text counts as empty.  Rows with equal doc_id and text share a virtual
    slot.  With ``map_folder``, a run goes on from the map that the last one stored there and
    adds the next version, in which only the slots that a full shard can't hold have moved.
    """
    spark = docs.sparkSession
    folder = map_folder or scratch_path(spark, "slot-map")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = rows.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))

    usage = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    usage = scratch_table(usage, "slot-usage")
    version, current = stored_map(spark, folder)
    if current is None:
        version, current = 1, save_map(first_map(spark, shards, slots), folder, 1)
    current = save_map(rebalanced(current, usage, shards), folder, version + 1)

    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    places = current.join(usage, "virtual_slot").select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (
        rows.withColumn("place", F.row_number().over(inside) - 1)
        .join(F.broadcast(places), "virtual_slot")  # one row for each virtual slot
        .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("start") + F.col("place")).alias("slot"))
    )
