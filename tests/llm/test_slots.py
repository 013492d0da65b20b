import zlib
from collections import Counter, defaultdict

from comptoir.llm import slots


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i, "é" * (i * 7919 % 900)) for i in range(3000)] + [(5000, None), (5001, ""), (5002, "x" * 20_000), (None, "a"), (7, "b"), (7, "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as shard", "'s' as size")
    got = slots.balanced_shards(df, shards=16).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    load, places = Counter(), defaultdict(list)
    for r in got:
        load[r.shard] += r.size
        places[r.shard].append(r.slot)
    assert sorted(load) == list(range(16)) and max(load.values()) < 1.01 * min(load.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_rebalancing_moves_only_what_a_full_shard_cannot_hold(spark):
    current = slots.first_map(spark, 4, 64)
    even = spark.range(64).selectExpr("cast(id as int) virtual_slot", "10L as bytes")
    assert sorted(slots.rebalanced(current, even, 4).collect()) == sorted(current.collect())
    heavy = even.selectExpr("virtual_slot", "if(virtual_slot % 4 = 0, 20L, 10L) as bytes")
    after = {r.virtual_slot: r.shard for r in slots.rebalanced(current, heavy, 4).collect()}
    load = Counter()
    for slot, shard in after.items():
        load[shard] += 20 if slot % 4 == 0 else 10
    assert max(load.values()) - min(load.values()) <= 10
    assert sum(shard != slot % 4 for slot, shard in after.items()) <= 8


def test_the_next_run_edits_the_stored_map(spark, tmp_path):
    rows = [(i, "x" * (i * 7919 % 900)) for i in range(2000)]
    folder, place = str(tmp_path / "map"), {}
    for more in ([], [(i, "y" * 300) for i in range(2000, 2100)]):
        df = spark.createDataFrame(rows + more, "doc_id long, text string")
        before, place = place, {r.virtual_slot: r.shard for r in slots.balanced_shards(df, shards=4, slots=256, map_folder=folder).collect()}
    assert slots.stored_map(spark, folder)[0] == 3
    assert 0 < sum(before.get(slot, shard) != shard for slot, shard in place.items()) < 40


def test_no_rows(spark):
    assert slots.balanced_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
