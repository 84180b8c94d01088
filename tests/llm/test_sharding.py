"""Shard assignment: balance, small moves, gapless slots."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from repotide.llm.sharding import assign_shards, number_slots, shard_of


def test_new_shard_takes_rows_only_into_itself(spark):
    rows = assign_shards(spark.range(20000), "id", [1.0] * 40).collect()
    moved = [r for r in rows if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {40}
    assert 300 < len(moved) < 700  # about one in 41
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(40)) and 380 < min(sizes.values()) and max(sizes.values()) < 630


def test_shares_follow_weights(spark):
    sizes = Counter(r[0] for r in spark.range(20000).select(shard_of(F.col("id"), [1.0, 3.0, 0.0])).collect())
    assert set(sizes) == {0, 1} and 2.8 < sizes[1] / sizes[0] < 3.2


def test_slots_have_no_gaps(spark):
    keys = spark.createDataFrame([(i if i % 7 else None, 5) for i in range(900)] + [(3, 5)] * 4, "key long, slot int")
    rows = number_slots(assign_shards(keys, "key", [1.0, 2.0, 1.0]), "key").collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == 904 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in rows if r.key == 3}) == 1


def test_empty_table(spark):
    assert number_slots(assign_shards(spark.range(0), "id", [1.0, 1.0]), "id").count() == 0
