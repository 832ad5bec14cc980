from collections import defaultdict

from pyspark.sql import functions as F

from tallyframe.llm.sharding import find_boundaries, group_key, shard_by_size


def test_near_equal_sizes_with_a_hot_text(spark):
    rows = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("text"),
        (F.col("id") % 50 + 1).alias("size"), F.lit("old").alias("slot"))
    placed = shard_by_size(rows, group_key(F.col("text"), F.col("doc_id")), F.col("size"), 7, pieces=3).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in placed:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    mean = sum(sizes.values()) / 7
    assert sorted(sizes) == list(range(7)) and len({r.doc_id for r in placed}) == 6000
    assert all(abs(s - mean) <= 0.012 * mean + 50 for s in sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_boundaries_count_exactly(spark):
    keys = [0, 1, 5, 5, 5, 1 << 40, (1 << 63) - 1]
    rows = spark.createDataFrame([(k, 10) for k in keys], "key long, size long")
    for cut, share in zip(find_boundaries(rows, [0.0, 2 / 7, 6 / 7, 1.0]), (0, 2, 6, 7)):
        assert (cut.size, cut.rows) == (10 * share, share) and sum(k < cut.key for k in keys) == share


def test_small_and_empty_tables(spark):
    schema = "doc_id long, text string, size long"
    rows = spark.createDataFrame([(1, None, 16), (1, None, 16), (None, "", 16)], schema)
    key = group_key(F.col("text"), F.col("doc_id"))
    placed = shard_by_size(rows, key, F.col("size"), 40).collect()
    assert len(placed) == 3 and all(0 <= r.shard < 40 for r in placed)
    assert shard_by_size(rows.limit(0), key, F.col("size"), 40).count() == 0
