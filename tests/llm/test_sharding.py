"""Shards against the best possible cuts, on made-up sizes and rows."""

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from quayside.llm import sharding

DOCS = "doc_id long, text string, size string, shard string"


def largest_part(sizes, cuts):
    return max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes)), strict=True))


def test_smallest_capacity_equals_trying_all_cuts():
    rng = np.random.default_rng(3)
    for _ in range(30):
        sizes = rng.integers(1, 40, rng.integers(1, 9))
        shards = int(rng.integers(1, 5))
        best = min(largest_part(sizes.tolist(), cuts) for n in range(min(shards, len(sizes)))
                   for cuts in combinations(range(1, len(sizes)), n))
        assert sharding.smallest_capacity(sizes, shards) == best


def test_plan_from_hash_ranges_is_as_good_as_one_over_all_groups(spark):
    groups = spark.range(60_000).select(F.xxhash64("id").alias("text_hash"), (F.pmod(F.hash("id"), F.lit(900)) + 17).alias("size")).cache()
    plan = sharding.plan_shards(groups, 7)
    got = groups.groupBy(plan.shard_of(F.col("text_hash")).alias("shard")).agg(F.sum("size").alias("size")).toPandas()
    every = groups.orderBy("text_hash").toPandas()["size"].to_numpy()
    assert plan.alone == () and len(got) == 7
    assert got["size"].max() == sharding.smallest_capacity(every, 7)


def test_equal_texts_stay_together_and_slots_have_no_gaps(spark):
    texts = [None, "", *(f"text {i}" for i in range(300)), *["copied " * 20] * 200, "text 5", "é🙂"]
    rows = [(None if i == 7 else i, t, "x", "y") for i, t in enumerate(texts)] + [(9, texts[9], "x", "y")]
    got = sharding.shard_rows(spark.createDataFrame(rows, DOCS), 5).toPandas()
    assert len(got) == len(rows) and set(got["shard"]) == set(range(5))
    for _, part in got.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    at = got.dropna(subset="doc_id").drop_duplicates("doc_id").set_index("doc_id")
    assert at["size"][0] == 16 and at["size"][len(texts) - 1] == 22 and at["text_crc32"][0] == 0
    assert at["shard"][0] == at["shard"][1]  # null and empty
    copies = got[got["size"] == 156]
    assert len(copies) == 200 and copies["shard"].nunique() == 1
    others = got.groupby("shard")["size"].sum().drop(copies["shard"].iloc[0])
    assert others.max() - others.min() < 2 * 24 * 4


def test_few_or_no_documents(spark):
    assert sharding.shard_rows(spark.createDataFrame([], DOCS), 3).count() == 0
    one = sharding.shard_rows(spark.createDataFrame([(1, "a", "", "")], DOCS), 3).first()
    assert (one["size"], one["slot"]) == (17, 0)


def test_shards_are_written_apart(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i % 50}") for i in range(200)], "doc_id long, text string")
    sharding.write_shards(docs, str(tmp_path / "shards"), 4)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(back.select("doc_id", "text").collect()) == sorted(docs.collect())
    assert back.groupBy("text").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    assert back.select("shard").distinct().count() == 4
