"""Surrogate keys, top-k, count expansion and identity groups against brute force."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import tables_dir
from quayside.operators.expand import expand_by_count
from quayside.operators.identity import customer_identity_groups
from quayside.operators.keys import assign_surrogate_keys
from quayside.operators.staging import stage_customers
from quayside.operators.topk import top_k_per_group


def test_surrogate_keys_are_dense_and_ordered(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, 1, 2, 3, 50]), rnd.choice([None, "a", "b", "c"]), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, s string, i int")
    keyed = assign_surrogate_keys(df, ["g", "s"], 100, "k", num_partitions=7).collect()
    assert sorted(r.k for r in keyed) == list(range(101, 2101))
    by_key = [(r.g is not None, r.g or 0, r.s is not None, r.s or "") for r in sorted(keyed, key=lambda r: r.k)]
    assert by_key == sorted(by_key)
    assert Counter(r.i for r in keyed) == Counter(range(2000))


def test_surrogate_keys_of_nothing(spark):
    df = spark.createDataFrame([], "g int")
    assert assign_surrogate_keys(df, ["g"], 5, "k").count() == 0


def test_top_k_per_group_matches_a_window(spark):
    rnd = random.Random(3)
    # One hot group holds most rows; values repeat so the tie-breaker matters.
    rows = [("hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", None]), rnd.randint(0, 50), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = top_k_per_group(df, ["g"], order, 5, ["id"], buckets=8)
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w)).where("rank <= 5")
    assert Counter(tuple(r) for r in got.select("g", "v", "id", "rank").collect()) == \
        Counter(tuple(r) for r in want.select("g", "v", "id", "rank").collect())


def test_expand_by_count(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 5), ("d", 10000), ("e", -2), (None, 3)],
                               "v string, n bigint")
    got = Counter(r.v for r in expand_by_count(df, "n", chunk=4096).collect())
    assert got == Counter({"b": 1, "c": 5, "d": 10000, None: 3})


def _union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners = {}
    for cid, name, phone, email in rows:
        if cid is None:
            continue
        parent.setdefault(cid, cid)
        keys = []
        if phone is not None and len(phone) == 12:
            keys.append(("phone", phone))
        if email is not None and "@" in email and "." in email[email.index("@"):]:
            keys.append(("email", email))
        if name:
            keys.append(("name", name))
        for k in keys:
            if k in owners:
                union(owners[k], cid)
            else:
                owners[k] = cid
    groups = {c: find(c) for c in parent}
    sizes = Counter(groups.values())
    return {c: (g, sizes[g]) for c, g in groups.items()}


def test_identity_groups_match_union_find(spark):
    rnd = random.Random(11)
    # Made-up customers: a long chain linked alternately by phone and email, a hot
    # name shared by many ids, invalid phones and emails that must not link,
    # NULL ids, and singletons.
    rows = []
    for i in range(60):
        rows.append((i, f"CHAIN{i}", f"2547000000{i // 2:02d}", f"c{(i + 1) // 2}@x.co"))
    rows += [(100 + i, "HOT", None, f"bad{i}") for i in range(200)]
    rows += [(400 + i, f"P{i}", "123", "no-at-sign") for i in range(30)]
    rows += [(500 + i, f"S{i}", None, None) for i in range(30)]
    rows += [(None, "HOT", "254700000001", None), (None, None, None, None)]
    rows += [(rnd.randint(0, 600), rnd.choice(["", None, "R1", "R2"]), None, None) for _ in range(50)]
    staged = spark.createDataFrame(rows, "customer_id int, clean_name string, clean_phone string, "
                                         "clean_email string")
    got = {r.customer_id: (r.group_id, r.group_size) for r in customer_identity_groups(staged).collect()}
    assert got == _union_find(rows)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_identity_groups_of_the_customer_feed(spark, scale):
    staged = stage_customers(spark.read.parquet(f"{tables_dir(scale)}/landing_customers.parquet"))
    rows = [(r.customer_id, r.clean_name, r.clean_phone, r.clean_email) for r in
            staged.select("customer_id", "clean_name", "clean_phone", "clean_email").collect()]
    got = {r.customer_id: (r.group_id, r.group_size) for r in customer_identity_groups(staged).collect()}
    assert got == _union_find(rows)
