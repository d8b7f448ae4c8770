"""Pairs of names that differ by a single typo.

Names are never compared pair by pair. Each emits the hashes of what is left when one character is
taken out, and of itself with two neighbours swapped. Names one typo apart then share a hash:

* replaced character: both leave the same rest, without the same position;
* missing character: one name is what the other leaves;
* swapped neighbours: one name is the other's swapped form.

Every join finds only such pairs, and a join on equal strings rules out hash collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import stored


def _without(name: Column, place: Column) -> Column:
    return F.concat(F.substring(name, F.lit(1), place - 1), F.substring(name, place + 1, F.length(name)))


def _swapped(name: Column, place: Column) -> Column:
    return F.concat(F.substring(name, F.lit(1), place - 1), F.substring(name, place + 1, F.lit(1)),
                    F.substring(name, place, F.lit(1)), F.substring(name, place + 2, F.length(name)))


def one_typo_pairs(names: DataFrame) -> DataFrame:
    """``(first, second)`` for all pairs of distinct ``names(name)`` one typo apart, in the order of their code points.

    A typo is one character inserted, removed or replaced, or two adjacent ones swapped.
    """
    whole = names.select(F.col("name").alias("other"), F.xxhash64("name").alias("hash"))
    place = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("place")
    cut = stored(names.where("name <> ''").select("name", place)
                 .select("name", "place", F.xxhash64(_without(F.col("name"), F.col("place"))).alias("hash")), "shortened-names")
    name, other, at = F.col("name"), F.col("other"), F.col("place")
    replaced = (cut.join(cut.withColumnRenamed("name", "other"), ["place", "hash"])
                .where((name < other) & (_without(name, at) == _without(other, at))))
    missing = cut.join(whole, "hash").where(_without(name, at) == other)
    swapped = (names.where(F.length("name") > 1).select("name", place).where(at < F.length("name"))
               .withColumn("hash", F.xxhash64(_swapped(name, at))).join(whole, "hash")
               .where((name < other) & (_swapped(name, at) == other)))
    pairs = replaced.select("name", "other").unionByName(missing.select("name", "other")).unionByName(swapped.select("name", "other"))
    return pairs.select(F.least("name", "other").alias("first"), F.greatest("name", "other").alias("second")).distinct()


def customer_name_typos(dim: DataFrame) -> DataFrame:
    """Customer names one typo apart, with the number of dimension rows that bear each."""
    counts = stored(dim.where("customer_name is not null").groupBy("customer_name").agg(F.count(F.lit(1)).alias("customers")), "names")
    pairs = one_typo_pairs(counts.select(F.col("customer_name").alias("name")))
    first = counts.select(F.col("customer_name").alias("first"), "customers")
    second = counts.select(F.col("customer_name").alias("second"), F.col("customers").alias("similar_customers"))
    return pairs.join(first, "first").join(second, "second").select(
        F.col("first").alias("customer_name"), F.col("second").alias("similar_name"), "customers", "similar_customers")
