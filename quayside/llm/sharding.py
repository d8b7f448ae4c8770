"""Sharding a corpus into parts of nearly equal size that keep equal texts together.

Equal texts form an atomic group. Groups are ordered by hash and cut into contiguous
shards whose largest is as small as possible: a binary search over the capacity finds
the smallest one that a greedy pass can keep to. The driver never holds all groups. It starts
from sums over wide hash ranges and splits only the ranges in which a cut may fall.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.storage import corpus_table
from quayside.operators.keys import assign_surrogate_keys
from quayside.session import stored

SHARDS = 40
ROW_OVERHEAD = 16
FIRST_BITS, MORE_BITS = 12, 6


def greedy_ends(sums: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Where each shard ends if filled up to ``capacity`` in turn; ``sums`` are running totals."""
    ends, at = [], 0
    while at < len(sums) and len(ends) < shards:
        at = int(np.searchsorted(sums, (sums[at - 1] if at else 0) + capacity, side="right"))
        ends.append(at)
    return ends


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least size of the largest shard over all ways to cut ``sizes`` into contiguous shards."""
    sums = np.cumsum(sizes)
    low, high = max(int(sizes.max()), -(-int(sums[-1]) // shards)), int(sums[-1])
    while low < high:
        middle = (low + high) // 2
        if greedy_ends(sums, middle, shards)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return low


@dataclass(frozen=True)
class ShardPlan:
    """Hashes of groups with a shard of their own, and the hashes at which the later shards begin."""
    alone: tuple[int, ...]
    starts: tuple[int, ...]

    def shard_of(self, text_hash: Column) -> Column:
        ordinary = reduce(lambda n, start: n + (text_hash >= F.lit(start)).cast("int"), self.starts, F.lit(len(self.alone)))
        return reduce(lambda rest, i: F.when(text_hash == F.lit(self.alone[i]), F.lit(i)).otherwise(rest),
                      range(len(self.alone)), ordinary)


def _range_sums(groups: DataFrame, bits: int) -> pd.DataFrame:
    """First hash, size and number of groups of each hash range, for ranges of ``bits`` leading bits."""
    return (groups.groupBy(F.shiftright("text_hash", 64 - bits).alias("range"))
            .agg(F.min("text_hash").alias("start"), F.sum("size").alias("size"), F.count(F.lit(1)).alias("groups"))
            .drop("range").toPandas().sort_values("start", ignore_index=True))


def plan_shards(groups: DataFrame, shards: int = SHARDS) -> ShardPlan:
    """Cut ``groups(text_hash, size)``, one row per group, into ``shards`` contiguous parts.

    A group larger than an equal share gets a shard of its own first, so that the others stay equal.
    """
    total, alone = groups.agg(F.sum("size")).first()[0] or 0, []
    largest = groups.orderBy(F.desc("size"), "text_hash").limit(shards).collect()
    while largest and shards > 1 and largest[0]["size"] * shards > total:
        group = largest.pop(0)
        alone.append(group["text_hash"])
        total, shards = total - group["size"], shards - 1
    if not largest:
        return ShardPlan(tuple(alone), ())
    groups, bits = groups.where(~F.col("text_hash").isin(alone)), FIRST_BITS
    known = _range_sums(groups, bits)
    while True:
        sums = known["size"].cumsum().to_numpy()
        capacity = smallest_capacity(known["size"].to_numpy(), shards)
        # The least capacity lies between ``least`` and ``capacity``, which bounds where each cut can be.
        least = max(largest[0]["size"], -(-total // shards))
        unsettled = np.zeros(len(known), bool)
        at = 0
        for i in range(1, shards):
            reach = (sums[at - 1] if at else 0) + least
            at = max(at, int(np.searchsorted(sums, reach, side="right")))
            unsettled[at:int(np.searchsorted(sums, i * capacity)) + 1] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[False], unsettled, [False]]))).reshape(-1, 2)
        spans = [(a, b) for a, b in edges.tolist() if (known["groups"][a:b] > 1).any()]
        if not spans:
            starts = [known["start"][end] for end in greedy_ends(sums, capacity, shards) if end < len(known)]
            return ShardPlan(tuple(alone), tuple(int(s) for s in starts))
        bits = min(64, bits + MORE_BITS)
        inside, split = F.lit(False), np.zeros(len(known), bool)
        for a, b in spans:
            after = F.col("text_hash") < int(known["start"][b]) if b < len(known) else F.lit(True)
            inside, split[a:b] = inside | ((F.col("text_hash") >= int(known["start"][a])) & after), True
        known = pd.concat([known[~split], _range_sums(groups.where(inside), bits)]).sort_values("start", ignore_index=True)


def text_hash(text: Column) -> Column:
    """Equal texts have equal hashes; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def measured(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, text_crc32, text_hash)`` of every row. A row's size is its text's UTF-8 bytes plus a fixed part."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), text_hash(F.col("text")).alias("text_hash"))


def plan_for(rows: DataFrame, shards: int = SHARDS) -> ShardPlan:
    """The plan for ``rows(text_hash, size)``, one row per document."""
    return plan_shards(stored(rows.groupBy("text_hash").agg(F.sum("size").alias("size")), "text-groups"), shards)


def shard_rows(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` of every row of ``docs(doc_id, text)``.

    Equal texts share a shard; null and empty texts are equal. Slots number a shard's rows
    from 0 without gaps, by text and id. Repeated rows keep a slot each, rows
    without an id too. Some shards stay empty if there are fewer texts than shards.
    """
    rows = stored(measured(docs), "document-sizes")
    placed = rows.withColumn("shard", plan_for(rows, shards).shard_of(F.col("text_hash")))
    ranked = assign_surrogate_keys(placed, ["shard", "text_hash", "doc_id"], 0, "place")
    firsts = ranked.groupBy("shard").agg(F.min("place").alias("first"))  # one row per shard
    return ranked.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS) -> None:
    """Write ``docs`` under ``folder``, with one sub-folder for each shard."""
    plan = plan_for(measured(docs), shards)
    (docs.withColumn("shard", plan.shard_of(text_hash(F.col("text"))))
     .write.partitionBy("shard").parquet(folder))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard all documents by size."""
    return shard_rows(corpus_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
