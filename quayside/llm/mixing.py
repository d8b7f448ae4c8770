"""Mixing sources to target weights by fitting a word budget exactly.

Each source gets a share of the mix by weight, up to a set number of passes over
it. Whole passes take every document; what is left of the budget is filled by
choosing documents so that their sizes add up to it. The choice is made on counts
of documents per exact size: an even share of every size first, then the longest
sizes that still fit, and the last stretch by bounded-knapsack dynamic
programming. A seeded hash then picks that many documents of each size.

A source with ``W`` words has fewer than ``sqrt(2 * W)`` distinct sizes, so its counts
stay small however many documents it has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.storage import corpus_table, numbered
from quayside.operators.keys import assign_surrogate_keys
from quayside.session import stored

WORD = r"[^\x20\x09-\x0D]+"
# Words of a budget that the dynamic programme settles.
EXACT_WORDS = 1 << 15
# Documents of one size are ordered in chunks of about this many.
CHUNK_DOCS = 1000


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come to ``budget``.

    Never takes more than ``counts`` of a size nor more words than ``budget``; falls
    short only where no choice of the remaining documents fits better.
    """
    sizes, counts = sizes.astype(np.int64), counts.astype(np.int64)
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = (counts * (max(0, budget - EXACT_WORDS) / total)).astype(np.int64)
    rest = budget - int((sizes * taken).sum())
    order = np.argsort(-sizes, kind="stable")
    for i in order:
        if rest <= EXACT_WORDS:
            break
        more = min(int(counts[i] - taken[i]), (rest - EXACT_WORDS) // int(sizes[i]))
        taken[i] += more
        rest -= more * int(sizes[i])

    # reachable: bit w is set if some choice so far adds up to w words.
    reachable, steps, limit = 1, [], (1 << (rest + 1)) - 1
    for i in order:
        size, left, pack = int(sizes[i]), int(counts[i] - taken[i]), 1
        left = min(left, rest // size)
        while left and not reachable >> rest & 1:
            pack = min(pack, left)
            steps.append((reachable, i, pack))
            reachable |= reachable << (pack * size) & limit
            left, pack = left - pack, pack * 2
        if reachable >> rest & 1:
            break
    at = reachable.bit_length() - 1
    for before, i, pack in reversed(steps):
        if not before >> at & 1:
            taken[i] += pack
            at -= pack * int(sizes[i])
    return taken


def source_targets(sources: DataFrame, share: float, max_passes: float) -> DataFrame:
    """Add ``target``: ``share`` of all words dealt out by ``weight``, at most ``max_passes`` times a source's words.

    What a full source can't use goes to the others by weight, until no source
    is above its limit.
    """
    limit = F.col("source_size") * max_passes
    budget = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:
        at_limit = limit <= F.col("weight") * level
        row = sources.agg(F.count_if(at_limit), F.sum(F.when(at_limit, limit)), F.sum(F.when(~at_limit, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], (budget - (row[1] or 0.0)) / row[2]
    return sources.withColumn("target", F.least(limit, F.col("weight") * level))


def mix_sources(sized: DataFrame, weights: list[float], share: float = 1.5, max_passes: int = 2,
                seed: int = 1, carry: tuple[str, ...] = ()) -> DataFrame:
    """Words taken of each document so that every source comes near its target.

    ``sized(doc_id, source, size)`` holds non-negative sizes and is read several
    times. Sources in code point order, null last, take the weights in turn.
    Returns ``doc_id, source, size, source_size, target, taken``; ``taken`` is a
    multiple of ``size`` up to ``max_passes`` times it. Equal rows may differ in what is
    taken of them; reruns agree. Columns of ``sized`` named in ``carry`` are returned too.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = assign_surrogate_keys(totals, ["source"], 0, "source_no", nulls_first=False)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    sources = stored(numbered.withColumn("weight", weight), "sources")
    sources = stored(source_targets(sources, share, max_passes), "source-targets")

    docs = sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", *carry, "source", "source_no", "size", "source_size", "target")
    by_size = (docs.where("size > 0").groupBy("source_no", "size", "source_size", "target")
               .agg(F.count(F.lit(1)).alias("n_docs")))

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        words, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
        passes = int(target // words)
        group = group.sort_values("size")
        extra = fit_budget(group["size"].to_numpy(), group["n_docs"].to_numpy(), round(target) - passes * words)
        return group[["source_no", "size", "n_docs"]].assign(passes=passes, extra=extra)

    chosen = stored(by_size.groupBy("source_no").applyInPandas(
        choose, "source_no long, size long, n_docs long, passes long, extra long"), "chosen-sizes")

    # Documents of one size are ranked by hash; the hash range is cut into chunks
    # so that a size shared by very many documents is ranked in parallel.
    rank_hash = F.xxhash64(F.lit(seed), "doc_id")
    part = F.pmod(rank_hash, F.lit(1 << 30)) / float(1 << 30)
    chunked = docs.join(chosen, ["source_no", "size"], "left").withColumn(
        "chunk", F.floor(part * F.ceil(F.col("n_docs") / CHUNK_DOCS)))
    chunks = (chunked.where("extra > 0").groupBy("source_no", "size", "chunk").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("source_no", "size").orderBy("chunk")) - F.col("n"))
              .drop("n"))
    place = F.row_number().over(Window.partitionBy("source_no", "size", "chunk").orderBy(part, rank_hash, "doc_id"))
    once_more = F.coalesce(F.col("before") + place <= F.col("extra"), F.lit(False)).cast("long")
    return chunked.join(chunks, ["source_no", "size", "chunk"], "left").select(
        "doc_id", *carry, "source", "size", "source_size", "target",
        (F.col("size") * (F.coalesce("passes", F.lit(0)) + once_more)).alias("taken"))


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents: sources weigh 5, 2, 1 in turn and share one and a half times all words."""
    docs = corpus_table(spark, root, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return mix_sources(sized, [5, 2, 1]).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: left out, kept once, or repeated as separate rows.

    Each row counts for itself, also where rows share an id or have none. Texts
    without words add nothing to a mix and are left out.
    """
    rows = numbered(docs)
    sized = stored(rows.select("row", F.col("doc.doc_id").alias("doc_id"), F.col("doc.source").alias("source"),
                               word_count(F.col("doc.text")).alias("size")), "document-sizes")
    taken = mix_sources(sized, [5, 2, 1], carry=("row",)).where("taken > 0")
    times = taken.select("row", (F.col("taken") / F.col("size")).cast("int").alias("times"))
    return (rows.join(times, "row").select("doc", F.explode(F.sequence(F.lit(1), F.col("times"))))
            .select("doc.*"))
