"""SimHash near-duplicate groups found with covering locality-sensitive hashing.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles. Documents are linked when their fingerprints differ in at most
``radius`` bits, and a group is everything reachable over links.

Covering hashing picks ``2^(radius+1) - 1`` bit masks such that any set of up to
``radius`` differing bits lies wholly outside one of them: every bit gets a
non-zero vector of ``radius + 1`` bits, the mask of vector ``v`` holds the bits
whose vector has an odd product with ``v``, and ``radius`` vectors always leave
some ``v`` orthogonal to all of them. So two linked fingerprints agree under at
least one mask, and no linked pair is missed.

Fingerprints that share a masked value are then compared without listing
pairs: two values differ in at most ``2 * k`` bits exactly when flipping at most
``k`` bits of each can make them equal. Every candidate is filed under its own
flipped variants, and equal variants link their members, so the work grows with
the number of fingerprints however many share one mask.
"""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.storage import corpus_table, numbered
from quayside.operators.identity import connected_components
from quayside.session import stored

BITS = 64
HASH_SEED = 42


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return int(np.uint64(xxhash.xxh64_intdigest(joined, HASH_SEED)).view(np.int64))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - shingle_words + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                       zip(starts.tolist(), ends[shingle_words - 1:].tolist(), strict=True)], np.uint64)
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` with the fingerprint as a signed 64-bit integer.

    Words are split at ASCII white space after lower-casing A-Z. A text with
    fewer words than a shingle counts as one shingle; a null, empty or blank
    text has fingerprint 0.
    """
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def covering_masks(radius: int, seed: int = 7) -> list[int]:
    """Bit masks of which any ``radius`` bit positions miss at least one entirely."""
    vectors = 2 ** (radius + 1) - 1
    order = list(range(BITS))
    random.Random(seed).shuffle(order)
    vector_of = {bit: 1 + place % vectors for place, bit in enumerate(order)}
    return [sum(1 << bit for bit, vector in vector_of.items() if (vector & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def near_duplicate_groups(prints: DataFrame, radius: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``prints``.

    ``component_id`` is the smallest ``doc_id`` reachable over links. Repeated
    rows stay repeated; null ids count as members but never name a group unless
    all its ids are null. An odd ``radius`` is compared at the next even one's
    variants and is therefore not offered: ``radius`` must be even.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")

    masks = F.array(*[F.lit(_signed(m)) for m in covering_masks(radius)])
    filed = distinct.select("fingerprint", F.posexplode(masks).alias("mask_no", "mask")).select(
        "fingerprint", "mask_no", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("masked"))
    shared = (filed.groupBy("mask_no", "masked")
              .agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
              .where("low <> high").select("mask_no", "masked"))
    candidates = filed.join(shared, ["mask_no", "masked"], "left_semi").select("fingerprint").distinct()

    flips = [0] + [_signed(sum(1 << b for b in bits)) for n in range(1, radius // 2 + 1)
                   for bits in combinations(range(BITS), n)]
    variants = candidates.select("fingerprint", F.explode(F.array(*[F.lit(f) for f in flips])).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"))
    # A variant has at most as many members as there are flips.
    links = stored(variants.groupBy("variant").agg(F.collect_list("fingerprint").alias("members"))
                   .where(F.size("members") > 1)
                   .select("variant", F.explode("members").alias("fingerprint")), "fingerprint-links")

    labels = connected_components(links.select("fingerprint").distinct(), links, "fingerprint", ["variant"])
    linked = distinct.join(labels, "fingerprint")
    group_ids = linked.groupBy("label").agg(F.min("first_id").alias("group_id"))
    named = linked.join(group_ids, "label").select("fingerprint", "group_id")
    groups = distinct.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, up to two differing bits."""
    prints = stored(fingerprints(corpus_table(spark, root, "documents"), 3), "document-fingerprints")
    return near_duplicate_groups(prints, radius=2).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row kept of each near-duplicate group, the one with the smallest id.

    Rows that share an id are told apart: equal ones leave one row, different texts
    all stay. Rows without an id stay only where no row of their group has one.
    """
    rows = numbered(docs)
    row_id = F.struct(F.isnull("doc.doc_id").alias("no_id"), F.col("doc.doc_id").alias("doc_id"), "row")
    texts = rows.select(row_id.alias("doc_id"), F.col("doc.text").alias("text"))
    prints = stored(fingerprints(texts, 3), "document-fingerprints")
    repeats = near_duplicate_groups(prints, radius=2).where("doc_id <> component_id").select("doc_id.row")
    return rows.join(repeats, "row", "left_anti").select("doc.*")
