"""Removing passages that an earlier document already holds, byte by byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a document
with a smaller id. The strings are compared by suffix sorting, but sorting the
suffixes of a whole corpus would move every text many times over, so they are
narrowed down first:

1. Every string of that length holds an *anchor*: a place whose short hash is the
   smallest around it, which depends on the text alone. Anchors are hashed together
   with all bytes that a string around them can reach (their surroundings).
2. Anchors meet by short hash. If a smaller document has the same surroundings, all
   strings around the anchor are repeats. Only where surroundings differ (at the
   edges of repeated passages) do the strings have to be told apart.
3. Those few are suffix-sorted deep-shallow: a multikey sort on machine words down to
   a shallow depth, then blind tries for the groups that still agree.
4. A passage that very many documents share has too many edges for one task. Their
   strings are told apart by hashes of 96 bits, each batch of documents first within
   itself, so that it hands on a common string for one document only.

Whole texts are moved once: edges are cut from the same shuffled texts that later lose
their repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.storage import corpus_table
from quayside.session import stored

LENGTH = 50
ANCHOR = 16
# An anchor's strings start at most this far before it.
REACH = LENGTH - ANCHOR
MIX, MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
# The surroundings as words of eight bytes, each hashed with a factor of its own.
PARTS = np.array([*range(0, REACH + LENGTH - 8, 8), REACH + LENGTH - 8])
PART_FACTORS = np.random.default_rng(1).integers(0, 2**63, len(PARTS), np.uint64) * np.uint64(2) + np.uint64(1)
# The same for a string, which has two hashes.
STRING_PARTS = np.array([*range(0, LENGTH - 8, 8), LENGTH - 8])
STRING_FACTORS = np.random.default_rng(2).integers(0, 2**63, (2, len(STRING_PARTS)), np.uint64) * np.uint64(2) + np.uint64(1)
# Anchors, edges or hashed strings that are compared at a time, about.
ANCHORS_PER_GROUP, EDGES_PER_GROUP, STRINGS_PER_GROUP = 400_000, 15_000, 400_000
# Groups of edges that travel together, as more bytes at once compress better.
GROUPS_SENT = 8
# Rows that a task unpacks at a time, and rows whose anchors it holds at a time.
ROWS, ANCHOR_ROWS = 1000, 2500
NO_ID = 2**63 - 1
HASHES = np.dtype([("wide", "<u8"), ("more", "<u4")])


def _words(data: np.ndarray, order: str = "<u8") -> np.ndarray:
    """The eight bytes from each place on as one number."""
    return np.ndarray((len(data) - 7,), order, np.ascontiguousarray(data), 0, (1,))


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values, done = pick(values[:-done], values[done:]), 2 * done
    return pick(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of a text's anchors, with the hashes of their bytes and of their surroundings."""
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    words = _words(data)
    rank = ((words[:-8] * MIX ^ words[8:] * MIX2) >> np.uint64(32)).astype(np.uint32)
    edge = np.zeros(REACH, np.uint32)
    lowest = np.concatenate((edge, _slide(rank, REACH + 1, np.minimum), edge))
    places = np.flatnonzero(_slide(lowest, REACH + 1, np.maximum) == rank)
    short = words[places] * MIX2 ^ words[places + 8] * MIX
    short = (short ^ short >> np.uint64(29)) * MIX2
    short ^= short >> np.uint64(32)
    # Zeros stand for what lies beyond the text; its length there tells them from real ones.
    around = _words(np.concatenate((np.zeros(REACH, np.uint8), data, np.zeros(LENGTH, np.uint8))))
    beyond = np.minimum(places, REACH) * 64 + np.minimum(len(data) - places, LENGTH)
    parts = around[places[:, None] + PARTS]
    parts = (parts ^ parts >> np.uint64(32)) * MIX
    parts ^= parts >> np.uint64(29)
    wide = (parts * PART_FACTORS).sum(axis=1) + beyond.astype(np.uint64) * MIX2
    return places, short, wide


def equal_strings(data: np.ndarray, starts: np.ndarray, length: int = LENGTH, shallow: int = 16) -> np.ndarray:
    """A number for each string ``data[start:start + length]``, the same for equal strings; -1 if it has no equal.

    Deep-shallow sorting. The shallow part sorts by one word of eight bytes after the
    other, only within groups that agree so far. In the deep part each group's first
    string is the path of a blind trie: the others are looked at only for where they
    leave it, and those that leave at the same place by the same byte form the next
    groups.
    """
    words = _words(np.concatenate([data, np.zeros(8, np.uint8)]), ">u8")
    alive, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)

    def regroup(*keys: np.ndarray) -> None:
        """Split groups by further keys and let go of strings that are alone."""
        nonlocal alive, group
        order = np.lexsort(keys[::-1])
        new = np.ones(len(order), bool)
        if len(order):
            new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
        numbers = np.cumsum(new) - 1
        several = np.bincount(numbers, minlength=1)[numbers] > 1
        alive, group = alive[order][several], numbers[several]

    for depth in range(0, shallow, 8):
        regroup(group, words[starts[alive] + depth].astype(np.uint64))
    classes, named = np.full(len(starts), -1, np.int64), 0
    steps = np.arange(shallow, length)
    while len(alive):
        leads = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        path = starts[alive[leads]][np.cumsum(np.r_[False, group[1:] != group[:-1]])]
        left_at, left_by = np.empty(len(alive), np.int64), np.zeros(len(alive), np.int64)
        for i in range(0, len(alive), 100_000):
            own = data[starts[alive[i:i + 100_000]][:, None] + steps]
            differs = own != data[path[i:i + 100_000][:, None] + steps]
            first = differs.argmax(axis=1)
            same = ~differs[np.arange(len(own)), first]
            left_at[i:i + 100_000] = np.where(same, length, first)
            left_by[i:i + 100_000] = np.where(same, 0, own[np.arange(len(own)), first])
        on_path = left_at == length
        classes[alive[on_path]] = named + group[on_path]
        named += int(group.max()) + 1
        alive, group, left_at, left_by = (x[~on_path] for x in (alive, group, left_at, left_by))
        regroup(group, left_at, left_by)
    return classes


def _compare_anchors(group: pd.DataFrame, most_edges: int) -> pd.DataFrame:
    """Which surroundings a smaller document has too, and which must be told apart string by string.

    Edges are ``crowded`` if more than ``most_edges`` places share an anchor's bytes.
    """
    short, wide, ids = (np.frombuffer(b"".join(group[c]), t) for c, t in (("short", "<u4"), ("wide", "<u8"), ("ids", "<i8")))
    order = np.lexsort((ids, wide, short))
    short, wide, ids = short[order], wide[order], ids[order]
    new_short = np.r_[True, short[1:] != short[:-1]]
    new_wide = new_short | np.r_[True, wide[1:] != wide[:-1]]
    first = ids[np.flatnonzero(new_wide)][np.cumsum(new_wide) - 1]
    repeated = ids > first
    starts = np.flatnonzero(new_short)
    of = np.cumsum(new_short) - 1
    # An edge can only repeat what a smaller document has under other surroundings.
    lowest, kinds = np.minimum.reduceat(ids, starts), np.add.reduceat(new_wide.astype(np.int64), starts)
    edge = new_wide & (kinds[of] > 1)
    several_ids = np.maximum.reduceat(ids, starts) > lowest
    edge &= several_ids[of]
    told = repeated | edge
    # One document can have the same surroundings at many places, each of which is cut out.
    crowded = edge & (np.add.reduceat((~repeated).astype(np.int64), starts)[of] > most_edges)
    return pd.DataFrame({"id": ids[told], "wide": wide[told].view(np.int64), "edge": edge[told], "crowded": crowded[told]})


def _runs(ids: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
    """The starts of each id as runs ``(id, first, last)`` without gaps."""
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + 1)
    end = np.ones(len(ids), bool)
    end[:-1] = new[1:]
    return pd.DataFrame({"id": ids[new], "first": starts[new], "last": starts[end]})


def _compare_edges(group: pd.DataFrame) -> pd.DataFrame:
    """Runs of those strings around edge anchors that a smaller document has too."""
    sizes = group["bytes"].str.len().to_numpy()
    data = np.frombuffer(b"".join(group["bytes"]), np.uint8)
    each = sizes - LENGTH + 1
    row = np.repeat(np.arange(len(group)), each)
    within = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
    classes = equal_strings(data, (np.cumsum(sizes) - sizes)[row] + within)
    found = np.flatnonzero(classes >= 0)
    ids, classes = group["id"].to_numpy()[row[found]], classes[found]
    lowest = np.full(classes.max(initial=-1) + 1, NO_ID)
    np.minimum.at(lowest, classes, ids)
    again = found[ids > lowest[classes]]
    return _runs(group["id"].to_numpy()[row[again]], group["at"].to_numpy()[row[again]] + within[again])


def string_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Two hashes, of 64 and 32 bits, of each string ``data[start:start + LENGTH]``."""
    parts = _words(data)[starts[:, None] + STRING_PARTS]
    parts = (parts ^ parts >> np.uint64(32)) * MIX
    parts ^= parts >> np.uint64(29)
    hashes = np.empty(len(starts), HASHES)
    hashes["wide"] = (parts * STRING_FACTORS[0]).sum(axis=1)
    hashes["more"] = (parts * STRING_FACTORS[1]).sum(axis=1) >> np.uint64(32)
    return hashes


def _smaller_has(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether a smaller id has the same hashes."""
    order = np.lexsort((ids, hashes["more"], hashes["wide"]))
    ordered, new = hashes[order], np.ones(len(order), bool)
    new[1:] = (ordered["wide"][1:] != ordered["wide"][:-1]) | (ordered["more"][1:] != ordered["more"][:-1])
    again = np.empty(len(order), bool)
    again[order] = ids[order] > ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    return again


def _in_parts(batches: Iterator[pd.DataFrame], rows: int = ROWS) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.iloc[i:i + rows]


def _by_group(group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each group with the places that hold it."""
    order = np.argsort(group, kind="stable")
    found, begin = np.unique(group[order], return_index=True)
    return zip(found.tolist(), np.split(order, begin[1:]), strict=True) if len(group) else iter(())


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8)


def _among(values: np.ndarray, wanted: np.ndarray | None) -> np.ndarray:
    return np.isin(values.view(np.int64), wanted) if wanted is not None and len(wanted) else np.zeros(len(values), bool)


def repeated_passages(docs: DataFrame, most_edges: int = EDGES_PER_GROUP) -> DataFrame:
    """``(doc_id, kept, n_bytes, n_removed, n_spans)`` for every row of ``docs(doc_id, text)``.

    ``kept`` holds the remaining bytes. A null text counts as empty, texts shorter than
    ``LENGTH`` stay whole, rows with the same id don't affect each other, and rows
    without an id come after all others. Anchors with more than ``most_edges`` edges are
    not compared in one task.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))
    total = texts.agg(F.sum(F.length("bytes"))).first()[0] or 0
    groups = 1 + total // (LENGTH // 3 * ANCHORS_PER_GROUP)

    def find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Of equal texts in a batch only the first can hold news; copies are found by their digest.
        news = (batch.sort_values("id").drop_duplicates("bytes") for batch in batches)
        for batch in _in_parts(news, ANCHOR_ROWS):
            found = [anchors(np.frombuffer(b, np.uint8))[1:] for b in batch["bytes"]]
            ids = np.repeat(batch["id"].to_numpy(), [len(s) for s, _ in found])
            short, wide = (np.concatenate(x) for x in zip(*found, strict=True))
            group = ((short * MIX >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            cuts = np.searchsorted(group[order], np.arange(groups + 1))
            parts = [order[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
            yield pd.DataFrame([(g, short[p].astype("<u4").tobytes(), wide[p].tobytes(), ids[p].tobytes())
                                for g, p in enumerate(parts) if len(p)], columns=["group", "short", "wide", "ids"])

    def compare_anchors(group: pd.DataFrame) -> pd.DataFrame:
        return _compare_anchors(group, most_edges)

    told = stored(texts.mapInPandas(find_anchors, "group long, short binary, wide binary, ids binary")
                  .groupBy("group").applyInPandas(compare_anchors, "id long, wide long, edge boolean, crowded boolean"),
                  "repeated-anchors")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(bytes=batch["bytes"].map(zstandard.compress))

    packed = texts.mapInPandas(pack, "id long, bytes binary")

    n_edges, n_crowded = told.where("edge").agg(F.count_if(~F.col("crowded")), F.count_if("crowded")).first()
    edge_groups, string_groups = 1 + n_edges // EDGES_PER_GROUP, 1 + n_crowded * (REACH + 1) // STRINGS_PER_GROUP

    def cut_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Edges with their bytes, strings of crowded edges with their hashes, and runs of strings settled here."""
        for batch in _in_parts(batches):
            cut, pieces, strings = [], [], []
            for own, raw, edges, crowded in zip(batch["id"], batch["bytes"], batch["edges"], batch["crowded"], strict=True):
                if edges is None or not len(edges) + len(crowded):
                    continue
                data = _unpack(raw)
                places, short, wide = anchors(data)
                chosen, last = _among(wide, edges), len(data) - LENGTH
                first, final = np.maximum(places[chosen] - REACH, 0), np.minimum(places[chosen], last)
                group = ((short[chosen] * MIX >> np.uint64(32)) % np.uint64(edge_groups)).astype(np.int64)
                cut.append((group, np.full(len(first), own), first))
                whole = data.tobytes()
                pieces += [whole[a:b + LENGTH] for a, b in zip(first.tolist(), final.tolist(), strict=True)]
                around = places[_among(wide, crowded)][:, None] - np.arange(REACH + 1)
                starts = np.unique(around[(around >= 0) & (around <= last)])
                if len(starts):
                    strings.append((string_hashes(data, starts), np.full(len(starts), own), starts))
            rows = []
            if pieces:
                group, ids, first = (np.concatenate(x) for x in zip(*cut, strict=True))
                for g, p in _by_group(group // GROUPS_SENT):
                    rows.append((g, "edges", ids[p], first[p], (group[p] % GROUPS_SENT).astype(np.uint8),
                                 np.array([len(pieces[i]) for i in p], np.uint8), b"".join([pieces[i] for i in p])))
            if strings:
                hashes, ids, starts = (np.concatenate(x) for x in zip(*strings, strict=True))
                again = _smaller_has(hashes, ids)
                runs = _runs(ids[again], starts[again])
                hashes, ids, starts = hashes[~again], ids[~again], starts[~again]
                for g, p in _by_group((hashes["more"] % np.uint32(string_groups)).astype(np.int64)):
                    rows.append((-1 - g, "strings", ids[p], starts[p], b"", b"", hashes[p]))
                for g, p in _by_group(runs["id"].to_numpy() % string_groups):
                    rows.append((-1 - g, "settled", *(runs[c].to_numpy()[p] for c in ("id", "first", "last")), b"", b""))
            yield pd.DataFrame([(*r[:2], *(zstandard.compress(bytes(x)) for x in r[2:])) for r in rows],
                               columns=["group", "kind", "ids", "starts", "more", "sizes", "bytes"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for kind, rows in group.groupby("kind"):
            ids, starts, more, sizes, data = (
                b"".join(map(zstandard.decompress, rows[c])) for c in ("ids", "starts", "more", "sizes", "bytes"))
            ids, starts = np.frombuffer(ids, "<i8"), np.frombuffer(starts, "<i8")
            if kind == "settled":
                found.append(pd.DataFrame({"id": ids, "first": starts, "last": np.frombuffer(more, "<i8")}))
            elif kind == "strings":
                again = _smaller_has(np.frombuffer(data, HASHES), ids)
                found.append(_runs(ids[again], starts[again]))
            else:
                part, ends = np.frombuffer(more, "u1"), np.cumsum(np.frombuffer(sizes, "u1"), dtype=np.int64).tolist()
                edges = pd.DataFrame({"id": ids, "at": starts, "bytes": [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]})
                found += [_compare_edges(edges[part == p]) for p in np.unique(part)]
        return pd.concat(found, ignore_index=True)

    def told_of(**chosen: str) -> DataFrame:
        """The surroundings of each document's anchors, one set for each condition."""
        return (told.where(" or ".join(f"({c})" for c in chosen.values())).groupBy("id")
                .agg(*[F.collect_set(F.when(F.expr(c), F.col("wide"))).alias(name) for name, c in chosen.items()]))

    # Left joins by id alone, here and below, let Spark shuffle the texts once for both.
    runs = (packed.join(told_of(edges="edge and not crowded", crowded="crowded"), "id", "left")
            .select("id", "bytes", "edges", "crowded")
            .mapInPandas(cut_edges, "group long, kind string, ids binary, starts binary, more binary, sizes binary, bytes binary")
            .groupBy("group").applyInPandas(compare, "id long, first long, last long"))

    digests = stored(texts.select("id", F.sha2("bytes", 256).alias("digest")), "text-digests")
    copies = (digests.join(digests.groupBy("digest").agg(F.min("id").alias("first_id")), "digest")
              .where("id > first_id").groupBy("id").agg(F.collect_set("digest").alias("copies")))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _in_parts(batches):
            rows = []
            for own, raw, copies_of, again, runs_of in zip(
                    batch["id"], batch["bytes"], batch["copies"], batch["repeats"], batch["runs"], strict=True):
                data = _unpack(raw)
                # Count strings that begin and end at each byte; a byte under any of them goes.
                change, last = np.zeros(len(data) + 1, np.int64), len(data) - LENGTH
                spans = [] if runs_of is None else [tuple(r) for r in runs_of]
                if last >= 0 and copies_of is not None and sha256(data).hexdigest() in copies_of:
                    spans = [(0, last)]
                elif again is not None:
                    places, _, wide = anchors(data)
                    spans += [(max(0, p - REACH), min(p, last)) for p in places[_among(wide, again)].tolist()]
                for first, final in spans:
                    change[first] += 1
                    change[final + LENGTH] -= 1
                gone = np.cumsum(change[:-1]) > 0
                n_spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((own, data[~gone].tobytes(), len(data), int(gone.sum()), n_spans))
            yield pd.DataFrame(rows, columns=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = (packed.join(told_of(repeats="not edge"), "id", "left").join(copies, "id", "left")
              .join(runs.groupBy("id").agg(F.collect_list(F.array("first", "last")).alias("runs")), "id", "left"))
    out = joined.select("id", "bytes", "copies", "repeats", "runs").mapInPandas(
        remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without passages of 50 bytes or more that an earlier one holds."""
    return repeated_passages(corpus_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
