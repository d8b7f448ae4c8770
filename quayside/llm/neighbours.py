"""Nearest neighbours by inner product with an inverted multi-index.

Vectors are cut in two halves, and each half is quantised on its own, so a few
centroids per half make a fine grid of cells. A query ranks the centroids of each
half and walks through pairs of them in order of their summed inner products, with
a heap, until the cells it has seen hold enough vectors. Only vectors in those
cells are scored, exactly.

How many vectors must be seen for good recall depends on the data: clustered
vectors need few, while vectors without structure (spread evenly in every
direction) need about half, since no index can rule the others out.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.storage import corpus_table
from quayside.session import stored

CENTROIDS = 64
# A task scores up to about this many queries against this many vectors, some queries at a time.
QUERY_BLOCK, VECTOR_BLOCK, QUERY_SLICE = 1024, 32_768, 256


def _nearest(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * rows @ centroids.T).argmin(axis=1)


def _k_means(rows: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    distinct = np.unique(rows, axis=0)
    centroids = distinct[rng.permutation(len(distinct))[:k]]
    for _ in range(rounds):
        nearest = _nearest(rows, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        sizes = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


@dataclass
class MultiIndex:
    """Centroids of the first and second half, and how many vectors each pair of them holds."""

    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray | None = None

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = self.first.shape[1]
        return _nearest(vectors[:, :half], self.first) * len(self.second) + _nearest(vectors[:, half:], self.second)

    def probe(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """The cells to search for one query, best first, until they hold ``wanted`` vectors."""
        half = self.first.shape[1]
        a, b = self.first @ query[:half], self.second @ query[half:]
        rows, columns = np.argsort(-a, kind="stable").tolist(), np.argsort(-b, kind="stable").tolist()
        a, b, counts, width = (-a[rows]).tolist(), (-b[columns]).tolist(), self.counts, len(columns)
        # reached[i] pairs of row i are done; a pair waits until the one above it is.
        heap, reached, seen, found = [(a[0] + b[0], 0, 0)], [0] * (len(rows) + 1), 0, []
        while heap and seen < wanted:
            _, i, j = heapq.heappop(heap)
            cell = rows[i] * width + columns[j]
            found.append(cell)
            seen += counts[cell]
            reached[i] = j + 1
            if j + 1 < width and (i == 0 or reached[i - 1] > j + 1):
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if i + 1 < len(rows) and reached[i + 1] == j:
                heapq.heappush(heap, (a[i + 1] + b[j], i + 1, j))
        return np.array(found)


def fit_index(vectors: DataFrame, sample_vectors: int = 20_000, seed: int = 1) -> MultiIndex:
    """Learn the centroids from about ``sample_vectors`` of ``vectors(vec_id, vector)``."""
    part = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = vectors.where(part <= sample_vectors / max(1, vectors.count())).orderBy("vec_id").select("vector")
    rows = np.array([r[0] for r in chosen.collect()], dtype=np.float64)
    half, rng = rows.shape[1] // 2, np.random.default_rng(seed)
    return MultiIndex(_k_means(rows[:, :half], CENTROIDS, rng), _k_means(rows[:, half:], CENTROIDS, rng))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, vector)`` as doubles, without null, zero or non-finite vectors."""
    vector = F.col("embedding").cast("array<double>")
    number = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.where(F.col("vec_id").isNotNull() & number & F.exists(vector, lambda x: x != 0))
            .select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")))


def _best(queries: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of a block of vectors for each query, among the cells the query probes."""
    out = [pd.DataFrame(columns=["query_id", "vec_id", "score"])]
    if queries.empty or block.empty:
        return out[0]
    block = block.sort_values(["cell", "vec_id"])
    ids, vectors = block["vec_id"].to_numpy(), np.stack(block["vector"])
    cells, starts = np.unique(block["cell"].to_numpy(), return_index=True)
    ends = [*starts[1:], len(ids)]
    for i in range(0, len(queries), QUERY_SLICE):
        some = queries.iloc[i:i + QUERY_SLICE]
        own, asked = some["query_id"].to_numpy(), np.stack(some["vector"])
        probed = np.stack([np.frombuffer(p, np.uint8) for p in some["probed"]])
        scores = np.full((len(asked), len(ids)), -np.inf)
        for cell, start, end in zip(cells.tolist(), starts, ends, strict=True):
            rows = np.flatnonzero(probed[:, cell >> 3] >> (cell & 7) & 1)
            scores[rows, start:end] = asked[rows] @ vectors[start:end].T
        scores[own[:, None] == ids[None, :]] = -np.inf
        for query, vector, row in zip(own, asked, scores, strict=True):
            limit = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            # Matrix products may round equal scores apart, so near ties are summed again alike.
            close = np.flatnonzero((row > -np.inf) & (row >= limit - 1e-9 * max(1.0, np.abs(vector).sum())))
            exact = (vectors[close] * vector).sum(axis=1)
            top = np.lexsort((ids[close], -exact))[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[close][top], "score": exact[top]}))
    return pd.concat([o for o in out if len(o)] or out)


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 20, probed_share: float = 0.5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products found for each query.

    Queries are the rows of ``embeddings(vec_id, embedding)`` for which ``is_query`` holds;
    a query's own id is left out, ties go to the smaller id. Each query sees at least
    ``probed_share`` of all vectors. Queries meet vectors in blocks of bounded size.
    The inner product needs vectors of one length, so each length gets an index of its own.
    """
    vectors = stored(usable_vectors(embeddings), "vectors")
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy("length").collect()
    found = [_search(vectors.where(F.size("vector") == r["length"]), r["count"], is_query, k, probed_share) for r in lengths]
    none = embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, found) if found else none


def _search(vectors: DataFrame, total: int, is_query: Column, k: int, probed_share: float) -> DataFrame:
    """Neighbours among ``total`` vectors of one length."""
    result = "query_id long, vec_id long, score double"
    index = fit_index(vectors)
    width = len(index.first) * len(index.second)

    @F.pandas_udf("int")
    def cell_of(column: pd.Series) -> pd.Series:
        return pd.Series(index.cells(np.stack(column)) if len(column) else [], dtype="int32")

    filed = stored(vectors.withColumn("cell", cell_of("vector")), "filed-vectors")
    counts = np.zeros(width, np.int64)
    for row in filed.groupBy("cell").count().collect():  # one row per cell of the grid
        counts[row["cell"]] = row["count"]
    index.counts = counts.tolist()
    wanted = max(k + 1, int(np.ceil(probed_share * total)))

    # Cells laid end to end and cut into blocks of equal size: a crowded cell fills several.
    begins = np.concatenate(([0], np.cumsum(counts)[:-1]))
    place = F.element_at(F.array(*[F.lit(int(b)) for b in begins]), F.col("cell") + 1) + F.pmod(
        F.xxhash64("vec_id"), F.element_at(F.array(*[F.lit(max(1, int(c))) for c in counts]), F.col("cell") + 1))
    queries = vectors.where(is_query)
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    blocks = filed.withColumn("block", F.floor(place / VECTOR_BLOCK)).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    last_block = (begins + np.maximum(counts, 1) - 1) // VECTOR_BLOCK

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for query, vector in zip(batch["vec_id"], batch["vector"], strict=True):
                cells = index.probe(vector, wanted)
                marks = np.zeros(-(-width // 8) * 8, bool)
                marks[cells] = True
                probed = np.packbits(marks, bitorder="little").tobytes()
                cells = cells[counts[cells] > 0]
                reached = {b for x, y in zip(begins[cells] // VECTOR_BLOCK, last_block[cells], strict=True)
                           for b in range(x, y + 1)}
                rows += [(query, vector, probed, b) for b in sorted(reached)]
            yield pd.DataFrame(rows, columns=["query_id", "vector", "probed", "block"])

    routed = queries.mapInPandas(route, "query_id long, vector array<double>, probed binary, block long").withColumn(
        "query_block", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int"))
    found = (routed.groupBy("query_block", "block").cogroup(blocks.groupBy("query_block", "block"))
             .applyInPandas(lambda q, b: _best(q, b, k), result))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding, among all others."""
    return nearest_neighbours(corpus_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
