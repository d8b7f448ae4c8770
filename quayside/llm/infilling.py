"""Fill-in-the-middle training texts.

A text is cut at two token boundaries and its middle moved to the end, so that a
model learns to fill gaps. The boundaries of a text are held as a compressed set of
offsets: containers of 65,536 offsets each, stored as an array, a bitmap or runs, whichever is
smallest. Running totals lead to the container that holds the n-th boundary.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.storage import corpus_table

CONTAINER = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


class ArrayContainer:
    """Few offsets: each one is stored."""

    def __init__(self, marks: np.ndarray):
        self.values = np.flatnonzero(marks).astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.values[rank])


class BitmapContainer:
    """Many scattered offsets: one bit for each possible offset."""

    def __init__(self, marks: np.ndarray):
        self.bytes = np.packbits(marks)

    def select(self, rank: int) -> int:
        totals = np.cumsum(np.bitwise_count(self.bytes), dtype=np.int64)
        byte = int(np.searchsorted(totals, rank, side="right"))
        before = int(totals[byte - 1]) if byte else 0
        return 8 * byte + int(np.flatnonzero(np.unpackbits(self.bytes[byte:byte + 1]))[rank - before])


class RunContainer:
    """Offsets in long runs: first offset and length of each."""

    def __init__(self, edges: np.ndarray):
        self.starts, self.lengths = edges[::2], edges[1::2] - edges[::2]

    def select(self, rank: int) -> int:
        totals = np.cumsum(self.lengths)
        run = int(np.searchsorted(totals, rank, side="right"))
        return int(self.starts[run] + rank - (totals[run - 1] if run else 0))


class BoundarySet:
    """A set of offsets, given as one mark for each possible offset, that finds its n-th member."""

    def __init__(self, marks: np.ndarray):
        parts = [marks[i:i + CONTAINER] for i in range(0, len(marks), CONTAINER)]
        self.totals = np.cumsum([np.count_nonzero(p) for p in parts])
        self.containers = [self._container(p) for p in parts]

    @staticmethod
    def _container(marks: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
        edges = np.flatnonzero(np.diff(marks, prepend=False, append=False))
        sizes = {ArrayContainer: 2 * np.count_nonzero(marks), BitmapContainer: CONTAINER // 8, RunContainer: 2 * len(edges)}
        kind = min(sizes, key=sizes.get)
        return kind(edges if kind is RunContainer else marks)

    def __len__(self) -> int:
        return int(self.totals[-1])

    def select(self, rank: int) -> int:
        """The member that ``rank`` others precede."""
        at = int(np.searchsorted(self.totals, rank, side="right"))
        return at * CONTAINER + self.containers[at].select(rank - (int(self.totals[at - 1]) if at else 0))


def token_boundaries(text: str) -> BoundarySet:
    """Offsets at which tokens of ``text`` end, and 0. Tokens are runs of ASCII letters and other single characters."""
    letters = ((np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4") | 32) - 97) < 26
    marks = np.ones(len(text) + 1, bool)
    marks[1:-1] = ~(letters[1:] & letters[:-1])
    return BoundarySet(marks)


def drawn_cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """Number of tokens of each text and the offsets of the two boundaries that the draws choose."""
    rows = []
    for text, a, b in zip(texts, one, other, strict=True):
        bounds = token_boundaries(text)
        low, high = sorted((a % len(bounds), b % len(bounds)))
        rows.append((len(bounds) - 1, bounds.select(low), bounds.select(high)))
    return pd.DataFrame(rows, columns=["n", "first", "second"], dtype="int64")


def fill_in_middle(docs: DataFrame, plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` of every row of ``docs(doc_id, text)``.

    ``n`` counts tokens and ``output`` is the training text. Its form is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) or ``plain`` (unchanged, lengths null). Texts that are null,
    empty or hold one of the markers stay plain. The id and ``seed`` alone decide about cuts and form, so
    repeated rows have equal results; a null id counts as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    cuts = F.pandas_udf(drawn_cuts, "n long, first long, second long")
    rows = docs.select("doc_id", text.alias("text"), draws[2].alias("plain_draw"), draws[3].alias("order_draw"),
                       cuts(text, draws[0], draws[1]).alias("cut"))
    plain = ((F.col("text") == "") | F.col("text").rlike("<[PSM]>") | (F.col("plain_draw") % 100 >= 100 - plain_percent))
    rows = rows.withColumn("form", F.when(plain, PLAIN).when(F.col("order_draw") % 100 < suffix_first_percent, SUFFIX_FIRST)
                           .otherwise(PREFIX_FIRST))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", second + 1, F.length("text")))
    cut = F.col("form") != PLAIN
    return rows.select(
        "doc_id", F.col("cut.n").alias("n"), "form", F.when(cut, F.col("cut.first")).alias("prefix_chars"),
        F.when(cut, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.when(~cut, F.col("text")).when(F.col("form") == PREFIX_FIRST, F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle)).alias("output"))


def restored_text(output: Column, form: Column) -> Column:
    """The text that a fill-in-the-middle ``output`` was made from."""
    parts = F.split(output, "<[PSM]>", -1)
    return (F.when(form == PLAIN, output).when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))


def document_infilling(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-the-middle forms of all documents, with checksums of each output and of the text restored from it."""
    rows = fill_in_middle(corpus_table(spark, root, "documents"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
