"""Packing documents into fixed-length training sequences.

Documents are tokenised, cut only where they exceed a whole sequence, and placed
by the sum-of-squares rule: a piece goes where the squared counts of open
sequences per remaining gap become smallest, which keeps gaps of every size in
stock. The shortest pieces come last and fill what is left.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from quayside.llm.storage import corpus_table
from quayside.session import stored

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_TEXT = 1
SEQUENCE_TOKENS = 4096
# Words whose ids a Python worker keeps, twice over.
KEPT_WORDS = 300_000
# Punctuation that never belongs to a contraction or a special token.
CLOSING_MARKS = b"!#$%&*.,;:?"


class WordTokenizer:
    """Token ids of texts, for tokenizers that ignore case, drop white space and part letters from punctuation.

    With these a text's ids are those of its words in turn, so words seen before
    are looked up, and a word like ``end.`` is put together from ``end`` and ``.``. Ids
    are packed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _encode(self, text: str):
        return self.tokenizer.encode(text, add_special_tokens=False)

    def _learn(self, words: list[bytes]) -> None:
        """Find the ids of new words. Many are encoded as one text; each id goes to the word it starts in."""
        for i in range(0, len(words), 5000):
            part = words[i:i + 5000]
            decoded = [w.decode() for w in part]
            found = self._encode(" ".join(decoded))
            ids = np.array(found.ids, "<u4").tobytes()
            word_starts = np.cumsum([0, *(len(w) + 1 for w in decoded)])
            id_starts = np.fromiter((start for start, _ in found.offsets), np.int64, len(found.ids))
            bounds = (4 * np.searchsorted(id_starts, word_starts)).tolist()
            self.recent.update(zip(part, map(ids.__getitem__, map(slice, bounds, bounds[1:])), strict=False))

    def _find(self, words: set[bytes]) -> None:
        """Put the ids of ``words`` into ``recent``."""
        for word in words & self.older.keys():
            self.recent[word] = self.older[word]
        new = words.difference(self.recent)
        stems = {word: word.rstrip(CLOSING_MARKS) for word in new if word[-1:] in CLOSING_MARKS}
        parts = {word: (stem, word[len(stem):]) for word, stem in stems.items() if stem[-1:].isalnum()}
        self._learn(list(new.difference(parts).union(*parts.values()).difference(self.recent)))
        for word, (stem, marks) in parts.items():
            self.recent[word] = self.recent[stem] + self.recent[marks]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for null."""
        column = pa.array([(t or "").encode("utf-8", "replace") for t in texts], pa.large_binary()).cast(pa.large_string())
        rows = pc.ascii_split_whitespace(pc.ascii_lower(column))
        coded = rows.flatten().dictionary_encode()
        listed = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        words = set(listed)
        new = words.difference(self.recent)
        if len(self.recent) + len(new) > KEPT_WORDS:
            self.older, self.recent, new = self.recent, {}, words
        self._find(new)
        ids = pa.array([self.recent[w] for w in listed], pa.large_binary()).take(coded.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(rows.offsets, ids), pa.scalar(b"", pa.large_binary()))
        return joined.to_pylist()


@lru_cache(maxsize=1)
def _worker_tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(doc_id, piece, start, length, ids)`` of every row of ``docs(doc_id, text)``.

    Each document ends in an end-of-text id, so an empty or null one has a single
    token. Only documents over ``max_tokens`` are cut. ``ids`` are unsigned
    little-endian 32-bit integers.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    end, whole = np.array([END_OF_TEXT], "<u4").tobytes(), 4 * max_tokens

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _worker_tokenizer(definition)
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.iloc[i:i + 1000]
                rows = [(doc_id, at // whole, at // 4, len(ids[at:at + whole]) // 4, ids[at:at + whole])
                        for doc_id, text in zip(part["doc_id"], tokenizer.encode(part["text"].tolist()), strict=True)
                        for ids in [text + end] for at in range(0, len(ids), whole)]
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
                yield out.astype({"doc_id": part["doc_id"].dtype})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def sum_of_squares_packing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """``(bin, offset)`` of each item in the given order.

    With ``n[g]`` open bins of gap ``g``, putting an item of length ``s`` there changes the sum
    of squares by ``2 * (n[g - s] - n[g] + 1)``; the smallest change wins, then the
    tightest gap. An empty bin counts like any other gap.
    """
    count = np.zeros(capacity + 1, np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    never = np.iinfo(np.int64).max  # no open bin has this gap
    for i, size in enumerate(lengths.tolist()):
        gaps = count[size:]
        change = np.where(gaps > 0, count[:capacity - size + 1] - gaps, never)
        best = int(change.argmin())
        if change[best] < count[capacity - size]:
            gap = best + size
            chosen = open_bins[gap].pop()
            count[gap] -= 1
        else:
            gap, chosen, opened = capacity, opened, opened + 1
        bins[i], offsets[i] = chosen, capacity - gap
        if gap > size:
            open_bins[gap - size].append(chosen)
            count[gap - size] += 1
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = 200_000,
                short_share: float = 0.2, seed: int = 11) -> DataFrame:
    """``pieces`` plus the ``sequence_id`` each goes to and its ``offset`` there.

    ``pieces`` is read twice and needs a ``length`` from 1 to ``capacity``; other columns
    are carried along, so leave bulky ones out. Large inputs are dealt at random into
    groups of about ``group_pieces`` that are packed apart, each wasting at most
    a few sequences.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    columns = [f for f in pieces.schema.fields if f.name not in ("sequence_id", "offset")]
    schema = T.StructType([*columns, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    names = [f.name for f in columns]

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["_order", *(c for c in ("doc_id", "piece") if c in names)], ignore_index=True)
        short = group["length"] <= group["length"].quantile(short_share)
        group = pd.concat([group[~short], group[short].sort_values("length", ascending=False, kind="stable")])
        bins, offsets = sum_of_squares_packing(group["length"].to_numpy(), capacity)
        return group[names].assign(sequence_id=(key[0] << 32) + bins, offset=offsets)

    order = F.xxhash64(F.lit(seed), *[c for c in names if c in ("doc_id", "piece")], "length")
    return (pieces.select(*names, order.alias("_order")).withColumn("_group", F.pmod("_order", F.lit(groups)))
            .groupBy("_group").applyInPandas(pack, schema))


def packed_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Where each piece of ``docs`` goes, with a checksum of its token ids instead of the ids."""
    pieces = token_pieces(docs, tokenizer_path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(stored(pieces, "token-pieces"))


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return packed_documents(corpus_table(spark, root, "documents"), default_tokenizer())
