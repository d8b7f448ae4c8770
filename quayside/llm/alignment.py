"""Aligning the tokens of two tokenizers over the same texts.

One tokenizer is a byte-level BPE, the other a sentencepiece model with byte fallback. Their
character offsets give coarse cuts; where tokens divide a character, their
decoded bytes say how. Neither has tokens that reach from a word into the spaces after it, so texts are
aligned word by word and each distinct word only once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quayside.llm.storage import corpus_table
from quayside.session import stored

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# A word with the spaces before it, the first of which is left out; the last word keeps those after it.
WORD = re.compile(r" ( *[^ ]+(?: +\Z)?| +)")
KEPT_CHARACTERS = 4_000_000
COMMON_LINKS = 200_000


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the others follow from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def byte_ends(offsets: list[tuple[int, int]], sizes: np.ndarray, character_ends: np.ndarray) -> np.ndarray:
    """Where each token ends in bytes.

    ``offsets`` count characters, and ``character_ends[n]`` is the length of the first ``n`` in bytes. A token
    that ends inside a character (its offsets are empty or reach into the next token's) is
    measured by ``sizes``, the lengths of tokens in bytes, from the last cut that is known.
    """
    flat = np.fromiter(chain.from_iterable(offsets), np.int64, 2 * len(offsets))
    starts, ends = flat[::2], flat[1::2]
    known = (starts < ends) & (ends <= np.append(starts[1:], len(character_ends)))
    last = np.maximum.accumulate(np.where(known, np.arange(1, len(ends) + 1), 0))
    cuts = np.append(0, character_ends[ends])
    totals = np.append(0, np.cumsum(sizes))
    return cuts[last] + totals[1:] - totals[last]


class WordAligner:
    """Aligns texts and keeps the alignment of words seen before."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.byte_level = Tokenizer.from_str(byte_level)
        self.byte_level.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_proto=pieces)
        alphabet, special = byte_level_alphabet(), self.byte_level.get_added_tokens_decoder()
        self.a_bytes = [token.encode() if i in special else bytes(map(alphabet.__getitem__, token))
                        for i in range(self.byte_level.get_vocab_size()) for token in [self.byte_level.id_to_token(i)]]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
                        for i in range(self.pieces.get_piece_size()) for piece in [self.pieces.id_to_piece(i)]]
        self.a_sizes, self.b_sizes = [np.array(list(map(len, table))) for table in (self.a_bytes, self.b_bytes)]
        self.known: dict[str, tuple | None] = {}
        self.kept = 0

    def _learn(self, words: list[str]) -> None:
        """Align new words, all as one text; None marks those whose tokens don't spell them."""
        text = " " + " ".join(words)
        one = self.byte_level.encode(text, add_special_tokens=False)
        other = self.pieces.encode(text[1:], return_type="offset_mapping")
        a, b = np.array(one.ids), np.array(other["ids"])
        if not (b"".join(map(self.a_bytes.__getitem__, one.ids)) == text.encode() == b"".join(map(self.b_bytes.__getitem__, other["ids"]))):
            if len(words) == 1:
                self.known[words[0]] = None
            else:
                self._learn(words[::2])
                self._learn(words[1::2])
            return
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        character_ends = np.append(0, np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)))
        a_ends = byte_ends(one.offsets, self.a_sizes[a], character_ends)
        # The second tokenizer adds the first space itself, so its offsets leave that out.
        b_ends = byte_ends(other["offsets"], self.b_sizes[b], character_ends[1:])
        # Between two neighbouring ends lies what one pair of overlapping tokens shares.
        merged = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        common = merged[1:] == merged[:-1]
        ends, shared = merged[np.append(~common, True)], merged[1:][common]
        links = (a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]).astype("<i8").tobytes()
        # A group's tokens in order: those of the first tokenizer, then the others.
        a_stops, b_stops = np.searchsorted(a_ends, shared) + 1, np.searchsorted(b_ends, shared) + 1
        spelled = np.empty(len(a) + len(b), object)
        spelled[np.arange(len(a)) + np.append(0, b_stops)[np.searchsorted(shared, a_ends)]] = [f"{i}," for i in one.ids]
        spelled[np.arange(len(b)) + a_stops[np.searchsorted(shared, b_ends)]] = [f"{i}," for i in other["ids"]]
        spelled[a_stops + np.append(0, b_stops[:-1]) - 1] = [f"{i}|" for i in a[a_stops - 1].tolist()]
        spelled[a_stops + b_stops - 1] = [f"{i};" for i in b[b_stops - 1].tolist()]
        spelled = spelled.tolist()
        stops = character_ends[np.cumsum([1 + len(w) for w in words])]
        marks = [np.searchsorted(e, stops, side="right").tolist() for e in (a_ends, b_ends, shared, ends)]
        i = j = g = k = 0
        for word, next_i, next_j, next_g, next_k in zip(words, *marks, strict=True):
            self.known[word] = (next_i - i, next_j - j, next_g - g, "".join(spelled[i + j:next_i + next_j]), links[8 * k:8 * next_k])
            i, j, g, k = next_i, next_j, next_g, next_k

    def texts(self, texts: list[str | None]) -> Iterator[tuple]:
        """Tokens of either kind, groups, digest of the groups, distinct links and how often each occurs."""
        rows = [WORD.findall(" " + text) if text else [] for text in texts]
        if self.kept > KEPT_CHARACTERS:
            self.known, self.kept = {}, 0
        new = set().union(*rows).difference(self.known)
        self.kept += sum(map(len, new))
        spaced = [word for word in new if " " in word]
        for words in [[word] for word in spaced] + [list(new.difference(spaced))]:
            if words:
                self._learn(words)
        for row in rows:
            found = [self.known[word] for word in row]
            if not found or None in found:
                yield 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)
                continue
            a, b, groups, spelled, links = zip(*found, strict=True)
            digest = hashlib.sha256("".join(spelled)[:-1].encode()).hexdigest()
            yield sum(a), sum(b), sum(groups), digest, *np.unique(np.frombuffer(b"".join(links), "<i8"), return_counts=True)


@lru_cache(maxsize=1)
def _worker_aligner(byte_level: str, pieces: bytes) -> WordAligner:
    return WordAligner(byte_level, pieces)


def aligned_texts(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, groups_sha256, links, times)`` of every row of ``docs(doc_id, text)``.

    Texts start with an added space. ``links`` holds each distinct pair of overlapping tokens once, as
    ``a << 32 | b``, and ``times`` how often it occurs. Null and empty texts have no tokens, nor have texts
    that one of the tokenizers changes; their digest is empty.
    """
    with open(byte_level_path, encoding="utf-8") as file:
        byte_level = file.read()
    with open(piece_path, "rb") as file:
        pieces = file.read()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _worker_aligner(byte_level, pieces)
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.iloc[i:i + 500]
                out = pd.DataFrame(aligner.texts(part["text"].tolist()), index=part.index,
                                   columns=["n_a", "n_b", "n_groups", "groups_sha256", "links", "times"])
                out.insert(0, "doc_id", part["doc_id"])
                yield out

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {id_type}, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>, times array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(link, docs, best)``: in how many documents each link occurs, and if no link of its first token has more."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("docs"))
    most = F.max("docs").over(Window.partitionBy(F.shiftright("link", 32)))
    return counts.withColumn("best", F.col("docs") == most)


def link_scores(aligned: DataFrame, common: int = COMMON_LINKS) -> DataFrame:
    """Add ``n_links``, ``n_best`` (links that are their first token's most frequent) and ``count_sum`` (their counts).

    Every row counts as a document, also if ids repeat or are null. At most ``common`` links are
    broadcast: those in so many documents that there cannot be more of them. The rest are joined.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    counts = stored(link_counts(rows), "link-counts")
    total = counts.agg(F.sum("docs")).first()[0] or 0
    frequent = F.col("docs") * common >= total
    links = rows.select("row", F.explode(F.arrays_zip("links", "times")).alias("pair")).select(
        "row", F.col("pair.links").alias("link"), F.col("pair.times").alias("times"))
    head = F.broadcast(counts.where(frequent))
    found = links.join(head, "link").unionByName(
        links.join(head, "link", "left_anti").join(counts.where(~frequent), "link"))
    scores = found.groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    return rows.drop("links", "times").join(scores, "row", "left").drop("row").fillna(0, ["n_links", "n_best", "count_sum"])


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Align the tokens of two public tokenizers over all documents."""
    aligned = aligned_texts(corpus_table(spark, root, "documents"), tokenizer_file(BYTE_LEVEL_FILE), tokenizer_file(PIECE_FILE))
    return link_scores(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
