"""Language identification with a byte convolutional network.

Filters of several widths slide over the bytes of fixed-length windows, the
strongest response of each filter in a window is kept, and a softmax layer turns
these into language probabilities. A document's language comes from all windows
of its text. The network is small and trained here with numpy on a bounded
sample of labelled text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.sampling import labelled_sample
from quayside.llm.storage import corpus_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
# Windows scored together; their filter responses fit a CPU cache.
BATCH = 64
# Texts whose windows are held at a time.
TEXTS = 500
UNDETERMINED = "und"


def text_windows(text: str) -> np.ndarray:
    """All bytes of the lower-cased text, cut into rows of ``WINDOW``; the last row ends in zeros."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    rows = np.zeros((-(-len(data) // WINDOW), WINDOW), np.uint8)
    rows.ravel()[:len(data)] = data
    return rows


@dataclass
class ByteNetwork:
    """Filter tables by width (offset, byte, filter), a dense layer and the languages it tells apart."""

    languages: list[str]
    tables: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, what every filter answers at every place."""
        for table in self.tables:
            width = len(table)
            places = WINDOW - width + 1
            total = np.take(table[0], windows[:, :places], axis=0)
            for k in range(1, width):
                total += np.take(table[k], windows[:, k:k + places], axis=0)
            yield total

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = []
        for i in range(0, len(windows), BATCH):
            pooled = np.concatenate([r.max(axis=1) for r in self.responses(windows[i:i + BATCH])], axis=1)
            parts.append(np.maximum(pooled, 0) @ self.dense + self.bias)
        logits = np.concatenate(parts)
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The best language of each text and its mean probability over the text's windows.

        ``und`` with score 0 for a text that is null or has no letter.
        """
        known = [i for i, t in enumerate(texts) if t and self.languages and any(map(str.isalpha, t))]
        languages, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        if known:
            windows = [text_windows(texts[i]) for i in known]
            weights = np.concatenate([(w > 0).sum(axis=1) for w in windows]).astype(float)[:, None]
            chances = np.exp(self.log_probabilities(np.concatenate(windows))) * weights
            starts = np.cumsum([0, *map(len, windows[:-1])])
            means = np.add.reduceat(chances, starts) / np.add.reduceat(weights, starts)
            for i, row in zip(known, means, strict=True):
                languages[i], scores[i] = self.languages[row.argmax()], float(min(1.0, row.max()))
        return languages, scores


def train_network(windows: np.ndarray, labels: list[str], epochs: int = 6, seed: int = 0,
                  rate: float = 0.01) -> ByteNetwork:
    """Fit a network by Adam steps on the softmax loss; without windows it knows no language."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    net = ByteNetwork(languages, tables,
                      rng.normal(0, 0.2, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    params = [*net.tables, net.dense, net.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    target = np.array([languages.index(x) for x in labels])
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), BATCH):
            rows = order[i:i + BATCH]
            batch, step = windows[rows], step + 1
            places, pooled = [], []
            for r in net.responses(batch):
                places.append(r.argmax(axis=1))
                pooled.append(np.take_along_axis(r, places[-1][:, None, :], axis=1)[:, 0])
            hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
            logits = hidden @ net.dense + net.bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = (error @ net.dense.T) * (hidden > 0)
            slopes = []
            for n, table in enumerate(net.tables):
                # Only the place that won the pooling passes the error on.
                slope, part = np.zeros_like(table), back[:, n * FILTERS:(n + 1) * FILTERS]
                for k in range(len(table)):
                    seen = np.take_along_axis(batch, places[n] + k, axis=1)
                    np.add.at(slope[k], (seen, np.arange(FILTERS)[None, :]), part)
                slopes.append(slope)
            slopes += [hidden.T @ error, error.sum(axis=0)]
            for p, g, (m, v) in zip(params, slopes, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def fit_language_model(labelled: DataFrame, documents_per_language: int = 600, windows_per_document: int = 6,
                       seed: int = 3) -> ByteNetwork:
    """Train on ``labelled(doc_id, text, lang)``; rows without text or language teach nothing.

    Reads at most about ``documents_per_language`` documents of each language, and
    of each up to ``windows_per_document`` windows spread over the whole text.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                windows = text_windows(text)
                for i in sorted({int(x) for x in np.linspace(0, len(windows) - 1, windows_per_document)}):
                    rows.append((windows[i].tobytes(), lang))
            yield pd.DataFrame(rows, columns=["window", "lang"])

    teachable = labelled.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sample = labelled_sample(teachable, "lang", "doc_id", documents_per_language, seed)
    rows = sorted(map(tuple, sample.select("text", "lang").mapInPandas(cut, "window binary, lang string").collect()))
    windows = np.frombuffer(b"".join(bytes(r[0]) for r in rows), np.uint8).reshape(-1, WINDOW)
    return train_network(windows, [r[1] for r in rows], seed=seed)


def identify_language(texts: DataFrame, model: ByteNetwork, into: str = "language") -> DataFrame:
    """``texts`` plus a struct column ``into(lang_pred, score)`` from their ``text``; it replaces one of that name."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(column: pd.Series) -> pd.DataFrame:
        texts = [t if isinstance(t, str) else None for t in column]
        parts = [pd.DataFrame(dict(zip(("lang_pred", "score"), model.predict(texts[i:i + TEXTS]), strict=True)))
                 for i in range(0, len(texts), TEXTS)]
        return pd.concat(parts) if parts else pd.DataFrame({"lang_pred": [], "score": []})

    return texts.withColumn(into, predict("text"))


def fold(folds: int):
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two of three folds of the labelled ones."""
    docs = corpus_table(spark, root, "documents")
    model = fit_language_model(docs.where(fold(3) != 1))
    predicted = identify_language(docs.select("doc_id", "text"), model)
    return predicted.select("doc_id", (fold(3) == 1).alias("held_out"), "language.lang_pred", "language.score")


def drop_unidentified(docs: DataFrame, min_score: float = 0.3) -> DataFrame:
    """``docs`` without those in no recognisable language: no letters, or no language likelier than ``min_score``.

    Without a labelled document there is no language to judge by; then all with letters stay.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    marked = identify_language(docs, model, into="_language")
    known = (F.col("_language.lang_pred") != UNDETERMINED) & (F.col("_language.score") >= min_score)
    return marked.where(known).select(docs.columns)
