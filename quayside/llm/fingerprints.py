"""Document fingerprints as threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash that falls in a fixed fraction of the hash range.
Unlike sketches of fixed size it grows with the text, so the share of a short
text found in a very long one can be estimated, and the sketch of joined texts is
the union of theirs. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.storage import corpus_table

WORD = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
# Large enough that texts of a dozen words nearly always have hashes below the threshold.
KEPT_FRACTION = 3 / 4
# Neighbouring documents that one task compares.
ROWS_PER_RANGE = 5000


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, fraction: float = KEPT_FRACTION) -> Column:
    """Sorted distinct shingle hashes in the lowest ``fraction`` of their range.

    A text shorter than a shingle counts as one. If no hash is low enough the lowest
    is kept, so that short texts can be compared too; only a text without words
    (or null) has an empty sketch.
    """
    limit = int(-(2**63) + fraction * 2**64)

    def shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - shingle_words)
        rolling = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(shingle_words)]))
        return F.when(F.size(words) >= shingle_words, rolling).when(F.size(words) > 0, F.array(F.xxhash64(words)))

    def lowest(hashes: Column) -> Column:
        kept = F.array_sort(F.array_distinct(F.filter(hashes, lambda h: h < limit)))
        return F.when(F.size(kept) > 0, kept).otherwise(F.array(F.array_min(hashes)))

    words = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    return F.coalesce(_with(_with(words, shingles), lambda h: F.when(h.isNotNull(), lowest(h))),
                      F.array().cast("array<bigint>"))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other has too; 1 for two empty sketches."""
    smaller = F.least(F.size(a), F.size(b))
    return (F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller)
            .otherwise((F.size(a) == F.size(b)).cast("double")))


def sketch_text(hashes: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), "")


def with_next(rows: DataFrame, key: str, columns: list[str], ranges: int, made: dict[str, Column] | None = None) -> DataFrame:
    """Add ``next_<column>`` from the row with the next larger ``key``; the last row's next is the first.

    ``key`` is a number. Rows are dealt into about ``ranges`` ranges of keys, and each
    range's first row also goes to the range before, so rows move once and no task
    sees the whole table. Rows with a null key come in the first range, before the rest.
    Bulky columns can be ``made`` from the others once rows have moved.
    """
    # percentile_approx gives keys that occur, at which ranges begin.
    steps = [i / ranges for i in range(1, ranges)]
    low, inner = rows.agg(F.min(key), F.percentile_approx(key, steps or [0.5])).first()
    begins = sorted({k for k in (inner or []) if k != low}) if steps else []
    place = F.size(F.filter(F.array(*[F.lit(b) for b in begins]).cast("array<bigint>"), lambda b: b <= F.col(key)))
    own = F.struct(place.alias("range"), F.lit(False).alias("guest"))
    before = F.struct((place - 1).alias("range"), F.lit(True).alias("guest"))
    first = F.struct(F.lit(len(begins)).alias("range"), F.lit(True).alias("guest"))
    copies = F.when(F.col(key) == F.lit(low), F.array(own, first))
    if begins:
        copies = copies.when(F.col(key).isin(begins), F.array(own, before))
    dealt = rows.withColumn("_at", F.explode(copies.otherwise(F.array(own))))
    dealt = dealt.repartition(ranges, "_at.range").withColumns(made or {})
    order = Window.partitionBy("_at.range").orderBy("_at.guest", key)
    nexts = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return dealt.withColumns(nexts).where(~F.col("_at.guest")).drop("_at")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose second half is the next document's beginning."""
    text = F.coalesce("text", F.lit(""))
    docs = corpus_table(spark, root, "documents").select("doc_id", text.alias("text"))
    ranges = 1 + docs.count() // ROWS_PER_RANGE
    pairs = with_next(docs, "doc_id", ["text", "sketch"], ranges, {"sketch": sketch(F.col("text"))}).withColumn("n_chars", F.length("text"))
    replaced = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - replaced), F.substring("next_text", F.lit(1), replaced))
    pairs = pairs.withColumn("edited", edited).withColumn("edited_sketch", sketch(F.col("edited")))
    return pairs.select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        sketch_text(F.col("sketch")).alias("fingerprint"), sketch_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
