"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_folder)`` and works on all that the stage
before it kept. All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.llm import language, mixing, packing, secrets, simhash
from quayside.llm.storage import corpus_table
from quayside.session import stored


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents in no recognisable language."""
    return language.drop_unidentified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask secrets in the texts; the documents stay."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents so that each source gets its share; some are repeated, some left out."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Say where each piece of each document goes in the training sequences."""
    return packing.packed_documents(docs, packing.default_tokenizer())


STAGES = [
    ("language", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each one's result is stored before the next reads it."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
