"""Secret scans with an incremental ledger of text contents.

Every version of every file is addressed by the SHA-256 of its text (its blob).
The ledger keeps what each blob was found to hold under each version of the
rules, so a run reads only blobs the current rules have not seen, once each,
and joins the findings back to all paths and versions that hold the blob.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.storage import corpus_table
from quayside.session import new_scratch_path, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``group`` has ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}+"),
    Rule("hex", r"[0-9a-f]{24,}+"),
)

FINDINGS_TYPE = "array<struct<start:int,kind_no:int,end:int,kind:string>>"
LEDGER_SCHEMA = f"blob string, rules string, findings {FINDINGS_TYPE}"


def rules_version(rules: tuple[Rule, ...] = RULES) -> str:
    """An id that changes whenever a rule does."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def _matches(text: Column, rule: Rule, kind_no: int) -> Column:
    """Non-overlapping matches of one rule from the left, as code point spans.

    Splitting at the pattern gives the text before each match, so adding up
    lengths gives the positions.
    """
    gaps, hits = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    pieces = F.zip_with(gaps, hits, lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        value = F.regexp_extract(piece["hit"], rule.pattern, rule.group)
        span = F.struct(start.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(F.length(value) >= rule.min_length,
                                                F.concat(done["found"], F.array(span)))
                        .otherwise(done["found"]).alias("found"))

    nothing = F.array().cast(FINDINGS_TYPE)
    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), nothing.alias("found")), add, lambda done: done["found"])
    return F.when(text.rlike(rule.pattern), found).otherwise(nothing)


def findings(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All spans of a text in order of start, then of the rules; an empty array if none."""
    return F.array_sort(F.concat(*[_matches(text, rule, n) for n, rule in enumerate(rules)]))


class BlobLedger:
    """Scan results per (blob, version of the rules), in a folder on shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._writes: list[str] = []

    def entries(self) -> DataFrame:
        """What is known so far; empty before the first scan."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)

    def scan(self, versions: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
        """Findings of every row of ``versions(path, text)``: ``(path, blob, findings)``.

        A null text counts as empty. Repeated rows and null paths are kept.
        Contents that several rows share are read once.
        """
        current = rules_version(rules)
        texts = versions.select("path", F.coalesce("text", F.lit("")).alias("text"))
        texts = texts.withColumn("blob", F.sha2("text", 256))
        addressed = stored(texts.select("path", "blob"), "blob-paths")
        known = self.entries().where(F.col("rules") == current)
        # One path stands for each unseen blob, so only its text is moved and read.
        unseen = (addressed.groupBy("blob").agg(F.min("path").alias("holder"))
                  .join(known.select("blob"), "blob", "left_anti"))
        to_read = texts.join(unseen, (texts["path"].eqNullSafe(unseen["holder"])) & (texts["blob"] == unseen["blob"]),
                             "left_semi")
        (to_read.select("blob", F.lit(current).alias("rules"), findings(F.col("text"), rules).alias("findings"))
         .dropDuplicates(["blob"]).write.mode("append").parquet(self.path))
        # Most blobs are clean; only those with findings have to meet their paths.
        hits = self.entries().where((F.col("rules") == current) & (F.size("findings") > 0))
        hits = hits.dropDuplicates(["blob"]).select("blob", "findings")
        return addressed.join(hits, "blob", "left").select(
            "path", "blob", F.coalesce("findings", F.array().cast(FINDINGS_TYPE)).alias("findings"))


def spans_text(found: Column) -> Column:
    """Findings as ``kind:start:end``, joined with commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind and their spans."""
    docs = corpus_table(spark, root, "documents")
    ledger = BlobLedger(spark, new_scratch_path(spark, "blob-ledger"))
    found = ledger.scan(docs.select(F.col("doc_id").alias("path"), "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        F.col("path").alias("doc_id"), count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(spans_text(F.col("findings")), 256).alias("base_sha256"),
        spans_text(F.col("findings")).alias("spans"))


def redacted(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans share one."""
    def cut(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        kept = F.concat(done["out"], text.substr(done["at"] + 1, span["start"] - done["at"]), F.lit(mark))
        return F.struct(F.when(fresh, kept).otherwise(done["out"]).alias("out"),
                        F.greatest(done["at"], span["end"]).alias("at"))

    begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.aggregate(found, begin, cut, lambda done: F.concat(
        done["out"], text.substr(done["at"] + 1, F.length(text))))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in their texts masked; clean documents stay as they are."""
    spark = docs.sparkSession
    ledger = BlobLedger(spark, new_scratch_path(spark, "blob-ledger"))
    found = (ledger.scan(docs.select(F.col("doc_id").alias("path"), "text")).where(F.size("findings") > 0)
             .select("blob", "findings").dropDuplicates(["blob"])
             .select(F.col("blob").alias("_blob"), F.col("findings").alias("_findings")))
    joined = docs.join(found, F.sha2(docs["text"], 256) == found["_blob"], "left")
    clean = redacted(docs["text"], F.col("_findings"))
    text = F.when(F.col("_findings").isNull(), docs["text"]).otherwise(clean)
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_findings").isNull(), docs["n_chars"]).otherwise(
            F.length(clean)).cast(docs.schema["n_chars"].dataType)
    return joined.select([changed.get(c, docs[c]).alias(c) for c in docs.columns])
