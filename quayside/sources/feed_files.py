"""CSV feed files, read by their own headers.

Spark's CSV reader forgets whether a field was quoted, so it can't tell the NULL marker ``\\N`` from the
text ``\\N``, and it takes columns by position. Here the files are read as lines, which also lets Spark
split large ones: a record is a line unless a quoted field holds line breaks, and only files with such
fields are put together line by line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.session import stored

NULL_MARKER = "\\N"
# A comma and the field after it; records are read with a comma put in front.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
# Records without commas or quotes inside their fields, which most are, can be split at their commas.
PLAIN_RECORD = r'^(?:"[^",]*+"|[^",]*+)(?:,(?:"[^",]*+"|[^",]*+))*+\z'
# Times in the default format can be cast, which is faster than parsing them by a format.
DEFAULT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DEFAULT_TIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{6}\z"


@dataclass(frozen=True)
class FeedFiles:
    """``landed`` has the declared columns, ``malformed`` is ``(file_name, record)``.

    ``columns`` is ``(file_name, unknown_columns, missing_columns)``, one row per file.
    """

    landed: DataFrame
    malformed: DataFrame
    columns: DataFrame


def _fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(1))


def _value(field: Column) -> Column:
    unquoted = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field != NULL_MARKER, F.when(field.startswith('"'), unquoted).otherwise(field))


def _time(text: Column, time_format: str) -> Column:
    parsed = F.try_to_timestamp(text, F.lit(time_format))
    if time_format != DEFAULT_TIME_FORMAT:
        return parsed
    return F.when(text.rlike(DEFAULT_TIME), text.try_cast("timestamp")).otherwise(parsed)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, at, line, odd)``: ``at`` orders the lines of a file, ``odd`` is 1 if a quote stays open."""
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("file_name"),
                    F.struct(F.col("_metadata.file_block_start").alias("block"),
                             F.monotonically_increasing_id().alias("line")).alias("at"),
                    F.col("value").alias("line"), (quotes % 2).alias("odd")))


def _joined_lines(lines: DataFrame, max_lines: int) -> DataFrame:
    """Records of files whose quoted fields hold line breaks.

    A quote that is still open after ``max_lines`` lines is taken for a stray one; the
    lines it would swallow stay apart.
    """
    so_far = Window.partitionBy("file_name").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    opened = (F.sum("odd").over(so_far) - F.col("odd")) % 2 == 1
    started = lines.withColumn("opened", opened).withColumn("start", F.max(F.when(~F.col("opened"), F.col("at"))).over(so_far))
    length = F.count("*").over(Window.partitionBy("file_name", "start"))
    start = F.when(F.col("length") > max_lines, F.col("at")).otherwise(F.col("start"))
    parts = F.transform(F.array_sort(F.collect_list(F.struct("at", "line"))), lambda part: part["line"])
    return (started.withColumn("length", length).groupBy("file_name", start.alias("at"))
            .agg(F.array_join(parts, "\n").alias("line")))


def read_feed_files(spark: SparkSession, path: str, schema: T.StructType,
                    timestamp_format: str = DEFAULT_TIME_FORMAT, max_lines_per_record: int = 1000) -> FeedFiles:
    """Read UTF-8 CSV files, matching each value to a declared column by its file's header.

    Case and surrounding spaces in header names don't matter; of repeated names the first counts.
    Columns that ``schema`` lacks are left out, columns that a file lacks are NULL. Text stays
    exactly as delivered: unquoted ``\\N`` is NULL, an empty field is an empty text, and a quoted
    ``"\\N"`` is that text. Other types are parsed. A record is malformed if it isn't valid CSV, has
    another number of fields than the header, or holds a value that can't be parsed; so are
    all records of a file whose header names no declared column. Empty lines are skipped.
    """
    declared = F.array(*[F.lit(name.lower()) for name in schema.fieldNames()])
    lines = _lines(spark, path)
    names = F.transform(_fields(F.col("header")), lambda name: F.lower(F.trim(_value(name))))
    # Collecting the few values of ``odd`` lets Spark keep one buffer per file; a maximum would make it sort all lines.
    files = stored(
        lines.where(F.trim("line") != "").groupBy("file_name")
        .agg(F.min_by("line", "at").alias("header"), F.min("at").alias("header_at"), F.collect_set("odd").alias("odd"))
        .withColumn("header", F.regexp_replace("header", r"\A\x{FEFF}|\r\z", ""))
        .select("file_name", "header_at", F.array_contains("odd", 1).cast("int").alias("has_breaks"), names.alias("names"))
        .withColumn("known", F.arrays_overlap("names", declared))
        .withColumn("places", F.transform(declared, lambda name: F.array_position("names", name).cast("int"))), "feed-headers")

    records = lines.select("file_name", "at", "line")
    if not files.where("has_breaks = 1").isEmpty():
        marked = lines.join(files.select("file_name", "has_breaks"), "file_name")
        records = marked.where("has_breaks = 0").select("file_name", "at", "line").unionByName(
            _joined_lines(marked.where("has_breaks = 1"), max_lines_per_record))
    record = F.when(F.endswith("line", F.lit("\r")), F.left("line", F.length("line") - 1)).otherwise(F.col("line"))
    records = (records.withColumn("record", record).where(F.trim("record") != "")
               .join(F.broadcast(files), "file_name").where((F.col("at") != F.col("header_at")) | ~F.col("known"))
               .withColumn("plain", F.col("record").rlike(PLAIN_RECORD) & ~F.contains("record", F.lit(f'"{NULL_MARKER}"')))
              .withColumn("fields", F.when(~F.col("plain"), _fields(F.col("record"))))
              .withColumn("texts", F.when(F.col("plain"), F.split(F.replace("record", F.lit('"'), F.lit("")), ","))
                          .otherwise(F.transform("fields", _value))))

    bad = (~F.col("known") | (~F.col("plain") & (F.array_join("fields", ",") != F.col("record")))
           | (F.size("texts") != F.size("names")))
    columns = []
    for i, field in enumerate(schema.fields):
        text = F.get("texts", F.get("places", F.lit(i)) - 1)
        text = F.when(~F.col("plain") | (text != NULL_MARKER), text)
        if isinstance(field.dataType, T.StringType):
            parsed = text
        elif isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
            parsed = _time(text, timestamp_format).cast(field.dataType)
        else:
            parsed = text.try_cast(field.dataType)
        if parsed is not text:
            bad = bad | (text.isNotNull() & parsed.isNull())
        columns.append(parsed.alias(field.name))
    # Each record is taken apart once, for both the landed and the malformed ones.
    judged = stored(records.select(F.struct(*columns).alias("row"), bad.alias("bad"), "file_name", "record")
                    .select("row", "bad", F.when(F.col("bad"), F.struct("file_name", "record")).alias("source")), "feed-records",
                    repetitive=False)
    return FeedFiles(
        landed=judged.where("not bad").select("row.*"),
        malformed=judged.where("bad").select("source.*"),
        columns=files.select("file_name", F.array_except("names", declared).alias("unknown_columns"),
                             F.array_except(declared, "names").alias("missing_columns")))
