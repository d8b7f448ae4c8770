"""Reading corpus tables and numbering their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import stored
from quayside.sources.tables import table_path


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The whole table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def numbered(docs: DataFrame) -> DataFrame:
    """``(row, doc)``: each row of ``docs`` as a struct, with a number that tells apart rows sharing an id.

    The numbers are stored with the rows, so they stay the same however often these are read.
    """
    row = F.monotonically_increasing_id().alias("row")
    return stored(docs.select(row, F.struct(*docs.columns).alias("doc")), "numbered-documents")
