"""Reading warehouse and feed tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A whole table ``<root>/<name>.parquet``; filters and projections push down."""
    return spark.read.parquet(table_path(root, name))
