"""Shared parameters of the jobs and helpers to open their inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.rules import SalesCheck
from quayside.session import new_scratch_path
from quayside.sources.tables import read_table
from quayside.sources.warehouse import Warehouse

# The run time the loads stamp on detected issues and compare sale dates with.
AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)
SALES_CHECK = SalesCheck(as_of=AS_OF.date())


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def working_warehouse(spark: SparkSession, seed: str) -> Warehouse:
    """A new warehouse in the shared scratch folder that starts from the tables in ``seed``."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), seed=seed)
