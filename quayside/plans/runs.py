"""Run-log jobs over the logged run events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import audit
from quayside.plans.common import AS_OF, table


def run_log(spark: SparkSession, root: str) -> DataFrame:
    return audit.run_log(table(spark, root, "run_events"))


def interrupted_runs(spark: SparkSession, root: str) -> DataFrame:
    return audit.interrupted_runs(table(spark, root, "run_events"), AS_OF)


def run_stats_by_procedure(spark: SparkSession, root: str) -> DataFrame:
    return audit.run_stats_by_procedure(audit.run_log(table(spark, root, "run_events")))


def run_failure_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    return audit.run_failure_rate_by_month(audit.run_log(table(spark, root, "run_events")))


def silently_blocked_customer_loads(spark: SparkSession, root: str) -> DataFrame:
    """Customer loads logged as successful that could not load anyone."""
    return audit.silently_blocked_loads(table(spark, root, "quality_issues"), table(spark, root, "run_events"))


def load_error_log(spark: SparkSession, root: str) -> DataFrame:
    """Errors that failed loads wrote, each with its run, for triage."""
    return audit.load_errors(table(spark, root, "error_log"), audit.run_log(table(spark, root, "run_events")))
