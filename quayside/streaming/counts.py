"""Keep the quality dashboard's counts current while audit rows stream in.

A stateful streaming aggregation counts rows per (table, rule, detection
day). There is no watermark: a late row must still count, however old its
detection day, and the state stays small because it holds one row per
table, rule and day. After each micro-batch the complete counts replace the
``issue_counts`` table. A restarted epoch writes the same counts again, and the checkpoint
keeps rows from counting twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas as S
from quayside.plans.common import working_warehouse
from quayside.session import new_scratch_path
from quayside.sources.tables import table_path
from quayside.sources.warehouse import Warehouse
from quayside.streaming.sources import parquet_stream

COUNTS_SCHEMA = "table_name string, rule_violated string, evaluation_date date, total_violations bigint"


def issue_count_stream(issues: DataFrame) -> DataFrame:
    return issues.groupBy("table_name", "rule_violated",
                          F.to_date("detected_date").alias("evaluation_date")) \
        .agg(F.count(F.lit(1)).alias("total_violations"))


def stream_issue_counts(wh: Warehouse, issues_path: str, checkpoint: str,
                        name: str = "stream-issue-counts") -> DataFrame:
    counts = issue_count_stream(parquet_stream(wh.spark, issues_path, S.QUALITY_ISSUES))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        wh.replace("issue_counts", batch)

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .queryName(name).start())
    query.awaitTermination()
    return wh.table("issue_counts") if wh.has("issue_counts") else \
        wh.spark.createDataFrame([], COUNTS_SCHEMA)


def stream_issue_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_issue_counts(working_warehouse(spark, root), table_path(root, "quality_issues"),
                               new_scratch_path(spark, "stream-checkpoint"))
