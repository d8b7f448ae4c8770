"""The audit trail: quality-issue summaries and the run log built from run events.

Run state is kept as an append-only event log (a ``RUNNING`` event when a
run starts, ``SUCCESS`` or ``FAILED`` when it ends) instead of rows updated
in place; :func:`run_log` folds the events into one row per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside import schemas as S
from quayside.functions.arith import approx_distinct, ratio_or_null
from quayside.functions.text import parse_int
from quayside.operators.topk import top_k_per_group


# ---- quality issues ----------------------------------------------------

def quality_summary(issues: DataFrame) -> DataFrame:
    """Violations per table, rule and detection day (every row counts)."""
    return issues.groupBy("table_name", "rule_violated",
                          F.to_date("detected_date").alias("evaluation_date")) \
        .agg(F.count(F.lit(1)).alias("total_violations"))


def total_issues_by_rule(summary: DataFrame) -> DataFrame:
    """Issues per (table, rule) plus a grand-total row with both NULL, also when there are no issues."""
    per_rule = summary.groupBy("table_name", "rule_violated").agg(
        F.sum("total_violations").cast("long").alias("total_issues"))
    return per_rule.unionByName(per_rule.agg(F.sum("total_issues").alias("total_issues")), allowMissingColumns=True)


def null_record_id_issues(issues: DataFrame) -> DataFrame:
    rid = F.col("record_id")
    g = issues.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("issues"),
        F.count_if(rid.isNull()).alias("null_record_ids"),
        F.count_if(rid.isNotNull() & parse_int(rid).isNull()).alias("unparseable_record_ids"))
    return g.withColumn("blocks_all_loads",
                        (F.col("table_name") == S.STG_CUSTOMERS) & (F.col("null_record_ids") > 0))


def repeat_offender_records(issues: DataFrame) -> DataFrame:
    g = issues.where(F.col("record_id").isNotNull()).groupBy(
        "table_name", "record_id", "rule_violated").agg(
        F.count_distinct("run_id").cast("long").alias("runs"),
        F.count(F.lit(1)).alias("issues"),
        F.min("detected_date").alias("first_detected"),
        F.max("detected_date").alias("last_detected"))
    return g.where(F.col("runs") >= 2)


def top_bad_values_by_rule(issues: DataFrame, k: int = 5) -> DataFrame:
    counts = issues.where(F.col("bad_value").isNotNull()).groupBy(
        "table_name", "rule_violated", "bad_value").agg(
        F.count(F.lit(1)).alias("issues"),
        F.count_distinct("record_id").cast("long").alias("records"))
    ranked = top_k_per_group(counts, ["table_name", "rule_violated"],
                             [F.col("issues").desc(), F.col("bad_value").asc()], k,
                             salt_cols=["bad_value"])
    return ranked.select("table_name", "rule_violated", F.col("rank").cast("int").alias("rank"),
                         "bad_value", "issues", "records")


def approx_flagged_records_by_rule_month(issues: DataFrame) -> DataFrame:
    return issues.groupBy("table_name", "rule_violated",
                          F.trunc("detected_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("issues"),
        approx_distinct("record_id").cast("long").alias("approx_records"))


# ---- run log -----------------------------------------------------------


def run_log(events: DataFrame) -> DataFrame:
    """One row per run: procedure, start, latest status, counts and duration.

    The latest event is the one with the greatest (event_time, event_id);
    counts are kept only when it is a success; the duration counts
    whole-second boundaries from the start to the latest end event. An event
    written twice changes none of these.
    """
    running = F.col("status") == S.STATUS_RUNNING
    order = F.struct("event_time", "event_id")
    latest = F.max_by(F.struct("status", "rows_processed", "rows_rejected"), order)
    g = events.groupBy("run_id").agg(
        F.max("procedure_name").alias("procedure_name"),
        F.min(F.when(running, F.col("event_time"))).alias("run_date"),
        latest.alias("_latest"),
        F.max(F.when(~running, F.col("event_time"))).alias("_ended"))
    success = F.col("_latest.status") == S.STATUS_SUCCESS
    duration = (F.floor(F.unix_micros(F.col("_ended").cast("timestamp")) / 1_000_000)
                - F.floor(F.unix_micros(F.col("run_date").cast("timestamp")) / 1_000_000))
    return g.select(
        "run_id", "procedure_name", "run_date",
        F.col("_latest.status").alias("status"),
        F.when(success, F.col("_latest.rows_processed")).alias("rows_processed"),
        F.when(success, F.col("_latest.rows_rejected")).alias("rows_rejected"),
        duration.cast("long").alias("duration_seconds"))


def load_errors(errors: DataFrame, log: DataFrame) -> DataFrame:
    """Every logged error with the run it belongs to, if that run is in the log."""
    runs = log.select("run_id", "procedure_name", "run_date", "status", "duration_seconds")
    return errors.join(runs, "run_id", "left").select(
        "error_id", "run_id", "procedure_name", "run_date", "status", "duration_seconds",
        "error_type", "error_message", "table_name", "record_id", "log_time")


def silently_blocked_loads(issues: DataFrame, events: DataFrame) -> DataFrame:
    """Successful customer loads that an unusable record id kept from loading anyone.

    Read literally, ``NOT IN`` matches nothing once a logged customer issue has no
    integer record id. Such issues are counted up to each run's end: within its day in
    time order, plus the totals of the days before.
    """
    ends = events.groupBy("run_id").agg(F.max("event_time").alias("ended_at"))
    runs = run_log(events).where((F.col("procedure_name") == S.PROC_CUSTOMERS) & (F.col("status") == S.STATUS_SUCCESS)) \
        .join(ends, "run_id").select("run_id", "ended_at", "rows_processed")
    blocking = issues.where((F.col("table_name") == S.STG_CUSTOMERS) & parse_int("record_id").isNull()) \
        .groupBy(F.col("detected_date").alias("ended_at")).agg(F.count(F.lit(1)).alias("issues"))
    points = blocking.unionByName(runs, allowMissingColumns=True).withColumn("day", F.to_date("ended_at"))
    by_day = points.groupBy("day").agg(F.coalesce(F.sum("issues"), F.lit(0)).alias("issues"))
    earlier = by_day.select("day", F.coalesce(F.sum("issues").over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    same_day = F.coalesce(F.sum("issues").over(Window.partitionBy("day").orderBy("ended_at")), F.lit(0))
    return (points.withColumn("same_day", same_day).where("run_id is not null").join(earlier, "day")
            .select("run_id", "ended_at", (F.col("earlier") + F.col("same_day")).alias("blocking_issues"), "rows_processed")
            .where("blocking_issues > 0"))


def interrupted_runs(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Runs with a RUNNING event and no end event, with how long they have been open."""
    ended = F.col("status").isin(S.STATUS_SUCCESS, S.STATUS_FAILED)
    runs = events.groupBy("run_id").agg(
        F.max("procedure_name").alias("procedure_name"),
        F.min(F.when(F.col("status") == S.STATUS_RUNNING, F.col("event_time"))).alias("started_at"),
        F.count_if(ended).alias("_ends"))
    open_runs = runs.where(F.col("started_at").isNotNull() & (F.col("_ends") == 0))
    last_success = (events.where(F.col("status") == S.STATUS_SUCCESS)
                    .groupBy("procedure_name").agg(F.max("event_time").alias("_last_success")))
    as_of_micros = F.unix_micros(F.lit(as_of).cast("timestamp_ntz").cast("timestamp"))
    hours = F.floor((as_of_micros - F.unix_micros(F.col("started_at").cast("timestamp")))
                    / F.lit(3_600_000_000))
    return (open_runs.join(last_success, "procedure_name", "left")
            .select("run_id", "procedure_name", "started_at",
                    hours.cast("long").alias("hours_open"),
                    F.coalesce(F.col("_last_success") > F.col("started_at"), F.lit(False))
                    .alias("later_success")))


def run_stats_by_procedure(log: DataFrame) -> DataFrame:
    status = F.col("status")
    return log.groupBy("procedure_name").agg(
        F.count_distinct("run_id").cast("long").alias("runs"),
        F.count_if(status == S.STATUS_SUCCESS).alias("succeeded"),
        F.count_if(status == S.STATUS_FAILED).alias("failed"),
        F.count_if(status == S.STATUS_RUNNING).alias("unfinished"),
        F.avg("duration_seconds").cast("double").alias("mean_duration_seconds"),
        F.max("duration_seconds").cast("long").alias("max_duration_seconds"),
        F.coalesce(F.sum(F.when(status == S.STATUS_SUCCESS, F.col("rows_processed"))),
                   F.lit(0)).cast("long").alias("total_rows_processed"))


def run_failure_rate_by_month(log: DataFrame) -> DataFrame:
    status = F.col("status")
    g = log.where(F.col("run_date").isNotNull()).groupBy(
        "procedure_name", F.trunc(F.col("run_date"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(status == S.STATUS_FAILED).alias("failed"),
        F.count_if(status == S.STATUS_RUNNING).alias("unfinished"))
    return g.withColumn("failure_rate", ratio_or_null("failed", "runs"))
