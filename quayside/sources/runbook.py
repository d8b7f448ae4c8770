"""Writing the run log, the error log and audit rows into a warehouse.

Run state is append-only: a ``RUNNING`` event when a run starts and a
``SUCCESS`` or ``FAILED`` event when it ends. New ids continue from the
current maximum (one small aggregate per id), without gaps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import schemas as S
from quayside.operators.keys import number_rows
from quayside.sources.warehouse import Warehouse


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def max_value(df: DataFrame, col: str) -> int:
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


class RunBook:
    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.spark = wh.spark

    def events(self) -> DataFrame:
        return self.wh.table("run_events", S.RUN_EVENTS)

    def _event(self, run_id: int, procedure: str, status: str, at: dt.datetime,
               processed: int | None = None, rejected: int | None = None,
               event_id: int | None = None) -> None:
        if event_id is None:
            event_id = max_value(self.events(), "event_id") + 1
        row = [(event_id, run_id, procedure, status, at, processed, rejected)]
        self.wh.append("run_events", self.spark.createDataFrame(row, S.RUN_EVENTS).coalesce(1))

    def start(self, procedure: str, at: dt.datetime | None = None) -> int:
        """Log a RUNNING event for a new run; both new ids come from one aggregate."""
        top = self.events().agg(F.max("run_id").alias("run_id"), F.max("event_id").alias("event_id")).first()
        run_id = int(top.run_id or 0) + 1
        self._event(run_id, procedure, S.STATUS_RUNNING, at or utc_now(),
                    event_id=int(top.event_id or 0) + 1)
        return run_id

    def succeed(self, run_id: int, procedure: str, processed: int | None, rejected: int | None,
                at: dt.datetime | None = None) -> None:
        self._event(run_id, procedure, S.STATUS_SUCCESS, at or utc_now(), processed, rejected)

    def fail(self, run_id: int, procedure: str, message: str, table_name: str | None,
             at: dt.datetime | None = None) -> None:
        at = at or utc_now()
        self._event(run_id, procedure, S.STATUS_FAILED, at)
        errors = self.wh.table("error_log", S.ERROR_LOG)
        error_id = max_value(errors, "error_id") + 1
        row = [(error_id, run_id, "SQL_EXCEPTION", message, table_name, None, at)]
        self.wh.append("error_log", self.spark.createDataFrame(row, S.ERROR_LOG).coalesce(1))

    def log_issues(self, hits: DataFrame, run_id: int, detected: dt.datetime) -> str:
        """Append hits (table, record id, rule, bad value) as audit rows of this run."""
        issues = self.wh.table("quality_issues", S.QUALITY_ISSUES)
        base = max_value(issues, "issue_id")
        rows = hits.select(
            F.lit(run_id).cast("long").alias("run_id"),
            F.col("table_name"), F.col("record_id").cast("string").alias("record_id"),
            F.col("rule_violated"), F.col("bad_value").cast("string").alias("bad_value"),
            F.lit(detected).cast("timestamp_ntz").alias("detected_date"))
        return self.wh.append("quality_issues", number_rows(rows, base, "issue_id"))
