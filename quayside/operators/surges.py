"""Raising an alarm when a rule's issues climb above their usual level.

A cumulative sum gathers how far each run lies above the mean of the runs before it, in
standard deviations and less an allowance. It forgets quiet runs, and a lasting rise
adds up until the alarm goes off. Then a new baseline begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES = ["table_name", "rule_violated"]
BASELINE_RUNS = 5
ALLOWANCE = 0.5
ALARM_LEVEL = 6.0
ROUNDING = 1e-9


class Monitor:
    """The state of one series of counts: its baseline and cumulative sum."""

    def __init__(self):
        self.runs = self.total = self.squares = 0
        self.cusum = 0.0

    def judge(self, issues: int) -> tuple[float | None, float, bool]:
        """Expected issues, cumulative sum and alarm of the next run, which then joins the baseline."""
        expected = None
        if self.runs < BASELINE_RUNS:
            self.cusum = 0.0
        else:
            expected = self.total / self.runs
            # Whole numbers keep the variance exact.
            variance = (self.runs * self.squares - self.total ** 2) / (self.runs * (self.runs - 1))
            self.cusum = max(0.0, self.cusum + (issues - expected) / max(1.0, variance ** 0.5) - ALLOWANCE)
        found = expected, self.cusum, self.cusum > ALARM_LEVEL + ROUNDING
        if found[2]:
            self.__init__()
        else:
            self.runs, self.total, self.squares = self.runs + 1, self.total + issues, self.squares + issues ** 2
        return found


def _watch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Judge runs in order; a series may go on in the next batch."""
    current, monitor = None, Monitor()
    for batch in batches:
        rows = []
        for *series, issues in batch[[*SERIES, "issues"]].itertuples(index=False):
            if series != current:
                current, monitor = series, Monitor()
            rows.append(monitor.judge(int(issues)))
        found = pd.DataFrame(rows, columns=["expected", "cusum", "alarm"], index=batch.index)
        yield pd.concat([batch, found.astype({"expected": "float64"})], axis=1)


def issue_surges(issues: DataFrame) -> DataFrame:
    """Issues, expected level, cumulative sum and alarm for each table, rule and run of the table.

    Runs without issues of a rule count as 0. Each series passes through one task in order, one row per run, and
    only its sums are kept.
    """
    counts = issues.groupBy(*SERIES, "run_id").agg(F.count(F.lit(1)).alias("issues"))
    runs, series = counts.select("table_name", "run_id").distinct(), counts.select(*SERIES).distinct()
    every = series.join(runs, "table_name").join(counts, [*SERIES, "run_id"], "left").fillna(0, ["issues"])
    ordered = every.select(*SERIES, "run_id", "issues").repartition(*SERIES).sortWithinPartitions(*SERIES, "run_id")
    return ordered.mapInPandas(_watch, "table_name string, rule_violated string, run_id long, issues long, "
                                       "expected double, cusum double, alarm boolean")
