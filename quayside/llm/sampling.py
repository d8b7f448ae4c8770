"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int, seed: int) -> DataFrame:
    """About ``per_label`` rows of each non-null label (all, if there are fewer), chosen by a hash of ``key``.

    The sample's size depends on the number of labels, not on the number of rows.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    part = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 30)) / float(1 << 30)
    chosen = [(F.col(label) == r[label]) & (part < per_label / r["count"]) for r in counts]
    return rows.where(reduce(lambda a, b: a | b, chosen, F.lit(False)))
