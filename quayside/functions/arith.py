"""Arithmetic and estimation helpers for measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import col_of


def safe_divide(a: Column | str, b: Column | str, alt: object = 0.0) -> Column:
    """a / b as a double; ``alt`` when b is zero or NULL."""
    a, b = col_of(a).cast("double"), col_of(b).cast("double")
    return F.when((b.isNull()) | (b == 0), F.lit(alt)).otherwise(a / b).cast("double")


def ratio_or_null(a: Column | str, b: Column | str) -> Column:
    """a / b as a double, NULL when b is zero or NULL."""
    a, b = col_of(a).cast("double"), col_of(b).cast("double")
    return F.when(b != 0, a / b)


# Sketch size of approximate distinct counts: 2^14 buckets, about 0.8%
# relative standard error once a group outgrows exact counting.
DISTINCT_SKETCH_LG_K = 14


def approx_distinct(c: Column | str, lg_k: int = DISTINCT_SKETCH_LG_K) -> Column:
    """Approximate count of distinct non-NULL values (a mergeable HLL sketch).

    Small groups are counted exactly (the sketch keeps individual hashes
    until it fills), large ones within a fixed relative error; the sketch
    is merged map-side, so a huge group never gathers its values in one task.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col_of(c), lg_k))
