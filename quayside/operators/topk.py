"""Top-k rows per group that stays parallel when one group is huge.

A window partitioned by the group alone sends a hot group's rows to one task.
Here rows are first ranked inside (group, salt) buckets, where the salt is a
hash of the row's tie-breaking columns; only each bucket's best k rows
survive, so the final per-group window sees at most ``k × buckets`` rows per
group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    salt_cols: list[str], rank_col: str = "rank", buckets: int = 64) -> DataFrame:
    """Keep each group's first ``k`` rows in ``order``, numbered 1..k in ``rank_col``.

    ``order`` must be a total order within a group (end it with a unique
    column) so that the result is deterministic. NULL group values form one
    group.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(buckets))
    salted = df.withColumn("_salt", salt)
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = (salted.withColumn("_local", F.row_number().over(local))
                 .where(F.col("_local") <= k).drop("_local", "_salt"))
    final = Window.partitionBy(*group).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(final))
            .where(F.col(rank_col) <= k))
