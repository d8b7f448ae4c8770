"""Turn aggregated (value, multiplicity) rows back into repeated rows.

Expanding a count in a single row would put a hot group's whole output in one
task. Instead each count is cut into chunks, the chunk rows are spread by a
shuffle, and each chunk expands on its own, so a group holding a third of all
rows still expands in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 4096


def expand_by_count(df: DataFrame, count_col: str, chunk: int = DEFAULT_CHUNK,
                    num_partitions: int | None = None) -> DataFrame:
    """Repeat each row ``count_col`` times (rows with a count below 1 vanish).

    The count column is dropped from the result.
    """
    n = F.col(count_col).cast("long")
    keep = [c for c in df.columns if c != count_col]
    chunks = (df.where(n > 0)
              .select(*keep, n.alias("_n"),
                      F.explode(F.sequence(F.lit(0).cast("long"),
                                           F.floor((n - 1) / chunk).cast("long"))).alias("_chunk")))
    spread = chunks.repartition(num_partitions, *keep, "_chunk") if num_partitions \
        else chunks.repartition(*keep, "_chunk")
    size = F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_chunk") * chunk)
    return (spread
            .select(*keep, F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_i"))
            .drop("_i"))
