"""Dense, repeatable surrogate keys without a single-partition sort.

A global ``row_number`` over an unpartitioned window moves every row into one
task. Instead rows are range-partitioned on the sort key and sorted within
each partition; each row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the high bits, position
in the low 33 bits). The per-partition row counts (one row per partition, a
size bounded by the partition count) are prefix-summed and broadcast back,
so key = start + rows in earlier partitions + position + 1.

The positioned rows are stored in the shared scratch folder first, so both uses
read the same positions and a lost executor cannot renumber rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import stored

_POSITION_BITS = 33


def sort_keys(order_by: list[str], nulls_first: bool = True) -> list[Column]:
    if nulls_first:
        return [F.col(c).asc_nulls_first() for c in order_by]
    return [F.col(c).asc_nulls_last() for c in order_by]


def number_rows(df: DataFrame, start: Column | int, key_col: str) -> DataFrame:
    """Number rows start+1, start+2, … without gaps, in the order in which partitions hold them.

    Returns ``key_col`` first, then the input columns.
    """
    positioned = stored(df.withColumn("_pos", F.monotonically_increasing_id()), "numbered-rows")
    positioned = positioned.withColumn("_part", F.shiftright("_pos", _POSITION_BITS))
    offsets = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")
                             .rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    within = F.col("_pos") - (F.col("_part") * F.lit(1 << _POSITION_BITS))
    key = (F.coalesce(start_col, F.lit(0)).cast("long") + F.coalesce(F.col("_before"), F.lit(0)) + within + 1)
    return (positioned.join(F.broadcast(offsets), "_part", "left")
            .select(key.cast("long").alias(key_col), *df.columns))


def assign_surrogate_keys(df: DataFrame, order_by: list[str], start: Column | int,
                          key_col: str, num_partitions: int | None = None,
                          nulls_first: bool = True) -> DataFrame:
    """Number rows start+1, start+2, … in ``order_by`` order (NULLs first).

    ``start`` is the existing maximum key (an int or a one-value Column
    expression such as a scalar subquery). Rows tied on every ``order_by``
    column take consecutive keys in either order. Returns ``key_col`` first,
    then the input columns.
    """
    if num_partitions is None:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = sort_keys(order_by, nulls_first)
    ordered = df.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)
    return number_rows(ordered, start, key_col)
