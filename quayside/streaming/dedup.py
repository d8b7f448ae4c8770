"""Drop exact re-deliveries from the order-line feed as it streams in.

Each micro-batch drops its own repeats and the rows already kept, however
late they arrive, so no first-time row is lost and no state has to be held.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas as S
from quayside.plans.common import working_warehouse
from quayside.session import new_scratch_path
from quayside.sources.tables import table_path
from quayside.sources.warehouse import Warehouse
from quayside.streaming.loads import appended_by, stream_tag
from quayside.streaming.sources import parquet_stream

def unseen(batch: DataFrame, kept: DataFrame) -> DataFrame:
    """Distinct rows of ``batch`` that ``kept`` does not hold, NULLs equal and text exact.

    Copies are equal in ``landed_at`` too, so only kept rows from the batch's own
    time span are read.
    """
    first, last = batch.agg(F.min("landed_at"), F.max("landed_at")).first()
    if first is None:
        return batch
    ends = [F.lit(str(t)).cast(batch.schema["landed_at"].dataType) for t in (first, last)]
    span = kept.where(F.col("landed_at").between(*ends)).alias("kept")
    same = reduce(lambda a, b: a & b, [F.col(f"new.{c}").eqNullSafe(F.col(f"kept.{c}")) for c in batch.columns])
    return batch.dropDuplicates().alias("new").join(span, same, "left_anti")


def stream_dedup_landing_sales(wh: Warehouse, landing_path: str, checkpoint: str,
                               name: str = "stream-dedup-sales") -> DataFrame:
    source, table = parquet_stream(wh.spark, landing_path, S.LANDING_SALES), "landing_sales_deduplicated"

    def keep(batch: DataFrame, epoch_id: int) -> None:
        tag = f"{stream_tag(name, checkpoint)}-e{epoch_id}"
        wh.append(table, unseen(batch, wh.table(table, S.LANDING_SALES, tag)), tag=tag)

    query = (source.writeStream.foreachBatch(keep)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .queryName(name).start())
    query.awaitTermination()
    return appended_by(wh, table, name, S.LANDING_SALES)


def stream_dedup_landing_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_dedup_landing_sales(working_warehouse(spark, root), table_path(root, "landing_sales"),
                                      new_scratch_path(spark, "stream-checkpoint"))
