"""Hold streamed order lines until their customer and product have landed.

The three feeds arrive in any order on one stream. A line whose customer and product have
both landed is released at once; any other waits in a table, however long. An id lands only once,
so a waiting line is released by the micro-batch that brings the last id it lacked, and never
again. Only lines that name one of the new ids are looked at, and no key's lines gather in one
task. The writes of a micro-batch carry its number, so a restart neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside import schemas as S
from quayside.operators.staging import stage_customers, stage_products, stage_sales
from quayside.plans.common import working_warehouse
from quayside.session import new_scratch_path, stored
from quayside.sources.tables import table_path
from quayside.sources.warehouse import Warehouse
from quayside.streaming.loads import stream_tag
from quayside.streaming.sources import parquet_stream

RELEASED, WAITING = "released_sales", "waiting_sales"
LANDED = {"customer_id": "landed_customer_ids", "product_id": "landed_product_ids"}


def _landed_ids(wh: Warehouse, column: str, before_tag: str | None = None) -> DataFrame:
    return wh.table(LANDED[column], T.StructType([T.StructField(column, T.IntegerType())]), before_tag)


def with_both_ids(lines: DataFrame, landed: dict[str, DataFrame]) -> DataFrame:
    """Lines whose customer id and product id are among the landed ones."""
    for column, ids in landed.items():
        lines = lines.join(ids, column, "left_semi")
    return lines


def lacking_an_id(lines: DataFrame, landed: dict[str, DataFrame]) -> DataFrame:
    """The other lines: the customer id or the product id has not landed."""
    judged = lines
    for column, ids in landed.items():
        judged = judged.join(ids.withColumn(f"has_{column}", F.lit(True)), column, "left")
    return judged.where("has_customer_id is null or has_product_id is null").select(*lines.columns)


def release_epoch(wh: Warehouse, rows: DataFrame, tag: str) -> None:
    """Release what the new ``rows`` complete; they hold either a ``line``, a ``customer_id`` or a ``product_id``.

    Every table is read as it was before writes with this ``tag``, so a repeated call writes the same.
    """
    rows = stored(rows, "stream-rows")
    lines, held = rows.where("line is not null").select("line.*"), wh.table(WAITING, S.STAGED_SALES, before_tag=tag)
    landed, new = {}, {}
    for column, table in LANDED.items():
        before = _landed_ids(wh, column, tag)
        arrived = rows.select(column).where(f"{column} is not null").distinct().join(before, column, "left_anti")
        new[column] = wh.spark.read.schema(before.schema).parquet(wh.append(table, arrived, tag))
        landed[column] = before.unionByName(new[column])
    customers, products = new.values()
    by_customer = held.join(customers, "customer_id", "left_semi")
    by_product = held.join(products, "product_id", "left_semi").join(customers, "customer_id", "left_anti")
    complete = with_both_ids(lines.unionByName(by_customer).unionByName(by_product), landed)
    wh.append(RELEASED, complete.select(*lines.columns), tag)
    wh.append(WAITING, lacking_an_id(lines, landed), tag)


def release_orphan_sales(wh: Warehouse, sales_path: str, customers_path: str, products_path: str, checkpoint: str,
                         name: str = "stream-orphans", max_files: int | None = None) -> DataFrame:
    """Consume all that has landed on the three feeds and stop; all lines released so far.

    The lines still waiting are then the table ``waiting_sales``. Calls with the same checkpoint go on where
    the last one stopped. ``max_files`` bounds how many new files of each feed one micro-batch takes.
    """
    spark = wh.spark
    sales = stage_sales(parquet_stream(spark, sales_path, S.LANDING_SALES, max_files))
    customers = stage_customers(parquet_stream(spark, customers_path, S.LANDING_CUSTOMERS, max_files))
    products = stage_products(parquet_stream(spark, products_path, S.LANDING_PRODUCTS, max_files))
    events = (sales.select(F.struct(*sales.columns).alias("line"))
              .unionByName(customers.select("customer_id"), allowMissingColumns=True)
              .unionByName(products.select("product_id"), allowMissingColumns=True))
    query = (events.writeStream.queryName(name).option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .foreachBatch(lambda batch, epoch: release_epoch(wh, batch, f"{stream_tag(name, checkpoint)}-e{epoch:09d}"))
             .start())
    query.awaitTermination()
    # Leave out the lines released since they were held.
    landed = {column: _landed_ids(wh, column) for column in LANDED}
    wh.replace(WAITING, lacking_an_id(wh.table(WAITING, S.STAGED_SALES), landed))
    return wh.table(RELEASED, S.STAGED_SALES)


def release_orphan_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the three feeds of ``root`` and return the order lines whose customer and product have landed."""
    feeds = [table_path(root, f"landing_{feed}") for feed in ("sales", "customers", "products")]
    return release_orphan_sales(working_warehouse(spark, root), *feeds, new_scratch_path(spark, "stream-checkpoint"))
