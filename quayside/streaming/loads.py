"""Continuous customer, product and sales loads over landing-table streams.

Each micro-batch is handed to :func:`quayside.plans.replay_jobs.replay_loads`,
which loads every landing batch inside it in batch_id order, each as its own
logged run, against the warehouse as earlier micro-batches left it. The
stream's checkpoint records which files were consumed, and every write of a
micro-batch is tagged with its epoch, so a restart neither reloads nor skips
a batch: a replayed epoch finds its tagged writes and does not repeat them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from quayside import schemas as S
from quayside.plans.common import working_warehouse
from quayside.plans.replay_jobs import ReplayInput, replay_loads
from quayside.plans.warehouse_jobs import LoadParams
from quayside.session import new_scratch_path
from quayside.sources.tables import table_path
from quayside.sources.warehouse import Warehouse
from quayside.streaming.sources import parquet_stream


def stream_tag(name: str, checkpoint: str) -> str:
    """Marks the writes of one stream; a new checkpoint is a new stream, whose epochs start over."""
    return f"{name}-{hashlib.sha256(checkpoint.encode()).hexdigest()[:12]}"


def run_load_stream(wh: Warehouse, source: DataFrame, feed: str, checkpoint: str,
                    name: str, params: LoadParams = LoadParams()) -> None:
    """Consume everything available on ``source`` (a landing stream of ``feed``) and stop."""
    def load_epoch(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        replay_loads(wh, ReplayInput(**{feed: batch}), params, tag=f"{stream_tag(name, checkpoint)}-e{epoch_id}")

    query = (source.writeStream.foreachBatch(load_epoch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .queryName(name)
             .start())
    query.awaitTermination()


def appended_by(wh: Warehouse, table: str, name: str, schema) -> DataFrame:
    """All rows a stream ``name`` appended to ``table``."""
    paths = wh.tagged_paths(table, f"{name}-")
    if not paths:
        return wh.spark.createDataFrame([], schema)
    return wh.spark.read.schema(schema).parquet(*paths)


def stream_customer_load(wh: Warehouse, landing_path: str, checkpoint: str,
                         name: str = "stream-customers", params: LoadParams = LoadParams()) -> DataFrame:
    source = parquet_stream(wh.spark, landing_path, S.LANDING_CUSTOMERS)
    run_load_stream(wh, source, "customers", checkpoint, name, params)
    return appended_by(wh, "dim_customer", name, S.DIM_CUSTOMER)


def stream_product_load(wh: Warehouse, landing_path: str, checkpoint: str,
                        name: str = "stream-products", params: LoadParams = LoadParams()) -> DataFrame:
    source = parquet_stream(wh.spark, landing_path, S.LANDING_PRODUCTS)
    run_load_stream(wh, source, "products", checkpoint, name, params)
    return appended_by(wh, "dim_product", name, S.DIM_PRODUCT)


def stream_sales_load(wh: Warehouse, landing_path: str, checkpoint: str,
                      name: str = "stream-sales", params: LoadParams = LoadParams()) -> DataFrame:
    source = parquet_stream(wh.spark, landing_path, S.LANDING_SALES)
    run_load_stream(wh, source, "sales", checkpoint, name, params)
    return appended_by(wh, "fact_sales", name, S.FACT_SALES)


def stream_customer_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the customer feed of ``root`` into a working warehouse; all appended customers."""
    return stream_customer_load(working_warehouse(spark, root), table_path(root, "landing_customers"),
                                new_scratch_path(spark, "stream-checkpoint"))


def stream_product_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the product feed of ``root`` into a working warehouse; all appended products."""
    return stream_product_load(working_warehouse(spark, root), table_path(root, "landing_products"),
                               new_scratch_path(spark, "stream-checkpoint"))


def stream_sales_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order-line feed of ``root`` into a working warehouse; all appended facts."""
    return stream_sales_load(working_warehouse(spark, root), table_path(root, "landing_sales"),
                             new_scratch_path(spark, "stream-checkpoint"))
