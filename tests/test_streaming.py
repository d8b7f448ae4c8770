"""Streaming jobs on small files that arrive one after another.

Each run consumes what has landed and stops; a second run on the same
checkpoint picks up only the new files, so nothing counts twice.
"""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from compare import tables_dir
from quayside import schemas as S
from quayside.plans import quality
from quayside.plans.replay_jobs import ReplayInput, replay_loads
from quayside.sources.warehouse import Warehouse
from quayside.streaming.counts import stream_issue_counts, stream_issue_counts_job
from quayside.streaming.dedup import stream_dedup_landing_sales, stream_dedup_landing_sales_job
from quayside.streaming.loads import stream_product_load


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def issue(i, rule, day):
    return (i, 1, S.STG_SALES, str(i), rule, None, dt.datetime(2024, 1, day, 12))


def test_issue_counts_stay_current_with_late_rows(spark, tmp_path):
    folder, checkpoint = str(tmp_path / "issues"), str(tmp_path / "ckpt")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    land(spark, [issue(1, "A", 5), issue(2, "A", 5), issue(3, "B", 6)], S.QUALITY_ISSUES, folder)
    first = {(r.rule_violated, r.evaluation_date.day): r.total_violations
             for r in stream_issue_counts(wh, folder, checkpoint).collect()}
    assert first == {("A", 5): 2, ("B", 6): 1}
    # A later delivery carries a row detected long before the newest one.
    land(spark, [issue(4, "B", 20), issue(5, "A", 5)], S.QUALITY_ISSUES, folder)
    second = {(r.rule_violated, r.evaluation_date.day): r.total_violations
              for r in stream_issue_counts(wh, folder, checkpoint).collect()}
    assert second == {("A", 5): 3, ("B", 6): 1, ("B", 20): 1}
    # Nothing new: a rerun changes nothing.
    third = {(r.rule_violated, r.evaluation_date.day): r.total_violations
             for r in stream_issue_counts(wh, folder, checkpoint).collect()}
    assert third == second


def sale(order, batch, hour, quantity="1"):
    return (str(order), "100", "1", "2024-01-01", quantity, "2.50", batch,
            dt.datetime(2024, 1, batch, hour))


def test_dedup_drops_exact_repeats_only(spark, tmp_path):
    folder, checkpoint = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    a, b, c = sale(1, 1, 9), sale(2, 1, 9), sale(3, 1, 9, quantity=None)
    land(spark, [a, a, b, c, c], S.LANDING_SALES, folder)
    stream_dedup_landing_sales(wh, folder, checkpoint)
    # Re-delivered in a later file: still the same rows; a row differing in any column stays.
    changed = sale(1, 1, 9, quantity="2")
    land(spark, [a, changed, sale(4, 2, 8)], S.LANDING_SALES, folder)
    kept = stream_dedup_landing_sales(wh, folder, checkpoint)
    got = Counter(tuple(r) for r in kept.collect())
    assert got == Counter([a, b, c, changed, sale(4, 2, 8)])
    assert kept.where(F.col("raw_quantity").isNull()).count() == 1


def test_dedup_keeps_first_time_rows_that_land_late(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    folder, checkpoint = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    late, current = sale(1, 1, 1), sale(2, 1, 20)
    land(spark, [current], S.LANDING_SALES, folder)
    stream_dedup_landing_sales(wh, folder, checkpoint)
    land(spark, [late, current], S.LANDING_SALES, folder)
    kept = stream_dedup_landing_sales(wh, folder, checkpoint)
    assert Counter(tuple(r) for r in kept.collect()) == Counter([late, current])


def test_a_second_replay_loads_new_rows(spark, tmp_path):
    odd = tables_dir("odd")
    feed = spark.read.parquet(f"{odd}/landing_products.parquet")
    wh = Warehouse(spark, str(tmp_path / "wh"), seed=odd)
    replay_loads(wh, ReplayInput(products=feed.where("batch_id <= 300")))
    first = wh.table("dim_product").count()
    replay_loads(wh, ReplayInput(products=feed.where("batch_id > 300")))
    assert wh.table("dim_product").count() > first


def test_product_stream_loads_what_a_replay_loads(spark, tmp_path):
    odd = tables_dir("odd")
    feed = spark.read.parquet(f"{odd}/landing_products.parquet")
    folder, checkpoint = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    streamed = Warehouse(spark, str(tmp_path / "streamed"), seed=odd)
    feed.where(F.col("batch_id") <= 300).coalesce(1).write.parquet(folder, mode="append")
    stream_product_load(streamed, folder, checkpoint)
    feed.where(F.col("batch_id") > 300).coalesce(1).write.parquet(folder, mode="append")
    stream_product_load(streamed, folder, checkpoint)

    replayed = Warehouse(spark, str(tmp_path / "replayed"), seed=odd)
    replay_loads(replayed, ReplayInput(products=feed))
    a = Counter(tuple(r) for r in streamed.table("dim_product", S.DIM_PRODUCT).collect())
    b = Counter(tuple(r) for r in replayed.table("dim_product", S.DIM_PRODUCT).collect())
    assert a == b
    assert sum(a.values()) > spark.read.parquet(f"{odd}/dim_product.parquet").count()


def test_streamed_counts_end_equal_to_the_batch_summary(spark):
    odd = tables_dir("odd")
    cols = ["table_name", "rule_violated", "evaluation_date", "total_violations"]
    streamed = Counter(tuple(r) for r in stream_issue_counts_job(spark, odd).select(*cols).collect())
    batch = Counter(tuple(r) for r in quality.quality_summary(spark, odd).select(*cols).collect())
    assert streamed == batch


def test_streamed_dedup_keeps_each_distinct_row_once(spark):
    odd = tables_dir("odd")
    kept = Counter(tuple(r) for r in stream_dedup_landing_sales_job(spark, odd).collect())
    landing = spark.read.parquet(f"{odd}/landing_sales.parquet").select(*S.LANDING_SALES.fieldNames())
    distinct = Counter(tuple(r) for r in landing.distinct().collect())
    assert kept == distinct
    assert landing.count() > sum(distinct.values())
