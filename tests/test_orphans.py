"""Order lines that wait for their customer and product, on made-up feeds that arrive in different orders."""

import datetime as dt
from collections import Counter

import pytest

from quayside import schemas as S
from quayside.operators.staging import stage_sales
from quayside.sources.warehouse import Warehouse
from quayside.streaming import orphans

LANDED = dt.datetime(2025, 6, 1, 8)
SALES = [(str(order), customer, product, "2025-05-30", "1", "2.50", 1, LANDED)
         for order, customer, product in [(1, "7", "1"), (2, "7", "2"), (2, "7", "2"), (3, "8", "1"), (4, None, "1"), (5, "9", "1"), (6, "8", "3")]]
CUSTOMERS = [(i, "ann", None, None, None, 1, LANDED) for i in ("7", "7", " 8 ", "X", None)]
PRODUCTS = [(i, "Soap", None, "1.00", 1, LANDED) for i in ("1", "2", "2", None)]
FEEDS = {"sales": (SALES, S.LANDING_SALES), "customers": (CUSTOMERS, S.LANDING_CUSTOMERS), "products": (PRODUCTS, S.LANDING_PRODUCTS)}
MATCHED, UNMATCHED = [1, 2, 2, 3], [4, 5, 6]


def orders(df):
    return sorted(r.order_id for r in df.collect())


def deliver(spark, folder, feed, rows):
    spark.createDataFrame(rows, FEEDS[feed][1]).coalesce(1).write.mode("append").parquet(f"{folder}/{feed}")


@pytest.mark.parametrize("order", [["sales", "customers", "products"], ["products", "sales", "customers"], ["customers", "products", "sales"]],
                         ids="-".join)
def test_any_order_of_arrival_releases_the_same_lines(spark, tmp_path, order):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    paths = [f"{tmp_path}/{feed}" for feed in FEEDS]
    for feed in FEEDS:
        deliver(spark, tmp_path, feed, [])
    for feed in order:
        rows = FEEDS[feed][0]
        for part in (rows[:2], rows[2:]):
            deliver(spark, tmp_path, feed, part)
            got = orphans.release_orphan_sales(wh, *paths, str(tmp_path / "checkpoint"), max_files=1)
    want = stage_sales(spark.createDataFrame(SALES, S.LANDING_SALES)).where("order_id < 4")
    assert Counter(got.collect()) == Counter(want.collect())
    assert orders(wh.table(orphans.WAITING, S.STAGED_SALES)) == UNMATCHED


def test_a_stopped_micro_batch_is_repeated_without_loss(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    paths = [f"{tmp_path}/{feed}" for feed in FEEDS]
    deliver(spark, tmp_path, "sales", SALES)
    deliver(spark, tmp_path, "products", PRODUCTS)
    deliver(spark, tmp_path, "customers", CUSTOMERS[:2])
    orphans.release_orphan_sales(wh, *paths, str(tmp_path / "checkpoint"))
    deliver(spark, tmp_path, "customers", CUSTOMERS[2:])
    append = Warehouse.append

    def stop_before_waiting(self, name, df, tag=None):
        if name == orphans.WAITING:
            raise RuntimeError("stopped")
        return append(self, name, df, tag)

    monkeypatch.setattr(Warehouse, "append", stop_before_waiting)
    with pytest.raises(Exception, match="stopped"):
        orphans.release_orphan_sales(wh, *paths, str(tmp_path / "checkpoint"))
    monkeypatch.undo()
    for _ in range(2):
        assert orders(orphans.release_orphan_sales(wh, *paths, str(tmp_path / "checkpoint"))) == MATCHED
        assert orders(wh.table(orphans.WAITING, S.STAGED_SALES)) == UNMATCHED
