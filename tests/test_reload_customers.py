"""Reloading customers whose record was corrected, on made-up rows."""

import datetime as dt

from quayside import schemas as S
from quayside.plans.warehouse_jobs import reload_corrected_customers
from quayside.sources.warehouse import Warehouse


def test_only_corrected_customers_load_and_only_once(spark, tmp_path):
    old, new, phone = dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 2), "254712345678"
    landing = [
        ("1", "ann", phone, "ann-at-x", "KE", 1, old), ("1", "ann", phone, "ann@x.co", "KE", 2, new),  # corrected
        ("2", "bob", phone, "bob@x.co", "KE", 1, old), ("2", "bob", phone, "bob-at-x", "KE", 2, new),  # now broken
        ("3", "cat", phone, "cat@x.co", "KE", 1, old),                                                 # never flagged
        ("4", "dan", phone, "dan@x.co", "KE", 1, old),                                                 # already loaded
        ("5", "ann", phone, "ann5@x.co", "KE", 1, old),                                                # repeats id 1's name
    ]
    issues = [(i, 1, S.STG_CUSTOMERS, record, "r", None, old) for i, record in enumerate(["1", "2", "4", "5", "x", None])]
    for name, rows, schema in [("landing_customers", landing, S.LANDING_CUSTOMERS), ("quality_issues", issues, S.QUALITY_ISSUES),
                               ("dim_customer", [(7, 4, "DAN", phone, "dan@x.co", "KE", True)], S.DIM_CUSTOMER)]:
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/seed/{name}.parquet")
    wh = Warehouse(spark, f"{tmp_path}/warehouse", seed=f"{tmp_path}/seed")
    first = reload_corrected_customers(wh)
    assert [tuple(r) for r in first.appended.collect()] == [(8, 1, "ANN", phone, "ann@x.co", "KE", True)]
    assert reload_corrected_customers(wh).rows_added == 0
    events = wh.table("run_events", S.RUN_EVENTS).orderBy("event_id").collect()
    assert [(r.status, r.rows_processed, r.rows_rejected) for r in events] == [
        ("RUNNING", None, None), ("SUCCESS", 3, 2), ("RUNNING", None, None), ("SUCCESS", 2, 2)]
