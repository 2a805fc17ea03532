"""Loads timed per sender, on made-up files."""

from __future__ import annotations

from datetime import datetime

from xshred.plans.throughput import load_by_sender
from xshred.streaming.landing import LANDED_SCHEMA


def test_each_sender_is_loaded_and_timed(spark, small, tmp_path):
    day = datetime(2026, 1, 1)
    landed = spark.createDataFrame([
        (1, "a", "one/é", day, '<Os><Order OrderID="1"><Tags><Tag>x</Tag><Tag>y</Tag></Tags></Order><Order OrderID=2/></Os>'),
        (2, "b", "two", day, '<Os><!-- <Order/> --><Order OrderID="3"><RelatedOrders><Order OrderID="1"/></RelatedOrders></Order></Os>'),
        (3, "c", "silent", day, ""),
    ], LANDED_SCHEMA)
    out, history = str(tmp_path / "out"), str(tmp_path / "history")
    for _ in range(2):
        run = {r["sender"]: r for r in load_by_sender(spark, small, landed, out, history).collect()}
    assert {s: r["records"] for s, r in run.items()} == {"one/é": 2, "two": 1, "silent": 0}
    assert run["silent"]["megabytes"] == 0 and run["two"]["megabytes"] > 0 and all(r["seconds"] > 0 for r in run.values())
    header = spark.read.parquet(f"{out}/order_header").select("sender", "id", "order_id").collect()
    assert sorted((r["sender"], r["order_id"]) for r in header) == [("one/é", "1"), ("two", "3")]
    assert len({r["id"] for r in header}) == 2
    assert spark.read.parquet(f"{out}/order_tag").count() == 3
    assert spark.read.parquet(history).select("run_at").distinct().count() == 2
