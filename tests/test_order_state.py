"""The current-state order table, merged batch by batch from made-up files."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from xshred.streaming.landing import LANDED_SCHEMA, current_state, merge_orders, order_header_stream


def _file(spark, file_id, path, day, orders):
    body = "<Orders>" + "".join(f'<Order OrderID="{i}" Status="{s}"/>' for i, s in orders) + "</Orders>" if orders else ""
    return spark.createDataFrame([(file_id, path, "s", datetime(2026, 1, day), body)], LANDED_SCHEMA)


@pytest.fixture(scope="module")
def merged(spark, tmp_path_factory):
    """Three batches: new orders, a later file far from them, and a new delivery of the first path."""
    out = str(tmp_path_factory.mktemp("state"))
    merge_orders(_file(spark, 1, "a", 1, [(1, "New"), (2, "New"), (5001, "New")]), 0, out)
    merge_orders(_file(spark, 2, "b", 2, [(5001, "Paid"), ("none", "Bad")]), 1, out)
    merge_orders(_file(spark, 3, "a", 3, [(1, "Sent")]), 2, out)
    return out


def _rows(spark, out):
    return sorted((r["order_id"], r["file_id"], r["status"]) for r in current_state(spark, out).collect())


def _parts(out, batch):
    return {name for name in os.listdir(f"{out}/state/batch_id={batch}") if name.startswith("part=")}


def test_latest_delivery_replaces_the_earlier_one(spark, merged):
    # order 2 is no longer in the new delivery of its path
    assert _rows(spark, merged) == [(1, 3, "Sent"), (5001, 2, "Paid")]


def test_a_batch_writes_only_the_parts_it_touches(merged):
    assert len(_parts(merged, 0)) == 2
    assert len(_parts(merged, 1)) == 1 and _parts(merged, 1) < _parts(merged, 0)


def test_running_a_batch_again_changes_nothing(spark, merged):
    before = _rows(spark, merged)
    merge_orders(_file(spark, 3, "a", 3, [(1, "Sent")]), 2, merged)
    assert _rows(spark, merged) == before


def test_late_and_empty_files(spark, merged):
    merge_orders(_file(spark, 0, "a", 1, [(9, "Old")]), 3, merged)  # older than what path a has now
    assert _rows(spark, merged) == [(1, 3, "Sent"), (5001, 2, "Paid")]
    merge_orders(_file(spark, 4, "b", 4, []), 4, merged)
    assert _rows(spark, merged) == [(1, 3, "Sent")]


def test_state_may_begin_with_an_empty_file(spark, tmp_path):
    merge_orders(_file(spark, 1, "a", 1, []), 0, str(tmp_path))
    assert _rows(spark, str(tmp_path)) == []


def test_files_merged_together_give_the_same_state_as_one_by_one(spark, tmp_path):
    files = _file(spark, 1, "a", 1, [(1, "New"), (2, "New"), (5001, "New")]).union(
        _file(spark, 2, "b", 2, [(5001, "Paid"), ("none", "Bad")])).union(_file(spark, 3, "a", 3, [(1, "Sent")]))
    merge_orders(files, 0, str(tmp_path))
    assert _rows(spark, str(tmp_path)) == [(1, 3, "Sent"), (5001, 2, "Paid")]


def test_one_batch_keeps_files_apart_that_share_an_id(spark, tmp_path):
    for status in ("New", "Paid"):
        _file(spark, 1, "a", 1, [(1, status), (2, status)]).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
    order_header_stream(spark, str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "checkpoint"), files_per_batch=10)
    header = spark.read.parquet(str(tmp_path / "out" / "order_header"))
    assert sorted((r["file_id"], r["ordinal"], r["status"]) for r in header.collect()) == [
        (1, 1, "New"), (1, 1, "Paid"), (1, 2, "New"), (1, 2, "Paid")]
    assert header.select("batch_id").distinct().count() == 1


def test_files_landed_in_one_parquet_file_stay_apart(spark, tmp_path):
    # both deliveries have the same id and differ in their path
    _file(spark, 1, "a", 1, [(1, "New")]).union(_file(spark, 1, "b", 1, [(2, "Paid")])).coalesce(1).write.parquet(str(tmp_path / "landing"))
    order_header_stream(spark, str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    header = spark.read.parquet(str(tmp_path / "out" / "order_header"))
    assert sorted((r["order_id"], r["ordinal"], r["status"]) for r in header.collect()) == [(1, 1, "New"), (2, 1, "Paid")]
