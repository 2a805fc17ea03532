"""Checked loads and history over a few made-up order files with hand-written results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from xshred.plans import accepted, ingest, orders, records

DAY1, DAY2, DAY3 = (datetime(2026, 1, d) for d in (1, 2, 3))


def order(oid, status, customer="C1", amount="5.00", items=1, name="Ann"):
    return (f'<Order OrderID="{oid}" Status="{status}"><Customer CustomerID="{customer}" Name="{name}" MemberSince="2020-02-03"/>'
            f'<OrderItems>{"<Item ItemID=\'a\'/>" * items}</OrderItems><Payment Amount="{amount}"/></Order>')


FILES = [
    (1, "/o/1.xml", "s", DAY1, f"<Orders>{order(1, 'New')}{order(2, 'New', customer='', amount='N/A')}</Orders>"),
    (2, "/o/2.xml", "s", DAY2, f"<Orders>{order(1, 'New')}{order(1, 'Paid', items=2, name='Bea')}<Order><A></Order></Orders>"),
    (3, "/o/3.xml", "s", DAY3, f"<Orders>{order(1, 'New', items=3, name='Cy')}{order('x', 'New')}"),
    (4, "/o/4.xml", "s", DAY1, "<Orders><Order>"),
    (5, "/o/4.xml", "s", DAY2, "﻿ \n"),
]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("landed"))
    df = spark.createDataFrame(FILES, "file_id long, path string, sender string, landed_at timestamp, body string")
    for name in accepted.LANDED:
        (df if name == "order_files" else df.limit(0)).write.parquet(f"{base}/{name}.parquet")
    return base


def test_reasons_of_each_record(spark, landed):
    got = {(r[0], r[1]): (r[2], r[3]) for r in accepted.validated_order_load(spark, landed).collect()}
    assert got == {
        (1, 1): (True, []), (1, 2): (False, ["no_customer_id", "bad_amount"]),
        (2, 1): (False, ["repeated"]), (2, 2): (False, ["repeated"]), (2, 3): (False, ["corrupt"]),
        (3, 1): (False, ["repeated"]), (3, 2): (False, ["no_order_id"]), (4, 1): (False, ["corrupt"])}


def test_files_to_send_again(spark, landed):
    got = sorted((r["file_id"], r["problem"], r["corrupt_records"]) for r in accepted.resend_requests(spark, landed).collect())
    assert got == [(2, "corrupt_records", 1), (3, "cut_off", 0), (5, "empty", 0)]


def test_status_periods(spark, landed):
    got = sorted(tuple(r) for r in accepted.order_status_history(spark, landed).collect())
    assert got == [(1, 1, "New", DAY1, DAY2), (1, 2, "Paid", DAY2, DAY3), (1, 3, "New", DAY3, None),
                   (2, 1, "New", DAY1, None)]


def test_customers_of_current_orders(spark, landed):
    assert [tuple(r) for r in accepted.normalized_order_model(spark, landed).collect()] == [
        ("C1", "Cy", None, date(2020, 2, 3), 1, 3)]


def test_current_orders_and_their_values(spark, landed):
    assert sorted(tuple(r)[:4] for r in orders.latest_order_version(spark, landed).collect()) == [
        (1, 3, 1, "New"), (2, 1, 2, "New")]
    assert sorted(tuple(r) for r in orders.filter_required(spark, landed).collect()) == [
        (1, 1, "1", "C1"), (2, 1, "1", "C1"), (2, 2, "1", "C1"), (3, 1, "1", "C1"), (3, 2, "x", "C1")]
    assert [tuple(r) for r in orders.duplicate_order_ids(spark, landed).collect()] == [(1, 4, 3, 3)]


def test_one_record_and_both_ends_of_each_order(spark, landed):
    kept = orders.drop_duplicate_orders(spark, landed).collect()
    assert sorted(r["order_id"] for r in kept) == [1, 2]
    assert sorted(tuple(r) for r in orders.first_last_status(spark, landed).collect()) == [
        (1, "New", "New", 4), (2, "New", "New", 1)]


def test_items_per_order(spark, landed):
    top = [(r["order_id"], r["item_count"]) for r in orders.top_orders_by_items(spark, landed, k=2).collect()]
    assert top == [(1, 3), (1, 2)]
    carried = orders.business_key_carry(spark, landed)
    assert carried.count() == 9


def test_items_against_the_catalog(spark, landed):
    spark.createDataFrame([("b", "Books", 1, True)], "sku string, category string, list_price int, active boolean") \
        .write.parquet(f"{landed}/product_catalog.parquet")
    assert [tuple(r) for r in orders.orphan_item_skus(spark, landed).collect()] == [("a", 9, 6)]
    assert orders.broadcast_enrich(spark, landed).isEmpty()


def test_filters_and_corrupt_records(spark, landed):
    assert orders.filter_not_cancelled(spark, landed).count() == 6
    corrupt = {(r["file_id"], r["ordinal"]) for r in records.order_corrupt_records(spark, landed).collect()}
    assert corrupt == {(2, 3), (4, 1)}
    assert sorted(r["chunk_id"] for r in records.chunk_by_size(spark, landed, target_bytes=250).collect())[-1] > 1
    largest = records.largest_records(spark, landed).collect()
    assert (largest[0]["file_id"], largest[0]["ordinal"]) == (3, 1)


def test_automatic_tables_follow_the_data(spark, landed):
    assert ingest.auto_main_table(spark, landed).count() == 6
    children = {r["table_name"]: r["row_count"] for r in ingest.auto_child_structs(spark, landed).collect()}
    scalars = [n for n in children if n != "OrderItems_Item_table"]
    assert not scalars and children["OrderItems_Item_table"] == 9
