"""Transaction, patient and order jobs over made-up documents with hand-written results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from xshred.operators import keys
from xshred.plans import feeds, ingest, orders, records

FILE = "file_id long, path string, sender string, landed_at timestamp, body string"


def txn(key, time, amount, kind="debit", tags=""):
    return (f'<Transaction TransactionID="{key}" Timestamp="{time}"><Amount Currency="EUR">{amount}</Amount>'
            f"<TransactionType>{kind}</TransactionType>{tags}</Transaction>")


DOCUMENTS = {
    "txn_files": "<T>" + txn("a", "2026-01-01T23:30:00-01:00", "1.50", tags="<Tags><Tag>x</Tag><Tag/></Tags>")
                 + txn("a", "2026-01-05T00:00:00Z", "9") + txn("", "2026-01-02T01:00:00Z", "?", "DEBIT") + "</T>",
    "patient_files": '<P><Patient PatientID="p"><Visits><Visit VisitID="1" VisitDate="2026-01-03"><Diagnosis Code="A">flu</Diagnosis>'
                     '<Prescriptions><Prescription DrugName="d"/><Prescription DrugName="e"/></Prescriptions></Visit>'
                     '<Visit VisitID="2" VisitDate="2025-01-03"/></Visits></Patient><Patient PatientID="q"/></P>',
    "record_files": '<R><Record ID="1"><Name> n </Name><Value>x</Value></Record><Record></R>',
    "order_files": '<O><Order OrderID="1" OrderDate="2025-12-30" Status=""><Customer CustomerID="c"/><Payment Amount="$2.50" Verified="true"/>'
                   '<OrderItems><Item ItemID="s" Quantity="3" UnitPrice="1.10" /></OrderItems><Tags><Tag>Gift </Tag><Tag>gift</Tag></Tags></Order>'
                   '<Order OrderID="2" OrderDate="2025-12-30" Status="Cancelled"><Customer CustomerID="c"/>'
                   '<RelatedOrders><Order OrderID="1" Relation="reorder"/><Order OrderID="7"/></RelatedOrders></Order></O>',
}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    for name, body in DOCUMENTS.items():
        spark.createDataFrame([(1, f"/{name}.xml", "s", datetime(2026, 2, 1), body)], FILE).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([("s", "Toys")], "sku string, category string").write.parquet(f"{folder}/product_catalog.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_transactions(spark, base):
    assert rows(feeds.txn_daily_totals(spark, base)) == [
        (date(2026, 1, 2), "EUR", "DEBIT", 2, Decimal("1.50"), 1)]
    assert rows(feeds.txn_tags(spark, base)) == [
        (1, 1, "a", 0, "x"), (1, 1, "a", 1, None), (1, 2, "a", None, None), (1, 3, None, None, None)]


def test_patients(spark, base):
    assert rows(feeds.patient_visit_summary(spark, base)) == [
        (1, 1, "p", 2, 2, date(2026, 1, 3), "A"), (1, 2, "q", 0, 0, None, None)]
    assert [r[3:5] for r in rows(feeds.patient_visits(spark, base))] == [(0, "1"), (1, "2"), (None, None)]
    assert [r[3:7] for r in rows(feeds.patient_prescriptions(spark, base))] == [
        ("1", 0, 0, "d"), ("1", 0, 1, "e"), ("2", 1, None, None), (None, None, None, None)]


def test_order_summaries(spark, base):
    day = date(2025, 12, 30)
    assert rows(orders.daily_order_summary(spark, base)) == [(day, 2, 1, Decimal("2.50"))]
    assert rows(orders.customer_order_history(spark, base)) == [("c", 2, day, day, Decimal("2.50"), 1)]
    assert rows(orders.category_sales(spark, base)) == [("Toys", 1, 3, Decimal("3.30"))]
    assert rows(orders.tag_counts(spark, base)) == [("gift", 2, 1)]
    assert rows(orders.approx_distinct_customers(spark, base)) == [("s", 1)]


def test_order_references(spark, base):
    assert rows(orders.related_order_refs(spark, base)) == [(1, 2, 1, "reorder", True), (1, 2, 7, None, False)]
    assert rows(orders.reorder_chain_roots(spark, base)) == [(2, 1, 1, True)]


def test_order_values(spark, base):
    assert rows(orders.line_total(spark, base)) == [(1, 1, 0, Decimal("3.30"))]
    assert rows(orders.payment_validity_flag(spark, base)) == [(1, 1, "$2.50", False), (1, 2, None, False)]
    assert rows(orders.fill_defaults(spark, base)) == [(1, 1, "UNKNOWN", "UNKNOWN"), (1, 2, "Cancelled", "UNKNOWN")]
    assert rows(orders.explode_present_tags(spark, base)) == [(1, 1, 0, "Gift"), (1, 1, 1, "gift")]
    assert [r[2] for r in rows(orders.late_orders(spark, base))] == [1, 2]


def test_record_reports(spark, base):
    assert rows(records.corrupt_count(spark, base).filter("corrupt_records > 0").select("corrupt_records")) == [(1,)]
    assert rows(records.chunk_stats(spark, base, n=1).select("records", "chunks", "mean_records_per_chunk")) == [(2, 2, 1.0)]
    stamped = records.audit_columns(spark, base, datetime(2026, 3, 1))
    assert rows(stamped) == [(1, n, "/order_files.xml", datetime(2026, 3, 1)) for n in (1, 2)]
    scalars = ingest.auto_child_scalars(spark, base)
    assert rows(scalars) == [(1, 0, 1, "Gift"), (1, 1, 2, "gift"), (2, None, None, None)]


def test_offsets_follow_key_order_across_groups(spark):
    blocks = [(file_id, piece, 1 + file_id % 3) for file_id in (-5, 3, 1023, 1024, 9_000_000_000) for piece in (0, 1)]
    expected, total = {}, 0
    for file_id, piece, n in blocks:
        expected[file_id, piece] = total
        total += n
    for kind in ("long", "string"):
        df = spark.createDataFrame(blocks, "f long, piece long, n long")
        if kind == "string":  # ids of the same order as text
            df = df.withColumn("f", F.lpad((F.col("f") + 5).cast("string"), 12, "0"))
        got = [r["before"] for r in keys.offsets(df, ("f", "piece"), "n", "before").orderBy("f", "piece").collect()]
        assert got == list(expected.values())
