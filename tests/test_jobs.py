"""Jobs on the landed tables, checked by round trips, invariants and brute force."""

from __future__ import annotations

import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from xshred.functions import values
from xshred.plans import ingest, orders, records
from xshred.plans.common import feed_split, parsed, rec


def counts(df):
    return {r[0]: r[1] for r in df.collect()}


def test_written_tables_read_back_equal(spark, small):
    assert all(r["matches"] for r in ingest.write_order_tables(spark, small, codec="gzip").collect())


def test_latest_version_matches_brute_force(spark, medium):
    split = feed_split(spark, medium, "orders")
    files = {r["file_id"]: r for r in split.files.collect()}
    latest_of_path = {}
    for fid, f in files.items():
        key = (f["landed_at"], fid)
        if f["path"] not in latest_of_path or key > latest_of_path[f["path"]][0]:
            latest_of_path[f["path"]] = (key, fid)
    current = {v[1] for v in latest_of_path.values()}
    best = {}
    for r in split.good().collect():
        if r["file_id"] not in current:
            continue
        raw = (ET.fromstring(r["record_xml"]).get("OrderID") or "").strip()
        if not raw.lstrip("+-").isdigit():
            continue
        key = (r["landed_at"], r["file_id"], r["ordinal"])
        oid = int(raw)
        if oid not in best or key > best[oid]:
            best[oid] = key
    got = {r["order_id"]: (r["landed_at"], r["file_id"], r["ordinal"])
           for r in orders.latest_order_version(spark, medium).collect()}
    assert got == best


def test_chunk_ids_and_dense_keys(spark, small):
    chunks = records.chunk_by_count(spark, small, n=7).collect()
    assert all(r["chunk_id"] == (r["ordinal"] - 1) // 7 + 1 for r in chunks)
    keys = orders.child_keys(spark, small).filter(F.col("child_id").isNotNull())
    ids = sorted(r["child_id"] for r in keys.collect())
    assert ids == list(range(1, len(ids) + 1))
    ordered = [r["child_id"] for r in keys.orderBy("parent_id", "pos").collect()]
    assert ordered == ids


def test_salted_counts_equal_plain_counts(spark, medium):
    salted = {r["customer_id"]: (r["orders"], r["distinct_order_ids"])
              for r in orders.salted_customer_counts(spark, medium).collect()}
    split = feed_split(spark, medium, "orders")
    df = parsed(split, "orders", ["_OrderID", "Customer._CustomerID"]).select(
        values.tidy(rec("Customer._CustomerID")).alias("c"), values.tidy(rec("_OrderID")).alias("o"))
    expected = {r["c"]: (r["n"], r["d"]) for r in df.groupBy("c").agg(
        F.count("*").alias("n"), F.count_distinct("o").alias("d")).collect()}
    assert salted == expected


def test_mapping_validation_reports_each_rule(spark, small):
    got = {r["name"]: r["error"] for r in ingest.mapping_validation(spark, small).collect()}
    assert got["orders_v1"] is None and got["patients_v1"] is None
    assert got["orders_bad_not_list"] == "not_list"
    assert got["orders_bad_siblings"] == "sibling_arrays"
    assert got["orders_bad_duplicate_column"] == "duplicate_column"
    assert got["orders_bad_unknown_path"] == "unknown_path"


def test_redelivered_files_match_sql(spark, data_dir):
    import duckdb

    base = f"{data_dir}/sf0.1"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_files AS SELECT * FROM '{base}/order_files.parquet'")
    expected = sorted((r[0], r[1], r[4], r[5]) for r in con.execute(orders.REDELIVERED_FILES_SQL).fetchall())
    got = sorted((r["path"], r["deliveries"], r["identical"], r["latest_file_id"])
                 for r in orders.redelivered_files(spark, base).collect())
    assert got == expected and len(got) > 0


def test_scorecard_totals_agree_with_record_jobs(spark, medium):
    card = orders.sender_quality_scorecard(spark, medium).collect()
    ids = records.order_drop_malformed(spark, medium).filter(F.col("order_id").isNotNull())
    assert sum(r["repeated_records"] for r in card) == ids.count() - ids.select("order_id").distinct().count()
    assert sum(r["records"] for r in card) == records.split_order_records(spark, medium).count()
    assert sum(r["late_records"] for r in card) == orders.late_orders(spark, medium).count()
