"""Loads of feeds without a declared schema, and written order files, over made-up documents."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from xshred.operators.shred import MappingError
from xshred.operators.splitter import split_records
from xshred.plans import ingest, loads, orders
from xshred.plans.common import table

FILE = "file_id long, path string, sender string, landed_at timestamp, body string"
DAY = datetime(2026, 1, 1)
PARCELS = """<Depot><Parcel No="7"><Box><Thing>a</Thing><Thing>b</Thing></Box><Box/><Weight unit="kg">3</Weight></Parcel>
<Parcel No="8"><Weight> </Weight></Parcel><Parcel><Box></Parcel></Depot>"""
MAPPING = {"parcel": [{"column": "no", "source": "_No", "type": "int"}],
           "thing": [{"column": "no", "source": "_No"}, {"column": "thing", "source": "Box.Thing"}]}
ORDERS = """<?xml version="1.0"?><o:Orders xmlns:o="urn:o" day="1"><Order OrderID="1" OrderDate="2026-01-05"><!-- x --><ShippingAddress><State>01</State></ShippingAddress>
<RelatedOrders><Order OrderID="2"><Order OrderID="9"/></Order></RelatedOrders></Order><Order OrderID="2"><RelatedOrders><Order OrderID="3"/></RelatedOrders></Order>
<Order OrderID="3"><RelatedOrders><Order OrderID="1"/></RelatedOrders></Order><Order OrderID="x"/></o:Orders>"""


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feeds"))
    for name, body in (("parcels", PARCELS), ("order_files", ORDERS), ("reorder_files", "<Orders/>"), ("nothing", "")):
        spark.createDataFrame([(5, f"/{name}.xml", "s", DAY, body)], FILE).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame(
        [(1, "good", "parcels", json.dumps(MAPPING)), (2, "bad", "parcels", '{"t": [{"column": "c", "source": "Nowhere"}]}')],
        "mapping_id long, name string, feed string, body string").write.parquet(f"{folder}/shred_mappings.parquet")
    return folder


def test_new_record_type_needs_no_declaration(spark, base, tmp_path):
    split = split_records(table(spark, base, "parcels"), "Parcel")
    out = str(tmp_path / "auto")
    # two boxes and no box: three rows; two things, and a placeholder for each other box row
    assert loads.load_feed(split, "Parcel", out) == {"main_table": 2, "Box_table": 3, "Box_Thing_table": 4}
    boxes = {r["row_id"]: r["parent_id"] for r in spark.read.parquet(f"{out}/Box_table").collect()}
    things = spark.read.parquet(f"{out}/Box_Thing_table").collect()
    assert boxes == {1: 1, 2: 1, 3: 2}
    assert sorted((r["parent_id"], r["value"] or "") for r in things) == [(1, "a"), (1, "b"), (2, ""), (3, "")]
    assert spark.read.parquet(f"{out}/corrupt_records").count() == 1
    assert loads.load_feed(split, "Parcel", str(tmp_path / "mapped"), MAPPING, files_per_table=1) == {"parcel": 2, "thing": 4}
    with pytest.raises(MappingError):
        loads.load_feed(split, "Parcel", str(tmp_path / "bad"), {"t": [{"column": "c", "source": "Nowhere"}]})
    split.unpersist()


def test_every_mapping_of_every_feed(spark, base):
    rows = loads.configured_feed_load(spark, base, {"parcels": ("parcels", "Parcel")}).collect()
    assert sorted(tuple(r) for r in rows if r["status"] == "ok") == [(1, "parcel", 2, "ok"), (1, "thing", 4, "ok")]
    assert [tuple(r) for r in rows if r["status"] != "ok"] == [(2, None, None, "invalid")]


def test_feed_without_records_has_an_empty_main_table(spark, base):
    rows = loads.auto_feed_ingest(spark, base, {"nothing": "Parcel"}).collect()
    assert [tuple(r) for r in rows] == [("nothing", "main_table", 0, "ok")]


def test_fields_that_no_table_loads(spark, base):
    rows = loads.unmapped_fields(spark, base, {"parcels": ("parcels", "Parcel")}).collect()
    assert sorted(tuple(r) for r in rows) == [(1, "Weight._VALUE", 1, 1), (1, "Weight._unit", 1, 1)]


def test_order_chains_end_at_loops_and_unknown_orders(spark, base):
    assert {r[0]: r[1] for r in orders.nested_order_chains(spark, base).collect()} == {
        1: [2, 9, 3], 2: [3, 1, 9], 3: [1, 2, 9]}


def test_partitions_keep_their_text(spark, base):
    for _ in range(2):
        rows = {tuple(r) for r in orders.partitioned_order_tables(spark, base, "orders_by_month_test").collect()}
        assert rows == {("2026-01", "01", 1), (None, None, 3)}
    spark.sql("DROP TABLE orders_by_month_test")


def test_sampled_schema_of_a_single_file(spark, base):
    assert "_OrderID" in {r["path"] for r in ingest.sampled_schema_inference(spark, base, 0.01).collect()}


def test_schema_of_text_has_the_shape_of_the_typed_one(spark):
    # made-up records: empty, numeric and mixed values, attributes with and without text, repeats
    body = '<Rs><R a="1"><B/><C>2026-01-01</C><D e="2"/></R><R><B>x</B><C>7</C><C/><D e="">1.5</D><E><F> </F></E></R><R/></Rs>'
    split = split_records(spark.createDataFrame([(1, body)], "file_id long, body string"), "R")
    assert ingest.infer_record_schema(split, "R", types=False) == ingest.as_text_schema(ingest.infer_record_schema(split, "R"))
    split.unpersist()
