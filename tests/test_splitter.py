"""The Spark splitter: exact, independent of piece size, and in agreement with a full parse."""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from xshred.operators import splitter
from xshred.operators.documents import document_report
from xshred.operators.splitter import split_records

# Made-up landed documents covering odd shapes: BOM, comments holding row-tag
# text, CDATA, a wrapper element, a self-closing record, a nested record of
# the same name, a missing end tag, a truncated file and a zero-byte file.
DOCS = [
    (1, '﻿<?xml version="1.0"?>\n<Orders a="1">\n<!-- <Order ID="0">x</Order> -->\n'
        '<Order ID="1"><Notes><![CDATA[</Order>]]></Notes></Order>\n<Order ID="2"/>\n</Orders>\n'),
    (2, '<Orders>\r\n<Batch>\r\n<Order ID="3"><RelatedOrders><Order ID="1"/></RelatedOrders></Order>\r\n'
        '<Order ID="4"><Tags/>\r\n<Order ID="5">ok</Order>\r\n</Batch>\r\n</Orders>'),
    (3, '<Orders><Order ID="6">a</Order><Order ID="7"><Tags>'),
    (4, ''),
    (5, '<Orders><Order ID="8">x &amp; y</Order></Orders><!-- trailing -->'),
]


@pytest.fixture(scope="module")
def odd_files(spark):
    ts = datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(i, f"/landing/x/{i}.xml", "s", ts, body) for i, body in DOCS],
        "file_id bigint, path string, sender string, landed_at timestamp, body string")


def collect(split):
    return sorted(tuple(r) for r in split.records.select(
        "file_id", "ordinal", "record_xml", "is_corrupt", "bytes_before", "good_ordinal", "record_id").collect())


def test_odd_documents(spark, odd_files):
    split = split_records(odd_files, "Order")
    rows = collect(split)
    assert [(r[0], r[1], r[3]) for r in rows] == [
        (1, 1, False), (1, 2, False), (2, 1, False), (2, 2, True), (2, 3, False),
        (3, 1, False), (3, 2, True), (5, 1, False)]
    assert [r[6] for r in rows if not r[3]] == [1, 2, 3, 4, 5, 6]
    files = {r["file_id"]: r for r in document_report(split.files).collect()}
    assert set(files) == {1, 2, 3, 4, 5}
    assert files[1]["wellformed"] and files[1]["root_closed"]
    assert files[1]["root_attrs"] == {"a": "1"}
    assert not files[2]["wellformed"] and files[2]["root_closed"]
    assert not files[3]["wellformed"] and not files[3]["root_closed"]
    assert files[4]["records"] == 0 and not files[4]["wellformed"] and files[4]["root_name"] is None
    assert files[5]["wellformed"] and files[5]["root_closed"] and not files[5]["ends_with_root"]


def test_piece_size_does_not_change_results(spark, odd_files, medium):
    landed = spark.read.parquet(os.path.join(medium, "order_files.parquet")).union(
        odd_files.withColumn("file_id", F.col("file_id") + 9_000_000_000))
    whole = collect(split_records(landed, "Order", piece_chars=1 << 40))
    for size in (40_000, 900):
        assert collect(split_records(landed, "Order", piece_chars=size)) == whole


def test_agrees_with_full_parse_of_wellformed_files(spark, medium):
    landed = spark.read.parquet(os.path.join(medium, "order_files.parquet"))
    split = split_records(landed, "Order", piece_chars=50_000)
    good_files = {r["file_id"] for r in document_report(split.files).filter("wellformed").collect()}
    assert good_files
    ours: dict[int, list[str]] = {}
    for r in split.records.filter(F.col("file_id").isin(list(good_files))).orderBy("file_id", "ordinal").collect():
        ours.setdefault(r["file_id"], []).append(ET.fromstring(r["record_xml"]).get("OrderID"))
    for r in landed.collect():
        if r["file_id"] not in good_files:
            continue
        root = ET.fromstring(r["body"].encode("utf-8"))
        expected = []

        def walk(el, inside):
            for child in el:
                tag = child.tag.split("}")[-1]
                if tag == "Order" and not inside:
                    expected.append(child.get("OrderID"))
                    walk(child, True)
                else:
                    walk(child, inside)

        walk(root, False)
        assert ours.get(r["file_id"], []) == expected


def test_numbering_costs_nothing_where_it_is_not_read(spark, odd_files):
    split = split_records(odd_files, "Order")
    plans = [split.good().select(*cols)._jdf.queryExecution().optimizedPlan().toString()
             for cols in (("file_id", "ordinal"), ("file_id", "record_id"))]
    assert ["Aggregate" in plan for plan in plans] == [False, True]
    split.unpersist()


def test_text_in_one_of_many_partitions_is_dealt_to_many_tasks(spark):
    docs = spark.range(40).coalesce(1).select(
        F.col("id").alias("file_id"), F.format_string("<Orders><Order ID=\"%d\"/></Orders>", "id").alias("body"))
    empty = spark.range(8).repartition(8).filter("id < 0").select(F.col("id").alias("file_id"), F.lit("").alias("body"))
    split = split_records(docs.union(empty), "Order")
    scanned = split.held[0].filter("is_record")
    assert scanned.count() == 40
    assert scanned.select(F.spark_partition_id()).distinct().count() > 4
    split.unpersist()


def test_more_text_goes_to_more_tasks(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "x" * 1000) for i in range(200)], "file_id long, body string")
    few = splitter.dealt(docs, "body", "file_id").rdd.getNumPartitions()
    monkeypatch.setattr(splitter, "_TASK_BYTES", 2000)
    assert few < splitter.dealt(docs, "body", "file_id").rdd.getNumPartitions() == 100


def test_places_join_without_a_shuffle_of_the_text(spark, capsys):
    docs = spark.createDataFrame([(i, "<Rs><R>a</R><R>b</R></Rs>") for i in range(20)], "file_id long, body string")
    split = split_records(docs, "R")
    split.records.select("ordinal", "record_id", "record_xml").explain()
    plan = capsys.readouterr().out.split("InMemoryRelation")[0]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    split.unpersist()
