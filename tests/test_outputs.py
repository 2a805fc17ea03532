"""Written tables and their reports, on a few made-up orders."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from xshred.plans import ingest

ORDERS = {
    1: '<Order OrderID="5" Status="New"><Customer CustomerID="C1"/><OrderItems><Item ItemID="a"/><Item ItemID="b"/></OrderItems></Order>'
       '<Order OrderID="6" Status="Sent"/><Order OrderID="7"><Tags></Order>',
    2: '<Order OrderID="8" Status="New"><OrderItems><Item ItemID="c"/></OrderItems><Tags><Tag>x</Tag></Tags></Order>',
}


@pytest.fixture(scope="module")
def base(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    landed = datetime.datetime(2026, 1, 5)
    rows = [(i, f"/{i}", "s", landed, f"<Orders>{xml}</Orders>") for i, xml in ORDERS.items()]
    spark.createDataFrame(rows, "file_id long, path string, sender string, landed_at timestamp, body string").write.parquet(f"{folder}/order_files.parquet")
    records = [(i, f"/{i}", "s", landed, f'<Records><Record ID="{i}"><Name>n</Name><Value>{i}</Value></Record></Records>') for i in range(9)]
    spark.createDataFrame(records, "file_id long, path string, sender string, landed_at timestamp, body string").write.parquet(f"{folder}/record_files.parquet")
    spark.read.parquet(f"{small}/shred_mappings.parquet").write.parquet(f"{folder}/shred_mappings.parquet")
    return folder


def test_preview_and_nulls_of_the_header(spark, base):
    rows = [tuple(r) for r in ingest.preview_rows(spark, base, 2).collect()]
    assert rows == [(1, "5", "New", "C1"), (2, "6", "Sent", None)]
    profile = {r["column_name"]: tuple(r)[1:] for r in ingest.null_profile(spark, base).collect()}
    assert profile["order_id"] == (3, 3, 0) and profile["customer_id"] == (3, 1, 2)


def test_written_header_is_queried_by_path(spark, base, tmp_path):
    out = str(tmp_path / "it`s here")
    assert sorted(map(tuple, ingest.order_table_query(spark, base, out).collect())) == [("New", 2), ("Sent", 1)]


def test_file_counts_and_row_caps(spark, base, tmp_path):
    assert tuple(ingest.write_partition_count(spark, base, 2, out_dir=str(tmp_path / "a")).first()) == ("order_line", 4, 2)
    assert tuple(ingest.write_partition_count(spark, base, 2, automatic=True, out_dir=str(tmp_path / "b")).first()) == ("order_line", 4, 1)
    capped = ingest.write_max_records(spark, base, 1, str(tmp_path / "c")).collect()
    assert [r["rows"] for r in capped] == [1] * 4 and len({r["file_name"] for r in capped}) == 4


def test_small_files_are_compacted(spark, base, tmp_path):
    assert tuple(ingest.compact_record_files(spark, base, 2, str(tmp_path / "r")).first()) == (9, 2, 9, 9, True)


def test_inventory_matches_the_files(spark, base, tmp_path):
    out = str(tmp_path / "t")
    for row in ingest.output_inventory(spark, base, out).collect():
        files = [f for f in os.listdir(f"{out}/{row['table_name']}") if f.endswith(".parquet")]
        assert row["rows"] == {"order_header": 3, "order_line": 4, "order_tag": 3}[row["table_name"]]
        assert 0 < row["files"] <= len(files)
        assert row["bytes"] <= sum(os.path.getsize(f"{out}/{row['table_name']}/{f}") for f in files)


def test_derived_tables_without_repeated_elements(spark, base, tmp_path):
    assert [r[2] for r in ingest.auto_child_structs(spark, base).collect()] == [4]
    assert [r["value"] for r in ingest.auto_child_scalars(spark, base).orderBy(F.col("value").desc_nulls_last()).collect()] == ["x", None, None]
    plain = spark.read.parquet(f"{base}/order_files.parquet").withColumn("body", F.lit('<Orders><Order OrderID="1"/></Orders>'))
    plain.write.parquet(f"{tmp_path}/order_files.parquet")
    assert ingest.auto_child_structs(spark, str(tmp_path)).count() == 0
    assert [r["value"] for r in ingest.auto_child_scalars(spark, str(tmp_path)).collect()] == [None, None]
