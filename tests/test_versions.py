"""Versions of a load: whole or absent, never changed, readable by name."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from xshred.plans.ingest import mapped_order_ingest
from xshred.plans.versions import order_load, publish, read_version, versioned_order_tables, versions

MAPPING = """{"order_header": [{"column": "id", "source": "record_id"}, {"column": "number", "source": "_OrderID"}],
              "order_tag": [{"column": "parent_id", "source": "record_id"}, {"column": "tag", "source": "Tags.Tag"}]}"""


def saved(spark, rows):
    def load(folder, latest):
        for name, numbers in rows.items():
            spark.createDataFrame([(n,) for n in numbers], "n int").write.parquet(f"{folder}/{name}")
        return {name: len(numbers) for name, numbers in rows.items()}

    return load


def numbers(spark, root, name, version=None):
    return sorted(r["n"] for r in read_version(spark, root, name, version).collect())


def test_versions_appear_whole_and_stay(spark, tmp_path):
    root = str(tmp_path / "tables")
    assert versions(spark, root) == []
    publish(spark, root, "a", saved(spark, {"x": [1, 2], "y": []}))

    def failing(folder, latest):
        saved(spark, {"x": [7]})(folder, latest)
        raise OSError("made-up failure at the second table")

    with pytest.raises(OSError, match="made-up"):
        publish(spark, root, "b", failing)
    assert [v["version"] for v in versions(spark, root)] == ["a"] and numbers(spark, root, "x") == [1, 2]
    publish(spark, root, "b", saved(spark, {"x": [3], "y": [4]}))
    publish(spark, root, "b", failing)  # already there, so nothing runs
    assert numbers(spark, root, "x") == [1, 2, 3] and numbers(spark, root, "x", "a") == [1, 2]
    assert versions(spark, root)[-1]["tables"] == {"x": 3, "y": 1}
    with pytest.raises(KeyError):
        read_version(spark, root, "x", "c")


def test_record_ids_go_on_in_the_next_version(spark, tmp_path):
    base, root = str(tmp_path), str(tmp_path / "versions")
    spark.createDataFrame([(1, "orders_v1", "orders", MAPPING)], "mapping_id long, name string, feed string, body string") \
        .write.parquet(f"{base}/shred_mappings.parquet")
    order = '<Order OrderID="{}"><Tags><Tag>a</Tag><Tag>b</Tag></Tags></Order>'
    rows = [(k, f"/{k}", "s", datetime.datetime(2026, month, 5), "<Orders>" + "".join(order.format(10 * k + i) for i in range(3)) + "</Orders>")
            for k, month in ((1, 1), (2, 3), (3, 3))]
    landed = spark.createDataFrame(rows, "file_id long, path string, sender string, landed_at timestamp, body string")
    landed.write.parquet(f"{base}/order_files.parquet")
    for k in (1, 2, 3):
        publish(spark, root, str(k), order_load(spark, base, landed.filter(F.col("file_id") == k)))
    header = read_version(spark, root, "order_header").orderBy("id").collect()
    assert [tuple(r) for r in header] == [(3 * k + i + 1, str(10 * k + 10 + i)) for k in range(3) for i in range(3)]
    tags = read_version(spark, root, "order_tag", "2").groupBy("parent_id").count().orderBy("parent_id").collect()
    assert [tuple(r) for r in tags] == [(i, 2) for i in range(1, 7)]


def test_monthly_versions_hold_all_orders_so_far(spark, small):
    found = versioned_order_tables(spark, small)
    months = spark.read.parquet(f"{small}/order_files.parquet").select(F.date_format("landed_at", "yyyy-MM").alias("m")).distinct().count()
    assert found.count() == 3 * months
    last = {r["table_name"]: r["row_count"] for r in found.orderBy("version").collect()[-3:]}
    assert last == {r["table_name"]: r["row_count"] for r in mapped_order_ingest(spark, small).collect() if r["table_name"] != "corrupt_records"}
