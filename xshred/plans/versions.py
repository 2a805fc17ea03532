"""Publish loads as versions: readers see all tables of a load at once, or none of them.

A load writes its tables to a folder that nobody reads yet.  One line in the list of
versions then makes them all visible, so a load that fails midway changes nothing.  A
version can build on the one before it: it lists that one's folders and its own, and
nothing is written twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from xshred.operators.splitter import split_records
from xshred.plans.common import table
from xshred.plans.ingest import mapped_tables, write_tables
from xshred.session import new_output_dir, run_timestamp

VERSION = "version string, published_at timestamp, folders array<string>, tables map<string, bigint>"


def versions(spark: SparkSession, root: str) -> list[Row]:
    """All published versions below ``root``, oldest first, with the total rows of each table.

    If a version was published twice at the same time, the first one counts.
    """
    try:
        rows = spark.read.schema(VERSION).json(f"{root}/published").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    first: dict[str, Row] = {}
    for row in sorted(rows, key=lambda r: (r["published_at"], r["folders"])):
        first.setdefault(row["version"], row)
    return list(first.values())


def publish(spark: SparkSession, root: str, version: str, load: Callable[[str, Row | None], dict[str, int]]) -> None:
    """Publish what ``load`` writes, together with the latest version's tables, as ``version``.

    ``load`` gets a new folder and the latest version, if there is one; it writes one
    folder per table and returns their rows.  A version that is already published stays
    as it is, and ``load`` doesn't run.
    """
    before = versions(spark, root)
    if any(v["version"] == version for v in before):
        return
    latest = before[-1] if before else None
    folder = f"loads/{version}-{uuid.uuid4().hex[:8]}"
    rows = load(f"{root}/{folder}", latest)
    totals = dict(latest["tables"]) if latest else {}
    for name, count in rows.items():
        totals[name] = totals.get(name, 0) + count
    folders = [*(latest["folders"] if latest else []), folder]
    # a single file, which appears under its name only when it is whole
    spark.createDataFrame([(version, run_timestamp(), folders, totals)], VERSION).coalesce(1).write.mode("append").json(f"{root}/published")


def read_version(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """Table ``name`` as of ``version``, by default the latest one."""
    found = [v for v in versions(spark, root) if version in (None, v["version"])]
    if not found:
        raise KeyError(f"no version {version or ''} below {root}")
    return spark.read.parquet(*[f"{root}/{folder}/{name}" for folder in found[-1]["folders"]])


def order_load(spark: SparkSession, base: str, landed: DataFrame, mapping: str = "orders_v1") -> Callable[[str, Row | None], dict[str, int]]:
    """A load of the order files ``landed``; record ids go on where the latest version ends."""

    def load(folder: str, latest: Row | None) -> dict[str, int]:
        split = split_records(landed, "Order")
        earlier = latest["tables"]["order_header"] if latest else 0
        later = replace(split, records=split.records.withColumn("record_id", F.col("record_id") + F.lit(earlier)))
        built = mapped_tables(spark, base, "orders", mapping, split=later)
        built.parsed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return write_tables(built, folder)
        finally:
            built.parsed.unpersist()
            split.unpersist()

    return load


def versioned_order_tables(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Publish one version of the order tables per month in which files landed; rows of each table and version.

    A version holds the orders of all files landed up to the end of its month.
    """
    out = out_dir or new_output_dir(spark, "order_versions")
    landed = table(spark, base, "order_files").withColumn("month", F.date_format("landed_at", "yyyy-MM"))
    # sorted by month once, so that a month's load doesn't read the text of all others
    by_month = new_output_dir(spark, "landed_by_month")
    landed.hint("rebalance", "month").write.partitionBy("month").parquet(by_month)
    for month in sorted(r["month"] for r in landed.select("month").distinct().collect()):
        files = spark.read.schema(landed.schema).parquet(by_month).filter(F.col("month") == month).drop("month")
        publish(spark, out, month, order_load(spark, base, files))
    rows = [(v["version"], name, read_version(spark, out, name, v["version"]).count())
            for v in versions(spark, out) for name in ("order_header", "order_line", "order_tag")]
    return spark.createDataFrame(rows, "version string, table_name string, row_count bigint")
