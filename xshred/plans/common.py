"""Shared building blocks of the jobs: load landed feeds, split and parse them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xshred.functions import schemas
from xshred.operators import parse as parsing
from xshred.operators.splitter import SplitResult, split_records


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A landed or reference table stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def feed_split(spark: SparkSession, base: str, feed: str, **options) -> SplitResult:
    """Split every landed file of ``feed`` into its records."""
    landed, row_tag, _ddl = schemas.FEEDS[feed]
    return split_records(table(spark, base, landed), row_tag, **options)


def feed_schema(feed: str):
    return schemas.parse_ddl(schemas.FEEDS[feed][2])


def parsed(split: SplitResult, feed: str, paths: list[str] | None = None,
           good_only: bool = True) -> DataFrame:
    """Records of ``split`` with the parsed record as struct column ``rec``.

    With ``paths`` only those dotted paths are parsed.  Corrupt records are
    dropped unless ``good_only`` is False, in which case their ``rec`` is NULL.
    """
    records = split.good() if good_only else split.records
    return parsing.parse(records, schemas.FEEDS[feed][2], paths=paths)


def rec(path: str):
    """Column of a dotted path inside the parsed record ``rec``."""
    return parsing.field("rec", path)


def mapping_body(spark: SparkSession, base: str, name: str) -> str:
    """JSON body of the named mapping in ``shred_mappings``."""
    rows = table(spark, base, "shred_mappings").filter(F.col("name") == name).select("body").take(2)
    if len(rows) != 1:
        raise KeyError(f"mapping {name!r} not found exactly once")
    return rows[0][0]
