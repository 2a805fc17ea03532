"""Jobs over split records: chunking, sizes, well-formedness, ids, corrupt rows.

Each job takes the folder of landed tables and returns a DataFrame; the
record definition is the splitter's (outermost row elements, outside
comments and CDATA, cut at the next record when an end tag is missing).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xshred.functions import schemas, values
from xshred.operators import parse as parsing
from xshred.operators.documents import document_report
from xshred.operators.normalize import canonical_xml
from xshred.plans.common import feed_split, parsed, rec
from xshred.session import run_timestamp

XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>\n'


def chunk_by_count(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    """Chunk number of every order record: runs of ``n`` consecutive records."""
    split = feed_split(spark, base, "orders")
    return split.records.select(
        "file_id", "ordinal", (F.floor((F.col("ordinal") - 1) / n) + 1).cast("int").alias("chunk_id"))


def chunk_by_size(spark: SparkSession, base: str, target_bytes: int = 52_428_800) -> DataFrame:
    """Chunk number aiming at ``target_bytes``: bytes of earlier records div target."""
    split = feed_split(spark, base, "orders")
    return split.records.select(
        "file_id", "ordinal",
        (F.floor(F.col("bytes_before") / target_bytes) + 1).cast("int").alias("chunk_id"))


def chunk_stats(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    """Per order file: records, chunks of ``n``, mean records per chunk and largest chunk.

    A chunk file is the XML declaration, the root start tag, its records one
    per line and the root end tag; its size is estimated from those parts.
    """
    split = feed_split(spark, base, "orders")
    envelope = (
        F.lit(len(XML_DECLARATION.encode()))
        + F.octet_length(F.concat(F.lit("<"), F.col("root_name"), F.lit(">\n")))
        + F.coalesce(F.aggregate(
            F.map_entries("root_attrs"), F.lit(0),
            lambda acc, e: acc + F.octet_length(e["key"]) + F.octet_length(e["value"]) + 4), F.lit(0))
        + F.octet_length(F.concat(F.lit("</"), F.col("root_name"), F.lit(">\n")))
    )
    chunks = split.records.groupBy(
        "file_id", (F.floor((F.col("ordinal") - 1) / n) + 1).alias("chunk_id")
    ).agg((F.sum("record_bytes") + F.count("*")).alias("payload"))
    largest = chunks.groupBy("file_id").agg(F.max("payload").alias("payload"))
    files = split.files.join(largest, "file_id", "left")
    chunk_count = F.ceil(F.col("records") / n).cast("int")
    return files.select(
        "file_id",
        F.col("records").cast("int").alias("records"),
        chunk_count.alias("chunks"),
        F.when(F.col("records") > 0, F.col("records") / chunk_count).alias("mean_records_per_chunk"),
        F.when(F.col("payload").isNotNull(), F.col("payload") + envelope).cast("long")
        .alias("largest_chunk_bytes"),
    )


def largest_records(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` largest order records by UTF-8 size, with their item counts.

    The top ``k`` are chosen first; only they are parsed to count items.
    """
    split = feed_split(spark, base, "orders")
    top = split.records.orderBy(F.col("record_bytes").desc(), "file_id", "ordinal").limit(k)
    withrec = parsing.parse(top, schemas.ORDER_DDL, paths=["OrderItems.Item"])
    return withrec.select(
        "file_id", "ordinal", "record_bytes",
        values.count_of(rec("OrderItems.Item")).cast("int").alias("item_count"),
    ).withColumn("item_count", F.greatest("item_count", F.lit(0)))


def wellformed_report(spark: SparkSession, base: str) -> DataFrame:
    """Per order file: records, corrupt records, root closed, whole document well-formed."""
    split = feed_split(spark, base, "orders")
    return document_report(split.files).select(
        "file_id",
        F.col("records").cast("int").alias("records"),
        F.col("corrupt_records").cast("int").alias("corrupt_records"),
        "root_closed",
        "wellformed",
    )


def audit_columns(spark: SparkSession, base: str, run_ts: datetime | None = None) -> DataFrame:
    """Every order record stamped with the run time and its file's path."""
    ts = run_ts or run_timestamp()
    split = feed_split(spark, base, "orders")
    return split.records.select(
        "file_id", "ordinal", F.col("path").alias("source_file"),
        F.lit(ts).cast("timestamp").alias("ingestion_timestamp"))


def record_ids(spark: SparkSession, base: str) -> DataFrame:
    """Dense ids 1.. over good order records in (file, position) order."""
    split = feed_split(spark, base, "orders")
    return split.good().select("file_id", "ordinal", "record_id")


def order_record_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every order record with its position, order id and whether it is corrupt."""
    split = feed_split(spark, base, "orders")
    df = parsed(split, "orders", ["_OrderID"], good_only=False)
    return df.select("file_id", "ordinal", values.as_bigint(rec("_OrderID")).alias("order_id"),
                     "is_corrupt")


def split_order_records(spark: SparkSession, base: str) -> DataFrame:
    """Every order record's exact source text and position."""
    split = feed_split(spark, base, "orders")
    return split.records.select("file_id", "ordinal", "record_xml")


def order_corrupt_records(spark: SparkSession, base: str) -> DataFrame:
    """Each corrupt order record once, with its file, position and raw text."""
    split = feed_split(spark, base, "orders")
    return split.records.filter("is_corrupt").select(
        "file_id", "ordinal", F.col("path").alias("source_file"),
        F.col("record_xml").alias("corrupt_record"))


def order_drop_malformed(spark: SparkSession, base: str) -> DataFrame:
    """Good order records only, with their order id; malformed ones are dropped."""
    split = feed_split(spark, base, "orders")
    df = parsed(split, "orders", ["_OrderID"])
    return df.select("file_id", "ordinal", values.as_bigint(rec("_OrderID")).alias("order_id"))


def root_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Each order file's root element name and decoded attributes."""
    split = feed_split(spark, base, "orders")
    return split.files.filter(F.col("root_name").isNotNull()).select(
        "file_id", "root_name",
        F.coalesce("root_attrs", F.create_map().cast("map<string,string>")).alias("root_attrs"))


def corrupt_count(spark: SparkSession, base: str) -> DataFrame:
    """Records and corrupt records of every landed feed, with a warning flag."""
    parts = []
    for feed in ("orders", "transactions", "patients", "records"):
        files = feed_split(spark, base, feed).files
        parts.append(files.agg(
            F.lit(feed).alias("feed"),
            F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"),
            F.coalesce(F.sum("corrupt_records"), F.lit(0)).cast("long").alias("corrupt_records"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("warn", F.col("corrupt_records") > 0)


def record_size_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of record size per sender, and the exact maximum.

    ``percentile_approx`` keeps a bounded sketch per sender; rank error is
    at most 1/``accuracy`` of the sender's record count.
    """
    split = feed_split(spark, base, "orders")
    q = F.percentile_approx("record_bytes", [0.5, 0.9, 0.99], accuracy)
    return split.records.groupBy("sender").agg(q.alias("q"), F.max("record_bytes").alias("max_bytes")) \
        .select("sender", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
                F.col("q")[2].cast("long").alias("p99"), F.col("max_bytes").cast("long"))


def normalize_order_records(spark: SparkSession, base: str) -> DataFrame:
    """Each good order record rewritten in canonical XML form."""
    split = feed_split(spark, base, "orders")
    return split.good().select("file_id", "ordinal", canonical_xml("record_xml").alias("xml"))
