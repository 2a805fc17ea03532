"""What loading costs for each sender, measured on the sender's own files."""

from __future__ import annotations

import re
import time
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xshred.operators.splitter import split_records
from xshred.plans.common import table
from xshred.plans.ingest import CORRUPT_TABLE, mapped_tables, write_tables
from xshred.session import new_output_dir, run_timestamp, work_dir

FIGURES = "run_at timestamp, sender string, records long, megabytes double, seconds double"


def _part(sender: str | None) -> str:
    """The sender's folder within a table, named as Spark names partitions."""
    if not sender:
        return "sender=__HIVE_DEFAULT_PARTITION__"
    return "sender=" + re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", sender)


def load_by_sender(spark: SparkSession, base: str, landed: DataFrame, out: str, history: str,
                   mapping: str = "orders_v1") -> DataFrame:
    """Load the order files ``landed`` one sender after the other, and time each load.

    The tables lie below ``out``, one partition per sender, with ids that are unique over
    all of them.  Loads don't overlap, so each has the whole cluster and its elapsed
    seconds can be compared.  The run's figures are added to the Parquet table
    ``history``, under its run time, and returned.  A sender whose files are empty has 0
    records and megabytes; no files give no rows.
    """
    run_at = run_timestamp()
    # kept apart by sender, so that no load reads the files of others
    sorted_out = new_output_dir(spark, "landed_by_sender")
    landed.withColumn("load", F.xxhash64("sender")).hint("rebalance", "load").write.partitionBy("load").parquet(sorted_out)
    landed = spark.read.schema(landed.schema.add("load", "long")).parquet(sorted_out)
    volumes = landed.groupBy("sender").agg((F.sum(F.octet_length("body")) / 1_000_000).alias("megabytes"), F.first("load").alias("load"))
    figures, loaded = [], 0
    for sender, megabytes, load in sorted(volumes.collect(), key=lambda r: (r[0] is None, r[0])):
        start = time.monotonic()
        split = split_records(landed.filter((F.col("load") == load) & F.col("sender").eqNullSafe(F.lit(sender))), "Order")
        numbered = replace(split, records=split.records.withColumn("record_id", F.col("record_id") + F.lit(loaded)))
        built = mapped_tables(spark, base, "orders", mapping, run_at, numbered)
        built.parsed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = write_tables(built, out, part=_part(sender))
        finally:
            built.parsed.unpersist()
            split.unpersist()
        good = rows["order_header"]
        loaded += good
        figures.append((run_at, sender, good + rows[CORRUPT_TABLE], megabytes, time.monotonic() - start))
    run = spark.createDataFrame(figures, FIGURES)
    run.coalesce(1).write.mode("append").parquet(history)
    return run


def ingestion_throughput(spark: SparkSession, base: str, out_dir: str | None = None, history: str | None = None) -> DataFrame:
    """Records and megabytes a second of the mapped order load, per sender.

    Figures of all runs stay in ``history``, by default a table in the work folder.
    """
    run = load_by_sender(spark, base, table(spark, base, "order_files"), out_dir or new_output_dir(spark, "orders_by_sender"),
                         history or f"{work_dir(spark)}/ingestion_throughput")
    return run.select("sender", "records", "megabytes", "seconds", (F.col("records") / F.col("seconds")).alias("records_per_second"),
                      (F.col("megabytes") / F.col("seconds")).alias("mb_per_second"))
