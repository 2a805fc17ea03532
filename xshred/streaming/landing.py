"""Streaming ingestion of landed files with Structured Streaming.

The source is a folder of Parquet files with the landed-file columns
(``file_id, path, sender, landed_at, body``), read with ``readStream``; the
file source's checkpoint records which files were processed, so a restart
neither loses nor repeats a file.  Each micro-batch is a static DataFrame
handed to ``foreachBatch``, which splits and parses it with the batch
operators and writes its output under a folder named by the batch id with
overwrite mode: a batch replayed after a failure rewrites the same folder,
so sinks stay exactly-once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xshred.functions import values
from xshred.operators.parse import parse
from xshred.operators.splitter import SplitResult, split_records
from xshred.functions import schemas

LANDED_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("sender", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def landed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming DataFrame over the landing folder, oldest files first.

    A Parquet file may hold many landed files.  ``landing_id`` tells deliveries
    apart that share a ``file_id``.
    """
    return (spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir).select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("landing_id")))


def _split_orders(batch: DataFrame) -> SplitResult:
    """Split the order files of a batch, which may hold many; ``landed_id`` is the ``file_id`` they landed with."""
    key = "landing_id" if "landing_id" in batch.columns else "file_id"
    return split_records(batch.withColumn("landed_id", F.col("file_id")), "Order", id_col=key,
                         carry=("landed_id", "path", "landed_at"))


def _batch_path(folder: str, batch_id: int) -> str:
    return f"{folder}/batch_id={batch_id}"


def _run(stream: DataFrame, handler, checkpoint_dir: str) -> None:
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def order_header_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        files_per_batch: int = 1) -> None:
    """Append every landed order file's good records to ``out_dir/order_header``.

    Runs until the files present now are processed (``availableNow``); run
    it again after more files land.  Corrupt records go to
    ``out_dir/corrupt_records``.
    """
    ddl = schemas.ORDER_DDL

    def handle(batch: DataFrame, batch_id: int) -> None:
        split = _split_orders(batch)
        good = parse(split.good(), ddl, paths=["_OrderID", "_Status", "Customer._CustomerID"])
        header = good.select(
            F.col("landed_id").alias("file_id"), "ordinal", values.as_bigint("rec._OrderID").alias("order_id"),
            values.tidy("rec._Status").alias("status"),
            values.tidy("rec.Customer._CustomerID").alias("customer_id"), "landed_at")
        header.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/order_header", batch_id))
        (split.records.filter("is_corrupt")
         .select(F.col("landed_id").alias("file_id"), "ordinal", F.col("path").alias("source_file"),
                 F.col("record_xml").alias("corrupt_record"))
         .write.mode("overwrite").parquet(_batch_path(f"{out_dir}/corrupt_records", batch_id)))
        split.unpersist()

    _run(landed_stream(spark, landing_dir, files_per_batch), handle, checkpoint_dir)


def transaction_first_seen_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                                  checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Append each transaction id once, at its first occurrence, to ``out_dir/first_seen``.

    Every good record's id is also logged to ``out_dir/occurrences``.  A
    batch keeps, per id, its first record in (landed_at, file_id, ordinal)
    order and appends only ids no earlier batch recorded.
    """
    ddl = schemas.TRANSACTION_DDL

    def handle(batch: DataFrame, batch_id: int) -> None:
        split = split_records(batch, "Transaction", rebalance=False)
        good = parse(split.good(), ddl, paths=["_TransactionID"]).select(
            values.tidy("rec._TransactionID").alias("transaction_id"), "file_id", "ordinal", "landed_at"
        ).filter(F.col("transaction_id").isNotNull())
        good.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/occurrences", batch_id))
        logged = spark.read.parquet(_batch_path(f"{out_dir}/occurrences", batch_id))
        first = logged.groupBy("transaction_id").agg(
            F.min(F.struct("landed_at", "file_id", "ordinal")).alias("f")).select("transaction_id", "f.*")
        seen_dir = f"{out_dir}/first_seen"
        earlier = _earlier_batches(spark, seen_dir, batch_id)
        if earlier is not None:
            first = first.join(earlier.select("transaction_id"), "transaction_id", "left_anti")
        first.write.mode("overwrite").parquet(_batch_path(seen_dir, batch_id))
        split.unpersist()

    _run(landed_stream(spark, landing_dir, files_per_batch), handle, checkpoint_dir)


def _earlier_batches(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """What earlier batches wrote; None before the second batch. A folder that can't be read stops the job."""
    if batch_id == 0:
        return None
    try:
        df = spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return df.filter(F.col("batch_id") < batch_id)


def first_seen_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Transaction ids with their first occurrence and how often they occurred."""
    first = spark.read.parquet(f"{out_dir}/first_seen").drop("batch_id")
    counts = spark.read.parquet(f"{out_dir}/occurrences").groupBy("transaction_id").agg(
        F.count("*").alias("occurrences"))
    return first.join(counts, "transaction_id").select(
        "transaction_id", "file_id", F.col("ordinal").cast("int"), "occurrences")


VERSIONS = """order_id long, file_id long, ordinal int, status string, customer_id string, landed_at timestamp,
              path string, batch_id long, part int"""
DELIVERIES = "path string, file_id long, landed_at timestamp, parts array<int>, batch_id long"
STATE = "order_id long, file_id long, ordinal int, status string, customer_id string, landed_at timestamp, batch_id long, part int"


def merge_orders(batch: DataFrame, batch_id: int, out_dir: str, parts: int = 64, ids_together: int = 1000) -> None:
    """Merge the landed files of ``batch`` into the current-state order table below ``out_dir``.

    The state is cut into ``parts`` by order id; ``ids_together`` neighbouring ids share
    one, as orders that land together mostly have similar ids.  A batch logs its records
    (``versions``) and which parts each file has orders in (``deliveries``).  It then
    builds anew the parts that its files, or earlier deliveries of the same paths, have
    orders in, and reads and writes no others.  An order's row is its version with the
    greatest (landed_at, file_id, ordinal) among the latest deliveries of all paths; an
    order that a new delivery no longer holds goes.

    Each batch writes folders of its own.  ``state_parts`` is written last and makes the
    new parts visible all at once, so readers never see half a batch, and running a batch
    again changes nothing.
    """
    spark = batch.sparkSession
    split = _split_orders(batch)
    part = F.pmod(F.xxhash64(F.floor(F.col("order_id") / ids_together)), F.lit(parts)).cast("int")
    good = parse(split.good(), schemas.ORDER_DDL, paths=["_OrderID", "_Status", "Customer._CustomerID"]).select(
        values.as_bigint("rec._OrderID").alias("order_id"), F.col("landed_id").alias("file_id"), "ordinal",
        values.tidy("rec._Status").alias("status"),
        values.tidy("rec.Customer._CustomerID").alias("customer_id"), "landed_at", "path",
    ).filter(F.col("order_id").isNotNull()).withColumn("part", part)
    _write_parts(good, _batch_path(f"{out_dir}/versions", batch_id))
    split.unpersist()

    def logged(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{out_dir}/{name}").filter(F.col("batch_id") <= batch_id)

    versions = logged("versions", VERSIONS)
    found = versions.filter(F.col("batch_id") == batch_id).groupBy("file_id").agg(F.collect_set("part").alias("parts"))
    batch.select("path", "file_id", "landed_at").join(found, "file_id", "left").write.mode("overwrite").parquet(
        _batch_path(f"{out_dir}/deliveries", batch_id))

    deliveries = logged("deliveries", DELIVERIES)
    touched = deliveries.join(batch.select("path").distinct(), "path", "left_semi").select(
        F.explode("parts").alias("part")).distinct()
    numbers = [r["part"] for r in touched.collect()]  # at most ``parts`` numbers
    latest = deliveries.groupBy("path").agg(F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id"))
    current = versions.filter(F.col("part").isin(numbers)).join(latest, ["path", "file_id"], "left_semi")
    state = current.groupBy("part", "order_id").agg(
        F.max_by(F.struct("file_id", "ordinal", "status", "customer_id", "landed_at"),
                 F.struct("landed_at", "file_id", "ordinal")).alias("w")).select("part", "order_id", "w.*")
    _write_parts(state, _batch_path(f"{out_dir}/state", batch_id))
    spark.createDataFrame([(n,) for n in numbers], "part int").coalesce(1).write.mode("overwrite").parquet(
        _batch_path(f"{out_dir}/state_parts", batch_id))


def _write_parts(df: DataFrame, path: str) -> None:
    """Overwrite ``path``, with few files for each part."""
    df.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(path)


def order_state_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       files_per_batch: int = 1) -> None:
    """Keep a current-state order table up to date, merging each landed file by order id (:func:`merge_orders`).

    The final state does not depend on the order in which files are processed.
    """
    _run(landed_stream(spark, landing_dir, files_per_batch),
         lambda batch, batch_id: merge_orders(batch, batch_id, out_dir), checkpoint_dir)


def current_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The state table after the last completed batch: each part as the last batch that touched it left it."""
    last = spark.read.schema("part int, batch_id long").parquet(f"{out_dir}/state_parts").groupBy("part").agg(
        F.max("batch_id").alias("batch_id"))
    state = spark.read.schema(STATE).parquet(f"{out_dir}/state")
    return state.join(F.broadcast(last), ["part", "batch_id"], "left_semi").select(
        "order_id", "file_id", "ordinal", "status", "customer_id", "landed_at")
