"""Order loads that keep quality and history: quarantine, re-sends, status periods, a normalized model."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xshred.functions import values
from xshred.operators.splitter import split_records
from xshred.plans.common import feed_split, parsed, rec, table
from xshred.plans.ingest import write_table
from xshred.plans.orders import latest_deliveries, latest_versions
from xshred.session import new_output_dir

LANDED = {"order_files": "Order", "reorder_files": "Order", "txn_files": "Transaction",
          "patient_files": "Patient", "record_files": "Record"}


def validated_order_load(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load sound orders into ``orders`` and the others, with reasons, into ``quarantine``.

    A record repeats another when an earlier good one, by landing time, file and
    position, has its order id.  The folder also gets ``reasons``, the records per
    reason.  Returns one row per record with its reasons.
    """
    split = feed_split(spark, base, "orders")
    df = parsed(split, "orders", ["_OrderID", "_Status", "_OrderDate", "Customer._CustomerID", "Payment._Amount"],
                good_only=False)
    place = F.struct("landed_at", "file_id", "ordinal")
    rows = df.select(
        "file_id", "ordinal", "is_corrupt", "record_xml", place.alias("place"),
        values.as_bigint(rec("_OrderID")).alias("order_id"), values.tidy(rec("_Status")).alias("status"),
        values.as_iso_date(rec("_OrderDate")).alias("order_date"),
        values.tidy(rec("Customer._CustomerID")).alias("customer_id"),
        values.positive_amount(values.tidy(rec("Payment._Amount"))).alias("paid"))
    first = rows.filter(~F.col("is_corrupt") & F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("place").alias("first_place"))
    reasons = F.when(F.col("is_corrupt"), F.array(F.lit("corrupt"))).otherwise(F.array_compact(F.array(
        F.when(F.col("order_id").isNull(), "no_order_id"),
        F.when(F.col("customer_id").isNull(), "no_customer_id"),
        F.when(~F.col("paid"), "bad_amount"),
        F.when(F.col("place") > F.col("first_place"), "repeated"))))
    checked = rows.join(first, "order_id", "left").withColumn("reasons", reasons).withColumn(
        "accepted", F.size("reasons") == 0).persist(StorageLevel.MEMORY_AND_DISK)
    out = out_dir or new_output_dir(spark, "validated_orders")
    write_table(checked.filter("accepted").select(
        "file_id", "ordinal", "order_id", "status", "order_date", "customer_id"), f"{out}/orders")
    write_table(checked.filter("NOT accepted").select("file_id", "ordinal", "reasons", "record_xml"),
                f"{out}/quarantine")
    checked.unpersist()
    split.unpersist()
    rejected = spark.read.parquet(f"{out}/quarantine").select("file_id", "ordinal", F.lit(False).alias("accepted"), "reasons")
    write_table(rejected.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(
        F.count("*").alias("records")), f"{out}/reasons")
    return spark.read.parquet(f"{out}/orders").select(
        "file_id", "ordinal", F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("reasons")) \
        .unionByName(rejected)


def resend_requests(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Files to ask for again: their latest delivery is empty, cut off or holds corrupt records.

    The list is written to ``out_dir``, one feed after the other.
    """
    out = out_dir or new_output_dir(spark, "resend_requests")
    for name, row_tag in LANDED.items():
        split = split_records(table(spark, base, name), row_tag)
        files = split.files
        files = files.join(latest_deliveries(files), "file_id", "left_semi")
        text = F.regexp_replace("skeleton", r"(?s)<!--.*?(-->|\z)", "")
        root = F.concat(F.lit(r"\Q"), F.col("root_name"), F.lit(r"\E"))
        closed = F.regexp_like(text, F.concat(F.lit("</"), root, F.lit(r"\s*>|<"), root, F.lit(r"(\s[^<>]*)?/>")))
        problem = F.when(F.regexp_like("skeleton", F.lit(r"\A[\s\x{FEFF}]*\z")), "empty") \
            .when(~F.coalesce(closed, F.lit(False)), "cut_off") \
            .when(F.col("corrupt_records") > 0, "corrupt_records")
        write_table(files.select(F.lit(name).alias("feed"), "path", "file_id", "sender", problem.alias("problem"),
                                 F.col("corrupt_records").cast("long").alias("corrupt_records"))
                    .filter(F.col("problem").isNotNull()), f"{out}/{name}")
        split.unpersist()
    return spark.read.parquet(*[f"{out}/{name}" for name in LANDED])


def order_status_history(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Each order's statuses with the time from which and until which they held.

    Neighbouring records with the same status make one period.  Files that a later
    delivery replaced don't count.  The table is written to ``out_dir``.
    """
    split = feed_split(spark, base, "orders")
    df = parsed(split, "orders", ["_OrderID", "_Status"]).join(latest_deliveries(split.files), "file_id", "left_semi")
    seen = df.select(values.as_bigint(rec("_OrderID")).alias("order_id"), values.tidy(rec("_Status")).alias("status"),
                     "landed_at", "file_id", "ordinal").filter(F.col("order_id").isNotNull())
    order = Window.partitionBy("order_id").orderBy("landed_at", "file_id", "ordinal")
    changes = seen.withColumn("same", (F.row_number().over(order) > 1)
                              & F.col("status").eqNullSafe(F.lag("status").over(order))).filter("NOT same")
    periods = changes.select("order_id", F.row_number().over(order).alias("period"), "status",
                             F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(order).alias("valid_to"))
    out = out_dir or new_output_dir(spark, "order_status_history")
    write_table(periods, out)
    split.unpersist()
    return spark.read.parquet(out)


def normalized_order_model(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the current orders as ``customers``, ``orders`` and ``line_items``, each fact once.

    A customer's details come from their latest order.  Returns the customers with
    their numbers of orders and line items.
    """
    split = feed_split(spark, base, "orders")
    current = latest_versions(split, ["_Status", "_OrderDate", "Customer", "OrderItems.Item"]).withColumn(
        "customer_id", values.tidy(rec("Customer._CustomerID"))).persist(StorageLevel.MEMORY_AND_DISK)
    out = out_dir or new_output_dir(spark, "order_model")
    write_table(current.select("order_id", "customer_id", values.tidy(rec("_Status")).alias("status"),
                               values.as_iso_date(rec("_OrderDate")).alias("order_date")), f"{out}/orders")
    item = F.col("item")
    write_table(current.select("order_id", F.posexplode(rec("OrderItems.Item")).alias("pos", "item")).select(
        "order_id", "pos", values.tidy(item["_ItemID"]).alias("item_id"),
        values.as_bigint(item["_Quantity"]).alias("quantity"),
        values.as_decimal(item["_UnitPrice"]).alias("unit_price")), f"{out}/line_items")
    details = F.struct(values.tidy(rec("Customer._Name")).alias("customer_name"),
                       values.tidy(rec("Customer._Email")).alias("customer_email"),
                       values.as_iso_date(rec("Customer._MemberSince")).alias("member_since"))
    write_table(current.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max_by(details, F.struct("landed_at", "file_id", "ordinal")).alias("d")).select("customer_id", "d.*"),
        f"{out}/customers")
    current.unpersist()
    split.unpersist()
    customers, orders, lines = (spark.read.parquet(f"{out}/{t}") for t in ("customers", "orders", "line_items"))
    per_order = orders.join(lines.groupBy("order_id").agg(F.count("*").alias("n")), "order_id", "left")
    counts = per_order.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("n"), F.lit(0)).alias("line_items"))
    return customers.join(counts, "customer_id")
