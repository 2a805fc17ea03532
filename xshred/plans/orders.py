"""Jobs over parsed order records: cleaning rules, keys, joins and summaries.

Values are the record's attribute or element text, entities decoded and
trimmed, NULL when empty or absent.  Every cast accepts plain literals only
and never fails the job.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xshred.functions import values
from xshred.operators import keys
from xshred.operators import parse as parsing
from xshred.operators.documents import document_report
from xshred.operators.normalize import canonical_xml
from xshred.operators.splitter import SplitResult, split_records
from xshred.plans.common import feed_split, parsed, rec, table
from xshred.session import new_output_dir, work_dir
from xshred.sources.files import read_xml_records


def _orders(spark: SparkSession, base: str, paths: list[str], good_only: bool = True):
    split = feed_split(spark, base, "orders")
    return split, parsed(split, "orders", paths, good_only=good_only)


def _items(df: DataFrame, outer: bool = False) -> DataFrame:
    explode = F.posexplode_outer if outer else F.posexplode
    return df.select("*", explode(rec("OrderItems.Item")).alias("pos", "item"))


def _below(folder: str) -> Column:
    """The column ``path`` relative to ``folder``."""
    return F.substring_index("path", "/" + re.sub(r"^\w+:/*|^/+", "", folder).rstrip("/") + "/", -1)


def orders_in_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Order id and item count of every record in the XML files below ``folder``.

    ``path`` is relative to the folder.  A corrupt record has no id and no items.
    """
    split = read_xml_records(spark, folder, "Order")
    df = parsed(split, "orders", ["_OrderID", "OrderItems.Item"], good_only=False)
    return df.select(
        _below(folder).alias("path"), "ordinal",
        F.when(~F.col("is_corrupt"), values.as_bigint(rec("_OrderID"))).alias("order_id"),
        F.when(F.col("is_corrupt"), 0).otherwise(values.count_of(rec("OrderItems.Item"))).cast("int").alias("item_count"),
        "is_corrupt")


def customers_in_folder(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Customer name of every good order in the XML files below ``folder``, in whatever encodings they are.

    ``path`` is relative to the folder.  Files with bytes that don't fit their encoding
    are listed in the Parquet table ``report``; the records that hold them are corrupt.
    """
    split = read_xml_records(spark, folder, "Order")
    unfit = split.files.filter("unfit > 0").select(_below(folder).alias("path"), "unfit", "corrupt_records")
    unfit.write.parquet(report or new_output_dir(spark, "unfit_files"))
    return parsed(split, "orders", ["Customer._Name"]).select(
        _below(folder).alias("path"), "ordinal", values.tidy(rec("Customer._Name")).alias("customer_name"))


def filter_required(spark: SparkSession, base: str) -> DataFrame:
    """Good order records that have both an order id and a customer id."""
    _, df = _orders(spark, base, ["_OrderID", "Customer._CustomerID"])
    return df.select("file_id", "ordinal", values.tidy(rec("_OrderID")).alias("order_id"),
                     values.tidy(rec("Customer._CustomerID")).alias("customer_id")) \
        .na.drop(subset=["order_id", "customer_id"])


def filter_not_cancelled(spark: SparkSession, base: str) -> DataFrame:
    """Good order records whose status is present and not exactly 'Cancelled'."""
    _, df = _orders(spark, base, ["_Status"])
    status = values.tidy(rec("_Status"))
    return df.select("file_id", "ordinal", status.alias("status")).filter(F.col("status") != "Cancelled")


def payment_validity_flag(spark: SparkSession, base: str) -> DataFrame:
    """Each good order flagged valid when its payment amount is a positive number."""
    _, df = _orders(spark, base, ["Payment._Amount"])
    amount = values.tidy(rec("Payment._Amount"))
    return df.select("file_id", "ordinal", amount.alias("payment_amount"),
                     values.positive_amount(amount).alias("is_valid"))


def cast_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Order item quantity, unit price and tax cast to int and decimal(18,2)."""
    _, df = _orders(spark, base, ["OrderItems.Item._Quantity", "OrderItems.Item._UnitPrice",
                                  "OrderItems.Item.Tax"])
    items = _items(df)
    return items.select(
        "file_id", "ordinal", F.col("pos").cast("int").alias("pos"),
        values.as_int(F.col("item._Quantity")).alias("quantity"),
        values.as_decimal(F.col("item._UnitPrice")).alias("unit_price"),
        values.as_decimal(F.col("item.Tax")).alias("tax"),
    )


def cast_boolean(spark: SparkSession, base: str) -> DataFrame:
    """Payment Verified as a boolean: exactly 'true' is true, anything else false."""
    _, df = _orders(spark, base, ["Payment._Verified"])
    return df.select("file_id", "ordinal", values.is_exactly_true(rec("Payment._Verified")).alias("verified"))


def fill_defaults(spark: SparkSession, base: str, default: str = "UNKNOWN") -> DataFrame:
    """Missing status and shipping country replaced with a default."""
    _, df = _orders(spark, base, ["_Status", "ShippingAddress.Country"])
    return df.select(
        "file_id", "ordinal",
        values.with_default(values.tidy(rec("_Status")), default).alias("status"),
        values.with_default(values.tidy(rec("ShippingAddress.Country")), default).alias("ship_country"),
    )


def line_total_column(quantity, unit_price):
    """Quantity (int) times unit price (decimal(18,2)) as exact decimal(28,2)."""
    return (values.as_int(quantity).cast("decimal(10,0)") * values.as_decimal(unit_price)).cast("decimal(28,2)")


def line_total(spark: SparkSession, base: str) -> DataFrame:
    """Each order item's line total, quantity times unit price, exactly."""
    _, df = _orders(spark, base, ["OrderItems.Item._Quantity", "OrderItems.Item._UnitPrice"])
    items = _items(df)
    return items.select("file_id", "ordinal", F.col("pos").cast("int").alias("pos"),
                        line_total_column(F.col("item._Quantity"), F.col("item._UnitPrice")).alias("line_total"))


def safe_cast_amount(spark: SparkSession, base: str) -> DataFrame:
    """Payment amount as decimal(18,2), NULL for text that is not a plain number."""
    _, df = _orders(spark, base, ["Payment._Amount"])
    return df.select("file_id", "ordinal", values.as_decimal(rec("Payment._Amount")).alias("amount"))


def clean_numeric_amount(spark: SparkSession, base: str) -> DataFrame:
    """Payment amount with currency signs and separators stripped, then cast."""
    _, df = _orders(spark, base, ["Payment._Amount"])
    return df.select("file_id", "ordinal", values.clean_amount(rec("Payment._Amount")).alias("amount"))


def child_keys(spark: SparkSession, base: str) -> DataFrame:
    """Order item rows with their own dense ``child_id`` and their record's id.

    ``child_id`` is the number of items of all earlier records plus the
    item's position plus one, so it needs a prefix sum over records only.
    """
    _, df = _orders(spark, base, ["OrderItems.Item._ItemID"])
    counted = keys.prefix_sum(df, values.count_of(rec("OrderItems.Item")), "_before")
    items = counted.select("record_id", "_before",
                           F.posexplode_outer(rec("OrderItems.Item")).alias("pos", "item"))
    return items.select(
        F.col("record_id").alias("parent_id"),
        F.col("pos").cast("int").alias("pos"),
        F.when(F.col("pos").isNotNull(), F.col("_before") + F.col("pos") + 1).cast("long").alias("child_id"),
        values.tidy(F.col("item._ItemID")).alias("item_id"),
    )


def business_key_carry(spark: SparkSession, base: str) -> DataFrame:
    """Order item rows carrying the order's natural key next to the parent id."""
    _, df = _orders(spark, base, ["_OrderID", "OrderItems.Item._ItemID"])
    keyed = df.select("record_id", values.as_bigint(rec("_OrderID")).alias("order_id"),
                      F.posexplode_outer(rec("OrderItems.Item")).alias("pos", "item"))
    return keyed.select(F.col("record_id").alias("parent_id"), "order_id", F.col("pos").cast("int").alias("pos"),
                        values.tidy(F.col("item._ItemID")).alias("item_id"))


def related_order_refs(spark: SparkSession, base: str) -> DataFrame:
    """Orders referenced by each order's nested Order elements, and whether they exist."""
    _, df = _orders(spark, base, ["_OrderID", "RelatedOrders.Order"])
    refs = df.select("file_id", "ordinal", F.explode(rec("RelatedOrders.Order")).alias("ref")).select(
        "file_id", "ordinal", values.as_bigint(F.col("ref._OrderID")).alias("ref_order_id"),
        values.tidy(F.col("ref._Relation")).alias("relation"),
    ).filter(F.col("ref_order_id").isNotNull())
    refs = refs.groupBy("file_id", "ordinal", "ref_order_id").agg(F.min("relation").alias("relation"))
    known = df.select(values.as_bigint(rec("_OrderID")).alias("ref_order_id")).filter(
        F.col("ref_order_id").isNotNull()).distinct().withColumn("found", F.lit(True))
    return refs.join(known, "ref_order_id", "left").select(
        "file_id", "ordinal", "ref_order_id", "relation", F.coalesce("found", F.lit(False)).alias("found"))


def order_declared_parse(spark: SparkSession, base: str) -> DataFrame:
    """Every order record parsed against the declared schema without inference."""
    _, df = _orders(spark, base, ["_OrderID", "_OrderDate", "_Status", "Customer._CustomerID",
                                  "Payment._Amount", "Notes", "OrderItems.Item", "Tags.Tag"],
                    good_only=False)
    return df.select(
        "file_id", "ordinal",
        values.as_bigint(rec("_OrderID")).alias("order_id"),
        values.as_iso_date(rec("_OrderDate")).alias("order_date"),
        values.tidy(rec("_Status")).alias("status"),
        values.tidy(rec("Customer._CustomerID")).alias("customer_id"),
        values.as_decimal(rec("Payment._Amount")).alias("payment_amount"),
        rec("Notes").alias("notes"),
        values.count_of(rec("OrderItems.Item")).cast("int").alias("item_count"),
        values.count_of(rec("Tags.Tag")).cast("int").alias("tag_count"),
    )


def _tags(df: DataFrame, outer: bool = False) -> DataFrame:
    explode = F.posexplode_outer if outer else F.posexplode
    return df.select("*", explode(rec("Tags.Tag")).alias("pos", "tag"))


def tag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Orders per tag, tags compared trimmed and lower-cased; empty tags ignored."""
    _, df = _orders(spark, base, ["Tags.Tag"])
    tags = _tags(df).select("file_id", "ordinal", F.lower(values.tidy("tag")).alias("tag")).filter(
        F.col("tag").isNotNull())
    return tags.groupBy("tag").agg(F.count("*").alias("tag_rows"),
                                   F.count_distinct("file_id", "ordinal").alias("orders"))


def salted_customer_counts(spark: SparkSession, base: str, buckets: int = 10) -> DataFrame:
    """Orders and distinct order ids per customer, with the hot customer salted.

    The salt is derived from each record's order id text (or its position
    when it has none), so equal order ids share a bucket and the per-bucket
    distinct counts add up exactly in the second stage.
    """
    _, df = _orders(spark, base, ["_OrderID", "Customer._CustomerID"])
    oid = values.tidy(rec("_OrderID"))
    salt = F.pmod(F.xxhash64(F.coalesce(oid, F.concat_ws(":", "file_id", "ordinal"))), F.lit(buckets))
    stage1 = df.select(values.tidy(rec("Customer._CustomerID")).alias("customer_id"), oid.alias("oid"),
                       salt.alias("salt")) \
        .groupBy("customer_id", "salt").agg(F.count("*").alias("n"), F.count_distinct("oid").alias("d"))
    return stage1.groupBy("customer_id").agg(F.sum("n").cast("long").alias("orders"),
                                              F.sum("d").cast("long").alias("distinct_order_ids"))


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "product_catalog")


def orphan_item_skus(spark: SparkSession, base: str) -> DataFrame:
    """Order items whose item id is missing or unknown to the catalog, per item id."""
    _, df = _orders(spark, base, ["OrderItems.Item._ItemID"])
    items = _items(df).select("file_id", "ordinal", values.tidy(F.col("item._ItemID")).alias("item_id"))
    skus = _catalog(spark, base).select(F.col("sku").alias("item_id"))
    orphans = items.join(skus, "item_id", "left_anti")
    return orphans.groupBy("item_id").agg(F.count("*").alias("item_rows"),
                                          F.count_distinct("file_id", "ordinal").alias("orders"))


def broadcast_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Order items joined to the catalog on item id, with category, price and flag."""
    _, df = _orders(spark, base, ["OrderItems.Item._ItemID"])
    items = _items(df).select("file_id", "ordinal", F.col("pos").cast("int").alias("pos"),
                              values.tidy(F.col("item._ItemID")).alias("sku"))
    cat = _catalog(spark, base).select("sku", F.col("category").alias("catalog_category"), "list_price", "active")
    return items.join(cat, "sku").select("file_id", "ordinal", "pos", "sku", "catalog_category",
                                         "list_price", "active")


def row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Loaded records and the row counts each output table of an order load will have."""
    split = feed_split(spark, base, "orders")
    good = parsed(split, "orders", ["OrderItems.Item", "Tags.Tag"])
    per = good.agg(
        F.count("*").alias("good"),
        F.sum(F.greatest(F.lit(1), values.count_of(rec("OrderItems.Item")))).alias("lines"),
        F.sum(F.greatest(F.lit(1), values.count_of(rec("Tags.Tag")))).alias("tags"),
    )
    total = split.files.agg(F.coalesce(F.sum("records"), F.lit(0)).alias("records"))
    both = total.crossJoin(per)
    def entry(name, value):
        return F.struct(F.lit(name).alias("name"), F.coalesce(value, F.lit(0)).cast("long").alias("rows"))

    return both.select(F.inline(F.array(
        entry("records", F.col("records")),
        entry("good_records", F.col("good")),
        entry("order_header", F.col("good")),
        entry("order_line", F.col("lines")),
        entry("order_tag", F.col("tags")),
    )))


def _order_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("order_id", values.as_bigint(rec("_OrderID"))).filter(F.col("order_id").isNotNull())


def duplicate_order_ids(spark: SparkSession, base: str) -> DataFrame:
    """Order ids held by more than one good record, with files and distinct bodies.

    Only records of repeated ids are normalized, to count distinct bodies.
    """
    _, df = _orders(spark, base, ["_OrderID"])
    ids = _order_ids(df)
    dup = ids.groupBy("order_id").agg(F.count("*").alias("occurrences"),
                                      F.count_distinct("file_id").alias("files")).filter("occurrences > 1")
    bodies = ids.join(dup.select("order_id"), "order_id", "left_semi").select(
        "order_id", F.sha2(canonical_xml("record_xml"), 256).alias("h"))
    distinct = bodies.groupBy("order_id").agg(F.count_distinct("h").alias("distinct_bodies"))
    return dup.join(distinct, "order_id").select("order_id", "occurrences", "files", "distinct_bodies")


def drop_duplicate_orders(spark: SparkSession, base: str) -> DataFrame:
    """One record per order id (which one is not specified)."""
    _, df = _orders(spark, base, ["_OrderID"])
    ids = _order_ids(df)
    return ids.groupBy("order_id").agg(F.min(F.struct("file_id", "ordinal")).alias("r")).select(
        "order_id", "r.file_id", "r.ordinal")


def first_last_status(spark: SparkSession, base: str) -> DataFrame:
    """First and last status of each order id in document order, and its versions."""
    _, df = _orders(spark, base, ["_OrderID", "_Status"])
    ids = _order_ids(df).withColumn("status", values.tidy(rec("_Status")))
    order = F.struct("file_id", "ordinal")
    return ids.groupBy("order_id").agg(
        F.min_by("status", order).alias("first_status"),
        F.max_by("status", order).alias("last_status"),
        F.count("*").alias("versions"),
    )


def top_orders_by_items(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` good records with the most items, ties by smaller record id."""
    _, df = _orders(spark, base, ["_OrderID", "OrderItems.Item"])
    counted = df.select(
        F.col("record_id").alias("parent_id"), values.as_bigint(rec("_OrderID")).alias("order_id"),
        values.count_of(rec("OrderItems.Item")).cast("long").alias("item_count"))
    return counted.orderBy(F.col("item_count").desc(), "parent_id").limit(k)


def explode_present_tags(spark: SparkSession, base: str) -> DataFrame:
    """Tags exploded only for orders whose Tags element exists."""
    _, df = _orders(spark, base, ["Tags"])
    present = df.filter(rec("Tags").isNotNull())
    return _tags(present, outer=True).select(
        "file_id", "ordinal", F.col("pos").cast("int").alias("pos"), values.tidy("tag").alias("tag"))


def approx_distinct_customers(spark: SparkSession, base: str, log2_size: int = 14) -> DataFrame:
    """Distinct customers per sender from a sketch of fixed size: exact for hundreds, estimated beyond."""
    _, df = _orders(spark, base, ["Customer._CustomerID"])
    return df.groupBy("sender").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(values.tidy(rec("Customer._CustomerID")), log2_size)).alias("customers_est"))


# ------------------------------------------------------------ order history


def latest_deliveries(files: DataFrame) -> DataFrame:
    """File ids that are the latest delivery of their path (landed_at, then file_id)."""
    w = Window.partitionBy("path").orderBy(F.col("landed_at").desc(), F.col("file_id").desc())
    return files.select("file_id", "path", "landed_at").withColumn("_rn", F.row_number().over(w)) \
        .filter("_rn = 1").select("file_id")


def latest_versions(split: SplitResult, paths: list[str]) -> DataFrame:
    """For each order id, the good record with the greatest (landed_at, file_id, ordinal).

    Only the latest delivery of each path counts.  Picking the winner is an
    aggregation (``max_by``), so a hot order id is combined map-side.
    """
    current = latest_deliveries(split.files)
    df = parsed(split, "orders", sorted(set(paths) | {"_OrderID"}))
    df = df.join(current, "file_id", "left_semi")
    ids = _order_ids(df)
    winner = F.max_by(F.struct("file_id", "ordinal", "landed_at", "rec"),
                      F.struct("landed_at", "file_id", "ordinal"))
    return ids.groupBy("order_id").agg(winner.alias("w")).select("order_id", "w.*")


def latest_order_version(spark: SparkSession, base: str) -> DataFrame:
    """Current state of every order: its latest delivered version."""
    split = feed_split(spark, base, "orders")
    latest = latest_versions(split, ["_Status", "Customer._CustomerID"])
    return latest.select("order_id", "file_id", "ordinal", values.tidy(rec("_Status")).alias("status"),
                         values.tidy(rec("Customer._CustomerID")).alias("customer_id"), "landed_at")


def _late(df: DataFrame, days: int) -> DataFrame:
    order_date = values.as_iso_date(rec("_OrderDate"))
    lag = F.datediff(values.utc_date("landed_at"), order_date)
    return df.withColumn("order_date", order_date).withColumn("lag_days", lag.cast("int")) \
        .filter(F.col("lag_days") > days)


def late_orders(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Good order records whose order date lies more than ``days`` before landing."""
    _, df = _orders(spark, base, ["_OrderID", "_OrderDate"])
    return _late(df, days).select("file_id", "ordinal", values.as_bigint(rec("_OrderID")).alias("order_id"),
                                  "order_date", "landed_at", "lag_days")


def daily_order_summary(spark: SparkSession, base: str) -> DataFrame:
    """Orders, cancelled orders and paid amount per order date, over current versions."""
    split = feed_split(spark, base, "orders")
    latest = latest_versions(split, ["_OrderDate", "_Status", "Payment._Amount"])
    return latest.groupBy(values.as_iso_date(rec("_OrderDate")).alias("order_date")).agg(
        F.count("*").alias("orders"),
        F.count(F.when(values.tidy(rec("_Status")) == "Cancelled", 1)).alias("cancelled"),
        F.coalesce(F.sum(values.clean_amount(rec("Payment._Amount"))), F.lit(0)).cast("decimal(28,2)")
        .alias("amount_total"),
    )


def customer_order_history(spark: SparkSession, base: str) -> DataFrame:
    """Per customer over current versions: orders, first and last date, amount, cancellations."""
    split = feed_split(spark, base, "orders")
    latest = latest_versions(split, ["_OrderDate", "_Status", "Payment._Amount", "Customer._CustomerID"])
    d = values.as_iso_date(rec("_OrderDate"))
    return latest.groupBy(values.tidy(rec("Customer._CustomerID")).alias("customer_id")).agg(
        F.count("*").alias("orders"),
        F.min(d).alias("first_order_date"),
        F.max(d).alias("last_order_date"),
        F.coalesce(F.sum(values.clean_amount(rec("Payment._Amount"))), F.lit(0)).cast("decimal(28,2)")
        .alias("amount_total"),
        F.count(F.when(values.tidy(rec("_Status")) == "Cancelled", 1)).alias("cancelled"),
    )


def category_sales(spark: SparkSession, base: str) -> DataFrame:
    """Item quantity and line value per catalog category, over current versions."""
    split = feed_split(spark, base, "orders")
    latest = latest_versions(split, ["OrderItems.Item._ItemID", "OrderItems.Item._Quantity",
                                     "OrderItems.Item._UnitPrice"])
    items = _items(latest).select(
        values.tidy(F.col("item._ItemID")).alias("sku"),
        values.as_int(F.col("item._Quantity")).alias("quantity"),
        line_total_column(F.col("item._Quantity"), F.col("item._UnitPrice")).alias("line_total"))
    cat = _catalog(spark, base).select("sku", "category")
    return items.join(cat, "sku").groupBy("category").agg(
        F.count("*").alias("items"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
        F.coalesce(F.sum("line_total"), F.lit(0)).cast("decimal(28,2)").alias("sales"),
    )


# Reference SQL for redelivered_files over a view ``order_files``.
REDELIVERED_FILES_SQL = """
SELECT path,
       count(*) AS deliveries,
       min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at,
       count(DISTINCT body) = 1 AS identical,
       arg_max(file_id, (landed_at, file_id)) AS latest_file_id
FROM order_files
GROUP BY path
HAVING count(*) >= 2
"""


def redelivered_files(spark: SparkSession, base: str) -> DataFrame:
    """Paths delivered more than once, and whether the later copies changed."""
    files = table(spark, base, "order_files").withColumn("digest", F.sha2("body", 256)).drop("body")
    return files.groupBy("path").agg(
        F.count("*").alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        (F.min("digest") == F.max("digest")).alias("identical"),
        F.max_by("file_id", F.struct("landed_at", "file_id")).alias("latest_file_id"),
    ).filter("deliveries >= 2")


def sender_quality_scorecard(spark: SparkSession, base: str, late_days: int = 30) -> DataFrame:
    """Per sender: files, re-deliveries, empty and unclosed files, corrupt, repeated and late records."""
    split = feed_split(spark, base, "orders")
    first = F.min("landed_at").over(Window.partitionBy("path"))
    files = document_report(split.files).withColumn("_again", F.col("landed_at") > first)
    per_file = files.groupBy("sender").agg(
        F.count("*").alias("files"),
        F.count(F.when(F.col("_again"), 1)).alias("redeliveries"),
        F.count(F.when(F.col("body_chars") == 0, 1)).alias("empty_files"),
        F.count(F.when(~F.col("ends_with_root"), 1)).alias("unclosed_files"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"),
        F.coalesce(F.sum("corrupt_records"), F.lit(0)).cast("long").alias("corrupt_records"),
    )
    good = parsed(split, "orders", ["_OrderID", "_OrderDate"])
    ids = _order_ids(good)
    # Every occurrence but an id's first is repeated.  Two aggregations, no
    # join on order id: per (id, sender) count and earliest occurrence, then
    # per id the sender that holds the earliest one gives back one.
    at = F.struct("landed_at", "file_id", "ordinal")
    per_sender = ids.groupBy("order_id", "sender").agg(F.count("*").alias("n"), F.min(at).alias("first"))
    per_id = per_sender.groupBy("order_id").agg(
        F.collect_list(F.struct("sender", "n")).alias("senders"),
        F.min_by("sender", "first").alias("first_sender"))
    repeated = per_id.select(F.explode("senders").alias("s"), "first_sender").groupBy(
        F.col("s.sender").alias("sender")).agg(F.sum(
            F.col("s.n") - F.when(F.col("s.sender") == F.col("first_sender"), 1).otherwise(0)
        ).alias("repeated_records"))
    late = _late(good, late_days).groupBy("sender").agg(F.count("*").alias("late_records"))
    return per_file.join(repeated, "sender", "left").join(late, "sender", "left").select(
        "sender", "files", "redeliveries", "empty_files", "unclosed_files", "records", "corrupt_records",
        F.coalesce("repeated_records", F.lit(0)).cast("long").alias("repeated_records"),
        F.coalesce("late_records", F.lit(0)).cast("long").alias("late_records"),
    )


def reorder_chain_roots(spark: SparkSession, base: str) -> DataFrame:
    """Follow reorder references from each order back to the order that started its chain.

    Edges go from a good record's order id to the ids of its nested Order
    elements; an id with several targets follows the smallest.  The walk
    advances all chains one edge per round as a join, until every chain has
    reached an id without an edge or an id it already visited.
    """
    _, df = _orders(spark, base, ["_OrderID", "RelatedOrders.Order"])
    src = values.as_bigint(rec("_OrderID"))
    edges = df.select(src.alias("a"), F.explode(rec("RelatedOrders.Order")).alias("r")).select(
        "a", values.as_bigint(F.col("r._OrderID")).alias("b")).filter("a IS NOT NULL AND b IS NOT NULL") \
        .groupBy("a").agg(F.min("b").alias("b"))
    work_dir(spark)
    edges = edges.persist()
    known = _order_ids(df).select("order_id").distinct()
    walk = edges.select(F.col("a").alias("order_id"), F.col("b").alias("cur"), F.lit(1).alias("hops"),
                        F.array("a", "b").alias("seen"), (F.col("a") == F.col("b")).alias("done"))
    rounds = 0
    while True:
        active = walk.filter(~F.col("done"))
        if active.isEmpty():
            break
        step = active.join(edges.withColumnRenamed("a", "cur"), "cur", "left")
        advanced = step.select(
            "order_id",
            F.coalesce("b", "cur").alias("cur"),
            (F.col("hops") + F.when(F.col("b").isNotNull(), 1).otherwise(0)).alias("hops"),
            F.when(F.col("b").isNotNull(), F.array_append("seen", F.col("b"))).otherwise(F.col("seen")).alias("seen"),
            (F.col("b").isNull() | F.array_contains("seen", F.col("b"))).alias("done"),
        )
        walk = walk.filter("done").unionByName(advanced)
        rounds += 1
        if rounds % 5 == 0:
            walk = walk.checkpoint(eager=True)
        else:
            walk = walk.persist()
    return walk.join(known.withColumnRenamed("order_id", "cur").withColumn("root_found", F.lit(True)),
                     "cur", "left").select(
        "order_id", F.col("cur").alias("root_order_id"), F.col("hops").cast("int").alias("hops"),
        F.coalesce("root_found", F.lit(False)).alias("root_found"))


def nested_order_chains(spark: SparkSession, base: str) -> DataFrame:
    """For every order, all orders it goes back to, nearest first, then by smaller id.

    An order refers to every Order element nested in its record, at any depth.
    Each turn joins the known paths with each other, so the number of turns grows
    with the logarithm of the longest chain.
    """
    work_dir(spark)
    good = reduce(DataFrame.unionByName, [
        parsing.parse(split_records(table(spark, base, name), "Order").good(), "_OrderID string")
        .select("record_xml", values.as_bigint(rec("_OrderID")).alias("order_id")).filter("order_id IS NOT NULL")
        for name in ("order_files", "reorder_files")])
    nested = F.when(F.col("record_xml").rlike(r"(?s).<Order[\s/>]"), F.xpath("record_xml", F.lit("/Order//Order/@OrderID")))
    steps = good.select("order_id", F.explode(nested).alias("ref")).select(
        "order_id", values.as_bigint("ref").alias("ref"), F.lit(1).alias("steps")).filter("order_id <> ref").distinct()
    known = None
    while True:
        steps = steps.checkpoint()
        size = steps.agg(F.count("*"), F.sum("steps")).first()
        if size == known:
            break
        known = size
        onward = steps.select(F.col("order_id").alias("ref"), F.col("ref").alias("next"), F.col("steps").alias("more"))
        steps = steps.unionByName(steps.join(onward, "ref").filter("order_id <> next").select(
            "order_id", F.col("next").alias("ref"), (F.col("steps") + F.col("more")).alias("steps"))) \
            .groupBy("order_id", "ref").agg(F.min("steps").alias("steps"))
    chains = steps.groupBy("order_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("steps", "ref"))), lambda s: s["ref"]).alias("chain"))
    return good.select("order_id").distinct().join(chains, "order_id", "left").select(
        "order_id", F.coalesce("chain", F.array().cast("array<bigint>")).alias("chain"))


def partitioned_order_tables(spark: SparkSession, base: str, name: str = "orders_by_month",
                             out_dir: str | None = None) -> DataFrame:
    """Write orders by month and shipping state, registered as external table ``name``; rows per partition.

    A second run replaces the table.  Large partitions are split over several tasks and files.
    """
    split, df = _orders(spark, base, ["_OrderID", "_OrderDate", "_Status", "Customer._CustomerID", "ShippingAddress.State"])
    rows = df.select(
        values.as_bigint(rec("_OrderID")).alias("order_id"), values.tidy(rec("_Status")).alias("status"),
        values.tidy(rec("Customer._CustomerID")).alias("customer_id"),
        F.date_format(values.as_iso_date(rec("_OrderDate")), "yyyy-MM").alias("order_month"),
        values.tidy(rec("ShippingAddress.State")).alias("ship_state"))
    out = out_dir or new_output_dir(spark, name)
    rows.hint("rebalance", "order_month", "ship_state").write.mode("overwrite").option("path", out) \
        .partitionBy("order_month", "ship_state").saveAsTable(name)
    split.unpersist()
    return spark.table(name).groupBy("order_month", "ship_state").agg(F.count("*").alias("row_count"))
