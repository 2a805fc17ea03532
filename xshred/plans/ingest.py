"""Shred landed feeds into Parquet tables, from a mapping or from the schema.

:func:`ingest_mapped` is the mapped load: check the mapping before any
write, split and parse the documents once (persisted), write every table
and the corrupt records, and report row counts read back from storage.
:func:`ingest_auto` derives the tables from the schema found in the data.
The registered jobs below run them on the landed feeds.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xshred.functions import schemas, values
from xshred.operators import keys, shred
from xshred.operators import parse as parsing
from xshred.operators.splitter import SplitResult, split_records
from xshred.plans.common import feed_schema, feed_split, mapping_body, parsed, rec, table
from xshred.session import new_output_dir, run_timestamp

CORRUPT_TABLE = "corrupt_records"


@dataclass
class MappedTables:
    """Lazy tables of a mapping over one feed, and what they were built from."""

    split: SplitResult
    parsed: DataFrame
    plans: dict[str, shred.TablePlan]
    tables: dict[str, DataFrame]
    run_ts: datetime


def mapped_tables(spark: SparkSession, base: str, feed: str, mapping: str,
                  run_ts: datetime | None = None, split: SplitResult | None = None) -> MappedTables:
    """Tables of the named mapping over ``feed``; the mapping is checked first."""
    ts = run_ts or run_timestamp()
    plans = shred.check_mapping(shred.load_mapping(mapping_body(spark, base, mapping)), feed_schema(feed))
    split = split or feed_split(spark, base, feed)
    paths = [".".join(p) for p in shred.paths_of(plans)]
    good = parsed(split, feed, paths or None).drop("record_xml")
    pruned = schemas.prune(feed_schema(feed), [schemas.split_path(p) for p in paths]) if paths else feed_schema(feed)
    tables = shred.apply_mapping(good, plans, pruned, ts)
    return MappedTables(split, good, plans, tables, ts)


def corrupt_rows(split: SplitResult) -> DataFrame:
    """Corrupt records kept aside with their file, position and raw text."""
    return split.records.filter("is_corrupt").select(
        "file_id", "ordinal", F.col("path").alias("source_file"), F.col("record_xml").alias("corrupt_record"))


def write_table(df: DataFrame, path: str, codec: str = "snappy", partitions: int | None = None,
                coalesce: bool = False, max_records: int | None = None) -> int:
    """Overwrite ``path`` with ``df`` as Parquet; returns the rows, counted while writing.

    ``partitions`` sets the file count on request (``coalesce`` avoids a
    shuffle when only lowering it); without it the data keeps its own
    partitioning.
    """
    if partitions is not None:
        n = max(1, int(partitions))
        df = df.coalesce(n) if coalesce else df.repartition(n)
    written = Observation()
    writer = df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("compression", codec)
    if max_records is not None:
        writer = writer.option("maxRecordsPerFile", int(max_records))
    writer.parquet(path)
    return written.get["rows"]


def row_digests(df: DataFrame) -> DataFrame:
    """A digest of 128 bits for each row (``a, b``), so that tables can be compared without moving their text."""
    # hashes pass over nulls, so their places are hashed too
    values = [F.array(*[F.col(c).isNull() for c in df.columns]), *df.columns]
    return df.select(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def compare_rows(before: DataFrame, after: DataFrame) -> tuple[int, int, bool]:
    """Rows of two tables of digests, and whether both hold the same rows equally often."""
    both = before.select("a", "b", F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        after.select("a", "b", F.lit(0).alias("old"), F.lit(1).alias("new")))
    counts = both.groupBy("a", "b").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    old, new, same = counts.agg(F.sum("old"), F.sum("new"), F.bool_and(F.col("old") == F.col("new"))).first()
    return old or 0, new or 0, same is not False


def ingest_mapped(spark: SparkSession, base: str, feed: str, mapping: str, out_dir: str | None = None,
                  codec: str = "snappy", run_ts: datetime | None = None,
                  split: SplitResult | None = None) -> tuple[str, DataFrame]:
    """Write every table of ``mapping`` plus the corrupt records; return (folder, report).

    The report has one row per table, ``table_name`` and ``row_count``, and a
    ``corrupt_records`` row.
    """
    built = mapped_tables(spark, base, feed, mapping, run_ts, split)
    out = out_dir or new_output_dir(spark, mapping)
    built.parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = write_tables(built, out, codec)
    finally:
        built.parsed.unpersist()
    return out, table_counts(spark, rows)


def write_tables(built: MappedTables, out: str, codec: str = "snappy", part: str | None = None) -> dict[str, int]:
    """Write all tables and the corrupt records below ``out``; rows per table.

    With ``part`` (``column=value``) only that partition of each table is written.
    """
    tables = built.tables | {CORRUPT_TABLE: corrupt_rows(built.split)}
    below = f"/{part}" if part else ""
    return {name: write_table(df, f"{out}/{name}{below}", codec) for name, df in tables.items()}


def table_counts(spark: SparkSession, rows: dict[str, int]) -> DataFrame:
    """The rows of each table as ``(table_name, row_count)``."""
    return spark.createDataFrame(list(rows.items()), "table_name string, row_count bigint")


# -------------------------------------------------------------- order jobs


def map_main_table(spark: SparkSession, base: str, run_ts: datetime | None = None) -> DataFrame:
    """Flat order header table of the orders_v1 mapping, one row per good record."""
    return mapped_tables(spark, base, "orders", "orders_v1", run_ts).tables["order_header"]


def map_child_structs(spark: SparkSession, base: str) -> DataFrame:
    """Order line table of orders_v1: one row per item, one NULL row for an order without items."""
    return mapped_tables(spark, base, "orders", "orders_v1").tables["order_line"]


def map_child_scalars(spark: SparkSession, base: str) -> DataFrame:
    """Order tag table of orders_v1: one row per Tag, one NULL row for an order without tags."""
    return mapped_tables(spark, base, "orders", "orders_v1").tables["order_tag"]


def typed_order_header(spark: SparkSession, base: str, run_ts: datetime | None = None) -> DataFrame:
    """Order header of the typed orders_typed_v2 mapping, each column cast to its type."""
    return mapped_tables(spark, base, "orders", "orders_typed_v2", run_ts).tables["order_header"]


def preview_rows(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the order header table in id order."""
    header = map_main_table(spark, base)
    return header.select("id", "order_id", "status", "customer_id").orderBy("id").limit(n)


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Total, non-null and null counts of every order header value column."""
    header = map_main_table(spark, base)
    cols = [c for c in header.columns if c not in ("id", "ingestion_timestamp", "source_file")]
    counts = header.agg(F.count(F.lit(1)).alias("_total"), *[F.count(F.col(c)).alias(c) for c in cols])
    stacked = counts.select("_total", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("non_null")) for c in cols])))
    return stacked.select("column_name", F.col("_total").cast("long").alias("total"), "non_null",
                          (F.col("_total") - F.col("non_null")).cast("long").alias("nulls"))


def mapped_order_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Shred order files into order_header, order_line and order_tag with orders_v1."""
    _, report = ingest_mapped(spark, base, "orders", "orders_v1", out_dir)
    return report


def write_order_tables(spark: SparkSession, base: str, codec: str = "snappy",
                       out_dir: str | None = None) -> DataFrame:
    """Write the order tables with ``codec`` and check what reads back equals what was produced."""
    built = mapped_tables(spark, base, "orders", "orders_v1")
    out = out_dir or new_output_dir(spark, "order_tables")
    built.parsed.persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        for name, df in built.tables.items():
            write_table(df, f"{out}/{name}", codec)
            back = spark.read.parquet(f"{out}/{name}")
            _, count, same = compare_rows(row_digests(df), row_digests(back))
            rows.append((name, count, same))
    finally:
        built.parsed.unpersist()
    return spark.createDataFrame(rows, "table_name string, row_count bigint, matches boolean")


def write_partition_count(spark: SparkSession, base: str, n: int = 200, automatic: bool = False,
                          out_dir: str | None = None) -> DataFrame:
    """Write order_line as at most ``n`` files (``max(1, n div 2)`` for automatic child tables)."""
    parts = max(1, n // 2) if automatic else max(1, n)
    lines = map_child_structs(spark, base)
    out = out_dir or new_output_dir(spark, "order_line_files")
    write_table(lines, out, partitions=parts)
    back = spark.read.parquet(out)
    files = back.select("_metadata.file_path").distinct().count()
    return spark.createDataFrame([("order_line", back.count(), files)],
                                 "table_name string, row_count bigint, file_count int")


def write_max_records(spark: SparkSession, base: str, cap: int = 100_000, out_dir: str | None = None) -> DataFrame:
    """Write order_line with at most ``cap`` rows per file; list the files and their rows."""
    lines = map_child_structs(spark, base)
    out = out_dir or new_output_dir(spark, "order_line_capped")
    write_table(lines, out, max_records=cap)
    back = spark.read.parquet(out)
    return back.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(F.count("*").alias("rows"))


def output_files(spark: SparkSession, out: str, names: list[str]) -> DataFrame:
    """Every file with rows of the written tables ``names``: its path, rows and bytes."""
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{out}/{name}").select("_metadata.file_path", "_metadata.file_size")
        .groupBy(F.lit(name).alias("table_name"), "file_path")
        .agg(F.count("*").alias("rows"), F.max("file_size").alias("bytes")) for name in names])


def inventory(spark: SparkSession, out: str, names: list[str]) -> DataFrame:
    """Files, rows and bytes of each written table folder."""
    tables = spark.createDataFrame([(n,) for n in names], "table_name string")
    return tables.join(output_files(spark, out, names), "table_name", "left").groupBy("table_name").agg(
        F.count("file_path").alias("files"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"))


def output_inventory(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every output table of an order load with its file count, rows and bytes."""
    out, _ = ingest_mapped(spark, base, "orders", "orders_v1", out_dir)
    return inventory(spark, out, ["order_header", "order_line", "order_tag"])


def order_table_query(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Orders per status, queried from the written order header folder by its path."""
    out, _ = ingest_mapped(spark, base, "orders", "orders_v1", out_dir)
    path = f"{out}/order_header".replace("`", "``")
    return spark.sql(f"SELECT status, count(*) AS orders FROM parquet.`{path}` GROUP BY status")


# ---------------------------------------------------------- other feeds


def txn_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Shred transactions into txn and txn_tag with transactions_v1; one row per good record."""
    split = feed_split(spark, base, "transactions")
    ingest_mapped(spark, base, "transactions", "transactions_v1", out_dir, split=split)
    good = parsed(split, "transactions", ["_TransactionID", "_Timestamp", "Amount", "Tags.Tag"])
    return good.select(
        "file_id", "ordinal", values.tidy(rec("_TransactionID")).alias("transaction_id"),
        values.as_instant(rec("_Timestamp")).alias("txn_time"),
        values.as_decimal(rec("Amount._VALUE")).alias("amount"),
        values.tidy(rec("Amount._Currency")).alias("currency"),
        values.count_of(rec("Tags.Tag")).cast("int").alias("tag_count"))


def patient_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Shred patients into patient, visit and prescription tables with patients_v1."""
    _, report = ingest_mapped(spark, base, "patients", "patients_v1", out_dir)
    return report.filter(F.col("table_name") != CORRUPT_TABLE)


def flat_record_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load the many small record files into one typed record table."""
    split = feed_split(spark, base, "records")
    ingest_mapped(spark, base, "records", "records_v1", out_dir, split=split)
    good = parsed(split, "records")
    return record_rows(good)


def record_rows(good: DataFrame) -> DataFrame:
    return good.select("file_id", "ordinal", values.as_bigint(rec("_ID")).alias("record_key"),
                       values.tidy(rec("Name")).alias("name"), values.as_bigint(rec("Value")).alias("value"))


def compact_record_files(spark: SparkSession, base: str, target_files: int = 100,
                         out_dir: str | None = None) -> DataFrame:
    """Rewrite the record table, one file per landed file, as at most ``target_files`` files."""
    out = out_dir or new_output_dir(spark, "records_compaction")
    good = parsed(feed_split(spark, base, "records"), "records")
    rows = record_rows(good)
    rows.repartition("file_id").write.mode("overwrite").partitionBy("file_id").parquet(f"{out}/landed")
    before = spark.read.parquet(f"{out}/landed")
    before.coalesce(max(1, target_files)).write.mode("overwrite").parquet(f"{out}/compacted")
    after = spark.read.parquet(f"{out}/compacted")
    cols = sorted(before.columns)
    same = before.select(cols).exceptAll(after.select(cols)).isEmpty() and \
        after.select(cols).exceptAll(before.select(cols)).isEmpty()
    n_before = before.select("_metadata.file_path").distinct().count()
    n_after = after.select("_metadata.file_path").distinct().count()
    return spark.createDataFrame(
        [(n_before, n_after, before.count(), after.count(), bool(same))],
        "files_before bigint, files_after bigint, rows_before bigint, rows_after bigint, same_rows boolean")


# ------------------------------------------------------- schema inference


def infer_record_schema(split: SplitResult, row_tag: str, types: bool = True) -> T.StructType:
    """Nested schema of the good records, inferred by Spark's XML reader.

    Repeated elements come out as arrays only where some record repeats
    them.  Without ``types`` values are not tried as numbers and times, which
    takes most of the time, and all leaves are text.
    """
    good = split.texts.select("record_xml")
    spark = good.sparkSession
    # the reader takes a data set of strings only on the JVM side, where the records stay
    strings = getattr(good._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    reader = spark.read.option("rowTag", row_tag).option("nullValue", "").option("inferSchema", types)
    schema = DataFrame(reader._jreader.xml(strings), spark).schema
    return schema if types else as_text_schema(schema)


def as_text_schema(schema: T.StructType) -> T.StructType:
    """The same shape with every leaf as string (values stay exact text)."""

    def conv(dt: T.DataType) -> T.DataType:
        if isinstance(dt, T.StructType):
            return T.StructType([T.StructField(f.name, conv(f.dataType), True) for f in dt.fields
                                 if f.name != "_corrupt_record"])
        if isinstance(dt, T.ArrayType):
            return T.ArrayType(conv(dt.elementType), True)
        return T.StringType()

    return conv(schema)


def schema_report(schema: T.StructType) -> list[tuple[str, str, bool]]:
    return [(".".join(p), dt.simpleString(), rep) for p, dt, rep in schemas.leaf_paths(schema)
            if p[-1] != "_corrupt_record"]


def order_schema_inference(spark: SparkSession, base: str) -> DataFrame:
    """Every field path of the order records with its inferred type and whether it repeats."""
    schema = infer_record_schema(feed_split(spark, base, "orders"), "Order")
    return spark.createDataFrame(schema_report(schema), "path string, spark_type string, is_repeated boolean")


def sampled_schema_inference(spark: SparkSession, base: str, fraction: float = 0.1) -> DataFrame:
    """The order schema inferred from the records of a random ``fraction`` of the files.

    Files are drawn before they are split, at least one, so the others are
    neither scanned nor parsed.
    """
    draw = F.pmod(F.xxhash64("file_id"), F.lit(1_000_000))
    landed = table(spark, base, "order_files")
    least = landed.agg(F.min(draw)).first()[0] or 0
    drawn = landed.filter(draw <= max(least, int(fraction * 1_000_000) - 1))
    schema = infer_record_schema(split_records(drawn, "Order"), "Order")
    return spark.createDataFrame(schema_report(schema), "path string, spark_type string, is_repeated boolean")


def mapping_validation(spark: SparkSession, base: str) -> DataFrame:
    """Check every shredding mapping and report which are invalid and why.

    Repeated elements come from the feed's declared schema; whether a path
    exists comes from the schema found in the feed's good records.
    """
    rows = table(spark, base, "shred_mappings").select("mapping_id", "name", "feed", "body").collect()
    found: dict[str, T.StructType] = {}
    out = []
    for r in sorted(rows, key=lambda r: r["mapping_id"]):
        feed = r["feed"]
        if feed not in found:
            row_tag = schemas.FEEDS[feed][1]
            found[feed] = infer_record_schema(feed_split(spark, base, feed), row_tag)
        error = shred.validate(r["body"], feed_schema(feed), found[feed])
        out.append((r["mapping_id"], r["name"], error is None, error))
    return spark.createDataFrame(out, "mapping_id bigint, name string, valid boolean, error string")


# ---------------------------------------------------------- automatic mode


def auto_tables(spark: SparkSession, base: str, run_ts: datetime | None = None,
                split: SplitResult | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Main and child tables derived from the order schema found in the data, and the parsed records."""
    ts = run_ts or run_timestamp()
    split = split or feed_split(spark, base, "orders")
    schema = infer_record_schema(split, "Order", types=False)
    plans = shred.derive_plans(schema)
    good = parsing.parse(split.good(), schema).drop("record_xml")
    tables = {}
    for name, plan in plans.items():
        df = shred.shred_table(good, plan, schema, ts, keep_keys=bool(plan.chain))
        if plan.chain:
            df = with_child_ids(df)
        tables[name] = df
    return tables, good


def with_child_ids(df: DataFrame) -> DataFrame:
    """Add ``child_id``: 1.. over non-placeholder rows in (parent, position) order."""
    numbered = keys.prefix_sum(df, F.when(F.col("pos").isNotNull(), 1).otherwise(0), "_before",
                               order=("ordinal", "_order_pos"))
    return numbered.withColumn(
        "child_id", F.when(F.col("pos").isNotNull(), F.col("_before") + 1).cast("long")
    ).drop("_before", "file_id", "piece_no", "ordinal", "_order_pos")


def auto_main_table(spark: SparkSession, base: str) -> DataFrame:
    """Flat parent table derived from the inferred schema: every struct leaf outside arrays."""
    tables, _ = auto_tables(spark, base)
    return tables["main_table"]


def auto_child_structs(spark: SparkSession, base: str) -> DataFrame:
    """One child table per repeated complex element at any depth: name, columns and rows."""
    tables, good = auto_tables(spark, base)
    # numbering the rows of a child table reads the records several times
    good.persist(StorageLevel.MEMORY_AND_DISK)
    parts = [df.agg(F.lit(name).alias("table_name"), F.lit(",".join(df.columns)).alias("columns"),
                    F.count("*").alias("row_count"))
             for name, df in tables.items() if name != "main_table" and "value" not in df.columns]
    none = spark.createDataFrame([], "table_name string, columns string, row_count bigint")
    return reduce(DataFrame.unionByName, parts, none)


def auto_child_scalars(spark: SparkSession, base: str) -> DataFrame:
    """Child table of the text element Tags.Tag: one row per occurrence in ``value``, also where no order repeats it."""
    split = feed_split(spark, base, "orders")
    schema = T.StructType.fromDDL("Tags struct<Tag: array<string>>")
    plan = next(p for p in shred.derive_plans(schema).values() if p.chain)
    good = parsing.parse(split.good(), schema)
    return with_child_ids(shred.shred_table(good, plan, schema, run_timestamp(), keep_keys=True)).select(
        "parent_id", "pos", "child_id", "value")


def auto_order_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the main table and every derived child table; one status per table.

    A table that fails to write is reported as failed and the others still
    run; the job raises at the end if any failed.
    """
    tables, good = auto_tables(spark, base)
    out = out_dir or new_output_dir(spark, "orders_auto")
    good.persist(StorageLevel.MEMORY_AND_DISK)
    rows, failed = [], {}
    for name, df in tables.items():
        try:
            rows.append((name, write_table(df, f"{out}/{name}"), "ok"))
        except Exception as error:
            failed[name] = error
    good.unpersist()
    if failed:
        raise RuntimeError("tables failed: " + "; ".join(f"{n}: {e}" for n, e in failed.items()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, status string")
