"""Load any feed: a source, a row tag and, if there is one, a mapping are all it takes.

The record schema is found in the data, so a new feed needs no declaration.  An
element counts as repeated where some good record holds it more than once under
one parent.  Records are split and parsed once per feed, however many tables
are written from them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xshred.functions import schemas
from xshred.operators import parse, shred
from xshred.operators.fields import field_profile, named_fields
from xshred.operators.splitter import SplitResult, split_records
from xshred.plans.common import table
from xshred.plans.ingest import CORRUPT_TABLE, corrupt_rows, infer_record_schema, write_table
from xshred.session import new_output_dir, run_timestamp

# feed name -> (landed table, row tag)
LANDED_FEEDS = {name: (landed, tag) for name, (landed, tag, _) in schemas.FEEDS.items()}
# Feeds that are loaded without a mapping.
UNMAPPED_FEEDS = {"txn_files": "Transaction", "patient_files": "Patient", "record_files": "Record"}


def _parsed(split: SplitResult, schema: T.StructType) -> DataFrame:
    """Good records with struct ``rec``; it is NULL where ``schema`` has no fields."""
    good = parse.parse(split.good(), schema) if schema.fields else split.good().withColumn("rec", F.lit(None))
    return good.drop("record_xml").persist(StorageLevel.MEMORY_AND_DISK)


@contextmanager
def parsed_records(split: SplitResult, row_tag: str) -> Iterator[tuple[DataFrame, T.StructType]]:
    """Good records parsed as ``rec`` by the schema found in them, all values as text.

    The parsed records stay persisted inside the ``with`` block.  Without any
    good record the schema is empty.
    """
    schema = infer_record_schema(split, row_tag, types=False)
    good = _parsed(split, schema)
    try:
        yield good, schema
    finally:
        good.unpersist()


def write_shredded(good: DataFrame, schema: T.StructType, plans: dict[str, shred.TablePlan], out: str,
                   files_per_table: int | None = None) -> dict[str, int | Exception]:
    """Write every planned table to ``out/<table>``.

    Returns the rows written per table, or the error of a table that failed;
    the others are written all the same.
    """
    written: dict[str, int | Exception] = {}
    for name, df in shred.apply_mapping(good, plans, schema, run_timestamp()).items():
        try:
            written[name] = write_table(df, f"{out}/{name}", partitions=files_per_table)
        except Exception as error:  # reported per table; callers raise at the end
            written[name] = error
    return written


def raise_failed(written: Mapping[str, int | Exception]) -> None:
    """Raise one error that names every failed table, caused by the first failure."""
    failed = {name: rows for name, rows in written.items() if isinstance(rows, Exception)}
    if failed:
        raise RuntimeError("tables failed: " + "; ".join(f"{n}: {e}" for n, e in failed.items())) \
            from next(iter(failed.values()))


def load_feed(split: SplitResult, row_tag: str, out: str, mapping: str | dict | None = None,
              files_per_table: int | None = None) -> dict[str, int]:
    """Shred the records of ``split`` into Parquet tables below ``out``; rows per table.

    Without a mapping there is one main table and one child table per repeated
    element, linked by ``parent_id``.  ``split`` comes from
    :func:`xshred.operators.splitter.split_records` or
    :func:`xshred.sources.files.read_xml_records`.  Corrupt records go to
    ``out/corrupt_records``.  An invalid mapping raises
    :class:`xshred.operators.shred.MappingError` before anything is written.
    """
    with parsed_records(split, row_tag) as (good, schema):
        plans = shred.check_mapping(shred.load_mapping(mapping), schema) if mapping else shred.derive_plans(schema)
        write_table(corrupt_rows(split), f"{out}/{CORRUPT_TABLE}")
        written = write_shredded(good, schema, plans, out, files_per_table)
    raise_failed(written)
    return written


def configured_feed_load(spark: SparkSession, base: str, feeds: Mapping[str, tuple[str, str]] | None = None,
                         files_per_table: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Load every feed with every mapping that ``shred_mappings`` holds for it.

    All mappings are checked before the first table is written.  A valid one
    writes to ``<out>/mapping=<id>/<table>``, an invalid one writes nothing.
    ``feeds`` names the landed table and row tag of each feed.
    """
    out = out_dir or new_output_dir(spark, "configured_feeds")
    feeds = feeds or LANDED_FEEDS
    mappings: dict[str, list] = {}
    for m in table(spark, base, "shred_mappings").orderBy("mapping_id").collect():
        mappings.setdefault(m["feed"], []).append(m)
    splits = {f: split_records(table(spark, base, feeds[f][0]), feeds[f][1]) for f in mappings}
    found = {f: infer_record_schema(split, feeds[f][1], types=False) for f, split in splits.items()}
    report, written = [], {}
    valid = {f: [m for m in ms if shred.validate(m["body"], found[f]) is None] for f, ms in mappings.items()}
    for feed, split in splits.items():
        report += [(m["mapping_id"], None, None, "invalid") for m in mappings[feed] if m not in valid[feed]]
        write_table(corrupt_rows(split), f"{out}/feed={feed}/{CORRUPT_TABLE}")
        paths = {s.path for m in valid[feed] for specs in shred.load_mapping(m["body"]).values()
                 for s in specs if not s.special}
        schema = schemas.prune(found[feed], sorted(paths))
        good = _parsed(split, schema)
        for m in valid[feed]:
            plans = shred.check_mapping(shred.load_mapping(m["body"]), schema)
            rows = write_shredded(good, schema, plans, f"{out}/mapping={m['mapping_id']}", files_per_table)
            written |= {f"{m['mapping_id']}.{name}": n for name, n in rows.items()}
            report += [(m["mapping_id"], name, n, "ok") for name, n in rows.items() if isinstance(n, int)]
        good.unpersist()
        split.unpersist()
    raise_failed(written)
    return spark.createDataFrame(report, "mapping_id bigint, table_name string, row_count bigint, status string")


def auto_feed_ingest(spark: SparkSession, base: str, feeds: Mapping[str, str] | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Load feeds without a mapping: a main table and a child table per repeated element each.

    ``feeds`` maps landed tables to row tags.  A child row's ``parent_id`` is the
    ``row_id`` of its parent table's row, or the record's id.
    """
    out = out_dir or new_output_dir(spark, "auto_feeds")
    report, written = [], {}
    for feed, row_tag in (feeds or UNMAPPED_FEEDS).items():
        split = split_records(table(spark, base, feed), row_tag)
        with parsed_records(split, row_tag) as (good, schema):
            rows = write_shredded(good, schema, shred.derive_plans(schema), f"{out}/{feed}")
        split.unpersist()
        written |= {f"{feed}.{name}": n for name, n in rows.items()}
        report += [(feed, name, n, "ok") for name, n in rows.items() if isinstance(n, int)]
    raise_failed(written)
    return spark.createDataFrame(report, "feed string, table_name string, row_count bigint, status string")


def delivered_fields(split: SplitResult) -> DataFrame:
    """Every field that holds a value in some good record: ``path, records, senders``.

    Text of an element that has attributes in some good record ends in ``_VALUE``.
    """
    fields = named_fields(field_profile(split.texts)).join(split.files.select("file_id", "sender"), "file_id")
    return fields.groupBy("path", "sender").agg(F.sum("records").alias("n")).groupBy("path").agg(
        F.sum("n").alias("records"), F.count("sender").alias("senders"))


def unmapped_fields(spark: SparkSession, base: str, feeds: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """Fields that senders deliver but a valid mapping doesn't load, per mapping."""
    feeds = feeds or LANDED_FEEDS
    fields, sources = [], [(None, None, None)]
    mappings = table(spark, base, "shred_mappings").collect()
    for feed in sorted({m["feed"] for m in mappings}):
        landed, row_tag = feeds[feed]
        split = split_records(table(spark, base, landed), row_tag)
        found = infer_record_schema(split, row_tag, types=False)
        fields.append(delivered_fields(split).withColumn("feed", F.lit(feed)))
        sources += [(m["mapping_id"], feed, sorted({s.source for specs in shred.load_mapping(m["body"]).values() for s in specs}))
                    for m in mappings if m["feed"] == feed and shred.validate(m["body"], found) is None]
    loaded = spark.createDataFrame(sources, "mapping_id bigint, feed string, sources array<string>")
    if not fields:
        return loaded.selectExpr("mapping_id", "feed AS path", "mapping_id AS records", "mapping_id AS senders").limit(0)
    return reduce(DataFrame.unionByName, fields).join(loaded, "feed").filter(
        ~F.array_contains("sources", F.col("path"))).select("mapping_id", "path", "records", "senders")
