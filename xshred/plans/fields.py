"""What the fields of a feed tell: when senders began and stopped delivering them, and a mapping to start from."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from xshred.operators.fields import FORMS, field_profile, merged_profile, named_fields
from xshred.operators.splitter import SplitResult, split_records
from xshred.plans.common import table
from xshred.plans.ingest import write_table
from xshred.plans.loads import LANDED_FEEDS
from xshred.session import new_output_dir


def sender_history(split: SplitResult) -> DataFrame:
    """First and last delivery of each field by each sender.

    ``repeats_since`` is when a record first held several values there, ``files_since``
    how many of the sender's files with good records landed after the last delivery.
    """
    files = split.files.select("file_id", "sender", "landed_at", "good_records")
    history = named_fields(field_profile(split.texts)).join(files, "file_id").groupBy("sender", "path").agg(
        F.count("*").alias("files"), F.min("landed_at").alias("first_seen"), F.max("landed_at").alias("last_seen"),
        F.min(F.when(F.col("most") > 1, F.col("landed_at"))).alias("repeats_since"))
    # files that landed later: those of the same day, then those of later days
    day = F.to_date("landed_at")
    times = files.filter("good_records > 0").groupBy("sender", day.alias("day"), "landed_at").count()
    days = times.groupBy("sender", "day").agg(F.sum("count").alias("n"))
    before = lambda keys, order: Window.partitionBy(*keys).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("sender", "day", F.sum("n").over(before(["sender"], "day")).alias("later_days"))
    later = times.withColumn("same_day", F.sum("count").over(before(["sender", "day"], "landed_at"))).join(days, ["sender", "day"]).select(
        "sender", F.col("landed_at").alias("last_seen"), (F.coalesce("same_day", F.lit(0)) + F.coalesce("later_days", F.lit(0))).alias("files_since"))
    return history.join(later, ["sender", "last_seen"]).select(
        "sender", "path", "files", "first_seen", "last_seen", "repeats_since", "files_since")


def field_history(spark: SparkSession, base: str, feeds: Mapping[str, tuple[str, str]] = LANDED_FEEDS) -> DataFrame:
    """When each sender delivered each field of each feed, see :func:`sender_history`."""
    return reduce(DataFrame.unionByName, [
        sender_history(split_records(table(spark, base, landed), row_tag)).select(F.lit(landed).alias("feed"), "*")
        for landed, row_tag in feeds.values()])


def _snake(name: str) -> str:
    return re.sub(r"\W+", "_", re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name)).strip("_").lower()


def _free(name: str, taken: set[str]) -> str:
    """``name``, with a number behind it if it is taken."""
    number = 1
    while (free := name if number == 1 else f"{name}_{number}") in taken:
        number += 1
    taken.add(free)
    return free


def drafted_columns(fields: Iterable[Row], repeated: set[str]) -> list[tuple[str, str | None, str, str]]:
    """Source, innermost repeated element, column name and type for each field (path, forms)."""
    columns, taken = [], {}
    for field in sorted(fields, key=lambda f: f["path"]):
        parts = field["path"].split(".")
        elements = parts[:-1] if parts[-1].startswith("_") else parts
        inner = next((n for n in range(len(elements), 0, -1) if ".".join(elements[:n]) in repeated), 0)
        above = ".".join(elements[:inner]) or None
        own = [p for p in parts[inner:] if p != "_VALUE"] or elements[-1:] or ["value"]
        names = taken.setdefault(above, {"id", "parent_id", "record_id", "row_id", "pos", "source_file", "ingestion_timestamp"})
        kind = next((name for name, bit in FORMS.items() if field["forms"] & bit), "string")
        columns.append((field["path"], above, _free("_".join(_snake(p) for p in own), names), kind))
    return columns


def mapping_of(feed: str, columns: list[tuple[str, str | None, str, str]]) -> dict[str, list[dict[str, str]]]:
    """A mapping with one table for each repeated element and one for the rest; all carry their record's id."""
    tables, names, mapping = {}, set(), {}
    for above in [None, *sorted({c[1] for c in columns if c[1]})]:
        tables[above] = _free(f"{feed}_{_snake(above.split('.')[-1])}" if above else feed, names)
        mapping[tables[above]] = [{"column": "parent_id" if above else "id", "source": "record_id"}]
    for source, above, name, kind in columns:
        mapping[tables[above]].append({"column": name, "source": source} | ({"type": kind} if kind != "string" else {}))
    return mapping


def mapping_draft(spark: SparkSession, base: str, feeds: Mapping[str, tuple[str, str]] = LANDED_FEEDS,
                  out_dir: str | None = None) -> DataFrame:
    """Draft a typed mapping for every feed from one pass over its records.

    A column gets the first type whose form all its values have, so numbers with leading
    zeros stay text.  The mappings are written to ``out_dir`` in the form of
    ``shred_mappings``.  Only one row per field reaches the driver.
    """
    rows, mappings = [], []
    for number, (feed, (landed, row_tag)) in enumerate(feeds.items(), 1):
        split = split_records(table(spark, base, landed), row_tag)
        profile = merged_profile(field_profile(split.texts)).persist()
        repeated = {r["path"].lstrip(".") for r in profile.filter("repeats").collect()}
        columns = drafted_columns(named_fields(profile).collect(), repeated)
        profile.unpersist()
        split.unpersist()
        rows += [(feed, *column) for column in columns]
        mappings.append((number, f"{feed}_draft", feed, json.dumps(mapping_of(feed, columns))))
    write_table(spark.createDataFrame(mappings, "mapping_id bigint, name string, feed string, body string"),
                out_dir or new_output_dir(spark, "mapping_drafts"))
    return spark.createDataFrame(rows, "feed string, source string, repeated_path string, column_name string, type string")
