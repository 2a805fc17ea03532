"""Profile the fields of records without knowing their schema.

Tasks count the fields of their records and Spark merges the counts, so one pass
tells which fields exist, where they repeat and what their values look like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xshred.session import work_dir

# Ends the path of an element that has an attribute, with or without a value.
HAS_ATTRIBUTE = "._"

# Forms that a field's values can have, as bits, in the order in which a type is chosen.
FORMS = {"bigint": 1, "decimal(18,2)": 2, "date": 4}
_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]{1,2})?")
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def forms(value: str) -> int:
    """The forms that a trimmed value has; numbers have no leading zeros."""
    if value[0] not in "-0123456789":
        return 0
    if number := _NUMBER.fullmatch(value):
        whole = number[2] is None and -(1 << 63) <= int(value) < 1 << 63
        return whole * FORMS["bigint"] | (len(number[1]) <= 16) * FORMS["decimal(18,2)"]
    if _DATE.fullmatch(value):
        try:
            date.fromisoformat(value)
            return FORMS["date"]
        except ValueError:
            pass
    return 0


def record_fields(xml: str) -> tuple[dict[str, list[int]], set[str]]:
    """Values and their common forms at each path of a well-formed record, and the elements that repeat.

    ``.A.B`` is the text of element B in A, ``.A._C`` attribute C of A.  White space
    is no value.  Each element with attributes also gives its path and
    :data:`HAS_ATTRIBUTE`, without values.  Namespace declarations don't count.
    An element repeats if its parent holds several of its name.
    """
    found: dict[str, list[int]] = {}
    repeated: set[str] = set()
    open_elements: list[list] = []  # path, text and names of the children so far

    def add(path: str, value: str) -> None:
        if value := value.strip():
            if field := found.get(path):
                field[0] += 1
                field[1] = field[1] and field[1] & forms(value)
            else:
                found[path] = [1, forms(value)]

    def start(name, attrs):
        path = ""
        if open_elements:
            above, _, names = open_elements[-1]
            path = f"{above}.{name}"
            if name in names:
                repeated.add(path)
            names.add(name)
        open_elements.append([path, "", set()])
        for attr, value in attrs.items():
            if attr != "xmlns" and not attr.startswith("xmlns:"):
                found.setdefault(path + HAS_ATTRIBUTE, [0, -1])
                add(f"{path}._{attr}", value)

    def end(_name):
        path, text, _ = open_elements.pop()
        if text:
            add(path, text)

    def characters(text):
        open_elements[-1][1] += text

    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = characters
    parser.Parse(xml, True)
    return found, repeated


_PROFILE = "path string, records long, most long, forms int, repeats boolean"


def _profile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        merged: dict[tuple, list] = {}
        for file_id, xml in zip(batch["file_id"].to_pylist(), batch["record_xml"].to_pylist()):
            found, repeated = record_fields(xml)
            for path, (values, common) in found.items():
                row = merged.setdefault((file_id, path), [0, 0, -1, False])
                row[:3] = [row[0] + (values > 0), max(row[1], values), row[2] & common]
            for path in repeated:
                merged.setdefault((file_id, path), [0, 0, -1, False])[3] = True
        columns = list(zip(*(key + tuple(row) for key, row in merged.items()))) or [()] * 6
        kinds = [batch.schema.field("file_id").type, pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["file_id", "path", "records", "most", "forms", "repeats"])


def field_profile(records: DataFrame) -> DataFrame:
    """Fields of the well-formed ``records`` (file_id, record_xml), by file.

    Returns ``file_id, path, records`` (that hold a value there), ``most`` (values in one
    record), ``forms`` (those that all values have, see :data:`FORMS`) and ``repeats``
    (does the element occur several times under one parent?).  Such rows merge by sums,
    greatest values, common bits and disjunction.  See :func:`record_fields` for paths.
    """
    kind = records.schema["file_id"].dataType.simpleString()
    rows = records.select("file_id", "record_xml").mapInArrow(_profile_rows, f"file_id {kind}, {_PROFILE}")
    work_dir(records.sparkSession)
    # a checkpoint, so that the records are read once however often the profile is
    return merged_profile(rows, "file_id").checkpoint()


def merged_profile(profile: DataFrame, *keys: str) -> DataFrame:
    """Merge the rows of a profile that agree in ``keys`` and path."""
    return profile.groupBy(*keys, "path").agg(
        F.sum("records").alias("records"), F.max("most").alias("most"), F.bit_and("forms").alias("forms"), F.bool_or("repeats").alias("repeats"))


def named_fields(profile: DataFrame) -> DataFrame:
    """Only rows with values, with ``path`` as mappings name it.

    That is without the first dot; text of an element that has attributes in some record ends in ``_VALUE``.
    """
    marked = F.endswith("path", F.lit(HAS_ATTRIBUTE))
    owners = profile.filter(marked).select(
        F.expr(f"left(path, length(path) - {len(HAS_ATTRIBUTE)})").alias("path"), F.lit("._VALUE").alias("suffix")).distinct()
    return profile.filter(~marked & (F.col("records") > 0)).join(owners, "path", "left").withColumn(
        "path", F.ltrim(F.concat("path", F.coalesce("suffix", F.lit(""))), F.lit("."))).drop("suffix")
