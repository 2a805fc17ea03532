"""Parse record text into nested rows with Spark's built-in ``from_xml``.

Parsing stays on the JVM.  Values are trimmed and empty values become NULL
(``nullValue=""``); entities and CDATA are decoded.  Corrupt records get a
NULL row, so their values never leak out half-parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xshred.functions import schemas

XML_OPTIONS = {"nullValue": "", "mode": "PERMISSIVE", "ignoreSurroundingSpaces": "true"}


def record_struct(schema: T.StructType | str, xml_col: str = "record_xml",
                  corrupt_col: str = "is_corrupt") -> Column:
    """The record parsed against ``schema``; NULL for corrupt records."""
    parsed = F.from_xml(F.col(xml_col), schema, XML_OPTIONS)
    return F.when(~F.col(corrupt_col), parsed)


def parse(records: DataFrame, schema: T.StructType | str, alias: str = "rec",
          paths: list[str] | None = None) -> DataFrame:
    """Add the parsed record as struct column ``alias``.

    With ``paths`` the declared schema is pruned to those dotted paths first,
    so the parser builds only what the query reads.
    """
    st = schemas.parse_ddl(schema) if isinstance(schema, str) else schema
    if paths:
        st = schemas.prune(st, [schemas.split_path(p) for p in paths])
    return records.withColumn(alias, record_struct(st))


def field(alias: str, path: str) -> Column:
    """Column for a dotted path inside the parsed struct ``alias``."""
    c = F.col(alias)
    for part in schemas.split_path(path):
        c = c.getField(part)
    return c
