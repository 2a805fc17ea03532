"""Canonical XML form of a record, as the chunk writer emits it.

Comments, processing instructions and whitespace-only text are dropped;
CDATA becomes escaped text; every element is written with a start and an end
tag; attributes keep source order as ``name="value"`` separated by one space;
``& < > " '`` are escaped in text and attribute values; other text is kept.
It is a vectorised UDF over a string column, one record at a time.
"""

from __future__ import annotations

from xml.parsers import expat

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ESCAPES = str.maketrans({"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&apos;"})


def escape(text: str) -> str:
    """Escape the five XML special characters."""
    return text.translate(_ESCAPES)


def canonical(xml: str) -> str | None:
    """Canonical form of one well-formed element; None when it does not parse."""
    out: list[str] = []
    text: list[str] = []

    def flush() -> None:
        if text:
            joined = "".join(text)
            if joined.strip():
                out.append(escape(joined))
            text.clear()

    def start(name, attrs):
        flush()
        pairs = " ".join(f'{attrs[i]}="{escape(attrs[i + 1])}"' for i in range(0, len(attrs), 2))
        out.append(f"<{name} {pairs}>" if pairs else f"<{name}>")

    def end(name):
        flush()
        out.append(f"</{name}>")

    parser = expat.ParserCreate()
    parser.ordered_attributes = True
    parser.buffer_text = True
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = text.append
    try:
        parser.Parse(xml, True)
    except expat.ExpatError:
        return None
    flush()
    return "".join(out)


@F.pandas_udf(T.StringType())
def _canonical_udf(xml: pd.Series) -> pd.Series:
    return xml.map(lambda s: canonical(s) if isinstance(s, str) else None)


def canonical_xml(col: Column | str) -> Column:
    """Column with the canonical form of each record's XML text."""
    return _canonical_udf(F.col(col) if isinstance(col, str) else col)
