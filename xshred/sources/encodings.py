"""Find and apply the character encodings of XML files.

A file's encoding follows from its byte-order mark, else from its XML declaration,
else it is UTF-8. Bytes that don't fit become U+FFFF, a character that XML forbids,
so records that hold some are corrupt and never pass for text.
"""

from __future__ import annotations

import codecs

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNFIT = "￿"

#: First bytes of a file, in hexadecimal, and the encoding they tell: byte-order marks, and "<?" without one.
SIGNATURES = {"FEFF": "UTF-16BE", "FFFE": "UTF-16LE", "EFBBBF": "UTF-8", "003C003F": "UTF-16BE", "3C003F00": "UTF-16LE"}

#: Encodings that declarations may name. In all of them, ASCII characters are the bytes they are in ASCII.
DECLARED = ["UTF-8", "US-ASCII", *(f"ISO-8859-{i}" for i in (*range(1, 12), *range(13, 17))), *(f"WINDOWS-{i}" for i in range(1250, 1259)),
            "KOI8-R", "KOI8-U", "SHIFT_JIS", "EUC-JP", "EUC-KR", "GB2312", "GBK", "GB18030", "BIG5"]

#: Encodings in which they are not.
WIDE = ["UTF-16LE", "UTF-16BE"]

NAMES = [*DECLARED, *WIDE]


def decode(data: bytes, encoding: str) -> str:
    """Text of ``data``; each stretch that doesn't fit the encoding becomes one U+FFFF."""
    # Spark's workers don't keep what was registered when this module was imported
    codecs.register_error("xshred-unfit", lambda error: (UNFIT, error.end))
    return data.decode(encoding, "xshred-unfit")


def other_encodings(spark: SparkSession, path: str) -> DataFrame:
    """Files below ``path`` that are not in UTF-8, each with the name of its encoding.

    A declared name that isn't known gives NULL. All files are read once up to their
    ends, but only numbers leave the scan: Spark offers no way to read beginnings alone.
    """
    rows = spark.read.option("recursiveFileLookup", "true").text(path, lineSep=">").where("_metadata.file_block_start = 0")
    first = F.hex(F.substring(F.col("value").cast("binary"), 1, 4))
    name = F.upper(F.regexp_extract("value", r"""\A\s*<\?xml[^>]*?\sencoding\s*=\s*["']([^"']*)""", 1))
    declared = F.when(F.col("value").contains("<?xml") & (name != ""), F.array_position(F.lit(NAMES), name)).otherwise(1)
    place = declared
    for start, encoding in SIGNATURES.items():
        place = F.when(first.startswith(start), NAMES.index(encoding) + 1).otherwise(place)
    # rows of a file's first block come in order, so the least id is that of the file's beginning
    rows = rows.select(F.col("_metadata.file_path").alias("file_path"), F.monotonically_increasing_id().alias("row"), place.cast("long").alias("place"))
    found = rows.groupBy("file_path").agg(F.min_by("place", "row").alias("place")).where("place != 1")
    return found.select("file_path", F.get(F.lit(NAMES), (F.col("place") - 1).cast("int")).alias("encoding"))
