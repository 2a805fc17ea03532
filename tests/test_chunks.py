"""Chunk files: cut by records or bytes, whole, well-formed, and never doubled by a repeated task."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from xshred.sources.textfiles import write_text_files


@pytest.fixture(scope="module")
def documents():
    """Made-up documents; some records are corrupt or hold remarks."""
    pick = random.Random(2)
    kinds = ['<R a="{}">{}</R>', '<R a="{}">{}</R>', '<R a="{}"><!-- x -->{}</R>', '<R a="{}">{}<open></R>']
    return {i: "<Rs by='é'>" + "\n".join(pick.choice(kinds).format(k, "ü" * pick.randint(0, 90)) for k in range(n)) + "</Rs>"
            for i, n in enumerate([0, 1, 7, 40, 200])}


def plain_chunks(records, n, size):
    """Chunks of one document's (ordinal, bytes), cut one record after the other."""
    chunks = []
    for ordinal, length in records:
        if not chunks or len(chunks[-1]) >= n or (size and sum(b for _, b in chunks[-1]) >= size):
            chunks.append([])
        chunks[-1].append((ordinal, length))
    return [(k + 1, len(c), c[0][0], c[-1][0]) for k, c in enumerate(chunks)]


def test_failed_jobs_leave_nothing(spark, tmp_path):
    lines = spark.range(0, 1000, 1, 4).select(F.concat((F.col("id") % 1000 / 100).cast("int").cast("string"), F.lit(".txt")).alias("name"),
                                              F.col("id").cast("string").alias("line"))
    with pytest.raises(Exception, match="made-up failure"):
        fails = F.when(F.col("line") == "999", F.raise_error(F.lit("made-up failure"))).otherwise(F.col("line"))
        write_text_files(lines.withColumn("line", fails), str(tmp_path / "failed"))
    assert not (tmp_path / "failed").exists()
    write_text_files(lines.coalesce(1), str(tmp_path / "whole"))
    assert sorted(os.listdir(tmp_path / "whole")) == [f"{i}.txt" for i in range(10)]
    assert (tmp_path / "whole" / "3.txt").read_text().split() == [str(i) for i in range(300, 400)]
