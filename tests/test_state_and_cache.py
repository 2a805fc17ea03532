"""Released caches, unreadable stream state, and value rules at their edges."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from xshred.functions import values
from xshred.operators.splitter import split_records
from xshred.streaming.landing import _earlier_batches


def test_unpersist_releases_the_scanned_text(spark):
    files = spark.createDataFrame([(1, "<Os><O/><O/></Os>")], "file_id long, body string")
    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    split = split_records(files, "O", carry=())
    assert split.records.count() == 2
    split.unpersist()
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == before


def test_unreadable_earlier_state_stops_the_batch(spark, tmp_path):
    folder = str(tmp_path / "state")
    assert _earlier_batches(spark, folder, 0) is None
    assert _earlier_batches(spark, folder, 3) is None
    os.makedirs(f"{folder}/batch_id=0")
    (tmp_path / "state" / "batch_id=0" / "part-0.parquet").write_bytes(b"damaged for this test")
    with pytest.raises(Exception):
        _earlier_batches(spark, folder, 1).collect()


def test_positive_amount_takes_any_length(spark):
    texts = ["0.00000000001", "1" * 31, "0.00", "-5", "N/A", "", None, " 7 "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(values.positive_amount(F.col("t"))).collect()
    assert [r[0] for r in rows] == [True, True, False, False, False, False, False, True]
