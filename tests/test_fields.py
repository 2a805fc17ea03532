"""Profiles of fields, their history by sender, and mappings drafted from them."""

from __future__ import annotations

import datetime

import pytest

from xshred.functions import schemas
from xshred.operators import shred
from xshred.operators.fields import field_profile, forms, record_fields
from xshred.operators.splitter import split_records
from xshred.plans.common import table
from xshred.plans.fields import field_history, mapping_draft
from xshred.plans.ingest import as_text_schema, infer_record_schema


@pytest.mark.parametrize(("value", "bits"), [
    ("7", 3), ("-0", 3), ("007", 0), ("9223372036854775808", 0), ("12345678901234567", 1), ("1.50", 2), ("1.505", 0), ("+1", 0),
    ("2026-02-28", 4), ("2026-02-30", 0), ("2026-2-3", 0), ("٣", 0), ("x", 0)])
def test_forms_of_values(value, bits):
    assert forms(value) == bits


def test_fields_of_a_record():
    found, repeated = record_fields('<A xmlns:n="u" b=" "><C>1<D e="1"/><D e="2.5"> <!-- x --></D></C><C> 2 </C><F>&lt;<![CDATA[a]]></F></A>')
    assert {path: tuple(f) for path, f in found.items()} == {"._": (0, -1), ".C": (2, 3), ".C.D._": (0, -1), ".C.D._e": (2, 2), ".F": (1, 0)}
    assert repeated == {".C", ".C.D"}


def test_profile_is_made_once(spark, capsys):
    field_profile(spark.createDataFrame([(1, "<A>x</A>")], "file_id long, record_xml string")).explain()
    assert "MapInArrow" not in capsys.readouterr().out


def test_history_by_sender(spark, tmp_path):
    records = [("s", 1, '<R a="1"/>'), ("s", 2, "<R><B>x</B></R>"), ("s", 2, "<R><B>x</B><B>y</B></R><R><B></R>"), ("s", 30, "<R><C/></R>"),
               ("s", 31, "<R><broken></R>"), ("t", 1, '<R a="1"><B k="">z</B></R>')]
    rows = [(i, f"/{i}", sender, datetime.datetime(2026, 1, day, i), f"<Rs>{xml}</Rs>") for i, (sender, day, xml) in enumerate(records)]
    spark.createDataFrame(rows, "file_id long, path string, sender string, landed_at timestamp, body string").write.parquet(f"{tmp_path}/r.parquet")
    found = sorted(map(tuple, field_history(spark, str(tmp_path), {"any": ("r", "R")}).collect()))
    at = [r[3] for r in rows]
    assert found == [("r", "s", "B._VALUE", 2, at[1], at[2], at[2], 1), ("r", "s", "_a", 1, at[0], at[0], None, 3),
                     ("r", "t", "B._VALUE", 1, at[5], at[5], None, 0), ("r", "t", "_a", 1, at[5], at[5], None, 0)]


def test_drafts_are_valid_mappings(spark, small, tmp_path):
    rows = mapping_draft(spark, small, out_dir=str(tmp_path / "drafts")).collect()
    assert len({(r["feed"], r["repeated_path"], r["column_name"]) for r in rows}) == len(rows)
    found = {(r["feed"], r["source"]): (r["repeated_path"], r["type"]) for r in rows}
    assert found["orders", "_OrderID"] == (None, "bigint") and found["orders", "Tags.Tag"] == ("Tags.Tag", "string")
    assert found["orders", "OrderItems.Item.Discount._VALUE"][0] == "OrderItems.Item"
    drafts = spark.read.parquet(str(tmp_path / "drafts")).collect()
    assert len(drafts) == len(schemas.FEEDS)
    for draft in drafts:
        landed, row_tag, _ = schemas.FEEDS[draft["feed"]]
        schema = as_text_schema(infer_record_schema(split_records(table(spark, small, landed), row_tag), row_tag))
        assert shred.validate(draft["body"], schema, schema) is None
