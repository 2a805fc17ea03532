"""Mappings: checks, child tables at any depth, flattening and prefix stripping."""

from __future__ import annotations

from datetime import datetime

import pytest

from xshred.functions import schemas
from xshred.operators import parse, shred
from xshred.operators.splitter import split_records

RUN = datetime(2026, 1, 1)


def test_mapping_rules_in_order(spark):
    schema = schemas.parse_ddl(schemas.ORDER_DDL)
    ok = {"h": [{"column": "id", "source": "record_id"}, {"column": "o", "source": "_OrderID"}]}
    assert shred.validate(ok, schema) is None
    assert shred.validate({"h": {"column": "o", "source": "_OrderID"}}, schema) == "not_list"
    assert shred.validate({"h": [{"column": "o", "source": "_OrderID"},
                                 {"column": "o", "source": "_Status"}]}, schema) == "duplicate_column"
    assert shred.validate({"h": [{"column": "i", "source": "OrderItems.Item._ItemID"},
                                 {"column": "t", "source": "Tags.Tag"}]}, schema) == "sibling_arrays"
    assert shred.validate({"h": [{"column": "c", "source": "Promotion._Code"}]}, schema) == "unknown_path"


# Made-up three-level patient records: visits with and without prescriptions,
# and a patient without visits.
PATIENTS = ('<Patients><Patient PatientID="P1"><Visits>'
            '<Visit VisitID="V1"><Prescriptions><Prescription DrugName="a"/><Prescription DrugName="b"/>'
            '</Prescriptions></Visit><Visit VisitID="V2"><Prescriptions/></Visit></Visits></Patient>'
            '<Patient PatientID="P2"/></Patients>')


def test_three_levels_with_placeholders(spark):
    files = spark.createDataFrame([(1, "/p.xml", PATIENTS)], "file_id bigint, path string, body string")
    split = split_records(files, "Patient")
    good = parse.parse(split.good(), schemas.PATIENT_DDL)
    mapping = {
        "visit": [{"column": "parent_id", "source": "record_id"},
                  {"column": "visit_id", "source": "Visits.Visit._VisitID"}],
        "prescription": [{"column": "parent_id", "source": "record_id"},
                         {"column": "visit_id", "source": "Visits.Visit._VisitID"},
                         {"column": "drug", "source": "Visits.Visit.Prescriptions.Prescription._DrugName"}],
    }
    schema = schemas.parse_ddl(schemas.PATIENT_DDL)
    tables = shred.apply_mapping(good, shred.check_mapping(shred.load_mapping(mapping), schema), schema, RUN)
    visits = sorted((r["row_id"], r["parent_id"], r["pos"], r["visit_id"]) for r in tables["visit"].collect())
    assert visits == [(1, 1, 0, "V1"), (2, 1, 1, "V2"), (3, 2, None, None)]
    rx = sorted((r["parent_id"], r["pos"] if r["pos"] is not None else -1, r["visit_id"], r["drug"])
                for r in tables["prescription"].collect())
    assert rx == [(1, 0, "V1", "a"), (1, 1, "V1", "b"), (2, -1, "V2", None), (3, -1, None, None)]


def test_flatten_and_promote(spark):
    # a made-up transaction record for the test
    files = spark.createDataFrame(
        [(1, "/t.xml", '<T><Transaction TransactionID="T1"><Account AccountNumber="007"/><Tags/>'
                       '<TransactionType>debit</TransactionType></Transaction></T>')],
        "file_id bigint, path string, body string")
    good = parse.parse(split_records(files, "Transaction").good(), schemas.TRANSACTION_DDL)
    flat = shred.flatten(good, "rec", keep=("file_id",)).collect()[0]
    assert flat["Account__AccountNumber"] == "007" and flat["Tags_Tag"] == []
    promoted = shred.promote_attributes(good, "rec", keep=("file_id",))
    assert promoted.columns == ["file_id", "TransactionID", "Timestamp", "TransactionType", "OptionalField"]
    clash = good.selectExpr("file_id", "named_struct('_A', 'x', 'A', 'y') AS r")
    with pytest.raises(ValueError):
        shred.promote_attributes(clash, "r", keep=("file_id",))
    twin = good.selectExpr("file_id", "named_struct('a_b', 'x', 'a', named_struct('b', 'y')) AS r")
    with pytest.raises(ValueError):
        shred.flatten(twin, "r")
