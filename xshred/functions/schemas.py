"""Declared record schemas of the landed feeds, and schema path utilities.

Every leaf is declared as text: XML holds text until a job casts it, and a
declared string keeps ZIP codes, card digits and amounts exactly as sent.
Repeated elements are declared as arrays even when a record holds only one,
so that a child table never depends on what a sample happened to contain.

Attributes appear as ``_Name``; the text of an element that also has
attributes appears as ``_VALUE`` (Spark's XML conventions).
"""

from __future__ import annotations

from pyspark.sql import types as T

ADDRESS = "struct<Street:string,City:string,State:string,ZipCode:string,Country:string>"

ORDER_DDL = (
    "_OrderID string, _OrderDate string, _Status string, "
    "Customer struct<_CustomerID:string,_Name:string,_Email:string,_MemberSince:string>, "
    f"ShippingAddress {ADDRESS}, BillingAddress {ADDRESS}, "
    "OrderItems struct<Item:array<struct<_ItemID:string,_ProductName:string,_Category:string,"
    "_Quantity:string,_UnitPrice:string,Discount:struct<_Type:string,_VALUE:string>,Tax:string>>>, "
    "Payment struct<_PaymentMethod:string,_CardType:string,_LastFourDigits:string,"
    "_Verified:string,_Amount:string>, "
    "Notes string, "
    "RelatedOrders struct<Order:array<struct<_OrderID:string,_Relation:string>>>, "
    "Tags struct<Tag:array<string>>"
)

TRANSACTION_DDL = (
    "_TransactionID string, _Timestamp string, "
    "Account struct<_AccountNumber:string,_AccountType:string>, "
    "Amount struct<_Currency:string,_VALUE:string>, "
    "TransactionType string, "
    "Merchant struct<Name:string,MerchantID:string,Category:string>, "
    "Tags struct<Tag:array<string>>, "
    "OptionalField string"
)

PATIENT_DDL = (
    "_PatientID string, _DateOfBirth string, "
    "PersonalInfo struct<FirstName:string,LastName:string,Gender:string>, "
    "Visits struct<Visit:array<struct<_VisitID:string,_VisitDate:string,"
    "Diagnosis:struct<_Code:string,_VALUE:string>,"
    "Prescriptions:struct<Prescription:array<struct<_DrugName:string,_Dosage:string,"
    "_Frequency:string>>>>>>"
)

RECORD_DDL = "_ID string, Name string, Value string"

# feed name -> (landed table, row tag, declared record schema)
FEEDS = {
    "orders": ("order_files", "Order", ORDER_DDL),
    "transactions": ("txn_files", "Transaction", TRANSACTION_DDL),
    "patients": ("patient_files", "Patient", PATIENT_DDL),
    "records": ("record_files", "Record", RECORD_DDL),
}


def parse_ddl(ddl: str) -> T.StructType:
    """A ``StructType`` from a DDL string, without a Spark session."""
    return T._parse_datatype_string(ddl)


def split_path(path: str) -> tuple[str, ...]:
    """Dotted source path as a tuple of field names."""
    return tuple(p for p in path.split(".") if p)


def field_at(schema: T.StructType, path: tuple[str, ...]) -> tuple[T.DataType, list[tuple[str, ...]]] | None:
    """Type at ``path`` and the prefixes of ``path`` that are arrays.

    Array elements are stepped through transparently, so
    ``OrderItems.Item._ItemID`` resolves inside the ``Item`` array.  Returns
    ``None`` when the path does not exist.
    """
    current: T.DataType = schema
    arrays: list[tuple[str, ...]] = []
    for i, part in enumerate(path):
        while isinstance(current, T.ArrayType):
            current = current.elementType
        if not isinstance(current, T.StructType) or part not in current.fieldNames():
            return None
        current = current[part].dataType
        if isinstance(current, T.ArrayType):
            arrays.append(path[: i + 1])
    return current, arrays


def prune(schema: T.StructType, paths: list[tuple[str, ...]]) -> T.StructType:
    """Keep only the fields on ``paths`` (whole subtrees where a path ends)."""

    def keep(dtype: T.DataType, rest: list[tuple[str, ...]]) -> T.DataType:
        if isinstance(dtype, T.ArrayType):
            return T.ArrayType(keep(dtype.elementType, rest), dtype.containsNull)
        if not isinstance(dtype, T.StructType) or any(len(p) == 0 for p in rest):
            return dtype
        fields = []
        for f in dtype.fields:
            sub = [p[1:] for p in rest if p[0] == f.name]
            if sub:
                fields.append(T.StructField(f.name, keep(f.dataType, sub), f.nullable))
        return T.StructType(fields)

    pruned = keep(schema, [tuple(p) for p in paths])
    assert isinstance(pruned, T.StructType)
    return pruned


def leaf_paths(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], T.DataType, bool]]:
    """Every field path with its type and whether it is (or lies in) an array.

    Struct and leaf paths are both listed, in schema order.
    """
    out: list[tuple[tuple[str, ...], T.DataType, bool]] = []

    def walk(dtype: T.DataType, path: tuple[str, ...], repeated: bool) -> None:
        while isinstance(dtype, T.ArrayType):
            dtype = dtype.elementType
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                sub = path + (f.name,)
                out.append((sub, f.dataType, isinstance(f.dataType, T.ArrayType)))
                walk(f.dataType, sub, repeated)

    walk(schema, prefix, False)
    return out
