"""Shred parsed records into flat parent and child tables.

A *mapping* names output tables and, for each, an ordered list of
``{"column", "source", "type"?}`` entries.  ``source`` is a dotted path into
the record (``_X`` an attribute, ``_VALUE`` the text of an element with
attributes) or one of ``record_id``, ``ingestion_timestamp`` and
``source_file``; ``type`` is a Spark SQL type the text is cast to with the
plain-literal rules of :mod:`xshred.functions.values`.

A table whose paths cross no repeated element is a *main* table: one row per
record.  Otherwise its repeated elements must form one chain (each inside the
previous); the table has one row per element of the deepest one, exploded
outer level by level, so a parent without children keeps one row with NULL
child columns and NULL ``pos``.  Paths under a repeated element resolve per
element; other paths repeat the parent's value.  ``record_id`` in a child
table is the id of the immediate parent row: the record for one level of
repetition, the parent level's row id below that.

Automatic mode derives the tables from a schema: one main table of all
struct leaves outside arrays, and one child table per repeated element.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xshred.functions import schemas, values
from xshred.operators import keys

SPECIAL_SOURCES = ("record_id", "ingestion_timestamp", "source_file")
RULES = ("not_list", "duplicate_column", "sibling_arrays", "unknown_path")


class MappingError(ValueError):
    """A mapping broke one of :data:`RULES`; ``code`` names the rule."""

    def __init__(self, code: str, message: str):
        super().__init__(f"{code}: {message}")
        self.code = code


@dataclass
class ColumnSpec:
    column: str
    source: str
    type: str | None = None

    @property
    def path(self) -> tuple[str, ...]:
        return schemas.split_path(self.source)

    @property
    def special(self) -> bool:
        return self.source in SPECIAL_SOURCES


@dataclass
class TablePlan:
    name: str
    columns: list[ColumnSpec]
    chain: list[tuple[str, ...]] = field(default_factory=list)


def load_mapping(body: str | dict) -> dict[str, list[ColumnSpec]]:
    """Read a mapping from JSON text or a dict; checks the ``not_list`` rule."""
    raw = json.loads(body) if isinstance(body, str) else body
    if not isinstance(raw, dict):
        raise MappingError("not_list", "a mapping is an object of tables")
    tables: dict[str, list[ColumnSpec]] = {}
    for name, entries in raw.items():
        if not isinstance(entries, list) or not all(
            isinstance(e, dict) and "column" in e and "source" in e for e in entries
        ):
            raise MappingError("not_list", f"table {name!r} is not a list of {{column, source}}")
        tables[name] = [ColumnSpec(e["column"], e["source"], e.get("type")) for e in entries]
    return tables


def _chain(specs: list[ColumnSpec], schema: T.StructType, table: str) -> list[tuple[str, ...]]:
    arrays: set[tuple[str, ...]] = set()
    for spec in specs:
        if spec.special:
            continue
        found = schemas.field_at(schema, spec.path)
        if found is not None:
            arrays.update(found[1])
    chain = sorted(arrays, key=len)
    for outer, inner in zip(chain, chain[1:]):
        if inner[: len(outer)] != outer:
            raise MappingError("sibling_arrays",
                               f"table {table!r} reads {'.'.join(outer)} and {'.'.join(inner)}")
    return chain


def check_mapping(mapping: dict[str, list[ColumnSpec]], array_schema: T.StructType,
                  present_schema: T.StructType | None = None) -> dict[str, TablePlan]:
    """Check the rules in order and return one plan per table.

    ``array_schema`` decides which paths are repeated; ``present_schema``
    (the schema found in the data, when known) decides which paths exist.
    Raises :class:`MappingError` for the first rule that fails.
    """
    present = present_schema if present_schema is not None else array_schema
    for name, specs in mapping.items():
        seen: set[str] = set()
        for spec in specs:
            if spec.column in seen:
                raise MappingError("duplicate_column", f"{name}.{spec.column} appears twice")
            seen.add(spec.column)
    plans = {name: TablePlan(name, specs, _chain(specs, array_schema, name))
             for name, specs in mapping.items()}
    for name, specs in mapping.items():
        for spec in specs:
            if not spec.special and schemas.field_at(present, spec.path) is None:
                raise MappingError("unknown_path", f"{name}.{spec.column}: {spec.source}")
    return plans


def validate(body: str | dict, array_schema: T.StructType,
             present_schema: T.StructType | None = None) -> str | None:
    """The first broken rule of a mapping, or None when it is valid."""
    try:
        check_mapping(load_mapping(body), array_schema, present_schema)
    except MappingError as err:
        return err.code
    return None


def _get(base: Column, path: tuple[str, ...]) -> Column:
    c = base
    for part in path:
        c = c.getField(part)
    return c


def _typed(col: Column, spec: ColumnSpec, schema_type: T.DataType | None) -> Column:
    if spec.type:
        return values.cast_text(col, spec.type).alias(spec.column)
    return col.alias(spec.column)


def paths_of(plans: dict[str, TablePlan]) -> list[tuple[str, ...]]:
    """Every record path the plans read (to prune the parse schema)."""
    return sorted({s.path for p in plans.values() for s in p.columns if not s.special})


def shred_table(parsed: DataFrame, plan: TablePlan, schema: T.StructType, run_ts,
                rec: str = "rec", with_row_id: bool = False, keep_keys: bool = False) -> DataFrame:
    """One output table of a mapping from records parsed into struct ``rec``.

    ``parsed`` must hold good records only, with ``record_id``, ``path``,
    ``file_id``, ``piece_no`` and ``ordinal``.  Child tables get ``pos``
    (0-based position within the deepest repeated element) right after a
    leading ``record_id`` column, or first.  With ``with_row_id`` a child
    table also gets ``row_id``: a dense id over all its rows, placeholders
    included, in (record, position) order; deeper tables use it as their
    ``record_id``.  With ``keep_keys`` a child table also keeps
    ``file_id, piece_no, ordinal`` and ``_order_pos`` (its positions as a
    struct), for numbering its rows later.
    """
    base = F.col(rec)

    def special(spec: ColumnSpec, parent_key: Column) -> Column:
        if spec.source == "record_id":
            return parent_key.cast("long").alias(spec.column)
        if spec.source == "ingestion_timestamp":
            return F.lit(run_ts).cast("timestamp").alias(spec.column)
        return F.col("path").alias(spec.column)

    if not plan.chain:
        cols = [special(s, F.col("record_id")) if s.special else _typed(_get(base, s.path), s, None)
                for s in plan.columns]
        return parsed.select(*cols)

    # explode level by level; keep what each level's columns need
    df = parsed.select("file_id", "piece_no", "ordinal", "record_id", "path", rec)
    df = df.withColumn("_parent_key", F.col("record_id"))
    level_col = rec
    prev: tuple[str, ...] = ()
    for depth, arr in enumerate(plan.chain):
        rel = arr[len(prev):]
        is_last = depth == len(plan.chain) - 1
        if not is_last:
            # row ids of this level, placeholders included, become parent keys
            sizes = F.greatest(F.lit(1), values.count_of(_get(F.col(level_col), rel)))
            if depth == 0:
                df = keys.prefix_sum(df, sizes, "_lvl_offset")
            else:
                df = _prefix_within(df, sizes, "_lvl_offset")
        exploded_alias = f"_e{depth}"
        df = df.select("*", F.posexplode_outer(_get(F.col(level_col), rel)).alias(
            f"_pos{depth}", exploded_alias))
        if not is_last:
            df = df.withColumn(
                "_parent_key",
                F.col("_lvl_offset") + F.coalesce(F.col(f"_pos{depth}"), F.lit(0)) + 1,
            ).drop("_lvl_offset")
        df = df.withColumn(f"_scope{depth}", F.col(exploded_alias))
        level_col = exploded_alias
        prev = arr

    def resolve(spec: ColumnSpec) -> Column:
        path = spec.path
        for depth in range(len(plan.chain) - 1, -1, -1):
            arr = plan.chain[depth]
            if path[: len(arr)] == arr:
                rel = path[len(arr):]
                return _get(F.col(f"_e{depth}"), rel) if rel else F.col(f"_e{depth}")
        return _get(base, path)

    last = len(plan.chain) - 1
    cols: list[Column] = []
    pos_col = F.col(f"_pos{last}").cast("int").alias("pos")
    for i, spec in enumerate(plan.columns):
        if spec.special:
            key = F.col("record_id") if last == 0 else F.col("_parent_key")
            cols.append(special(spec, key))
        else:
            cols.append(_typed(resolve(spec), spec, None))
        if i == 0 and spec.source == "record_id":
            cols.append(pos_col)
    if not (plan.columns and plan.columns[0].source == "record_id"):
        cols.insert(0, pos_col)
    if with_row_id:
        df = _row_ids(df, last)
        cols.append(F.col("row_id"))
    if keep_keys:
        order_pos = F.struct(*[F.col(f"_pos{d}") for d in range(last + 1)])
        cols += [F.col("file_id"), F.col("piece_no"), F.col("ordinal"), order_pos.alias("_order_pos")]
    return df.select(*cols)


def _prefix_within(df: DataFrame, sizes: Column, out: str) -> DataFrame:
    """Running offset of ``sizes`` over rows of a deeper level.

    Rows are in (block, ordinal, parent positions) order; the per-record part
    is a window over one record's rows.
    """
    pos_cols = sorted(c for c in df.columns if c.startswith("_pos"))
    per_row = df.withColumn("_sz", sizes.cast("long"))
    by_record = F.sum("_sz").over(
        _record_window(pos_cols).rowsBetween(Window.unboundedPreceding, -1))
    per_row = per_row.withColumn("_within", F.coalesce(by_record, F.lit(0)))
    totals = keys.prefix_sum(
        per_row.groupBy("file_id", "piece_no", "ordinal").agg(F.sum("_sz").alias("_rec_total")),
        F.col("_rec_total"), "_rec_offset")
    return (per_row.join(totals.select("file_id", "piece_no", "ordinal", "_rec_offset"),
                         ["file_id", "piece_no", "ordinal"])
            .withColumn(out, F.col("_rec_offset") + F.col("_within"))
            .drop("_sz", "_within", "_rec_offset"))


def _record_window(pos_cols: list[str]):
    return Window.partitionBy("file_id", "piece_no", "ordinal").orderBy(
        *[F.col(c).asc_nulls_first() for c in pos_cols])


def _row_ids(df: DataFrame, last: int) -> DataFrame:
    pos_cols = [f"_pos{d}" for d in range(last + 1)]
    ones = F.lit(1)
    within = F.count(ones).over(
        Window.partitionBy("file_id", "piece_no", "ordinal")
        .orderBy(*[F.col(c).asc_nulls_first() for c in pos_cols])
        .rowsBetween(Window.unboundedPreceding, -1))
    per_row = df.withColumn("_within", F.coalesce(within, F.lit(0)))
    totals = keys.prefix_sum(
        per_row.groupBy("file_id", "piece_no", "ordinal").agg(F.count(ones).alias("_n")),
        F.col("_n"), "_rec_offset")
    return (per_row.join(totals.select("file_id", "piece_no", "ordinal", "_rec_offset"),
                         ["file_id", "piece_no", "ordinal"])
            .withColumn("row_id", F.col("_rec_offset") + F.col("_within") + 1)
            .drop("_within", "_rec_offset"))


def apply_mapping(parsed: DataFrame, plans: dict[str, TablePlan], schema: T.StructType,
                  run_ts, rec: str = "rec") -> dict[str, DataFrame]:
    """Every table of a checked mapping, as lazy DataFrames."""
    parents = {tuple(p.chain[:-1]) for p in plans.values() if len(p.chain) > 1}
    return {
        name: shred_table(parsed, plan, schema, run_ts, rec,
                          with_row_id=bool(plan.chain) and tuple(plan.chain) in parents)
        for name, plan in plans.items()
    }


# ---------------------------------------------------------------- automatic


def derive_plans(schema: T.StructType, main_name: str = "main_table") -> dict[str, TablePlan]:
    """Table plans derived from a record schema.

    The main table keeps every leaf outside arrays, named by its path with
    ``_`` between parts.  Each repeated element at any depth gets a table
    ``<path with _>_table`` holding ``parent_id`` (the immediate parent row's
    id) and the element's leaves, or ``value`` for repeated text.
    """
    main = [ColumnSpec("record_id", "record_id"), ColumnSpec("ingestion_timestamp", "ingestion_timestamp"),
            ColumnSpec("source_file", "source_file")]
    tables: dict[str, list[ColumnSpec]] = {}
    elements: dict[str, tuple[str, ...]] = {}

    def leaves(dtype: T.DataType, path: tuple[str, ...], out: list[tuple[str, ...]]) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                sub = path + (f.name,)
                if isinstance(f.dataType, T.ArrayType):
                    child(f.dataType, sub)
                else:
                    leaves(f.dataType, sub, out)
        else:
            out.append(path)

    def child(dtype: T.ArrayType, path: tuple[str, ...]) -> None:
        elem = dtype.elementType
        cols = [ColumnSpec("parent_id", "record_id"), ColumnSpec("ingestion_timestamp", "ingestion_timestamp")]
        if isinstance(elem, T.StructType):
            found: list[tuple[str, ...]] = []
            leaves(elem, path, found)
            cols += [ColumnSpec("_".join(p[len(path):]), ".".join(p)) for p in found]
        else:
            cols.append(ColumnSpec("value", ".".join(path)))
        name = "_".join(path) + "_table"
        tables[name], elements[name] = cols, path

    found_main: list[tuple[str, ...]] = []
    leaves(schema, (), found_main)
    main += [ColumnSpec("_".join(p), ".".join(p)) for p in found_main]
    plans = check_mapping({main_name: main, **tables}, schema)
    for name, path in elements.items():
        # an element that only holds repeated ones has no column to tell its chain
        plans[name].chain = schemas.field_at(schema, path)[1]
    return plans


def flatten(df: DataFrame, struct_col: str, delimiter: str = "_", keep: tuple[str, ...] = ()) -> DataFrame:
    """One column per leaf of ``struct_col``, path parts joined by ``delimiter``.

    Arrays stay arrays.  An array inside a present parent element is an empty
    array when the element holds no item, and NULL when the parent is absent.
    Two paths that flatten to one name raise ``ValueError``.
    """
    dtype = df.schema[struct_col].dataType
    cols: list[Column] = [F.col(c) for c in keep]
    names: set[str] = set(keep)

    def walk(dt: T.DataType, path: tuple[str, ...], col: Column, parent: Column | None) -> None:
        if isinstance(dt, T.StructType):
            for f in dt.fields:
                walk(f.dataType, path + (f.name,), col.getField(f.name), col)
            return
        name = delimiter.join(path)
        if name in names:
            raise ValueError(f"two paths flatten to {name!r}")
        names.add(name)
        if isinstance(dt, T.ArrayType) and parent is not None and len(path) > 1:
            col = F.when(parent.isNotNull(), F.coalesce(col, F.array().cast(dt)))
        cols.append(col.alias(name))

    assert isinstance(dtype, T.StructType)
    for f in dtype.fields:
        walk(f.dataType, (f.name,), F.col(struct_col).getField(f.name), None)
    return df.select(*cols)


def promote_attributes(df: DataFrame, struct_col: str, prefix: str = "_",
                       keep: tuple[str, ...] = ("file_id", "ordinal"),
                       reserved: tuple[str, ...] = ("_corrupt_record", "_VALUE")) -> DataFrame:
    """Top-level attributes first with the prefix stripped, then text elements.

    Struct and array elements are left out.  Reserved names keep their
    prefix.  A stripped name that equals an element name raises
    ``ValueError``.
    """
    dtype = df.schema[struct_col].dataType
    assert isinstance(dtype, T.StructType)
    attrs, elems = [], []
    for f in dtype.fields:
        if isinstance(f.dataType, (T.StructType, T.ArrayType)):
            continue
        if f.name.startswith(prefix) and f.name not in reserved:
            attrs.append((f.name[len(prefix):], f.name))
        else:
            elems.append((f.name, f.name))
    clash = {a for a, _ in attrs} & {e for e, _ in elems}
    if clash:
        raise ValueError(f"stripped attribute names clash with elements: {sorted(clash)}")
    base = F.col(struct_col)
    return df.select(*keep, *[base.getField(src).alias(name) for name, src in attrs + elems])
