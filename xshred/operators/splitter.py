"""Split XML documents into records, in parallel even within one document.

Documents come from a table with one row per landed file (:func:`split_records`)
or from files read by path (:func:`split_blocks`, used by
:mod:`xshred.sources.files`).  The result has one row per record with its
1-based ``ordinal`` in the document, its exact source text and whether it is
corrupt, plus a summary per document.

How the work is spread:

1. A document up to ``piece_chars`` long is scanned in the task that reads it.
   A longer one is cut into pieces where one record seems to end and the next
   to start; other tasks scan them.
2. :func:`xshred.operators.tokenizer.scan_piece` finds the records of a piece
   and expat checks each record alone.
3. Every piece but a document's last must end between records.  If one does
   not, its cut fell inside a comment, a CDATA section or a nested element:
   that piece is joined to its successor and scanned again, until all cuts are
   sound.  So results never depend on where the cuts fell.
4. Ordinals, byte offsets and ids come from prefix sums over the small table of
   per-piece counts, never from a window over the records themselves.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from xshred.operators import keys, tokenizer
from xshred.session import work_dir
from xshred.sources import encodings
from xshred.sources.encodings import UNFIT

# A document longer than this is cut into pieces scanned by separate tasks.
DEFAULT_PIECE_CHARS = 8 * 1024 * 1024
_BATCH_CHARS = 4 * 1024 * 1024
_BATCH_ROWS = 10_000
_END = (1 << 63) - 1
# Tasks that documents are dealt to, each with about so much text: a Python worker may hold all of its task's.
_TASKS_PER_CORE, _TASK_BYTES = 2, 32 * 1024 * 1024
# The first ids of the files of so many pieces, two numbers each, fit into every task.
_FEW_PIECES = 1_000_000


def _scan_schema(id_type: T.DataType) -> T.StructType:
    """Rows of a scan: records, one summary per piece, and text still to be scanned.

    ``is_record`` is true for a record, false for a summary and NULL for text,
    which ``record_xml`` then holds; ``continues`` marks text that belongs to
    the text before it.
    """
    return T.StructType([T.StructField("file_id", id_type)] + list(T._parse_datatype_string(
        "piece_no bigint, is_record boolean, continues boolean, record_xml string, "
        "local_idx int, is_corrupt boolean, record_bytes bigint, local_bytes_before bigint, local_good_idx int, "
        "n_records int, n_good int, piece_record_bytes bigint, end_state string, skeleton string, "
        "root_name string, root_tag string, root_attrs map<string,string>, wrappers array<string>, strays array<string>, "
        "piece_chars bigint, unfit bigint").fields))


def _scan_rows(file_id, piece_no: int, text: str, row_tag: str, wrappers=None) -> Iterator[dict]:
    """The records of one piece, then its summary."""
    found = tokenizer.scan_piece(text, row_tag, piece_no == 0, wrappers if piece_no else None)
    key = {"file_id": file_id, "piece_no": piece_no}
    total = good = 0
    for idx, (start, end, cut) in enumerate(found.records):
        xml = text[start:end]
        size = len(xml.encode("utf-8", "replace"))
        corrupt = cut or not (start in found.sound or tokenizer.is_wellformed(xml))
        yield key | {"is_record": True, "record_xml": xml, "local_idx": idx, "is_corrupt": corrupt,
                     "record_bytes": size, "local_bytes_before": total, "local_good_idx": -1 if corrupt else good}
        total += size
        good += not corrupt
    yield key | {
        "is_record": False, "n_records": len(found.records), "n_good": good, "piece_record_bytes": total,
        "end_state": found.end_state, "skeleton": found.skeleton, "root_name": found.root_name,
        "root_tag": found.root_tag if found.root_tag and tokenizer.is_wellformed(f"{found.root_tag}</{found.root_name}>") else None,
        "root_attrs": list(tokenizer.start_tag_attributes(found.root_tag).items()) if found.root_tag else None,
        "wrappers": found.wrappers, "strays": sorted(found.strays), "piece_chars": len(text),
        "unfit": text.count(UNFIT)}


def _mapped(df: DataFrame, rows: Callable[[Iterator[dict]], Iterable[dict]]) -> DataFrame:
    """Apply ``rows`` to the rows of each partition, passed on in batches of bounded size."""
    schema = _scan_schema(df.schema["file_id"].dataType)

    def run(batches):
        arrow = to_arrow_schema(schema)
        held, size = [], 0
        for row in rows(chain.from_iterable(map(_dicts, batches))):
            held.append(row)
            size += len(row.get("record_xml") or "")
            if size >= _BATCH_CHARS or len(held) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(held, schema=arrow)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema=arrow)

    return df.mapInArrow(run, schema)


def _dicts(batch: pa.RecordBatch) -> Iterator[dict]:
    columns = [batch.column(n) for n in batch.schema.names]
    for i in range(batch.num_rows):
        yield {n: c[i].as_py() for n, c in zip(batch.schema.names, columns)}


def _document_rows(row_tag: str, piece_chars: int):
    """Scan short documents; cut long ones into text for other tasks."""
    boundary = re.compile(f"</{re.escape(row_tag)}\\s*>(?=\\s*<(?:!--|{re.escape(row_tag)}[\\s/>]))")

    def rows(docs):
        for doc in docs:
            body, start, piece_no = doc["body"] or "", 0, 0
            while len(body) - start > piece_chars and (hit := boundary.search(body, start + piece_chars)):
                yield {"file_id": doc["file_id"], "piece_no": piece_no, "record_xml": body[start:hit.end()]}
                start, piece_no = hit.end(), piece_no + 1
            if piece_no:
                yield {"file_id": doc["file_id"], "piece_no": piece_no, "record_xml": body[start:]}
            else:
                yield from _scan_rows(doc["file_id"], 0, body, row_tag)

    return rows


def _block_rows(row_tag: str, piece_chars: int, scan: bool):
    """Join the fragments of each file block to pieces, and scan those that are complete.

    A fragment is the text between two occurrences of ``<row_tag``.  What comes
    before a block's first record continues the block before it, so this text
    and the last piece of a block are left for a later scan.
    """
    opener = f"<{row_tag}"
    closed = re.compile(f"</{re.escape(row_tag)}\\s*>\\s*\\Z")

    def rows(fragments):
        for (file_id, start), block in groupby(fragments, key=lambda f: (f["file_id"], f["block_start"])):
            parts: list[str] = []
            size, piece_no, head = 0, start, start > 0

            def piece(complete: bool):
                text = "".join(parts)
                if scan and complete:
                    return _scan_rows(file_id, piece_no, text, row_tag)
                return [{"file_id": file_id, "piece_no": piece_no, "record_xml": text, "continues": head}]

            for fragment in block:
                text = encodings.decode(fragment["value"], fragment["encoding"])
                text = text.removeprefix("\ufeff") if start == 0 and not parts else text
                if parts and (head or size >= piece_chars) and text[:1] in " \t\r\n/>" and closed.search(parts[-1][-200:]):
                    yield from piece(complete=not head)
                    parts, size, piece_no, head = [], 0, piece_no + 1, False
                parts.append(text if start == 0 and not piece_no and not parts else opener + text)
                size += len(text)
                last_block = fragment["last_block"]
            yield from piece(complete=last_block and not head)

    return rows


def _scan_text(text: DataFrame, row_tag: str) -> DataFrame:
    return _mapped(text.select("file_id", "piece_no", "record_xml", "wrappers"), lambda pieces: chain.from_iterable(
        _scan_rows(p["file_id"], p["piece_no"], p["record_xml"], row_tag, p["wrappers"]) for p in pieces))


def _scan_spans(text: DataFrame, spans: DataFrame, row_tag: str) -> DataFrame:
    """Join the text of each span ``[start, end)`` of piece numbers and scan it as one piece."""
    inside = text.select("file_id", "piece_no", "record_xml").join(spans, "file_id") \
        .filter((F.col("piece_no") >= F.col("start")) & (F.col("piece_no") < F.col("end")))
    whole = inside.groupBy("file_id", "start").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece_no", "record_xml"))),
                                 lambda p: p["record_xml"]), "").alias("record_xml"),
        F.first("wrappers").alias("wrappers"))
    return _scan_text(whole.withColumnRenamed("start", "piece_no"), row_tag)


def _bad_spans(scanned: DataFrame, reach: int) -> DataFrame:
    """Spans to scan again: pieces with a bad cut, each joined to the next ``reach`` pieces."""
    order = Window.partitionBy("file_id").orderBy("piece_no")
    pieces = (
        scanned.filter(~F.col("is_record"))
        .select("file_id", "piece_no", "strays", "end_state",
                F.first("wrappers", ignorenulls=True).over(order).alias("wrappers"),
                F.lead("piece_no", 1, _END).over(order).alias("end"))
        .withColumn("open", (F.col("end_state") != tokenizer.BETWEEN) & (F.col("end") < _END))
        .withColumn("joined", F.coalesce(F.max("open").over(order.rowsBetween(-reach, -1)), F.lit(False)))
        .withColumn("start", F.max(F.when(~F.col("joined"), F.col("piece_no"))).over(order)))
    return pieces.groupBy("file_id", "start").agg(
        F.max("end").alias("end"), F.first("wrappers").alias("wrappers"),
        F.bool_or(F.col("open") | F.arrays_overlap("strays", "wrappers")).alias("again"),
    ).filter("again").drop("again")


def _settled(scanned: DataFrame, text: DataFrame, row_tag: str, held: list[DataFrame]) -> DataFrame:
    """Scan pieces again until every cut lies between two records.

    A piece that stays open takes in four times as many successors each time.
    ``held`` lists the persisted frames behind the result.
    """
    work_dir(scanned.sparkSession)
    reach = 1
    while True:
        # a checkpoint, so that the plan does not double with each turn
        spans = _bad_spans(scanned, reach).checkpoint()
        if spans.isEmpty():
            return scanned
        s = spans.select(F.col("file_id").alias("_file"), "start", "end")
        sound = scanned.join(s, (F.col("file_id") == F.col("_file")) & (F.col("piece_no") >= F.col("start"))
                             & (F.col("piece_no") < F.col("end")), "left_anti")
        scanned = sound.unionByName(_scan_spans(text, spans, row_tag)).persist(StorageLevel.MEMORY_AND_DISK)
        held.append(scanned)
        reach *= 4


def dealt(docs: DataFrame, text: str, key: str) -> DataFrame:
    """``docs`` dealt to tasks by ``key``, so many that each gets about 32 MB of column ``text``."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(max(_TASKS_PER_CORE * cores, -(-size // _TASK_BYTES)), key)


@dataclass
class SplitResult:
    """Records of a set of documents and one summary row per document.

    ``records``: ``file_id, piece_no, ordinal, record_xml, is_corrupt,
    record_bytes, bytes_before, good_ordinal, record_id`` and the carried
    file columns.  ``piece_no`` is the scanned piece the record came from;
    ``(file_id, piece_no)`` blocks bound every later per-block window.
    ``good_ordinal`` counts good records within the file (NULL for corrupt
    ones); ``record_id`` numbers good records 1, 2, ... in
    ``(file_id, ordinal)`` order over all documents; ``bytes_before`` is the
    UTF-8 size of the file's earlier records.

    ``files``: ``file_id, records, good_records, corrupt_records,
    record_bytes, body_chars, unfit, root_name, root_tag, root_attrs, skeleton``
    (``unfit`` counts places with bytes that don't fit the file's encoding) and
    the carried file columns, one row per input document (zero-byte ones
    included, unless they were read by path).  ``root_tag`` is the root's start
    tag as sent, NULL where it is not well-formed.

    ``texts``: ``file_id, record_xml`` of the good records, read without the join that
    tells their places.
    """

    records: DataFrame
    files: DataFrame
    held: list[DataFrame] = field(default_factory=list)
    texts: DataFrame | None = None

    def good(self) -> DataFrame:
        return self.records.filter(~F.col("is_corrupt"))

    def unpersist(self) -> None:
        """Release the scanned text, which both tables are made from."""
        for df in self.held:
            df.unpersist()


def split_records(
    files: DataFrame,
    row_tag: str,
    *,
    id_col: str = "file_id",
    body_col: str = "body",
    carry: tuple[str, ...] = ("path", "sender", "landed_at"),
    piece_chars: int = DEFAULT_PIECE_CHARS,
    rebalance: bool = True,
) -> SplitResult:
    """Split every document of ``files`` into its ``row_tag`` records.

    ``files`` holds one row per document; ``id_col`` must be unique.  With
    ``rebalance``, documents are dealt to tasks by id first, more of them the more text
    there is, as a table's partitions may leave most of it to a few.  The scanned text is
    persisted, because counts, offsets and records all read it; call
    :meth:`SplitResult.unpersist` when done.
    """
    carry = tuple(c for c in carry if c in files.columns and c != id_col)
    docs = files.select(F.col(id_col).cast("long").alias("file_id"), F.col(body_col).alias("body"))
    if rebalance:
        docs = dealt(docs, "body", "file_id")
    first = _mapped(docs, _document_rows(row_tag, piece_chars)).persist(StorageLevel.MEMORY_AND_DISK)
    held = [first]
    scanned = first.filter("is_record IS NOT NULL")
    text = first.filter("is_record IS NULL")
    if text.count():
        pieces = _scan_text(text.repartition("file_id", "piece_no"), row_tag).persist(StorageLevel.MEMORY_AND_DISK)
        held.append(pieces)
        scanned = _settled(scanned.unionByName(pieces), text, row_tag, held)
    attrs = files.select(F.col(id_col).cast("long").alias("file_id"), *carry)
    return _result(scanned, row_tag, held, attrs, carry)


def split_blocks(fragments: DataFrame, row_tag: str, piece_chars: int = DEFAULT_PIECE_CHARS) -> SplitResult:
    """Split documents that arrive in blocks, each block read by one task.

    ``fragments``: ``file_id string, block_start long, last_block boolean, encoding
    string, value binary``, the text between two occurrences of ``<row_tag``; the rows
    of one block follow each other in order.
    """
    first = _mapped(fragments, _block_rows(row_tag, piece_chars, scan=True)).persist(StorageLevel.MEMORY_AND_DISK)
    held = [first]
    scanned = first.filter("is_record IS NOT NULL")
    edges = first.filter("is_record IS NULL")
    if edges.count():
        order = Window.partitionBy("file_id").orderBy("piece_no")
        spans = edges.filter(~F.col("continues")).select(
            "file_id", F.col("piece_no").alias("start"), F.lead("piece_no", 1, _END).over(order).alias("end"),
            F.lit(None).cast("array<string>").alias("wrappers"))
        joined = _scan_spans(edges, spans, row_tag).persist(StorageLevel.MEMORY_AND_DISK)
        held.append(joined)
        scanned = scanned.unionByName(joined)
    text = _mapped(fragments, _block_rows(row_tag, piece_chars, scan=False))
    return _result(_settled(scanned, text, row_tag, held), row_tag, held)


def _result(scanned: DataFrame, row_tag: str, held: list[DataFrame], attrs: DataFrame | None = None,
            carry: tuple[str, ...] = ()) -> SplitResult:
    """Number the scanned records and sum up each document."""
    summaries = scanned.filter(~F.col("is_record"))
    by_file = Window.partitionBy("file_id").orderBy("piece_no").rowsBetween(
        Window.unboundedPreceding, -1)
    piece_offsets = summaries.select(
        "file_id",
        "piece_no",
        F.coalesce(F.sum("n_records").over(by_file), F.lit(0)).alias("rec_offset"),
        F.coalesce(F.sum("n_good").over(by_file), F.lit(0)).alias("good_offset"),
        F.coalesce(F.sum("piece_record_bytes").over(by_file), F.lit(0)).alias("bytes_offset"),
    )
    per_file = summaries.groupBy("file_id").agg(
        F.sum("n_records").cast("int").alias("records"),
        F.sum("n_good").cast("int").alias("good_records"),
        F.sum("piece_record_bytes").alias("record_bytes"),
        F.sum("piece_chars").alias("body_chars"),
        F.sum("unfit").alias("unfit"),
        F.max("root_name").alias("root_name"),
        F.max("root_tag").alias("root_tag"),
        F.first(F.when(F.col("piece_no") == 0, F.col("root_attrs")), ignorenulls=True).alias("root_attrs"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece_no", "skeleton"))),
                                 lambda s: s["skeleton"]), "").alias("skeleton"),
    ).withColumn(
        # neighbouring records of different pieces collapse like those of one piece
        "skeleton", F.regexp_replace("skeleton", f"<{row_tag}/>(\\s*<{row_tag}/>)+", f"<{row_tag}/>"))
    offsets = piece_offsets if attrs is None else piece_offsets.join(attrs, "file_id")
    # One row per piece. It is computed first, because only a known size lets Spark plan a
    # broadcast where that fits; else each use of the records would shuffle all their text.
    offsets = offsets.persist(StorageLevel.MEMORY_AND_DISK)
    held.append(offsets)
    # Dense ids over good records follow from the good records of earlier files.
    # The optimizer drops this left join from plans that do not read record_id.
    ids = keys.offsets(per_file, ("file_id",), "good_records", "id_offset")
    if offsets.count() <= _FEW_PIECES:
        ids = F.broadcast(ids)
    recs = scanned.filter(F.col("is_record")).join(offsets, ["file_id", "piece_no"]).join(ids, "file_id", "left")
    good_ordinal = F.when(~F.col("is_corrupt"), F.col("good_offset") + F.col("local_good_idx") + 1)
    records = recs.select(
        "file_id",
        "piece_no",
        (F.col("rec_offset") + F.col("local_idx") + 1).cast("int").alias("ordinal"),
        "record_xml",
        "is_corrupt",
        "record_bytes",
        (F.col("bytes_offset") + F.col("local_bytes_before")).alias("bytes_before"),
        good_ordinal.cast("int").alias("good_ordinal"),
        (F.col("id_offset") + good_ordinal).cast("long").alias("record_id"),
        *carry,
    )
    file_rows = per_file.withColumn("corrupt_records", F.col("records") - F.col("good_records"))
    if attrs is not None:
        file_rows = file_rows.join(attrs, "file_id")
    texts = scanned.filter(F.col("is_record") & ~F.col("is_corrupt")).select("file_id", "record_xml")
    return SplitResult(records=records, files=file_rows, held=held, texts=texts)
