"""Removing passages that occur earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xshred.llm.tables import saved
from xshred.llm.words import find_words, slices, sliding_min, whole_windows, window_hashes

#: Length of a repeated window, and the length at which the search begins; it doubles until it gets there.
WINDOW, BEGIN = 20, 10

#: Rows without an id come last.
LAST = 2**63 - 1

#: Tells rows apart that share an id: the id and a hash of the text.
KEY = ["doc_id", "same"]


def _longs(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    every = np.concatenate(values) if values else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(every.astype(np.uint64).view(np.int64)))


def _nominees(words: np.ndarray, length: int) -> np.ndarray:
    """For the window at each word: the least hash of the shorter windows within it.

    Equal windows name the same shorter one, so a window can only be repeated when
    the one that it names is; and neighbours mostly name the same, so few are left
    to count.
    """
    return sliding_min(window_hashes(words, length), WINDOW - length + 1)


def _candidates(words: np.ndarray, first: np.ndarray, known: dict[int, list], length: int) -> np.ndarray:
    """Whole windows whose named shorter windows were repeated at every length up to ``length``."""
    keep = whole_windows(first, WINDOW)
    while length >= BEGIN:
        named = _nominees(words, length)
        for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
            keep[a:b] &= np.isin(named[a:b], np.array(known[length][i] or [], np.int64).view(np.uint64))
        length //= 2
    return keep


def _named(length: int):
    """Task code: the hashes that each document's remaining windows name at this length.

    Each is listed once, or twice if it occurs more than once in the document.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = find_words(batch["text"])
            words = found.hashes()
            known = {n: batch[f"known_{n}"].to_pylist() for n in _lengths() if n < length}
            keep = _candidates(words, found.first, known, length // 2)
            named, shorter = _nominees(words, length), window_hashes(words, length)
            rows = []
            for a, b in zip(found.first[:-1], found.first[1:]):
                hashes = np.unique(named[a:b][keep[a:b]])
                once, times = np.unique(shorter[a:b], return_counts=True)
                rows.append(np.concatenate([hashes, np.intersect1d(hashes, once[times > 1], assume_unique=True)]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["same"], _longs(rows)], [*KEY, "hashes"])

    return task


def _lengths() -> list[int]:
    return [n for n in (BEGIN * 2**i for i in range(8)) if n < WINDOW]


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place and hash of each window that is still a candidate at full length."""
    for batch in slices(batches):
        found = find_words(batch["text"])
        words = found.hashes()
        known = {n: batch[f"known_{n}"].to_pylist() for n in _lengths()}
        keep = _candidates(words, found.first, known, _lengths()[-1])
        hashes = window_hashes(words, WINDOW)
        spans = list(zip(found.first[:-1], found.first[1:]))
        places = [np.flatnonzero(keep[a:b]) for a, b in spans]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["same"], _longs(places), _longs([hashes[a:b][keep[a:b]] for a, b in spans])],
            [*KEY, "starts", "hashes"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words under the windows in ``starts``; the others are joined by one space."""
    for batch in slices(batches):
        found = find_words(batch["text"])
        counts, removed, kept = found.counts, [], []
        for i, starts in enumerate(batch["starts"].to_pylist()):
            drop = np.zeros(int(counts[i]) + 1, np.int64)
            if batch["copy"][i].as_py() and counts[i] >= WINDOW:
                drop[0] = 1
            elif starts:
                np.add.at(drop, starts, 1)
                np.add.at(drop, np.array(starts) + WINDOW, -1)
            keep = np.cumsum(drop)[:-1] == 0
            removed.append(int((~keep).sum()))
            places = np.flatnonzero(keep) + found.first[i]
            data = found.data
            kept.append(b" ".join([data[a:b].tobytes() for a, b in zip(found.starts[places], found.ends[places])]).decode())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "text"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove from documents (doc_id, text) every word of a 20-word window that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one. The
    search runs by length: windows of 10 words are counted, and only where they
    are repeated does it go on to twice the length, until the full one. Exact
    copies of an earlier document are removed as a whole without a search.

    Returns doc_id, n_words, n_removed and text (the words left, joined by one
    space), one row per row of ``docs``. Null and empty texts have no words. Rows
    without an id come after all others. Among rows that share an id, or have none, a
    hash of the text decides which is earlier; those with the same text count as one
    place, so neither is removed because of the other.
    """
    text = F.col("text").cast("string")
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id"), F.xxhash64(text).alias("same"), text.alias("text"))
    row = F.struct(*KEY)
    digests = docs.where("text is not null").select(*KEY, F.unhex(F.sha2("text", 256)).alias("digest"))
    first = digests.groupBy("digest").agg(F.min(row).alias("first"), F.max(row).alias("last")).where("first < last")
    copies = digests.join(first, "digest").where(row > F.col("first")).select(KEY).distinct()
    copies = saved(copies.withColumn("copy", F.lit(True)), "copies")
    state = docs
    for length in _lengths():
        named = saved(state.mapInArrow(_named(length), "doc_id long, same long, hashes array<long>"), "named-windows")
        named = named.join(copies, KEY, "left_anti").select(*KEY, F.explode("hashes").alias("hash"))
        often = named.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
        known = named.join(often, "hash").groupBy(KEY).agg(F.collect_list("hash").alias(f"known_{length}"))
        state = state.join(known, KEY, "left")
    windows = state.join(copies, KEY, "left_anti").mapInArrow(_windows, "doc_id long, same long, starts array<long>, hashes array<long>")
    windows = saved(windows.where("size(starts) > 0"), "windows")
    windows = windows.select(*KEY, F.explode(F.arrays_zip("starts", "hashes")).alias("w")).select(*KEY, "w.starts", "w.hashes")
    place = F.struct(*KEY, "starts")
    firsts = windows.groupBy("hashes").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = windows.join(firsts, "hashes").where(place > F.col("first"))
    again = again.groupBy(KEY).agg(F.collect_list("starts").alias("starts"))
    marks = saved(again.join(copies, KEY, "full"), "repeats")
    cut = docs.join(marks, KEY, "left").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, text string")
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST)))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages, as counts and a digest."""
    cut = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
