"""Document quality from compression: does a text shrink more with good or with bad examples at hand?"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xshred.llm.tables import saved

#: Texts are compressed in blocks of so many bytes, so that the dictionaries count for the whole text.
BLOCK = 4096

#: The dictionaries are built from at most so many labelled documents and blocks of each class.
SAMPLE_DOCS, SAMPLE_BLOCKS = 2000, 3000

DICTIONARY_BYTES = 112_640
LEVEL = 3


def dictionary(blocks: list[str]) -> bytes:
    """A zstandard dictionary of what the blocks have in common; their end, as it is, when they are too few."""
    samples = [b.encode() for b in blocks if b]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def compressed_sizes(docs: DataFrame, good: bytes, bad: bytes) -> DataFrame:
    """doc_id and difference: (size with bad - size with good) / (their sum), over the whole text; 0 for no text."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = []
        for raw in (good, bad):
            known = zstandard.ZstdCompressionDict(raw)
            known.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(dict_data=known, write_checksum=False, write_content_size=False))
        for batch in batches:
            found = []
            for text in batch["text"]:
                data = text.as_buffer() if text.is_valid else b""
                blocks = [memoryview(data)[i : i + BLOCK] for i in range(0, len(memoryview(data)), BLOCK)]
                a, b = (sum(len(p.compress(x)) for x in blocks) for p in packers)
                found.append((b - a) / (a + b) if blocks else 0.0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.float64())], ["doc_id", "difference"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(sizes, "doc_id long, difference double")


def logistic(values: np.ndarray, good: np.ndarray, bad: np.ndarray) -> tuple[float, float]:
    """Offset and slope that turn a value into the chance of a good text; good, bad: number of rows at each value."""
    scale = float(np.sqrt(np.average(values**2, weights=good + bad))) if (good + bad).sum() else 0.0
    x = np.stack([np.ones_like(values), values / (scale or 1.0)], 1)
    w = np.array([np.log((good.sum() + 1) / (bad.sum() + 1)), 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (good - (good + bad) * p) - 1e-3 * w
        bend = (x * ((good + bad) * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w = w + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(w[0]), float(w[1] / (scale or 1.0))


def quality_scores(docs: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """Score documents (doc_id, text) between 0 and 1: how likely is a human label 1?

    ``labels`` holds doc_id and quality (1 good, 0 bad); only rows for which
    ``training``, a condition on doc_id, holds are learned from. One zstandard
    dictionary is built from good texts and one from bad ones. The normalised
    difference of a text's two compressed sizes becomes a probability by a
    logistic curve, fitted on the training labels that neither dictionary has
    seen; half of them are kept for that. Only the text counts.

    Returns doc_id and score, one row per row of ``docs``. Null and empty texts get
    the score of a difference of 0. With no labels of a class its dictionary is
    empty; with no labels at all every score is 0.5.
    """
    labels = labels.where(training).where("quality in (0, 1)").select("doc_id", "quality")
    half = labels.where(F.xxhash64("doc_id") % 2 == 0)
    chosen = [half.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
              for q in (1, 0)]
    chosen = saved(chosen[0].union(chosen[1]).distinct(), "quality-sample")
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(BLOCK)))
    blocks = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("start", starts)
    blocks = blocks.select("quality", F.substring("text", F.col("start"), F.lit(BLOCK)).alias("block"),
                           F.xxhash64("doc_id", "start").alias("place"))
    known = []
    for q in (1, 0):
        rows = blocks.where(F.col("quality") == q).orderBy("place", "block").limit(SAMPLE_BLOCKS).collect()
        known.append(dictionary([r["block"] for r in rows]))
    sizes = saved(compressed_sizes(docs, *known), "quality-sizes")
    seen = sizes.join(labels.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_anti"), "doc_id")
    counts = seen.groupBy(F.round("difference", 4).alias("x")).agg(
        F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")).orderBy("x").collect()
    offset, slope = logistic(*(np.array([r[c] for r in counts], float) for c in ("x", "good", "bad")))
    score = 1 / (1 + F.exp(-(F.lit(offset) + F.lit(slope) * F.col("difference"))))
    return sizes.select("doc_id", score.alias("score"))


#: A document is good from this score on; bad texts are rare, so good ones are only rejected on clear signs.
GOOD = 0.3


def held_out() -> Column:
    """A fifth of all ids, never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scores = quality_scores(docs, labels, ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))
