"""Documents without ids, or with ids that others have too, and corpora of very many sources."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from xshred.llm.mixing import mixed
from xshred.llm.repeats import without_repeats
from xshred.llm.stages import mixed_sources

A, B, C = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")


def test_unique_text_stays_where_ids_are_shared_or_missing(spark):
    rows = [(1, A), (5, A), (5, B), (None, A), (None, C), (None, "x " + B), (7, None)]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter(
        [(1, A), (5, ""), (5, B), (None, ""), (None, C), (None, "x"), (7, "")])


def test_thirty_thousand_sources_are_mixed(spark):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"),
                                      F.array((F.col("id") % 30_000).cast("string")).alias("sources"))
    off = mixed(docs, [5, 2, 1]).groupBy(F.col("goals")[0]["source"]).agg(
        F.abs(F.sum("taken") - F.max(F.col("goals")[0]["target"])).alias("off"))
    assert off.agg(F.count("*"), F.max("off") <= 1).first() == (30_000, True)


def test_documents_without_ids_stay_in_the_mixture(spark):
    docs = spark.createDataFrame([(None, "a b", "en", "s", 3), (1, "c d", "en", "s", 3)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    assert {r["text"] for r in mixed_sources(spark, docs, "").collect()} == {"a b", "c d"}
