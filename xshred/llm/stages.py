"""Pipeline stages: each applies one operation's decisions to documents (doc_id, text, lang, source, n_chars).

Stages take (spark, docs, folder), ``folder`` being where the table ``labels`` lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xshred.llm.mixing import mixed
from xshred.llm.ngram_join import near_duplicates
from xshred.llm.pieces import segmented
from xshred.llm.quality import GOOD, quality_scores
from xshred.llm.secrets import masked, secret_spans

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. It learns from all labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    bad = quality_scores(docs, labels, F.lit(True)).where(F.col("score") < GOOD).select("doc_id").distinct()
    return docs.select(COLUMNS).join(bad, "doc_id", "left_anti")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates."""
    copies = near_duplicates(docs).where("doc_id > component_id").select("doc_id").distinct()
    return docs.select(COLUMNS).join(copies, "doc_id", "left_anti")


def secrets_masked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret by a mark; n_chars follows. All documents stay."""
    text = masked(F.col("text"), F.col("spans"))
    return secret_spans(docs, COLUMNS).withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to weights of 5, 2, 1, repeating: documents are left out or occur up to three times.

    Rows that share an id, or have none, all occur as often as the one of them that is taken most.
    """
    taken = mixed(docs.select("doc_id", "text", F.array("source").alias("sources")), [5, 2, 1])
    copies = taken.groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    docs = docs.select(COLUMNS).join(copies.withColumnRenamed("doc_id", "_taken"), F.col("doc_id").eqNullSafe(F.col("_taken")))
    return docs.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(COLUMNS)


def in_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document; returns doc_id, pieces (ids) and restored (do they decode to the text?)."""
    found = segmented(docs, n=1)
    return found.select("doc_id", F.get("segmentations", F.lit(0)).alias("pieces"), "restored")
