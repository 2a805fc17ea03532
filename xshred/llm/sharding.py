"""Training shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xshred.llm.ranks import ranked, unit_hash
from xshred.llm.tables import saved


def interleaved_shards(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Deal documents (doc_id, text, source) into shards that each match the mixture of sources.

    The rows of each source are shuffled by a seeded hash and get a fractional
    rank, (rank + 1/2) / rows of the source. In the order of this rank all sources
    progress at the same pace, so equal cuts give shards with the same mixture,
    and with row counts that differ by one at most.

    Returns doc_id, source, size (UTF-8 bytes of the text plus 1), text_crc32,
    shard (from 0) and slot (place in the shard, from 0). Every row is placed:
    null ids, repeated rows and empty texts too; a null text has no bytes, and
    rows without a source form a source of their own. No rows give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = saved(docs.select(
        "doc_id", "source",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"),
        (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"),
        unit_hash(F.lit(seed), "doc_id", text).alias("_shuffled"),
    ), "shard-rows")
    rows = ranked(rows, "_source", "_shuffled", ["doc_id", "text_crc32"], "size")
    rows = saved(rows.select(
        "doc_id", "source", "size", "text_crc32", F.lit(0).alias("_all"),
        ((F.col("rank") + 0.5) / F.col("group_rows")).alias("_fraction"),
        F.xxhash64(F.lit(seed), "_source").alias("_tie"),
    ), "shard-ranks")
    rows = ranked(rows, "_all", "_fraction", ["_tie", "doc_id", "text_crc32"], "size")
    shard = F.floor(F.col("rank") * shards / F.col("group_rows"))
    first = F.ceil(shard * F.col("group_rows") / shards)
    return rows.select("doc_id", "source", "size", "text_crc32", shard.cast("int").alias("shard"),
                       (F.col("rank") - first).cast("long").alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards, with row counts at most one apart."""
    shards = interleaved_shards(spark.read.parquet(f"{folder}/documents.parquet"), 16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")
