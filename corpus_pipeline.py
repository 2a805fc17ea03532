"""A corpus pipeline: from raw documents to training text in pieces, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents for the next
one, with the columns doc_id, text, lang, source and n_chars; the last returns
the pieces. ``run`` writes what a stage returns and reads it again for the next,
so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from xshred.llm import stages
from xshred.llm.tables import saved

STAGES = [
    ("quality", stages.good_documents),
    ("near duplicates", stages.one_of_each_group),
    ("secrets", stages.secrets_masked),
    ("mixture", stages.mixed_sources),
    ("pieces", stages.in_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "stage")
    return docs
