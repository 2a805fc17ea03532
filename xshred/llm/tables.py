"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from xshred.session import new_output_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it was running,
    and everything built on the result reads files instead of computing again.
    """
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
