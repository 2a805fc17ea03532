"""Ranks and running totals within groups of any size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A window sorts about so many rows at once, however large their group is.
BUCKET_ROWS = 50_000


def unit_hash(*columns: Column | str) -> Column:
    """A repeatable pseudo-random number from 0 up to but not including 1."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2**53))


def ranked(df: DataFrame, group: str, place: str, ties: list[str], value: str) -> DataFrame:
    """Order each group by ``place`` (0 <= place < 1), then by ``ties``, and add what lies before each row.

    Adds rank (rows of the group before this one), before (their sum of
    ``value``), group_rows and group_sum (of the whole group). Groups are cut into
    buckets by ``place``: windows run within buckets and over one row per bucket,
    so no task gets a whole large group. ``group`` may not be null; null values
    count as 0. ``df`` is read twice, so it should be a written table.
    """
    buckets = math.ceil(max(1, df.count()) / BUCKET_ROWS)
    df = df.withColumn("_bucket", F.floor(F.col(place) * buckets))
    sizes = df.groupBy(group, "_bucket").agg(F.count("*").alias("_n"), F.coalesce(F.sum(value), F.lit(0)).alias("_sum"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        group, "_bucket",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rank"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(whole).alias("group_rows"), F.sum("_sum").over(whole).alias("group_sum"),
    )
    inside = Window.partitionBy(group, "_bucket").orderBy(place, *ties)
    before = F.coalesce(F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        df.join(sizes, [group, "_bucket"])
        .withColumn("rank", F.col("_rank") + F.row_number().over(inside) - 1)
        .withColumn("before", F.col("_before") + before)
        .drop("_bucket", "_rank", "_before")
    )
