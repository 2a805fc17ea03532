"""Dense keys that do not depend on partitioning.

Running sums go by levels: within a block of records (one scanned piece of a
document), over the pieces of neighbouring files, and over groups of files.  Files
with numbers for ids are grouped by these, files with text ids by ranges.
Only the last one, with one row per group, is a window over everything.  The
offsets join back with a plain join; adaptive execution turns it into a
broadcast only when the measured size of the offset table is below its
broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xshred.session import work_dir

BLOCK = ("file_id", "piece_no")
# Files whose ids share all but their last bits are summed up together.
_GROUP_BITS = 10


def offsets(totals: DataFrame, block: tuple[str, ...], value: str, out: str) -> DataFrame:
    """Columns ``block`` and ``out``: the sum of ``value`` over all rows that come before in ``block`` order."""
    rows = totals.select(*block, value)
    if isinstance(totals.schema[block[0]].dataType, T.LongType):
        rows = rows.withColumn("_group", F.shiftright(block[0], _GROUP_BITS))
    else:
        work_dir(totals.sparkSession)
        # a checkpoint, because the ranges come from a sample and must not change between uses
        rows = rows.repartitionByRange(block[0]).withColumn("_group", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_group").agg(F.sum(value).alias("_sum")).select(
        "_group", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_group").orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0))).join(starts, "_group").select(
        *block, (F.col("_start") + F.col("_inside")).alias(out))


def prefix_sum(df: DataFrame, count: Column, out: str, order: str | tuple[str, ...] = "ordinal",
               block: tuple[str, ...] = BLOCK) -> DataFrame:
    """Add ``out``: the sum of ``count`` over all rows before each row.

    Rows are ordered by ``block`` columns and then ``order``.  ``count`` must
    not be NULL.
    """
    with_count = df.withColumn("_cnt", count.cast("long"))
    totals = with_count.groupBy(*block).agg(F.sum("_cnt").alias("_block_total"))
    order_cols = (order,) if isinstance(order, str) else tuple(order)
    inside = Window.partitionBy(*block).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_count.withColumn("_inside", F.coalesce(F.sum("_cnt").over(inside), F.lit(0)))
        .join(offsets(totals, block, "_block_total", "_block_offset"), list(block))
        .withColumn(out, F.col("_block_offset") + F.col("_inside"))
        .drop("_cnt", "_inside", "_block_offset")
    )
