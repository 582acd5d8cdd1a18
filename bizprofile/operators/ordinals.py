"""Dense per-group ordinals without funnelling a whole group through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_ordinal(df: DataFrame, group: str, order: str, out: str,
                  block: int = 1 << 16) -> DataFrame:
    """Adds ``out``: the 0-based dense rank of ``order`` within ``group``.

    A plain window over ``group`` would sort a whole group in one task. Here the
    order values are cut into fixed-width blocks: the distinct values of each
    block are counted (a small table), prefix-summed per group over blocks, and
    the rank is finished inside each block. No task holds more than one block.
    """
    blk = F.floor(F.col(order) / F.lit(block))
    with_blk = df.withColumn("_blk", blk)
    counts = (with_blk.groupBy(group, "_blk")
              .agg(F.count_distinct(F.col(order)).alias("_n")))
    w_blocks = Window.partitionBy(group).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_blk",
                            F.coalesce(F.sum("_n").over(w_blocks), F.lit(0)).alias("_off"))
    w_in = Window.partitionBy(group, "_blk").orderBy(F.col(order))
    ranked = with_blk.withColumn("_r", F.dense_rank().over(w_in))
    return (ranked.join(offsets, [group, "_blk"], "left")
            .withColumn(out, (F.col("_off") + F.col("_r") - 1).cast("bigint"))
            .drop("_blk", "_r", "_off"))
