"""Per-row "largest event time seen before this arrival".

A stream processor's watermark at the moment a row arrives is the largest event
time among rows that arrived earlier, minus a delay. Replaying a log in batch, that
is an exclusive prefix maximum over the arrival order (``seq``).

A single ordered window over the whole table would put every row in one task, so the
prefix is computed in three levels: a running maximum inside fixed ranges of ``seq``
(blocks), a running maximum of block maxima inside super-blocks, and a running maximum
over the super-block maxima, which are few (one per ``block * fanout`` positions).
Every level is a window partitioned by a range id, so the work spreads over tasks and
no group is larger than ``block`` rows or ``fanout`` blocks. Ranges of ``seq`` hold at
most ``block`` rows because ``seq`` is unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16
DEFAULT_FANOUT = 1 << 12


def with_max_before(df: DataFrame, value_col: str, out_col: str = "max_before",
                    order_col: str = "seq", block: int = DEFAULT_BLOCK,
                    fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """Add ``out_col``: max of ``value_col`` over rows with a smaller ``order_col`` (null if none).

    ``order_col`` must be a unique integer arrival position.
    """
    b1 = F.floor(F.col(order_col) / F.lit(block)).alias("_blk")
    rows = df.withColumn("_blk", b1)
    in_block = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in_blk", F.max(value_col).over(in_block))

    blocks = (df.select(b1, F.col(value_col))
              .groupBy("_blk").agg(F.max(value_col).alias("_bmax"))
              .withColumn("_sup", F.floor(F.col("_blk") / F.lit(fanout))))
    in_sup = Window.partitionBy("_sup").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_in_sup", F.max("_bmax").over(in_sup))
    supers = blocks.groupBy("_sup").agg(F.max("_bmax").alias("_smax"))
    # One row per super-block: at most rows / (block * fanout) rows in this window.
    over_sup = Window.orderBy("_sup").rowsBetween(Window.unboundedPreceding, -1)
    supers = supers.select("_sup", F.max("_smax").over(over_sup).alias("_before_sup"))
    block_before = (blocks.join(supers, "_sup", "left")
                    .select("_blk", F.greatest("_in_sup", "_before_sup").alias("_before_blk")))

    return (rows.join(block_before, "_blk", "left")
            .withColumn(out_col, F.greatest("_in_blk", "_before_blk"))
            .drop("_blk", "_in_blk", "_before_blk"))


def with_max_before_in_lane(df: DataFrame, lane: str, value_col: str, out_col: str = "max_before",
                            order_col: str = "seq") -> DataFrame:
    """Like ``with_max_before``, but only over rows of the same ``lane``.

    ``order_col`` must rise with the lane first. The largest (lane, value) pair before a row is
    then one of its own lane, if there is any."""
    paired = df.withColumn("_pair", F.struct(F.col(lane).alias("lane"), F.col(value_col).alias("value")))
    paired = with_max_before(paired, "_pair", "_most", order_col)
    own = F.when(F.col("_most.lane") == F.col(lane), F.col("_most.value"))
    return paired.withColumn(out_col, own).drop("_pair", "_most")
