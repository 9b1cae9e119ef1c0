"""Event-time windows over epoch-second columns.

Windows are epoch-aligned and half-open, ``[start, end)``, like Spark's ``window()``.
Sliding counts are computed as stretches of windows with the same count, which are only
then spread over their windows; rows are never repeated for each window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.ranking import top_n

#: Counts per window that one task produces at most, about.
COUNTS_PER_TASK = 4_000_000
#: Keys are counted in periods of this many window sizes.
PERIOD = 24


def slot_start(t: Column, width: int) -> Column:
    """Start of the epoch-aligned ``width``-second slot holding ``t`` (epoch seconds)."""
    return t - F.pmod(t, F.lit(width))


def counting_tasks(spark: SparkSession, rows: int, windows: int) -> int:
    """How many tasks to count ``rows`` rows in that lie in ``windows`` windows each, so that a
    task's share stays the same however large the input is."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows * windows / COUNTS_PER_TASK))


def overlap_runs(ranges: DataFrame, keys: list[str], sums: list[str], size: int, slide: int,
                 top: int | None = None, rows: int | None = None) -> DataFrame:
    """Add up ranges of window ends that overlap: per key, stretches ``_a`` (first end) to ``_b``
    (first end after the stretch) in which all ``sums`` are constant and the first is not 0.

    ``ranges`` has the keys, ``_a``, ``_b`` and the ``sums``. No range is longer than ``size``.

    Each range changes the sums at ``_a`` and back at ``_b``. Changes are added up per key and
    point, and then in point order. Ranges are cut where a new period of ``PERIOD`` window sizes
    begins, so each key and period is counted on its own: a key with a large share of the rows is
    spread over tasks, and a task sees few of the periods. ``rows``, the size of the input if it
    is known, sets the number of tasks; groups of keys are then dealt to them in turn, so that no
    task gets more groups than others by chance.

    With ``top``, only what can be among the ``top`` largest counts of a window is returned, ties
    included (see ``_leading``)."""
    if size == slide:  # each range is one window
        return ranges.groupBy(*keys, "_a", "_b").agg(*(F.sum(c).cast("bigint").alias(c) for c in sums))
    period = PERIOD * size
    tasks = counting_tasks(ranges.sparkSession, rows, size // slide) if rows is not None else None
    first, last = F.floor(F.col("_a") / F.lit(period)), F.floor((F.col("_b") - F.lit(slide)) / F.lit(period))
    groups = max(1, (tasks or 256) // 4)
    cut = ranges.select("*", F.pmod(F.hash(*keys), F.lit(groups)).alias("_group"), F.explode(F.sequence(first, last)).alias("_period"))
    spread = ["_period", "_group"]
    if tasks is None:
        cut = cut.repartition(*spread)
    else:
        task = F.pmod(F.col("_period") * groups + F.col("_group"), F.lit(tasks)).cast("int")
        cut = cut.withColumn("_task", task).repartitionById(tasks, F.col("_task"))
        spread = ["_task", *spread]
    start, end = F.greatest("_a", F.col("_period") * period), F.least("_b", (F.col("_period") + 1) * period)
    changes = F.array(F.struct(start.alias("p"), *(F.col(c).cast("bigint").alias(c) for c in sums)),
                      F.struct(end.alias("p"), *((-F.col(c)).cast("bigint").alias(c) for c in sums)))
    points = (cut.select(*spread, *keys, F.explode(changes).alias("c")).select(*spread, *keys, "c.*")
              .groupBy(*spread, *keys, "p").agg(*(F.sum(c).alias(c) for c in sums)))
    in_order = Window.partitionBy(*spread, *keys).orderBy("p")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    runs = points.select(*spread, *keys, F.col("p").alias("_a"), F.lead("p").over(in_order).alias("_b"),
                         *(F.sum(c).over(so_far).alias(c) for c in sums)).where(F.col(sums[0]) > 0)
    return (runs if top is None else _leading(runs, spread, keys, sums[0], size, slide, top)).drop(*spread)


def _leading(runs: DataFrame, spread: list[str], keys: list[str], count: str, size: int, slide: int, top: int) -> DataFrame:
    """The parts of runs that can be among the ``top`` largest counts of a window.

    Time is cut into blocks of one window size. If ``top`` keys have a certain count or more in
    all windows of a block, no smaller count there can rank. Most keys are rare and drop out
    here, before their runs are spread over windows. ``spread`` are the columns that the runs are
    distributed by, so finding a key's least count in a block moves no rows."""
    first, last = F.floor(F.col("_a") / F.lit(size)), F.floor((F.col("_b") - F.lit(slide)) / F.lit(size))
    parts = (runs.withColumn("_block", F.explode(F.sequence(first, last)))
             .withColumn("_a", F.greatest("_a", F.col("_block") * size)).withColumn("_b", F.least("_b", (F.col("_block") + 1) * size)))
    steady = (parts.groupBy(*spread, *keys, "_block").agg(F.min(count).alias("_least"), F.sum(F.col("_b") - F.col("_a")).alias("_covered"))
              .where(F.col("_covered") == size))
    # One row for each block, however many keys there are.
    needed = top_n(steady.select("_block", "_least"), "_block", "_least", "_least", top).where(F.col("rank") == top).drop("rank")
    return (parts.join(F.broadcast(needed), "_block", "left").where(F.col("_least").isNull() | (F.col(count) >= F.col("_least")))
            .drop("_block", "_least"))


def sliding_runs(df: DataFrame, keys: list[str], t: str, size: int, slide: int,
                 first_end: Column | None = None, late_upto: Column | None = None,
                 rows: int | None = None, top: int | None = None) -> DataFrame:
    """Per key, stretches of window ends with a constant count: ``_a`` (first end),
    ``_b`` (first end after the stretch), ``cnt`` and optionally ``late_cnt``.

    ``first_end`` (optional) is, per row, the earliest window end the row may count in;
    windows ending before it reject the row (lateness). ``late_upto`` (optional) marks
    windows ending at or before it as late arrivals, counted separately in ``late_cnt``.
    ``rows`` is the size of the input, if it is known, and ``top`` leaves out counts that cannot
    rank (see ``overlap_runs``).

    A row counts in the window ends ``lo, lo + slide, ..., hi``. Instead of expanding
    every row (or slot) into its windows and re-aggregating, each row is one range of
    window ends, and each stretch of constant count is expanded into its window ends
    exactly once, with no aggregation after the expansion.
    """
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    ranges = df.select(*keys, *window_range(t, size, slide, first_end, late_upto)).where("_a < _b").withColumn("cnt", F.lit(1))
    if late_upto is None:
        return overlap_runs(ranges.drop("_late"), keys, ["cnt"], size, slide, top, rows)
    return overlap_runs(with_late_part(ranges, keys, ["cnt"], "late_cnt"), keys, ["cnt", "late_cnt"], size, slide, top, rows)


def window_range(t: str, size: int, slide: int, first_end: Column | None = None,
                 late_upto: Column | None = None) -> list[Column]:
    """The window ends that a row counts in, ``_a`` up to before ``_b``, and the end ``_late`` of
    the part in which it is late (null if it is in time for all). See ``sliding_runs``."""
    slot = slot_start(F.col(t), slide)
    start, end = slot + F.lit(slide), slot + F.lit(size + slide)
    if first_end is not None:
        start = F.greatest(start, first_end)
    late = F.lit(None).cast("bigint")
    if late_upto is not None:
        # least() skips nulls, so a row with no late mark must be excluded explicitly.
        late_end = F.least(end, slot_start(late_upto, slide) + F.lit(slide))
        late = F.when(late_upto.isNotNull() & (late_end > start), late_end)
    return [start.alias("_a"), end.alias("_b"), late.alias("_late")]


def with_late_part(ranges: DataFrame, keys: list[str], sums: list[str], late: str) -> DataFrame:
    """Ranges with a column ``late``: what the first of ``sums`` is in the part up to ``_late``."""
    none = F.lit(0).cast("bigint")
    whole = F.struct("_a", "_b", *(F.col(c).cast("bigint").alias(c) for c in sums), none.alias(late))
    part = F.struct("_a", F.col("_late").alias("_b"), *(none.alias(c) for c in sums), F.col(sums[0]).cast("bigint").alias(late))
    parts = F.when(F.col("_late").isNull(), F.array(whole)).otherwise(F.array(whole, part))
    return ranges.select(*keys, F.explode(parts).alias("r")).select(*keys, "r.*")


def expand_runs(runs: DataFrame, keys: list[str], slide: int) -> DataFrame:
    """One row per window end of each run (``_a`` .. ``_b - slide``)."""
    extra = [c for c in runs.columns if c not in (*keys, "_a", "_b")]
    out = runs.select(*keys, F.explode(F.sequence("_a", F.col("_b") - F.lit(slide),
                                                  F.lit(slide).cast("bigint"))).alias("window_end"), *extra)
    return out.select("window_end", *keys, *extra)


def sliding_counts(df: DataFrame, keys: list[str], t: str, size: int, slide: int,
                   first_end: Column | None = None, late_upto: Column | None = None,
                   rows: int | None = None) -> DataFrame:
    """Count rows per key and sliding window, labelled by window end (epoch seconds).

    See ``sliding_runs`` for the arguments. Output: ``window_end`` (long), the keys,
    ``cnt``, and ``late_cnt`` if ``late_upto`` is given.
    """
    return expand_runs(sliding_runs(df, keys, t, size, slide, first_end, late_upto, rows), keys, slide)


def tumbling_counts(df: DataFrame, keys: list[str], t: str, size: int) -> DataFrame:
    """Count rows per key and tumbling window; ``window_end`` in epoch seconds."""
    end = slot_start(F.col(t), size) + F.lit(size)
    return df.groupBy(end.alias("window_end"), *keys).agg(F.count(F.lit(1)).alias("cnt"))


def to_ts(col_name: str) -> Column:
    """An epoch-second column as a timestamp of the same name."""
    return F.timestamp_seconds(F.col(col_name)).alias(col_name)


def running_subtotals(counts: DataFrame, part: str, order: str, value: str) -> DataFrame:
    """Running sum of ``value`` within each ``part`` in ``order`` order (small inputs only:
    used on per-window bucket counts, at most a handful of rows per window)."""
    w = Window.partitionBy(part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn(value, F.sum(value).over(w))
