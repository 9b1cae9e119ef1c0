"""Hot items: item view counts in sliding hours, their top five, and reports.

All queries read the parsed behaviour table ``user_behavior`` (``user_id, item_id,
category_id, behavior, epoch_s``). A page view is a row whose behaviour is exactly
``pv``; other spellings (``PV``, ``pv `` ...) are different behaviours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ranking import as_rank_rows, report_blocks, top_n
from tidemark.operators.windows import expand_runs, sliding_runs, to_ts
from tidemark.sources.lines import read_table

PAGE_VIEW = "pv"
HOUR = 3600
FIVE_MINUTES = 300


def item_runs(behavior: DataFrame, size: int = HOUR, slide: int = FIVE_MINUTES,
              behavior_filter: str | None = PAGE_VIEW, t: str = "epoch_s") -> DataFrame:
    """Constant-count stretches of sliding windows per item (see ``sliding_runs``)."""
    rows = behavior if behavior_filter is None else behavior.where(F.col("behavior") == behavior_filter)
    return sliding_runs(rows, ["item_id"], t, size, slide, rows=behavior.count())


def item_counts(behavior: DataFrame, size: int = HOUR, slide: int = FIVE_MINUTES,
                behavior_filter: str | None = PAGE_VIEW, t: str = "epoch_s") -> DataFrame:
    """Rows per item and sliding window (``window_end`` epoch seconds, ``item_id``, ``cnt``)."""
    return expand_runs(item_runs(behavior, size, slide, behavior_filter, t), ["item_id"], slide)


def rank_items(runs: DataFrame, n: int = 5, size: int = HOUR, slide: int = FIVE_MINUTES) -> DataFrame:
    """Top ``n`` items per window end from item runs."""
    ranked = top_n(expand_runs(runs, ["item_id"], slide), "window_end", "cnt", "item_id", n)
    return as_rank_rows(ranked.withColumn("window_end", to_ts("window_end")), "window_end", "item_id")


def item_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per item in 1 h windows sliding by 5 min, labelled by window end."""
    counts = item_counts(read_table(spark, base_dir, "user_behavior"))
    return counts.select(to_ts("window_end"), "item_id", "cnt")


def hot_items(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Top ``n`` most viewed items of every 1 h window sliding by 5 min."""
    return rank_items(item_runs(read_table(spark, base_dir, "user_behavior")), n)


def hot_items_all_behaviors(spark: SparkSession, base_dir: str, n: int = 5,
                            behavior_filter: str | None = None) -> DataFrame:
    """Top ``n`` items by events of any behaviour (or of ``behavior_filter``) per sliding hour."""
    runs = item_runs(read_table(spark, base_dir, "user_behavior"), behavior_filter=behavior_filter)
    return rank_items(runs, n)


def top_n_report(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """One text block per window of ``hot_items``: time line, one line per rank, separator."""
    return report_blocks(hot_items(spark, base_dir, n), "window_end", "item_id", "cnt")


def mean_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean epoch second per item from an exact integer sum and a count of all its rows."""
    ub = read_table(spark, base_dir, "user_behavior")
    agg = ub.groupBy("item_id").agg(F.sum(F.col("epoch_s").cast("decimal(38,0)")).alias("_s"),
                                    F.count(F.lit(1)).alias("n"))
    # The decimal sum is exact and cannot overflow. Split it as q * n + r so the one
    # inexact step is r / n, then add the (exactly representable) whole part q.
    q = F.expr("_s div n")
    r = F.col("_s") - q * F.col("n")
    mean = q.cast("double") + r.cast("double") / F.col("n").cast("double")
    return agg.select("item_id", mean.alias("mean_epoch_s"), "n")


ITEM_WINDOW_COUNTS_SQL = """
SELECT make_timestamp((epoch_s - epoch_s % 300 + 300 * i) * 1000000) AS window_end,
       item_id, count(*) AS cnt
FROM user_behavior, range(1, 13) AS r(i)
WHERE behavior = 'pv'
GROUP BY ALL
"""

HOT_ITEMS_SQL = """
SELECT window_end, CAST(rank AS INTEGER) AS rank, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank
  FROM (""" + ITEM_WINDOW_COUNTS_SQL + """)) WHERE rank <= 5
"""

HOT_ITEMS_ALL_BEHAVIORS_SQL = HOT_ITEMS_SQL.replace("WHERE behavior = 'pv'", "")

MEAN_EVENT_TIME_SQL = """
SELECT item_id, CAST(CAST(sum(epoch_s) AS HUGEINT) AS DOUBLE) / count(*) AS mean_epoch_s,
       count(*) AS n
FROM user_behavior GROUP BY item_id
"""
