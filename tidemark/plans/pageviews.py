"""Hourly page views: plain, through eight buckets, and as running bucket subtotals.

Spark's partial (map-side) aggregation already defuses a hot hour, so the plain
count is the fast path; the bucketed forms exist for parity with stream jobs that
spread one window's rows over several tasks, and they must give the same totals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.windows import running_subtotals, slot_start, to_ts
from tidemark.sources.lines import read_table

PAGE_VIEW = "pv"
HOUR = 3600
BUCKETS = 8


def row_bucket(df: DataFrame, buckets: int = BUCKETS) -> Column:
    """A stable pseudo-random bucket from a hash of the whole row (same on retry)."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets)).cast("int")


def page_views(behavior: DataFrame) -> DataFrame:
    return behavior.where(F.col("behavior") == PAGE_VIEW)


def hourly_totals(views: DataFrame, t: str = "epoch_s", size: int = HOUR) -> DataFrame:
    end = slot_start(F.col(t), size) + F.lit(size)
    return views.groupBy(end.alias("window_end")).agg(F.count(F.lit(1)).alias("cnt"))


def bucket_counts(views: DataFrame, bucket_fn: Callable[[DataFrame], Column] | None = None,
                  t: str = "epoch_s", size: int = HOUR) -> DataFrame:
    bucket = (bucket_fn or row_bucket)(views)
    end = slot_start(F.col(t), size) + F.lit(size)
    return views.groupBy(end.alias("window_end"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("cnt"))


def partial_subtotals(views: DataFrame, bucket_fn=None, t: str = "epoch_s") -> DataFrame:
    """Running subtotal of each hour's bucket counts in ascending bucket order."""
    counts = bucket_counts(views, bucket_fn, t)
    return running_subtotals(counts, "window_end", "bucket", "cnt").select(
        to_ts("window_end"), "bucket", "cnt")


def salted_totals(views: DataFrame, bucket_fn=None, t: str = "epoch_s") -> DataFrame:
    """Per-hour total assembled from per-bucket counts."""
    counts = bucket_counts(views, bucket_fn, t)
    return counts.groupBy("window_end").agg(F.sum("cnt").alias("cnt")).select(to_ts("window_end"), "cnt")


def hourly_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per epoch-aligned tumbling hour."""
    views = page_views(read_table(spark, base_dir, "user_behavior"))
    return hourly_totals(views).select(to_ts("window_end"), "cnt")


def hourly_page_views_partials(spark: SparkSession, base_dir: str, bucket_fn=None) -> DataFrame:
    """Up to eight running bucket subtotals per hour; the last equals the hour's total."""
    return partial_subtotals(page_views(read_table(spark, base_dir, "user_behavior")), bucket_fn)


def hourly_page_views_salted(spark: SparkSession, base_dir: str, bucket_fn=None) -> DataFrame:
    """Hourly page views counted per bucket and then combined; equals the plain count."""
    return salted_totals(page_views(read_table(spark, base_dir, "user_behavior")), bucket_fn)


HOURLY_PAGE_VIEWS_SQL = """
SELECT make_timestamp((epoch_s - epoch_s % 3600 + 3600) * 1000000) AS window_end, count(*) AS cnt
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
"""
