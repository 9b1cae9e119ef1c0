"""Behaviour-log jobs over raw lines, with the lateness of a stream replayed exactly.

The lines (``behavior_lines``: ``seq``, ``line``) are parsed with
``parse_behavior_lines``. Each job takes a folder ``work``, in which the parsed rows are in
``lines/accepted=true`` and the lines set aside in ``lines/accepted=false``; by default it is a
new one below the checkpoint folder. It also takes other ``lines``, such as those of a topic. A stream with an ascending
watermark (just behind the largest time seen) drops a row from a window once some
earlier arrival's event time reached the window end, so a row counts in a window only
if ``M < end``, with ``M`` the largest event time among earlier accepted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.arrival import with_max_before
from tidemark.operators.lateness import first_open_end, open_at
from tidemark.operators.windows import slot_start, sliding_runs
from tidemark.plans import pageviews
from tidemark.plans.items import FIVE_MINUTES, HOUR, PAGE_VIEW, rank_items
from tidemark.session import scratch_path
from tidemark.sinks import fs
from tidemark.sources.lines import parse_behavior_lines, read_table, stored


def timed_behavior(spark: SparkSession, base_dir: str, work: str | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Accepted behaviour rows with ``t`` (epoch seconds) and ``m`` (largest earlier ``t``)."""
    lines = read_table(spark, base_dir, "behavior_lines") if lines is None else lines
    parsed = stored(lines, parse_behavior_lines, fs.join(work or scratch_path(spark, "behavior-job"), "lines"))
    return with_max_before(parsed.accepted.withColumn("t", F.unix_seconds("ts")), "t", "m")


def _hot_items(rows: DataFrame, behavior_filter: str | None, n: int, size: int, slide: int) -> DataFrame:
    if behavior_filter is not None:
        rows = rows.where(F.col("behavior") == behavior_filter)
    runs = sliding_runs(rows, ["item_id"], "t", size, slide, first_end=first_open_end(F.col("m"), slide))
    return rank_items(runs, n, size, slide)


def hot_items_job(spark: SparkSession, base_dir: str, n: int = 5, size: int = HOUR,
                  slide: int = FIVE_MINUTES, work: str | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Top ``n`` viewed items per sliding hour, late views dropped as a stream would."""
    return _hot_items(timed_behavior(spark, base_dir, work, lines), PAGE_VIEW, n, size, slide)


def hot_items_all_behaviors_job(spark: SparkSession, base_dir: str, n: int = 5,
                                size: int = HOUR, slide: int = FIVE_MINUTES, work: str | None = None,
                                lines: DataFrame | None = None) -> DataFrame:
    """Top ``n`` items by events of any behaviour per sliding hour, late rows dropped."""
    return _hot_items(timed_behavior(spark, base_dir, work, lines), None, n, size, slide)


def counted_views(spark: SparkSession, base_dir: str, work: str | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Views that reach their hour before it closed (``M`` earlier than the hour's end)."""
    rows = timed_behavior(spark, base_dir, work, lines).where(F.col("behavior") == PAGE_VIEW)
    end = slot_start(F.col("t"), HOUR) + F.lit(HOUR)
    return rows.where(open_at(end, F.col("m")))


def hourly_page_views_job(spark: SparkSession, base_dir: str, work: str | None = None,
                          lines: DataFrame | None = None) -> DataFrame:
    """Page views per tumbling hour from raw lines, dropping views after their hour closed."""
    counts = pageviews.hourly_totals(counted_views(spark, base_dir, work, lines), t="t")
    return counts.select(F.timestamp_seconds("window_end").alias("window_end"), "cnt")


def page_views_partials_job(spark: SparkSession, base_dir: str, bucket_fn=None, work: str | None = None,
                          lines: DataFrame | None = None) -> DataFrame:
    """Running subtotals of the hour's eight bucket counts, from raw lines."""
    views = counted_views(spark, base_dir, work, lines).select("seq", "user_id", "item_id", "category_id",
                                                  "behavior", "t")
    return pageviews.partial_subtotals(views, bucket_fn or _line_bucket, t="t")


def page_views_salted_job(spark: SparkSession, base_dir: str, bucket_fn=None, work: str | None = None,
                          lines: DataFrame | None = None) -> DataFrame:
    """Hourly totals counted through eight buckets, from raw lines."""
    views = counted_views(spark, base_dir, work, lines).select("seq", "user_id", "item_id", "category_id",
                                                  "behavior", "t")
    return pageviews.salted_totals(views, bucket_fn or _line_bucket, t="t")


def _line_bucket(df: DataFrame):
    # Hash of the parsed fields, not of seq: a repeated line lands in the same bucket.
    return pageviews.row_bucket(df.select("user_id", "item_id", "category_id", "behavior", "t"))


_PARSED_BEHAVIOR = r"""
WITH p AS (SELECT seq, string_split(line, ',') AS f FROM behavior_lines),
q AS (
  SELECT seq, TRY_CAST(f[2] AS BIGINT) AS item_id, f[4] AS behavior, TRY_CAST(f[5] AS BIGINT) AS t
  FROM p
  WHERE len(f) >= 5 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
    AND regexp_full_match(f[3], '-?[0-9]+') AND regexp_full_match(f[5], '-?[0-9]+')
    AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL),
rows AS (
  SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM q)
"""

HOT_ITEMS_JOB_SQL = _PARSED_BEHAVIOR + """
SELECT window_end, CAST(rank AS INTEGER) AS rank, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank FROM (
    SELECT make_timestamp(e * 1000000) AS window_end, item_id, count(*) AS cnt
    FROM (SELECT item_id, m, t - t % 300 + 300 * i AS e FROM rows, range(1, 13) AS k(i)
          WHERE behavior = 'pv')
    WHERE m IS NULL OR m < e GROUP BY ALL)) WHERE rank <= 5
"""

HOT_ITEMS_ALL_BEHAVIORS_JOB_SQL = HOT_ITEMS_JOB_SQL.replace("WHERE behavior = 'pv'", "")

# The same from topic messages, with lateness judged within each partition.
HOT_ITEMS_TOPIC_SQL = (
    HOT_ITEMS_ALL_BEHAVIORS_JOB_SQL
    .replace("SELECT seq, string_split(line, ',') AS f FROM behavior_lines",
             """SELECT partition AS part, "offset" AS seq, string_split(value, ',') AS f FROM behavior_messages""")
    .replace("SELECT seq, TRY_CAST", "SELECT part, seq, TRY_CAST")
    .replace("max(t) OVER (ORDER BY", "max(t) OVER (PARTITION BY part ORDER BY"))

HOURLY_PAGE_VIEWS_JOB_SQL = _PARSED_BEHAVIOR + """
SELECT make_timestamp((t - t % 3600 + 3600) * 1000000) AS window_end, count(*) AS cnt
FROM rows WHERE behavior = 'pv' AND (m IS NULL OR m < t - t % 3600 + 3600) GROUP BY ALL
"""
