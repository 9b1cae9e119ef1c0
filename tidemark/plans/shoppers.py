"""Reports on shoppers: conversion by category, abandoned carts, visitors per hour, return on later days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.windows import slot_start, to_ts
from tidemark.plans.pageviews import HOUR, page_views
from tidemark.sources.lines import read_table

DAY = 86400


def category_conversion_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewers, carters and buyers of each category, and how many viewers bought afterwards.

    Rows are first brought down to one per shopper and category, so no count needs the
    distinct shoppers of a category in one place. Rows without a category form one of their own.
    """
    time = lambda behavior: F.when(F.col("behavior") == behavior, F.col("epoch_s"))
    shoppers = (read_table(spark, base_dir, "user_behavior").where(F.col("behavior").isin("pv", "cart", "buy"))
                .groupBy("category_id", "user_id")
                .agg(F.min(time("pv")).alias("viewed"), F.max(time("cart")).alias("carted"), F.max(time("buy")).alias("bought")))
    return shoppers.groupBy("category_id").agg(
        F.count("viewed").alias("viewers"), F.count("carted").alias("carters"), F.count("bought").alias("buyers"),
        F.count_if(F.col("bought") >= F.col("viewed")).alias("converted")).withColumn(
        "conversion", F.col("converted") / F.nullif("viewers", F.lit(0)))


def abandoned_carts_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items that a shopper put in the cart and did not buy then or later."""
    time = lambda behavior: F.max(F.when(F.col("behavior") == behavior, F.col("epoch_s")))
    pairs = (read_table(spark, base_dir, "user_behavior").where(F.col("behavior").isin("cart", "buy"))
             .groupBy("user_id", "item_id").agg(time("cart").alias("carted"), time("buy").alias("bought")))
    return pairs.where("carted IS NOT NULL AND (bought IS NULL OR bought < carted)").select(
        "user_id", "item_id", F.timestamp_seconds("carted").alias("cart_time"))


def hourly_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of different shoppers among the page views of each hour."""
    end = slot_start(F.col("epoch_s"), HOUR) + F.lit(HOUR)
    seen = page_views(read_table(spark, base_dir, "user_behavior")).select(end.alias("window_end"), "user_id").distinct()
    return seen.groupBy("window_end").agg(F.count("*").alias("visitors")).select(to_ts("window_end"), "visitors")


def shopper_retention_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the shoppers first seen on a day, how many were active 0, 1, 2 and more days later.

    A shopper is brought down to a list of days before anything is joined or counted; such a list is
    no longer than the log has days. Days are those of UTC.
    """
    day = F.floor(F.col("epoch_s") / DAY).cast("int")
    days = (read_table(spark, base_dir, "user_behavior").where("user_id IS NOT NULL AND epoch_s IS NOT NULL")
            .groupBy("user_id").agg(F.collect_set(day).alias("days")).select(F.array_min("days").alias("first"), F.explode("days").alias("day")))
    active = days.groupBy("first", (F.col("day") - F.col("first")).alias("days_later")).agg(F.count("*").alias("active"))
    # On the first day itself the whole cohort is active.
    cohort = F.first("active").over(Window.partitionBy("first").orderBy("days_later"))
    return active.select(F.date_from_unix_date("first").alias("first_day"), "days_later", cohort.alias("cohort"), "active",
                         (F.col("active") / cohort).alias("retention"))


CATEGORY_CONVERSION_SQL = """
WITH viewers AS (SELECT category_id, user_id, min(epoch_s) AS viewed FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL),
converted AS (SELECT v.category_id, count(DISTINCT v.user_id) AS n FROM viewers v JOIN user_behavior b
  ON b.behavior = 'buy' AND b.user_id = v.user_id AND b.category_id IS NOT DISTINCT FROM v.category_id AND b.epoch_s >= v.viewed
  GROUP BY ALL),
counts AS (SELECT category_id, count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS viewers,
  count(DISTINCT user_id) FILTER (WHERE behavior = 'cart') AS carters,
  count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers
  FROM user_behavior WHERE behavior IN ('pv', 'cart', 'buy') GROUP BY ALL)
SELECT c.category_id, viewers, carters, buyers, coalesce(n, 0) AS converted, coalesce(n, 0) / nullif(viewers, 0) AS conversion
FROM counts c LEFT JOIN converted d ON c.category_id IS NOT DISTINCT FROM d.category_id
"""
ABANDONED_CARTS_SQL = """
WITH carts AS (SELECT user_id, item_id, max(epoch_s) AS t FROM user_behavior WHERE behavior = 'cart' GROUP BY ALL)
SELECT user_id, item_id, make_timestamp(t * 1000000) AS cart_time FROM carts c WHERE NOT EXISTS (
  SELECT 1 FROM user_behavior b WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id AND b.epoch_s >= t)
"""
HOURLY_UNIQUE_VISITORS_SQL = """
SELECT make_timestamp((epoch_s // 3600 + 1) * 3600000000) AS window_end, count(DISTINCT user_id) AS visitors
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
"""
SHOPPER_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT user_id, epoch_s // 86400 AS day FROM user_behavior WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS first FROM days GROUP BY ALL),
cohorts AS (SELECT first, count(*) AS cohort FROM firsts GROUP BY ALL)
SELECT DATE '1970-01-01' + first::INT AS first_day, (day - first)::INT AS days_later, any_value(cohort) AS cohort,
  count(*) AS active, count(*) / any_value(cohort) AS retention
FROM days JOIN firsts USING (user_id) JOIN cohorts USING (first) GROUP BY first, day
"""
