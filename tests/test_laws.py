"""Properties that relate queries to each other."""

from pyspark.sql import functions as F

from tidemark.plans import behavior_jobs, items, pageviews, urls
from tidemark.plans.pageviews import page_views, partial_subtotals
from tidemark.sources.lines import read_table


def test_item_window_counts_sum_to_twelve_per_view(spark, odd_dir):
    views = read_table(spark, odd_dir, "user_behavior").where(F.col("behavior") == "pv").count()
    total = items.item_window_counts(spark, odd_dir).agg(F.sum("cnt")).first()[0]
    assert total == 12 * views


def test_partials_rise_to_the_hourly_total(spark, sf0001):
    parts = pageviews.hourly_page_views_partials(spark, sf0001).collect()
    hourly = {r.window_end: r.cnt for r in pageviews.hourly_page_views(spark, sf0001).collect()}
    by_hour = {}
    for r in parts:
        by_hour.setdefault(r.window_end, []).append((r.bucket, r.cnt))
    assert set(by_hour) == set(hourly)
    for hour, rows in by_hour.items():
        rows.sort()
        cnts = [c for _, c in rows]
        assert len(rows) <= 8 and cnts == sorted(set(cnts)) and cnts[-1] == hourly[hour]


def test_partials_with_given_bucket_function(spark, sf0001):
    views = page_views(read_table(spark, sf0001, "user_behavior"))
    parts = partial_subtotals(views, lambda df: F.pmod(F.col("user_id"), F.lit(8)).cast("int"))
    assert parts.groupBy("window_end").agg(F.max("cnt").alias("c")).agg(F.sum("c")).first()[0] == views.count()


def test_job_partials_end_at_job_totals(spark, sf0001):
    parts = behavior_jobs.page_views_partials_job(spark, sf0001)
    last = parts.groupBy("window_end").agg(F.max("cnt").alias("cnt"))
    totals = behavior_jobs.hourly_page_views_job(spark, sf0001)
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, totals.collect()))


def test_url_counts_sum_to_120_per_request(spark, odd_dir):
    n = urls.requests(spark, odd_dir).count()
    assert urls.url_window_counts(spark, odd_dir).agg(F.sum("cnt")).first()[0] == 120 * n



def test_report_lines_parse_back_to_rankings(spark, sf0001):
    from tidemark.operators.ranking import parse_report_lines
    reports = items.top_n_report(spark, sf0001)
    parsed = parse_report_lines(reports, "window_end").select(
        "window_end", "rank", F.col("key").cast("bigint").alias("item_id"), "cnt")
    assert sorted(map(tuple, parsed.collect())) == sorted(map(tuple, items.hot_items(spark, sf0001).collect()))
    lines_per_window = reports.select(F.size(F.split("report", "\n")).alias("k")).collect()
    ranks = {r.window_end: r.c for r in items.hot_items(spark, sf0001).groupBy("window_end")
             .agg(F.count(F.lit(1)).alias("c")).collect()}
    assert sorted(r.k for r in lines_per_window) == sorted(c + 2 for c in ranks.values())
