"""Sliding counts spread over tasks as the input grows."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators import ranking, windows
from tidemark.operators.lateness import first_open_end, last_late_end
from tidemark.plans import items, urls
from tidemark.streaming import late_urls


@pytest.mark.parametrize("behavior_filter", [None, "pv"])
def test_tasks_grow_with_the_rows(spark, monkeypatch, behavior_filter):
    monkeypatch.setattr(windows, "COUNTS_PER_TASK", 1000)
    rows = spark.range(3000).select(F.col("id").alias("item_id"), F.lit("pv").alias("behavior"), (F.col("id") * 100).alias("epoch_s"))
    runs = items.item_runs(rows, behavior_filter=behavior_filter)
    assert runs.rdd.getNumPartitions() >= 3000 * 12 / 1000
    assert windows.expand_runs(runs, ["item_id"], 300).agg(F.sum("cnt")).first()[0] == 3000 * 12


def test_late_and_other_counts_take_one_shuffle(spark, capsys):
    rows = spark.createDataFrame([("/a", 0, None), ("/a", 1, 30)], "url string, t long, m long")
    windows.sliding_runs(rows, ["url"], "t", 600, 5, first_end=first_open_end(F.col("m"), 5, 61),
                         late_upto=last_late_end(F.col("m"), 1)).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1


def test_groups_are_dealt_evenly(spark, monkeypatch):
    monkeypatch.setattr(windows, "COUNTS_PER_TASK", 6000)
    day = windows.PERIOD * 3600
    rows = spark.range(16_000).select((F.col("id") % 4000).alias("item_id"), F.lit("pv").alias("behavior"),
                                      (F.floor(F.col("id") / 4000) * day + 7200).alias("epoch_s"))
    runs = items.item_runs(rows)
    sizes = runs.groupBy(F.spark_partition_id()).count().select("count").collect()
    assert len(sizes) == runs.rdd.getNumPartitions() == 32
    assert max(sizes)[0] < 1.5 * 16_000 / 32


def test_windows_ranked_before_are_not_counted_again(spark, monkeypatch, tmp_path):
    counted = []

    def noted(*args):
        counted.append(args[-1])
        return windows.overlap_runs(*args)

    monkeypatch.setattr(late_urls, "overlap_runs", noted)
    # Made-up requests, one a minute for ten hours.
    line = F.concat(F.lit("10.0.0.1 - u1 "), F.date_format(F.timestamp_seconds(F.col("id") * 60 + 1_700_000_000), "dd/MM/yyyy:HH:mm:ss"),
                    F.lit(" +0000 GET /page"))
    spark.range(600).select(F.col("id").alias("seq"), line.alias("line")).write.parquet(f"{tmp_path}/access_lines.parquet")
    ranked = late_urls.hot_urls_late_data_job(spark, str(tmp_path))
    assert sorted(ranked.collect()) == sorted(urls.hot_urls_revised(spark, str(tmp_path)).collect())
    assert counted[0] == 600 and counted[-1] < 20


def test_counts_that_cannot_rank_are_left_out(spark):
    # Sixty pages, the first ones far more frequent; neighbours often have the same count.
    page = F.floor(60 * F.pow(F.rand(7), 3)).cast("string")
    rows = spark.range(30_000).select(F.concat(F.lit("/"), page).alias("url"), F.floor(F.rand(8) * 7000).alias("t")).localCheckpoint()
    every, leading = (windows.expand_runs(urls.url_runs(rows, rows=30_000, top=top), ["url"], 5) for top in (None, 5))
    ranked = [sorted(ranking.top_n(counts, "window_end", "cnt", "url").collect()) for counts in (every, leading)]
    assert ranked[0] == ranked[1]
    assert leading.count() < every.count() / 3


def test_rare_urls_are_not_ranked(spark, monkeypatch, tmp_path):
    ranked = []

    def noted(counts, *args):
        ranked.append(counts.count())
        return ranking.top_n(counts, *args)

    monkeypatch.setattr(late_urls, "top_n", noted)
    # Made-up requests: each second for an hour, five known pages and one that nobody asks for again.
    url = F.when(F.col("id") % 6 == 5, F.concat(F.lit("/once/"), F.col("id"))).otherwise(F.concat(F.lit("/page/"), F.col("id") % 6))
    time = F.date_format(F.timestamp_seconds(F.floor(F.col("id") / 6) + 1_700_000_000), "dd/MM/yyyy:HH:mm:ss")
    lines = spark.range(6 * 3600).select(F.col("id").alias("seq"), F.concat(F.lit("10.0.0.1 - u1 "), time, F.lit(" +0000 GET "), url).alias("line"))
    lines.write.parquet(f"{tmp_path}/access_lines.parquet")
    rankings = late_urls.hot_urls_late_data_job(spark, str(tmp_path))
    assert rankings.where("cnt = 600").count() == 5 * (3600 - 600 + 5) // 5
    # In 120 windows each, the pages asked for once alone have 432,000 counts.
    assert sum(ranked) < 150_000
