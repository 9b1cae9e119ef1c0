"""Streaming forms equal their batch results, and reruns emit nothing twice."""

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.helpers import duck, rows_of_duck, rows_of_spark
from tidemark.plans import behavior_jobs, items, pageviews, sensors, urls, words
from tidemark.streaming import late_urls
from tidemark.streaming import queries as streams
from tidemark.streaming.continuous import ClosedInputError


def test_hot_items_stream_equals_batch_and_rerun_adds_nothing(spark, sf0001):
    work = tempfile.mkdtemp(prefix="hot-items-stream-")
    first = rows_of_spark(streams.hot_items_stream(spark, sf0001, work=work))
    assert first == rows_of_spark(items.hot_items(spark, sf0001))
    again = rows_of_spark(streams.hot_items_stream(spark, sf0001, work=work))
    assert again == first


def test_hourly_stream_equals_batch(spark, sf0001):
    got = streams.hourly_page_views_stream(spark, sf0001)
    assert rows_of_spark(got) == rows_of_spark(pageviews.hourly_page_views(spark, sf0001))


def test_append_stream_and_word_counts(spark, odd_dir):
    assert rows_of_spark(streams.append_stream(spark, odd_dir)) == rows_of_spark(sensors.sql_filter(spark, odd_dir))
    assert rows_of_spark(streams.stream_word_count_job(spark, odd_dir)) == \
        rows_of_spark(words.running_word_count(spark, odd_dir))


def test_append_refuses_updating_query(spark, odd_dir):
    import pytest
    from tidemark.streaming.continuous import table_stream
    counts = table_stream(spark, odd_dir, "sensor_readings").groupBy("sensor_id").count()
    with pytest.raises(Exception):
        streams.append_rows(counts, tempfile.mkdtemp(prefix="append-"), "sensor_id string, count bigint")


def part_files(folder):
    return [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")]


def test_late_data_stream_over_several_batches_equals_batch(spark, odd_dir):
    import time
    from tidemark.plans import urls
    from tidemark.streaming.late_urls import hot_urls_late_data_stream
    src = tempfile.mkdtemp(prefix="access-src-")
    folder = os.path.join(src, "access_lines.parquet")
    lines = spark.read.parquet(f"{odd_dir}/access_lines.parquet")
    bounds = list(lines.selectExpr("percentile(seq, array(0.33, 0.66))").first()[0])
    cuts = [(-1, bounds[0]), (bounds[0], bounds[1]), (bounds[1], float("inf"))]
    for i, (lo, hi) in enumerate(cuts):
        part = lines.where((F.col("seq") > lo) & (F.col("seq") <= hi)).coalesce(1)
        part.write.parquet(os.path.join(src, f"p{i}"))
        name = [f for f in os.listdir(os.path.join(src, f"p{i}")) if f.endswith(".parquet")][0]
        os.makedirs(folder, exist_ok=True)
        os.link(os.path.join(src, f"p{i}", name), os.path.join(folder, f"part{i}.parquet"))
        time.sleep(1.1)
    work = tempfile.mkdtemp(prefix="late-urls-")
    final, late = hot_urls_late_data_stream(spark, src, work=work, max_files_per_trigger=1)
    # A batch keeps no more rows than it read, though each request is in 120 windows.
    kept = [spark.read.parquet(f"{work}/ranges/{batch}").agg(F.sum("n"), F.count("*")).first() for batch in os.listdir(f"{work}/ranges")]
    assert len(kept) > 0 and all(rows <= n <= lines.count() for n, rows in kept)
    assert rows_of_spark(final) == rows_of_spark(urls.hot_urls_revised(spark, odd_dir))
    assert rows_of_spark(late) == rows_of_spark(urls.late_events(spark, odd_dir))


def test_running_aggregates_stream_final_state(spark, odd_dir):
    got = streams.running_sensor_aggregates(spark, odd_dir)
    low = got.where(F.col("low").isNotNull()).select("sensor_id", "low.seq", "low.ts", "low.temperature")
    assert rows_of_spark(low) == rows_of_spark(sensors.running_min_by(spark, odd_dir))
    sums = got.select("sensor_id", "first.seq", "first.ts", "temperature_sum", "n")
    assert rows_of_spark(sums) == rows_of_spark(sensors.running_sum(spark, odd_dir))


def test_hot_items_job_stream_equals_batch_replay(spark, odd_dir):
    from tidemark.plans import behavior_jobs
    from tidemark.streaming.late_urls import hot_items_job_stream
    got = hot_items_job_stream(spark, odd_dir)
    assert rows_of_spark(got) == rows_of_spark(behavior_jobs.hot_items_job(spark, odd_dir))


def test_session_stream_equals_batch(spark, odd_dir):
    got = streams.sensor_sessions_stream(spark, odd_dir)
    assert rows_of_spark(got) == rows_of_spark(sensors.sensor_sessions(spark, odd_dir))


def test_session_stream_merges_readings_one_gap_apart(spark):
    base = tempfile.mkdtemp(prefix="sessions-")
    rows = [(1, "s", 1772409600, 1.0), (2, "s", 1772409660, 2.0), (3, "s", 1772409721, 3.0)]
    spark.createDataFrame(rows, "seq long, sensor_id string, epoch_s long, temperature double") \
        .write.parquet(os.path.join(base, "sensor_readings.parquet"))
    got = sorted((r.cnt, r.temperature) for r in streams.sensor_sessions_stream(spark, base).collect())
    assert got == [(1, 3.0), (2, 2.0)]


def test_partials_stream_equals_batch(spark, sf0001):
    got = streams.hourly_page_views_partials_stream(spark, sf0001)
    assert rows_of_spark(got) == rows_of_spark(pageviews.hourly_page_views_partials(spark, sf0001))


def test_salted_stream_equals_plain_count(spark, sf0001):
    got = streams.hourly_page_views_salted_stream(spark, sf0001)
    assert rows_of_spark(got) == rows_of_spark(pageviews.hourly_page_views(spark, sf0001))


def in_two_parts(spark, base, table, order):
    """A folder for the table, and a function that adds the first or second half of its rows."""
    folder = tempfile.mkdtemp(prefix="two-parts-")
    rows = spark.read.parquet(f"{base}/{table}.parquet")
    middle = rows.approxQuantile(order, [0.5], 0.0)[0]
    target = os.path.join(folder, f"{table}.parquet")
    os.makedirs(target)

    def add(half):
        part = os.path.join(folder, f"half{half}")
        rows.where(F.col(order) > middle if half else F.col(order) <= middle).coalesce(1).write.parquet(part)
        for file in part_files(part):
            os.link(file, os.path.join(target, f"half{half}.parquet"))
    return folder, add


@pytest.mark.parametrize("stream,batch,table,order", [
    (streams.hot_items_stream, items.hot_items, "user_behavior", "epoch_s"),
    (streams.hourly_page_views_stream, pageviews.hourly_page_views, "user_behavior", "epoch_s"),
    (streams.hot_urls_stream, urls.hot_urls, "access_lines", "seq"),
    (late_urls.hot_urls_late_data_job, urls.hot_urls_revised, "access_lines", "seq"),
])
def test_a_drained_stream_goes_on_with_new_files(spark, sf0001, stream, batch, table, order):
    folder, add = in_two_parts(spark, sf0001, table, order)
    work = tempfile.mkdtemp(prefix="drained-")
    add(0)
    stream(spark, folder, work=work, close=False)
    add(1)
    assert rows_of_spark(stream(spark, folder, work=work)) == rows_of_spark(batch(spark, sf0001))


def test_a_closed_stream_refuses_new_files(spark, sf0001):
    folder, add = in_two_parts(spark, sf0001, "user_behavior", "epoch_s")
    work = tempfile.mkdtemp(prefix="closed-")
    add(0)
    streams.hourly_page_views_stream(spark, folder, work=work)
    add(1)
    with pytest.raises(ClosedInputError):
        streams.hourly_page_views_stream(spark, folder, work=work)


@pytest.mark.parametrize("stream,sql,table,order", [
    (late_urls.url_count_updates, urls.URL_COUNT_UPDATES_SQL, "access_lines", "seq"),
    (late_urls.hot_items_topic_stream, behavior_jobs.HOT_ITEMS_TOPIC_SQL, "behavior_messages", "offset"),
    (late_urls.hourly_page_views_lines_stream, behavior_jobs.HOURLY_PAGE_VIEWS_JOB_SQL, "behavior_lines", "seq"),
    (streams.sensor_sessions_stream, sensors.SENSOR_SESSIONS_SQL, "sensor_readings", "seq"),
])
def test_a_stream_in_two_runs_equals_sql(spark, odd_dir, stream, sql, table, order):
    folder, add = in_two_parts(spark, odd_dir, table, order)
    work = tempfile.mkdtemp(prefix="two-runs-")
    add(0)
    stream(spark, folder, work=work, close=False)
    add(1)
    got = stream(spark, folder, work=work)
    assert rows_of_spark(got) == rows_of_duck(duck(odd_dir), sql, got.columns)


def test_each_emitted_ranking_follows_from_the_lines_read(spark, odd_dir):
    folder, add = in_two_parts(spark, odd_dir, "access_lines", "seq")
    work = tempfile.mkdtemp(prefix="emitted-")
    add(0)
    first = late_urls.emitted_url_rankings(spark, folder, work=work, close=False)
    assert first.select("batch_id").distinct().count() == 1
    last_seq = first.first().last_seq
    ranked = "(SELECT * FROM access_lines WHERE seq <= %d)" % last_seq
    half = urls.HOT_URLS_REVISED_SQL.replace("FROM access_lines", f"FROM {ranked}")
    newest = first.agg(F.max("window_end")).first()[0]
    expected = [r for r in duck(odd_dir).sql(half).fetchall() if r[0] <= newest]
    assert first.count() == len(expected)
    add(1)
    every = late_urls.emitted_url_rankings(spark, folder, work=work)
    last = every.groupBy("window_end").agg(F.max("batch_id").alias("batch_id"))
    final = every.join(last, ["window_end", "batch_id"]).select("window_end", "rank", "url", "cnt")
    assert rows_of_spark(final) == rows_of_duck(duck(odd_dir), urls.HOT_URLS_REVISED_SQL, final.columns)
    lines = spark.read.parquet(f"{odd_dir}/access_lines.parquet").count()
    assert spark.read.parquet(f"{work}/rejected").count() + urls.requests(spark, odd_dir).count() == lines


def duck_of(base):
    con = duckdb.connect()
    con.execute(f"SET TimeZone='UTC'; CREATE VIEW access_lines AS SELECT * FROM read_parquet('{base}/access_lines.parquet/*.parquet')")
    return con


def test_ranked_urls_keep_progress_in_proportion_to_the_requests(spark):
    # Made up for the test: each request has its own URL and lies in 120 windows.
    lines = [(i, f"10.0.0.1 - - 02/03/2026:00:{i // 60 % 60:02d}:{i % 60:02d} +0000 GET /page/{i}") for i in range(3000)]
    base, work = tempfile.mkdtemp(prefix="own-urls-"), tempfile.mkdtemp(prefix="own-urls-work-")
    spark.createDataFrame(lines, "seq long, line string").coalesce(1).write.parquet(f"{base}/access_lines.parquet")
    ranked = streams.hot_urls_stream(spark, base, work=work)
    assert rows_of_spark(ranked) == rows_of_duck(duck_of(base), urls.HOT_URLS_SQL, ranked.columns)
    kept = sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(work) for name in names)
    assert kept < 1_000_000


def test_a_batch_reads_its_lines_and_counts_its_windows_once(spark, tmp_path, monkeypatch):
    read, counted, runs = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0), []

    def noted(times):
        def note(value):
            times.add(1)
            return value
        return F.udf(note, "long")

    def noted_runs(*args):
        found = overlap_runs(*args)
        runs.append(found.count())
        return found.withColumn("cnt", noted(counted)("cnt"))

    overlap_runs = late_urls.overlap_runs
    monkeypatch.setattr(late_urls, "overlap_runs", noted_runs)
    step = late_urls._step(spark, str(tmp_path), late_urls.parse_access_lines, late_urls.emit_updates("url"), "url", 600, 5, 1, 60)
    # Made-up requests, of which the one at second 1 is late, and a line that is none.
    lines = [(i, f"10.0.0.1 - - 02/03/2026:00:00:{second:02d} +0000 GET /a") for i, second in enumerate((0, 30, 1))] + [(3, "-")]
    step(spark.createDataFrame(lines, "seq long, line string").withColumn("seq", noted(read)("seq")), 0)
    assert (read.value, counted.value) == (len(lines), sum(runs))
    out = spark.read.parquet(f"{tmp_path}/out")
    assert [(r.cnt, r.late_seq) for r in out.where("unix_seconds(window_end) % 86400 = 5").orderBy("cnt").collect()] == [(1, None), (2, 2)]
    assert spark.read.parquet(f"{tmp_path}/meta").first().last_seq == 3


def test_a_stream_goes_on_after_a_batch_without_requests(spark, tmp_path):
    step = late_urls._step(spark, str(tmp_path), late_urls.parse_access_lines, late_urls.emit_updates("url"), "url", 600, 5, 1, 60)
    for i, line in enumerate(("-", "10.0.0.1 - - 02/03/2026:00:00:00 +0000 GET /a", "-", "10.0.0.1 - - 02/03/2026:00:00:07 +0000 GET /a")):
        step(spark.createDataFrame([(i, line)], "seq long, line string"), i)
    out = spark.read.parquet(f"{tmp_path}/out")
    assert [r.cnt for r in out.collect()] == [1]
    assert [r.last_seq for r in spark.read.parquet(f"{tmp_path}/meta").orderBy("batch").collect()] == [1, 2, 3]
