"""Results and outputs of whole jobs over raw lines."""

import json
import tempfile
import threading
import time

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of_spark
from tidemark.plans import behavior_jobs, sensors
from tidemark.sources.lines import parse_sensor_lines, read_table
from tidemark.streaming.late_urls import hot_items_job_stream


def readings_of(spark, base):
    return parse_sensor_lines(read_table(spark, base, "sensor_lines"), on_bad="split")


@pytest.mark.parametrize("job,table", [
    (behavior_jobs.hot_items_job, "behavior_lines"), (behavior_jobs.hot_items_all_behaviors_job, "behavior_lines"),
    (behavior_jobs.hourly_page_views_job, "behavior_lines"), (behavior_jobs.page_views_partials_job, "behavior_lines"),
    (behavior_jobs.page_views_salted_job, "behavior_lines"),
])
def test_accepted_and_rejected_lines_are_the_input(spark, odd_dir, job, table):
    work = tempfile.mkdtemp(prefix="lines-")
    job(spark, odd_dir, work=work)
    lines = read_table(spark, odd_dir, table)
    kept = spark.read.parquet(f"{work}/lines")
    assert rows_of_spark(kept.select("seq", "line")) == rows_of_spark(lines.select("seq", "line"))
    assert 0 < kept.where("NOT accepted").count() < lines.count() / 2


def test_items_from_other_lines_than_the_table(spark):
    lines = spark.createDataFrame([(1, "1,7,1,pv,100"), (2, "1,8,1,buy,200"), (3, "2,8,1,fav,250"), (4, "no event")], "seq long, line string")
    ranked = behavior_jobs.hot_items_all_behaviors_job(spark, "", lines=lines).where("window_end = timestamp_seconds(300)")
    assert [(r.rank, r.item_id, r.cnt) for r in ranked.orderBy("rank").collect()] == [(1, 8, 2), (2, 7, 1)]


def test_routed_readings(spark, odd_dir):
    rows = readings_of(spark, odd_dir).accepted
    found = sensors.sensor_side_output_job(spark, odd_dir)
    expected = [(r.seq, "main" if r.temperature > 36.9 and r.temperature == r.temperature else "side") for r in rows.collect()]
    assert sorted((r.seq, r.branch) for r in found.collect()) == sorted(expected)


def sensors_to_temperatures(df):
    return {r.sensor_id: repr(r.temperature) for r in df.collect()}


def test_processing_time_is_the_time_of_the_query(spark, odd_dir):
    before = time.time()
    rows = sensors.processing_time_column(spark, odd_dir)
    names = [name for name, kind in rows.dtypes if kind.startswith("timestamp")]
    times = {r[0].timestamp() for r in rows.select(names[-1]).collect()}
    assert len(times) == 1 and before - 1 <= times.pop() <= time.time() + 1
    assert rows.count() == read_table(spark, odd_dir, "sensor_readings").count()


def test_a_ranking_stream_keeps_running_until_it_is_stopped(spark):
    folder, work = tempfile.mkdtemp(prefix="running-in-"), tempfile.mkdtemp(prefix="running-")
    add = lambda rows: spark.createDataFrame(rows, "seq long, line string").coalesce(1).write.mode("append").parquet(folder)
    add([(1, "1,7,1,pv,100"), (2, "1,8,1,pv,4000")])
    lines = spark.readStream.schema("seq long, line string").parquet(folder)
    running = threading.Thread(target=hot_items_job_stream, args=(spark, None), kwargs={"work": work, "lines": lines, "every": "200 milliseconds"})
    running.start()

    def ends(at_least):
        for _ in range(300):
            try:
                found = {r.t for r in spark.read.parquet(f"{work}/out").select(F.unix_seconds("window_end").alias("t")).collect()}
            except Exception:  # nothing has been written yet, or a batch is being written
                found = set()
            if len(found) >= at_least:
                return found
            time.sleep(0.2)
        raise AssertionError("no new ranking in a minute")
    assert max(ends(12)) == 3600
    add([(3, "1,9,1,pv,5000")])
    assert max(ends(13)) > 3600
    for query in spark.streams.active:
        query.stop()
    running.join(60)
    assert not running.is_alive()
