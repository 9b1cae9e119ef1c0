"""Continuous forms of the ranking, page-view, filter and word-count queries.

Each function runs a real streaming query over a table replayed as a file stream,
keeps its progress under ``spark.checkpoint.dir`` (so a rerun with the same work
folder emits nothing twice) and returns the rows the stream emitted, read back.

Windowed queries close their input by default, which also emits the last windows. With
``close=False`` they stop after the available files, and go on with new ones when they are
run again with the same work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import scratch_path
from tidemark.sinks import fs
from tidemark.sources.lines import Parsed, parse_access_lines
from tidemark.operators.text import split_tokens
from tidemark.streaming.continuous import (END_OF_INPUT_ACCESS_LINE, END_OF_INPUT_EPOCH_S, batch_writer, drain,
                                           read_batches, run_available, table_stream, with_end_of_input)
from tidemark.streaming.keyed_state import CHANGES, STATE_STORE, count_changes, counted_before
from tidemark.streaming.late_urls import closed_window_rankings


def in_seconds(spark: SparkSession, interval: str) -> int:
    """The length of an interval such as ``"2 hours"``."""
    return spark.range(1).select(F.expr(f"unix_seconds(timestamp_seconds(0) + INTERVAL {interval})")).first()[0]


def _replay(spark: SparkSession, base_dir: str, name: str, build, marker: dict, work: str,
            transform, schema: str, close: bool) -> DataFrame:
    """Run an append-mode query over a table's available files; ``close`` ends its input."""
    out = fs.join(work, "out")
    stream = build(with_end_of_input(table_stream(spark, base_dir, name), spark, fs.join(work, "control")))
    write = batch_writer(out, transform)
    drain(spark, base_dir, name, work, lambda: run_available(stream, fs.join(work, "checkpoint"), "append", write),
          marker, close)
    return read_batches(spark, out, schema)


def hot_items_stream(spark: SparkSession, base_dir: str, n: int = 5, delay: str = "12 hours",
                     work: str | None = None,
                     close: bool = True) -> DataFrame:
    """Top ``n`` viewed items per sliding hour, each window emitted once after it closes."""
    def views(rows: DataFrame, on_bad: str) -> Parsed:
        return Parsed(rows.withColumn("ts", F.timestamp_seconds("epoch_s")), rows.where("false"))

    marker = {"behavior": "end", "epoch_s": END_OF_INPUT_EPOCH_S}
    return closed_window_rankings(spark, base_dir, "user_behavior", views, n, "item_id bigint", 3600, 300,
                                  in_seconds(spark, delay), work or scratch_path(spark, "hot-items-stream"), marker, close,
                                  F.col("behavior") == "pv")


def hourly_page_views_stream(spark: SparkSession, base_dir: str, delay: str = "12 hours",
                             work: str | None = None,
                     close: bool = True) -> DataFrame:
    """Page views per tumbling hour, each hour emitted once after it closes."""
    work = work or scratch_path(spark, "hourly-views-stream")
    table = "user_behavior"

    def build(s: DataFrame) -> DataFrame:
        views = s.where(F.col("behavior") == "pv").withColumn("ts", F.timestamp_seconds("epoch_s"))
        return views.withWatermark("ts", delay).groupBy(F.window("ts", "1 hour")).count()

    marker = {"behavior": "pv", "epoch_s": END_OF_INPUT_EPOCH_S}
    return _replay(spark, base_dir, table, build, marker, work,
                   lambda b: b.select(F.col("window.end").alias("window_end"), F.col("count").alias("cnt")),
                          "window_end timestamp, cnt bigint", close)


def hot_urls_stream(spark: SparkSession, base_dir: str, n: int = 5, delay: str = "2 hours",
                    work: str | None = None,
                    close: bool = True) -> DataFrame:
    """Top ``n`` URLs per 10 min window sliding by 5 s over the parsed access-log stream."""
    marker = {"seq": -1, "line": END_OF_INPUT_ACCESS_LINE}
    return closed_window_rankings(spark, base_dir, "access_lines", parse_access_lines, n, "url string", 600, 5,
                                  in_seconds(spark, delay), work or scratch_path(spark, "hot-urls-stream"), marker, close)


def append_rows(stream: DataFrame, work: str, schema: str) -> DataFrame:
    """Deliver an insert-only streaming result as appended rows; Spark refuses append
    mode for a result that can update rows, so updating queries fail here."""
    out = fs.join(work, "out")
    run_available(stream, fs.join(work, "checkpoint"), "append", batch_writer(out))
    return read_batches(stream.sparkSession, out, schema)


def append_stream(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """The one-sensor SQL filter over the readings stream, delivered as appended rows."""
    work = work or scratch_path(spark, "append-stream")
    readings = table_stream(spark, base_dir, "sensor_readings")
    readings.select("seq", F.col("sensor_id").alias("id"), F.col("epoch_s").alias("timestamp"),
                    "temperature").createOrReplaceTempView("sensor_readings_stream")
    result = spark.sql("SELECT * FROM sensor_readings_stream WHERE id = 'sensor_1'")
    return append_rows(result, work, "seq bigint, id string, timestamp bigint, temperature double")


def latest_per_key(spark: SparkSession, out_dir: str, key: str, schema: str) -> DataFrame:
    """Final state of an update-mode stream written by ``batch_writer``: each key's row
    from the latest batch that changed it."""
    rows = spark.read.parquet(out_dir) if fs.exists(spark, out_dir) else None
    if rows is None:
        return spark.createDataFrame([], schema)
    others = [c for c in rows.columns if c not in (key, "batch")]
    best = F.max_by(F.struct(*others), F.col("batch")).alias("v")
    return rows.groupBy(key).agg(best).select(key, *[F.col(f"v.{c}").alias(c) for c in others])


def running_word_counts_stream(spark: SparkSession, lines: DataFrame, work: str,
                               every: str | None = None) -> DataFrame:
    """Update-mode running counts of non-empty tokens; returns the final state.

    With ``every`` (such as ``"1 second"``) the query keeps running and writes the counts that
    changed to ``work/out`` at that interval, until it is stopped."""
    words = lines.select(F.explode(split_tokens(F.col("line"))).alias("word")).where(F.length("word") > 0)
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    out = fs.join(work, "out")
    run_available(counts, fs.join(work, "checkpoint"), "update", batch_writer(out), every)
    return latest_per_key(spark, out, "word", "word string, cnt bigint")


def stream_word_count_job(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Running count of every non-empty token over the text-line stream (final state)."""
    work = work or scratch_path(spark, "stream-word-count")
    return running_word_counts_stream(spark, table_stream(spark, base_dir, "text_lines"), work)



def running_sensor_aggregates(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Per-sensor running minimum reading and running temperature sum as an update-mode
    stream; returns the final state (equal to the batch running_min_by and running_sum)."""
    work = work or scratch_path(spark, "running-sensor")
    readings = table_stream(spark, base_dir, "sensor_readings").withColumn("ts", F.timestamp_seconds("epoch_s"))
    candidate = F.when(F.col("temperature").isNotNull() & ~F.isnan("temperature"),
                       F.struct("temperature", "seq", "ts"))
    agg = readings.groupBy("sensor_id").agg(
        F.min(candidate).alias("low"), F.min(F.struct("seq", "ts")).alias("first"),
        F.sum("temperature").alias("temperature_sum"), F.count(F.lit(1)).alias("n"))
    out = fs.join(work, "out")
    run_available(agg, fs.join(work, "checkpoint"), "update", batch_writer(out))
    schema = ("sensor_id string, low struct<temperature:double,seq:bigint,ts:timestamp>, "
              "first struct<seq:bigint,ts:timestamp>, temperature_sum double, n bigint")
    return latest_per_key(spark, out, "sensor_id", schema)


def sensor_count_changelog_stream(spark: SparkSession, base_dir: str, work: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The number of readings per sensor as a changelog that goes on from batch to batch.

    Each reading withdraws its sensor's old count, ``(false, id, k - 1)``, and adds the new one,
    ``(true, id, k)``. Only the counts are kept; a reading's rows are written in the batch that
    brings it and never read again."""
    work = work or scratch_path(spark, "count-changelog")
    readings = table_stream(spark, base_dir, "sensor_readings", max_files_per_trigger=max_files_per_trigger)
    out = fs.join(work, "out")
    save = batch_writer(out, count_changes)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        save(batch, batch_id)
        batch.unpersist()

    run_available(counted_before(readings.select("seq", F.col("sensor_id").alias("id"))), fs.join(work, "checkpoint"), "append",
                  write, settings=STATE_STORE)
    return read_batches(spark, out, CHANGES)


def sensor_sessions_stream(spark: SparkSession, base_dir: str, gap: int = 60, delay: str = "1 hour",
                           work: str | None = None,
                     close: bool = True) -> DataFrame:
    """Per-sensor gap sessions as a stream: Spark session windows in append mode, each
    session emitted once when the watermark passes its end."""
    work = work or scratch_path(spark, "sensor-sessions-stream")
    table = "sensor_readings"

    def build(s: DataFrame) -> DataFrame:
        rows = s.withColumn("ts", F.timestamp_seconds("epoch_s")).withWatermark("ts", delay)
        number = F.when(~F.isnan("temperature"), F.col("temperature"))
        return rows.groupBy("sensor_id", F.session_window("ts", f"{gap} seconds")).agg(
            F.count(F.lit(1)).alias("cnt"), F.max("ts").alias("ts"), F.max(number).alias("temperature"))

    marker = {"seq": -1, "sensor_id": "", "epoch_s": END_OF_INPUT_EPOCH_S, "temperature": None}
    return _replay(spark, base_dir, table, build, marker, work,
                   lambda b: b.select("sensor_id", F.col("session_window.start").alias("session_start"),
                                             F.col("session_window.end").alias("session_end"), "cnt", "ts",
                                             "temperature"),
                          "sensor_id string, session_start timestamp, session_end timestamp, cnt bigint, "
                          "ts timestamp, temperature double", close)


def hourly_page_views_partials_stream(spark: SparkSession, base_dir: str, bucket_fn=None,
                                      delay: str = "12 hours", work: str | None = None,
                     close: bool = True) -> DataFrame:
    """Hourly views counted per bucket in append mode; each closed hour's bucket counts
    arrive together in one micro-batch, where they become running subtotals."""
    from tidemark.operators.windows import running_subtotals
    from tidemark.plans.pageviews import row_bucket
    work = work or scratch_path(spark, "hourly-partials-stream")
    table = "user_behavior"

    def build(s: DataFrame) -> DataFrame:
        views = s.where(F.col("behavior") == "pv")
        bucket = (bucket_fn or row_bucket)(views)
        views = views.withColumn("bucket", bucket).withColumn("ts", F.timestamp_seconds("epoch_s"))
        return views.withWatermark("ts", delay).groupBy(F.window("ts", "1 hour"), "bucket").count()

    def subtotals(batch: DataFrame) -> DataFrame:
        counts = batch.select(F.col("window.end").alias("window_end"), "bucket", F.col("count").alias("cnt"))
        return running_subtotals(counts, "window_end", "bucket", "cnt")

    marker = {"behavior": "pv", "epoch_s": END_OF_INPUT_EPOCH_S}
    return _replay(spark, base_dir, table, build, marker, work,
                   subtotals,
                          "window_end timestamp, bucket int, cnt bigint", close)


def hourly_page_views_salted_stream(spark: SparkSession, base_dir: str, bucket_fn=None,
                                    delay: str = "12 hours", work: str | None = None,
                     close: bool = True) -> DataFrame:
    """Hourly views counted per bucket, then summed per hour by a second stateful
    aggregation over the first one's window (both in append mode); one total per hour."""
    from tidemark.plans.pageviews import row_bucket
    work = work or scratch_path(spark, "hourly-salted-stream")
    table = "user_behavior"

    def build(s: DataFrame) -> DataFrame:
        views = s.where(F.col("behavior") == "pv")
        bucket = (bucket_fn or row_bucket)(views)
        views = views.withColumn("bucket", bucket).withColumn("ts", F.timestamp_seconds("epoch_s"))
        per_bucket = views.withWatermark("ts", delay).groupBy(F.window("ts", "1 hour"), "bucket").count()
        return per_bucket.groupBy("window").agg(F.sum("count").alias("cnt"))

    marker = {"behavior": "pv", "epoch_s": END_OF_INPUT_EPOCH_S}
    return _replay(spark, base_dir, table, build, marker, work,
                   lambda b: b.select(F.col("window.end").alias("window_end"), "cnt"),
                          "window_end timestamp, cnt bigint", close)
