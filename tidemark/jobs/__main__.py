"""Standalone jobs: ``python -m tidemark.jobs <job> --input DIR --output DIR [options]``.

``--input`` is a folder of Parquet tables (``behavior_lines.parquet``,
``access_lines.parquet``, ``sensor_lines.parquet``, ``text_lines.parquet`` ...).
Each job writes its result as Parquet under ``--output``, plus a text report where
the job has one and the rejected input lines under ``rejected`` or ``lines/accepted=false``. Stream jobs keep
their progress under ``--output``/checkpoint and resume from it when rerun.
"""

from __future__ import annotations

import argparse
import sys

from tidemark.operators.ranking import report_blocks
from tidemark.session import build_session
from tidemark.sinks import fs


def _write(df, out, name):
    df.write.mode("overwrite").parquet(fs.join(out, name))


def _reports(ranked, out, key, label):
    report_blocks(ranked, "window_end", key, "cnt", key_label=label).select("report") \
        .write.mode("overwrite").text(fs.join(out, "report"))


def hot_items(spark, args):
    from tidemark.plans.behavior_jobs import hot_items_job
    from tidemark.sources.lines import parse_behavior_lines, read_table
    if args.stream or args.continuous:
        from tidemark.streaming.late_urls import hot_items_job_stream
        ranked = hot_items_job_stream(spark, args.input, args.top, args.size, args.slide,
                                      work=fs.join(args.output, "stream"), every="1 second" if args.continuous else None)
    else:
        ranked = hot_items_job(spark, args.input, args.top, args.size, args.slide)
    _write(ranked, args.output, "ranking")
    _reports(ranked, args.output, "item_id", "item")
    _write(parse_behavior_lines(read_table(spark, args.input, "behavior_lines"), "split").rejected,
           args.output, "rejected")


def hot_urls(spark, args):
    from tidemark.plans.urls import hot_urls_job, hot_urls_late_data_job, late_events
    from tidemark.sources.lines import parse_access_lines, read_table
    if args.stream:
        from tidemark.streaming.late_urls import hot_urls_job_stream, hot_urls_late_data_stream
        work = fs.join(args.output, "stream")
        ranked = (hot_urls_late_data_stream(spark, args.input, args.top, work=work)[0] if args.allowed_lateness
                  else hot_urls_job_stream(spark, args.input, args.top, work=work))
    else:
        ranked = (hot_urls_late_data_job if args.allowed_lateness else hot_urls_job)(spark, args.input, args.top)
    _write(ranked, args.output, "ranking")
    _reports(ranked, args.output, "url", "url")
    if args.allowed_lateness:
        _write(late_events(spark, args.input), args.output, "late")
    _write(parse_access_lines(read_table(spark, args.input, "access_lines"), "split").rejected,
           args.output, "rejected")


def hourly_page_views(spark, args):
    from tidemark.plans import behavior_jobs
    fn = {"plain": behavior_jobs.hourly_page_views_job, "salted": behavior_jobs.page_views_salted_job,
          "partials": behavior_jobs.page_views_partials_job}[args.mode]
    _write(fn(spark, args.input, work=args.output), args.output, "hourly")


def word_count(spark, args):
    from tidemark.operators.text import count_words, line_words
    from tidemark.sources.files import scan_text
    _write(count_words(line_words(scan_text(spark, args.input), "value", keep_empty=True)), args.output, "counts")


def stream_word_count(spark, args):
    from tidemark.streaming.queries import running_word_counts_stream
    if args.socket:
        host, port = args.socket.rsplit(":", 1)
        lines = spark.readStream.format("socket").option("host", host).option("port", int(port)).load()
    else:
        from tidemark.sources.files import scan_text
        lines = scan_text(spark, args.input, stream=True)
    counts = running_word_counts_stream(spark, lines.withColumnRenamed("value", "line"), args.output,
                                        "1 second" if args.socket or args.continuous else None)
    _write(counts, args.output, "counts")


def alerts(spark, args):
    from tidemark.plans.sensor_jobs import processing_time_alerts, rising_temperature_alert_job
    if args.processing_time:
        from tidemark.sources.lines import parse_sensor_lines
        from tidemark.streaming.continuous import table_stream
        readings = parse_sensor_lines(table_stream(spark, args.input, "sensor_lines"), on_bad="drop").accepted
        (processing_time_alerts(readings, args.interval).writeStream.outputMode("append").format("parquet")
         .option("path", fs.join(args.output, "alerts"))
         .option("checkpointLocation", fs.join(args.output, "checkpoint"))
         .trigger(processingTime="1 second").start().awaitTermination())
        return
    # Alerts, a message for each of them and rejected lines go to folders below the output as they come.
    rising_temperature_alert_job(spark, args.input, args.interval, work=args.output, every="1 second" if args.continuous else None)


JOBS = {"hot-items": hot_items, "hot-urls": hot_urls, "hourly-page-views": hourly_page_views,
        "word-count": word_count, "stream-word-count": stream_word_count, "temperature-alerts": alerts}


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="python -m tidemark.jobs")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--input", required=False, default=None, help="data folder, or text folder for word counts")
    p.add_argument("--output", required=True)
    p.add_argument("--master", default=None)
    p.add_argument("--top", type=int, default=5)
    p.add_argument("--size", type=int, default=3600)
    p.add_argument("--slide", type=int, default=300)
    p.add_argument("--interval", type=int, default=10)
    p.add_argument("--allowed-lateness", action="store_true")
    p.add_argument("--mode", choices=["plain", "salted", "partials"], default="plain")
    p.add_argument("--socket", default=None, help="host:port of a line stream")
    p.add_argument("--continuous", action="store_true", help="keep a stream job running (1 s triggers)")
    p.add_argument("--processing-time", action="store_true", help="alerts on wall-clock timers")
    p.add_argument("--stream", action="store_true", help="run the ranking jobs as Structured Streaming queries")
    args = p.parse_args(argv)
    spark = build_session(args.master, app_name=f"tidemark-{args.job}")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(fs.join(args.output, "_checkpoints"))
    JOBS[args.job](spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
