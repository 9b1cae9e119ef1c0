"""Rankings and counts per sliding window over streams of raw lines, with exact lateness.

Each micro-batch (in ``foreachBatch``) sets rejected lines aside and classifies the others
against ``M``, the largest event time among earlier arrivals: the carried maximum of earlier
batches combined with the prefix maximum inside the batch. Rows that no window accepts go to
the late output. The batch then emits what changed: rankings of windows that fired in it or
that late rows changed, or single counts.

Of the accepted rows a batch keeps how many there are per key and range of windows, which
follows the size of the batch and not the number of open windows. Counts of open windows come
from the batches whose ranges still reach one; the others are not read again.

The ranking streams drain what there is or, with ``every``, keep running; they read a table's
files or any other stream of such lines. ``work/out`` has the rankings as they come.

A topic's partitions have no common order, so each has its own ``M``. A window then fires
once all partitions have reached it.

All state lives in ``batch=<id>`` folders written with overwrite. A batch finds those it needs
through the one before it, so a replayed batch reproduces its outputs exactly. A run removes
the ranges it wrote itself once neither it nor a replay needs them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.arrival import with_max_before, with_max_before_in_lane
from tidemark.operators.lateness import first_open_end, last_late_end, too_late_for_all
from tidemark.operators.prefix import keyed_prefix
from tidemark.operators.ranking import top_n
from tidemark.operators.windows import expand_runs, overlap_runs, window_range, with_late_part
from tidemark.session import scratch_path
from tidemark.sinks import fs
from tidemark.sources.lines import parse_access_lines, parse_behavior_lines, parse_behavior_messages, read_table, stored
from tidemark.streaming.continuous import (END_OF_INPUT_ACCESS_LINE, END_OF_INPUT_EPOCH_S, drain, read_batches, run_available,
                                           table_stream, with_end_of_input)

SIZE, SLIDE, DELAY, LATENESS = 600, 5, 1, 60
#: Arrival position of the row that closes the input.
LAST_SEQ = 1 << 62


def _front(latest: dict[int, int], lanes: int) -> int | None:
    """The event time that every lane has reached; the end of input counts for all of them."""
    if latest and max(latest.values()) >= END_OF_INPUT_EPOCH_S:
        return max(latest.values())
    return min(latest.values()) if latest and len(latest) >= lanes else None


def _reached(front: int | None, after: int) -> Column:
    """Is ``front`` at least ``after`` seconds past the end of the window?"""
    return F.lit(False) if front is None else F.col("window_end") + F.lit(after) <= F.lit(front)


def emit_rankings(n: int, key: str, after: int, slide: int = SLIDE) -> Callable[..., DataFrame]:
    """Top ``n`` of each window that fired in this batch, or fired before and counted more rows."""
    def emit(count: Callable[..., DataFrame], new: DataFrame, timed: DataFrame, front: int | None, past: int | None) -> DataFrame:
        counts = expand_runs(count(["cnt"], n), [key], slide).where(_reached(front, after))
        if past is not None:
            # Windows that fired before are few: those that still accept late rows.
            changed = (expand_runs(new.where(F.col("_a") <= past).select("_a", "_b").distinct(), [], slide)
                       .where(_reached(past, after)).distinct())
            counts = (counts.join(F.broadcast(changed.withColumn("changed", F.lit(True))), "window_end", "left")
                      .where(~_reached(past, after) | F.col("changed")))
        return top_n(counts, "window_end", "cnt", key, n).select(
            F.timestamp_seconds("window_end").alias("window_end"), "rank", key, "cnt")
    return emit


def emit_updates(key: str, size: int = SIZE, slide: int = SLIDE, delay: int = DELAY,
                 lateness: int = LATENESS) -> Callable[..., DataFrame]:
    """The count of each window when it fires, then a corrected one for each late row."""
    def emit(count: Callable[..., DataFrame], new: DataFrame, timed: DataFrame, front: int | None, past: int | None) -> DataFrame:
        on_time = count(["cnt", "late"], reread=True).select(key, "_a", "_b", "late", (F.col("cnt") - F.col("late")).alias("base"))
        first = (expand_runs(on_time.where("base > 0").drop("late"), [key], slide)
                 .where(_reached(front, delay) & ~_reached(past, delay)).select(
            "window_end", key, F.col("base").alias("cnt"), F.lit(None).cast("bigint").alias("late_seq")))
        # A late row reaches at most ``lateness / slide`` windows.
        late = (timed.select("seq", key, *window_range("t", size, slide, first_open_end(F.col("m"), slide, delay + lateness),
                                                       last_late_end(F.col("m"), delay))).where("_late IS NOT NULL AND _a < _b")
                .select("seq", key, F.explode(F.sequence("_a", F.col("_late") - slide, F.lit(slide).cast("bigint"))).alias("window_end")))
        late = keyed_prefix(late, ["window_end", key], F.floor(F.col("seq") / F.lit(1 << 16)), ["seq"], F.lit(1), "sum", "number")
        late = late.join(expand_runs(on_time.where("late > 0").drop("late"), [key], slide), ["window_end", key]).select(
            "window_end", key, (F.col("base") + F.col("number")).alias("cnt"), F.col("seq").alias("late_seq"))
        return first.unionByName(late).withColumn("window_end", F.timestamp_seconds("window_end"))
    return emit


def _step(spark: SparkSession, work: str, parse, emit, key: str, size: int, slide: int, delay: int,
          lateness: int, counted: Column | None = None, lanes: int = 1, ordered: bool = True):
    """``foreachBatch`` function counting ``key`` per sliding window with the given
    watermark ``delay`` and allowed ``lateness`` (seconds). ``counted`` optionally
    selects the rows that count (all accepted rows still move ``M``). With several ``lanes``
    the parsed rows name theirs in the column ``lane``. Rows that are not ``ordered`` have no
    arrival position: ``M`` is then the largest event time of the earlier batches."""
    place = lambda kind, batch_id: fs.join(work, kind, f"batch={batch_id}")
    save = lambda df, kind, batch_id: df.write.mode("overwrite").parquet(place(kind, batch_id))
    own: list[int] = []

    def process(batch: DataFrame, batch_id: int) -> None:
        # Lines are parsed once and written, as several steps read the rows.
        lines = place("lines", batch_id) if "line" in batch.columns else None
        accepted, rejected = stored(batch, parse, lines, keep_text=False) if lines else parse(batch, on_bad="split")
        save(rejected, "rejected", batch_id)
        earlier = fs.exists(spark, place("meta", batch_id - 1))
        # One row for each lane, and one for each batch whose ranges reach an open window.
        state = spark.read.parquet(place("meta", batch_id - 1)).collect() if earlier else []
        live = {row.id: row.last_end for row in spark.read.parquet(place("open", batch_id - 1)).collect()} if earlier else {}
        before = {row.lane: row.m for row in state}

        rows = accepted.withColumn("t", F.unix_seconds("ts"))
        if not ordered:
            timed, carried = rows.withColumn("m", F.lit(None).cast("bigint")).withColumn("lane", F.lit(0).cast("bigint")), F.lit(before.get(0))
        elif lanes == 1:
            timed, carried = with_max_before(rows, "t", "m").withColumn("lane", F.lit(0).cast("bigint")), F.lit(before.get(0))
        else:
            timed = with_max_before_in_lane(rows, "lane", "t", "m")
            carried = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))[F.col("lane")] if before else None
        if before:
            timed = timed.withColumn("m", F.greatest("m", carried))
        if ordered:
            timed = timed.persist()
        counting = timed if counted is None else timed.where(counted)
        too_late = too_late_for_all(F.col("t"), F.col("m"), size, slide, delay + lateness)
        save(counting.where(too_late).drop("t", "m", "lane"), "late", batch_id)

        ends = window_range("t", size, slide, first_open_end(F.col("m"), slide, delay + lateness), last_late_end(F.col("m"), delay))
        extent = Observation()
        save(counting.select(key, *ends).where("_a < _b").groupBy(key, "_a", "_b", "_late").agg(F.count("*").alias("n"))
             .observe(extent, F.min("_a").alias("first_end"), F.max("_b").alias("last_end"), F.count("*").alias("rows")),
             "ranges", batch_id)
        kept = spark.read.schema(f"{key} {dict(timed.dtypes)[key]}, _a bigint, _b bigint, _late bigint, n bigint")
        ranges = kept.parquet(place("ranges", batch_id))
        first_end, last_end, counted_rows = (extent.get[name] for name in ("first_end", "last_end", "rows"))
        parts = with_late_part(ranges.select(key, "_a", "_b", "_late", F.col("n").alias("cnt")), [key], ["cnt"], "late")
        placed = "seq" in batch.columns
        newest = (F.max(F.when(F.col("seq") < LAST_SEQ, F.col("seq"))) if placed else F.lit(None).cast("bigint")).alias("last_seq")
        arrived = timed.groupBy("lane").agg(F.max("t").alias("m"), newest).collect()
        latest = before | {row.lane: max(row.m, before.get(row.lane, row.m)) for row in arrived}
        front, past = _front(latest, lanes), _front(before, lanes)
        if live:
            older = kept.parquet(*(place("ranges", i) for i in live))
            if past is not None:
                # Windows that fired before and count no new row are not emitted again.
                needed = past - delay - lateness - 1
                needed = needed if first_end is None else min(needed, first_end)
                older = older.where(F.col("_b") > needed).withColumn("_a", F.greatest("_a", F.lit(needed - needed % slide)))
            counted_rows += older.count()
            parts = parts.unionByName(older.select(key, "_a", "_b", F.col("n").alias("cnt"), F.lit(0).cast("bigint").alias("late")))

        kept_runs: list[DataFrame] = []

        def count(sums: list[str], top: int | None = None, reread: bool = False) -> DataFrame:
            """Runs of constant ``sums`` over all ranges, or only those that can be in the ``top`` of a window.
            Those that are ``reread`` are kept on disk until the batch is written, and so counted once."""
            counted_parts = parts.where(" OR ".join(f"{c} > 0" for c in sums)).select(key, "_a", "_b", *sums)
            runs = overlap_runs(counted_parts, [key], sums, size, slide, top, counted_rows)
            if reread:
                kept_runs.append(runs.persist(StorageLevel.DISK_ONLY))
            return runs

        save(emit(count, ranges, counting, front, past), "out", batch_id)
        for runs in kept_runs:
            runs.unpersist()
        live[batch_id] = None if last_end is None else last_end - slide
        # One second more than the rows need, as a ranking may wait for it.
        reached = -1 if front is None else front - delay - lateness - 1
        still = [(i, end) for i, end in live.items() if end is not None and end > reached]
        save(spark.createDataFrame(still, "id long, last_end long").coalesce(1), "open", batch_id)
        if placed:  # lines set aside have arrived too
            arrived += rejected.agg(newest).collect()
        last_seq = max((row.last_seq for row in [*state, *arrived] if row.last_seq is not None), default=None)
        save(spark.createDataFrame([(lane, m, last_seq) for lane, m in latest.items()], "lane long, m long, last_seq long").coalesce(1),
             "meta", batch_id)
        timed.unpersist()
        if lines:
            fs.remove(spark, lines)
        own.append(batch_id)
        for old in [i for i in own if i not in live]:
            own.remove(old)
            fs.remove(spark, place("ranges", old))

    return process


def _run_lines(spark: SparkSession, base_dir: str | None, table: str, parse, emit, key: str, size: int, slide: int,
               delay: int, lateness: int, work: str, marker: dict, close: bool, counted: Column | None = None,
               lanes: int = 1, max_files_per_trigger: int | None = None, lines: DataFrame | None = None,
               every: str | None = None, ordered: bool = True) -> None:
    """Process the available files of a table of lines; outputs go to folders under ``work``.

    ``lines`` is another stream of such lines to read instead, from a topic for example; it is
    never closed. With ``every``, the query keeps running at that interval until it is stopped."""
    step = _step(spark, work, parse, emit, key, size, slide, delay, lateness, counted, lanes, ordered)
    own = lines is None
    if own:
        source = table_stream(spark, base_dir, table, max_files_per_trigger=max_files_per_trigger)
        lines = with_end_of_input(source, spark, fs.join(work, "control"))
    run = lambda: run_available(lines, fs.join(work, "checkpoint"), "append", step, every)
    if own and not every:
        drain(spark, base_dir, table, work, run, marker, close)
    else:
        run()


def _run_late_urls(spark: SparkSession, base_dir: str, emit, work: str, close: bool,
                   max_files_per_trigger: int | None = None) -> None:
    _run_lines(spark, base_dir, "access_lines", parse_access_lines, emit, "url", SIZE, SLIDE, DELAY, LATENESS, work,
               {"seq": LAST_SEQ, "line": END_OF_INPUT_ACCESS_LINE}, close, max_files_per_trigger=max_files_per_trigger)


def hot_urls_late_data_stream(spark: SparkSession, base_dir: str, n: int = 5, work: str | None = None,
                              close_input: bool = True,
                              max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Run the stream over ``access_lines``; returns (final rankings, late rows).

    The final ranking of a window is the last one emitted for it."""
    work = work or scratch_path(spark, "late-urls")
    _run_late_urls(spark, base_dir, emit_rankings(n, "url", DELAY + 1), work, close_input, max_files_per_trigger)
    late = spark.read.parquet(fs.join(work, "late")).drop("batch").select(
        "seq", "ip", "user_id", "ts", "method", "url")
    return final_rankings(spark, work, "url"), late


def emitted_url_rankings(spark: SparkSession, base_dir: str, n: int = 5, work: str | None = None,
                         close: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every ranking of the late-data stream, first and revised, with the batch that emitted it
    and the last arrival that this batch had read."""
    work = work or scratch_path(spark, "late-urls")
    _run_late_urls(spark, base_dir, emit_rankings(n, "url", DELAY + 1), work, close, max_files_per_trigger)
    read = spark.read.parquet(fs.join(work, "meta")).select("batch", "last_seq")
    return spark.read.parquet(fs.join(work, "out")).join(read, "batch").select(
        F.col("batch").cast("bigint").alias("batch_id"), "last_seq", "window_end", "rank", "url", "cnt")


def url_count_updates(spark: SparkSession, base_dir: str, work: str | None = None, close: bool = True,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests per URL and window as the window closes, and again for each late request.

    ``late_seq`` is the arrival position of the late request that a corrected count includes."""
    work = work or scratch_path(spark, "url-count-updates")
    _run_late_urls(spark, base_dir, emit_updates("url"), work, close, max_files_per_trigger)
    return read_batches(spark, fs.join(work, "out"), "window_end timestamp, url string, cnt bigint, late_seq bigint")


def final_rankings(spark: SparkSession, work: str, key: str) -> DataFrame:
    """The last ranking emitted for each window."""
    rankings = spark.read.parquet(fs.join(work, "out"))
    last = rankings.groupBy("window_end").agg(F.max("batch").alias("batch"))
    return rankings.join(last, ["window_end", "batch"]).select("window_end", "rank", key, "cnt")


def closed_window_rankings(spark: SparkSession, base_dir: str, table: str, parse, n: int, key: str, size: int, slide: int,
                           delay: int, work: str, marker: dict, close: bool, counted: Column | None = None) -> DataFrame:
    """Top ``n`` per window of a stream whose watermark moves between batches and trails the
    largest event time by ``delay`` seconds. Each window is emitted once, after it closes.

    ``key`` is the name and type of the ranked column."""
    name = key.split()[0]
    _run_lines(spark, base_dir, table, parse, emit_rankings(n, name, delay, slide), name, size, slide, delay, 0, work,
               marker, close, counted, ordered=False)
    return read_batches(spark, fs.join(work, "out"), f"window_end timestamp, rank int, {key}, cnt bigint")


# A well-formed behaviour line far in the future, used only to close the input.
END_OF_INPUT_BEHAVIOR_LINE = f"0,0,0,end,{END_OF_INPUT_EPOCH_S}"


def hot_items_job_stream(spark: SparkSession, base_dir: str, n: int = 5, size: int = 3600,
                         slide: int = 300, behavior_filter: str | None = "pv",
                         work: str | None = None, close: bool = True,
                         lines: DataFrame | None = None, every: str | None = None) -> DataFrame:
    """Hot items from a stream of raw behaviour lines with a watermark just behind the
    largest time seen: each window ranked once when it closes, late views dropped."""
    work = work or scratch_path(spark, "hot-items-lines")
    counted = None if behavior_filter is None else (F.col("behavior") == behavior_filter)
    _run_lines(spark, base_dir, "behavior_lines", parse_behavior_lines, emit_rankings(n, "item_id", 0, slide), "item_id",
               size, slide, 0, 0, work, {"seq": LAST_SEQ, "line": END_OF_INPUT_BEHAVIOR_LINE}, close, counted, lines=lines, every=every)
    return final_rankings(spark, work, "item_id")


def hot_items_topic_stream(spark: SparkSession, base_dir: str, n: int = 5, size: int = 3600, slide: int = 300,
                           partitions: int | None = None, work: str | None = None, close: bool = True,
                           lines: DataFrame | None = None, every: str | None = None) -> DataFrame:
    """Items with most events of any kind per sliding hour, from a topic's messages
    (``behavior_messages``: ``partition``, ``offset``, ``value``).

    Lateness is judged within each partition. A window is ranked once, when all ``partitions``
    have reached its end; by default they are those of the messages at the start. ``lines`` can be
    a topic itself: ``topic_stream`` with its positions."""
    work = work or scratch_path(spark, "hot-items-topic")
    if partitions is None:
        partitions = read_table(spark, base_dir, "behavior_messages").select("partition").distinct().count()
    _run_lines(spark, base_dir, "behavior_messages", parse_behavior_messages, emit_rankings(n, "item_id", 0, slide), "item_id",
               size, slide, 0, 0, work, {"partition": 0, "offset": (1 << 40) - 1, "value": END_OF_INPUT_BEHAVIOR_LINE},
               close, lanes=max(partitions, 2), lines=lines, every=every)
    return final_rankings(spark, work, "item_id")


def hourly_page_views_lines_stream(spark: SparkSession, base_dir: str, work: str | None = None,
                                   close: bool = True) -> DataFrame:
    """Page views per hour from a stream of raw behaviour lines, each hour emitted once it has closed."""
    work = work or scratch_path(spark, "hourly-views-lines")
    _run_lines(spark, base_dir, "behavior_lines", parse_behavior_lines, emit_rankings(1, "behavior", 0, 3600), "behavior",
               3600, 3600, 0, 0, work, {"seq": LAST_SEQ, "line": END_OF_INPUT_BEHAVIOR_LINE}, close,
               F.col("behavior") == "pv")
    return read_batches(spark, fs.join(work, "out"), "window_end timestamp, cnt bigint")


def hot_urls_job_stream(spark: SparkSession, base_dir: str, n: int = 5, delay: int = 6,
                        work: str | None = None, close: bool = True,
                        lines: DataFrame | None = None, every: str | None = None) -> DataFrame:
    """Hot URLs from a stream of raw access lines with a ``delay``-second watermark."""
    work = work or scratch_path(spark, "hot-urls-lines")
    _run_lines(spark, base_dir, "access_lines", parse_access_lines, emit_rankings(n, "url", delay), "url", SIZE, SLIDE,
               delay, 0, work, {"seq": LAST_SEQ, "line": END_OF_INPUT_ACCESS_LINE}, close, lines=lines, every=every)
    return final_rankings(spark, work, "url")


def hot_urls_late_data_job(spark: SparkSession, base_dir: str, n: int = 5, work: str | None = None,
                           close: bool = True) -> DataFrame:
    """Final rankings of the late-data stream: the last ranking emitted for each window."""
    return hot_urls_late_data_stream(spark, base_dir, n, work, close)[0]
