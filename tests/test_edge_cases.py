"""Small hand-made inputs that pin down boundaries, ties and lateness rules."""

import math

import pytest
from pyspark.sql import functions as F

from tidemark.operators.alerts import rising_alerts
from tidemark.operators.arrival import with_max_before
from tidemark.operators.lateness import too_late_for_all
from tidemark.operators.ranking import top_n
from tidemark.operators.text import tokenize
from tidemark.operators.windows import expand_runs, sliding_counts
from tidemark.plans.pageviews import hourly_totals
from tidemark.plans.sensors import sensor_sessions, tag_readings
from tidemark.plans.urls import counts_with_lateness
from tidemark.sources.lines import parse_behavior_lines, parse_sensor_lines

H = 1772409600  # an hour boundary (2026-03-02 00:00:00 UTC)


def test_view_lies_in_twelve_windows(spark):
    df = spark.createDataFrame([(1, H + 300)], "item_id long, t long")
    ends = sorted(r.window_end - H for r in sliding_counts(df, ["item_id"], "t", 3600, 300).collect())
    assert ends == list(range(600, 3901, 300))


def test_tumbling_hour_is_half_open(spark):
    df = spark.createDataFrame([(H,), (H + 3599,), (H + 3600,)], "t long")
    got = {r.window_end - H: r.cnt for r in hourly_totals(df, t="t").collect()}
    assert got == {3600: 2, 7200: 1}


def test_top_n_breaks_ties_by_key(spark):
    df = spark.createDataFrame([(H, i, 1) for i in range(1, 7)], "window_end long, item_id long, cnt long")
    got = sorted((r["rank"], r.item_id) for r in top_n(df, "window_end", "cnt", "item_id", 5).collect())
    assert got == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]


def test_sessions_keep_tied_readings_together_and_split_after_the_gap(spark, tmp_path):
    # Made-up readings: many at the same second, in several files.
    times = [0] * 500 + [60] * 500 + [121] * 500 + [300]
    rows = [("s", H + t, float(i), i) for i, t in enumerate(times)]
    (spark.createDataFrame(rows, "sensor_id string, epoch_s long, temperature double, seq long")
     .repartition(7).write.parquet(str(tmp_path / "sensor_readings.parquet")))
    got = sensor_sessions(spark, str(tmp_path)).orderBy("session_start").collect()
    assert [(r.cnt, r.temperature) for r in got] == [(1000, 999.0), (500, 1499.0), (1, 1500.0)]


def test_threshold_tags_nan_as_low(spark):
    df = spark.createDataFrame([(30.0,), (30.1,), (float("nan"),), (None,)], "temperature double")
    assert [r.tag for r in tag_readings(df).collect()] == ["low", "high", "low", "low"]


def test_tokens_follow_single_blank_split(spark):
    df = spark.createDataFrame([(1, "a  b "), (2, ""), (3, " "), (4, " x\ty　z")], "line_id long, line string")
    got = {}
    for r in tokenize(df).collect():
        got.setdefault(r.line_id, []).append((r.pos, r.token))
    assert got[1] == [(1, "a"), (2, ""), (3, "b")]
    assert got[2] == [(1, "")]
    assert 3 not in got
    assert got[4] == [(1, ""), (2, "x\ty　z")]


def _url_rows(spark, times):
    rows = [(i, "/u", H + t) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "seq long, url string, t long")


def test_late_row_revises_window(spark):
    counts = expand_runs(counts_with_lateness(with_max_before(_url_rows(spark, [0, 30, 1]), "t", "m")), ["url"], 5)
    row = [r for r in counts.collect() if r.window_end == H + 5][0]
    assert (row.cnt, row.late_cnt) == (2, 1)


def test_late_row_misses_early_windows_but_counts_later(spark):
    reqs = _url_rows(spark, [0, 100, 1])
    runs = counts_with_lateness(with_max_before(reqs, "t", "m"))
    counts = {r.window_end - H: r.cnt for r in expand_runs(runs, ["url"], 5).collect()}
    # The row at 0 is in windows ending 5..600 and the row at 100 in 105..700; the late
    # row at 1 is rejected by windows ending before 40 and counted from 40 on.
    assert all(counts[e] == 1 for e in range(5, 40, 5))
    assert all(counts[e] == 2 for e in range(40, 101, 5))
    assert all(counts[e] == 3 for e in range(105, 601, 5))
    timed = with_max_before(reqs, "t", "m")
    assert timed.where(too_late_for_all(F.col("t"), F.col("m"), 600, 5, 61)).count() == 0


@pytest.mark.parametrize("gap,late", [(661, 1), (660, 0)])
def test_row_late_for_every_window_goes_aside(spark, gap, late):
    timed = with_max_before(_url_rows(spark, [0, gap, 1]), "t", "m")
    assert timed.where(too_late_for_all(F.col("t"), F.col("m"), 600, 5, 61)).count() == late


@pytest.mark.parametrize("readings,alerts", [
    ([(0, 20.0), (4, 21.0)], [(0, 10)]),
    ([(0, 20.0), (4, 20.0)], []),
    ([(0, -5.0)], []),
    ([(0, 20.0), (12, 21.0)], [(0, 10), (12, 22)]),
    ([(0, 20.0), (3, float("nan")), (5, 19.0)], [(0, 10)]),
    ([(0, 20.0), (10, 19.0)], [(0, 10)]),
])
def test_rising_temperature_examples(spark, readings, alerts):
    rows = [("s", i, H + t, v) for i, (t, v) in enumerate(readings)]
    df = spark.createDataFrame(rows, "sensor_id string, seq long, t long, temperature double")
    got = sorted((r.armed_at - H, r.alert_at - H) for r in rising_alerts(df).collect())
    assert got == alerts


def _simulate(rows, interval=10):
    out = set()
    by = {}
    for s, q, t, v in rows:
        if v is not None:
            by.setdefault(s, []).append((t, q, v))
    for s, rs in by.items():
        last, timer = 0.0, None
        for t, _q, v in sorted(rs):
            if timer is not None and timer + interval <= t:
                out.add((s, timer, timer + interval))
                timer = None
            if not (math.isnan(v) or math.isnan(last)):
                if v > last and timer is None:
                    timer = t
                elif v <= last:
                    timer = None
            last = v
        if timer is not None:
            out.add((s, timer, timer + interval))
    return out


def test_alerts_equal_sequential_rules_on_odd_table(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/sensor_readings.parquet")
    rows = [tuple(r) for r in df.select("sensor_id", "seq", "epoch_s", "temperature").collect()]
    got = {tuple(r) for r in rising_alerts(df.withColumnRenamed("epoch_s", "t"), bucket_seconds=600).collect()}
    assert got == _simulate(rows)


def test_bad_line_fails_by_default(spark):
    lines = spark.createDataFrame([(1, "1,2,3,pv")], "seq long, line string")
    with pytest.raises(Exception):
        parse_behavior_lines(lines).accepted.collect()


def test_parsers_split_good_and_bad_lines(spark):
    # Made-up log lines covering the accepted and rejected shapes.
    beh = spark.createDataFrame([(1, "1,2,3,pv,100,extra"), (2, "1,2x,3,pv,100"), (3, "1,2,3,pv,100\r"),
                                 (4, ""), (5, '1,2,3,"pv",100')], "seq long, line string")
    p = parse_behavior_lines(beh, on_bad="split")
    assert sorted(r.seq for r in p.accepted.collect()) == [1, 5]
    assert sorted(r.seq for r in p.rejected.collect()) == [2, 3, 4]
    sen = spark.createDataFrame([(1, "s,100,1.5,ok"), (2, "s,100"), (3, "s,100,1.5C"), (4, "s, 100,1.5"),
                                 (5, "s,100.5,1.5"), (6, "s,100,NaN")], "seq long, line string")
    p = parse_sensor_lines(sen, on_bad="split")
    assert sorted(r.seq for r in p.accepted.collect()) == [1, 6]
    assert math.isnan([r for r in p.accepted.collect() if r.seq == 6][0].temperature)
