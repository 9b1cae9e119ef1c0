"""Visits and page paths on a few made-up log lines."""

import pytest
from tidemark.plans.visits import page_paths_report, web_visits_job


def log(spark, *requests):
    """Lines of one client, as minutes after midnight and URL; the last line is not a request."""
    lines = [(i, f"10.0.0.1 - - 02/03/2026:{m // 60:02d}:{m % 60:02d}:00 +0000 GET {url}") for i, (m, url) in enumerate(requests)]
    return spark.createDataFrame([*lines, (len(lines), "-")], "seq long, line string")


def test_a_visit_ends_after_more_than_half_an_hour(spark):
    # The request at minute 30 arrives last.
    rows = web_visits_job(spark, "", lines=log(spark, (0, "/a"), (61, "/c"), (30, "/b"))).collect()
    assert sorted((r.requests, r.entry_url, r.exit_url) for r in rows) == [(1, "/c", "/c"), (2, "/a", "/b")]


def test_a_visit_goes_on_over_the_hour(spark):
    rows = web_visits_job(spark, "", lines=log(spark, (50, "/a"), (70, "/b"), (100, "/c"), (130, "/d"))).collect()
    assert [(r.requests, r.entry_url, r.exit_url) for r in rows] == [(4, "/a", "/d")]


def test_visits_go_on_over_midnight(spark):
    minutes = (10, 1400, 1430, 1460, 1491)
    lines = spark.createDataFrame([(i, f"10.0.0.1 - - {2 + m // 1440:02d}/03/2026:{m % 1440 // 60:02d}:{m % 60:02d}:00 +0000 GET /{m}")
                                   for i, m in enumerate(minutes)], "seq long, line string")
    seen = lambda rows: sorted((r.requests, r.entry_url, r.exit_url) for r in rows.collect())
    assert seen(web_visits_job(spark, "", lines=lines)) == [(1, "/10", "/10"), (1, "/1491", "/1491"), (3, "/1400", "/1460")]
    assert seen(web_visits_job(spark, "", gap=2 * 86400, lines=lines)) == [(5, "/10", "/1491")]


def test_repeated_lines_count_and_a_gap_of_nothing_joins_equal_times(spark):
    lines = log(spark, (0, "/a"), (0, "/a"), (1, "/b"))
    found = web_visits_job(spark, "", gap=0, lines=lines.unionByName(lines)).collect()
    assert sorted((r.requests, r.entry_url, r.exit_url) for r in found) == [(2, "/b", "/b"), (4, "/a", "/a")]


def test_visits_take_two_shuffles(spark):
    rows = web_visits_job(spark, "", lines=log(spark, (0, "/a"), (10, "/b")))
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_reloads_and_ends_are_steps(spark):
    rows = page_paths_report(spark, "", lines=log(spark, (59, "/a"), (60, "/b"), (60, "/b"))).collect()
    assert {(r.url, r.next_url): (r.cnt, r.share) for r in rows} == {
        ("/a", "/b"): (1, 1.0), ("/b", "/b"): (1, 0.5), ("/b", None): (1, 0.5)}
