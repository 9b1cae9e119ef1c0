"""Access-log parsing: zone offsets, impossible dates and shifted fields."""

from datetime import datetime, timezone

from tidemark.sources.lines import parse_access_lines, stored


def test_offsets_and_bad_dates(spark):
    # Made-up request lines.
    lines = spark.createDataFrame([
        (1, "10.0.0.1 - u1 02/03/2026:08:00:00 +0800 GET /a?x=1"),
        (2, "10.0.0.1 - - 32/03/2026:08:00:00 +0000 GET /a"),
        (3, "10.0.0.1 -  - 02/03/2026:08:00:00 +0000 GET /a"),
        (4, "10.0.0.1 - - 2026-03-02T08:00:00 +0000 GET /a"),
        (5, "10.0.0.1 - - 02/03/2026:08:00:00 -0500 POST /B HTTP/1.1 200 5"),
        (6, "-"),
    ], "seq long, line string")
    p = parse_access_lines(lines, on_bad="split")
    got = {r.seq: r for r in p.accepted.collect()}
    assert sorted(got) == [1, 5]
    assert got[1].ts.replace(tzinfo=timezone.utc) == datetime(2026, 3, 2, 0, 0, tzinfo=timezone.utc) or \
        got[1].ts == datetime(2026, 3, 2, 0, 0)
    assert got[1].url == "/a?x=1" and got[1].user_id == "u1"
    assert got[5].ts == datetime(2026, 3, 2, 13, 0) and got[5].url == "/B"
    assert sorted(r.seq for r in p.rejected.collect()) == [2, 3, 4, 6]


def test_text_of_accepted_lines_can_be_left_out(spark, tmp_path):
    # Made-up request lines.
    lines = spark.createDataFrame([(1, "10.0.0.1 - u1 02/03/2026:08:00:00 +0000 GET /a"), (2, "no request"), (3, None)],
                                  "seq long, line string")
    parsed = stored(lines, parse_access_lines, f"{tmp_path}/lines", keep_text=False)
    assert [(r.seq, r.url) for r in parsed.accepted.collect()] == [(1, "/a")]
    assert sorted(map(tuple, parsed.rejected.collect())) == [(2, "no request"), (3, None)]
    assert [(r.seq, r.line) for r in spark.read.parquet(f"{tmp_path}/lines/accepted=true").collect()] == [(1, None)]
