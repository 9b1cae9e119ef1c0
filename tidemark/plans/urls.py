"""Hot URLs from the web access log: sliding counts, top five, lateness and late rows.

Queries read ``access_lines`` (``seq``, ``line``), parse them with
``parse_access_lines`` and set rejected lines aside. URLs are compared exactly
(case and query string matter). Windows are 10 minutes long and slide by 5 seconds,
so every request lies in 120 windows; counting per 5-second slot first keeps that
120-fold expansion on slot counts rather than on requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.arrival import with_max_before
from tidemark.operators.lateness import first_open_end, last_late_end, too_late_for_all
from tidemark.operators.ranking import as_rank_rows, report_blocks, top_n
from tidemark.operators.windows import expand_runs, sliding_runs, to_ts
from tidemark.session import write_intermediate
from tidemark.sources.lines import parse_access_lines, read_table

SIZE = 600
SLIDE = 5
JOB_DELAY = 6          # watermark delay of the plain hot-URL job, seconds
LATE_DELAY = 1         # watermark delay of the late-data job, seconds
ALLOWED_LATENESS = 60  # extra time a fired window keeps accepting rows, seconds


def requests(spark: SparkSession, base_dir: str, on_bad: str = "split") -> DataFrame:
    """Accepted requests with their event time ``t`` in epoch seconds."""
    parsed = parse_access_lines(read_table(spark, base_dir, "access_lines"), on_bad=on_bad)
    return parsed.accepted.withColumn("t", F.unix_seconds("ts"))


def timed_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests with ``m``, the largest event time among earlier arrivals. The parsed
    rows are written once because the prefix and the counts read them several times."""
    return with_max_before(write_intermediate(requests(spark, base_dir), "parsed-access"), "t", "m")


def rank_urls(runs: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` URLs per window end from URL runs (see ``sliding_runs``)."""
    ranked = top_n(expand_runs(runs.select("url", "_a", "_b", "cnt"), ["url"], SLIDE), "window_end", "cnt", "url", n)
    return as_rank_rows(ranked.withColumn("window_end", to_ts("window_end")), "window_end", "url")


def line_count(spark: SparkSession, base_dir: str) -> int:
    return read_table(spark, base_dir, "access_lines").count()


def url_runs(reqs: DataFrame, size: int = SIZE, slide: int = SLIDE, rows: int | None = None,
             top: int | None = None) -> DataFrame:
    return sliding_runs(reqs, ["url"], "t", size, slide, rows=rows, top=top)


def counts_with_delay(timed: DataFrame, delay: int, size: int = SIZE, slide: int = SLIDE,
                      rows: int | None = None, top: int | None = None) -> DataFrame:
    """Count runs of a stream whose watermark trails the largest seen time by ``delay``.
    Input: requests with ``t`` and ``m`` (see ``timed_requests``)."""
    return sliding_runs(timed, ["url"], "t", size, slide,
                        first_end=first_open_end(F.col("m"), slide, delay), rows=rows, top=top)


def counts_with_lateness(timed: DataFrame, delay: int = LATE_DELAY, lateness: int = ALLOWED_LATENESS,
                         size: int = SIZE, slide: int = SLIDE, rows: int | None = None,
                         top: int | None = None) -> DataFrame:
    """Count runs (final per-window counts) when fired windows accept rows for ``lateness`` more seconds,
    with ``late_cnt`` the part that arrived after the window fired. Input: requests with
    ``t`` and ``m`` (see ``timed_requests``)."""
    return sliding_runs(timed, ["url"], "t", size, slide,
                        first_end=first_open_end(F.col("m"), slide, delay + lateness),
                        late_upto=last_late_end(F.col("m"), delay), rows=rows, top=top)


def url_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per URL in 10 min windows sliding by 5 s, labelled by window end."""
    counts = expand_runs(url_runs(requests(spark, base_dir), rows=line_count(spark, base_dir)), ["url"], SLIDE)
    return counts.select(to_ts("window_end"), "url", "cnt")


def hot_urls(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Top ``n`` URLs of every 10 min window sliding by 5 s (no lateness rule)."""
    return rank_urls(url_runs(requests(spark, base_dir), rows=line_count(spark, base_dir), top=n), n)


def hot_urls_job(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Hot URLs as a stream with a 6 s watermark delay would report them."""
    return rank_urls(counts_with_delay(timed_requests(spark, base_dir), JOB_DELAY, rows=line_count(spark, base_dir), top=n), n)


def url_counts_allowed_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final counts with 1 s delay and 60 s allowed lateness, and how many came late."""
    counts = expand_runs(counts_with_lateness(timed_requests(spark, base_dir), rows=line_count(spark, base_dir)), ["url"], SLIDE)
    return counts.select(to_ts("window_end"), "url", "cnt", "late_cnt")


def late_events(spark: SparkSession, base_dir: str, delay: int = LATE_DELAY,
                lateness: int = ALLOWED_LATENESS) -> DataFrame:
    """Requests that every window holding them rejects, as full parsed rows."""
    timed = timed_requests(spark, base_dir)
    late = too_late_for_all(F.col("t"), F.col("m"), SIZE, SLIDE, delay + lateness)
    return timed.where(late).select("seq", "ip", "user_id", "ts", "method", "url")


def hot_urls_revised(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Rankings after late rows replaced the URLs' counts: the final ranking per window."""
    return rank_urls(counts_with_lateness(timed_requests(spark, base_dir), rows=line_count(spark, base_dir), top=n).drop("late_cnt"), n)


def hot_urls_late_data_job(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Final rankings of the late-data job (1 s delay, 60 s lateness): the last ranking
    emitted for each window."""
    return hot_urls_revised(spark, base_dir, n)


def url_reports(ranked: DataFrame) -> DataFrame:
    return report_blocks(ranked, "window_end", "url", "cnt", key_label="url")


_PARSED_ACCESS = r"""
WITH p AS (
  SELECT seq, string_split(line, ' ') AS f FROM access_lines),
q AS (
  SELECT seq, f[1] AS ip, f[3] AS user_id, f[6] AS method, f[7] AS url,
         CASE WHEN len(f) >= 7 AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND regexp_full_match(f[5], '[+-][0-9]{4}')
              THEN try_strptime(f[4] || f[5], '%d/%m/%Y:%H:%M:%S%z') END AS tz_ts
  FROM p),
r AS (
  SELECT seq, ip, user_id, method, url, epoch(tz_ts)::BIGINT AS t FROM q WHERE tz_ts IS NOT NULL),
reqs AS (
  SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM r)
"""

URL_WINDOW_COUNTS_SQL = _PARSED_ACCESS + """
SELECT make_timestamp((t - t % 5 + 5 * i) * 1000000) AS window_end, url, count(*) AS cnt
FROM reqs, range(1, 121) AS k(i) GROUP BY ALL
"""

HOT_URLS_SQL = """
SELECT window_end, CAST(rank AS INTEGER) AS rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rank
  FROM (""" + URL_WINDOW_COUNTS_SQL + """)) WHERE rank <= 5
"""

URL_COUNTS_ALLOWED_LATENESS_SQL = _PARSED_ACCESS + """
SELECT make_timestamp(e * 1000000) AS window_end, url, count(*) AS cnt,
       count(*) FILTER (WHERE m >= e + 1) AS late_cnt
FROM (SELECT url, m, t - t % 5 + 5 * i AS e FROM reqs, range(1, 121) AS k(i))
WHERE m IS NULL OR m < e + 61
GROUP BY ALL
"""

URL_COUNT_UPDATES_SQL = _PARSED_ACCESS + """,
counted AS (
  SELECT *, coalesce(m >= e + 1, false) AS late FROM (SELECT url, seq, m, t - t % 5 + 5 * i AS e FROM reqs, range(1, 121) AS k(i))
  WHERE m IS NULL OR m < e + 61),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY e, url ORDER BY late, seq) AS cnt FROM counted)
SELECT make_timestamp(e * 1000000) AS window_end, url, max(cnt) AS cnt, CAST(NULL AS BIGINT) AS late_seq
FROM numbered WHERE NOT late GROUP BY e, url
UNION ALL SELECT make_timestamp(e * 1000000), url, cnt, seq FROM numbered WHERE late
"""

HOT_URLS_JOB_SQL = _PARSED_ACCESS + """
SELECT window_end, CAST(rank AS INTEGER) AS rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rank FROM (
    SELECT make_timestamp(e * 1000000) AS window_end, url, count(*) AS cnt
    FROM (SELECT url, m, t - t % 5 + 5 * i AS e FROM reqs, range(1, 121) AS k(i))
    WHERE m IS NULL OR m < e + 6 GROUP BY ALL)) WHERE rank <= 5
"""

HOT_URLS_REVISED_SQL = """
SELECT window_end, CAST(rank AS INTEGER) AS rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rank
  FROM (""" + URL_COUNTS_ALLOWED_LATENESS_SQL + """)) WHERE rank <= 5
"""

LATE_EVENTS_SQL = _PARSED_ACCESS + """
SELECT seq, ip, user_id, make_timestamp(t * 1000000) AS ts, method, url
FROM reqs WHERE m >= t - t % 5 + 661
"""
