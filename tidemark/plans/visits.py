"""Visits to a web site: what each client did in one go, and which pages follow which.

Requests of one address belong to one visit as long as each comes within ``gap`` seconds of the
one before it, in order of time and then of arrival. Every accepted request counts, however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.prefix import keyed_prefix
from tidemark.operators.windows import slot_start
from tidemark.plans.ingest import INGEST_ACCESS_LOG_SQL
from tidemark.session import scratch_path, write_intermediate
from tidemark.sinks import fs
from tidemark.sources.lines import parse_access_lines, read_table, stored

GAP = 1800
#: Requests of one address are put in order within ranges of this many seconds, so that a busy one is spread over tasks.
RANGE = 3600


def site_requests(spark: SparkSession, base_dir: str, work: str | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Accepted requests with ``t`` in epoch seconds. Lines set aside are kept in ``lines/accepted=false`` below ``work``."""
    lines = read_table(spark, base_dir, "access_lines") if lines is None else lines
    parsed = stored(lines, parse_access_lines, fs.join(work or scratch_path(spark, "visits-job"), "lines"))
    return parsed.accepted.withColumn("t", F.unix_seconds("ts"))


def web_visits_job(spark: SparkSession, base_dir: str, gap: int = GAP, work: str | None = None,
                   lines: DataFrame | None = None) -> DataFrame:
    """Each visit with its first and last request and their number.

    Requests of one address in the same ``gap + 1`` seconds are always of one visit, so they are combined first. What
    is left of an address depends on the time covered and not on its requests, and is put in order in one task."""
    place = F.struct("ts", "seq", "url")
    rows = site_requests(spark, base_dir, work, lines).groupBy("ip", slot_start(F.col("t"), gap + 1).alias("slot")).agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("requests"))
    rows = keyed_prefix(rows, ["ip"], None, ["slot"], F.unix_seconds("last.ts"), "last", "before", inclusive=False)
    opens = F.coalesce(F.unix_seconds("first.ts") - F.col("before") > gap, F.lit(True))
    rows = keyed_prefix(rows, ["ip"], None, ["slot"], opens.cast("long"), "sum", "visit")
    visits = rows.groupBy("ip", "visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"))
    return visits.select("ip", F.col("first.ts").alias("visit_start"), F.col("last.ts").alias("visit_end"), "requests",
                         F.col("first.url").alias("entry_url"), F.col("last.url").alias("exit_url"))


def page_paths_report(spark: SparkSession, base_dir: str, gap: int = GAP, work: str | None = None,
                      lines: DataFrame | None = None) -> DataFrame:
    """How often each page was followed by each other one in a visit; null stands for the end of the visit."""
    rows = site_requests(spark, base_dir, work, lines).withColumns({"back": -F.col("t"), "back_seq": -F.col("seq")})
    rows = keyed_prefix(rows, ["ip"], slot_start(F.col("back"), RANGE), ["back", "back_seq"], F.struct("t", "url"), "last",
                        "following", inclusive=False)
    step = F.when(F.col("following.t") - F.col("t") <= gap, F.col("following.url"))
    steps = write_intermediate(rows.groupBy("url", step.alias("next_url")).agg(F.count("*").alias("cnt")), "page-steps")
    return steps.join(steps.groupBy("url").agg(F.sum("cnt").alias("all")), "url").select(
        "url", "next_url", "cnt", (F.col("cnt") / F.col("all")).alias("share"))


WEB_VISITS_SQL = f"""
WITH requests AS ({INGEST_ACCESS_LOG_SQL}),
opened AS (SELECT *, coalesce(epoch(ts) - lag(epoch(ts)) OVER (PARTITION BY ip ORDER BY ts, seq) > 1800, true) AS opens FROM requests),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY ip ORDER BY ts, seq) AS visit FROM opened)
SELECT ip, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS requests,
  first(url ORDER BY ts, seq) AS entry_url, last(url ORDER BY ts, seq) AS exit_url
FROM numbered GROUP BY ip, visit
"""
PAGE_PATHS_SQL = f"""
WITH requests AS ({INGEST_ACCESS_LOG_SQL}),
steps AS (SELECT url, CASE WHEN epoch(lead(ts) OVER w) - epoch(ts) <= 1800 THEN lead(url) OVER w END AS next_url
  FROM requests WINDOW w AS (PARTITION BY ip ORDER BY ts, seq))
SELECT url, next_url, count(*) AS cnt, count(*) / sum(count(*)) OVER (PARTITION BY url) AS share FROM steps GROUP BY url, next_url
"""
