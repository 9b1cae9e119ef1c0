"""Top-N per window and the text report of a ranking.

Ranks are consecutive (``row_number``): ties in the count are broken by the key in
ascending order, so the result is deterministic. Filtering on ``row_number <= n`` lets
Spark insert a ``WindowGroupLimit`` that keeps only ``n`` rows per window in each task
before the shuffle, so even a window with millions of keys moves ``n`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, part: str, count_col: str, key_col: str, n: int = 5,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n per ``part`` by ``count_col`` descending, then ``key_col`` ascending."""
    w = Window.partitionBy(part).orderBy(F.col(count_col).desc(), F.col(key_col).asc())
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def report_blocks(ranked: DataFrame, part: str, key_col: str, count_col: str,
                  rank_col: str = "rank", key_label: str = "item",
                  separator: str = "==========") -> DataFrame:
    """One multi-line text block per window: a time line, one line per rank, a separator.

    The ranked rows of a window are at most N, so collecting them per window is bounded.
    """
    line = F.format_string(f"No%d: {key_label}=%s views=%d", F.col(rank_col),
                           F.col(key_col).cast("string"), F.col(count_col))
    per_window = ranked.groupBy(part).agg(
        F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("r"), line.alias("l")))).alias("_lines"))
    header = F.concat(F.lit("window end: "), F.date_format(F.col(part), "yyyy-MM-dd HH:mm:ss"))
    body = F.array_join(F.transform("_lines", lambda x: x["l"]), "\n")
    return per_window.select(part, F.concat_ws("\n", header, body, F.lit(separator)).alias("report"))


def parse_report_lines(reports: DataFrame, part: str, key_label: str = "item") -> DataFrame:
    """Inverse of ``report_blocks`` for its rank lines: ``(part, rank, key, cnt)`` rows."""
    lines = reports.select(part, F.explode(F.split("report", "\n")).alias("l"))
    pat = rf"^No(\d+): {key_label}=(.*) views=(\d+)$"
    return (lines.where(F.col("l").rlike(pat))
            .select(part, F.regexp_extract("l", pat, 1).cast("int").alias("rank"),
                    F.regexp_extract("l", pat, 2).alias("key"),
                    F.regexp_extract("l", pat, 3).cast("bigint").alias("cnt")))


def as_rank_rows(df: DataFrame, window_col: str, key_col: str, cnt_col: str = "cnt") -> DataFrame:
    """Select the standard ranking columns in order."""
    return df.select(window_col, F.col("rank").cast("int").alias("rank"), key_col,
                     F.col(cnt_col).cast("bigint").alias("cnt"))

