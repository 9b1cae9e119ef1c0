"""Ingestion queries: raw lines to typed tables, rejected lines set aside.

The query form returns the accepted rows; ``quarantine`` (a folder) also receives the
rejected ``(seq, line)`` rows from the same pass. Callers that want a bad line to stop
the job use the parsers in ``tidemark.sources.lines`` with ``on_bad="fail"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.lines import (Parsed, parse_access_lines, parse_behavior_lines,
                                    parse_sensor_lines, read_table)


def _run(parsed: Parsed, quarantine: str | None) -> DataFrame:
    if quarantine:
        parsed.rejected.write.mode("overwrite").parquet(quarantine)
    return parsed.accepted


def ingest_behavior(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Behaviour-log lines to (seq, user_id, item_id, category_id, behavior, ts)."""
    return _run(parse_behavior_lines(read_table(spark, base_dir, "behavior_lines"), on_bad="split"), quarantine)


def ingest_access_log(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Access-log lines to (seq, ip, user_id, ts, method, url), times read in each line's offset."""
    return _run(parse_access_lines(read_table(spark, base_dir, "access_lines"), on_bad="split"), quarantine)


def ingest_sensor(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Sensor lines to (seq, sensor_id, ts, temperature)."""
    return _run(parse_sensor_lines(read_table(spark, base_dir, "sensor_lines"), on_bad="split"), quarantine)


INGEST_BEHAVIOR_SQL = r"""
SELECT seq, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS item_id,
       TRY_CAST(f[3] AS BIGINT) AS category_id, f[4] AS behavior,
       make_timestamp(TRY_CAST(f[5] AS BIGINT) * 1000000) AS ts
FROM (SELECT seq, string_split(line, ',') AS f FROM behavior_lines)
WHERE len(f) >= 5 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
  AND regexp_full_match(f[3], '-?[0-9]+') AND regexp_full_match(f[5], '-?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
"""

INGEST_ACCESS_LOG_SQL = r"""
SELECT seq, f[1] AS ip, f[3] AS user_id, make_timestamp(epoch_us(tz_ts)) AS ts, f[6] AS method, f[7] AS url
FROM (
  SELECT seq, f,
         CASE WHEN len(f) >= 7
                   AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND regexp_full_match(f[5], '[+-][0-9]{4}')
              THEN try_strptime(f[4] || f[5], '%d/%m/%Y:%H:%M:%S%z') END AS tz_ts
  FROM (SELECT seq, string_split(line, ' ') AS f FROM access_lines))
WHERE tz_ts IS NOT NULL
"""

INGEST_SENSOR_SQL = r"""
SELECT seq, f[1] AS sensor_id, make_timestamp(TRY_CAST(f[2] AS BIGINT) * 1000000) AS ts,
       TRY_CAST(f[3] AS DOUBLE) AS temperature
FROM (SELECT seq, string_split(line, ',') AS f FROM sensor_lines)
WHERE len(f) >= 3 AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|[+-]?(NaN|Infinity)')
  AND TRY_CAST(f[3] AS DOUBLE) IS NOT NULL
"""
