"""Sensor analytics over ``sensor_readings`` (``seq, sensor_id, epoch_s, temperature``).

Sensor ids are compared exactly (``Sensor_5`` and ``sensor_5 `` are other sensors).
A temperature "above" a threshold must be a number: NaN and null never are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.alerts import rising_alerts
from tidemark.operators.prefix import keyed_prefix
from tidemark.operators.windows import slot_start, sliding_counts
from tidemark.session import scratch_path
from tidemark.sources.lines import parse_sensor_lines, read_table, stored

HIGH_THRESHOLD = 30.0
SIDE_THRESHOLD = 36.9
CHOSEN_SENSOR = "sensor_1"


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with ``ts`` as a timestamp instant (epoch_s kept)."""
    return read_table(spark, base_dir, "sensor_readings").withColumn("ts", F.timestamp_seconds("epoch_s"))


def above(temp: Column, threshold: float) -> Column:
    """True only for a number strictly above ``threshold`` (NaN and null give false)."""
    return F.coalesce((temp > F.lit(threshold)) & ~F.isnan(temp), F.lit(False))


def number(temp: Column) -> Column:
    """The temperature if it is a number, null for NaN."""
    return F.when(~F.isnan(temp), temp)


def tag_readings(df: DataFrame, threshold: float = HIGH_THRESHOLD) -> DataFrame:
    return df.withColumn("tag", F.when(above(F.col("temperature"), threshold), "high").otherwise("low"))


def split_by_threshold(spark: SparkSession, base_dir: str, threshold: float = HIGH_THRESHOLD,
                       selected: str = "high") -> DataFrame:
    """Readings of the selected branch (``high``: above ``threshold``; ``low``: the rest)."""
    tagged = tag_readings(readings(spark, base_dir), threshold)
    return tagged.where(F.col("tag") == selected).select("seq", "sensor_id", "ts", "temperature", "tag")


def merge_branches(spark: SparkSession, base_dir: str, threshold: float = HIGH_THRESHOLD) -> DataFrame:
    """Both branches recombined, duplicates kept: a selection of both tags from one scan."""
    tagged = tag_readings(readings(spark, base_dir), threshold)
    return tagged.where(F.col("tag").isin("high", "low")).select("seq", "sensor_id", "ts", "temperature", "tag")


def connect_and_map(spark: SparkSession, base_dir: str, threshold: float = HIGH_THRESHOLD) -> DataFrame:
    """High readings mapped to their time, low readings to their sensor id, in one stream."""
    tagged = tag_readings(readings(spark, base_dir), threshold)
    high = F.col("tag") == "high"
    return tagged.select("seq", F.col("tag").alias("side"), F.when(high, F.col("ts")).alias("ts"),
                         F.when(~high, F.col("sensor_id")).alias("sensor_id"))


def route(df: DataFrame, threshold: float = SIDE_THRESHOLD) -> DataFrame:
    """``branch`` main for readings above ``threshold``, side for all others."""
    branch = F.when(above(F.col("temperature"), threshold), "main").otherwise("side")
    return df.select("seq", branch.alias("branch"), "sensor_id", "temperature", "ts")


def route_side_output(spark: SparkSession, base_dir: str, threshold: float = SIDE_THRESHOLD) -> DataFrame:
    """Main and side outputs of the threshold router in one result."""
    return route(readings(spark, base_dir), threshold)


def sensor_side_output_job(spark: SparkSession, base_dir: str, threshold: float = SIDE_THRESHOLD,
                           out: str | None = None) -> DataFrame:
    """The router over raw sensor lines, written to two outputs. The lines are parsed once.

    Below ``out``, ``readings/branch=main`` and ``readings/branch=side`` hold the two outputs and
    ``lines/accepted=false`` the lines that are no readings. Both outputs are returned."""
    out = out or scratch_path(spark, "routed-readings")
    routed = route(stored(read_table(spark, base_dir, "sensor_lines"), parse_sensor_lines, f"{out}/lines").accepted, threshold)
    routed.write.mode("overwrite").partitionBy("branch").parquet(f"{out}/readings")
    return spark.read.schema(routed.schema).parquet(f"{out}/readings").select(routed.columns)


def running_min_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the whole reading with the lowest numeric temperature; lowest seq wins ties."""
    df = readings(spark, base_dir).where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    best = F.min(F.struct("temperature", "seq", "ts")).alias("b")
    return df.groupBy("sensor_id").agg(best).select(
        "sensor_id", "b.seq", "b.ts", "b.temperature")


def running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: sum of temperatures (NaN makes NaN, nulls skipped), count, and the
    first-arrived reading's seq and time."""
    df = readings(spark, base_dir)
    return df.groupBy("sensor_id").agg(F.min(F.struct("seq", "ts")).alias("f"),
                                       F.sum("temperature").alias("temperature_sum"),
                                       F.count(F.lit(1)).alias("n")) \
        .select("sensor_id", "f.seq", "f.ts", "temperature_sum", "n")


def latest_ts_min_temp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: latest reading time and lowest numeric temperature, independently."""
    df = readings(spark, base_dir)
    return df.groupBy("sensor_id").agg(F.max("ts").alias("ts"),
                                       F.min(number(F.col("temperature"))).alias("temperature"))


def latest_ts_max_temp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: latest reading time and highest numeric temperature, independently."""
    df = readings(spark, base_dir)
    return df.groupBy("sensor_id").agg(F.max("ts").alias("ts"),
                                       F.max(number(F.col("temperature"))).alias("temperature"))


def sensor_window_sizes(spark: SparkSession, base_dir: str, size: int = 15, slide: int = 5) -> DataFrame:
    """Readings per sensor and sliding window, labelled by window start, id dropped."""
    counts = sliding_counts(read_table(spark, base_dir, "sensor_readings"), ["sensor_id"], "epoch_s",
                            size, slide)
    return counts.select(F.timestamp_seconds(F.col("window_end") - F.lit(size)).alias("window_start"), "cnt")


def sensor_tumbling_reduce(spark: SparkSession, base_dir: str, size: int = 15) -> DataFrame:
    """Per sensor and tumbling window: latest time and highest numeric temperature."""
    df = read_table(spark, base_dir, "sensor_readings")
    start = slot_start(F.col("epoch_s"), size)
    return df.groupBy("sensor_id", start.alias("_s")).agg(
        F.max("epoch_s").alias("_t"), F.max(number(F.col("temperature"))).alias("temperature")) \
        .select("sensor_id", F.timestamp_seconds("_s").alias("window_start"),
                F.timestamp_seconds("_t").alias("ts"), "temperature")


def sensor_sessions(spark: SparkSession, base_dir: str, gap: int = 60) -> DataFrame:
    """Per-sensor sessions split where readings are more than ``gap`` seconds apart.

    With the setting ``spark.sql.sessionWindow.merge.sessions.in.local.partition`` of
    ``build_session``, sessions are merged within each input partition before the shuffle, so a
    busy sensor sends its sessions and not its readings. Readings exactly one gap apart share a session.
    """
    per_session = readings(spark, base_dir).groupBy("sensor_id", F.session_window("ts", f"{gap} seconds")).agg(
        F.min("epoch_s").alias("first"), F.max("epoch_s").alias("last"), F.count("*").alias("cnt"),
        F.max(number(F.col("temperature"))).alias("temperature"))
    return per_session.select("sensor_id", F.timestamp_seconds("first").alias("session_start"),
                              F.timestamp_seconds(F.col("last") + gap).alias("session_end"), "cnt",
                              F.timestamp_seconds("last").alias("ts"), "temperature")


def rising_temperature_alerts(spark: SparkSession, base_dir: str, interval: int = 10) -> DataFrame:
    """Event-time alerts when a rise is not followed by an equal or lower reading for ``interval`` s."""
    df = read_table(spark, base_dir, "sensor_readings").withColumnRenamed("epoch_s", "t")
    return alert_rows(rising_alerts(df, interval))


def alert_rows(alerts: DataFrame) -> DataFrame:
    return alerts.select("sensor_id", F.timestamp_seconds("armed_at").alias("armed_at"),
                         F.timestamp_seconds("alert_at").alias("alert_at"))


# Table-style views of the readings: (id, timestamp, temperature) records.

def sensor_records(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_table(spark, base_dir, "sensor_readings")
    return df.select("seq", F.col("sensor_id").alias("id"), F.col("epoch_s").alias("timestamp"), "temperature")


def table_group_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per exact sensor id."""
    return sensor_records(spark, base_dir).groupBy("id").agg(F.count("id").alias("ct"))


def table_select_filter(spark: SparkSession, base_dir: str, sensor: str = CHOSEN_SENSOR) -> DataFrame:
    """Id and time of every reading of one sensor."""
    return sensor_records(spark, base_dir).select("id", "timestamp").where(F.col("id") == sensor)


SENSOR_VIEW = "sensor_readings_view"
SENSOR_FILTER_SQL = f"SELECT * FROM {SENSOR_VIEW} WHERE id = 'sensor_1'"


def sql_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL over the readings registered as a named view (re-registering replaces it)."""
    sensor_records(spark, base_dir).createOrReplaceTempView(SENSOR_VIEW)
    return spark.sql(SENSOR_FILTER_SQL)


def columns_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields picked by name, the timestamp renamed to ``ts``; a missing name is an error."""
    rec = sensor_records(spark, base_dir).select("id", "timestamp", "temperature")
    return rec.select(F.col("id"), F.col("timestamp").alias("ts"), F.col("temperature"))


def columns_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three record fields renamed by position to f1, f2, f3."""
    return sensor_records(spark, base_dir).select("id", "timestamp", "temperature").toDF("f1", "f2", "f3")


def processing_time_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading with ``pt``, the time the row was processed."""
    return sensor_records(spark, base_dir).withColumn("pt", F.current_timestamp())


def event_time_column(spark: SparkSession, base_dir: str, delay: str = "1 second") -> DataFrame:
    """Each reading with ``pt``, its event time, carrying a watermark ``delay`` behind."""
    df = sensor_records(spark, base_dir).withColumn("pt", F.timestamp_seconds("timestamp"))
    return df.withWatermark("pt", delay)


def retract_stream(spark: SparkSession, base_dir: str, block: int = 1 << 16) -> DataFrame:
    """The per-sensor count as a changelog: each reading withdraws the old count and adds the new."""
    rec = sensor_records(spark, base_dir)
    ranked = keyed_prefix(rec, ["id"], F.floor(F.col("seq") / F.lit(block)), ["seq"], F.lit(1),
                          "sum", "k")
    rows = F.when(F.col("k") > 1, F.array(
        F.struct(F.lit(False).alias("flag"), (F.col("k") - 1).alias("ct")),
        F.struct(F.lit(True).alias("flag"), F.col("k").alias("ct")))).otherwise(F.array(
            F.struct(F.lit(True).alias("flag"), F.col("k").alias("ct"))))
    return ranked.select("seq", "id", F.explode(rows).alias("c")).select(
        "seq", "c.flag", "id", F.col("c.ct").cast("bigint").alias("ct"))


def latest_temperature(df: DataFrame) -> DataFrame:
    """Per sensor, the temperature of its reading with the highest seq (null and NaN as they are)."""
    return df.groupBy("sensor_id").agg(F.max(F.struct("seq", "temperature")).alias("l")) \
        .select("sensor_id", F.col("l.temperature").alias("temperature"))


_READINGS = "sensor_readings"

SPLIT_HIGH_SQL = f"""
SELECT seq, sensor_id, make_timestamp(epoch_s * 1000000) AS ts, temperature, 'high' AS tag
FROM {_READINGS} WHERE temperature > 30 AND NOT isnan(temperature)
"""
MERGE_BRANCHES_SQL = f"""
SELECT seq, sensor_id, make_timestamp(epoch_s * 1000000) AS ts, temperature,
       CASE WHEN temperature > 30 AND NOT isnan(temperature) THEN 'high' ELSE 'low' END AS tag
FROM {_READINGS}
"""
CONNECT_AND_MAP_SQL = f"""
SELECT seq, CASE WHEN h THEN 'high' ELSE 'low' END AS side,
       CASE WHEN h THEN make_timestamp(epoch_s * 1000000) END AS ts,
       CASE WHEN NOT h THEN sensor_id END AS sensor_id
FROM (SELECT *, coalesce(temperature > 30 AND NOT isnan(temperature), false) AS h FROM {_READINGS})
"""
ROUTE_SIDE_OUTPUT_SQL = f"""
SELECT seq, CASE WHEN coalesce(temperature > 36.9 AND NOT isnan(temperature), false) THEN 'main' ELSE 'side' END
       AS branch, sensor_id, temperature, make_timestamp(epoch_s * 1000000) AS ts
FROM {_READINGS}
"""
RUNNING_MIN_BY_SQL = f"""
SELECT sensor_id, seq, make_timestamp(epoch_s * 1000000) AS ts, temperature
FROM {_READINGS} WHERE temperature IS NOT NULL AND NOT isnan(temperature)
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY temperature, seq) = 1
"""
LATEST_TS_MIN_TEMP_SQL = f"""
SELECT sensor_id, make_timestamp(max(epoch_s) * 1000000) AS ts,
       min(temperature) FILTER (WHERE NOT isnan(temperature)) AS temperature
FROM {_READINGS} GROUP BY sensor_id
"""
LATEST_TS_MAX_TEMP_SQL = LATEST_TS_MIN_TEMP_SQL.replace("min(temperature)", "max(temperature)")
SENSOR_WINDOW_SIZES_SQL = f"""
SELECT make_timestamp(s * 1000000) AS window_start, count(*) AS cnt
FROM (SELECT sensor_id, epoch_s - epoch_s % 5 - 5 * i AS s FROM {_READINGS}, range(0, 3) AS r(i))
GROUP BY sensor_id, s
"""
SENSOR_TUMBLING_REDUCE_SQL = f"""
SELECT sensor_id, make_timestamp((epoch_s - epoch_s % 15) * 1000000) AS window_start,
       make_timestamp(max(epoch_s) * 1000000) AS ts,
       max(temperature) FILTER (WHERE NOT isnan(temperature)) AS temperature
FROM {_READINGS} GROUP BY sensor_id, epoch_s - epoch_s % 15
"""
SENSOR_SESSIONS_SQL = f"""
WITH o AS (
  SELECT *, lag(epoch_s) OVER (PARTITION BY sensor_id ORDER BY epoch_s) AS p FROM {_READINGS}),
s AS (
  SELECT *, sum(CASE WHEN p IS NULL OR epoch_s - p > 60 THEN 1 ELSE 0 END)
            OVER (PARTITION BY sensor_id ORDER BY epoch_s ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT sensor_id, make_timestamp(min(epoch_s) * 1000000) AS session_start,
       make_timestamp((max(epoch_s) + 60) * 1000000) AS session_end, count(*) AS cnt,
       make_timestamp(max(epoch_s) * 1000000) AS ts,
       max(temperature) FILTER (WHERE NOT isnan(temperature)) AS temperature
FROM s GROUP BY sensor_id, sid
"""
TABLE_GROUP_COUNT_SQL = f"SELECT sensor_id AS id, count(*) AS ct FROM {_READINGS} GROUP BY sensor_id"
TABLE_SELECT_FILTER_SQL = f"SELECT sensor_id AS id, epoch_s AS timestamp FROM {_READINGS} WHERE sensor_id = 'sensor_1'"
SQL_FILTER_SQL = f"""
SELECT seq, sensor_id AS id, epoch_s AS timestamp, temperature FROM {_READINGS} WHERE sensor_id = 'sensor_1'
"""
COLUMNS_BY_NAME_SQL = f"SELECT sensor_id AS id, epoch_s AS ts, temperature FROM {_READINGS}"
COLUMNS_BY_POSITION_SQL = f"SELECT sensor_id AS f1, epoch_s AS f2, temperature AS f3 FROM {_READINGS}"
EVENT_TIME_COLUMN_SQL = f"""
SELECT seq, sensor_id AS id, epoch_s AS timestamp, temperature, make_timestamp(epoch_s * 1000000) AS pt
FROM {_READINGS}
"""
RETRACT_STREAM_SQL = f"""
WITH k AS (SELECT seq, sensor_id AS id, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS k
           FROM {_READINGS})
SELECT seq, true AS flag, id, k AS ct FROM k
UNION ALL
SELECT seq, false AS flag, id, k - 1 AS ct FROM k WHERE k > 1
"""
UPSERT_LATEST_TEMPERATURE_SQL = f"""
SELECT sensor_id, temperature FROM {_READINGS}
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY seq DESC) = 1
"""
