"""How far the readings of each sensor can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.prefix import keyed_prefix
from tidemark.sources.lines import read_table

#: Arrivals of one sensor are compared within ranges of this many positions first.
ARRIVALS = 65536


def sensor_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor that have no temperature, came twice, contradict another or came late.

    A reading is late if an earlier arrival of its sensor has a later time. Readings are summed by
    time and temperature first, then by time, then by sensor, so no busy sensor is gathered in one task.
    """
    readings = keyed_prefix(read_table(spark, base_dir, "sensor_readings"), ["sensor_id"], F.floor(F.col("seq") / ARRIVALS),
                            ["seq"], F.col("epoch_s"), "max", "newest", inclusive=False)
    delay = F.greatest(F.col("newest") - F.col("epoch_s"), F.lit(0))
    missing = F.col("temperature").isNull() | F.isnan("temperature")
    pairs = readings.groupBy("sensor_id", "epoch_s", "temperature").agg(
        F.count("*").alias("n"), F.count_if(delay > 0).alias("late"), F.max(delay).alias("delay"))
    times = pairs.groupBy("sensor_id", "epoch_s").agg(
        F.sum("n").alias("n"), F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("missing"), F.count("*").alias("pairs"),
        (F.col("epoch_s").isNotNull() & (F.count_if(~missing) > 1)).alias("conflict"), F.sum("late").alias("late"), F.max("delay").alias("delay"))
    return times.groupBy("sensor_id").agg(
        F.sum("n").alias("readings"), F.sum("missing").alias("missing"), (F.sum("n") - F.sum("pairs")).alias("repeats"),
        F.count_if("conflict").alias("conflicts"), F.sum("late").alias("late"), F.max("delay").alias("max_delay_s"))


SENSOR_QUALITY_SQL = """
WITH ordered AS (SELECT sensor_id, epoch_s, temperature, coalesce(greatest(max(epoch_s) OVER (PARTITION BY sensor_id ORDER BY seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_s, 0), 0) AS delay FROM sensor_readings),
conflicts AS (SELECT sensor_id, count(*) AS n FROM (SELECT sensor_id, epoch_s FROM sensor_readings
    WHERE epoch_s IS NOT NULL AND NOT isnan(temperature) GROUP BY ALL HAVING count(DISTINCT temperature) > 1) GROUP BY ALL),
pairs AS (SELECT sensor_id, count(*) AS n FROM (SELECT DISTINCT sensor_id, epoch_s, temperature FROM sensor_readings) GROUP BY ALL)
SELECT o.sensor_id, count(*) AS readings, count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)) AS missing,
  count(*) - any_value(p.n) AS repeats, coalesce(any_value(c.n), 0) AS conflicts, count(*) FILTER (WHERE delay > 0) AS late,
  max(delay) AS max_delay_s
FROM ordered o JOIN pairs p ON o.sensor_id IS NOT DISTINCT FROM p.sensor_id
LEFT JOIN conflicts c ON o.sensor_id IS NOT DISTINCT FROM c.sensor_id GROUP BY o.sensor_id
"""
