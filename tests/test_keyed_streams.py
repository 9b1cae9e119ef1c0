"""Streams that keep state per key: equal to one pass over all rows, however they are cut and restarted."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tests.helpers import duck, rows_of_duck, rows_of_spark
from tidemark.operators.alerts import rising_alerts
from tidemark.plans import sensors
from tidemark.sources.lines import parse_sensor_lines
from tidemark.streaming.queries import sensor_count_changelog_stream


def growing_table(spark, rows, table, parts, order="seq"):
    """A folder for the table, and a function that adds the next of ``parts`` equal ranges of its rows."""
    folder = tempfile.mkdtemp(prefix="growing-")
    target = os.path.join(folder, f"{table}.parquet")
    os.makedirs(target)
    bounds = rows.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    bounds = [float("-inf"), *bounds, float("inf")]

    def add(i):
        part = os.path.join(folder, f"part{i}")
        rows.where((F.col(order) > bounds[i]) & (F.col(order) <= bounds[i + 1])).coalesce(1).write.parquet(part)
        for file in os.listdir(part):
            if file.endswith(".parquet"):
                os.link(os.path.join(part, file), os.path.join(target, f"part{i}.parquet"))
        time.sleep(1.1)  # files are read in order of their times
    return folder, add


def alerts_in_one_pass(lines):
    readings = parse_sensor_lines(lines, on_bad="split").accepted.withColumn("t", F.unix_seconds("ts"))
    return sensors.alert_rows(rising_alerts(readings))


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_count_changes_over_batches_and_a_restart(spark, data_root, table):
    base = os.path.join(data_root, table)
    folder, add = growing_table(spark, spark.read.parquet(f"{base}/sensor_readings.parquet"), "sensor_readings", 3)
    work = tempfile.mkdtemp(prefix="changes-")
    add(0)
    sensor_count_changelog_stream(spark, folder, work=work)
    add(1)
    add(2)
    changes = sensor_count_changelog_stream(spark, folder, work=work, max_files_per_trigger=1)
    assert rows_of_spark(changes) == rows_of_duck(duck(base), sensors.RETRACT_STREAM_SQL, changes.columns)
