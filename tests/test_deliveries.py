"""Sinks read back what was written, and replays leave targets unchanged."""

import tempfile

from pyspark.sql import functions as F

from tests.helpers import rows_of_spark
from tidemark.plans import sensors


def test_changelog_applies_to_group_count(spark, odd_dir):
    log = sensors.retract_stream(spark, odd_dir)
    signed = log.select("id", F.when(F.col("flag"), 1).otherwise(-1).alias("s"), "ct")
    final = signed.groupBy("id", "ct").agg(F.sum("s").alias("n")).where("n > 0").select("id", "ct")
    assert rows_of_spark(final) == rows_of_spark(sensors.table_group_count(spark, odd_dir))
