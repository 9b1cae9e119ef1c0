"""Rising-temperature alerts in event time.

Per sensor, readings are taken in ``(t, seq)`` order with null temperatures skipped.
State is the last temperature (0.0 before the first reading) and at most one timer:

* a timer due at or before a reading's time fires first (an alert at the timer's time);
* a reading above the last temperature arms a timer ``interval`` seconds later if none
  is set; a reading at or below it cancels any timer; NaN compares false both ways;
* timers still set at the end of input fire.

A cancelling reading always leaves the sensor without a timer, so the readings between
two cancels (a *run*) are independent of everything before. Runs are numbered with a
distributed per-sensor prefix count; within a run the armed timers form a greedy chain
(first rise, then the first rise at least ``interval`` later, ...), and the last one
fires only if the run lasted ``interval`` seconds. Only that chain walk is Python: it
runs in ``mapInPandas`` over rise readings sorted within partitions by run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.prefix import keyed_prefix

ALERT_SCHEMA = "sensor_id string, armed_at long, alert_at long"


def _chain(batches: Iterator[pd.DataFrame], interval: int) -> Iterator[pd.DataFrame]:
    key = run = None
    armed = None
    run_end = None
    out: list[tuple] = []

    def close():
        if armed is not None and (pd.isna(run_end) or armed + interval <= run_end):
            out.append((key, armed, armed + interval))

    for pdf in batches:
        sensors = pdf["sensor_id"].to_numpy()
        runs = pdf["run"].to_numpy()
        ts = pdf["t"].to_numpy()
        ends = pdf["run_end"].to_numpy(dtype="float64", na_value=np.nan)
        for i in range(len(pdf)):
            if sensors[i] != key or runs[i] != run:
                close()
                key, run, armed, run_end = sensors[i], runs[i], None, ends[i]
            if armed is None:
                armed = int(ts[i])
            elif ts[i] >= armed + interval:
                out.append((key, armed, armed + interval))
                armed = int(ts[i])
        if out:
            yield pd.DataFrame(out, columns=["sensor_id", "armed_at", "alert_at"])
            out = []
    close()
    if out:
        yield pd.DataFrame(out, columns=["sensor_id", "armed_at", "alert_at"])


def rising_alerts(readings: DataFrame, interval: int = 10, key: str = "sensor_id",
                  t: str = "t", bucket_seconds: int = 3600) -> DataFrame:
    """Alerts ``(sensor_id, armed_at, alert_at)`` in epoch seconds.

    Input columns: ``key``, ``seq``, ``t`` (epoch seconds), ``temperature``.
    """
    rows = readings.where(F.col("temperature").isNotNull()).select(
        F.col(key).alias("sensor_id"), "seq", F.col(t).alias("t"), "temperature")
    bucket = F.floor(F.col("t") / F.lit(bucket_seconds))
    order = ["t", "seq"]
    rows = keyed_prefix(rows, ["sensor_id"], bucket, order, F.col("temperature"), "last",
                        "prev", inclusive=False)
    prev = F.coalesce(F.col("prev"), F.lit(0.0))
    comparable = ~F.isnan("temperature") & ~F.isnan(prev)
    rows = rows.withColumn("rise", comparable & (F.col("temperature") > prev)) \
               .withColumn("cancel", comparable & (F.col("temperature") <= prev))
    rows = keyed_prefix(rows, ["sensor_id"], bucket, order, F.col("cancel").cast("long"), "sum", "run")
    # A run ends at the time of the cancelling reading that starts the next run.
    ends = rows.where("cancel").select("sensor_id", (F.col("run") - 1).alias("run"),
                                       F.col("t").alias("run_end"))
    rises = rows.where("rise").select("sensor_id", "run", "t", "seq") \
                .join(ends, ["sensor_id", "run"], "left")
    ordered = rises.repartition("sensor_id", "run").sortWithinPartitions("sensor_id", "run", "t", "seq")
    return ordered.select("sensor_id", "run", "t", "run_end").mapInPandas(
        lambda it: _chain(it, interval), ALERT_SCHEMA)
