"""State kept per key between micro-batches, for results that no aggregation expresses.

The state of a key is read and written in small pieces in the state store, so neither the
rows of a key nor its waiting readings have to fit in memory at once. The store must be
RocksDB; ``run_available`` sets it for the queries that need it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidemark.operators.prefix import keyed_prefix

STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
ALERTS = "sensor_id string, armed_at long, alert_at long"
CHANGES = "seq bigint, flag boolean, id string, ct bigint"


class RisingTemperature(StatefulProcessor):
    """Alerts when a sensor's temperature rose and ``interval`` seconds pass without a fall.

    Readings wait in slots of ``span`` seconds of event time. Once the watermark has passed a
    slot, its readings are taken in order of time and arrival. All that remains of them is the
    last temperature and the time of an armed alert.
    """

    def __init__(self, interval: int, span: int = 60) -> None:
        self.interval, self.span = interval, span

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.settled = handle.getValueState("settled", "last double, armed long, upto long")
        self.waiting = handle.getMapState("waiting", "slot long", "t array<long>, seq array<long>, temperature array<double>")

    def _wake_after(self, slot: int) -> None:
        self.handle.registerTimer((slot + 1) * self.span * 1000)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for batch in rows:
            for slot, readings in batch.groupby(batch["t"] // self.span):
                slot = int(slot)
                new = tuple(readings[column].tolist() for column in ("t", "seq", "temperature"))
                before = self.waiting.getValue((slot,)) if self.waiting.containsKey((slot,)) else None
                self.waiting.updateValue((slot,), tuple([*b, *n] for b, n in zip(before, new)) if before else new)
                if before is None:
                    self._wake_after(slot)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs() // 1000 // self.span
        last, armed, upto = self.settled.get() if self.settled.exists() else (0.0, None, -1)
        alerts = []
        if passed > upto:
            due = sorted(slot for slot, in self.waiting.keys() if slot < passed)
            for slot in due:
                for t, _, temperature in sorted(zip(*self.waiting.getValue((slot,)))):
                    if armed is not None and armed + self.interval <= t:
                        alerts.append(armed)
                        armed = None
                    if temperature > last and armed is None:
                        armed = t
                    elif temperature <= last:
                        armed = None
                    last = temperature
                self.waiting.removeKey((slot,))
            if armed is not None and armed + self.interval <= passed * self.span:
                alerts.append(armed)
                armed = None
            if armed is not None:
                self._wake_after((armed + self.interval - 1) // self.span)
            self.settled.update((last, armed, passed))
        if alerts:
            yield pd.DataFrame({"sensor_id": key[0], "armed_at": alerts, "alert_at": [at + self.interval for at in alerts]})

    def close(self) -> None:
        pass


def rising_alerts_stream(readings: DataFrame, interval: int) -> DataFrame:
    """A stream of alerts from a stream of readings (``sensor_id``, ``seq``, ``t``, ``temperature``,
    and ``ts`` with a watermark)."""
    return readings.groupBy("sensor_id").transformWithStateInPandas(RisingTemperature(interval), ALERTS, "Append", "EventTime")


class CountBefore(StatefulProcessor):
    """Passes rows on with ``before``, how many rows of their key earlier micro-batches had."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        before = self.count.get()[0] if self.count.exists() else 0
        n = before
        for batch in rows:
            n += len(batch)
            yield batch.assign(before=before)
        self.count.update((n,))

    def close(self) -> None:
        pass


def counted_before(rows: DataFrame) -> DataFrame:
    """``rows`` (a stream of ``seq`` and ``id``) with ``before``."""
    return rows.groupBy("id").transformWithStateInPandas(CountBefore(), "seq bigint, id string, before bigint", "Append", "None")


def count_changes(batch: DataFrame) -> DataFrame:
    """Per arriving row, its key's old count withdrawn and the new one added.

    The rows of one micro-batch are numbered in ranges of arrival, so a key with many rows is
    spread over tasks."""
    numbered = keyed_prefix(batch, ["id"], F.floor(F.col("seq") / F.lit(1 << 16)), ["seq"], F.lit(1), "sum", "k")
    new = F.col("before") + F.col("k")
    change = lambda flag, count: F.struct(F.lit(flag).alias("flag"), count.cast("bigint").alias("ct"))
    return numbered.select("seq", "id", F.explode(F.array(change(False, new - 1), change(True, new))).alias("c")).where(
        "c.ct > 0").select("seq", "c.flag", "id", "c.ct")
