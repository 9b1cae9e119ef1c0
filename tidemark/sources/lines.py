"""Raw log lines to typed tables.

Each parser returns the accepted rows and the rejected ``(seq, line)`` rows from one
pass over the input. By default a bad line fails the job (``on_bad="fail"``), which
is what a fixed-schema reader does; ``"split"`` keeps both outputs so a caller can
quarantine the rejects, and ``"drop"`` keeps only the accepted rows. ``stored`` writes both
outputs with a single pass over the input.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parsing import (double_or_null, field, log_time_or_null,
                                        long_or_null, seconds_to_ts)

ON_BAD_CHOICES = ("fail", "split", "drop", "mark")


class Parsed(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _finish(lines: DataFrame, parsed_cols: list[Column], ok: Column, out_cols: list[str],
            on_bad: str, what: str) -> Parsed:
    if on_bad not in ON_BAD_CHOICES:
        raise ValueError(f"on_bad must be one of {ON_BAD_CHOICES}")
    staged = lines.select("seq", "line", *parsed_cols).withColumn("_ok", ok)
    if on_bad == "fail":
        staged = staged.withColumn(
            "_ok", F.when(F.col("_ok"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit(f"bad {what} line at seq "),
                                       F.col("seq").cast("string"))).cast("boolean")))
    if on_bad == "mark":
        every = staged.select(*out_cols, "line", F.col("_ok").alias("accepted"))
        return Parsed(every, every.where("NOT accepted").select("seq", "line"))
    accepted = staged.where(F.col("_ok")).select(*out_cols)
    rejected = staged.where(~F.col("_ok")).select("seq", "line")
    return Parsed(accepted, rejected)


def stored(lines: DataFrame, parse: Callable[..., Parsed], folder: str, keep_text: bool = True) -> Parsed:
    """Parse ``lines`` once and write them to ``folder``, in ``accepted=true`` and ``accepted=false``.
    Without ``keep_text``, the text of accepted lines is left out, as the rows have their fields.

    What is returned reads these files, so a plan that uses the rows several times does not parse
    them again, and recovers from the files after a lost executor."""
    marked = parse(lines, on_bad="mark").accepted
    if not keep_text:
        marked = marked.withColumn("line", F.when(~F.col("accepted"), F.col("line")))
    marked.write.mode("overwrite").partitionBy("accepted").parquet(folder)
    written = lines.sparkSession.read.schema(marked.schema).parquet(folder)
    return Parsed(written.where("accepted").drop("accepted", "line"), written.where("NOT accepted").select("seq", "line"))


def _split_csv(lines: DataFrame) -> Column:
    return F.split(F.coalesce(F.col("line"), F.lit("")), ",", -1)


def parse_behavior_lines(lines: DataFrame, on_bad: str = "fail") -> Parsed:
    """``user_id,item_id,category_id,behavior,epoch_s`` lines to behaviour events.

    Needs at least five comma fields; fields 1, 2, 3 and 5 must be integers.
    Extra fields are ignored; the behaviour text is kept exactly (quotes, case, blanks).
    Input columns: ``seq``, ``line``.
    """
    parts = _split_csv(lines)
    cols = [long_or_null(field(parts, 1)).alias("user_id"),
            long_or_null(field(parts, 2)).alias("item_id"),
            long_or_null(field(parts, 3)).alias("category_id"),
            field(parts, 4).alias("behavior"),
            long_or_null(field(parts, 5)).alias("_epoch"),
            F.size(parts).alias("_n")]
    ok = ((F.col("_n") >= 5) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
          & F.col("category_id").isNotNull() & F.col("_epoch").isNotNull())
    out = ["seq", "user_id", "item_id", "category_id", "behavior",
           seconds_to_ts(F.col("_epoch")).alias("ts")]
    return _finish(lines, cols, ok, out, on_bad, "behaviour")


def parse_behavior_messages(messages: DataFrame, on_bad: str = "fail") -> Parsed:
    """Topic messages with behaviour lines as their values to events.

    Input columns: ``partition``, ``offset`` (below 2^40) and ``value``, as a Kafka source has
    them. Events get the partition as ``lane``, and a ``seq`` that rises by partition and then
    by offset. Rejected messages keep partition and offset.
    """
    seq = F.shiftleft(F.col("partition").cast("bigint"), 40) + F.col("offset")
    parsed = parse_behavior_lines(messages.select(seq.alias("seq"), F.col("value").cast("string").alias("line")), on_bad)
    lane = F.shiftright("seq", 40)
    return Parsed(parsed.accepted.withColumn("lane", lane), parsed.rejected.select(
        lane.alias("partition"), F.col("seq").bitwiseAND(F.lit((1 << 40) - 1)).alias("offset"), F.col("line").alias("value")))


def parse_access_lines(lines: DataFrame, on_bad: str = "fail") -> Parsed:
    """``ip - user dd/MM/yyyy:HH:mm:ss zone method url`` lines to requests.

    Fields are split on every single blank, so a doubled blank shifts the fields and
    the line fails the date check. The local time is read in the line's own offset.
    """
    parts = F.split(F.coalesce(F.col("line"), F.lit("")), " ", -1)
    cols = [field(parts, 1).alias("ip"), field(parts, 3).alias("user_id"),
            log_time_or_null(field(parts, 4), field(parts, 5)).alias("ts"),
            field(parts, 6).alias("method"), field(parts, 7).alias("url"),
            F.size(parts).alias("_n")]
    ok = (F.col("_n") >= 7) & F.col("ts").isNotNull()
    out = ["seq", "ip", "user_id", "ts", "method", "url"]
    return _finish(lines, cols, ok, out, on_bad, "access log")


def parse_sensor_lines(lines: DataFrame, on_bad: str = "fail") -> Parsed:
    """``sensor_id,epoch_s,temperature`` lines to readings.

    The epoch must be an integer and the temperature a plain decimal, NaN or Infinity.
    The id is kept exactly, blanks and case included.
    """
    parts = _split_csv(lines)
    cols = [field(parts, 1).alias("sensor_id"),
            long_or_null(field(parts, 2)).alias("_epoch"),
            double_or_null(field(parts, 3)).alias("temperature"),
            F.size(parts).alias("_n")]
    ok = (F.col("_n") >= 3) & F.col("_epoch").isNotNull() & F.col("temperature").isNotNull()
    out = ["seq", "sensor_id", seconds_to_ts(F.col("_epoch")).alias("ts"), "temperature"]
    return _finish(lines, cols, ok, out, on_bad, "sensor")
