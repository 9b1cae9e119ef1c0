"""Column expressions that validate and convert text fields, all JVM-side.

Patterns use ``\\A`` and ``\\z`` instead of ``^``/``$`` because Java's ``$`` also
matches before a trailing carriage return, which would let ``"42\\r"`` through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field patterns for the log formats.
INTEGER_FIELD = r"\A-?[0-9]+\z"
DECIMAL_FIELD = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z|\A[+-]?(NaN|Infinity)\z"
LOG_DATETIME_FIELD = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ZONE_OFFSET_FIELD = r"\A[+-][0-9]{4}\z"
# Layout of the access log's local time followed by its zone offset.
LOG_DATETIME_PATTERN = "dd/MM/yyyy:HH:mm:ssZ"


def field(parts: Column, position: int) -> Column:
    """1-based field of a split line; null when the line is shorter."""
    return F.get(parts, position - 1)


def long_or_null(text: Column) -> Column:
    """The text as a 64-bit integer if it is an optional minus and digits that fit, else null."""
    return F.when(text.rlike(INTEGER_FIELD), text.try_cast("bigint"))


def double_or_null(text: Column) -> Column:
    """The text as a double if it is a plain decimal, NaN or Infinity, else null."""
    return F.when(text.rlike(DECIMAL_FIELD), text.try_cast("double"))


def seconds_to_ts(epoch_s: Column) -> Column:
    """Epoch seconds to a ``timestamp`` instant."""
    return F.timestamp_seconds(epoch_s)


def log_time_or_null(local_time: Column, zone: Column) -> Column:
    """``dd/MM/yyyy:HH:mm:ss`` local time in the given ``+hhmm`` offset, as an instant.

    The offset is parsed with the time, so the session's zone never applies, and
    impossible dates such as day 32 give null instead of rolling over.
    """
    ok = local_time.rlike(LOG_DATETIME_FIELD) & zone.rlike(ZONE_OFFSET_FIELD)
    return F.when(ok, F.try_to_timestamp(F.concat(local_time, zone), F.lit(LOG_DATETIME_PATTERN)))
