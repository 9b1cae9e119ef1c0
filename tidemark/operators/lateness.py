"""Lateness rules of a replayed stream, computed exactly in batch.

With ``M`` the largest event time among rows that arrived earlier (see
``tidemark.operators.arrival``), a stream whose watermark trails ``M`` by ``delay``
seconds and that keeps windows open ``lateness`` seconds longer:

* counts a row in a window ending at ``end`` only if ``M < end + delay + lateness``;
* counts it *late* (the window already fired) if also ``M >= end + delay``;
* diverts the row to a late output if no window containing it accepts it.

Everything here is a column expression over epoch seconds, so it stays in whole-stage
code generation. ``M`` is null for the first arrival, which is never late.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.operators.windows import slot_start


def first_open_end(max_before: Column, slide: int, allowance: int = 0) -> Column:
    """Smallest window end (a multiple of ``slide``) with ``max_before < end + allowance``."""
    limit = max_before - F.lit(allowance)
    return slot_start(limit, slide) + F.lit(slide)


def last_late_end(max_before: Column, delay: int) -> Column:
    """Windows ending at or before this value had fired when the row arrived."""
    return max_before - F.lit(delay)


def too_late_for_all(t: Column, max_before: Column, size: int, slide: int,
                     allowance: int) -> Column:
    """True when even the last window holding ``t`` (ending at slot + size) rejects it."""
    last_end = slot_start(t, slide) + F.lit(size)
    return F.coalesce(max_before >= last_end + F.lit(allowance), F.lit(False))


def open_at(end: Column, max_before: Column, allowance: int = 0) -> Column:
    """True when a window ending at ``end`` still accepts a row that arrived after ``max_before``."""
    return F.coalesce(max_before < end + F.lit(allowance), F.lit(True))
