"""Blocked Bloom filters over 64-bit keys, built and probed with DataFrame functions.

A filter is an array of 64-bit blocks. A key sets four bits of one block, so a probe reads one
array element. The array has at most ``MAX_BLOCKS`` elements (8 MB) however many keys there are;
with more keys more strangers pass, which an exact join must sort out in any case.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 20
_SHIFTS = (0, 6, 12, 18)


def _block(key: Column, blocks: int) -> Column:
    return F.shiftrightunsigned(key, 40).bitwiseAND(F.lit(blocks - 1))


def _bits(key: Column) -> Column:
    bits = F.lit(0).cast("long")
    for shift in _SHIFTS:
        place = F.shiftrightunsigned(key, shift).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


class Blocks:
    """A filter over the ``long`` column ``key`` of a DataFrame."""

    def __init__(self, keys: DataFrame, key: str):
        needed = keys.count() * 16 // 64 + 1
        self.blocks = min(MAX_BLOCKS, max(64, 1 << needed.bit_length()))
        column = F.col(key)
        filled = keys.where(column.isNotNull()).select(_block(column, self.blocks).alias("block"), _bits(column).alias("bits"))
        empty = keys.sparkSession.range(self.blocks).select(F.col("id").alias("block"), F.lit(0).cast("long").alias("bits"))
        merged = filled.unionByName(empty).groupBy("block").agg(F.bit_or("bits").alias("bits"))
        ordered = F.array_sort(F.collect_list(F.struct("block", "bits")))
        self.array = merged.agg(F.transform(ordered, lambda b: b["bits"]).alias("filter"))

    def may_have(self, key: Column) -> Column:
        """False only for keys that the filter was not built from."""
        bits = _bits(key)
        return F.get(self.array.scalar(), _block(key, self.blocks).cast("int")).bitwiseAND(bits) == bits

    def to_numpy(self) -> np.ndarray:
        return np.array(self.array.first()[0], np.int64).view(np.uint64)


def in_blocks(blocks: np.ndarray, key: np.ndarray) -> np.ndarray:
    """``Blocks.may_have`` for an array of unsigned keys. Most keys miss a bit early and are not looked at again."""
    block = blocks[((key >> np.uint64(40)) & np.uint64(len(blocks) - 1)).astype(np.int64)]
    found, left = np.zeros(len(key), bool), np.arange(len(key))
    for shift in _SHIFTS:
        bit = np.uint64(1) << ((key >> np.uint64(shift)) & np.uint64(63))
        there = np.flatnonzero(block & bit)
        left, block, key = left[there], block[there], key[there]
    found[left] = True
    return found
