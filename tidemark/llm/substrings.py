"""Passages of a given length that stand more than once in a corpus, found by prefix doubling.

A suffix array built by prefix doubling ranks every position by ever longer strings and drops
positions once their rank is unique. Only positions whose next ``LENGTH`` bytes repeat matter
here, which saves most of the work:

* A rank is a 64-bit name of the string, as only equality counts, and a second name guards
  against chance. Spark groups positions by name in place of sorting them.
* Neighbouring positions are ranked together, in blocks of 128, 16 and then 1. A block is
  named by what all its positions share, so the strings compared grow: 273, 385 and 400 bytes.
* Where blocks begin follows from the text itself (from the smallest hash of eight bytes within
  reach), so equal passages are cut alike wherever they stand.

Blocks with a unique name drop out. Blocks that are equal to the last byte of their last position
are settled as repeats. Only the rest, at the ends of repeated passages, is ranked again.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bloom import Blocks
from tidemark.llm.hashing import mix, prefix_sums, range_hashes
from tidemark.llm.tables import map_texts, pieces, read_table, written

LENGTH = 400
SIZES = (128, 16, 1)
_GRAM = 8
_OTHER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _join(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array, padded for eight-byte reads, with their starts and ends."""
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    return np.frombuffer(b"".join(texts) + bytes(2 * _GRAM), np.uint8), np.concatenate(([0], ends[:-1])), ends


def _smallest(data: np.ndarray, width: int) -> np.ndarray:
    """For each position, where the smallest hash of eight bytes begins among the next ``width``."""
    n = len(data) - 2 * _GRAM
    grams = np.empty(n + (-n) % _GRAM, np.uint64)
    for shift in range(_GRAM):
        grams[shift::_GRAM] = data[shift:shift + len(grams)].view(np.uint64)
    rows = -(-n // width) + 1
    coded = np.full(rows * width, np.uint64(0xFFFFFFFFFFFFFFFF))
    coded[:n] = (mix(grams[:n]) & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    table = coded.reshape(rows, width)
    # The least of a window is the least of the end of one row and the beginning of the next.
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[width - 1:width - 1 + n])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _named(data: np.ndarray, low: np.ndarray, size: int, first: np.ndarray, last: np.ndarray) -> dict[str, np.ndarray]:
    """Names of what the positions ``low`` to ``low + size - 1`` share, and of all they reach.

    ``first`` and ``last`` are the first and last positions that each text has.
    """
    high = low + size - 1
    core = range_hashes(prefix_sums(data), high, low + LENGTH)
    whole = range_hashes(prefix_sums(data, _OTHER), np.maximum(low, first), np.minimum(high, last) + LENGTH)
    return {"core": core.view(np.int64), "whole": whole.view(np.int64)}


def _lists(owner: np.ndarray, columns: dict[str, np.ndarray], n: int) -> dict[str, pa.Array]:
    """One list for each text; ``owner`` is sorted."""
    offsets = pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32())
    return {name: pa.ListArray.from_arrays(offsets, pa.array(values)) for name, values in columns.items()}


def _first_blocks(texts: list[bytes]) -> dict[str, pa.Array]:
    """The blocks of 128 positions of each text, with their names."""
    data, starts, ends = _join(texts)
    size, empty = SIZES[0], np.zeros(0, np.int64)
    if len(data) - 2 * _GRAM < LENGTH:
        return _lists(empty, {"low": empty.astype(np.int32), "core": empty, "whole": empty}, len(texts))
    anchor = _smallest(data, LENGTH - _GRAM + 1)
    counts = np.maximum(ends - starts - LENGTH + 1, 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner]
    high = anchor[at] - (anchor[at] - at) // size * size
    new = np.ones(len(high), bool)
    new[1:] = high[1:] != high[:-1]
    high = np.unique(high[new])
    owner = np.searchsorted(starts, high, "right") - 1
    # Texts without bytes share their start with the next text, which is the owner.
    low = high - size + 1
    named = _named(data, low, size, starts[owner], ends[owner] - LENGTH)
    return _lists(owner, {"low": (low - starts[owner]).astype(np.int32), **named}, len(texts))


def _smaller_blocks(text: bytes, lows: np.ndarray, size: int, smaller: int) -> dict[str, np.ndarray]:
    """The blocks of a text cut into smaller ones, with their names."""
    data, last = np.frombuffer(text, np.uint8), len(text) - LENGTH
    low = np.unique(lows[:, None] + np.arange(0, size, smaller))
    low = low[(low + smaller > 0) & (low <= last)]
    return {"low": low.astype(np.int32), **_named(data, low, smaller, np.int64(0), np.int64(last))}


def _with_text(documents: DataFrame, lists: DataFrame) -> DataFrame:
    """Join lists to their texts; a Bloom filter keeps other texts out of the shuffle."""
    return documents.where(Blocks(lists, "key").may_have(F.col("key"))).join(lists, "key")


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """``key`` and ``ranges``: first position and number of positions whose strings repeat.

    ``documents`` has a ``key`` for each text. Only texts with repeats are returned.
    """
    blocks = "low array<int>, core array<long>, whole array<long>"
    rows = map_texts(documents, ["key", "text"], _first_blocks, blocks, as_bytes=True)
    settled = []
    for size, smaller in zip(SIZES, (*SIZES[1:], None)):
        rows = written(rows.select("key", F.explode(F.arrays_zip("low", "core", "whole")).alias("block"))
                       .select("key", "block.*"), f"blocks-of-{size}")
        shared = rows.groupBy("core").agg(F.count("*").alias("n"), F.min("whole").alias("least"), F.max("whole").alias("most"))
        # Written, as is the next summary, so that joins read two plain shuffles and Spark can split a common name.
        shared = written(shared.where("n > 1").select("core", (F.col("least") == F.col("most")).alias("equal")), f"shared-of-{size}")
        found = written(rows.join(shared, "core"), f"repeats-of-{size}")
        covered = F.struct("low", F.lit(size).alias("size")).alias("range")
        settled.append(found.where("equal").select("key", covered))
        if smaller is None:
            break
        # Of blocks that are equal as a whole, one goes on for the others to be compared with.
        mixed = found.where("NOT equal")
        wholes = written(mixed.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "low")).alias("one")),
                         f"wholes-of-{size}")
        mixed = written(mixed.join(wholes, ["core", "whole"]).select(
            "key", "low", (F.col("n") > 1).alias("equal"), (F.struct("key", "low") == F.col("one")).alias("open")), f"mixed-of-{size}")
        settled.append(mixed.where("equal").select("key", covered))
        unsettled = written(mixed.where("open").groupBy("key").agg(F.collect_list("low").alias("lows")), f"open-blocks-of-{size}")

        def cut(batches, size=size, smaller=smaller):
            for batch in batches:
                texts = batch.column("text").cast(pa.binary()).to_pylist()
                lows = batch.column("lows").to_pylist()
                for start, end in pieces(texts):
                    parts = [_smaller_blocks(t, np.array(at), size, smaller) for t, at in zip(texts[start:end], lows[start:end])]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("key").slice(start, end - start), *(pa.array([p[c] for p in parts]) for c in ("low", "core", "whole"))],
                        names=["key", "low", "core", "whole"])

        rows = _with_text(documents, unsettled).select("key", "text", "lows").mapInArrow(cut, f"key long, {blocks}")
    return reduce(DataFrame.unionByName, settled).groupBy("key").agg(F.collect_list("range").alias("ranges"))


def _removal(text: bytes, low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Merged spans of bytes to remove, as one row each, and what is left."""
    if not len(low):
        return np.zeros((0, 2), np.int32), text
    order = np.argsort(low)
    start = np.maximum(low[order], 0)
    end = np.maximum.accumulate(np.minimum(low[order] + size[order] - 1, len(text) - LENGTH)) + LENGTH
    first = np.concatenate(([True], start[1:] > end[:-1]))
    spans = np.column_stack((start[first], end[np.append(first[1:], True)]))
    edges = [0, *spans.ravel().tolist(), len(text)]
    return spans, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with the repeated passages of each text, and the rest of its bytes.

    ``documents`` has ``text`` and any other columns. A byte is removed if it lies in a string of
    400 bytes that also starts anywhere else in the corpus, in the same text or another. Added are
    ``removed`` (merged spans of bytes) and ``kept`` (binary, as a span may cut a character in
    two), which replace columns of these names. A null text counts as empty. Texts of fewer
    than 400 bytes stay whole. Rows that repeat exactly are copies of each other like any others.
    """
    columns = [c for c in documents.columns if c not in ("removed", "kept", "key")]
    # Equal rows share a key and so their ranges, which does no harm.
    keyed = documents.withColumn("key", F.xxhash64(*(F.col(f"`{c}`") for c in columns)))
    ranges = written(repeated_ranges(keyed.select("key", "text")), "repeated-ranges")
    spans, kept = "array<struct<start:int,end:int>>", [F.col(f"`{c}`") for c in columns]
    concerned = Blocks(ranges, "key").may_have(F.col("key"))
    whole = (F.array().cast(spans).alias("removed"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("kept"))
    schema = documents.select(*kept).withColumn("removed", whole[0]).withColumn("kept", whole[1]).schema

    def remove(batches):
        for batch in batches:
            ranges = batch.column("ranges")
            low, size = (ranges.flatten().field(i).to_numpy() for i in range(2))
            cuts = np.cumsum(pc.fill_null(pc.list_value_length(ranges), 0).to_numpy())[:-1]
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            removed, rest = zip(*map(_removal, (t or b"" for t in texts), np.split(low, cuts), np.split(size, cuts)))
            every = np.concatenate(removed).astype(np.int32)
            offsets = np.concatenate(([0], np.cumsum([len(spans) for spans in removed]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns),
                 pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([every[:, 0], every[:, 1]], ["start", "end"])),
                 pa.array(rest, pa.binary())], names=[*columns, "removed", "kept"])

    cut = keyed.where(concerned).join(ranges, "key", "left").select(*kept, "ranges").mapInArrow(remove, schema)
    return keyed.where(~concerned).select(*kept, *whole).unionByName(cut)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it repeats elsewhere, and a digest of the rest."""
    size = F.aggregate("removed", F.lit(0), lambda total, span: total + span["end"] - span["start"])
    return remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), size.cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
