"""Benchmark passages in training documents, found through spaced seeds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bloom import Blocks, in_blocks
from tidemark.llm.hashing import Words, find_words, ngram_keys
from tidemark.llm.tables import map_texts, read_table, written

#: Equal words that make a passage of a longer item.
LEAST = 12
#: Words that the seeds of an item look at, from their first one. Every stretch of 12 or more equal
#: words with up to a quarter of others among them holds one of these, wherever the others stand.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 4, 8, 9, 10), (0, 1, 3, 6, 9, 10), (0, 1, 2, 3, 4, 5),
         (0, 2, 3, 5, 6, 7), (0, 1, 2, 3, 6, 8), (0, 2, 3, 4, 5, 6), (0, 1, 2, 4, 7, 8))
#: The same for items of 5 to 15 words, of which three quarters are fewer than 12 or just as many.
SHORT_MASKS = ((0, 1, 2, 4), (0, 1, 2, 3), (0, 1, 3, 4), (0, 2, 3, 4), (0, 1, 2, 5))
SHORTEST, LONG = 5, 16


def _seeds(words: Words, long: bool = True, short: bool = True,
           blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start words and keys of seeds, by the masks for ``long`` and for ``short`` items.

    With ``blocks``, only seeds that this filter may have: each mask is looked up on its own, so the
    seeds of a text, of which there are several for each word, are never held all at once."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for i, mask in enumerate(MASKS * long + SHORT_MASKS * short):
        at, key = ngram_keys(words, mask[-1] + 1, mask)
        found.append(_listed(at, key ^ np.uint64((len(mask) << 8) + i % len(MASKS)), blocks))
    return _joined(found)


def _whole_lines(words: Words, within: bool, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start words and keys of lines of fewer than ``SHORTEST`` words, or without ``within`` of texts that have no more words."""
    line = np.searchsorted(np.flatnonzero(words.data == 10), words.start) if within else words.text
    begin = np.flatnonzero(np.diff(line, prepend=-1))
    size = np.diff(np.append(begin, len(line)))
    found = []
    for n in range(1, SHORTEST):
        at, key = ngram_keys(words, n, at=begin[size == n])
        found.append(_listed(at, key ^ np.uint64(n << 16), blocks))
    return _joined(found)


def _listed(at: np.ndarray, key: np.ndarray, blocks: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    if blocks is None:
        return at, key
    listed = in_blocks(blocks, key)
    return at[listed], key[listed]


def _joined(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    at, key = zip(*found)
    return np.concatenate(at), np.concatenate(key)


def _item_seeds(texts: list[bytes]) -> dict[str, list]:
    """The seeds of items, each by the masks for its length."""
    words = find_words(texts, fold=True)
    length = np.bincount(words.text, minlength=len(texts))
    seeds = [_whole_lines(words, within=False)]
    for long in (True, False):
        at, key = _seeds(words, long, not long)
        n = length[words.text[at]]
        kept = (n >= SHORTEST) & ((n >= LONG) == long)
        seeds.append((at[kept], key[kept]))
    return _lists(words, len(texts), *_joined(seeds)) | {"n_words": length.astype(np.int32)}


def _lists(words: Words, texts: int, at: np.ndarray, key: np.ndarray) -> dict[str, list]:
    """The seeds as one list for each text, with start words counted from its first one."""
    text = words.text[at]
    order = np.argsort(text, kind="stable")
    cuts = np.searchsorted(text[order], np.arange(1, texts))
    place = at - np.searchsorted(words.text, text)
    return {"keys": np.split(key[order].view(np.int64), cuts), "at": np.split(place[order].astype(np.int32), cuts)}


def best_overlap(text: np.ndarray, item: np.ndarray, shift: int, needed: int = LEAST) -> tuple[int, int, int]:
    """Best aligned stretch of an item in a text: equal words, first word in the text, length.

    Each equal word counts 1 and each other word -3, so a stretch bridges single substitutions
    and keeps at least three quarters of its words. If the best one has fewer equal words than
    ``needed``, the one with most equal words among all that keep three quarters is taken.
    """
    low, high = max(0, -shift), min(len(item), len(text) - shift)
    equal = text[low + shift:high + shift] == item[low:high]
    sums = np.concatenate(([0], np.cumsum(np.where(equal, 1, -3))))
    lowest = np.minimum.accumulate(sums)
    end = int(np.argmax(sums - lowest))
    start = int(np.argmax(sums[:end + 1] == lowest[end]))
    if equal[start:end].sum() < needed:
        counts = np.concatenate(([0], np.cumsum(equal)))
        starts = np.searchsorted(-lowest, -sums)
        end = int(np.argmax(counts - counts[starts]))
        start = int(starts[end])
        inside = np.flatnonzero(equal[start:end])
        if len(inside):
            start, end = start + int(inside[0]), start + int(inside[-1]) + 1
    return int(equal[start:end].sum()), low + shift + start, end - start


def find_overlaps(documents: DataFrame, benchmark: DataFrame, least: int = LEAST) -> DataFrame:
    """Documents that hold passages of a benchmark: one row per document and item.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Words
    are compared without regard to ASCII case and punctuation. An item of one to four words counts
    as found where a line of a document consists of them, as a few words stand in many texts by chance. A longer item counts as found if at
    least ``least`` of its words (three quarters of them, if that is fewer) stand in the document
    in order, with up to a quarter of other words in their places. Null and empty
    texts on either side are never found, and an empty table gives an empty one. Texts of any length are
    read whole. Repeated rows give repeated results. Returned are
    ``doc_id``, ``item_id``, ``n_equal`` words, and ``first_word`` and ``n_words`` of the stretch.

    A Bloom filter of bounded size over the seeds of the benchmark lets only possible hits of the
    documents into the exact join, and a second one only their texts into the verification.
    """
    documents = documents.select("doc_id", "text")
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    seeds = written(
        map_texts(items, ["item_id", F.col("text").alias("item"), "text"],
                  _item_seeds, "keys array<long>, at array<int>, n_words int", as_bytes=True)
        .select("item_id", "item", "n_words", F.explode(F.arrays_zip("keys", "at")).alias("seed"))
        .select("item_id", "item", F.col("n_words").alias("n_item"), F.xxhash64("item_id", "item").alias("item_key"),
                F.col("seed.keys").alias("key"), F.col("seed.at").alias("at")), "benchmark-seeds")
    blocks = documents.sparkSession.sparkContext.broadcast(Blocks(seeds, "key").to_numpy())

    lengths = seeds.agg(F.min("n_item").alias("least"), F.max("n_item").alias("most")).first()
    long, short = (lengths.most or 0) >= LONG, (lengths.least or LONG) < LONG
    tiny = (lengths.least or LONG) < SHORTEST

    def hits(texts: list[bytes]) -> dict[str, list]:
        words = find_words(texts, fold=True)
        found = [_seeds(words, long, short, blocks.value)]
        if tiny:
            found.append(_whole_lines(words, True, blocks.value))
        return _lists(words, len(texts), *_joined(found))

    text_key = F.xxhash64("text").alias("text_key")
    possible = (map_texts(documents, [text_key, "text"], hits, "keys array<long>, at array<int>", as_bytes=True)
                .where(F.size("keys") > 0).select("text_key", F.explode(F.arrays_zip("keys", "at")).alias("hit"))
                .select("text_key", F.col("hit.keys").alias("key"), F.col("hit.at").alias("found_at")))
    aligned = written(possible.join(seeds.select("key", "item_key", "at"), "key")
                      .select("text_key", "item_key", (F.col("found_at") - F.col("at")).alias("shift")).distinct()
                      .groupBy("text_key", "item_key").agg(F.collect_list("shift").alias("shifts")), "seed-hits")
    holding = Blocks(aligned.select("text_key").distinct(), "text_key")
    pairs = (documents.select("doc_id", "text", text_key).where(holding.may_have(F.col("text_key")))
             .join(aligned, "text_key")
             .join(seeds.dropDuplicates(["item_key"]).select("item_key", "item_id", "item"), "item_key")
             .select("doc_id", "item_id", "text", "item", "shifts"))

    def verify(batches):
        for batch in batches:
            best = []
            for text, item, shifts in zip(*(batch.column(c).to_pylist() for c in ("text", "item", "shifts"))):
                text, item = (find_words([t.encode()], fold=True).key for t in (text, item))
                needed = min(least, -(-3 * len(item) // 4))
                n_equal, first, n_words = max(best_overlap(text, item, shift, needed) for shift in shifts)
                best.append((n_equal, first, n_words, n_equal >= needed))
            if best:
                numbers = [pa.array(values, pa.int32()) for values in list(zip(*best))[:3]]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), *numbers],
                                                 names=result.names).filter(pa.array([row[3] for row in best]))

    result = pairs.select("doc_id", "item_id").schema
    for name in ("n_equal", "first_word", "n_words"):
        result = result.add(name, "integer")
    return pairs.mapInArrow(verify, result)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def drop_contaminated(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    keyed = documents.withColumn("_text_key", F.xxhash64("text"))
    found = find_overlaps(keyed.select(F.col("_text_key").alias("doc_id"), "text"),
                          read_table(spark, data_dir, "benchmark")).select(F.col("doc_id").alias("_text_key")).distinct()
    return keyed.join(found, "_text_key", "left_anti").select(*documents.columns)
