"""Classes of near-duplicate documents, found through ProbMinHash signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bloom import Blocks
from tidemark.llm.components import components
from tidemark.llm.hashing import find_words, mix, ngram_keys
from tidemark.llm.tables import map_texts, read_table, written

WORDS = 5
LIKE = 0.8
#: Two texts of similarity 0.8 share no band in about one of 6,000 cases, of 0.9 in none of 10^11.
BANDS, ROWS = 48, 8
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different five-word shingles of each text: text, key and number of occurrences.

    A text of one to four words has one shingle of all its words.
    """
    words = find_words(texts)
    at, key = ngram_keys(words, WORDS)
    owner = words.text[at]
    length = np.bincount(words.text, minlength=len(texts))
    for size in range(1, WORDS):
        if (length == size).any():
            at, short = ngram_keys(words, size)
            own = length[words.text[at]] == size
            owner, key = np.concatenate((owner, words.text[at][own])), np.concatenate((key, short[own]))
    order = np.lexsort((key, owner))
    owner, key = owner[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return owner[first], key[first], np.diff(np.append(first, len(key)))


def signatures(owner: np.ndarray, key: np.ndarray, weight: np.ndarray, n: int, size: int) -> np.ndarray:
    """ProbMinHash signatures of ``n`` weighted sets: one row of ``size`` elements each.

    Each element arrives again and again, as a Poisson process whose rate is its weight, each
    time at a random place of the signature; a place keeps the element that came first. All
    randomness follows from the element, so two sets agree in a place with the probability
    Jaccard similarity of their weights. An element stops once it is later than every place.
    """
    best = np.full(n * size, np.uint64(0xFFFFFFFFFFFFFFFF))
    time = np.zeros(len(key))
    low = key & np.uint64(0xFFFFFFFF)
    arrived, drawn = 0, 1
    while len(key):
        number = np.arange(arrived + 1, arrived + drawn + 1, dtype=np.uint64)
        random = mix(key[:, None] + number * _STEP)
        wait = -np.log(((random >> np.uint64(16)) + np.uint64(1)) / float(1 << 48)) / weight[:, None]
        when = time[:, None] + np.cumsum(wait, axis=1)
        place = owner[:, None] * size + ((random & np.uint64(0xFFFF)) * np.uint64(size) >> np.uint64(16)).astype(np.int64)
        # The time as a positive float sorts like its bits; the element's low half follows it.
        coded = (when.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | low[:, None]
        np.minimum.at(best, place.ravel(), coded.ravel())
        latest = (best.reshape(n, size).max(axis=1) >> np.uint64(32)).astype(np.uint32)
        going = when[:, -1].astype(np.float32).view(np.uint32) <= latest[owner]
        time, owner, key, low, weight = when[going, -1], owner[going], key[going], low[going], weight[going]
        arrived += drawn
        drawn = min(2 * drawn, max(1, 4_000_000 // max(1, len(key))))
    return (best & np.uint64(0xFFFFFFFF)).reshape(n, size)


def band_keys(texts: list[bytes]) -> dict[str, list]:
    """One key for each band of each text's signature; none for texts without words.

    In the signature all different shingles weigh the same, as they do in the similarity of the
    sets. Texts that repeat shingles have a second one, in which those weigh more.
    """
    owner, key, count = shingles(texts)
    repeating = np.unique(owner[count > 1])
    again = np.isin(owner, repeating)
    n = len(texts) + len(repeating)
    signed = signatures(np.concatenate((owner, len(texts) + np.searchsorted(repeating, owner[again]))),
                        np.concatenate((key, key[again])), np.concatenate((np.ones(len(key)), 1 + np.log2(count[again]))),
                        n, BANDS * ROWS).reshape(n, BANDS, ROWS)
    bands = np.zeros((n, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        bands = mix(bands * _STEP + signed[:, :, row])
    bands = bands.view(np.int64)
    full = np.bincount(owner, minlength=len(texts)) > 0
    lists = [b if f else [] for b, f in zip(bands, full)]
    for text, weighted in zip(repeating, bands[len(texts):]):
        lists[text] = np.union1d(lists[text], weighted)
    return {"bands": lists}


def _shingle_sets(texts: list[bytes]) -> dict[str, list]:
    """The different shingles of each text, as sorted 32-bit numbers."""
    owner, key, _ = shingles(texts)
    cuts = np.searchsorted(owner, np.arange(1, len(texts)))
    return {"shingles": [np.unique((k >> np.uint64(32)).astype(np.uint32)).tobytes() for k in np.split(key, cuts)]}


def _alike(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs ``(a, b)`` whose sets have at least the given Jaccard similarity."""
    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(*(batch.column(c).to_pylist() for c in ("x", "y"))):
                x, y = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
                both = 0
                if min(len(x), len(y)) >= least * max(len(x), len(y)):
                    together = np.sort(np.concatenate((x, y)), kind="stable")
                    both = int((together[1:] == together[:-1]).sum())
                keep.append(both > 0 and both >= least * (len(x) + len(y) - both) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
              .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"))
    return joined.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def _rare_first(texts: DataFrame, least: float) -> DataFrame:
    """The rarest shingles of each text: so many that two texts that are alike share one of them.

    ``texts`` has ``node``, ``class`` and ``shingles``. Added are the ``size`` of the set, the
    ``place`` of each shingle from rare to common, and whether it is ``early``: among those that
    are enough for the smaller set of a pair. A shingle of one text alone leads to no other, so it
    takes its place among the first but is not returned.
    """
    def unpack(batches):
        for batch in batches:
            sets = [np.frombuffer(s, np.uint32) for s in batch.column("shingles").to_pylist()]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            numbers = np.concatenate(sets).view(np.int32) if sets else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("class"), pa.array(np.diff(ends)),
                                              pa.ListArray.from_arrays(ends, numbers)], names=["node", "class", "size", "shingles"])

    each = texts.select("node", "class", "shingles").mapInArrow(unpack, "node long, class long, size int, shingles array<int>").select(
        "node", "class", "size", F.explode("shingles").alias("shingle"))
    several = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ordered = each.join(several, "shingle").groupBy("node", "class", "size").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    placed = ordered.select("node", "class", "size", F.size("common").alias("several"), F.posexplode("common").alias("at", "one")).select(
        "node", "class", F.col("one.shingle").alias("shingle"), "size", (F.col("size") - F.col("several") + F.col("at")).alias("place"))
    return placed.where(F.col("place") <= F.col("size") - F.ceil(least * F.col("size") - 1e-6)).withColumn(
        "early", F.col("place") <= F.col("size") - F.ceil(2 * least / (1 + least) * F.col("size") - 1e-6))


def _possible_links(texts: DataFrame, least: float) -> DataFrame:
    """All pairs ``(a, b)`` of texts of different classes that can be alike, and some others.

    The first shingle that two texts share, from rare to common, shows how many they can share
    at most. Texts made from one template share its common shingles, but seldom the rare ones.
    """
    rare = written(_rare_first(texts, least), "rare-shingles")
    largest = (rare.groupBy("shingle", "class").agg(F.count("*").alias("n")).groupBy("shingle")
               .agg(F.max_by("class", F.struct("n", "class")).alias("largest"), F.count("*").alias("classes"))
               .where("classes > 1").drop("classes"))
    # Texts of the largest class at a shingle meet only those of other classes, so that a large
    # class is never paired with itself.
    met = written(rare.join(largest, "shingle").withColumn("large", F.col("class") == F.col("largest")).drop("largest"), "met-shingles")
    sides = lambda large, others: F.explode(F.when(F.col("large"), F.array(*map(F.lit, large))).otherwise(F.array(*map(F.lit, others))))
    smaller = met.where("early").select("shingle", sides([0], [1, 2]).alias("side"), F.struct("size", "node", "class", "place").alias("x"))
    larger = met.select("shingle", sides([1], [0, 2]).alias("side"), F.struct("size", "node", "class", "place").alias("y"))
    able = ((F.col("x.class") != F.col("y.class")) & (F.struct("x.size", "x.node") < F.struct("y.size", "y.node"))
            & (F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
               >= least / (1 + least) * (F.col("x.size") + F.col("y.size")) - 1e-6))
    return smaller.join(larger, ["shingle", "side"]).where(able).select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def find_classes(documents: DataFrame, least: float = LIKE) -> DataFrame:
    """One row per document with the class of near copies that it is in.

    ``documents`` has ``doc_id`` and ``text``. Two texts are near copies if the Jaccard
    similarity of their sets of five-word shingles is at least ``least``; a class is all that is
    linked by such pairs. Words are separated by ASCII white space. Equal texts are always in
    one class, the empty ones too; a null text is in a class of its own. Returned are ``doc_id``,
    ``class_id`` (the least ``doc_id`` of the class), ``row_key`` (a hash of id and text) and
    ``class_key`` (the row key of the document that stands for the class); rows that repeat
    exactly share their row key.

    Equal texts are merged first, so that each different text is compared once. Texts that
    share a band are then compared with one of them, never all with all. Where that leaves a
    band in several classes, a text of its smallest class is compared with the other classes,
    in turns, until a turn over all bands finds no link. Among the texts that are then still in
    bands of several classes, all pairs that can be alike are compared.
    """
    key, text_key = F.xxhash64("doc_id", "text"), F.when(F.col("text").isNull(), F.xxhash64("doc_id", F.lit(1))).otherwise(F.xxhash64("text"))
    documents = documents.select("doc_id", "text")
    signed = written(map_texts(documents, ["doc_id", key.alias("row_key"), text_key.alias("text_key"), "text"],
                               band_keys, "bands array<long>", as_bytes=True), "signatures")
    nodes = signed.groupBy("text_key").agg(F.min("row_key").alias("node"))
    banded = signed.join(nodes.select(F.col("node").alias("row_key")), "row_key", "left_semi").select(
        F.col("row_key").alias("node"), F.explode("bands").alias("band")).distinct()
    sizes = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = written(banded.join(sizes, "band"), "shared-bands")

    involved = written(shared.select("node").distinct(), "near-copy-texts")
    passing = Blocks(involved, "node")
    sets = written(
        map_texts(documents.select(key.alias("node"), "text").where(passing.may_have(F.col("node")))
                  .join(involved, "node", "left_semi").select("node", "text"), ["node", "text"],
                  _shingle_sets, "shingles binary", as_bytes=True).dropDuplicates(["node"]), "shingle-sets")

    # The text that all others of a group were made from has the commonest bands, so it is in
    # the largest groups; in each band the most central text stands for the others.
    central = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    heads = shared.join(central, "node").groupBy("band").agg(F.max_by("node", F.struct("weight", "node")).alias("head"))
    pairs = shared.join(heads, "band").where("node != head").select(F.least("node", "head").alias("a"), F.greatest("node", "head").alias("b"))
    links = written(_alike(pairs.distinct(), sets, least), "near-copy-links")
    found = components(links)
    turn = 0
    while True:
        turn += 1
        classed = shared.join(found, "node", "left").select("band", "node", F.coalesce("component", "node").alias("class"))
        mixed = classed.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
        rest = written(classed.join(mixed.select("band"), "band"), "mixed-bands")
        chance = F.xxhash64("node", "band", F.lit(turn))
        heads = (rest.groupBy("band", "class").agg(F.count("*").alias("n"), F.min(F.struct(chance, "node")).alias("one"))
                 .groupBy("band").agg(F.min(F.struct("n", "one", "class")).alias("head")))
        pairs = rest.join(heads, "band").where(F.col("class") != F.col("head.class")).select(
            F.least("node", "head.one.node").alias("a"), F.greatest("node", "head.one.node").alias("b"))
        new = written(_alike(pairs.distinct(), sets, least), "near-copy-links")
        if new.isEmpty():
            break
        links = links.union(new)
        found = components(links)
    unsettled = rest.select("node", "class").distinct()
    if not rest.isEmpty():
        new = written(_alike(_possible_links(unsettled.join(sets, "node"), least), sets, least), "near-copy-links")
        if not new.isEmpty():
            found = components(links.union(new))

    classes = (signed.select("doc_id", "row_key", "text_key").join(nodes, "text_key")
               .join(found, "node", "left").withColumn("class", F.coalesce("component", "node")))
    heads = classes.groupBy("class").agg(F.min_by(F.struct(F.col("doc_id").alias("class_id"), F.col("row_key").alias("class_key")),
                                                  F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("head"))
    return classes.join(heads, "class").select("doc_id", "head.class_id", "row_key", "head.class_key")


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document."""
    return find_classes(read_table(spark, data_dir, "documents")).select("doc_id", "class_id")


def drop_near_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies, with its own columns."""
    heads = find_classes(documents).where("row_key = class_key").groupBy(F.col("row_key").alias("_row_key")).count()
    keyed = documents.withColumn("_row_key", F.xxhash64("doc_id", "text")).join(heads, "_row_key")
    once = keyed.where("count = 1").select(*documents.columns)
    return once.unionByName(keyed.where("count > 1").dropDuplicates(["_row_key"]).select(*documents.columns))
