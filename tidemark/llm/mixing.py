"""Mixing sources of a corpus to target weights within a token budget."""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, written

PER_BUCKET = 5000


def mixing_exponent(sources: DataFrame, budget: float, max_repeats: float, entropy: float) -> float:
    """The least exponent from 0 to 1 that keeps both limits, found by bisection.

    ``sources`` has ``tokens`` and ``share`` of each source. Weights are the shares raised to the
    exponent: 1 keeps the shares, 0 makes all sources equal. How often a small source repeats,
    and the entropy of the weights in nats, only fall as the exponent grows. If the shares
    themselves break a limit, the exponent is 1.
    """
    def keeps(exponent: float) -> bool:
        weight = F.pow("share", F.lit(exponent))
        total, logs, most = sources.agg(F.sum(weight), F.sum(weight * F.log("share")), F.max(weight / F.col("tokens"))).first()
        return most / total * budget <= max_repeats and log(total) - exponent * logs / total <= entropy

    low, high = 0.0, 1.0
    for _ in range(16):
        middle = (low + high) / 2
        low, high = (low, middle) if keeps(middle) else (middle, high)
    return high


def mix_sources(documents: DataFrame, budget: int | None = None, max_repeats: float = 4.0,
                evenness: float = 0.95, blocks: int = 256) -> DataFrame:
    """Copies of ``documents`` that make up a training stream of about ``budget`` tokens.

    ``documents`` has ``text``, ``source`` and any other columns. Tokens are counted as words. By
    default the budget is the number of tokens there are, and it is never more than
    ``max_repeats`` times that. Weights of sources come from their shares by temperature (see
    ``mixing_exponent``), which evens them out until their entropy is ``evenness`` of what equal
    sources have, or until a source would repeat more than ``max_repeats`` times. Sources are
    repeated or cut to their weights. Added are ``n_tokens``, ``epoch`` (which copy of the
    document this is, from 0), ``block`` (part of the stream, 0 to ``blocks`` - 1) and ``place``
    (a random number that orders a block); columns of these names are replaced.

    Each source is dealt into buckets of about ``PER_BUCKET`` documents. Every bucket is permuted
    and gives its part of the budget, spread evenly over the blocks, so that every block holds
    the sources in their weights, copies of a document lie far apart, and no task orders a
    whole source. The budget is met to within a document for each bucket.

    A null source is a source like others. Null texts, empty texts and texts of blanks have no
    tokens and are not drawn. Rows that repeat count each.
    """
    added = ("n_tokens", "epoch", "block", "place")
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in added]
    counted = documents.select(*kept, F.regexp_count("text", F.lit(r"\S+")).cast("long").alias("n_tokens")).where("n_tokens > 0")
    sources = written(counted.groupBy(F.col("source").alias("_source")).agg(
        F.sum("n_tokens").alias("tokens"), F.ceil(F.count("*") / PER_BUCKET).alias("_buckets")), "sources")
    total, n = sources.agg(F.sum("tokens"), F.count("*")).first()
    total = total or 1
    budget = min(budget or total, max_repeats * total)
    sources = sources.withColumn("share", F.col("tokens") / total)
    weight = F.pow("share", F.lit(mixing_exponent(sources, budget, max_repeats, evenness * log(n)) if n > 1 else 1.0))
    weights = sources.agg(F.sum(weight)).first()[0] or 1.0
    sources = sources.select("_source", "_buckets", (weight / weights * budget / F.col("tokens")).alias("_repeats"))

    bucket = Window.partitionBy("_source", "_bucket")
    before = F.sum("n_tokens").over(bucket.orderBy("_random").rowsBetween(Window.unboundedPreceding, -1))
    drawn = (counted.join(sources, F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("_random", F.xxhash64(*kept))
             .withColumn("_bucket", F.pmod("_random", "_buckets"))
             .withColumn("_at", F.coalesce(before, F.lit(0)) / F.sum("n_tokens").over(bucket))
             .withColumn("_copies", F.ceil(F.col("_repeats") - F.col("_at")).cast("int"))
             .where("_copies > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1))))
    stream = F.floor((F.col("epoch") + F.col("_at")) / F.col("_repeats") * blocks)
    return drawn.select(*kept, "n_tokens", "epoch", F.least(stream, F.lit(blocks - 1)).cast("int").alias("block"),
                        F.xxhash64("_random", "epoch").alias("place"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training stream over all documents, as ids in their blocks and places."""
    return mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source", "text")).drop("text")


def mix_corpus(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The training stream over the given documents, with their texts."""
    return mix_sources(documents)
