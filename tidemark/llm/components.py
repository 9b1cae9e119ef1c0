"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import written


def _hang(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang neighbours of each node on the smallest node around it.

    With ``larger_only`` the neighbours larger than the node move; otherwise the smaller ones
    and the node itself do.
    """
    if larger_only:
        links = links.union(links.select("b", "a")).toDF("a", "b")
    least = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = links.join(least, "a")
    if larger_only:
        moved = moved.where(F.col("b") > F.col("a")).select("b", "low")
    else:
        moved = moved.select("b", "low").union(least.select("a", "low"))
    return moved.toDF("a", "b").where(F.col("a") > F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with by any way.

    ``links`` has two ``long`` columns; only linked nodes are returned. Stars are alternately
    drawn together from the larger and the smaller neighbours until nothing moves, which
    takes a number of steps logarithmic in the longest chain. Every step is written to the
    checkpoint folder and moves links, never whole components.
    """
    first, second = links.columns
    links = links.where(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).distinct()
    state = None
    while True:
        links = written(_hang(_hang(links, True), False), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    tops = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops)
