"""Judging page addresses by host and path rules and by a list of known addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.bloom import Blocks


def address(url: Column) -> tuple[Column, Column]:
    """Host in small ASCII letters, and path; both empty where there is no ``://``."""
    at = F.instr(url, "://")
    parts = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(parts, "^([^/?#]*)([^?#]*)", 1)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(parts, "^([^/?#]*)([^?#]*)", 2))


def canonical(host: Column, path: Column) -> Column:
    """One form for the addresses of a page: no scheme, ``www.``, port, closing slash, query or fragment."""
    return F.concat(F.regexp_replace(host, r"^www\.|:[0-9]*$", ""), F.regexp_replace(path, "/+$", ""))


def _page_key(host: Column, path: Column) -> Column:
    return F.xxhash64(F.lit("page"), canonical(host, path))


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decided and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its host and
    all hosts below it, where the path starts with the rule's; of several the longest counts.
    Where none fits, pages whose canonical address is in the column ``url`` of ``listed`` are
    blocked, and all others allowed. Null addresses have an empty host and path. Repeated rows
    are judged alike and all kept. Columns of the input with the names above are replaced.

    Rules and listed addresses go into one blocked Bloom filter. A page is looked up under its
    canonical address and under each ending of its host with each beginning of its path, as far
    as rules have them. Only possible hits reach the exact hash join, which removes the
    false ones; pages without any never leave their task.
    """
    rules = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        "host", "path", "verdict", F.size(F.split("host", r"\.")).alias("labels"), _slashes(F.col("path")).alias("slashes"))
    folder = F.regexp_extract("path", "^(?s:.*/)?", 0)
    host, path = address(F.col("url"))
    entries = rules.select(F.xxhash64("host", folder).alias("key"), F.concat("host", "path").alias("rule"),
                           F.col("path").alias("start"), "verdict").unionByName(
        listed.where(F.col("url").isNotNull()).select(_page_key(host, path).alias("key")).distinct().select(
            "key", F.lit(None).cast("string").alias("rule"), F.lit("").alias("start"), F.lit("block").alias("verdict")))
    known = Blocks(entries, "key")
    most = rules.agg(F.max("labels"), F.max("slashes")).first()
    labels, slashes = most[0] or 0, most[1] or 0

    host, path = address(F.col(f"`{url}`"))
    kept = [c for c in pages.columns if c not in {"host", "path", "rule", "verdict"}]
    located = pages.withColumn("_host", host).withColumn("_path", path)
    keys = [_page_key(F.col("_host"), F.col("_path"))]
    has = F.size(F.split("_host", r"\."))
    for n in range(1, labels + 1):
        ending = F.substring_index("_host", ".", -n)
        for k in range(slashes + 1):
            start = F.lit("") if k == 0 else F.concat(F.substring_index("_path", "/", k), F.lit("/"))
            keys.append(F.when((has >= n) & (_slashes(F.col("_path")) >= k), F.xxhash64(ending, start)))
    located = located.withColumn("_keys", F.array_compact(F.array(*(F.when(known.may_have(key), key) for key in keys))))
    columns = [F.col(f"`{c}`") for c in kept]

    clear = located.where(F.size("_keys") == 0).select(
        *columns, F.col("_host").alias("host"), F.col("_path").alias("path"),
        F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    # The row number only holds a page's candidates together behind the join.
    looked_up = (located.where(F.size("_keys") > 0).withColumn("_row", F.monotonically_increasing_id())
                 .withColumn("_key", F.explode("_keys")).drop("_keys"))
    fits = (F.col("_key") == F.col("key")) & F.col("_path").startswith(F.col("start"))
    best = F.max(F.struct(F.coalesce(F.length("rule"), F.lit(-1)), F.col("verdict").isNotNull(), "verdict", "rule")).alias("_best")
    hit = looked_up.join(entries, fits, "left").groupBy("_row", "_host", "_path", *columns).agg(best).select(
        *columns, F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit("allow")).alias("verdict"))
    return clear.unionByName(hit)
