"""Tokens and word counts.

Tokens follow the JVM's ``String.split(" ")``: every single blank (U+0020) separates,
two blanks give an empty token between them, a leading blank gives a leading empty
token, and trailing empty tokens are dropped. So an empty line yields one empty
token and a line of only blanks yields none. Tabs, U+3000 and other white space are
ordinary characters. Case, punctuation and Unicode form are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_tokens(line: Column) -> Column:
    """Array of tokens of a line, as described in the module docstring."""
    stripped = F.regexp_replace(line, r" +\z", "")
    return F.when((stripped == "") & (line != ""), F.array().cast("array<string>")) \
        .otherwise(F.split(stripped, " ", -1))


def tokenize(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """One row per token: ``id_col``, ``pos`` (1-based) and ``token``."""
    exploded = lines.select(id_col, F.posexplode(split_tokens(F.col(line_col))).alias("_p", "token"))
    return exploded.select(id_col, (F.col("_p") + 1).cast("int").alias("pos"), "token")


def nonempty(tokens: DataFrame) -> DataFrame:
    """Drop empty tokens, keeping positions as they were."""
    return tokens.where(F.length("token") > 0)


def count_words(tokens: DataFrame) -> DataFrame:
    """``word``, ``cnt`` per distinct token (map-side partial counts absorb hot words)."""
    return tokens.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


def line_words(lines: DataFrame, line_col: str, keep_empty: bool) -> DataFrame:
    """Tokens of raw lines without ids, for counting."""
    words = lines.select(F.explode(split_tokens(F.col(line_col))).alias("token"))
    return words if keep_empty else words.where(F.length("token") > 0)
