"""Word counts over ``text_lines`` (``line_id``, ``line``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.text import count_words, line_words, nonempty, tokenize as tokenize_lines
from tidemark.sources.lines import read_table


def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token of every line with its 1-based position."""
    return tokenize_lines(read_table(spark, base_dir, "text_lines"))


def filter_nonempty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens with at least one character; positions keep the tokenizer's numbering."""
    return nonempty(tokenize(spark, base_dir))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every token over all lines, the empty token included."""
    return count_words(line_words(read_table(spark, base_dir, "text_lines"), "line", keep_empty=True))


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final state of the running count of non-empty tokens (equal to the batch count)."""
    return count_words(line_words(read_table(spark, base_dir, "text_lines"), "line", keep_empty=False))


TOKENS_SQL = r"""
SELECT line_id, CAST(pos AS INTEGER) AS pos, token FROM (
  SELECT line_id, generate_subscripts(parts, 1) AS pos, unnest(parts) AS token FROM (
    SELECT line_id,
           CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS parts
    FROM text_lines))
"""

WORD_COUNT_SQL = "SELECT token AS word, count(*) AS cnt FROM (" + TOKENS_SQL + ") GROUP BY token"

NONEMPTY_TOKENS_SQL = "SELECT * FROM (" + TOKENS_SQL + ") WHERE length(token) > 0"

RUNNING_WORD_COUNT_SQL = ("SELECT token AS word, count(*) AS cnt FROM (" + TOKENS_SQL
                          + ") WHERE length(token) > 0 GROUP BY token")
