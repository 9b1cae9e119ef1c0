"""Quality rules on how much of a text repeats within itself."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.hashing import find_words, mix, ngram_keys
from tidemark.llm.tables import map_texts, read_table

#: Largest share of a text's word characters that may lie in repeated windows of so many words.
MAX_REPEATED = {5: 0.30, 7: 0.27, 10: 0.25}
MAX_LINE_CHARS = 0.30
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _seen(text: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it come again in the same text, and did it come before?"""
    own = mix(key + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    equal = own[order][1:] == own[order][:-1]
    again, before = np.zeros(len(key), bool), np.zeros(len(key), bool)
    before[order[1:]] = equal
    again[order[1:]] |= equal
    again[order[:-1]] |= equal
    return again, before


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Counts of words, symbols and repeated parts for each UTF-8 text."""
    words, n = find_words(texts), len(texts)
    per_text = lambda text, weight=None: np.bincount(text, weight, n).astype(np.int64)
    points = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
    chars = points[words.end] - points[words.start]
    symbols = np.concatenate(([0], np.cumsum(_SYMBOL[words.data])))
    ends = words.bounds[1:] - 1
    out = {"n_words": per_text(words.text), "word_chars": per_text(words.text, chars),
           "n_symbols": symbols[ends] - symbols[words.bounds[:-1]]}

    breaks = np.flatnonzero(words.data == 0x0A)
    start, end = np.concatenate(([0], breaks + 1)), np.concatenate((breaks, [len(words.data)]))
    first, last = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    full = last > first
    start, end, first, last = start[full], end[full], first[full], last[full]
    text = np.searchsorted(words.bounds, start, "right") - 1
    _, before = _seen(text, words.hashes(start, end))
    total = np.concatenate(([0], np.cumsum(chars)))
    out["n_dup_lines"] = per_text(text[before])
    out["dup_line_chars"] = per_text(text[before], (total[last] - total[first])[before])

    at = None
    for size in sorted(MAX_REPEATED):
        # A window can only repeat where the shorter window at its start does.
        at, key = ngram_keys(words, size, at=at)
        again, _ = _seen(words.text[at], key)
        at = at[again]
        change = np.bincount(at, minlength=len(chars) + 1) - np.bincount(at + size, minlength=len(chars) + 1)
        inside = np.cumsum(change)[:len(chars)] > 0
        out[f"repeat{size}_chars"] = per_text(words.text[inside], chars[inside])
        if size == 5:
            out["n_repeat_words"] = per_text(words.text[inside])
    return out


def judge_repetition(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with measures of repetition and the verdict ``kept``.

    Words are runs of characters other than ASCII white space. A text is rejected if it has
    fewer than 10 words, if over 20% of its words lie in five-word windows that come again in
    the text (``base_failed`` for these two), if repeated lines hold over 30% of its word
    characters, or if repeated windows of 5, 7 or 10 words hold more than ``MAX_REPEATED``.
    Null and empty texts have no words and are rejected. Rows are judged one by one, so
    repeated rows get equal results; all input columns are returned, and measures replace
    columns of the same names.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars",
             *(f"repeat{n}_chars" for n in sorted(MAX_REPEATED))]
    others = [F.col(f"`{c}`") for c in documents.columns if c not in {*added, "base_failed", "kept", "_text"}]
    measured = map_texts(documents, [*others, F.col(text).alias("_text")], measure,
                         ", ".join(f"{c} long" for c in added), as_bytes=True)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    fine = F.col("dup_line_chars") <= MAX_LINE_CHARS * F.col("word_chars")
    for n, share in MAX_REPEATED.items():
        fine &= F.col(f"repeat{n}_chars") <= share * F.col("word_chars")
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & fine)


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdicts for every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_repetition(documents).drop("text")


def drop_repetitive(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the rules, with their own columns."""
    return judge_repetition(documents).where("kept").select(*documents.columns)
