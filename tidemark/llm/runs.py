"""Stretches of words that repeat with a short period, found through Lyndon words."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import find_words, ngram_keys
from tidemark.llm.tables import map_texts

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_ARROW_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def lyndon_lengths(letters: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    This is the grouping phase of Baier's suffix sorter. Places that start with the same letter
    form a group. From the greatest group down, each place of the group extends the nearest
    lower place before it: the word of that place grows by the word of the group, and it moves
    to a new group right above its old one. The word that a place has when its own group is
    taken is the Lyndon word.
    """
    n = len(letters)
    alphabet = sorted(set(letters))
    first = {letter: group for group, letter in enumerate(alphabet)}
    group = [first[letter] for letter in letters]
    members: list[list[int]] = [[] for _ in alphabet]
    for at, own in enumerate(group):
        members[own].append(at)
    length = [1] * len(alphabet)
    below, above = list(range(-1, len(alphabet) - 1)), list(range(1, len(alphabet) + 1))
    above[-1:] = [-1]
    # Places whose group is still to come, as a linked list; place n stands for the end.
    left, right = list(range(-1, n)), list(range(1, n + 2))
    found = [0] * n
    now = len(alphabet) - 1
    while now >= 0:
        size = length[now]
        before = []
        for at in members[now]:
            if group[at] == now:
                found[at] = size
                previous, following = left[at], right[at]
                left[following] = previous
                if previous >= 0:
                    right[previous] = following
                    before.append(previous)
        moving: dict[tuple[int, int], list[int]] = {}
        for place, times in groupby(before):
            moving.setdefault((sum(1 for _ in times), group[place]), []).append(place)
        for times, old in sorted(moving, reverse=True):
            new, over = len(length), above[old]
            places = moving[times, old]
            members.append(places)
            length.append(length[old] + times * size)
            below.append(old)
            above.append(over)
            above[old], below[over] = new, new
            for place in places:
                group[place] = new
        now = below[now]
    return found


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements two arrays share from their start."""
    end, step = min(len(a), len(b)), 64
    at = 0
    while at < end:
        differ = np.flatnonzero(a[at:min(at + step, end)] != b[at:min(at + step, end)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return end


def runs_of(letters: np.ndarray, least: int, times: int) -> set[tuple[int, int, int]]:
    """All runs as start, length and period.

    A run of three or more periods holds two neighbouring copies of a Lyndon word as long as its
    period: the longest Lyndon words there, under the order of the letters or under its reverse.
    Each such word is extended to both sides as far as the text agrees with itself one period on.
    """
    found = set()
    for order in (letters, -letters):
        word = np.array(lyndon_lengths(order.tolist()), np.int64)
        at = np.flatnonzero(np.arange(len(word)) + 2 * word <= len(word))
        at = at[(word[at + word[at]] == word[at]) & (letters[at] == letters[at + word[at]])]
        reached: dict[int, int] = {}
        for start, period in zip(at.tolist(), word[at].tolist()):
            if start + 2 * period <= reached.get(period, 0):
                continue
            back = _common(letters[:start][::-1], letters[:start + period][::-1])
            end = start + period + _common(letters[start:], letters[start + period:])
            reached[period] = end
            length = end - start + back
            if length >= max(least, times * period):
                found.add((start - back, length, period))
    return found


def _stretches(texts: list[bytes], window: int) -> Iterator[tuple[int, int, int]]:
    """Text, first word and end of all stretches covered by word windows that the same text has twice."""
    words = find_words(texts)
    at, key = ngram_keys(words, window)
    order = np.lexsort((key, words.text[at]))
    same = (key[order][1:] == key[order][:-1]) & (words.text[at][order][1:] == words.text[at][order][:-1])
    starts = np.sort(at[order[np.append(same, False) | np.append(False, same)]]) if len(at) else at
    if not len(starts):
        return
    offset = np.searchsorted(words.text, np.arange(len(texts)))
    cut = np.flatnonzero((np.diff(starts) > window) | (np.diff(words.text[starts]) > 0))
    for low, high in zip(starts[np.append(0, cut + 1)].tolist(), starts[np.append(cut, len(starts) - 1)].tolist()):
        text = int(words.text[low])
        yield text, low - int(offset[text]), high + window - int(offset[text])


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that only repeat a run's first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def find_runs(documents: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """``documents`` with ``runs`` and ``collapsed``, the text without what the runs repeat.

    ``documents`` has ``text`` and any other columns; those called ``runs`` or ``collapsed`` are
    replaced. A run is a stretch of words in which words ``period`` apart are equal. It has at
    least ``least`` words and ``times`` periods (three or more), and its neighbours do not go on
    with the period. Words are separated by ASCII white space and numbered from 0; runs are in
    order of start and period, and may overlap. Of each run ``collapsed`` keeps the first period;
    its words are joined by single blanks. Null, empty and blank texts have no runs and an empty
    ``collapsed``. Each row is judged on its own, so repeated rows get equal results and an empty
    table gives an empty one. Memory grows with the longest text.

    A run's first ``least - least / times`` words stand again one period later, so only
    stretches of a text that it has twice are searched.
    """
    if times < 3:
        raise ValueError("runs of fewer than three periods are not supported")
    window = ceil(least * (times - 1) / times)

    def search(texts: list[bytes]) -> dict[str, pa.Array]:
        runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        words = {}
        for text, first, end in _stretches(texts, window):
            if text not in words:
                words[text] = texts[text].split()
            numbers: dict[bytes, int] = {}
            letters = np.array([numbers.setdefault(w, len(numbers)) for w in words[text][first:end]], np.int64)
            runs[text] += [(first + start, length, period) for start, length, period in runs_of(letters, least, times)]
        for found in runs:
            found.sort(key=lambda run: (run[0], run[2]))
        collapsed = [collapse(words[i], found) if found else texts[i].split() for i, found in enumerate(runs)]
        return {"runs": pa.array([[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs], _ARROW_RUNS),
                "collapsed": pa.array([b" ".join(kept).decode() for kept in collapsed], pa.string())}

    others = [F.col(f"`{c}`") for c in documents.columns if c not in {"runs", "collapsed", "_text"}]
    return map_texts(documents, [*others, F.col("text").alias("_text")], search, f"runs {RUNS}, collapsed string", as_bytes=True)


def longest_repetition(runs):
    """The run with most periods; of several the first one, then the one with the shorter period."""
    def compare(a, b):
        more = b["length"] * a["period"] - a["length"] * b["period"]
        return F.when(more != 0, F.signum(more)).otherwise(F.signum(F.when(a["start"] != b["start"], a["start"] - b["start"])
                                                                     .otherwise(a["period"] - b["period"]))).cast("int")
    return F.get(F.array_sort(runs, compare), F.lit(0))


def repetition_digest(found: DataFrame) -> DataFrame:
    """``doc_id``, the number of runs, the most repetitive one, and hashes of all runs and of the collapsed text."""
    top = F.col("top")
    one = lambda run: F.concat_ws(",", *(run[part].cast("string") for part in ("start", "length", "period")))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(one(run), F.lit("\n"))), "")
    return found.withColumn("top", longest_repetition(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), top["start"].alias("start"), top["length"].alias("length"),
        top["period"].alias("period"), F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
