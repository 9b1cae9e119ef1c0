"""Runs of words and Lyndon lengths against their definitions, on small made-up texts."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tidemark.llm.runs import find_runs, lyndon_lengths, repetition_digest, runs_of


def lyndon_by_definition(word):
    """The distance to the next smaller suffix, the end of the text being the smallest."""
    suffixes = [word[i:] for i in range(len(word) + 1)]
    return [next(j for j in range(i + 1, len(word) + 1) if suffixes[j] < suffixes[i]) - i for i in range(len(word))]


def runs_by_definition(word, least, times):
    found = set()
    for start in range(len(word)):
        for end in range(start + least, len(word) + 1):
            period = next(p for p in range(1, end - start + 1) if all(word[i] == word[i + p] for i in range(start, end - p)))
            longer = (start > 0 and word[start - 1] == word[start - 1 + period]) or (end < len(word) and word[end] == word[end - period])
            if end - start >= times * period and not longer:
                found.add((start, end - start, period))
    return found


def words_with_copies(rng):
    word = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randint(0, 30))]
    if len(word) > 3 and rng.random() < 0.6:
        period, at = rng.randint(1, 6), rng.randrange(len(word))
        word = word[:at] + (word[at:at + period] * 12)[:30 - at] + [9] * rng.randint(0, 1)
    return word


def test_lyndon_lengths_and_runs_follow_their_definitions():
    rng = random.Random(1)
    seen = Counter()
    for _ in range(400):
        word = words_with_copies(rng)
        assert lyndon_lengths(word) == lyndon_by_definition(word)
        expected = runs_by_definition(word, 6, 3)
        assert runs_of(np.array(word, np.int64), 6, 3) == expected
        seen[len(expected)] += 1
    assert seen[1] > 50 and seen[2] > 3


def test_texts_are_collapsed_to_first_periods(spark):
    rng = random.Random(2)
    odd = [None, "", " \n\t", "one", "a " * 23, "a\x0b" * 24, "x" * 5000, "a b c\n" * 2000, " ".join(map(str, range(3000)))]
    texts = odd + [" ".join(f"w{c}é" for c in words_with_copies(rng) * rng.randint(1, 3)) for _ in range(150)]
    table = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "doc_id long, text string, runs long").repartition(7)
    rows = {r.doc_id: r for r in find_runs(table).collect()}
    digests = {r.doc_id: r for r in repetition_digest(find_runs(table)).collect()}
    assert len(rows) == len(texts)
    found = 0
    for i, text in enumerate(texts):
        words = (text or "").replace("\x0b", " ").split()
        runs = {(0, 6000, 3)} if i == 7 else set() if i == 8 else runs_by_definition(words, 24, 3)
        assert {(r.start, r.length, r.period) for r in rows[i].runs} == runs
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert rows[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
        top = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        assert (digests[i].n_runs, digests[i].start, digests[i].length, digests[i].period) == (len(runs), *top)
        found += len(runs)
    assert found > 30 and find_runs(table.limit(0)).count() == 0


def test_two_periods_are_refused(spark):
    with pytest.raises(ValueError):
        find_runs(spark.createDataFrame([("a",)], "text string"), 10, 2)
