"""Toxicity scores from a weighted lexicon that is learnt from labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from math import exp, log, log1p

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import map_texts, read_table, written

#: Letters of other alphabets that look like a Latin letter.
LOOK_ALIKES = {"а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o",
               "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k",
               "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x"}
#: Digits and signs that stand in for letters.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
STEMS = range(4, 9)


def _letter(char: str) -> str:
    """A character below U+0530 as a small letter, or a blank if it is no letter. Accents stay."""
    low = char.lower()[:1]
    low = LOOK_ALIKES.get(low) or STAND_INS.get(low) or low
    return low if low.isalnum() else " "


_FOLD = {code: _letter(chr(code)) for code in range(0x530)}


def fold(text: str) -> str:
    """Text in small letters, with a blank before each word and after the last."""
    return f" {' '.join(text.translate(_FOLD).split())} "


def _count(labelled: DataFrame, terms_of: Callable[[str], set[str]]) -> DataFrame:
    """Toxic and other texts per term, counted within a task before anything is shuffled."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(*(batch.column(name).to_pylist() for name in ("text", "toxic"))):
                counts[int(toxic)].update(terms_of(text))
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([counts[label][term] for term in terms], pa.int64()) for label in (1, 0))],
            names=["term", "toxic", "other"])

    counted = labelled.select("text", "toxic").mapInArrow(tally, "term string, toxic long, other long")
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def stems(text: str) -> set[str]:
    """Beginnings of the words of a text, and its words with a blank at the end."""
    words = set(fold(text).split())
    return {f" {w[:n]}" for w in words for n in STEMS if len(w) >= n} | {f" {w} " for w in words if len(w) > 2}


class Lexicon:
    """Weights of terms and the phrases in which they are harmless, matched in one pass."""

    def __init__(self, weights: dict[str, float], exceptions: list[str]):
        self.weights, self.exceptions = weights, exceptions
        self._machine = None

    def __reduce__(self):
        return Lexicon, (self.weights, self.exceptions)

    def hits(self, folded: str) -> dict[int, float]:
        """Position of each word that a term matches, with the largest weight there."""
        if not self.weights:
            return {}
        if self._machine is None:
            self._machine = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self._machine.add_word(term, (len(term), weight))
            for phrase in self.exceptions:
                self._machine.add_word(phrase, (len(phrase), None))
            self._machine.make_automaton()
        found, harmless = {}, []
        for end, (length, weight) in self._machine.iter(folded):
            start = end - length + 1
            if weight is None:
                harmless.append((start, end))
            else:
                found[start] = max(weight, found.get(start, 0.0))
        if not harmless:
            return found
        # Both are walked in order; ``covered`` is how far the phrases that began so far reach.
        kept, phrases, covered = {}, sorted(harmless, reverse=True), 0
        for start in sorted(found):
            while phrases and phrases[-1][0] <= start:
                covered = max(covered, phrases.pop()[1])
            if start >= covered:
                kept[start] = found[start]
        return kept

    def density(self, text: str) -> float:
        """Logarithm of the weight found per thousand words."""
        folded = fold(text)
        return log1p(1000 * sum(self.hits(folded).values()) / max(1, folded.count(" ") - 1))

    def phrases(self, text: str) -> set[str]:
        """Each matched word with the word before it, and with the word after it."""
        folded, found = fold(text), set()
        for start in self.hits(folded):
            end = folded.index(" ", start + 1)
            before = folded.rfind(" ", 0, start) if start else -1
            after = folded.find(" ", end + 1)
            if before >= 0:
                found.add(folded[before:end + 1])
            if after > 0:
                found.add(folded[start:after + 1])
        return found


def learn_lexicon(labelled: DataFrame, support: int = 4) -> Lexicon:
    """Terms that mark toxic texts, weighted by their log odds.

    The driver gets all of them, so ``labelled`` has to be a sample of bounded size. It has ``text`` and ``toxic`` (0 or 1). A term must occur in ``support`` toxic
    texts and in 1% of them, and be 20 times as frequent there as elsewhere. A longer term is
    kept only where it says more than the term it begins with. A phrase around a term becomes an
    exception if ``support`` harmless texts have it and it is no sign of toxicity.
    """
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    odds = F.log((F.col("toxic") / max(bad, 1)) / ((F.col("other") + 1) / (good + 1)))
    top = (_count(labelled, stems).where(F.col("toxic") >= max(support, bad // 100))
           .select("term", odds.alias("weight")).where(F.col("weight") >= log(20)).collect())
    weights: dict[str, float] = {}
    for term, weight in sorted(top):
        if all(weights.get(term[:n], 0) < weight for n in range(2, len(term))):
            weights[term] = weight
    lexicon = Lexicon(weights, [])
    harmless = (_count(labelled, lexicon.phrases).where(F.col("other") >= support)
                .where(F.col("toxic") * max(good, 1) <= F.col("other") * max(bad, 1)).collect())
    return Lexicon(weights, sorted(row.term for row in harmless))


def fit_curve(density: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a small penalty."""
    x = np.column_stack((density, np.ones(len(density))))
    at, penalty = np.zeros(2), np.diag((0.01, 0.01))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (toxic - p) - penalty @ at)
        at = at + np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def score_toxicity(documents: DataFrame, labelled: DataFrame, max_labelled: int = 12_000) -> DataFrame:
    """``documents`` (``text`` and any other columns) with ``score`` from 0 to 1 and ``predicted``.

    The lexicon and the curve are learnt from ``labelled`` (``text``, ``toxic``). Of these, about
    ``max_labelled`` different texts are used, chosen by hash; this bounds what the driver gets.
    A text with several labels counts as toxic if one of them says so. Scores depend on the text
    alone, so equal texts score alike. Null and empty texts have no terms and get the curve's
    lowest value. Without labels nothing counts as toxic. Texts of any length are read whole, in
    time proportional to their length. Columns of the input called ``score`` or ``predicted`` are
    replaced. An empty table gives an empty one.
    """
    labelled = labelled.where(F.col("text").isNotNull() & F.col("toxic").isin(0, 1)).select("text", "toxic")
    share = max_labelled / max(labelled.count(), max_labelled)
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = written(sample.groupBy("text").agg(F.max("toxic").alias("toxic")), "labelled-texts")
    lexicon = learn_lexicon(sample)
    curve = map_texts(sample, ["toxic", "text"], lambda texts: {"density": [lexicon.density(t) for t in texts]},
                      "density double").toArrow()
    slope, offset = fit_curve(curve["density"].to_numpy(), curve["toxic"].to_numpy().astype(float)) if curve.num_rows else (0.0, -9.0)

    def score(texts: list[str]) -> dict[str, list[float]]:
        return {"score": [1 / (1 + exp(-max(-700.0, slope * lexicon.density(t) + offset))) for t in texts]}

    others = [F.col(f"`{c}`") for c in documents.columns if c not in {"score", "predicted", "_text"}]
    return map_texts(documents, [*others, F.col("text").alias("_text")], score, "score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document, learnt from four fifths of the labels; ``held_out`` marks the rest."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents = read_table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    labelled = documents.where(~F.col("held_out")).join(labels, "doc_id").select("text", "toxic")
    return score_toxicity(documents, labelled).drop("text")
