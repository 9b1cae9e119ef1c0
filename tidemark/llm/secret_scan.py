"""Secrets in texts: known forms, and strings that look random."""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.spans import ARROW_SPANS, SPANS, as_text, digest, of_kinds
from tidemark.llm.tables import map_texts, read_table

#: Known forms: pattern, group whose length counts, and least length of that group.
FORMS = {
    "assign": (re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
               1, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: Character classes in which randomness is measured, with the least entropy of a window in bits.
CLASSES = {"hex": (re.compile(r"[0-9a-fA-F]+"), 3.0), "base64": (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.8)}
WINDOW = 20
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Strings that are random or varied by nature but no secrets.
ALLOWED = (
    re.compile(r"[0-9-]+"),  # plain numbers, phone and card numbers, dates
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),  # UUIDs
)
#: Letters with separators or short numbers, which are allowed if they look like words.
_LETTERS = re.compile(r"[A-Za-z]+([/_=-][A-Za-z]+|[/_=-]?[0-9]{1,4})*[/_=-]*")
_PART = re.compile(r"[A-Za-z]+")
#: Parts of a name in camel case: words, or runs of capitals.
_HUMP = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: Pairs of letters that hardly any word has, and random letters have in a quarter of all places.
_UNUSUAL = re.compile(r"(?i)(?=q[a-tv-z]|[jv][b-df-hj-np-tv-xz]|x[bdfgj-nq-sv-z]|z[bcdfghjkmnp-tvx]|[bf-hjkmpqv-x][jqvxz]|[ct][jvx])")
_BITS = [0.0, *(c * log2(c) for c in range(1, WINDOW + 2))]


def is_random(string: str, least: float) -> bool:
    """Does any window of the string reach the entropy? Counts are updated as it slides."""
    if len(string) < WINDOW:
        return False
    counts: dict[str, int] = {}
    total = 0.0
    for i, char in enumerate(string):
        n = counts.get(char, 0)
        total += _BITS[n + 1] - _BITS[n]
        counts[char] = n + 1
        if i >= WINDOW:
            old = string[i - WINDOW]
            n = counts[old]
            total += _BITS[n - 1] - _BITS[n]
            counts[old] = n - 1
        if i >= WINDOW - 1 and log2(WINDOW) - total / WINDOW >= least:
            return True
    return False


def looks_like_words(string: str) -> bool:
    """Are the letters of a string words, by their cases and by the pairs they form?"""
    if not _LETTERS.fullmatch(string):
        return False
    pairs = unusual = 0
    for part in _PART.findall(string):
        humps = len(_HUMP.findall(part))
        if humps > 2 and len(part) < 3 * humps:
            return False
        pairs += len(part) - 1
        unusual += len(_UNUSUAL.findall(part))
    return unusual < 2 or 10 * unusual < pairs


def secret_spans(text: str) -> list[dict]:
    """Spans of one text, by start and then by kind: the known forms, then ``entropy``."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(FORMS.items()):
        found += [(m.start(), rank, m.end(), kind) for m in pattern.finditer(text)
                  if m.end(group) - m.start(group) >= least]
    known = sorted((start, end) for start, _, end, _ in found)
    reached = list(accumulate((end for _, end in known), max))
    for m in _CANDIDATE.finditer(text):
        if any(rule.fullmatch(m[0]) for rule in ALLOWED) or looks_like_words(m[0]):
            continue
        earlier = bisect_left(known, (m.end(),))
        if earlier and reached[earlier - 1] > m.start():
            continue
        if any(is_random(part, least) for chars, least in CLASSES.values() for part in chars.findall(m[0])):
            found.append((m.start(), len(FORMS), m.end(), "entropy"))
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(found)]


def find_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with a column ``spans`` that holds the secrets of each whole text.

    Kinds are ``assign`` (a value given to a name like password or token), ``access`` (access
    key ids), ``hex`` (long lower-case hexadecimal strings) and ``entropy``: strings of 20 or
    more characters with a window whose Shannon entropy is high for its character class, unless
    an allowed form explains them or a known form overlaps them. Null and empty texts have no
    spans. Texts of any length are read whole, in time about proportional to it. Repeated rows get
    equal results, and an empty table gives an empty one. A column of the input that is called
    ``spans`` is replaced.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c not in {"spans", "_text"}]
    scan = lambda texts: {"spans": pa.array([secret_spans(t) for t in texts], ARROW_SPANS)}
    return map_texts(documents, [*others, F.col(text).alias("_text")], scan, f"spans {SPANS}")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, their digest, and all spans."""
    spans = F.col("spans")
    return find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *(F.size(of_kinds(spans, kind)).cast("long").alias(f"n_{kind}") for kind in FORMS),
        digest(spans, *FORMS).alias("base_sha256"), as_text(spans).alias("spans"))
