"""Token counts under a unigram model over the pieces of a given vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from math import log

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import map_texts, read_table

#: Splits a text into pre-tokens: contractions, words, numbers, other signs, white space.
PRE_TOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
REMEMBERED = 300_000


def piece_scores(vocabulary: str) -> dict[bytes, float]:
    """Log probabilities of the pieces of a rank file, by Zipf's law on their ranks.

    The file has one piece in base 64 and its rank in each line. All single bytes must be
    pieces, so that every text can be split.
    """
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    total = log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {piece: -log(rank + 1) - total for piece, rank in ranks.items()}


def count_pieces(pre_tokens: Iterable[bytes], scores: dict[bytes, float], longest: int) -> dict[bytes, int]:
    """Number of pieces in the likeliest split of each pre-token.

    The sorted pre-tokens visit their trie depth first: ``best`` and ``count`` hold the forward
    scores of the nodes on the way to the current one, and a prefix that several pre-tokens
    share is scored once. Of equally likely splits the one with the longest last piece counts.
    """
    best, count, terminal, last = [0.0], [0], {}, b""
    for token in sorted(pre_tokens):
        shared = 0
        for a, b in zip(last, token):
            if a != b:
                break
            shared += 1
        del best[shared + 1:], count[shared + 1:]
        for end in range(shared + 1, len(token) + 1):
            top, pieces = float("-inf"), 0
            for start in range(max(0, end - longest), end):
                score = scores.get(token[start:end])
                if score is not None and best[start] + score > top:
                    top, pieces = best[start] + score, count[start] + 1
            best.append(top)
            count.append(pieces)
        terminal[token] = count[-1]
        last = token
    return terminal


def count_tokens(documents: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``documents`` with ``n_tokens``, the length of each whole text in tokens.

    ``vocabulary`` is the path of a rank file. It is read once by the driver and sent to the
    executors; its size does not depend on the texts. Null and empty texts have 0 tokens.
    Columns of the input called ``n_tokens`` or ``n_pre_tokens`` are replaced.
    """
    scores = piece_scores(vocabulary)
    shared = documents.sparkSession.sparkContext.broadcast((scores, max(map(len, scores))))
    known: dict[str, int] = {}

    def count(texts: list[str]) -> dict[str, list[int]]:
        split = [PRE_TOKEN.findall(t) for t in texts]
        new = {token.encode(): token for token in set().union(*split) if token not in known}
        if len(known) > REMEMBERED:
            known.clear()
            new = {token.encode(): token for token in set().union(*split)}
        for token, n in count_pieces(new, *shared.value).items():
            known[new[token]] = n
        return {"n_tokens": [sum(map(known.__getitem__, tokens)) for tokens in split],
                "n_pre_tokens": [len(tokens) for tokens in split]}

    others = [F.col(f"`{c}`") for c in documents.columns if c not in {"n_tokens", "n_pre_tokens", "_text"}]
    return map_texts(documents, [*others, F.col(text).alias("_text")], count, "n_tokens long, n_pre_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary in the folder ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary).drop("text")
