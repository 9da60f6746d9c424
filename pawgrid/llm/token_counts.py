"""Exact token counts at every prefix of a text.

The count of a prefix is the count at the last word end before it plus the
tokens of the word it cuts: a running sum over words gives every word end, and
the cut word's own prefixes give the rest. How many tokens a text has, whether
it fits a budget and where to cut it are then read from the stored counts; the
text is not encoded again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawgrid.llm.common import read
from pawgrid.llm.tokens import WordIds, vocabulary_path

TOKEN_LIMIT = 2048


def word_end_counts(encoder: WordIds, words: list[str]) -> np.ndarray:
    """Tokens up to each word end; entry 0 is the empty prefix."""
    counts = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum(np.fromiter(map(len, map(encoder.__getitem__, words)), np.int64, len(words)) // 4, out=counts[1:])
    return counts


def prefix_counts(encoder: WordIds, text: str | None) -> np.ndarray:
    """Tokens of ``text[:i]`` for every i from 0 to the length of the text."""
    out, at, base = np.zeros(len(text or "") + 1, dtype=np.int64), 0, 0
    for word in encoder.words(text):
        start = text.index(word, at)
        out[at + 1: start + 1] = base
        for k in range(1, len(word) + 1):
            out[start + k] = base + len(encoder[word[:k]]) // 4
        at = start + len(word)
        base = out[at]
    out[at + 1:] = base
    return out


def longest_fit(encoder: WordIds, text: str | None, words: list[str], ends: np.ndarray, limit: int) -> int:
    """Characters of the longest prefix with at most ``limit`` tokens."""
    if ends[-1] <= limit:
        return len(text or "")
    whole = int(np.searchsorted(ends, limit, side="right")) - 1  # words that fit entirely
    start = len(text) - len(text.split(None, whole)[-1]) if len(words) > 1 else 0
    room, cut = limit - int(ends[whole]), words[whole]
    # More characters than this never fit: a token has at most so many characters.
    longest = min(len(cut) - 1, room * MAX_TOKEN_CHARS)
    return start + next((k for k in range(longest, 0, -1) if len(encoder[cut[:k]]) // 4 <= room), 0)


MAX_TOKEN_CHARS = 64


def token_counts(docs: DataFrame, vocabulary: str | None = None, limit: int = TOKEN_LIMIT,
                 keep_prefixes: bool = False) -> DataFrame:
    """Per row: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens) and fit_chars.

    ``fit_chars`` is the length of the longest prefix within the limit. With
    ``keep_prefixes``, ``prefix_tokens`` holds the count of every prefix. Null
    texts count as empty; repeated rows and null ids give a row each; other
    columns are ignored.
    """
    path = vocabulary or vocabulary_path()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordIds(path)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = encoder.words(text)
                ends = word_end_counts(encoder, words)
                row = (len(text.encode("utf-8")) if text else 0, int(ends[-1]),
                       longest_fit(encoder, text, words, ends, limit))
                rows.append(row + (prefix_counts(encoder, text),) if keep_prefixes else row)
            out = pd.DataFrame(rows, columns=["n_bytes", "n_tokens", "fit_chars", "prefix_tokens"][:3 + keep_prefixes])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    schema = "doc_id long, n_bytes long, n_tokens long, fit_chars long" + ", prefix_tokens array<long>" * keep_prefixes
    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(count, schema)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Bytes, tokens and the 2048-token budget of every document."""
    return token_counts(read(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars")
