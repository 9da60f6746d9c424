"""How well a text fits the corpus: stupid-backoff scores of its word pairs.

A pair of words scores its count divided by that of its first word. A pair that
no other text holds backs off to the second word's own share, at a discount.
Words and pairs are counted in pieces of some hundred texts and dealt to count
tables by hash, so that a pair that every text holds weighs no more than once a
piece. Each table adds up the whole corpus and hands every piece the counts it
asked for, with which the piece scores its texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawgrid.llm.common import read
from pawgrid.llm.words import WHITE_SPACE, mix, stretches

BACKOFF = 0.4
#: Bytes of text counted in one table; characters of text from which a piece is closed.
TABLE_BYTES, PIECE_CHARS = 16 << 20, 4 << 20
#: Keys that stand for any word, and for the start of a text before its first word.
_ANY, _START = np.uint64(0), np.uint64(1)


def _pack(numbers: np.ndarray) -> bytes:
    """Compress numbers for the shuffle: first bytes first, as those of sorted or small numbers are alike."""
    return zlib.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _unpack(data: bytes, dtype: type) -> np.ndarray:
    by_place = np.frombuffer(zlib.decompress(data), dtype=np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(by_place.T).view(dtype).ravel()


def _pieces(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Cut a batch into runs of texts of bounded size; a longer text is a piece with those before it."""
    size = np.cumsum([0, *(len(t) if isinstance(t, str) else 0 for t in batch["text"])])[:-1] // PIECE_CHARS
    for _, piece in batch.groupby(size, sort=False):
        yield piece


def _words(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Words of the texts in order, and how many each text has."""
    words, n_words = [np.zeros(0, dtype=np.uint64)], np.zeros(len(texts), dtype=np.int64)
    for s in stretches(texts, WHITE_SPACE):
        words.append(s.words())
        n_words += np.bincount(s.text, minlength=len(texts))
    return np.concatenate(words), n_words


def _pairs(words: np.ndarray, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each word, and the key of both together."""
    before = np.concatenate(([_START], words[:-1]))[:len(words)]
    before[(np.cumsum(n_words) - n_words)[n_words > 0]] = _START
    return before, mix(mix(before) + words)


def _keys(words: np.ndarray, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys to count, each once and in order, and how often the piece holds each."""
    keys, times = np.unique(np.concatenate([words, _pairs(words, n_words)[1]]), return_counts=True)
    return np.concatenate([[_ANY, _START], keys]), np.concatenate([[len(words), np.count_nonzero(n_words)], times])


def _score(words: np.ndarray, n_words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the log10 scores of each text's words, given the corpus counts of the piece's keys."""
    keys, _ = _keys(words, n_words)
    before, pairs = _pairs(words, n_words)
    text = np.repeat(np.arange(len(n_words)), n_words)
    place = np.searchsorted(keys, pairs)
    _, first, in_text = np.unique(text * len(keys) + place, return_index=True, return_counts=True)
    elsewhere = counts[place[first]] - in_text
    backed_off = BACKOFF * counts[np.searchsorted(keys, words[first])] / max(1, counts[0])
    value = np.where(elsewhere > 0, elsewhere / counts[np.searchsorted(keys, before[first])], backed_off)
    return np.bincount(text[first], weights=np.log10(value) * in_text, minlength=len(n_words))


def scores(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_words and log_score, the mean log10 score of its words.

    A text's own pairs are no evidence for it; those of its copies are. Null
    and empty texts have no words and a null score. Repeated rows score each;
    other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").cast("string"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tables = max(1, -(-size // TABLE_BYTES))
    edges = np.array([(t << 64) // tables for t in range(1, tables)], dtype=np.uint64)  # first key of each table

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Per piece: its keys for each table, and in a row of its own the texts, as numbers of its words."""
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in _pieces(batch):
                words, n_words = _words(piece["text"])
                keys, times = _keys(words, n_words)
                cuts = [0, *np.searchsorted(keys, edges), len(keys)]
                rows = [(t, number, _pack(keys[a:b]), _pack(times[a:b].astype(np.uint32)), None, None)
                        for t, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
                vocabulary, spelled = np.unique(words, return_inverse=True)
                rows.append((-1 - number, number, _pack(vocabulary), _pack(spelled.astype(np.uint32)),
                             piece["doc_id"].to_list(), n_words))
                number += 1
                yield pd.DataFrame(rows, columns=["table", "piece", "keys", "data", "ids", "n_words"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        """Replace how often each piece holds the table's keys by how often the corpus does."""
        if rows["table"].iloc[0] < 0:
            return rows
        times = [_unpack(data, np.uint32) for data in rows["data"]]
        _, key = np.unique(np.concatenate([_unpack(k, np.uint64) for k in rows["keys"]]), return_inverse=True)
        counts = np.bincount(key, weights=np.concatenate(times)).astype(np.int64)[key]
        ends = np.cumsum([len(t) for t in times])
        return rows.assign(keys=None, data=[_pack(c) for c in np.split(counts, ends[:-1])])

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("table")
        texts, n_words = rows.iloc[0], np.array(rows["n_words"].iloc[0], dtype=np.int64)
        words = _unpack(texts["keys"], np.uint64)[_unpack(texts["data"], np.uint32)]
        sums = _score(words, n_words, np.concatenate([_unpack(data, np.int64) for data in rows["data"].iloc[1:]]))
        mean = pd.Series(sums / np.maximum(n_words, 1)).where(n_words > 0)
        ids = pd.array([None if i is None else int(i) for i in texts["ids"]], dtype="Int64")
        return pd.DataFrame({"doc_id": ids, "n_words": n_words, "log_score": mean})

    schema = "table long, piece long, keys binary, data binary, ids array<string>, n_words array<long>"
    counted = docs.mapInPandas(deal, schema).groupBy("table").applyInPandas(count, schema)
    return counted.groupBy("piece").applyInPandas(score, "doc_id long, n_words long, log_score double")


def language_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Stupid-backoff score of every document under the whole corpus."""
    return scores(read(spark, root, "documents"))
