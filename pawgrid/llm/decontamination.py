"""Benchmark passages in a corpus, also when reworded.

Passages of the benchmark are weighed by TF-IDF and their latent directions
found by a randomised singular value decomposition, for some hundred passages at
a time, so that the directions hold each passage whole. Every stretch of every text
is projected on them, which finds candidates whatever the order of their words:
stretches that hold enough of a passage, however much else they hold, and those
similar to it by cosine. A candidate counts when the longest common subsequence
covers most of the item, or half of it together with its answer. Items of a few
words, of which a part proves nothing, are matched word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawgrid.llm.common import read, share, sum_arrays
from pawgrid.llm.words import NOT_WORD, bounds, stretches

#: Word slots for document frequencies; passages, and so latent directions, of one space; words of half a window.
SLOT_BITS, DIRECTIONS, STRIDE = 20, 512, 16
#: Share of a passage's weight from which a stretch that holds it is a candidate. Of a copy, one of two neighbouring
#: windows holds at least half, and other words only add to it, so every copy is a candidate.
HELD = 0.45
#: Cosine from which a stretch is a candidate too; words outside the benchmark count in the stretch's length.
SIMILAR = 0.5
#: Share of an item's words, in order, that proves it; share that does together with the answer.
COVERED, COVERED_WITH_ANSWER = 0.7, 0.5
#: Last words of an item that count as its answer; items with fewer words than the least must occur as they are.
ANSWER_WORDS, LEAST_WORDS = 3, 6


@dataclass
class Space:
    """Latent space of some of the passages."""

    row: np.ndarray  # number of a word in the benchmark -> row of ``weights``; row 0 is for all other words
    weights: np.ndarray  # idf times latent direction
    passages: np.ndarray  # unit vectors
    length: np.ndarray  # of each passage before it was made a unit vector
    most: np.ndarray  # row -> most that one such word adds to the share held of any passage, and to its unit vector
    item: np.ndarray  # item of each passage


@dataclass
class Index:
    word: np.ndarray  # word slot -> number of the word in the benchmark; 0 is for words outside it
    energy: np.ndarray  # word slot -> squared idf, of every word
    spaces: list[Space]
    items: list[tuple[int, np.ndarray]]  # item_id and word hashes
    short: list[tuple[int, np.ndarray]] = field(default_factory=list)  # the same of items with few words


def _slots(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _words(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """All words of ``texts`` in order: the number of each one's text, and its hash."""
    parts = [(s.text, s.words()) for s in stretches(texts, NOT_WORD)] or [(np.zeros(0, int), np.zeros(0, np.uint64))]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _text_words(texts: pd.Series) -> list[np.ndarray]:
    text, words = _words(texts)
    start = bounds(text, len(texts))
    return [words[a:b] for a, b in zip(start[:-1], start[1:])]


def _passages(words: np.ndarray) -> list[np.ndarray]:
    """Overlapping passages of an item, as long as the windows that they are compared with."""
    last = max(0, len(words) - 2 * STRIDE)
    return [words[a: a + 2 * STRIDE] for a in sorted({*range(0, last, STRIDE), last})]


def build_index(benchmark: DataFrame, docs: DataFrame) -> Index:
    """Index the benchmark's passages, weighing words by how few documents hold them."""
    def count(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        counts = np.zeros(1 << SLOT_BITS, dtype=np.uint32)
        for batch in batches:
            for s in stretches(batch["text"], NOT_WORD):
                seen = np.unique((s.text.astype(np.int64) << SLOT_BITS) | _slots(s.words()))
                counts += np.bincount(seen & ((1 << SLOT_BITS) - 1), minlength=1 << SLOT_BITS).astype(np.uint32)
        return counts

    held = sum_arrays(docs.select("text"), count, 1 << SLOT_BITS)
    idf = np.log((docs.count() + 1) / (held + 1.0)).clip(0.01)

    rows = benchmark.select(F.col("item_id").cast("long"), "text").filter("item_id is not null").toPandas()
    items = [(int(i), w) for i, w in zip(rows["item_id"], _text_words(rows["text"])) if len(w)]
    index = index_items([item for item in items if len(item[1]) >= LEAST_WORDS], idf)
    index.short = [item for item in items if len(item[1]) < LEAST_WORDS]
    return index


def index_items(items: list[tuple[int, np.ndarray]], idf: np.ndarray) -> Index:
    """Index items, given as item_id and word hashes, with the idf of every word slot."""
    used = np.unique(np.concatenate([_slots(w) for _, w in items] or [np.zeros(0, dtype=np.int64)]))
    word = np.zeros(1 << SLOT_BITS, dtype=np.int32)
    word[used] = np.arange(1, len(used) + 1)
    weight = np.concatenate([[0.0], idf[used]])
    passages = [(i, word[_slots(p)]) for i, (_, words) in enumerate(items) for p in _passages(words)]
    spaces = [_space(passages[at: at + DIRECTIONS], weight) for at in range(0, len(passages), DIRECTIONS)]
    return Index(word, (idf ** 2).astype(np.float32), spaces, items)


def _space(passages: list[tuple[int, np.ndarray]], weight: np.ndarray) -> Space:
    """Latent space with a direction for each passage, which loses nothing of them."""
    used = np.unique(np.concatenate([p for _, p in passages]))
    row = np.zeros(len(weight), dtype=np.int32)
    row[used] = np.arange(1, len(used) + 1)
    weight = np.concatenate([[0.0], weight[used]])
    times = np.array([np.bincount(row[p], minlength=len(weight)) for _, p in passages])
    matrix = times * weight
    basis = np.random.default_rng(5).normal(size=(len(weight), min(len(passages), len(used))))
    for _ in range(2):  # the range of the passages' products, then one power step
        basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
    length = np.linalg.norm(matrix, axis=1)
    adds = matrix * weight / length[:, None]
    return Space(row, (basis * weight[:, None]).astype(np.float32),
                 (matrix @ basis / length[:, None]).astype(np.float32), length,
                 np.array([(adds / length[:, None]).max(axis=0), adds.max(axis=0)]), np.array([i for i, _ in passages]))


def common_words(a: list, b: list) -> int:
    """Length of the longest common subsequence, a bit for each member of ``a``."""
    where: dict = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | (1 << i)
    full = (1 << len(a)) - 1
    open_ = full
    for x in b:
        met = open_ & where.get(x, 0)
        open_ = ((open_ + met) | (open_ - met)) & full
    return len(a) - open_.bit_count()


def _covers(words: np.ndarray, near: int, item: np.ndarray) -> tuple[float, int] | None:
    """Share of ``item`` found in order around word ``near``, and where; None when it proves nothing."""
    low = max(0, near - len(item))
    region = words[low: near + 2 * STRIDE + len(item)]
    if np.isin(item, region).sum() < COVERED_WITH_ANSWER * len(item):
        return None
    order = np.argsort(item, kind="stable")
    begin, end = (np.searchsorted(item[order], region, side) for side in ("left", "right"))
    same_region = np.repeat(np.arange(len(region)), end - begin)
    same_item = order[np.arange(len(same_region)) - np.repeat(np.cumsum(end - begin) - end, end - begin)]
    # Most shared words lie on one diagonal, shifted a little by each insertion or omission; of a copy, on just one.
    votes = np.bincount(same_region - same_item + len(item), minlength=2 * len(item) + 1)
    slack, answer, hits = len(item) // 5 + 2, item[-ANSWER_WORDS:].tolist(), []
    for place in {int(votes.argmax()), int(np.convolve(votes, np.ones(5), "same").argmax())}:
        start = place - len(item)
        found = region[max(0, start - slack): max(0, start + len(item) + slack)].tolist()
        share_of = common_words(item.tolist(), found) / len(item)
        if share_of >= COVERED or share_of >= COVERED_WITH_ANSWER and common_words(answer, found) == len(answer):
            hits.append((share_of, low + max(0, start)))
    return max(hits, default=None)


def _verbatim(index: Index, text: np.ndarray, words: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(text, place, item_id, words) of the first occurrence of each short item in each text."""
    for item_id, item in index.short:
        n = len(item)
        at = np.flatnonzero(words[: max(0, len(words) - n + 1)] == item[0])
        for k in range(1, n):
            at = at[words[at + k] == item[k]]
        at = at[text[at] == text[at + n - 1]]
        for doc, place in zip(*np.unique(text[at], return_index=True)):
            yield int(doc), int(at[place] - np.searchsorted(text, doc)), item_id, n


def leaks(docs: DataFrame, index: Index) -> DataFrame:
    """``docs`` with a column ``leaks``: item_id, share of its words found, the first word's place, and its length.

    All other columns are kept; a column named ``leaks`` is replaced. Null and
    empty texts have none. An item that a text repeats is named once, by its
    fullest occurrence.
    """
    load = share(docs.sparkSession, index)

    @F.pandas_udf("array<struct<item_id:long,share:double,first:long,words:long>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = load()
        for texts in batches:
            found: list[dict] = [{} for _ in range(len(texts))]
            text, words = _words(texts)
            for doc, near, item in _candidates(index, text, words):
                a, b = np.searchsorted(text, [doc, doc + 1])
                item_id, own = index.items[item]
                if found[doc].get(item_id, (0,))[0] < 1 and (hit := _covers(words[a:b], near - a, own)):
                    found[doc][item_id] = max((*hit, len(own)), found[doc].get(item_id, (0,)))
            for doc, at, item_id, n in _verbatim(index, text, words):
                found[doc][item_id] = (1.0, at, n)
            yield pd.Series([[{"item_id": i, "share": x, "first": at, "words": n}
                              for i, (x, at, n) in sorted(f.items())] for f in found])

    return docs.withColumn("leaks", find("text"))


def _candidates(index: Index, text: np.ndarray, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(text, first word of the window, item) wherever a window looks like a passage."""
    if not len(words):
        return
    first = np.searchsorted(text, text)  # where each word's text begins
    begins = np.flatnonzero((np.arange(len(words)) - first) % STRIDE == 0)
    slots = _slots(words)
    known = index.word[slots]
    follows = np.flatnonzero(text[begins[:-1]] == text[begins[1:]])

    def windows(values: np.ndarray) -> np.ndarray:
        halves = np.add.reduceat(values, begins)
        halves[follows] += halves[follows + 1].copy()
        return halves

    alike = SIMILAR * np.sqrt(windows(index.energy[slots]))
    owner = np.append(text, np.full(2 * STRIDE, -1))
    for space in index.spaces:
        rows = space.row[known]
        # A window is at most as near to any passage as its words can bring it.
        possible = np.flatnonzero((windows(space.most[0][rows]) >= HELD) | (windows(space.most[1][rows]) > alike))
        rows = np.append(rows, np.zeros(2 * STRIDE, dtype=rows.dtype))
        for low in range(0, len(possible), 64):
            part = possible[low: low + 64]
            at = begins[part][:, None] + np.arange(2 * STRIDE)
            inside = np.where(owner[at] == text[begins[part]][:, None], rows[at], 0)
            near = space.weights[inside].sum(axis=1) @ space.passages.T
            for window, passage in zip(*np.nonzero((near >= HELD * space.length) | (near > alike[part][:, None]))):
                yield int(text[begins[part[window]]]), int(begins[part[window]]), int(space.item[passage])


def decontamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds: one row per document and item."""
    docs = read(spark, root, "documents").select(F.col("doc_id").cast("long"), "text")
    found = leaks(docs, build_index(read(spark, root, "benchmark"), docs))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
