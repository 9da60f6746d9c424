"""Runs of repeated words inside texts: where they lie, and the texts without the repeats.

A run is a stretch of words that repeats itself with some period at least
``REPEATS`` times and that no neighbouring word continues. Texts of a batch are
laid end to end, each word as a number. For every power of two B, runs whose
period is B to 2B - 1 hold neighbouring aligned blocks of B words that return at
that distance. A number-theoretic transform convolves each block with the window
after it; the sum of squared differences is computed without rounding, and where
it is zero the block returns. Those distances are the seeds that are extended to
both sides, word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import compress, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawgrid.llm.common import small_batches

#: A run repeats its period so many times and has so many words, at least.
REPEATS, LEAST_WORDS = 4, 6
#: Words searched together, unless one text has more.
GROUP_WORDS = 1 << 18
#: Numbers transformed or compared at a time.
WORKSPACE = 1 << 20

RESULT = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"

_WORD = re.compile("[^ \t-\r]+")
#: The transform's prime, 15 * 2^27 + 1, and a generator of its multiplicative group.
_PRIME, _GENERATOR = 2013265921, 31


@cache
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(_GENERATOR, (_PRIME - 1) // (2 * half), _PRIME)
    root = pow(root, -1, _PRIME) if inverse else root
    out = np.ones(1, dtype=np.uint64)
    while len(out) < half:
        out = np.concatenate((out, out * np.uint64(pow(root, len(out), _PRIME)) % np.uint64(_PRIME)))
    return out


def _transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    shape, p, half = rows.shape, np.uint64(_PRIME), rows.shape[1] // 2
    while half:
        a = rows.reshape(shape[0], -1, 2, half)
        low, high = a[:, :, 0], a[:, :, 1]
        rows = np.stack(((low + high) % p, (low + p - high) * _roots(half, False) % p), axis=2)
        half //= 2
    return rows.reshape(shape)


def _transform_back(rows: np.ndarray) -> np.ndarray:
    """Inverse of ``_transform``."""
    shape, p, half = rows.shape, np.uint64(_PRIME), 1
    while half < shape[1]:
        a = rows.reshape(shape[0], -1, 2, half)
        low, high = a[:, :, 0], a[:, :, 1] * _roots(half, True) % p
        rows = np.stack(((low + high) % p, (low + p - high) % p), axis=2)
        half *= 2
    return rows.reshape(shape) * np.uint64(pow(shape[1], -1, _PRIME)) % p


def _returns(codes: np.ndarray) -> np.ndarray:
    """For rows of 3B small codes: whether the first B return at distance B, B + 1, ... 2B - 1."""
    b = codes.shape[1] // 3
    block, window = codes[:, :b], codes[:, b:]
    reversed_block = np.zeros_like(window)
    reversed_block[:, :b] = block[:, ::-1]
    products = _transform_back(_transform(reversed_block) * _transform(window) % np.uint64(_PRIME))[:, b - 1: 2 * b - 1]
    squares = np.zeros((len(codes), 2 * b + 1), dtype=np.uint64)
    np.cumsum(window * window, axis=1, out=squares[:, 1:])
    return (block * block).sum(axis=1)[:, None] + squares[:, b: 2 * b] - squares[:, :b] == 2 * products


def _next_distance(keys: np.ndarray) -> np.ndarray:
    """How far ahead each key occurs again; the number of keys where it does not."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.full(len(keys), len(keys))
    out[order[:-1][same]] = np.diff(order)[same]
    return out


def _chunks(n: int, width: int) -> Iterator[slice]:
    size = max(1, WORKSPACE // width)
    return (slice(i, i + size) for i in range(0, n, size))


def _agree(ids: np.ndarray, first: np.ndarray, distance: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How many words from ``first`` on, taken in ``steps``, equal the word ``distance`` further on."""
    out = np.empty(len(first), dtype=np.int64)
    for part in _chunks(len(first), len(steps)):
        at = np.maximum(first[part, None] + steps, 0)
        differs = ids[at] != ids[np.minimum(at + distance[part, None], len(ids) - 1)]
        out[part] = np.where(differs.any(axis=1), differs.argmax(axis=1), len(steps))
    return out


def find_runs(ids: np.ndarray, longest: int, repeats: int = REPEATS, least_words: int = LEAST_WORDS) -> np.ndarray:
    """All runs (start, length, period) of ``ids``, sorted; each with its smallest period.

    ``ids`` begins and ends with a number that occurs nowhere else, as between
    texts, so no run crosses texts; the longest text has ``longest`` words.
    ``repeats`` is three at least.
    """
    n = len(ids)
    found: dict[tuple[int, int], int] = {}
    covered = np.zeros(n, dtype=np.int64)  # the furthest end of the runs that begin here or before
    grams = ids.astype(np.uint64)
    for _ in range(3):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + np.append(grams[1:], np.uint64(0))
    again, again_four = _next_distance(ids), _next_distance(grams)
    size = 1
    while repeats * size <= longest:
        # In a run every word, and every four words, return within a period: other blocks need no search.
        starts = np.arange(n // size) * size
        near = again if size < 4 else again_four
        reach = near[: len(starts) * size].reshape(-1, size)[:, : size if size < 4 else size - 3].max(axis=1)
        # A block inside a run of a shorter period returns at multiples of that period only.
        starts = starts[(reach < 2 * size) & (covered[starts] < starts + 3 * size)]
        seeds = _seeds(ids, starts, size, covered)
        if len(seeds):
            for start, end, period in _extend(ids, seeds, size, repeats, least_words):
                found.setdefault((start, end), period)
            if found:
                ends = np.array(list(found))
                covered[:] = 0
                np.maximum.at(covered, ends[:, 0], ends[:, 1])
                covered = np.maximum.accumulate(covered)
        size *= 2
    runs = [(start, end - start, period) for (start, end), period in found.items()]
    return np.array(sorted(runs, key=lambda r: (r[0], r[2])), dtype=np.int64).reshape(-1, 3)


def _seeds(ids: np.ndarray, starts: np.ndarray, size: int, covered: np.ndarray) -> np.ndarray:
    """(distance, start) of the blocks that return at a distance of ``size`` to 2 ``size`` - 1, sorted.

    Returns inside a run that is known, up to the ``covered`` word, are left out.
    """
    limit = int(((_PRIME - 1) // size) ** 0.5)  # the sums of products stay below the prime
    out = []
    for part in _chunks(len(starts), 3 * size):
        at = np.minimum(starts[part, None] + np.arange(3 * size), len(ids) - 1)
        codes = ids[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)
        row, distance = np.nonzero(_returns(codes % np.uint64(limit)))
        start, distance = starts[part][row], distance + size
        new = covered[start] < start + size + distance
        out.append(np.stack((distance[new], start[new]), axis=1))
    seeds = np.concatenate(out) if out else np.empty((0, 2), dtype=np.int64)
    # Different words can share a code, so the words themselves decide.
    seeds = seeds[_agree(ids, seeds[:, 1], seeds[:, 0], np.arange(size)) == size]
    return seeds[np.lexsort((seeds[:, 1], seeds[:, 0]))]


def _extend(ids: np.ndarray, seeds: np.ndarray, size: int, repeats: int, least_words: int) -> list[tuple]:
    """(start, end, period) of the runs around neighbouring blocks that return at the same distance."""
    breaks = np.flatnonzero((np.diff(seeds[:, 0]) != 0) | (np.diff(seeds[:, 1]) != size))
    first, last = np.append(0, breaks + 1), np.append(breaks, len(seeds) - 1)
    enough = last - first + 1 >= repeats - 2
    first, last = first[enough], last[enough]
    period, begin, end = seeds[first, 0], seeds[first, 1], seeds[last, 1] + size
    before = _agree(ids, begin - 1, period, -np.arange(size))
    after = _agree(ids, end, period, np.arange(size))
    begin, end = begin - before, end + after + period
    # Where a whole further block agrees, that block was left out as part of a run with a shorter period.
    good = (before < size) & (after < size) & (end - begin >= np.maximum(least_words, repeats * period))
    return list(zip(begin[good].tolist(), end[good].tolist(), period[good].tolist()))


def _groups(texts: pd.Series) -> Iterator[list[list[str]]]:
    """Words of whole texts, in groups of bounded size."""
    group, size = [], 0
    for text in texts:
        words = _WORD.findall(text) if isinstance(text, str) else []
        if group and size + len(words) > GROUP_WORDS:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group


def search(texts: pd.Series, repeats: int = REPEATS, least_words: int = LEAST_WORDS) -> Iterator[tuple[list, str]]:
    """Per text: its runs, and its words without those that only repeat, joined by spaces."""
    for group in _groups(texts):
        lengths = np.array([len(words) for words in group])
        number = defaultdict(count(len(group) + 1).__next__)
        ids = np.zeros(lengths.sum() + len(group) + 1, dtype=np.int64)
        begins = np.cumsum(lengths + 1) - lengths  # each text follows a number of its own
        ids[begins - 1] = np.arange(1, len(group) + 1)
        for words, begin in zip(group, begins):
            ids[begin: begin + len(words)] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        runs = find_runs(ids, int(lengths.max()), repeats, least_words)
        change = np.zeros(len(ids) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(change) == 0
        edges = np.searchsorted(runs[:, 0], np.append(begins, len(ids)))
        for i, (words, begin) in enumerate(zip(group, begins.tolist())):
            own = runs[edges[i]: edges[i + 1]]
            if len(own):
                words = compress(words, kept[begin: begin + len(words)])
            yield [{"start": s - begin, "length": n, "period": p} for s, n, p in own.tolist()], " ".join(words)


def periodic_runs(docs: DataFrame, text_col: str = "text", repeats: int = REPEATS,
                  least_words: int = LEAST_WORDS) -> DataFrame:
    """Rows of ``docs`` with the column ``repetition``: struct of the text's runs and its collapsed text.

    Words are split at ASCII white space. ``runs`` holds start (number of the
    first word, from 0), length and period, by start and then period.
    ``collapsed`` is the text without the words that some run only repeats,
    joined by single spaces. A null or empty text has no runs and the collapsed
    text "". Every row is searched by itself, so repeated rows and ids return as
    they are, as do all other columns; a column named repetition is replaced.
    """
    small_batches(docs.sparkSession)

    @F.pandas_udf(RESULT)
    def repetition(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(search(texts, repeats, least_words)), columns=["runs", "collapsed"])

    return docs.withColumn("repetition", repetition(F.col(text_col)))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the run that repeats most often, and checksums of all runs and of the
    collapsed text.

    The most repeated run has the greatest length / period; ties go to the
    smallest start, then period. Its columns are null without runs. Quotients of
    doubles tell all fractions apart in texts of up to 2^27 words.
    """
    runs = F.col("repetition.runs")
    best = F.array_max(F.transform(runs, lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("s"), (-r["period"]).alias("p"),
        r["length"].alias("n"))))
    lines = F.array_join(F.transform(runs, lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"),
        F.lit("\n"))), "")
    found = periodic_runs(docs.select("doc_id", "text")).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2(F.col("repetition.collapsed"), 256).alias("collapsed_sha256"))
    length, period = F.col("best.n"), -F.col("best.p")
    return found.select("doc_id", "n_runs", (-F.col("best.s")).alias("start"), length.alias("length"),
                        period.alias("period"), F.expr("best.n * 1000 div -best.p").alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")
