"""Language of texts, also of texts that mix languages.

Every word scores each language by how often training texts in it use the
word, its beginning and its ending. The script of its letters narrows the
candidates to languages seen in that script. A Viterbi pass with a penalty for
switching turns the noisy word scores into spans of one language, and the
language that covers most letters is the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawgrid.llm.common import collect_counts, held_out, read, share
from pawgrid.llm.words import NOT_WORD, Stretch, bounds, stretches

#: At most about this many texts of each language are learned from; all when it has fewer.
TRAINING_TEXTS = 20_000
SLOTS = 1 << 17
#: Bytes of the beginnings and endings scored with each word.
PARTS = (2, 3, 4)
#: What a change of language between two words costs, in the words' log-odds.
SWITCH_PENALTY = 12.0
UNKNOWN = "und"

#: Scripts by the first byte of their UTF-8 characters: Latin, Greek, Cyrillic, Armenian and Hebrew, Arabic and
#: its neighbours, South and South-East Asian, kana, Han, Hangul, others.
_SCRIPT_STARTS = (0xC3, 0xCD, 0xD0, 0xD4, 0xD8, 0xE0, 0xE3, 0xE4, 0xEA, 0xEE)
SCRIPTS = len(_SCRIPT_STARTS)
_SCRIPT = np.zeros(256, dtype=np.int8)
for _i, _first in enumerate(_SCRIPT_STARTS):
    _SCRIPT[_first:] = _i
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x61, 0x7B), *range(0xC3, 0x100)]] = True


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # feature slot x language
    scripts: np.ndarray  # script x language: seen in training texts


def features(s: Stretch) -> Iterator[np.ndarray]:
    """Feature slots of each word: itself, its beginnings and its endings."""
    parts = [s.words(), *(s.beginnings(n) for n in PARTS), *(s.endings(n) for n in PARTS)]
    for kind, h in enumerate(parts):
        yield ((h + np.uint64(kind)) % np.uint64(SLOTS)).astype(np.int64)


def script(s: Stretch) -> np.ndarray:
    """Script of each word: that of its highest letter."""
    return np.maximum.reduceat(_SCRIPT[s.data], s.start) if len(s.start) else np.zeros(0, dtype=np.int8)


def train(docs: DataFrame) -> Model:
    """Learn from texts with a language, outside the held-out fold."""
    known = docs.select(F.col("doc_id").cast("long"), "text", "lang").filter("lang is not null and text is not null")
    known = known.filter(~held_out(F.col("doc_id")))
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    large = [F.lit(x) for name, n in sizes.items() if n > TRAINING_TEXTS for x in (name, TRAINING_TEXTS / n)]
    part = F.coalesce(F.try_element_at(F.create_map(*large), F.col("lang")), F.lit(1.0)) if large else F.lit(1.0)
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_000)) < part * 1_000_000_000)
    number = {name: i for i, name in enumerate(languages)}
    width = max(1, len(languages))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((SLOTS + SCRIPTS) * width, dtype=np.int64)
        for batch in batches:
            lang = batch["lang"].map(number).to_numpy()
            for s in stretches(batch["text"], NOT_WORD):
                for slots in [*features(s), SLOTS + script(s).astype(np.int64)]:
                    counts += np.bincount(slots * width + lang[s.text], minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"slot": used, "n": counts[used]})

    counts = chosen.mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    table = collect_counts(counts, ["n"], (SLOTS + SCRIPTS) * width)[0].astype(float).reshape(-1, width)
    words, scripts = table[:SLOTS], table[SLOTS:]
    share_of = words / np.maximum(words.sum(axis=0), 1)
    middle = share_of.mean(axis=1, keepdims=True)
    floor = 2 / np.maximum(words.sum(), 1)
    weights = np.log((share_of + floor) / (middle + floor)).astype(np.float32)
    # A script counts as a language's own when at least one of its words in a thousand is written in it.
    return Model(languages, weights, scripts > 0.001 * np.maximum(scripts.sum(axis=0), 1))


def word_scores(model: Model, s: Stretch) -> np.ndarray:
    """Log-odds of each word by language; far below the rest where the script rules a language out."""
    scores = sum((model.weights[slots] for slots in features(s)), np.zeros((len(s.start), 1), dtype=np.float32))
    fits = model.scripts[script(s)]
    return np.where(fits | ~fits.any(axis=1, keepdims=True), scores, scores.min(initial=0) - SWITCH_PENALTY)


def viterbi(scores: np.ndarray, start: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Best language of each word when every switch costs ``penalty``; all texts advance together."""
    length = np.diff(start)
    order = np.argsort(-length, kind="stable")
    begin, length = start[:-1][order], length[order]
    longest = int(length[0]) if len(length) else 0
    active = np.searchsorted(-length, -np.arange(longest), side="left")  # texts with more than t words
    path = np.zeros(len(scores), dtype=np.int16)
    if not longest:
        return path
    total = np.zeros((len(length), scores.shape[1]), dtype=np.float64)
    came = np.zeros(scores.shape, dtype=np.int16)  # language of the word before, on the best path to this one
    own = np.arange(scores.shape[1], dtype=np.int16)
    for t in range(longest):
        m = active[t]
        now = total[:m]
        top = now.argmax(axis=1)
        switched = now[np.arange(m), top][:, None] - penalty
        at = begin[:m] + t
        came[at] = np.where(now >= switched, own, top[:, None])
        np.maximum(now, switched, out=now)
        now += scores[at]
    state = total.argmax(axis=1).astype(np.int16)
    for t in range(longest - 1, -1, -1):
        m = active[t]
        at = begin[:m] + t
        path[at] = state[:m]
        state[:m] = came[at, state[:m]]
    return path


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a column ``language``: name, score (its share of the letters) and spans.

    A span is a run of words in one language: its name, first word and end. All
    other columns are kept; a column named ``language`` is replaced. A text
    that is null or has no letter is ``und`` with score 0; so is every text
    when no language was learned. Ties go to the first language by name.
    """
    load = share(docs.sparkSession, model)

    @F.pandas_udf("name string, score double, spans array<struct<name:string,first:long,end:long>>")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = load()
        names = np.array(model.languages or [UNKNOWN], dtype=object)
        for texts in batches:
            parts = [(s.text, word_scores(model, s), _letters(s)) for s in stretches(texts, NOT_WORD)]
            start = bounds(np.concatenate([p[0] for p in parts]), len(texts))
            path = viterbi(np.concatenate([p[1] for p in parts]), start)
            letters = np.concatenate([p[2] for p in parts])
            out = []
            for i, text in enumerate(texts):
                a, b = start[i], start[i + 1]
                cover = np.bincount(path[a:b], weights=letters[a:b], minlength=len(names))
                if not model.languages or not isinstance(text, str) or not any(map(str.isalpha, text)):
                    out.append((UNKNOWN, 0.0, []))
                    continue
                if not cover.any():  # letters such as µ, which are not counted above
                    cover = np.bincount(path[a:b], minlength=len(names))
                turns = np.concatenate(([0], np.flatnonzero(np.diff(path[a:b])) + 1, [b - a]))
                spans = [{"name": names[path[a + x]], "first": x, "end": y} for x, y in zip(turns[:-1], turns[1:])]
                out.append((names[cover.argmax()], float(cover.max() / cover.sum()), spans))
            yield pd.DataFrame(out, columns=["name", "score", "spans"])

    return docs.withColumn("language", language("text"))


def _letters(s: Stretch) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(_LETTER[s.data])))
    return (sums[s.end] - sums[s.start]).astype(np.float64)


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out fold."""
    docs = read(spark, root, "documents")
    found = identify(docs.select(F.col("doc_id").cast("long"), "text"), train(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        F.col("language.name").alias("lang_pred"), F.col("language.score").alias("score"))
