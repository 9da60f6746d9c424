"""Toxic passages: maximum-scoring segments over token log-odds.

Each token scores the log-odds that a document holding it is toxic, relative to
the base rate, smoothed with a Dirichlet prior and lowered by its standard
error. Beginnings of words are scored too and the surest evidence counts, so
unseen forms of a known word are found. In
each text, the linear-time scan for all maximal scoring segments finds the
passages that stand out. Extreme-value statistics say how high a chance segment
would score in a clean text of that length, and a logistic curve fitted on
labelled texts turns the excess into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawgrid.llm.common import HELD_OUT_FOLDS, collect_counts, held_out, read, share
from pawgrid.llm.words import NOT_WORD, Stretch, bounds, stretches

#: At most about this many labelled texts are learned from; all when there are fewer.
TRAINING_TEXTS = 40_000
#: Hashed features; weight of the prior, in texts; score lost per token, so that chance segments stay short.
SLOTS, PRIOR_WEIGHT, DRIFT = 1 << 20, 2.0, 0.7
#: Standard errors taken off a feature's log-odds, so that few texts prove little.
DOUBT = 1.5
#: Bytes of the beginnings that stand in for rare words.
BEGINNINGS = (4, 5, 6, 7)
THRESHOLD = 0.3
#: A passage is reported when chance gives one as good in fewer than one text of so many.
ONE_IN = 1000
_EULER = 0.5772156649


@dataclass
class Model:
    toxic: np.ndarray  # texts by feature slot
    total: np.ndarray
    base: float = 0.1
    decay: float = 1.0  # of the chance of a segment with its score
    log_k: float = 0.0
    slope: float = 1.0
    intercept: float = -3.0

    def scores(self, s: Stretch) -> np.ndarray:
        """Log-odds of each token, less the drift: of the word or the beginning with the surest evidence."""
        surest = np.zeros(len(s.start))
        for slots in features(s):
            toxic = self.toxic[slots] + PRIOR_WEIGHT * self.base
            clean = self.total[slots] - self.toxic[slots] + PRIOR_WEIGHT * (1 - self.base)
            odds = np.log(toxic / clean) - np.log(self.base / (1 - self.base))
            np.maximum(surest, odds - DOUBT * np.sqrt(1 / toxic + 1 / clean), out=surest)
        return surest - DRIFT

    def excess(self, best: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """How far the best segment's score exceeds what chance gives in a text of so many tokens."""
        return self.decay * best - self.log_k - np.log(np.maximum(tokens, 1))

    def probability(self, excess: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * excess + self.intercept, -40, 40)))


def features(s: Stretch) -> Iterator[np.ndarray]:
    """Feature slots of each token, from the most general to the word itself."""
    for kind, h in enumerate([*(s.beginnings(n) for n in BEGINNINGS), s.words()]):
        yield ((h + np.uint64(kind)) % np.uint64(SLOTS)).astype(np.int64)


def best_segment(scores: np.ndarray) -> float:
    """The largest sum of neighbouring scores; 0 when none is positive."""
    if not len(scores):
        return 0.0
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    return float(np.max(sums - np.minimum.accumulate(sums)))


def all_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Every maximal scoring segment (start, end, score), in linear time.

    Each segment knows the nearest earlier one with a smaller sum before its
    start, so the search for it skips all that lie between.
    """
    found: list[list] = []  # start, end, sum before the start, sum at the end, place of that earlier segment
    total = 0.0
    for i, score in enumerate(scores.tolist()):
        before, total = total, total + score
        if score <= 0:
            continue
        new = [i, i + 1, before, total]
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= new[2]:
                j = found[j][4]
            if j < 0 or found[j][3] >= new[3]:
                break
            new = [found[j][0], new[1], found[j][2], new[3]]
            earlier = found[j][4]
            del found[j:]
            j = earlier
        found.append([*new, j])
    return [(a, b, right - left) for a, b, left, right, _ in found]


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts to learn from, with their label and fold; a bounded number, so the labels can be broadcast."""
    rows = (labels.filter("toxic is not null and doc_id is not null").filter(~held_out(F.col("doc_id")))
            .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic")))
    fraction = min(1.0, TRAINING_TEXTS / max(1, rows.count()))
    chosen = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(fraction * 1_000_000))
    # Copies of one text are no further evidence: learn from the first of them.
    first = (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("copy"))
             .join(F.broadcast(chosen), "doc_id").groupBy("copy").agg(F.min("doc_id").alias("doc_id")))
    chosen = chosen.join(F.broadcast(first.select("doc_id")), "doc_id")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS
    return docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id").select(
        "text", (F.col("toxic") > 0).cast("int").alias("toxic"), (fold == 3).alias("tune"))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    toxic, total = np.zeros(SLOTS + 1, dtype=np.int64), np.zeros(SLOTS + 1, dtype=np.int64)
    for batch in batches:
        batch = batch[~batch["tune"]]
        label = batch["toxic"].to_numpy()
        toxic[SLOTS] += int(label.sum())
        total[SLOTS] += len(label)
        for s in stretches(batch["text"], NOT_WORD):
            for slots in features(s):
                seen = np.unique(s.text * SLOTS + slots)  # each feature once a text
                of, slot = seen // SLOTS, seen % SLOTS
                total[:SLOTS] += np.bincount(slot, minlength=SLOTS)
                toxic[:SLOTS] += np.bincount(slot[label[of] > 0], minlength=SLOTS)
    used = np.flatnonzero(total)
    yield pd.DataFrame({"slot": used, "toxic": toxic[used], "total": total[used]})


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from labelled texts outside the held-out fold; one fold of them only tunes the calibration."""
    texts = _labelled(docs, labels)
    counts = (texts.mapInPandas(_count, "slot long, toxic long, total long").groupBy("slot")
              .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total")))
    toxic, total = collect_counts(counts, ["toxic", "total"], SLOTS + 1)
    base = float((toxic[SLOTS] + 1) / (total[SLOTS] + 10))
    model = Model(toxic[:SLOTS], total[:SLOTS], base)
    load = share(docs.sparkSession, model)
    edges = np.linspace(-12, 12, 481)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load()
        for batch in batches:
            batch = batch[batch["tune"]]
            scores, start = _score_tokens(model, batch["text"])
            each = [scores[a:b] for a, b in zip(start[:-1], start[1:])]
            clean = np.repeat(batch["toxic"].to_numpy() == 0, np.diff(start))
            # The batch's histogram of clean tokens travels with its first text.
            spread = np.histogram(np.clip(scores[clean], -12, 12), edges)[0]
            yield pd.DataFrame({"toxic": batch["toxic"].to_numpy(), "tokens": np.diff(start),
                                "best": [best_segment(x) for x in each],
                                "spread": [spread if i == 0 else None for i in range(len(each))]})

    tuned = texts.mapInPandas(measure, "toxic int, tokens long, best double, spread array<long>")
    tuned = tuned.toPandas()
    calibrate(model, tuned["toxic"].to_numpy(), tuned["tokens"].to_numpy(), tuned["best"].to_numpy(),
              np.sum(tuned["spread"].dropna().to_list() or [np.zeros(480)], axis=0), edges)
    return model


def calibrate(model: Model, toxic: np.ndarray, tokens: np.ndarray, best: np.ndarray, spread: np.ndarray,
              edges: np.ndarray) -> None:
    """Set the extreme-value parameters from clean texts, then fit the logistic curve."""
    middle = (edges[1:] + edges[:-1]) / 2
    if spread.sum() and spread @ middle < 0 and spread[middle > 0].any():
        # The decay is the positive root of E[exp(decay * score)] = 1.
        low, high, share = 1e-3, 20.0, spread / spread.sum()
        for _ in range(60):
            half = (low + high) / 2
            low, high = (half, high) if share @ np.exp(half * middle) < 1 else (low, half)
        model.decay = low
    clean = (toxic == 0) & (tokens > 0)
    if clean.any():
        model.log_k = float(np.mean(model.decay * best[clean] - np.log(tokens[clean]))) - _EULER
    if 0 < toxic.sum() < len(toxic):
        x = np.stack([model.excess(best, tokens), np.ones(len(best))], axis=1)
        weights = np.array([0.5, np.log(model.base / (1 - model.base))])
        for _ in range(50):  # Newton steps on the penalised likelihood
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (toxic - p) - 0.1 * weights
            bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
            weights = weights + np.clip(np.linalg.solve(bend, slope), -1, 1)
        model.slope, model.intercept = max(float(weights[0]), 1e-3), float(weights[1])


def _score_tokens(model: Model, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    parts = [(s.text, model.scores(s)) for s in stretches(texts, NOT_WORD)]
    if not parts:
        return np.zeros(0), np.zeros(1, dtype=np.int64)
    return np.concatenate([p[1] for p in parts]), bounds(np.concatenate([p[0] for p in parts]), len(texts))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a column ``toxicity``: score (0 to 1) and passages (first word, end, score).

    All other columns are kept, whatever their names; a column named
    ``toxicity`` is replaced. Null and empty texts get the score of a text
    without any toxic word. Repeated rows score alike.
    """
    load = share(docs.sparkSession, model)

    @F.pandas_udf("score double, passages array<struct<first:long,end:long,score:double>>")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = load()
        for texts in batches:
            scores, start = _score_tokens(model, texts)
            best = np.array([best_segment(scores[a:b]) for a, b in zip(start[:-1], start[1:])])
            excess = model.excess(best, np.diff(start))
            passages: list[list] = [[] for _ in best]
            for i in np.flatnonzero(excess > np.log(ONE_IN)):
                passages[i] = [{"first": a, "end": b, "score": s}
                               for a, b, s in all_segments(scores[start[i]: start[i + 1]])
                               if model.excess(s, start[i + 1] - start[i]) > np.log(ONE_IN)]
            yield pd.DataFrame({"score": model.probability(excess), "passages": passages})

    return docs.withColumn("toxicity", toxicity("text"))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fold."""
    docs = read(spark, root, "documents")
    scored = score(docs.select(F.col("doc_id").cast("long"), "text"), train(docs, read(spark, root, "labels")))
    value = F.col("toxicity.score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), value.alias("score"),
                         (value >= THRESHOLD).cast("int").alias("predicted"), F.col("toxicity.passages"))
