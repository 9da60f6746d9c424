"""Hard negatives for contrastive training: rows of another label that score close below an anchor's positives.

Vectors become integers, so that scores are exact. Every row also gets a
one-bit code: the signs of its randomly rotated vector, stored with the vector's
alignment, its length along the code. Counting bits that a code shares with the
bit planes of a rotated anchor estimates their inner product; the parts of both
vectors that the code leaves over bound the error by the Cauchy-Schwarz
inequality. Only pairs whose interval reaches what can still enter a result are
scored on the integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawgrid.llm.common import materialize, share

#: Positives of an anchor, and negatives for each of them.
POSITIVES, NEGATIVES = 5, 3
#: A negative scores this many per cent of the positive's score, at least and at most.
LOWEST, HIGHEST = 50, 95
#: Vector components are multiplied by this and rounded down.
SCALE = 256
#: Anchors broadcast at a time, about; the rows are read twice for each such block.
ANCHORS = 50_000
#: Anchors compared with a batch of rows at a time: few, so that the tables of pairs stay in the processor's cache.
TILE = 32
#: Bits for each component of a rotated anchor.
PLANES = 6
#: Highest level of a component.
LEVELS = 2 ** PLANES - 1
#: Widens intervals by more than single precision can lose, as a share of both lengths.
ROUNDING = 1e-5


def usable(vectors: DataFrame, anchor: Column) -> DataFrame:
    """(vec_id, label, vec, anchor) with vec in integers, written once and dealt over the tasks by id.

    Rows without id or label, without a vector, with a null or non-finite
    component, or with another number of components than most rows take no part.
    """
    x = F.col("embedding")
    whole = F.size(x) > 0
    finite = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    good = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"),
        F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE)).alias("vec"), anchor.alias("anchor"))
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = materialize(good.repartition(parts, "vec_id"))
    length = rows.agg(F.mode(F.size("vec"), True)).first()[0]
    return rows.filter(F.size("vec") == F.lit(length))


def rotation(n: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(n, n)))[0]


def _pack(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


class Codes:
    """One-bit codes of the rows of ``vectors``, with alignments and what the codes leave over."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        rotated = vectors @ turn
        self.bits = _pack(rotated > 0)
        self.ones = np.bitwise_count(self.bits).sum(axis=1, dtype=np.int32)
        aligned = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
        squared = (rotated ** 2).sum(axis=1)
        self.aligned = aligned.astype(np.float32)
        self.length = np.sqrt(squared).astype(np.float32)
        self.left = np.sqrt(np.maximum(squared - aligned ** 2, 0)).astype(np.float32)


class Planes:
    """Rotated anchors of length 1 in ``PLANES`` bits a component, as bit planes."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        rotated = vectors @ turn
        length = np.sqrt((rotated ** 2).sum(axis=1, keepdims=True))
        rotated /= np.maximum(length, 1e-300)
        highest = np.abs(rotated).max(axis=1, keepdims=True)
        step = np.maximum(2 * highest / LEVELS, 1e-300)
        levels = np.rint((rotated + highest) / step).astype(np.int64)
        near = step * levels - highest
        self.bits = [_pack((levels >> j) & 1 == 1) for j in range(PLANES)]
        # Columns, to be combined with the rows' values.
        self.length = length.astype(np.float32)
        self.step = (step / np.sqrt(rotated.shape[1])).astype(np.float32)
        self.rest = (LEVELS * rotated.shape[1] / 2 - levels.sum(axis=1, keepdims=True)).astype(np.float32)
        self.squared = ((near ** 2).sum(axis=1, keepdims=True) + ROUNDING).astype(np.float32)
        self.error = (np.sqrt(((rotated - near) ** 2).sum(axis=1, keepdims=True)) + ROUNDING).astype(np.float32)

    def interval(self, part: slice, rows: Codes) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the inner products of the anchors in ``part`` with all rows."""
        shared = np.zeros((len(self.length[part]), len(rows.ones)), dtype=np.int32)
        for j, plane in enumerate(self.bits):
            for word in range(plane.shape[1]):
                both = np.bitwise_count(plane[part, word, None] & rows.bits[None, :, word])
                shared += both.astype(np.int32) << j
        along = self.step[part] * ((2 * shared - LEVELS * rows.ones).astype(np.float32) + self.rest[part])
        across = np.sqrt(self.squared[part] - along ** 2)
        width = across * rows.left + self.error[part] * rows.length
        middle = along * rows.aligned
        return self.length[part] * (middle - width), self.length[part] * (middle + width)


def exact_scores(anchors: np.ndarray, rows: np.ndarray, fits: np.ndarray, lowest: np.ndarray,
                 highest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and integer inner products of the pairs in ``fits`` that score between their anchor's two bounds."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * anchors.shape[1]
    if largest < 2 ** 53 and 16 * np.count_nonzero(fits) > fits.size:
        # No sum leaves the range in which floating numbers are whole, so one product gives them all.
        kind = np.float32 if largest < 2 ** 24 else np.float64
        scores = anchors.astype(kind) @ rows.astype(kind).T
        a, r = np.nonzero(fits & (scores >= lowest.astype(kind)[:, None]) & (scores <= highest.astype(kind)[:, None]))
        return a, r, scores[a, r].astype(np.int64)
    a, r = np.nonzero(fits)
    score = np.einsum("ij,ij->i", anchors[a], rows[r])
    good = (score >= lowest[a]) & (score <= highest[a])
    return a[good], r[good], score[good]


def _top(group: np.ndarray, score: np.ndarray, ident: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best of each group: highest scores first, ties by smaller id."""
    order = np.lexsort((ident, -score, group))
    ordered = group[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


class Search:
    """The best rows found so far for ``lists`` lists of every anchor of a block, which is in order of labels.

    ``lowest`` and ``highest`` (anchors x lists) bound the scores that a list
    takes; it takes rows of the anchor's label if ``same``, else of other labels.
    """

    def __init__(self, block: dict, k: int, lowest: np.ndarray, highest: np.ndarray, same: bool):
        self.block, self.k, self.same = block, k, same
        self.lowest, self.highest = lowest.copy(), highest
        self.turn = rotation(block["vec"].shape[1])
        self.planes = Planes(block["vec"], self.turn)
        labels, self.first, self.label = np.unique(block["label"], return_index=True, return_inverse=True)
        self.labels = pd.Index(labels)
        #: Lists, scores and ids of the rows kept, by the first anchor of their tile.
        self.kept: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def add(self, ident: np.ndarray, label: np.ndarray, vec: np.ndarray) -> None:
        """Compare rows with the anchors whose lists may take them and keep what enters a list."""
        label = self.labels.get_indexer(label)  # -1 if no anchor has it
        if not self.same:
            self._compare(0, len(self.label), ident, label, vec)
            return
        ends = np.append(self.first[1:], len(self.label))
        for one in np.unique(label[label >= 0]):
            rows = np.flatnonzero(label == one)
            self._compare(self.first[one], ends[one], ident[rows], label[rows], vec[rows])

    def _compare(self, first: int, end: int, ident: np.ndarray, label: np.ndarray, vec: np.ndarray) -> None:
        """Compare rows with the anchors from ``first`` to before ``end``."""
        codes, lists = Codes(vec, self.turn), self.lowest.shape[1]
        for at in range(first, end, TILE):
            part = slice(at, min(at + TILE, end))
            lowest, highest = self.lowest[part].min(axis=1), self.highest[part].max(axis=1)
            low, high = self.planes.interval(part, codes)
            fits = (high >= lowest.astype(np.float32)[:, None]) & (low <= highest.astype(np.float32)[:, None])
            if not self.same:
                fits &= self.label[part, None] != label
            a, r, score = exact_scores(self.block["vec"][part], vec, fits, lowest, highest)
            other = self.block["id"][part][a] != ident[r]
            a, r, score = a[other] + at, r[other], score[other]
            pair, which = np.nonzero((score[:, None] >= self.lowest[a]) & (score[:, None] <= self.highest[a]))
            if len(pair):
                self._keep(at, a[pair] * lists + which, score[pair], ident[r[pair]])

    def _keep(self, at: int, *found: np.ndarray) -> None:
        """Enter rows into the lists of the tile at ``at``; a full list then takes no score below its last."""
        if at in self.kept:
            found = tuple(map(np.concatenate, zip(self.kept[at], found)))
        best = _top(*found, self.k)
        self.kept[at] = group, score, _ = tuple(column[best] for column in found)
        full, counts = np.unique(group, return_counts=True)
        last = np.cumsum(counts)[counts == self.k] - 1
        self.lowest.reshape(-1)[full[counts == self.k]] = score[last]

    def found(self) -> pd.DataFrame:
        """All rows kept."""
        return pd.concat([pd.DataFrame(dict(zip(("list", "score", "id"), kept))) for kept in self.kept.values()]
                         or [pd.DataFrame({"list": [], "score": [], "id": []}, dtype="int64")])


FOUND = "list long, id long, score long"


def _best(rows: DataFrame, block: dict, k: int, lowest: np.ndarray, highest: np.ndarray, same: bool) -> DataFrame:
    """(list, id, score, rank) of the k best rows for each list of the block's anchors."""
    load: Callable[[], object] = share(rows.sparkSession, (block, k, lowest, highest, same))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = None
        for batch in batches:
            if len(batch):
                search = search or Search(*load())
                search.add(batch["vec_id"].to_numpy(), batch["label"].to_numpy(dtype=str), np.stack(batch["vec"]))
        if search:
            yield search.found()

    rank = F.row_number().over(Window.partitionBy("list").orderBy(F.desc("score"), "id"))
    found = rows.select("vec_id", "label", "vec").mapInPandas(find, FOUND)
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def _mine_block(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Hard negatives of one block of anchors."""
    got = anchors.select("vec_id", "label", "vec").toPandas()
    got = got.iloc[np.lexsort((got["vec_id"], got["label"].to_numpy(dtype=str)))]
    block = {"id": got["vec_id"].to_numpy(), "label": got["label"].to_numpy(dtype=str), "vec": np.stack(got["vec"])}
    edge, n = np.iinfo(np.int64), len(got)
    found = _best(rows, block, POSITIVES, np.full((n, 1), edge.min), np.full((n, 1), edge.max), True).toPandas()
    at = found["list"].to_numpy(), found["rank"].to_numpy() - 1
    # Lists without a positive take no score.
    lowest, highest = np.full((n, POSITIVES), edge.max), np.full((n, POSITIVES), edge.min)
    score = found["score"].to_numpy()
    lowest[at], highest[at] = -(-LOWEST * score // 100), HIGHEST * score // 100
    positives = rows.sparkSession.createDataFrame(pd.DataFrame({
        "list": at[0] * POSITIVES + at[1], "anchor_id": block["id"][at[0]], "positive_id": found["id"],
        "positive_score": score}), "list long, anchor_id long, positive_id long, positive_score long")
    negatives = _best(rows, block, NEGATIVES, lowest, highest, False)
    return negatives.join(F.broadcast(positives), "list").select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(vectors: DataFrame, anchor: Column) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (vec_id, embedding, label) for which ``anchor`` holds.

    An anchor's positives are the ``POSITIVES`` other rows of its label that
    score highest; for each of them the best ``NEGATIVES`` rows of other labels
    are returned whose score is ``LOWEST`` to ``HIGHEST`` per cent of the
    positive's. Ties go to the smaller id. See ``usable`` for rows that take no
    part. A repeated row is one more candidate, but no row is compared with its
    own id, and of anchors with the same id one counts. Other columns are ignored.

    Anchors are searched in blocks, each small enough to broadcast; the rows stay
    where they are.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, F.coalesce(anchor, F.lit(False)))
    anchors = rows.filter("anchor").dropDuplicates(["vec_id"])
    blocks = -(-anchors.count() // ANCHORS)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1)))
    out = spark.createDataFrame([], SCHEMA)
    for i in range(blocks):
        out = out.unionByName(_mine_block(rows, anchors.filter(block == i)))
    return out
