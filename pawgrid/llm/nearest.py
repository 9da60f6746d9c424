"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Vectors are cut into halves and each half is quantised by itself, so K centroids
a half give K x K fine cells. A query walks the pairs of centroids from the best
summed inner product on, with a heap, until its cells hold enough entries, and
those are reranked on the original vectors. The longest vectors, which the cells
describe worst and every query may want, are compared with every query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawgrid.llm.common import materialize, read, share

NEIGHBOURS = 20
#: Vectors that the centroids are fitted on, at most; every vector is indexed.
TRAINING_VECTORS = 20_000
#: Centroids for each half of a vector.
CENTROIDS = 160
#: Entries that a query reranks: this share of all, and no fewer than so many. Vectors without any structure need
#: about this much for nine in ten true neighbours; clustered ones do with far less.
CANDIDATE_SHARE, CANDIDATES = 0.33, 3000
#: Longest vectors that every query is compared with.
LONGEST = 512
#: Cells are dealt to so many shelves, where entries and queries meet; of either, so many rows in one task.
SHELVES, BLOCK = 16, 10_000


def _valid(vectors: DataFrame) -> DataFrame:
    """vec_id and vec in double precision, without null, zero or non-finite vectors."""
    x = F.col("embedding")
    good = (F.size(x) > 0) & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) & F.exists(
        x, lambda v: v != 0)
    return vectors.filter(F.col("vec_id").isNotNull() & good).select(
        F.col("vec_id").cast("long"), x.cast("array<double>").alias("vec"))


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct usable vectors (vec, ids).

    Of the ids of one vector only as many are kept, from the smallest on, as a
    result can hold: copies never crowd a cell, and nothing that could be
    returned is lost.
    """
    rows = _valid(vectors).withColumn("key", F.xxhash64("vec"))
    rank = F.row_number().over(Window.partitionBy("key", "vec").orderBy("vec_id"))
    return (rows.withColumn("rank", rank).filter(F.col("rank") <= NEIGHBOURS + 1)
            .groupBy("key", "vec").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")).drop("key"))


def centroids(x: np.ndarray, k: int, steps: int = 12, seed: int = 3) -> np.ndarray:
    """k-means centres of the rows of ``x``."""
    rng = np.random.default_rng(seed)
    centres = x[rng.choice(len(x), size=min(k, len(x)), replace=False)]
    for _ in range(steps):
        near = nearest_centre(x, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        n = np.bincount(near, minlength=len(centres))
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def nearest_centre(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(x @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)


def walk(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: int) -> Iterator[tuple[int, int]]:
    """Occupied cells (i, j) by falling ``first[i] + second[j]``, until they hold ``enough`` entries."""
    a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    sizes = sizes[np.ix_(a, b)].tolist()
    first, second, a, b = first[a].tolist(), second[b].tolist(), a.tolist(), b.tolist()
    heap, held = [(-first[0] - second[0], 0, 0)], 0
    while heap and held < enough:
        _, i, j = heap[0]
        if n := sizes[i][j]:
            held += n
            yield a[i], b[j]
        # Each pair is reached once: down the first column, then along its row.
        if j + 1 < len(b):
            heapq.heapreplace(heap, (-first[i] - second[j + 1], i, j + 1))
        else:
            heapq.heappop(heap)
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))


def search(vectors: DataFrame, every: int = 20, share_of: float = CANDIDATE_SHARE) -> DataFrame:
    """For each vector whose id is divisible by ``every``: its nearest others by inner product.

    Returns query_id, rank (from 1), vec_id and score, ties to the smaller id.
    Null, zero and non-finite vectors take no part, nor do those of another
    length than most. Rows with the same id and vector count once. Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    distinct = materialize(usable(vectors))
    widths = distinct.groupBy(F.size("vec").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, n = widths["width"], widths["count"]
    distinct = distinct.filter(F.size("vec") == width)
    half = max(1, width // 2)
    part = min(1.0, TRAINING_VECTORS / n)
    sample = np.stack(distinct.filter(F.pmod(F.xxhash64("vec"), F.lit(1_000_000)) <= int(part * 1_000_000))
                      .select("vec").toPandas()["vec"].to_list() or [np.zeros(width)])
    books = centroids(sample[:, :half], CENTROIDS), centroids(sample[:, half:], CENTROIDS)
    candidates = max(CANDIDATES, int(share_of * n))
    load = share(spark, books)

    @F.pandas_udf("i int, j int")
    def cell(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        first, second = load()
        for batch in batches:
            x = np.stack(batch.to_list()) if len(batch) else np.zeros((0, width))
            yield pd.DataFrame({"i": nearest_centre(x[:, :half], first), "j": nearest_centre(x[:, half:], second)})

    entries = materialize(distinct.withColumn("cell", cell("vec")).select(
        "vec", "ids", "cell.*", F.pmod("cell.i", F.lit(SHELVES)).alias("shelf")))
    counts = entries.groupBy("i", "j").count().toPandas()  # at most one row a cell, and cells are bounded
    sizes = np.zeros((len(books[0]), len(books[1])), dtype=np.int64)
    sizes[counts["i"], counts["j"]] = counts["count"]
    length = F.aggregate("vec", F.lit(0.0), lambda s, v: s + v * v)
    longest = entries.orderBy(length.desc(), F.col("ids")[0]).limit(LONGEST).select("vec", "ids").toPandas()
    load_walk = share(spark, (books, sizes, longest))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (first, second), sizes, longest = load_walk()
        always = np.stack(longest["vec"].to_list())
        for batch in batches:
            rows = []
            for q, vec in zip(batch["query_id"], batch["vec"]):
                cells: dict[int, list[int]] = {}
                for i, j in walk(first @ vec[:half], second @ vec[half:], sizes, candidates):
                    cells.setdefault(i % SHELVES, []).append(i * CENTROIDS + j)
                rows += [(q, vec, shelf, codes, None, None) for shelf, codes in cells.items()]
                rows.append((q, None, -1, None, *_best(vec, always, longest["ids"].to_numpy(), q)))
            yield pd.DataFrame(rows, columns=["query_id", "vec", "shelf", "cells", "ids", "scores"])

    queries = queries_among(vectors, every, width)
    probes = materialize(queries.mapInPandas(probe, "query_id long, vec array<double>, shelf int, cells array<int>, "
                                                    "ids array<long>, scores array<double>"))

    # Entries and queries meet on their shelf, in blocks of bounded size.
    asked = probes.filter("shelf >= 0").groupBy("shelf").count().toPandas()
    split = [(int(shelf), int(-(-int(sizes[shelf::SHELVES].sum()) // BLOCK)), int(-(-m // BLOCK)))
             for shelf, m in zip(asked["shelf"], asked["count"])]

    def blocks() -> DataFrame:
        return F.broadcast(spark.createDataFrame(split, "shelf int, es int, qs int"))

    left = (entries.join(blocks(), "shelf").withColumn("e", F.pmod(F.xxhash64("vec"), F.col("es")).cast("int"))
            .withColumn("q", F.explode(F.sequence(F.lit(0), F.col("qs") - 1))))
    right = (probes.filter("shelf >= 0").select("query_id", "vec", "shelf", "cells").join(blocks(), "shelf")
             .withColumn("q", F.pmod(F.xxhash64("query_id"), F.col("qs")).cast("int"))
             .withColumn("e", F.explode(F.sequence(F.lit(0), F.col("es") - 1))))

    def rerank(entries: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(entries) and len(asked):
            x, own = np.stack(entries["vec"].to_list()), (entries["i"] * CENTROIDS + entries["j"]).to_numpy()
            ids = entries["ids"].to_numpy()
            for q, vec, cells in zip(asked["query_id"], asked["vec"], asked["cells"]):
                probed = np.zeros(CENTROIDS * CENTROIDS, dtype=bool)
                probed[cells] = True
                rows.append((q, *_best(vec, x, ids, q, probed[own])))
        return pd.DataFrame(rows, columns=["query_id", "ids", "scores"])

    found = left.groupBy("shelf", "e", "q").cogroup(right.groupBy("shelf", "e", "q")).applyInPandas(
        rerank, "query_id long, ids array<long>, scores array<double>")
    found = found.unionByName(probes.filter("shelf = -1").select("query_id", "ids", "scores"))
    pairs = (found.select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("x"))
             .select("query_id", F.col("x.ids").alias("vec_id"), F.col("x.scores").alias("score"))
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= NEIGHBOURS)
            .select("query_id", F.col("rank").cast("int"), "vec_id", "score"))


def queries_among(vectors: DataFrame, every: int, width: int) -> DataFrame:
    """The usable vectors that are searched for: query_id, vec."""
    return (_valid(vectors.filter(F.col("vec_id") % every == 0)).filter(F.size("vec") == width)
            .select(F.col("vec_id").alias("query_id"), "vec").dropDuplicates(["query_id"]))


def _best(vec: np.ndarray, x: np.ndarray, ids: np.ndarray, query: int, among: np.ndarray | None = None
          ) -> tuple[list[int], list[float]]:
    """The ids ``among`` the rows of ``x`` that can be the query's nearest, with their scores."""
    rough = x @ vec
    if among is not None:
        rough[~among] = -np.inf
    least = np.partition(rough, -NEIGHBOURS - 1)[-NEIGHBOURS - 1] if len(rough) > NEIGHBOURS + 1 else -np.inf
    # The product's rounding depends on its shape, so close ones are kept and summed again in one fixed order.
    keep = np.flatnonzero((rough >= least - 1e-9 * (1 + abs(least))) if np.isfinite(least) else np.isfinite(rough))
    scores, ids = (x[keep] * vec).sum(axis=1), ids[keep]
    pairs = sorted((-float(s), int(v)) for s, own in zip(scores, ids) for v in own if v != query)[:NEIGHBOURS]
    return [v for _, v in pairs], [-s for s, _ in pairs]


def nearest_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    return search(read(spark, root, "embeddings"))
