"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawgrid.llm.common import materialize, small_batches

#: Edges that a task folds at a time.
PIECE = 1 << 18


def components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (a, b): node and component, the smallest node that it is connected with.

    First every task folds its edges, piece by piece: each node is tied to the
    smallest one that the piece connects it with. When more edges are left than
    fit in a piece, rounds of joins connect what the pieces have found. Every
    round hooks the larger neighbours of each node to its smallest one, then
    the smaller ones too, so long chains fold in a logarithmic number of
    rounds. Edges are only replaced by others, never multiplied.
    """
    small_batches(edges.sparkSession)
    edges = materialize(_fold(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).filter("a <> b")))
    pieces = -(-edges.count() // PIECE)
    edges = materialize(_fold(edges.coalesce(max(1, pieces))))
    while pieces > 1:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _hook(both, F.col("b") > F.col("a")).distinct()
        edges = materialize(_hook(edges, F.lit(True)).distinct())
        if _settled(edges):
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def smallest_connected(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the edges (a, b) but the smallest of each component, and that smallest one for each."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a):]
    low = np.arange(len(nodes))
    while len(a):
        np.minimum.at(low, np.maximum(a, b), np.minimum(a, b))
        while (low[low] != low).any():
            low = low[low]
        a, b = low[a], low[b]
        a, b = a[a != b], b[a != b]
    tied = np.flatnonzero(low != np.arange(len(nodes)))
    return nodes[tied], nodes[low[tied]]


def _fold(edges: DataFrame) -> DataFrame:
    """The edges of each piece, replaced by one from every node to the smallest that it is connected with there."""
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if held and sum(map(len, held)) + len(batch) > PIECE:
                yield tie(held)
                held = []
            held.append(batch)
        if held:
            yield tie(held)

    def tie(held: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(held)
        return pd.DataFrame(dict(zip("ab", smallest_connected(rows["a"].to_numpy(), rows["b"].to_numpy()))))

    return edges.mapInPandas(fold, "a long, b long")


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one edge to a smaller one, or only edges from larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("roles")).agg(F.max("roles")).first()[0] in (None, 1)


def _hook(edges: DataFrame, moved: F.Column) -> DataFrame:
    """Connect the ``moved`` neighbours b of every node a, and a itself, to the smallest of them all."""
    low = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = edges.join(low, "a")
    hooked = joined.filter(moved).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return hooked.unionByName(low.select("a", F.col("low").alias("b"))).filter("a <> b")
