"""Splitting a corpus into shards of nearly equal bytes, equal texts together.

Rows with the same text form a group that must not be split. Groups are dealt
to shards by Karmarkar-Karp differencing: the two partial partitions with the
largest spread are combined in opposite order, so that large parts meet small
ones, until one is left. Buckets of groups are solved in parallel, and their
partial partitions are then combined the same way, level by level.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawgrid.llm.common import materialize, read

SHARDS = 40
#: Bytes that a row takes besides its text.
ROW_BYTES = 16
#: Groups solved in one task, partial partitions combined in one task, and rows numbered in one.
BUCKET_GROUPS, COMBINED, NUMBERED_ROWS = 16_384, 1024, 50_000


def differencing(parts: np.ndarray) -> np.ndarray:
    """Combine partial partitions (one per row, a column per shard) into one.

    Returns, for every row and column, the shard that this part goes to.
    """
    n, k = parts.shape
    order = np.argsort(-parts, axis=1, kind="stable")  # columns of each node, largest part first
    sums = list(np.take_along_axis(parts, order, axis=1))
    heap = [(-int(s[0] - s[-1]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    joins = []  # (left, right, where the left's and the right's columns go)
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        both = sums[a] + sums[b][::-1]
        to = np.argsort(-both, kind="stable")
        place = np.empty(k, dtype=np.int16)
        place[to] = np.arange(k, dtype=np.int16)
        joins.append((a, b, place))
        sums[a] = sums[b] = None
        sums.append(both[to])
        heapq.heappush(heap, (-int(sums[-1][0] - sums[-1][-1]), len(sums) - 1))
    where = {len(sums) - 1: np.arange(k, dtype=np.int16)}
    for node in range(len(sums) - 1, n - 1, -1):
        a, b, place = joins[node - n]
        down = where.pop(node)[place]
        where[a], where[b] = down, down[::-1]
    out = np.empty((n, k), dtype=np.int32)
    for i in range(n):
        out[i, order[i]] = where[i]
    return out


def _solve_groups(shards: int):
    def solve(groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values(["size", "h1", "h2"], ascending=[False, True, True], ignore_index=True)
        parts = np.zeros((len(groups), shards), dtype=np.int64)
        parts[:, 0] = groups["size"]
        return groups.assign(part=differencing(parts)[:, 0])[["h1", "h2", "node", "part", "size"]]

    return solve


def _combine(shards: int):
    def combine(sums: pd.DataFrame) -> pd.DataFrame:
        nodes = np.sort(sums["node"].unique())
        parts = np.zeros((len(nodes), shards), dtype=np.int64)
        np.add.at(parts, (np.searchsorted(nodes, sums["node"]), sums["part"]), sums["size"])
        to = differencing(parts)
        return pd.DataFrame({"node": np.repeat(nodes, shards), "part": np.tile(np.arange(shards), len(nodes)),
                             "up": np.repeat(nodes, shards) // COMBINED, "to": to.ravel(), "size": parts.ravel()})

    return combine


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per row: doc_id, size, text_crc32, shard and slot (its gapless place there).

    Shards differ in bytes by little more than nothing unless one text's copies
    together exceed a shard's fair share: equal texts always share a shard. A
    null text counts as an empty one. Repeated rows each get a slot; other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("h1"),
                       F.xxhash64(text, F.lit(1)).alias("h2"))
    n = docs.count()
    buckets = -(-n // BUCKET_GROUPS) or 1
    groups = (rows.groupBy("h1", "h2").agg(F.sum("size").alias("size"))
              .withColumn("node", F.pmod("h1", F.lit(buckets))))
    solved = materialize(groups.groupBy("node").applyInPandas(
        _solve_groups(shards), "h1 long, h2 long, node long, part int, size long"))

    # (node, part) -> shard, through the levels of combined partial partitions
    level = solved.groupBy("node", "part").agg(F.sum("size").alias("size"))
    route = None
    while True:
        combined = materialize(level.groupBy((F.col("node") / COMBINED).cast("long")).applyInPandas(
            _combine(shards), "node long, part int, up long, to int, size long"))
        step = combined.select("node", "part", "up", "to")
        if route is None:
            route = step
        else:
            route = (route.join(step.toDF("up", "to", "up2", "to2"), ["up", "to"])
                     .select("node", "part", F.col("up2").alias("up"), F.col("to2").alias("to")))
        if buckets <= COMBINED:
            break
        buckets = -(-buckets // COMBINED)
        level = combined.groupBy(F.col("up").alias("node"), F.col("to").alias("part")).agg(F.sum("size").alias("size"))

    dealt = solved.join(route, ["node", "part"]).select("h1", "h2", F.col("to").alias("shard"))
    dealt = materialize(rows.join(dealt, ["h1", "h2"]).drop("h1", "h2"))

    block = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(-(-n // (shards * NUMBERED_ROWS)) or 1))
    dealt = dealt.withColumn("block", block)
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
               .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    inside = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32"))
    return (dealt.withColumn("inside", inside).join(offsets, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("inside") - 1).alias("slot")))


def sharding_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return shard(read(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
