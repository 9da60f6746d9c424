"""Connected components against a plain search, and the number of jobs that counts take."""

import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from pawgrid.llm import common, components


def plain(edges):
    low = {n: n for e in edges for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def random_edges():
    r = np.random.default_rng(3)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    star = [(i, 2500) for i in range(2000, 2100)]
    pairs = [tuple(map(int, r.integers(0, 400, 2))) for _ in range(180)]
    return [(a, b) for a, b in chain + star + pairs + pairs[:20] if a != b]


def jobs(spark, act):
    """What ``act`` returns, and how many jobs it ran."""
    group = str(uuid.uuid4())
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        found = act()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return found, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


@pytest.mark.parametrize("piece", [components.PIECE, 40])
def test_components_match_a_plain_search(spark, monkeypatch, piece):
    monkeypatch.setattr(components, "PIECE", piece)
    monkeypatch.setattr(common, "BATCH_ROWS", 20)
    edges = random_edges()
    rows = spark.createDataFrame([*edges, (5000, 5000), (None, 3)], "a long, b long").repartition(7)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        found = [(r["node"], r["component"]) for r in components.components(rows).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(found) == len(dict(found)) and dict(found) == plain(edges)


def test_no_edges_give_no_components(spark):
    assert components.components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_a_long_chain_takes_few_jobs(spark):
    chain = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found, n = jobs(spark, lambda: components.components(chain))
    assert found.filter("component <> 0").isEmpty() and found.count() == 3001
    assert 1 <= n <= 6


def test_counts_reach_the_driver_in_one_go(spark):
    """However many partitions hold them."""
    kept = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counts = spark.range(0, 1 << 16, 100).select(F.col("id").alias("slot"), (F.col("id") % 7).alias("n"))
        (found,), n = jobs(spark, lambda: common.collect_counts(counts, ["n"], 1 << 16))
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    wanted = np.zeros(1 << 16)
    wanted[::100] = np.arange(0, 1 << 16, 100) % 7
    assert (found == wanted).all() and 1 <= n <= 4
