"""Hard negatives against a full comparison, on made-up vectors with ties, copies and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pawgrid.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, score string, anchor string"


def every_pair(rows):
    """All results, from the scores of every anchor with every usable row."""
    good = [(i, np.floor(256 * np.array(x, dtype=float)).astype(int), label) for i, x, label in rows
            if i is not None and label is not None and x and None not in x and np.isfinite(x).all()]
    out = []
    for i, x, label in {row[0]: row for row in good}.values():
        if i % 10:
            continue
        scored = sorted((-int(x @ y), j, other) for j, y, other in good if j != i)
        for s, positive, _ in [r for r in scored if r[2] == label][:5]:
            near = [r for r in scored if r[2] != label and 50 * -s <= 100 * -r[0] <= 95 * -s][:3]
            out += [(i, positive, k, j, -s, -n) for k, (n, j, _) in enumerate(near, 1)]
    return sorted(out)


def made_up_vectors(n, length, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, length))
    x = centres[rng.integers(0, 4, n)] + rng.normal(size=(n, length))
    x[n // 2:] = np.rint(x[n // 2:])  # many equal scores
    x[3] = x[5] = x[10]
    rows = [(i, v, int(label)) for i, (v, label) in enumerate(zip((x / 8).astype(np.float32).tolist(),
                                                                 rng.integers(0, 3, n)))]
    return rows + [(n, None, 1), (n + 1, [0.5, None] + [0.0] * (length - 2), 1), (n + 2, [float("nan")] * length, 1),
                   (n + 3, [float("inf")] * length, 1), (n + 4, [0.5] * length, None), (n + 5, [0.0] * length, 0),
                   (n + 6, [], 2), (None, [0.5] * length, 0)]


@pytest.mark.parametrize("length,anchors", [(5, 50_000), (70, 12)])
def test_equals_full_comparison(spark, monkeypatch, length, anchors):
    monkeypatch.setattr(H, "ANCHORS", anchors)
    rows = made_up_vectors(300, length, length)
    vectors = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    got = H.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == every_pair(rows)


def test_vectors_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    rows = made_up_vectors(60, 5, 1)
    vectors = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).mapInPandas(count, SCHEMA)
    assert H.hard_negatives(vectors, F.col("vec_id") % 10 == 0).count() == len(every_pair(rows))
    assert computed.value == len(rows)


def test_vectors_of_another_length_take_no_part(spark):
    rows = made_up_vectors(60, 5, 1)
    longer = [(i, [9.0] * 6, i % 3) for i in range(100, 130)]
    vectors = spark.createDataFrame([(*r, "x", "y") for r in rows + longer], SCHEMA)
    got = H.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == every_pair(rows)


def test_repeated_rows_are_further_candidates(spark):
    rows = made_up_vectors(120, 9, 4)
    rows += [rows[i] for i in (7, 8, 9, 20)] + [(i, rows[i][1], (rows[i][2] + 1) % 3) for i in (11, 12, 13)]
    vectors = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    got = H.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == every_pair(rows)


@pytest.mark.parametrize("size", [1, 10 ** 4, 10 ** 7])  # sums that fit single precision, double precision, integers
def test_exact_scores(size):
    rng = np.random.default_rng(1)
    anchors, rows = (rng.integers(-100, 100, (n, 6)) * size for n in (8, 40))
    product, fits = anchors @ rows.T, rng.random((8, 40)) < 0.7
    lowest, highest = np.sort(product, axis=1)[:, [5, 30]].T
    a, r, score = H.exact_scores(anchors, rows, fits, lowest, highest)
    wanted = fits & (product >= lowest[:, None]) & (product <= highest[:, None])
    assert (np.argwhere(wanted) == np.column_stack((a, r))).all()
    assert (score == product[wanted]).all()


def test_positives_are_sought_among_rows_of_the_label(monkeypatch):
    compared, interval = [], H.Planes.interval

    def counted(planes, part, rows):
        low, high = interval(planes, part, rows)
        compared.append(low.size)
        return low, high

    monkeypatch.setattr(H.Planes, "interval", counted)
    rng = np.random.default_rng(2)
    block = {"id": np.arange(100), "label": np.repeat(["a", "b", "c", "d"], 25), "vec": rng.integers(-99, 99, (100, 8))}
    edge = np.iinfo(np.int64)
    search = H.Search(block, 5, np.full((100, 1), edge.min), np.full((100, 1), edge.max), True)
    search.add(np.arange(100, 140), np.repeat(["b", "d", "e", "f"], 10), rng.integers(-99, 99, (40, 8)))
    assert sum(compared) == 2 * 25 * 10  # no rows of other labels, and nothing before the first rows come


@pytest.mark.parametrize("length,scale", [(33, 256), (700, 256), (33, 10 ** 5)])
def test_intervals_hold_every_score(length, scale):
    rng = np.random.default_rng(3)
    x = np.floor(scale * rng.normal(size=(200, length)) * rng.exponential(size=(200, 1))).astype(np.int64)
    x[7] = 0
    x[8] = x[9] = scale
    turn = H.rotation(length)
    x[10] = np.rint(100 * scale * turn.sum(axis=1))  # rotated, it equals its code
    planes, rows = H.Planes(x[:50], turn), H.Codes(x, turn)
    low, high = planes.interval(slice(0, 50), rows)
    exact = x[:50] @ x.T
    assert low.dtype == high.dtype == np.float32  # half the memory to pass through for every pair
    assert (low <= exact).all() and (exact <= high).all()


def test_without_anchors_or_rows(spark):
    vectors = spark.createDataFrame([(1, [0.5], 1, "", ""), (10, [0.5], 2, "", "")], SCHEMA)
    assert H.hard_negatives(vectors, F.lit(False)).count() == 0
    assert H.hard_negatives(vectors, F.col("vec_id") == 10).count() == 0
    assert H.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
