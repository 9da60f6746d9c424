"""Hot keys and repartitioning: results must not depend on how rows are spread over tasks."""

import random

import pandas as pd
from pyspark.sql import functions as F

from pawgrid.operators import ids
from pawgrid.operators.common import first_by, last_by
from pawgrid.operators.records import fold_records
from pawgrid.plans.discovery import continue_ids_by_kind


def hot_rows(n=30_000, seed=7):
    # Made-up fetch rows: one place holds a third of them.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else f"p{rnd.randrange(2000)}"
        rows.append((key, rnd.randrange(10_000), f"name{rnd.randrange(50)}", float(rnd.randrange(50)) / 10))
    return rows


def test_first_and_last_by_with_hot_key_match_pandas(spark):
    rows = hot_rows()
    df = spark.createDataFrame(rows, "k string, t int, name string, rating double")
    pdf = pd.DataFrame(rows, columns=["k", "t", "name", "rating"])
    want_first = pdf.sort_values(["k", "t", "name", "rating"]).groupby("k").head(1)
    want_last = pdf.sort_values(["k", "t", "name", "rating"]).groupby("k").tail(1)
    for parts in (1, 13):
        got_first = first_by(df.repartition(parts), ["k"], ["t"]).toPandas()
        got_last = last_by(df.repartition(parts), ["k"], ["t"]).toPandas()
        for got, want in ((got_first, want_first), (got_last, want_last)):
            g = got.sort_values("k").reset_index(drop=True)
            w = want.sort_values("k").reset_index(drop=True)[list(g.columns)]
            pd.testing.assert_frame_equal(g, w, check_dtype=False)


def test_dedupe_plan_combines_before_shuffle(spark):
    df = spark.createDataFrame(hot_rows(3000), "k string, t int, name string, rating double")
    plan = first_by(df, ["k"], ["t"])._jdf.queryExecution().executedPlan().toString()
    # A partial aggregate runs below the exchange, so a hot key leaves each task as one row.
    assert plan.index("Exchange") < plan.rindex("Aggregate")
    assert "Window" not in plan


def test_number_rows_dense_and_stable_across_partitionings(spark):
    rows = [(f"k{i % 7}", i) for i in range(20_000)]
    df = spark.createDataFrame(rows, "kind string, v int")
    a = {(r.kind, r.v): r.position for r in ids.number_rows(df.repartition(1), ["kind", "v"]).collect()}
    b = {(r.kind, r.v): r.position for r in ids.number_rows(df.repartition(17), ["kind", "v"], partitions=5).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(rows) + 1))
    order = sorted(a, key=lambda kv: (kv[0], kv[1]))
    assert [a[k] for k in order] == list(range(1, len(rows) + 1))


def test_continue_ids_one_pass_for_all_kinds(spark):
    existing = spark.createDataFrame([("a1", "sal0003"), ("b1", "res0010"), ("c1", "hp0001")],
                                     "place_id string, id string")
    # Made-up candidates: most are new salons, so one kind holds nearly all rows.
    cands = [(f"s{i:05d}", 4) for i in range(3000)] + [("r1", 2), ("r0", 2), ("a1", 4), ("c1", 2)]
    candidates = spark.createDataFrame(cands, "place_id string, category_id int")
    got = {r.place_id: (r.category_id, r.id) for r in continue_ids_by_kind(
        existing, candidates.repartition(9), {4: "sal", 2: "res", 5: "supl"}, "category_id").collect()}
    assert got["a1"] == (4, "sal0003") and got["b1"] == (2, "res0010") and "c1" not in got
    assert got["r0"] == (2, "res0011") and got["r1"] == (2, "res0012")
    assert got["s00000"] == (4, "sal0004") and got["s02999"] == (4, "sal3003")
    assert len({v[1] for v in got.values()}) == len(got)


def test_fold_records_with_one_huge_page(spark):
    # One page holds most blocks; grouping is by (page, record), so it spreads over tasks.
    blocks = [(0, i, f"b{i}") for i in range(7 * 5000)] + [(1, i, f"c{i}") for i in range(14)]
    df = spark.createDataFrame(blocks, "page int, pos int, block string").repartition(11)
    out = fold_records(df, list("abcdefg"))
    assert out.count() == 5002
    r = out.filter((F.col("page") == 0) & (F.col("record_no") == 4999)).first()
    assert (r.a, r.g, r.complete) == ("b34993", "b34999", True)
