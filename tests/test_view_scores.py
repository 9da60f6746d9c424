"""The ``view`` profile of both indexes against values worked out by hand."""

import pytest

from pawgrid.operators import scores
from pawgrid.operators.lookups import attach_names


def rows_by(df, key):
    return {getattr(r, key): tuple(v for c, v in r.asDict().items() if c != key) for r in df.collect()}


def test_convenience_index(spark):
    norms = spark.createDataFrame([
        ("TPE001", 1, 9.5, 5.0), ("TPE001", 4, None, 2.0),  # 0.27 * 9.5 + 0.15 * 0.5; 0.27 * 5 + 0.15 * 2
        ("TPE002", 2, 2.0, None), ("TPE002", 3, 1.0, None),  # 0.09 * 2 + 0.11; (0.09 + 0.11) * 0.5
        ("KHH001", 1, 9.0, 9.0)], "loc_id string, category_id int, norm_city double, norm_all double")
    assert rows_by(scores.convenience_index_view(norms), "loc_id") == {
        "TPE001": (2.64, 1.65, 2.47, 1, 2), "TPE002": (0.29, 0.1, 0.25, 2, 3), "KHH001": (2.43, 2.43, 2.56, 1, 1)}


def test_attraction_index(spark):
    districts = spark.createDataFrame([("A", 10.0, 1000), ("B", 20.0, 1000), ("C", 10.0, 2000), ("D", 10.0, 500)],
                                      "loc_id string, area double, population long")
    # Removals don't count. Potentials are 10 * (pets / area)^(2/3): 40, 160, 90 and 40.
    regis = spark.createDataFrame([("A", 80, 70), ("B", 1000, 0), ("B", 280, 0), ("C", 270, 300), ("D", 80, 0)],
                                  "loc_id string, regis_count long, removal_count long")
    stores = spark.createDataFrame([(d, 1) for d in "ABBCCC"], "loc_id string, category_id int")
    city = spark.createDataFrame([("A", 5.0), ("B", 2.5), ("C", 8.0)], "loc_id string, score double")
    got = rows_by(scores.attraction_index_view(districts, regis, stores, city), "loc_id")
    assert got == {
        "A": (1, 1, 0.0, 125.0, 0.0, 0.5, 0.0, 0.0),
        "B": (1, 2, 1.0, 15.63, 1.0, 0.25, 0.66, 6.6),
        "C": (1, 3, 0.42, 111.11, 0.13, 0.8, 0.35, 3.55),
        "D": (None, None, 0.0, None, None, None, None, None)}


@pytest.mark.parametrize("with_categories", [False, True])
def test_names(spark, with_categories):
    df = spark.createDataFrame([("A", 1, 0.5), ("X", None, 1.0)], "loc_id string, category_id int, v double")
    districts = spark.createDataFrame([("A", "c", "d")], "loc_id string, city string, district string")
    categories = spark.createDataFrame([(1, "n")], "category_id int, category_name string") if with_categories else None
    got = attach_names(df, districts, categories)
    name = ["category_name"] if with_categories else []
    assert got.columns == ["loc_id", "city", "district", "category_id", *name, "v"]
    assert sorted(map(tuple, got.collect())) == [("A", "c", "d", 1, *(["n"] if name else []), 0.5),
                                                 ("X", None, None, None, *([None] if name else []), 1.0)]
