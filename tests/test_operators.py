"""Small operators on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from pawgrid.functions.hours import free_text_weekly_hours
from pawgrid.functions.text import normalize_address
from pawgrid.operators.lookups import first_lookup_match
from pawgrid.__main__ import available_jobs, main
from pawgrid.functions.payload import parse_list
from pawgrid.operators.common import (conform, drop_strict, preview, rename_positional, rename_synonyms, stamp,
                                      union_all, union_pairs)
from pawgrid.functions.text import parse_decimal_text
from pawgrid.operators.filters import drop_through_marker, require
from pawgrid.operators.lookups import attach_category
from pawgrid.operators.quantiles import attach_group_quantiles
from pawgrid.operators.scores import availability, bayes_rating, robust_scale
from pawgrid.session import scale_settings


def test_attach_category_left_join(spark):
    cats = spark.createDataFrame([(4, "寵物美容", "salon"), (2, "寵物餐廳", "restaurant")],
                                 "category_id int, category_name string, category_eng string")
    stores = spark.createDataFrame([("s1", "寵物美容"), ("s2", "不明"), ("s3", None)], "id string, category string")
    got = sorted((r.id, r.category_id) for r in attach_category(stores, cats).collect())
    assert got == [("s1", 4), ("s2", None), ("s3", None)]
    assert attach_category(stores, cats).columns == ["id", "category_id"]


def test_union_pairs(spark):
    frames = [spark.createDataFrame([(c, a)], "city string, animal int") for c in "AB" for a in (0, 1)]
    frames.append(spark.createDataFrame([("C", 0)], "city string, animal int"))
    pairs = union_pairs(frames)
    assert [sorted(map(tuple, p.collect())) for p in pairs] == [
        [("A", 0), ("A", 1)], [("B", 0), ("B", 1)], [("C", 0)]]


def test_preview_orders_then_limits(spark):
    df = spark.createDataFrame([(i, (i * 7) % 10) for i in range(10)], "id int, v int")
    assert [r.id for r in preview(df, 3, ["v", "id"]).collect()] == [0, 3, 6]


def test_conform_rename_and_drop(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "x int, y string, z double")
    assert conform(df, ["z", "x"]).columns == ["z", "x"]
    with pytest.raises(ValueError):
        conform(df, ["x", "w"])
    assert drop_strict(df, ["y"]).columns == ["x", "z"]
    with pytest.raises(ValueError):
        drop_strict(df, ["w"])
    assert rename_positional(df, ["a", "b", "c"]).columns == ["a", "b", "c"]
    with pytest.raises(ValueError):
        rename_positional(df, ["a"])
    assert rename_synonyms(df, {"y": "name", "q": "unused"}).columns == ["x", "name", "z"]
    assert stamp(df, city="A", animal=0).select("city", "animal").first() == ("A", 0)


def test_union_all_and_require(spark):
    a = spark.createDataFrame([(1, "p")], "x int, y string")
    b = spark.createDataFrame([("q",)], "y string")
    u = union_all(a, b)
    assert sorted(map(tuple, u.collect()), key=str) == [(1, "p"), (None, "q")]
    assert [tuple(r) for r in require(u, ["x"]).collect()] == [(1, "p")]


def test_group_quantiles_attached(spark):
    df = spark.createDataFrame([("a", v) for v in (1, 2, 3, 10)] + [("b", 5)], "g string, v long")
    got = {(r.g, r.v): r.p75 for r in attach_group_quantiles(df, ["g"], "v", {"p75": 0.75}).collect()}
    assert got[("a", 1)] == 4.75 and got[("b", 5)] == 5.0


def test_store_score_example(spark):
    df = spark.createDataFrame([(4.0, 10.0, 3.0, 30.0, 84.0)], "r double, v double, c double, m double, h double")
    score = bayes_rating(F.col("r"), F.col("v"), F.col("c"), F.col("m")) * availability("h")
    assert abs(df.select(score.alias("s")).first().s - 0.4875) < 1e-12


def test_single_district_scaling_group_is_half(spark):
    raw = spark.createDataFrame([("TPE001", 1, 3.0), ("NTP001", 1, 1.0), ("NTP002", 1, 5.0)],
                                "loc_id string, category_id int, raw double")
    got = {r.loc_id: (r.norm_city, r.norm_all) for r in robust_scale(raw).collect()}
    # TPE has one district in its (city, category) group: 0.5 within city; across cities P10/P90 apply.
    assert got["TPE001"][0] == 0.5
    assert got["NTP001"] == (0.5, 0.5) and got["NTP002"] == (9.5, 9.5)


def test_scale_settings():
    small = scale_settings(10 * 1024 ** 2, cores=8)
    big = scale_settings(100 * 1024 ** 4, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert big["spark.sql.shuffle.partitions"] == str(100 * 1024 ** 4 // (256 * 1024 ** 2))
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_drop_through_second_total(spark):
    rows = [("A", 0, "面積表"), ("A", 1, "總計"), ("A", 2, "說明"), ("A", 3, "總計 合計"), ("A", 4, "中正區"),
            ("A", 5, None), ("A", 6, "大同區"), ("B", 0, "總計"), ("B", 1, "西區")]
    schema = "sheet string, row_no int, location string"
    with pytest.raises(Exception, match="fewer than 2 rows with 總計 in B"):
        drop_through_marker(spark.createDataFrame(rows, schema), "location", "總計", 2, ["sheet"], ["row_no"]).collect()
    rows = [r for r in rows if r[0] == "A"]
    df = spark.createDataFrame(rows, "sheet string, row_no int, location string")
    got = sorted((r.sheet, r.row_no) for r in drop_through_marker(df, "location", "總計", 2, ["sheet"],
                                                                  ["row_no"]).collect())
    assert got == [("A", 4), ("A", 5), ("A", 6)]


def test_parse_decimal_text(spark):
    df = spark.createDataFrame([("1,234.5678",), (" 2.0004 ",), ("-",), (None,)], "v string")
    assert [r.a for r in df.select(parse_decimal_text("v").alias("a")).collect()] == [1234.568, 2.0, None, None]


def test_command_line_lists_and_runs_jobs(spark, root_small, capsys, tmp_path):
    jobs = available_jobs()
    assert {"convenience_index", "store_discovery", "registry_stream_ingest"} <= set(jobs)
    assert main(["--list"]) == 0 and "convenience_index:" in capsys.readouterr().out
    out = str(tmp_path / "pci")
    assert main(["net_pets_frame", root_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == jobs["net_pets_frame"](spark, root_small).count()


def test_lookup_takes_the_first_ranked_result(spark):
    rows = [("q", None, "a", "A"), ("q", 3, "b", "B"), ("q", 1, "c", "C"), (None, 1, "d", "D"), ("r", None, "e", "E")]
    df = spark.createDataFrame(rows, "source_query string, result_rank int, place_id string, name string")
    assert {r.source_query: r.place_id for r in first_lookup_match(df).collect()} == {"q": "c", "r": "e"}


def test_shelter_hours_by_day_range_and_simplified_districts(spark):
    df = spark.createDataFrame([("週一至週五 09:00-12:00、週六 10:00-12:00", "高雄市左营区")], "hours string, address string")
    assert df.select(free_text_weekly_hours("hours"), normalize_address("address")).first()[:] == (17.0, "高雄市左營區")
