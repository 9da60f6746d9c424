"""Curated store tables: hand-built region checks and properties on the mid and odd tables."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawgrid.functions.text import CLOSURE_WORDS
from pawgrid.plans import curation as C
from pawgrid.plans.discovery import discover
from pawgrid.sources.store import TableStore
from pawgrid.sources.tables import Tables

DETAIL_SCHEMA = T.StructType([
    T.StructField("place_id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("business_status", T.StringType()), T.StructField("address", T.StringType()),
    T.StructField("phone", T.StringType()), T.StructField("opening_hours", T.StringType()),
    T.StructField("types", T.StringType()), T.StructField("rating", T.DoubleType()),
    T.StructField("rating_total", T.LongType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("map_url", T.StringType()),
    T.StructField("website", T.StringType()), T.StructField("review_times", T.ArrayType(T.LongType())),
    T.StructField("source_query", T.StringType()), T.StructField("result_rank", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])
REGISTER_SCHEMA = "name string, license string, license_date string, vet string, tel string, address string, " \
                  "service string"
WEEK_24H = "[" + ", ".join(f"'星期{d}: 24 小時營業'" for d in "一二三四五六日") + "]"
T0 = dt.datetime(2025, 1, 1, 10, 0, 0)


def detail(pid, address, query=None, rank=None, status="OPERATIONAL", fetched=T0, hours="[]"):
    return (pid, f"店{pid}", status, address, "02-2345-6789", hours, "[]", 4.0, 10, 121.5, 25.0,
            f"https://maps.example.com/?cid={pid}", None, [1_700_000_000], query, rank, fetched)


def register(name, address):
    return (name, "證號：A1", "發照日期：110年1月1日", "負責獸醫：王", "電話：", "地址：" + address, "診療項目：犬")


@pytest.fixture(scope="module")
def hand_tables(spark):
    # Made-up register rows and lookup results for the region rule.
    reg = spark.createDataFrame([
        register("甲動物醫院", "臺北市大安區和平路1號"),
        register("乙動物醫院", "新北市板橋區文化路2號"),
        register("丙動物醫院", "高雄市前鎮區一心路3號"),
        register("丁動物醫院", "臺中市西屯區中港路4號"),
        register("戊動物醫院", "臺南市東區大學路5號"),
    ], REGISTER_SCHEMA)
    q = {n: f"{n} {a}" for n, a in [("甲動物醫院", "臺北市大安區和平路1號"), ("乙動物醫院", "新北市板橋區文化路2號"),
                                    ("丙動物醫院", "高雄市前鎮區一心路3號"), ("戊動物醫院", "臺南市東區大學路5號")]}
    det = spark.createDataFrame([
        # 台 in the match, 臺 in the register: the same region once unified.
        detail("P1", "106台北市大安區和平路1號", q["甲動物醫院"], 1, hours=WEEK_24H),
        # First result lies in another city; the second result is right but only the first counts.
        detail("P2", "臺北市中正區重慶南路1號", q["乙動物醫院"], 1),
        detail("P3", "新北市板橋區文化路2號", q["乙動物醫院"], 2),
        # Match address without a city.
        detail("P4", "前鎮區一心路3號", q["丙動物醫院"], 1),
        # Fetched twice: the latest address decides. The shop is closed, so it has no store row.
        detail("P5", "臺南市北區成功路9號", q["戊動物醫院"], 1, fetched=T0),
        detail("P5", "臺南市東區大學路5號", q["戊動物醫院"], 1, status="CLOSED_PERMANENTLY",
               fetched=T0 + dt.timedelta(days=30)),
    ], DETAIL_SCHEMA)
    districts = spark.createDataFrame([
        ("TPE001", "臺北市", "大安區", 11.4, 300000), ("TPE002", "臺北市", "中正區", 7.6, 150000),
        ("NTP001", "新北市", "板橋區", 23.1, 550000), ("KHH001", "高雄市", "前鎮區", 19.1, 180000),
        ("TNN001", "臺南市", "東區", 13.4, 180000), ("TNN002", "臺南市", "北區", 10.4, 130000),
    ], "loc_id string, city string, district string, area double, population long")
    return reg, det, districts


def test_region_check_keeps_same_city_and_district(hand_tables):
    reg, det, _ = hand_tables
    got = C.matched_register(reg, det, "name", "address").select("place_id", "reg_city", "reg_district")
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == [("P1", "臺北市", "大安區"), ("P5", "臺南市", "東區")]


def test_register_curation_keeps_operational_matches(hand_tables):
    reg, det, districts = hand_tables
    rows = C.curate_register(reg, det, districts, "name", "address", 1, "hp", "tel").collect()
    assert [(r.id, r.place_id, r.loc_id, r.category_id, r.op_hours) for r in rows] == [
        ("hp0001", "P1", "TPE001", 7, 168.0)]
    assert rows[0].phone == "0223456789" and rows[0].buss_status == "OPERATIONAL"


# ---------------------------------------------------------------- properties on generated tables

ID_RE = {1: r"^hp\d{4,}$", 7: r"^hp\d{4,}$", 2: r"^res\d{4,}$", 3: r"^ht\d{4,}$", 4: r"^sal\d{4,}$",
         5: r"^supl\d{4,}$", 6: r"^sh\d{4,}$"}


def _common_checks(pdf, loc_ids):
    assert list(pdf.columns) == C.STORE_COLUMNS
    assert pdf["id"].is_unique
    assert pdf["place_id"].is_unique
    assert set(pdf["loc_id"]) <= loc_ids
    for cat, sid in zip(pdf["category_id"], pdf["id"]):
        assert re.match(ID_RE[int(cat)], sid), (cat, sid)
    phones = pdf["phone"].dropna()
    assert phones.map(lambda p: bool(re.fullmatch(r"0\d{8,9}", p))).all()


def _dense(ids, prefix):
    nums = sorted(int(i[len(prefix):]) for i in ids)
    return nums == list(range(1, len(nums) + 1))


@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_store_curation_properties(spark, request, which):
    root = request.getfixturevalue(which)
    t = Tables(spark, root)
    pdf = C.store_curation_job(spark, root).toPandas()
    _common_checks(pdf, {r.loc_id for r in t.districts.select("loc_id").collect()})
    assert set(pdf["category_id"]) <= {2, 4, 5}
    assert not pdf["name"].map(lambda n: any(w in n for w in CLOSURE_WORDS)).any()
    places = {r.place_id for r in discover(t.search_hits, t.city_bounds).select("place_id").collect()}
    assert set(pdf["place_id"]) <= places
    # Places already in the store table keep their ids.
    existing = {r.place_id: r.id for r in t.pet_stores.select("place_id", "id").collect()
                if re.match(r"^(sal|res|supl)\d", r.id)}
    kept = pdf[pdf["place_id"].isin(list(existing))]
    assert (kept["id"] == kept["place_id"].map(existing)).all()


@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_hospital_and_hotel_curation_properties(spark, request, which):
    root = request.getfixturevalue(which)
    t = Tables(spark, root)
    loc_ids = {r.loc_id for r in t.districts.select("loc_id").collect()}
    checked = C.register_region_check_job(spark, root).toPandas()
    for job, kind, prefix, cats in [(C.hospital_register_curation_job, "hospital", "hp", {1, 7}),
                                    (C.hotel_register_curation_job, "hotel", "ht", {3})]:
        pdf = job(spark, root).toPandas()
        assert len(pdf) > 0
        _common_checks(pdf, loc_ids)
        assert set(pdf["category_id"]) <= cats
        assert (pdf["buss_status"] == "OPERATIONAL").all()
        assert _dense(pdf["id"], prefix)
        assert set(pdf["place_id"]) <= set(checked.loc[checked["kind"] == kind, "place_id"])
        if kind == "hospital":
            assert ((pdf["category_id"] == 7) == (pdf["op_hours"] == 168.0)).all()


@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_shelter_curation_properties(spark, request, which):
    root = request.getfixturevalue(which)
    t = Tables(spark, root)
    six = t.districts.filter(F.col("city").isin(list(C.SIX_CITIES)))
    pdf = C.shelter_curation_job(spark, root).toPandas()
    assert len(pdf) > 0
    _common_checks(pdf, {r.loc_id for r in six.select("loc_id").collect()})
    assert set(pdf["category_id"]) == {6}
    assert _dense(pdf["id"], "sh")
    in_six = t.shelter_register.filter(F.translate("CityName", "台", "臺").isin(list(C.SIX_CITIES))).count()
    assert len(pdf) <= in_six


@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_store_fact_union_holds_every_kind(spark, request, which):
    root = request.getfixturevalue(which)
    pdf = C.store_fact_union_job(spark, root).toPandas()
    store = TableStore.for_input(spark, root)
    parts = [store.read(n) for n in ("stores_search", "stores_hospital", "stores_hotel", "stores_shelter")]
    assert list(pdf.columns) == C.STORE_COLUMNS
    assert len(pdf) == sum(p.count() for p in parts)
    assert pdf["id"].is_unique
    assert {int(c) for c in pdf["category_id"]} >= {1, 2, 3, 4, 5, 6}
