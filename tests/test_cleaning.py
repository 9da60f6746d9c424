"""Cleaning jobs: DuckDB SQL on the mid and odd tables, plus hand-built edge cases."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pawgrid.functions import hours, payload, text
from pawgrid.plans import cleaning as C
from pawgrid.plans import cleaning_sql as Q

from .oracle import assert_same, duck

SQL_CASES = [
    (C.normalize_addresses_job, Q.NORMALIZE_ADDRESSES_SQL, ["place_id", "fetched_at"]),
    (C.address_city_district_job, Q.ADDRESS_CITY_DISTRICT_SQL, ["place_id", "fetched_at"]),
    (C.district_assignment_job, Q.DISTRICT_ASSIGNMENT_SQL, ["place_id", "fetched_at", "loc_id"]),
    (C.normalize_phones_job, Q.NORMALIZE_PHONES_SQL, ["place_id", "fetched_at"]),
    (C.newest_review_dates_job, Q.NEWEST_REVIEW_DATES_SQL, ["place_id", "fetched_at"]),
    (C.parse_search_geometry_job, Q.PARSE_SEARCH_GEOMETRY_SQL, None),
    (C.drop_closed_names_job, Q.DROP_CLOSED_NAMES_SQL, None),
    (C.licensed_boarding_job, Q.LICENSED_BOARDING_SQL, None),
    (C.vet_register_fields_job, Q.VET_REGISTER_FIELDS_SQL, None),
    (C.strip_address_decorations_job, Q.STRIP_ADDRESS_DECORATIONS_SQL, ["ID"]),
    (C.fill_store_defaults_job, Q.FILL_STORE_DEFAULTS_SQL, None),
    (C.assign_category_24h_job, Q.ASSIGN_CATEGORY_24H_SQL, ["id"]),
    (C.pending_detail_lookups_job, Q.PENDING_DETAIL_LOOKUPS_SQL, ["place_id"]),
    (C.search_run_summary_job, Q.SEARCH_RUN_SUMMARY_SQL, ["run_date", "city", "keyword"]),
    (C.first_lookup_match_job, Q.FIRST_LOOKUP_MATCH_SQL, ["source_query"]),
    (C.weekly_open_hours_job, Q.WEEKLY_OPEN_HOURS_SQL, ["place_id", "fetched_at", "op_hours"]),
    (C.column_profile_job, Q.COLUMN_PROFILE_SQL, ["column_name"]),
]


@pytest.mark.parametrize("job,sql,keys", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_matches_sql(spark, request, which, job, sql, keys):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root, sql), keys=keys)


# ---------------------------------------------------------------- weekly hours, per-row reference

_SPAN = re.compile(r"^([01]?[0-9]|2[0-3]):([0-5][0-9])\s*[–-]\s*([01]?[0-9]|2[0-3]):([0-5][0-9])$")


def reference_weekly_hours(value):
    if value is None:
        return 0.0
    total = 0.0
    for item in re.findall(r"""['"]([^'"]*)['"]""", value):
        parts = item.split(": ")
        if len(parts) < 2:
            continue
        v = parts[1].strip()
        if v == "休息":
            continue
        if v == "24 小時營業":
            total += 24
            continue
        spans = [s.strip() for s in v.split(",")]
        ms = [_SPAN.match(s) for s in spans]
        if not all(ms):
            continue
        for m in ms:
            a = int(m.group(1)) * 60 + int(m.group(2))
            b = int(m.group(3)) * 60 + int(m.group(4))
            total += ((b - a) % 1440) / 60
    return total


@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_weekly_hours_match_row_reference(spark, request, which):
    root = request.getfixturevalue(which)
    d = spark.read.parquet(f"{root}/place_details.parquet").select(
        "opening_hours", hours.weekly_hours("opening_hours").alias("h")).collect()
    bad = [(r.opening_hours, r.h) for r in d if abs(r.h - reference_weekly_hours(r.opening_hours)) > 1e-9]
    assert not bad, bad[:5]


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_weekly_hours_examples(spark):
    six = ", ".join(f"'星期{d}: 11:30 – 19:00'" for d in "一二三四五六") + ", '星期日: 休息'"
    cases = {
        "[" + six + "]": 45.0,
        "['星期一: 22:00 – 02:00']": 4.0,
        "['星期一: 11:00 – 14:30, 17:00 – 20:30']": 7.0,
        "[" + ", ".join(f"'星期{d}: 24 小時營業'" for d in "一二三四五六日") + "]": 168.0,
        "['星期一: 09:00-18:00' '星期二: 09:00-18:00']": 18.0,   # items without commas between them
        "['星期一: 10:00 – 10:00']": 0.0,
        "['星期一: 25:00 – 10:00', '星期二: 10:00 – 12:00']": 2.0,  # unreadable item gives 0
        "[]": 0.0,
        None: 0.0,
    }
    got = _one(spark, hours.weekly_hours("v"), list(cases))
    assert got == list(cases.values())


def test_address_examples(spark):
    raw = ["336台灣桃园市兴坑区36號", "大安區臺北市某路1號", "后里區中山路", "臺灣路竹區中山路", None,
           "台中市霧峯區中正路", "403台中市西區民權路", "336台灣桃园市复兴区36號"]
    got = _one(spark, F.struct(text.normalize_address("v").alias("a"),
                               text.city_district(text.normalize_address("v")).alias("cd")), raw)
    assert got[0].a == "336臺灣桃園市興坑區36號"
    assert (got[0].cd.city, got[0].cd.district) == ("桃園市", "興坑區")
    assert (got[1].cd.city, got[1].cd.district) == ("臺北市", "大安區")
    assert got[2].a == "后里區中山路"
    assert got[3].cd.district == "路竹區"
    assert got[4].a is None and got[4].cd.city is None
    assert (got[5].cd.city, got[5].cd.district) == ("臺中市", "霧峰區")
    assert (got[6].cd.city, got[6].cd.district) == ("臺中市", "西區")
    assert (got[7].cd.city, got[7].cd.district) == ("桃園市", "復興區")


def test_phone_examples(spark):
    got = _one(spark, text.normalize_phone("v"),
               ["(02)1234-5678", "+886 2 1234 5678", "912345678", "012345678", "無此資訊", None, "12"])
    assert got == ["0212345678", None, "0912345678", "012345678", None, None, None]


def test_point_examples(spark):
    got = _one(spark, payload.parse_point("v"),
               ["{'lat': 24.04, 'lng': 120.69}", '{"lng": 120.5, "lat": 23.1}', "{}", None, "{'lat': 24.0}"])
    assert [(p.lat, p.lng) for p in got] == [(24.04, 120.69), (23.1, 120.5), (None, None), (None, None),
                                              (None, None)]


def test_newest_review_uses_max_in_taipei_time(spark):
    # 2024-01-01 16:30 UTC is 2024-01-02 00:30 in UTC+8.
    ts = int((datetime(2024, 1, 1, 16, 30) - datetime(1970, 1, 1)).total_seconds())
    df = spark.createDataFrame([([ts, ts - 86400 * 30],), ([],)], "v array<long>")
    got = [r[0] for r in df.select(payload.newest_review_date("v")).collect()]
    assert got[0] == (datetime(2024, 1, 2)).date() and got[1] is None
    assert datetime(2024, 1, 2) - timedelta(days=1) < datetime(2024, 1, 2)


def test_free_text_shelter_hours(spark):
    got = _one(spark, hours.free_text_weekly_hours("v"),
               ["週二至週日 10:00-12:00 13:30-17:00<br/>週一休館", "週一至週五 09:00~17:00；週末不開放",
                "每日 13:00-16:00<br/>國定假日不開放", "請來電洽詢", None])
    assert got == [33.0, 40.0, 21.0, None, None]
