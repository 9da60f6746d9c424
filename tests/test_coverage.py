"""Opening hours through the week, undelivered days, and the indexes rebuilt in one run."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from pawgrid.functions import hours
from pawgrid.plans import cleaning, refresh, registry, reports
from pawgrid.sources.store import TableStore
from pawgrid.sources.tables import Tables

DAYS = "一二三四五六日"
# Made-up opening texts and the hours of the week at which each is open.
TEXTS = [
    ("['星期一: 10:30 – 12:00', '星期二: 休息']", {11}),
    ("['星期日: 22:00 – 02:00']", {166, 167, 0, 1}),
    ("['星期三: 24 小時營業' '星期四: 00:00-00:00']", set(range(48, 72))),
    ("['星期五: 08:00 – 10:00, 09:00 – 10:01']", {104, 105, 106}),
    ("['星期六: 10:10 – 10:50', '星期六: soon', '星期二: 09:00 – 10:00, later']", set()),
    ("[]", set()), (None, set()), ("", set()),
]


def test_open_hours_of_texts(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TEXTS)], "i int, t string")
    got = {r.i: r.h for r in df.select("i", hours.open_week_hours("t").alias("h")).collect()}
    for i, (text, want) in enumerate(TEXTS):
        assert len(got[i]) == len(set(got[i])) and set(got[i]) == want, text


def open_at(text):
    """Open hours of a text, minute by minute."""
    minutes = set()
    for day, value in re.findall(r"['\"]星期(.): ([^'\"]*)['\"]", text or ""):
        start = DAYS.index(day) * 1440
        if value.strip() == "24 小時營業":
            minutes |= set(range(start, start + 1440))
            continue
        spans = [re.fullmatch(r"(\d+):(\d+)\s*[–-]\s*(\d+):(\d+)", s.strip()) for s in value.split(",")]
        if all(spans):
            for a, b, c, d in (map(int, s.groups()) for s in spans):
                minutes |= {(start + a * 60 + b + m) % 10080 for m in range((c * 60 + d - a * 60 - b) % 1440)}
    return {h for h in range(168) if h * 60 in minutes}


@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_hours_coverage(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    located = {(r.place_id, r.fetched_at): r.loc_id for r in cleaning.district_assignment_job(spark, t.root).collect()}
    latest = {}
    for r in t.place_details.collect():
        if r.place_id not in latest or r.fetched_at > latest[r.place_id].fetched_at:
            latest[r.place_id] = r
    hospitals, is_open = Counter(), Counter()
    for r in latest.values():
        loc = located.get((r.place_id, r.fetched_at))
        if loc and r.business_status == "OPERATIONAL" and re.search("['\"]veterinary_care['\"]", r.types or ""):
            hospitals[loc] += 1
            is_open.update((loc, h) for h in open_at(r.opening_hours))
    want = {(d.loc_id, h // 24 + 1, h % 24, hospitals[d.loc_id], is_open[d.loc_id, h])
            for d in t.districts.collect() for h in range(168)}
    rows = [tuple(r) for r in reports.hours_coverage(t.place_details, t.districts).collect()]
    assert len(rows) == len(want) and set(rows) == want and hospitals


@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_registration_gaps(spark, request, which):
    root = request.getfixturevalue(which)
    loaded = registry.registry_daily_load_job(spark, root).collect()
    start, end = registry.BACKFILL_START, max(r.date for r in loaded)
    there, loc = defaultdict(set), {}
    for r in loaded:
        there[r.area_id, r.animal].add(r.date)
        loc[r.area_id] = min(r.loc_id, loc.get(r.area_id, r.loc_id))
    want, step = set(), dt.timedelta(days=1)
    for area in loc:
        for animal in (0, 1):
            day = start
            while day <= end:
                first = day
                while day <= end and day not in there[area, animal]:
                    day += step
                if day > first:
                    want.add((area, animal, first, day - step, (day - first).days, loc[area]))
                day += step
    rows = [tuple(r) for r in registry.registration_gaps_job(spark, root).collect()]
    assert len(rows) == len(want) > 0 and set(rows) == want


def test_gaps_of_few_days(spark):
    d = dt.date
    rows = [(1, "A", 0, d(2020, 1, 1)), (1, "B", 0, d(2020, 1, 4)), (1, "A", 0, d(2019, 5, 1))]
    loaded = spark.createDataFrame(rows, "area_id int, loc_id string, animal int, date date")
    assert sorted(map(tuple, registry.missing_days(loaded).collect())) == [
        (1, 0, d(2020, 1, 2), d(2020, 1, 3), 2, "A"), (1, 1, d(2020, 1, 1), d(2020, 1, 4), 4, "A")]
    assert registry.missing_days(loaded.limit(0)).isEmpty()


def test_indexes_from_raw_tables(spark, root_small):
    rows = refresh.index_refresh_job(spark, root_small).collect()
    store = TableStore.for_input(spark, root_small)
    stores, regis = store.read("refresh/stores").collect(), store.read("refresh/regis_daily").collect()
    count, pets = Counter(r.loc_id for r in stores), Counter()
    for r in regis:
        pets[r.loc_id] += r.regis_count - r.removal_count
    assert len({r.loc_id for r in rows}) == len(rows) == 158
    assert {r.loc_id: r.stores for r in rows} == {r.loc_id: count[r.loc_id] for r in rows} and sum(count.values())
    assert all(r.pets == pets[r.loc_id] for r in rows if r.pets is not None)
    assert len({r.id for r in stores}) == len(stores) and {r.category_id for r in stores} >= {1, 2, 4, 5}
    scored = [r for r in rows if r.pci is not None]
    best = max(scored, key=lambda r: r.pci)
    assert scored and best.rank_all == 1 and all(r.best_category for r in rows if r.attraction is not None)
