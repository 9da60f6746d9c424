"""Census and registration jobs: DuckDB SQL, audits, idempotent reruns and stream restarts."""

import datetime as dt
import os
import re
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pawgrid.functions.text import REGISTRY_CITY
from pawgrid.plans import population as P
from pawgrid.plans import population_sql as PQ
from pawgrid.plans import registry as R
from pawgrid.plans import registry_sql as RQ
from pawgrid.sources.store import TableStore
from pawgrid.sources.tables import Tables
from pawgrid.streaming import registry_stream as S

from .oracle import assert_same, duck

CASES = [
    (P.population_load_job, PQ.POPULATION_LOAD_SQL, ["city", "district"]),
    (P.district_ids_job, PQ.DISTRICT_IDS_SQL, ["city", "district"]),
    (P.district_dimension_refresh_job, PQ.DISTRICT_DIMENSION_REFRESH_SQL, ["loc_id"]),
    (R.registry_daily_load_job, RQ.REGISTRY_DAILY_LOAD_SQL, ["area_id", "date", "animal"]),
    (R.registry_backfill_plan_job, RQ.REGISTRY_BACKFILL_PLAN_SQL, ["date", "city", "animal"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_matches_sql(spark, request, which, job, sql, keys):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root, sql), keys=keys)


def test_population_audit_counts(spark, root_mid):
    df, audit = P.population_load(Tables(spark, root_mid).population_sheet)
    n = df.count()
    report = audit.report()
    assert report["kept"] == n == 158 and report["read"] == report["kept"] + report["dropped"]
    assert "warning" not in report


def test_population_audit_warns(spark, caplog):
    # A made-up sheet with one district row only.
    cells = spark.createDataFrame(
        [("台北市", 0, "title", None, None), ("台北市", 1, "unit", None, None), ("台北市", 2, None, None, None),
         ("台北市", 3, "區域別", "戶數", "人口數"), ("台北市", 4, " 大※安區", "1", "1,234"),
         ("台北市", 5, "合計", "1", "-"), ("台北市", 6, "註：x", None, None)],
        "sheet string, row_no long, district string, household string, population string")
    df, audit = P.population_load(cells)
    assert [tuple(r) for r in df.select("city", "district", "population").collect()] == [("臺北市", "大安區", 1234)]
    assert audit.report()["warning"] == "kept 1 rows, expected 158"


def test_registry_quarantine_and_rerun(spark, root_odd):
    store = TableStore.for_input(spark, root_odd)
    first = sorted(map(tuple, R.registry_daily_load_job(spark, root_odd).collect()))
    again = sorted(map(tuple, R.registry_daily_load_job(spark, root_odd).collect()))
    assert first == again
    raw = Tables(spark, root_odd).registry_raw
    q = store.read("registry_quarantine")
    swapped = raw.filter(~F.trim("animal").isin("0", "1")).count()
    assert q.count() >= swapped > 0


def test_backfill_bounds(spark):
    loaded = spark.createDataFrame([(dt.date(2024, 3, 1),)], "date date")
    plan = R.backfill_plan(loaded, dt.date(2024, 3, 4))
    assert plan.count() == 2 * 6 * 2
    assert R.backfill_plan(loaded, dt.date(2024, 3, 2)).count() == 0
    empty = spark.createDataFrame([], "date date")
    assert R.backfill_plan(empty, dt.date(2020, 1, 3)).select("date").distinct().count() == 2


def test_stream_restart_neither_loses_nor_double_counts(spark, root_odd):
    # Deliveries are the odd table's rows split into files that arrive in two sessions of the stream.
    src = tempfile.mkdtemp(prefix="pawgrid-deliveries-")
    raw = spark.read.parquet(f"{root_odd}/registry_raw.parquet")
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=7)
    store = TableStore(spark, tempfile.mkdtemp(prefix="pawgrid-store-"), "stream")
    districts = Tables(spark, root_odd).districts
    def deliver(df, name):
        df.toPandas().to_parquet(os.path.join(src, f"{name}.parquet"), index=False)

    deliver(parts[0], "d1")
    deliver(parts[1], "d2")
    q = S.start_ingest(spark, src, districts, store, pattern="*.parquet", max_files_per_trigger=1)
    q.awaitTermination()
    # A replayed micro-batch rewrites the same partitions with the same rows.
    before = sorted(map(tuple, S.current_totals(store).collect()))
    S.merge_batch(parts[0], 999, store, districts)
    assert sorted(map(tuple, S.current_totals(store).collect())) == before
    deliver(parts[2], "d3")
    deliver(parts[0], "d4")   # an exact re-delivery changes nothing
    q = S.start_ingest(spark, src, districts, store, pattern="*.parquet")
    q.awaitTermination()
    assert_same(S.current_totals(store), duck(root_odd, RQ.REGISTRY_STREAM_INGEST_SQL),
                keys=["loc_id", "date", "animal"])


def test_stream_job_reads_a_folder_of_delivery_files(spark, root_odd):
    root = tempfile.mkdtemp(prefix="pawgrid-folder-root-")
    spark.read.parquet(f"{root_odd}/districts.parquet").write.parquet(os.path.join(root, "districts.parquet"))
    spark.read.parquet(f"{root_odd}/registry_raw.parquet").repartition(3).write.parquet(
        os.path.join(root, "registry_raw.parquet"))
    assert_same(S.registry_stream_ingest_job(spark, root), duck(root_odd, RQ.REGISTRY_STREAM_INGEST_SQL),
                keys=["loc_id", "date", "animal"])


@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_fill_down_city_headers_matches_scan(spark, request, which):
    root = request.getfixturevalue(which)
    cells = spark.read.parquet(f"{root}/population_sheet.parquet").dropDuplicates(["sheet", "row_no"]).collect()
    header_row = re.compile(r"戶數|人口|^\s*[^\s\d]{2}[市縣]\s*$")
    city_of = re.compile(r"^\s*([^\s\d]{2}[市縣])")
    want = {}
    for sheet in {c.sheet for c in cells}:
        current = None
        for c in sorted((c for c in cells if c.sheet == sheet), key=lambda c: c.row_no):
            d = c.district
            is_header = False
            if d is not None and header_row.search(d):
                m = city_of.match(d.replace("台", "臺"))
                if m:
                    current, is_header = m.group(1), True
            want[(sheet, c.row_no)] = (current, is_header)
    got = {(r.sheet, r.row_no): (r.city, r.is_header) for r in P.fill_down_city_headers_job(spark, root).collect()}
    assert got == want


def test_snapshots_keep_older_dates_and_rerun_in_place(spark, root_odd):
    store = TableStore(spark, tempfile.mkdtemp(prefix="pawgrid-snap-"), "snap")
    first = {r.table_name: r.rows for r in R.snapshot(spark, root_odd, store, dt.date(2025, 1, 1)).collect()}
    R.snapshot(spark, root_odd, store, dt.date(2025, 2, 1)).collect()
    again = {r.table_name: r.rows for r in R.snapshot(spark, root_odd, store, dt.date(2025, 1, 1)).collect()}
    assert first == again
    for name in R.SNAPSHOT_TABLES:
        table = store.read(f"snapshots/{name}")
        per_date = {r.snapshot_date: r["count"] for r in table.groupBy("snapshot_date").count().collect()}
        want = spark.read.parquet(f"{root_odd}/{name}.parquet").count()
        assert len(per_date) == 2 and set(per_date.values()) == {want} and first[name] == want


def test_area_dimension_from_area_sheet(spark):
    # A made-up area workbook: header block through the second total, city header rows, district rows.
    rows = [("s", 0, "土地面積", None), ("s", 1, "總計", "36197.0"), ("s", 2, "說明", None), ("s", 3, "總計", "1"),
            ("s", 4, "臺北市", "271.8"), ("s", 5, "中正區", "7.6071"), ("s", 6, "※大安 區", "11,3614.0"),
            ("s", 7, "台中市", "2214.9"), ("s", 8, "西區", "5.7042"), ("s", 9, "北屯區", "62.7034"),
            ("s", 10, "南區", "6.8"), ("s", 11, None, None)]
    cells = spark.createDataFrame(rows, "sheet string, row_no long, location string, area string")
    pop = spark.createDataFrame([("臺北市", "中正區", 150000), ("臺北市", "大安區", 300000), ("臺中市", "西區", 110000),
                                 ("臺中市", "北屯區", 290000)], "city string, district string, population long")
    got = sorted(map(tuple, P.area_dimension(cells, pop).collect()))
    assert got == [("TPE001", "臺北市", "中正區", 7.607, 150000), ("TPE002", "臺北市", "大安區", 113614.0, 300000),
                   ("TXG001", "臺中市", "西區", 5.704, 110000), ("TXG002", "臺中市", "北屯區", 62.703, 290000)]


def test_replaced_registration_file_is_followed(spark, root_odd):
    # Made-up deliveries: the file grows, is read again, then only restates a row to an unknown district.
    root = tempfile.mkdtemp(prefix="pawgrid-replaced-")
    districts = spark.read.parquet(f"{root_odd}/districts.parquet").toPandas()
    districts.to_parquet(os.path.join(root, "districts.parquet"), index=False)
    base = spark.read.parquet(f"{root_odd}/registry_raw.parquet").limit(1).toPandas()
    code, city = next(iter(REGISTRY_CITY.items()))
    district = districts.loc[districts["city"] == city, "district"].iloc[0]
    first = base.assign(city=code, AreaName=f"{city}{district}", animal="0", date="2024/01/01",
                        update_date="2024/01/02")
    second = first.assign(date="2024/01/03")
    moved = first.assign(update_date="2024/01/05", AreaName=f"{city}無此區")

    def dates_after(*rows):
        pd.concat(rows).to_parquet(os.path.join(root, "registry_raw.parquet"), index=False)
        return [{str(r.date) for r in job(spark, root).collect()}
                for job in (R.registry_daily_load_job, S.registry_stream_ingest_job)]

    assert dates_after(first) == [{"2024-01-01"}] * 2
    assert dates_after(first, second) == [{"2024-01-01", "2024-01-03"}] * 2
    assert dates_after(second) == [{"2024-01-03"}] * 2
    assert dates_after(moved) == [set(), set()]
