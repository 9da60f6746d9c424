"""Daily pet registration deliveries to district rows, the backfill plan, and snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawgrid.functions import payload, text
from pawgrid.operators.common import broadcast_checked, last_by
from pawgrid.sources import files
from pawgrid.sources.store import TableStore
from pawgrid.sources.tables import SCHEMAS, Tables

REGISTRY_CITY_CODES = ["A", "V", "C", "S", "U", "W"]
ANIMALS = [0, 1]
BACKFILL_START = dt.date(2020, 1, 1)
KEY = ["area_id", "date", "animal"]


def parse_registry(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered rows into parsed rows and a quarantine of rows failing date/animal parsing.

    Parsed rows: area_id, date, animal, city_code, area_name, regis_count (fld02),
    removal_count (fld03), update_date.
    """
    d = payload.parse_date("date")
    a = F.trim(F.col("animal"))
    ok = d.isNotNull() & a.isin("0", "1")
    tagged = raw.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    good = tagged.filter("_ok").select(
        F.col("AreaID").cast("int").alias("area_id"), d.alias("date"), a.cast("int").alias("animal"),
        F.col("city").alias("city_code"), F.col("AreaName").alias("area_name"),
        F.col("fld02").cast("long").alias("regis_count"), F.col("fld03").cast("long").alias("removal_count"),
        payload.parse_date("update_date", ("yyyy/MM/dd",)).alias("update_date"))
    bad = tagged.filter(~F.col("_ok")).drop("_ok").withColumn(
        "reason", F.when(d.isNull(), F.lit("date")).otherwise(F.lit("animal")))
    return good, bad


def latest_rows(parsed: DataFrame) -> DataFrame:
    """Per (area_id, date, animal) the row with the latest update_date; exact repeats count once."""
    return last_by(parsed, KEY, ["update_date"])


def attach_districts(rows: DataFrame, districts: DataFrame) -> DataFrame:
    """Map area name + registry city code to loc_id; rows of unknown districts drop."""
    dims = broadcast_checked(districts.select("loc_id", "city", "district"))
    named = rows.withColumns({
        "city": text.map_codes("city_code", text.REGISTRY_CITY),
        "district": text.clean_region(F.expr("substring(area_name, 4)"))})
    return named.join(dims, ["city", "district"], "inner")


OUTPUT_COLUMNS = ["area_id", "loc_id", "date", "animal", "regis_count", "removal_count", "update_date"]


# Fields of one record inside a delivered API page, and the request fields stamped onto it.
RECORD_SCHEMA = T.StructType([f for f in SCHEMAS["registry_raw"].fields
                              if f.name not in ("animal", "date", "city", "update_date")])
REQUEST_COLUMNS = ["animal", "date", "city", "update_date"]


def rows_from_envelopes(envelopes: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Delivered rows (the registry_raw shape) from API envelopes.

    Each envelope is the answer to one request; its city, animal, date and
    update date are stamped on the records it carries. No-data pages give no rows.
    """
    rows = files.unwrap_envelope(envelopes, RECORD_SCHEMA, payload_col, keep=REQUEST_COLUMNS)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["registry_raw"].fields])


def registry_daily(raw: DataFrame, districts: DataFrame) -> tuple[DataFrame, DataFrame]:
    good, bad = parse_registry(raw)
    return attach_districts(latest_rows(good), districts).select(*OUTPUT_COLUMNS), bad


def registry_daily_load_job(spark: SparkSession, root: str) -> DataFrame:
    """District registration rows by date and animal.

    Rows failing date or animal parsing go to the quarantine table; the
    output is written partitioned by date, overwriting only the dates
    present, so rerunning the same delivery leaves the table unchanged. The
    result is a version of its own, which later loads leave alone.
    """
    t = Tables(spark, root)
    store = TableStore.for_input(spark, root)
    out, bad = registry_daily(t.registry_raw, t.districts)
    store.replace(bad, "registry_quarantine")
    loaded = store.replace(out, "regis_daily_delivery")
    store.write_partitions(loaded, "regis_daily_loaded", ["date"])
    return loaded


def backfill_plan(loaded: DataFrame, as_of, cities=REGISTRY_CITY_CODES, animals=ANIMALS,
                  start_default: dt.date = BACKFILL_START) -> DataFrame:
    """(date, city, animal) requests from the day after the last loaded date through as_of - 1."""
    last = loaded.agg(F.max("date").alias("_last"))
    start = F.coalesce(F.date_add("_last", 1), F.lit(start_default))
    stop = F.date_sub(as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date"), 1)
    days = F.when(start <= stop, F.sequence(start, stop)).otherwise(F.array().cast("array<date>"))
    return (last.select(F.explode(days).alias("date"))
            .withColumn("city", F.explode(F.array(*[F.lit(c) for c in cities])))
            .withColumn("animal", F.explode(F.array(*[F.lit(int(a)) for a in animals])))
            .withColumn("animal", F.col("animal").cast("int")))


def registry_backfill_plan_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Registration requests still needed, resuming after the last loaded day (as_of defaults to today)."""
    day = as_of if as_of is not None else F.current_date()
    return backfill_plan(Tables(spark, root).regis_daily, day)


def missing_days(loaded: DataFrame, start: dt.date = BACKFILL_START, animals=ANIMALS) -> DataFrame:
    """Runs of days without a loaded row, for every area of ``loaded`` and each animal.

    The days run from ``start`` to the latest loaded date. An area without any
    row for one animal has a single run over all of them.
    """
    end = loaded.select(F.max("date")).scalar()
    areas = loaded.groupBy("area_id").agg(F.min("loc_id").alias("loc_id"))
    # The days just outside the span close its first and last run.
    edges = areas.select("area_id", F.explode(F.array(*[F.lit(a) for a in animals])).alias("animal"),
                         F.explode(F.array(F.date_sub(F.lit(start), 1), F.date_add(end, 1))).alias("date"))
    days = loaded.filter(F.col("date") >= start).select("area_id", "animal", "date").unionByName(edges).distinct()
    before = F.lag("date").over(Window.partitionBy("area_id", "animal").orderBy("date"))
    runs = days.withColumn("_before", before).withColumn("days", F.date_diff("date", "_before") - 1).filter("days > 0")
    return runs.join(broadcast_checked(areas), "area_id").select(
        "area_id", "animal", F.date_add("_before", 1).alias("first_day"), F.date_sub("date", 1).alias("last_day"),
        F.col("days").cast("long"), "loc_id")


def registration_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Days whose registrations were never delivered, as runs for every area and animal."""
    t = Tables(spark, root)
    days = registry_daily(t.registry_raw, t.districts)[0].select("area_id", "loc_id", "animal", "date")
    return missing_days(TableStore.for_input(spark, root).replace(days, "registry_days"))


SNAPSHOT_TABLES = ["pet_stores", "districts", "regis_daily"]


def snapshot(spark: SparkSession, root: str, store: TableStore, as_of: dt.date,
             tables=SNAPSHOT_TABLES) -> DataFrame:
    """Write each table under ``snapshots/<table>/snapshot_date=<as_of>`` and report row counts.

    Only that date's folder is overwritten, so older backups stay.
    """
    reports = []
    for name in tables:
        written = store.replace_partition(Tables(spark, root)[name], f"snapshots/{name}",
                                          snapshot_date=as_of.isoformat())
        reports.append(written.agg(F.lit(name).alias("table_name"), F.lit(as_of).alias("snapshot_date"),
                                   F.count(F.lit(1)).alias("rows"),
                                   F.lit(store.path(f"snapshots/{name}")).alias("path")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def tables_snapshot_job(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Dated backups of the store, district and registration tables."""
    store = TableStore.for_input(spark, root)
    return store.replace(snapshot(spark, root, store, as_of or dt.date.today()), "snapshot_report")
