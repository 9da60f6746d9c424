"""Reports over the stored tables: best stores, registration trends, place life spans and register gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawgrid.functions import hours, payload
from pawgrid.operators import filters, lookups, scores
from pawgrid.operators.common import broadcast_checked
from pawgrid.plans.cleaning import parsed_addresses, vet_fields
from pawgrid.sources.tables import Tables

CONTACT_COLUMNS = ["name", "address", "phone", "map_url"]


def top_stores(stores: DataFrame, districts: DataFrame, categories: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-scored operating stores of every district and category; equal scores go by id.

    Scores are relative to all stores, closed ones too. A category without a
    name keeps its stores. Only ``k`` rows of a group leave each task, so a
    large group is never gathered.
    """
    # The score keeps a store's id as it is, so the contact details travel with it instead of being joined again.
    described = stores.withColumn("id", F.struct("id", "buss_status", *CONTACT_COLUMNS))
    scored = scores.store_scores(described, scores.category_stats(stores, "frame"), scores.review_prior(stores), "frame")
    open_stores = scored.filter((F.col("id.buss_status") == "OPERATIONAL") & F.col("store_score").isNotNull())
    placed = open_stores.join(broadcast_checked(districts.select("loc_id", "city", "district")), "loc_id")
    order = Window.partitionBy("loc_id", "category_id").orderBy(F.desc("store_score"), "id.id")
    best = placed.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= k)
    names = broadcast_checked(categories.select("category_id", "category_name"))
    return best.join(names, "category_id", "left").select(
        "loc_id", "category_id", "position", "id.id", "city", "district", "category_name",
        *[f"id.{c}" for c in CONTACT_COLUMNS], "store_score")


def top_stores_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten best-scored stores of every district and category, with contact details."""
    t = Tables(spark, root)
    return top_stores(t.pet_stores, t.districts, t.store_categories)


def registration_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Registrations per district, animal and month, with the pets so far and the change on the year.

    Months without rows are left out, so the year before is looked up by
    calendar month, not by counting rows.
    """
    monthly = (Tables(spark, root).regis_daily
               .groupBy("loc_id", "animal", F.trunc("date", "month").alias("month"))
               .agg(F.sum("regis_count").alias("registered"), F.sum("removal_count").alias("removed")))
    series = Window.partitionBy("loc_id", "animal")
    so_far = series.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    year_before = series.orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-12, -12)
    return monthly.select(
        "loc_id", "animal", "month", "registered", "removed",
        F.sum(F.col("registered") - F.col("removed")).over(so_far).alias("pets"),
        (F.try_divide(F.col("registered").cast("double"), F.first("registered").over(year_before).cast("double"))
         - 1).alias("year_change"))


def place_lifecycle_job(spark: SparkSession, root: str) -> DataFrame:
    """Since when the searches have found each place, whether they still do, and its latest status."""
    t = Tables(spark, root)
    hits = t.search_hits.select("place_id", "keyword", "run_date", "buss_status", "update_time")
    # Latest fetch first, then any known status before none, then by name.
    fetched = F.translate("update_time", "/: ", "").cast("long")
    latest = F.min(F.struct((-fetched).alias("age"), F.col("buss_status").isNull().alias("unknown"), "buss_status"))
    places = hits.groupBy("place_id", "keyword").agg(
        F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run"),
        F.count_distinct("run_date").alias("runs"), latest.alias("latest"))
    newest = broadcast_checked(hits.groupBy("keyword").agg(F.max("run_date").alias("newest")))
    ids = broadcast_checked(t.store_categories.groupBy(F.col("category_name").alias("keyword"))
                            .agg(F.min("category_id").alias("category_id")))
    return places.join(newest, "keyword").join(ids, "keyword", "left").select(
        "place_id", "keyword", "category_id", "first_run", "last_run", "runs",
        (F.col("last_run") < F.col("newest")).alias("vanished"), F.col("latest.buss_status").alias("buss_status"))


def _query_text(*parts: str) -> F.Column:
    """The text that a register row is looked up by, without white space."""
    return F.regexp_replace(F.concat(*[F.coalesce(F.col(p), F.lit("")) for p in parts]), r"(?U)\s+", "").alias("query")


def register_lookup_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    """Register rows without a looked-up place, and looked-up places without a register row."""
    t = Tables(spark, root)
    asked = vet_fields(t.vet_register).select(_query_text("name", "address")).unionByName(
        filters.licensed_boarding(t.boarding_register).select(_query_text("legalname", "legaladdress")))
    found = t.place_details.filter(F.col("source_query").isNotNull()).select(
        _query_text("source_query"),
        F.struct(F.col("result_rank").isNull().alias("unranked"), "result_rank", "place_id").alias("result"))
    both = asked.unionByName(found, allowMissingColumns=True).filter(F.col("query") != "")
    counted = both.groupBy("query").agg(
        F.count_if(F.col("result").isNull()).alias("asked"), F.count("result").alias("results"),
        F.min("result").alias("first"))
    status = F.when(F.col("results") == 0, "no_result").when(F.col("asked") == 0, "no_register").otherwise("matched")
    return counted.select("query", status.alias("status"), "asked", "results", F.col("first.place_id").alias("place_id"))


HOSPITAL_TYPE = "veterinary_care"


def hours_coverage(details: DataFrame, districts: DataFrame) -> DataFrame:
    """Open hospitals of every district at each of the week's 168 hours: weekday 1 is Monday, hour 0 midnight.

    Hospitals are operating places of that type with an address in a known
    district, as last fetched. Districts without any have 0 throughout.
    """
    latest = lookups.latest_details(details.select(
        "place_id", "fetched_at", "business_status", "types", "address", "opening_hours"))
    hospitals = latest.filter((F.col("business_status") == "OPERATIONAL")
                              & F.array_contains(payload.parse_list("types"), HOSPITAL_TYPE))
    # The opening text travels as part of the key, so the address is read without a join back.
    placed = lookups.resolve_location(parsed_addresses(hospitals.withColumn(
        "place_id", F.struct("place_id", "opening_hours"))), districts)
    # Hour -1 counts every hospital once.
    at = F.explode(F.concat(F.array(F.lit(-1)), hours.open_week_hours("place_id.opening_hours"))).alias("at")
    counts = placed.select("loc_id", at).groupBy("loc_id", "at").count()
    totals = broadcast_checked(counts.filter("at = -1").select("loc_id", F.col("count").alias("hospitals")))
    grid = districts.select("loc_id", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("at"))
    return grid.join(totals, "loc_id", "left").join(counts, ["loc_id", "at"], "left").select(
        "loc_id", F.expr("int(at div 24 + 1)").alias("weekday"), (F.col("at") % 24).alias("hour"),
        F.coalesce("hospitals", F.lit(0)).alias("hospitals"), F.coalesce("count", F.lit(0)).alias("open"))


def hospital_hours_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """At which hours of the week each district has animal hospitals open."""
    t = Tables(spark, root)
    return hours_coverage(t.place_details, t.districts)
