"""Single-table cleaning jobs over fetched details, search hits and registers.

Each ``*_job`` takes ``(spark, root)`` and returns a DataFrame; all work is
row-local Spark expressions (no shuffle) unless noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawgrid.functions import hours, payload, text
from pawgrid.operators import audit, filters, lookups
from pawgrid.sources.tables import Tables


def normalize_addresses_job(spark: SparkSession, root: str) -> DataFrame:
    """Store addresses in one traditional-character spelling."""
    d = Tables(spark, root).place_details
    return d.select("place_id", "fetched_at", text.normalize_address("address").alias("address"))


def parsed_addresses(details: DataFrame) -> DataFrame:
    """place_id, fetched_at, normalized address, and the city/district read from it."""
    a = details.select("place_id", "fetched_at", text.normalize_address("address").alias("address"))
    return a.withColumn("_cd", text.city_district("address")).select(
        "place_id", "fetched_at", "address", F.col("_cd.city").alias("city"), F.col("_cd.district").alias("district"))


def address_city_district_job(spark: SparkSession, root: str) -> DataFrame:
    """City and district read from normalized addresses."""
    return parsed_addresses(Tables(spark, root).place_details).select("place_id", "fetched_at", "city", "district")


def district_assignment_job(spark: SparkSession, root: str) -> DataFrame:
    """District (loc_id) of each fetched place from its free-text address."""
    t = Tables(spark, root)
    resolved = lookups.resolve_location(parsed_addresses(t.place_details), t.districts)
    return resolved.select("place_id", "fetched_at", "loc_id")


def normalize_phones_job(spark: SparkSession, root: str) -> DataFrame:
    """Phone text reduced to a plain Taiwanese number or null."""
    d = Tables(spark, root).place_details
    return d.select("place_id", "fetched_at", text.normalize_phone("phone").alias("phone"))


def weekly_open_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekly opening hours from day-by-day opening text."""
    d = Tables(spark, root).place_details
    return d.select("place_id", "fetched_at", hours.weekly_hours("opening_hours").alias("op_hours"))


def shelter_open_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekly hours of shelters from their free-text opening notes (null when unreadable)."""
    s = Tables(spark, root).shelter_register
    return s.select("ID", "ShelterName", "OpenTime", hours.free_text_weekly_hours("OpenTime").alias("op_hours"))


def newest_review_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """Date (UTC+8) of each place's most recent review."""
    d = Tables(spark, root).place_details
    return d.select("place_id", "fetched_at", payload.newest_review_date("review_times").alias("newest_review"))


def parse_search_geometry_job(spark: SparkSession, root: str) -> DataFrame:
    """Point of each search hit from its dict text."""
    h = Tables(spark, root).search_hits
    p = payload.parse_point("geometry")
    return h.select("place_id", "update_time", p["lat"].alias("lat"), p["lng"].alias("lng"))


def drop_closed_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Search hits minus those whose names announce a closure."""
    return filters.exclude_keywords(Tables(spark, root).search_hits, "name")


def licensed_boarding_job(spark: SparkSession, root: str) -> DataFrame:
    """Active businesses licensed for boarding and not for breeding."""
    return filters.licensed_boarding(Tables(spark, root).boarding_register)


VET_FIELDS = ["license", "license_date", "vet", "tel", "address", "service"]


def vet_fields(register: DataFrame) -> DataFrame:
    """Distinct licence rows with labels stripped from every labelled field."""
    distinct = register.select("name", *VET_FIELDS).distinct()
    return distinct.select(F.trim("name").alias("name"), *[text.strip_label(c).alias(c) for c in VET_FIELDS])


def vet_register_fields_job(spark: SparkSession, root: str) -> DataFrame:
    """Vet licence fields without labels, repeated records dropped."""
    return vet_fields(Tables(spark, root).vet_register)


def strip_address_decorations_job(spark: SparkSession, root: str) -> DataFrame:
    """Shelter addresses without postcodes, bracketed notes and country prefixes."""
    s = Tables(spark, root).shelter_register
    return s.select("ID", text.strip_decorations("address").alias("address"))


def fill_store_defaults_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing store attributes filled with the defaults used before loading."""
    d = Tables(spark, root).place_details
    filled = filters.fill_defaults(d)
    return filled.select("place_id", "fetched_at", "name", "business_status", "address", "phone", "website",
                         "rating", "rating_total")


def assign_category_24h_job(spark: SparkSession, root: str) -> DataFrame:
    """Hospitals open around the clock get their own category (7)."""
    s = Tables(spark, root).pet_stores
    return filters.assign_category(s).select("id", "category_id")


def column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Null-like values per column and stores per category of the store table."""
    return audit.column_profile(Tables(spark, root).pet_stores)


def first_lookup_match_job(spark: SparkSession, root: str) -> DataFrame:
    """First result of each register text lookup."""
    return lookups.first_lookup_match(Tables(spark, root).place_details)


def pending_detail_lookups_job(spark: SparkSession, root: str) -> DataFrame:
    """Places found by search that have no fetched details yet."""
    t = Tables(spark, root)
    return lookups.pending_lookups(t.search_hits, t.place_details)


SEARCH_RADIUS_M = 3000
SEARCH_STEP_M = 3000


def search_summary(hits: DataFrame, radius_m: int = SEARCH_RADIUS_M, step_m: int = SEARCH_STEP_M) -> DataFrame:
    """Per run, city and keyword: distinct search points, hits (repeats included), distinct places."""
    return hits.groupBy("run_date", "city", "keyword").agg(
        F.lit(radius_m).cast("int").alias("search_radius"),
        F.lit(step_m).cast("int").alias("step"),
        F.count_distinct("point_lat", "point_lng").cast("long").alias("coord_count"),
        F.count(F.lit(1)).cast("long").alias("data_count"),
        F.count_distinct("place_id").cast("long").alias("place_count"))


def search_run_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Search points used and hits returned per run, city and keyword."""
    return search_summary(Tables(spark, root).search_hits)
