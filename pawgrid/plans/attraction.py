"""Store attraction index (SAI) jobs and the market quadrant map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawgrid.operators import scores as S
from pawgrid.operators.lookups import attach_names
from pawgrid.plans.convenience import CONVENIENCE_SCORE_TABLE, frame_norms, convenience_index_job, view_norms
from pawgrid.sources.store import TableStore
from pawgrid.sources.tables import Tables


def market_potential_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-district demand potential from pet density and pets per resident."""
    t = Tables(spark, root)
    return S.market_potential(t.districts, S.net_pets(t.regis_daily, "frame"))


def market_space_job(spark: SparkSession, root: str) -> DataFrame:
    """Per district and category: one minus scaled stores per ten thousand pets."""
    t = Tables(spark, root)
    return S.market_space(S.category_stats(t.pet_stores, "frame"), S.net_pets(t.regis_daily, "frame"))


def industry_maturity_job(spark: SparkSession, root: str) -> DataFrame:
    """Per district and category: within-city scaled score / 9.5."""
    return S.industry_maturity(frame_norms(Tables(spark, root)))


def attraction(t: Tables, norms: DataFrame) -> DataFrame:
    pets = S.net_pets(t.regis_daily, "frame")
    stats = S.category_stats(t.pet_stores, "frame")
    return S.attraction_index(stats, S.market_potential(t.districts, pets), S.market_space(stats, pets),
                              S.industry_maturity(norms))


def attraction_index_job(spark: SparkSession, root: str) -> DataFrame:
    """SAI per district and category; replaces the stored attraction table as a whole."""
    t = Tables(spark, root)
    store = TableStore.for_input(spark, root)
    return store.replace(attraction(t, frame_norms(t)), "attraction_index")


def attraction_index_view_job(spark: SparkSession, root: str) -> DataFrame:
    """SAI of named districts and categories in the view profile: gross registrations, per-district maturity, rounded results."""
    t = Tables(spark, root)
    store = TableStore.for_input(spark, root)
    norms = store.replace(view_norms(t), "convenience_score_view")
    city_scores = S.city_only_index(norms, profile="view")
    out = S.attraction_index_view(t.districts, t.regis_daily, t.pet_stores, city_scores)
    return store.replace(attach_names(out, t.districts, t.store_categories), "attraction_index_view")


def market_quadrants_job(spark: SparkSession, root: str) -> DataFrame:
    """Mature / saturated / growth / low-activity label per district.

    The attraction index reuses the scaled category scores that the
    convenience index job has just written, instead of computing them again.
    """
    t = Tables(spark, root)
    store = TableStore.for_input(spark, root)
    pci = convenience_index_job(spark, root)
    norms = store.read(CONVENIENCE_SCORE_TABLE)
    sai = store.replace(attraction(t, norms), "attraction_index")
    return store.replace(S.market_quadrants(pci, sai), "market_quadrants")


def market_profile(districts: DataFrame, stores: DataFrame, categories: DataFrame, pets: DataFrame, pci: DataFrame,
                   sai: DataFrame, quadrants: DataFrame) -> DataFrame:
    """One named row per district with its pets, stores, indexes and the category most worth opening.

    Values are null where an index has no row for the district or a divisor is 0.
    """
    counts = stores.groupBy("loc_id").agg(F.count("*").alias("stores"))
    # The greatest index wins, ties go to the smallest category.
    best = sai.filter("sai is not null").groupBy("loc_id").agg(
        F.max(F.struct("sai", (-F.col("category_id")).alias("c"))).alias("_best")).select(
        "loc_id", (-F.col("_best.c")).alias("best_category_id"))
    names = categories.select(F.col("category_id").alias("best_category_id"), F.col("category_name").alias("best_category"))
    rows = districts
    for part in (pets.select("loc_id", "pets"), counts, pci.select("loc_id", "pci", "rank_city", "rank_all"),
                 quadrants.select("loc_id", "attraction", "quadrant"), best):
        rows = rows.join(part, "loc_id", "left")
    return rows.join(names, "best_category_id", "left").select(
        "loc_id", "city", "district", "area", "population", "pets",
        F.try_divide("pets", "area").alias("pets_per_km2"), F.try_divide("population", "pets").alias("residents_per_pet"),
        F.coalesce("stores", F.lit(0)).alias("stores"), "pci", "rank_city", "rank_all", "attraction", "quadrant",
        "best_category_id", "best_category")


def district_market_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """The two-sided market map's data, from the index tables that the quadrant job writes."""
    t = Tables(spark, root)
    store = TableStore.for_input(spark, root)
    quadrants = market_quadrants_job(spark, root)
    return market_profile(t.districts, t.pet_stores, t.store_categories, S.net_pets(t.regis_daily, "frame"),
                          store.read("convenience_index"), store.read("attraction_index"), quadrants)
