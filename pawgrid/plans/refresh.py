"""The district indexes rebuilt in one run from raw deliveries, without any table made before."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession

from pawgrid.operators import filters
from pawgrid.operators import scores as S
from pawgrid.plans import attraction, convenience, curation
from pawgrid.plans.discovery import discover
from pawgrid.plans.population import area_dimension, district_cells
from pawgrid.plans.registry import registry_daily
from pawgrid.sources.store import TableStore
from pawgrid.sources.tables import Tables


def index_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per district with pets, stores, convenience, attraction and the best opening.

    The district dimension comes from the area and census workbooks,
    registrations from the daily deliveries, and stores from searches, registers
    and lookups. Each of these tables is written before the next step reads it,
    so a lost executor repeats one step only. Stores are numbered afresh.
    """
    t = Tables(spark, root)
    store = TableStore.for_input(spark, root)

    def keep(df: DataFrame, name: str) -> DataFrame:
        return store.replace(df, f"refresh/{name}")

    districts = keep(area_dimension(t.area_sheet, district_cells(t.population_sheet)), "districts")
    regis = keep(registry_daily(t.registry_raw, districts)[0], "regis_daily")

    details = t.place_details
    found = keep(curation.search_store_rows(discover(t.search_hits, t.city_bounds), details, districts), "search_rows")
    none_yet = spark.createDataFrame([], "place_id string, id string")
    licensed = filters.licensed_boarding(t.boarding_register)
    stores = keep(curation.store_fact_table(
        curation.with_continued_ids(found, none_yet),
        curation.curate_register(t.vet_register, details, districts, "name", "address", 1, "hp", "tel"),
        curation.curate_register(licensed, details, districts, "legalname", "legaladdress", 3, "ht"),
        curation.curate_shelters(t.shelter_register, details, districts)), "stores")

    made = SimpleNamespace(districts=districts, pet_stores=stores, regis_daily=regis)
    norms = keep(convenience.frame_norms(made), "category_scores")
    pci = keep(S.convenience_index(norms), "convenience_index")
    sai = keep(attraction.attraction(made, norms), "attraction_index")
    return keep(attraction.market_profile(districts, stores, t.store_categories, S.net_pets(regis, "frame"), pci, sai,
                                          S.market_quadrants(pci, sai)), "profile")
