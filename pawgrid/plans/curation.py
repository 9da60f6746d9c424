"""Curated store tables from discovered places, licence registers and the shelter list.

Every pipeline ends in the common store schema and replaces its stored table
as a whole. District, hours, phone and category logic is shared with the
single-step cleaning jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawgrid.functions import hours, payload, text
from pawgrid.operators import filters, lookups
from pawgrid.operators.common import broadcast_checked, first_by, last_by
from pawgrid.plans.discovery import assign_ids, continue_ids_by_kind, discover
from pawgrid.sources.store import TableStore
from pawgrid.sources.tables import Tables

STORE_COLUMNS = ["id", "name", "buss_status", "loc_id", "address", "phone", "op_hours", "category_id", "rating",
                 "rating_total", "newest_review", "longitude", "latitude", "map_url", "website", "place_id",
                 "update_time"]

# Search keyword -> (category id, id prefix, table suffix) for stores found by nearby search.
SEARCH_KINDS = {"寵物美容": (4, "sal", "salon"), "寵物餐廳": (2, "res", "restaurant"), "寵物用品": (5, "supl", "supplies")}
SIX_CITIES = list(text.CITY_CODE)


def _with_district(df: DataFrame, address_col: str, districts: DataFrame) -> DataFrame:
    """Normalize ``address_col`` into ``address`` and resolve its loc_id (unmatched rows drop)."""
    norm = df.withColumn("address", text.normalize_address(address_col))
    cd = text.city_district("address")
    parsed = norm.withColumns({"city": cd["city"], "district": cd["district"]})
    return lookups.resolve_location(parsed, districts).drop("city", "district")


def _detail_fields(d: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Store attributes from a detail row (defaults filled, phone and hours parsed), plus ``keep`` columns.

    Callers join details to the places they curate first, so the parsing
    runs only on rows that become stores.
    """
    d = filters.fill_defaults(d)
    return d.select(
        "place_id", "name", F.col("business_status").alias("buss_status"), F.col("address").alias("raw_address"),
        text.normalize_phone("phone").alias("phone"), hours.weekly_hours("opening_hours").alias("op_hours"),
        "rating", "rating_total", payload.newest_review_date("review_times").alias("newest_review"),
        "longitude", "latitude", "map_url", "website", F.col("fetched_at").alias("update_time"), *keep)


def search_store_rows(places: DataFrame, details: DataFrame, districts: DataFrame) -> DataFrame:
    """Salon, restaurant and supplies store rows, without ids, from discovered places and their latest details.

    Places without details drop; closure names drop; rows without an address
    drop; the district comes from the address.
    """
    kind = text.literal_map({k: v[0] for k, v in SEARCH_KINDS.items()})
    p = places.select("place_id", F.try_element_at(kind, F.col("keyword")).alias("category_id")).filter(
        F.col("category_id").isNotNull())
    # Only the details of these places are compared for the latest.
    found = details.filter(F.col("address").isNotNull()).join(p, "place_id", "inner")
    latest = filters.exclude_keywords(last_by(found, ["place_id", "category_id"], ["fetched_at"]), "name")
    return _with_district(_detail_fields(latest, ("category_id",)), "raw_address", districts)


def with_continued_ids(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Store rows with ids: a place already in the store table as this kind keeps its id, others continue
    after the highest id of their kind."""
    prefixes = {cat: prefix for cat, prefix, _ in SEARCH_KINDS.values()}
    ids_ = continue_ids_by_kind(existing.select("place_id", "id"), rows.select("place_id", "category_id"),
                                prefixes, "category_id", per_kind=True)
    return rows.join(ids_, ["place_id", "category_id"], "inner").select(*STORE_COLUMNS)


def curate_search_stores(places: DataFrame, details: DataFrame, existing: DataFrame, districts: DataFrame
                         ) -> DataFrame:
    """Salon, restaurant and supplies stores with ids (see search_store_rows and with_continued_ids)."""
    return with_continued_ids(search_store_rows(places, details, districts), existing)


def store_curation_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean salon, restaurant and supplies stores, stored as one table partitioned by category.

    The id-less rows are written first, so numbering and the final join
    read them back instead of recomputing discovery and detail cleaning.
    """
    t = Tables(spark, root)
    store = TableStore.for_input(spark, root)
    places = discover(t.search_hits, t.city_bounds)
    rows = store.replace(search_store_rows(places, t.place_details, t.districts), "stores_search_rows")
    curated = with_continued_ids(rows, t.pet_stores)
    return store.replace_partitioned(curated, "stores_search", ["category_id"]).select(*STORE_COLUMNS)


# ---------------------------------------------------------------- register-based stores


def lookup_key(*columns):
    """The text lookup of a register row, from its name and address: labels and all white space removed.

    Lookups were saved with differing white space, so both sides are compared without any.
    """
    return text.without_space(F.concat_ws("", *[F.substring_index(F.col(c), "：", -1) for c in columns]))


def with_lookup_keys(details: DataFrame) -> DataFrame:
    """Detail rows whose source_query is comparable with ``lookup_key``."""
    return details.withColumn("source_query", text.without_space("source_query"))


def region_of(address_col) -> tuple:
    cd = text.city_district(text.normalize_address(F.col(address_col)))
    return cd["city"], cd["district"]


def matched_register(register: DataFrame, details: DataFrame, name_col: str, address_col: str) -> DataFrame:
    """Register rows with their first lookup result, kept only when regions agree.

    The match's address must name a city and district, equal to those of the
    register address.
    """
    reg = register.withColumn("source_query", lookup_key(name_col, address_col))
    rc, rd = region_of(address_col)
    reg = reg.withColumns({"reg_city": rc, "reg_district": rd})
    first = lookups.first_lookup_match(with_lookup_keys(details)).select("source_query", "place_id")
    latest = lookups.latest_details(details.select("place_id", "fetched_at", "address")).select(
        "place_id", F.col("address").alias("match_address"))
    m = reg.join(first, "source_query", "inner").join(latest, "place_id", "inner")
    mc, md = region_of("match_address")
    m = m.withColumns({"match_city": mc, "match_district": md})
    same = (F.col("match_city").isNotNull() & F.col("match_district").isNotNull()
            & (F.col("match_city") == F.col("reg_city")) & (F.col("match_district") == F.col("reg_district")))
    return m.filter(F.coalesce(same, F.lit(False)))


def register_region_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Register lookup matches whose address names the register row's city and district."""
    t = Tables(spark, root)
    cols = ["kind", "source_query", "place_id", "reg_city", "reg_district", "match_city", "match_district"]
    vets = matched_register(t.vet_register, t.place_details, "name", "address").withColumn("kind", F.lit("hospital"))
    hotels = matched_register(filters.licensed_boarding(t.boarding_register), t.place_details, "legalname",
                              "legaladdress").withColumn("kind", F.lit("hotel"))
    return vets.select(*cols).unionByName(hotels.select(*cols))


def curate_register(register: DataFrame, details: DataFrame, districts: DataFrame, name_col: str,
                    address_col: str, category: int, prefix: str, phone_col: str | None = None) -> DataFrame:
    """Store rows for register entries matched to an operating, same-region place."""
    m = matched_register(register.dropDuplicates(), details, name_col, address_col)
    m = first_by(m, ["place_id"], ["source_query"], ["reg_city", "reg_district"] +
                 ([phone_col] if phone_col else []))
    # Only the details of matched places are compared for the latest; each place has one match.
    latest = lookups.latest_details(details.join(m, "place_id", "inner"))
    matched = filters.keep_operational(latest, "business_status")
    rows = _detail_fields(matched, tuple(c for c in m.columns if c != "place_id"))
    if phone_col:
        rows = rows.withColumn("phone", F.coalesce("phone", text.normalize_phone(text.strip_label(phone_col))))
    rows = _with_district(rows, "raw_address", districts)
    rows = filters.assign_category(rows.withColumn("category_id", F.lit(category)))
    ided = assign_ids(rows, districts, prefix).withColumnRenamed("new_id", "id")
    return ided.select(*STORE_COLUMNS)


def hospital_register_curation_job(spark: SparkSession, root: str) -> DataFrame:
    """Hospital store rows from the vet licence register and their looked-up details."""
    t = Tables(spark, root)
    store = TableStore.for_input(spark, root)
    out = curate_register(t.vet_register, t.place_details, t.districts, "name", "address", 1, "hp", "tel")
    return store.replace(out, "stores_hospital")


def hotel_register_curation_job(spark: SparkSession, root: str) -> DataFrame:
    """Hotel store rows from licensed boarding businesses and their looked-up details."""
    t = Tables(spark, root)
    store = TableStore.for_input(spark, root)
    licensed = filters.licensed_boarding(t.boarding_register)
    out = curate_register(licensed, t.place_details, t.districts, "legalname", "legaladdress", 3, "ht")
    return store.replace(out, "stores_hotel")


def curate_shelters(shelters: DataFrame, details: DataFrame, districts: DataFrame) -> DataFrame:
    """Shelter store rows for the six cities from the open-data list.

    The register provides name, address, phone, hours and coordinates; a
    looked-up detail row, when one exists, adds rating and links.
    """
    s = shelters.filter(F.translate("CityName", "台", "臺").isin(SIX_CITIES))
    s = s.withColumn("source_query", lookup_key("ShelterName", "address"))
    # The list is short: its lookups, then the places found, pick the few detail rows that matter.
    asked = broadcast_checked(s.select("source_query").distinct())
    first = lookups.first_lookup_match(with_lookup_keys(details).join(asked, "source_query", "left_semi")).select(
        "source_query", "place_id")
    latest = lookups.latest_details(details.join(broadcast_checked(first.select("place_id").distinct()), "place_id",
                                                 "left_semi")).select(
        "place_id", "rating", "rating_total", "map_url", "website", "review_times", "business_status")
    j = s.join(first, "source_query", "left").join(latest, "place_id", "left")
    rows = j.select(
        F.coalesce("place_id", F.col("ID")).alias("place_id"), F.trim("ShelterName").alias("name"),
        F.coalesce("business_status", F.lit("OPERATIONAL")).alias("buss_status"),
        text.strip_decorations("address").alias("clean_address"), text.normalize_phone("Phone").alias("phone"),
        hours.free_text_weekly_hours("OpenTime").alias("op_hours"), F.lit(6).alias("category_id"),
        F.coalesce("rating", F.lit(0.0)).alias("rating"),
        F.coalesce("rating_total", F.lit(0).cast("long")).alias("rating_total"),
        payload.newest_review_date(F.coalesce("review_times", F.array().cast("array<long>"))).alias("newest_review"),
        F.col("Lon").alias("longitude"), F.col("Lat").alias("latitude"),
        F.coalesce("map_url", F.lit(text.NO_INFO)).alias("map_url"),
        F.coalesce("website", F.col("Url"), F.lit(text.NO_INFO)).alias("website"),
        F.lit(None).cast("timestamp_ntz").alias("update_time"))
    rows = _with_district(rows, "clean_address", districts)
    ided = assign_ids(rows, districts, "sh").withColumnRenamed("new_id", "id")
    return ided.select(*STORE_COLUMNS)


def shelter_curation_job(spark: SparkSession, root: str) -> DataFrame:
    """Shelter store rows for the six cities."""
    t = Tables(spark, root)
    store = TableStore.for_input(spark, root)
    return store.replace(curate_shelters(t.shelter_register, t.place_details, t.districts), "stores_shelter")


def store_fact_table(search: DataFrame, hospitals: DataFrame, hotels: DataFrame, shelters: DataFrame) -> DataFrame:
    """All curated stores of the six kinds (and 24-hour hospitals) in one table, by column name.

    Ids carry their kind's prefix, so they stay unique across kinds; a place
    found as two kinds keeps one row per kind.
    """
    frames = [f.select(*STORE_COLUMNS) for f in (search, hospitals, hotels, shelters)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def store_fact_union_job(spark: SparkSession, root: str) -> DataFrame:
    """Curate every store kind and replace the stored store fact table with their union."""
    store = TableStore.for_input(spark, root)
    union = store_fact_table(store_curation_job(spark, root), hospital_register_curation_job(spark, root),
                             hotel_register_curation_job(spark, root), shelter_curation_job(spark, root))
    return store.replace(union, "store_facts")
