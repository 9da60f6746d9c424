"""Store discovery from overlapping nearby searches, and the grid it searches.

Jobs ``*_job`` take ``(spark, root)``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawgrid.functions import payload
from pawgrid.operators import geo, ids, lookups
from pawgrid.operators.common import first_by, last_by
from pawgrid.operators.filters import assign_category, keep_operational
from pawgrid.session import ensure_checkpoint_dir
from pawgrid.sources.store import TableStore
from pawgrid.sources.tables import Tables

log = logging.getLogger("pawgrid.discovery")

SEARCH_STEP_M = 3000.0
SEARCH_RADIUS_M = 3000.0


def search_grid_points_job(spark: SparkSession, root: str, step_m: float = SEARCH_STEP_M) -> DataFrame:
    """Regular search grid over each city's bounding box."""
    return geo.search_grid(Tables(spark, root).city_bounds, step_m)


def points_within_city_job(spark: SparkSession, root: str, step_m: float = SEARCH_STEP_M) -> DataFrame:
    """Grid points strictly inside their city's boundary."""
    return geo.points_within(Tables(spark, root).city_bounds, step_m)


def nearby_places_job(spark: SparkSession, root: str, radius_m: float = SEARCH_RADIUS_M) -> DataFrame:
    """Stores within the search radius of every inside grid point."""
    t = Tables(spark, root)
    points = geo.points_within(t.city_bounds, SEARCH_STEP_M)
    stores = t.pet_stores.select("id", "latitude", "longitude")
    pairs = geo.nearby(points, stores, radius_m)
    return pairs.select("city", "i", "j", "id", "distance_m")


def coverage_ellipses_job(spark: SparkSession, root: str, radius_m: float = SEARCH_RADIUS_M) -> DataFrame:
    """Search footprint of every inside grid point, in degrees."""
    bounds = Tables(spark, root).city_bounds
    return geo.coverage_ellipses(geo.points_within(bounds, SEARCH_STEP_M), bounds, radius_m)


def discover(hits: DataFrame, bounds: DataFrame) -> DataFrame:
    """Operating places inside their city, one row per place_id.

    Per (city, place_id) the earliest fetch is kept first (before the status
    filter, so a place first seen closed stays out), then OPERATIONAL places
    with a readable point strictly inside the city, then the earliest row per
    place_id across cities. Both de-duplications are map-side combined
    aggregates, so a chain store returned by a large share of all searches
    never gathers in one task.
    """
    h = hits.withColumn("_ts", payload.parse_timestamp("update_time"))
    first = first_by(h, ["city", "place_id"], ["_ts"],
                     ["name", "keyword", "buss_status", "geometry", "run_date", "_ts"])
    p = payload.parse_point("geometry")
    pts = keep_operational(first).withColumns({"latitude": p["lat"], "longitude": p["lng"]})
    pts = pts.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    inside = geo.within_boundary(pts, geo.boundary_index(bounds), "latitude", "longitude", "city").filter("inside")
    best = first_by(inside, ["place_id"], ["_ts"],
                    ["name", "city", "keyword", "latitude", "longitude", "_ts", "run_date"])
    return best.select("place_id", "name", "city", "keyword", "latitude", "longitude",
                       F.col("_ts").alias("update_time"), "run_date")


def discovery_audit(hits: DataFrame, places: DataFrame) -> DataFrame:
    """Per city and in total: hits read, places kept and rows dropped."""
    h = hits.groupBy("city").agg(F.count(F.lit(1)).alias("hits"))
    k = places.groupBy("city").agg(F.count(F.lit(1)).alias("kept"))
    per_city = h.join(k, "city", "full").select(
        "city", F.coalesce("hits", F.lit(0)).alias("hits"), F.coalesce("kept", F.lit(0)).alias("kept"))
    total = per_city.agg(F.lit("ALL").alias("city"), F.sum("hits").alias("hits"), F.sum("kept").alias("kept"))
    both = per_city.unionByName(total)
    return both.withColumn("dropped", F.col("hits") - F.col("kept"))


DISCOVERY_COLUMNS = ["place_id", "name", "city", "keyword", "latitude", "longitude", "update_time"]


def store_discovery_job(spark: SparkSession, root: str) -> DataFrame:
    """Discovered places, written partitioned by run month and keyword, with a count audit."""
    t = Tables(spark, root)
    store = TableStore.for_input(spark, root)
    places = discover(t.search_hits, t.city_bounds).withColumn("run_month", F.date_format("run_date", "yyyy-MM"))
    written = store.replace_partitioned(places.drop("run_date"), "discovered_places", ["run_month", "keyword"])
    audit = store.replace(discovery_audit(t.search_hits, written), "discovered_places_audit")
    for row in audit.orderBy("city").collect():
        log.info("discovery %s: hits=%s kept=%s dropped=%s", row.city, row.hits, row.kept, row.dropped)
    return written.select(*DISCOVERY_COLUMNS)


def hits_with_details_job(spark: SparkSession, root: str) -> DataFrame:
    """Every discovered place with its latest fetched details (null when none)."""
    t = Tables(spark, root)
    places = discover(t.search_hits, t.city_bounds).select("place_id", "name")
    det = t.place_details.select("place_id", F.col("name").alias("detail_name"), "address", "phone",
                                 "opening_hours", "rating", "rating_total", "fetched_at")
    out = lookups.attach_details(places, det)
    return out.select("place_id", "name", "has_details", "detail_name", "address", "phone", "opening_hours",
                      "rating", "rating_total", "fetched_at")


def continue_ids(existing: DataFrame, candidates: DataFrame, prefix: str, key: str = "place_id") -> DataFrame:
    """Existing ids of ``prefix`` kept; new keys numbered after the highest existing number.

    New keys are candidates with no existing row (any kind) of the same key,
    numbered in key order.
    """
    kinds = candidates.select(key).withColumn("_kind", F.lit(prefix))
    out = continue_ids_by_kind(existing, kinds, {prefix: prefix}, "_kind", key)
    return out.select(key, "id")


def continue_ids_by_kind(existing: DataFrame, candidates: DataFrame, prefixes: dict, kind_col: str,
                         key: str = "place_id", per_kind: bool = False) -> DataFrame:
    """Ids for several kinds at once: (key, kind, id).

    ``prefixes`` maps each kind to its id prefix. Existing ids of a kind's
    prefix are kept. Candidate keys with no existing row (any kind, or with
    ``per_kind`` none of their own kind) are new
    and numbered per kind in key order, after the kind's highest existing
    number. All kinds share one distributed numbering pass: rows are
    numbered in (kind, key) order and each kind's first position is
    subtracted, so no kind is gathered into one task.
    """
    spark = candidates.sparkSession
    kind_type = candidates.schema[kind_col].dataType.simpleString()
    table = F.broadcast(spark.createDataFrame(list(prefixes.items()), f"{kind_col} {kind_type}, _prefix string"))
    parsed = existing.select(key, "id", F.regexp_extract("id", r"^([A-Za-z]+)([0-9]+)$", 1).alias("_prefix"),
                             F.regexp_extract("id", r"^([A-Za-z]+)([0-9]+)$", 2).alias("_num"))
    mine = parsed.join(table, "_prefix", "inner")
    top = mine.groupBy(kind_col).agg(F.max(F.col("_num").cast("long")).alias("_top"))
    new = (candidates.select(key, kind_col).dropDuplicates([key, kind_col])
           .join(*((mine.select(key, kind_col), [key, kind_col]) if per_kind else (existing.select(key), key)),
                 "left_anti"))
    numbered = ids.number_rows(new, [kind_col, key])
    starts = numbered.groupBy(kind_col).agg(F.min("position").alias("_start"))
    fresh = (numbered.join(F.broadcast(starts), kind_col).join(table, kind_col)
             .join(F.broadcast(top), kind_col, "left"))
    number = F.coalesce(F.col("_top"), F.lit(0)) + F.col("position") - F.col("_start") + F.lit(1)
    fresh = fresh.select(key, kind_col, F.format_string("%s%04d", F.col("_prefix"), number).alias("id"))
    return mine.select(key, kind_col, "id").unionByName(fresh)


def store_ids_continue_job(spark: SparkSession, root: str, prefix: str = "sal") -> DataFrame:
    """Ids for newly discovered stores continuing after the highest existing id of their kind."""
    t = Tables(spark, root)
    places = discover(t.search_hits, t.city_bounds)
    return continue_ids(t.pet_stores.select("place_id", "id"), places.select("place_id"), prefix)


# Register-based kinds numbered from scratch in city and district order.
ASSIGNED_PREFIXES = {1: "hp", 3: "ht", 6: "sh"}


def assign_ids(stores: DataFrame, districts: DataFrame, prefix: str) -> DataFrame:
    """Number stores in (city, district, place_id) order: prefix + at least 4 digits."""
    j = stores.join(F.broadcast(districts.select("loc_id", "city", "district")), "loc_id", "inner")
    numbered = ids.number_rows(j, ["city", "district", "place_id"])
    return numbered.withColumn("new_id", ids.format_id(prefix, F.col("position"))).drop("position")


def store_ids_assign_job(spark: SparkSession, root: str, category: int = 1) -> DataFrame:
    """New ids for register-based stores of one kind, in city and district order."""
    t = Tables(spark, root)
    stores = t.pet_stores.filter(F.col("category_id") == category).select("id", "loc_id", "place_id")
    return assign_ids(stores, t.districts, ASSIGNED_PREFIXES[category]).select("id", "new_id")


def places_from_payloads(responses: DataFrame, payload_col: str = "payload", name_col: str = "name",
                         place_id_col: str = "place_id") -> DataFrame:
    """One store-detail row per fetched place-details response (see payload.flatten_place_details)."""
    f = payload.flatten_place_details(payload_col, name_col, place_id_col)
    extra = [c for c in responses.columns if c not in (payload_col, name_col, place_id_col)]
    return responses.select(f.alias("_f"), *extra).select("_f.*", *extra)


def hits_from_payloads(responses: DataFrame, keys: list[str], payload_col: str = "payload") -> DataFrame:
    """One row per hit of each nearby-search response, with the response's request keys."""
    return responses.select(*keys, F.inline(payload.flatten_search_results(payload_col)))


HOSPITALS, EMERGENCY_HOSPITALS = [1, 7], [7]


def care_access(points: DataFrame, stores: DataFrame) -> DataFrame:
    """Each search point with its nearest animal hospital and its nearest hospital that is open around the clock."""
    hospitals = assign_category(stores.select("id", "category_id", "op_hours", "latitude", "longitude"))
    any_kind = geo.nearest(points, hospitals.filter(F.col("category_id").isin(HOSPITALS))).withColumnsRenamed(
        {"nearest_id": "hospital_id", "nearest_m": "hospital_m"})
    return geo.nearest(any_kind, hospitals.filter(F.col("category_id").isin(EMERGENCY_HOSPITALS))).withColumnsRenamed(
        {"nearest_id": "emergency_id", "nearest_m": "emergency_m"})


def emergency_care_access_job(spark: SparkSession, root: str) -> DataFrame:
    """How far each part of a city is from the nearest animal hospital and the nearest 24-hour hospital."""
    t = Tables(spark, root)
    ensure_checkpoint_dir(spark)
    return care_access(geo.points_within(t.city_bounds).checkpoint(), t.pet_stores)


RECONCILED = ["name", "latitude", "longitude"]


def reconcile_details(places: DataFrame, details: DataFrame) -> DataFrame:
    """Places found by search set against their latest details, with each place of either side once.

    ``missing`` names the side that lacks the place. Columns ending in _filtered
    come from the search, those in _checked from the details. Names are compared
    trimmed, coordinates exactly; both comparisons are null where a side is missing.
    """
    found = places.select("place_id", F.struct(*RECONCILED).alias("_f"))
    latest = last_by(details, ["place_id"], ["fetched_at"], [*RECONCILED, "business_status"]).select(
        "place_id", F.struct(*RECONCILED, "business_status").alias("_c"))
    both = found.join(latest, "place_id", "full")
    f, c = F.col("_f"), F.col("_c")
    present = f.isNotNull() & c.isNotNull()

    def differs(*pairs):
        same = F.lit(True)
        for a, b in pairs:
            same &= a.eqNullSafe(b)
        return F.when(present, ~same)

    return both.select(
        "place_id", F.when(c.isNull(), "details").when(f.isNull(), "discovery").alias("missing"),
        *[side[name].alias(f"{name}_{suffix}") for name in RECONCILED for side, suffix in
          ((f, "filtered"), (c, "checked"))],
        c["business_status"].alias("business_status"),
        differs((F.trim(f["name"]), F.trim(c["name"]))).alias("name_differs"),
        differs((f["latitude"], c["latitude"]), (f["longitude"], c["longitude"])).alias("point_differs"))


def details_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    """Discovered places and fetched details side by side: which side lacks a place, and where they differ."""
    t = Tables(spark, root)
    return reconcile_details(store_discovery_job(spark, root), t.place_details)
