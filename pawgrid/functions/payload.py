"""Column functions for fetched payloads: point dicts, list reprs, review times, dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POINT_SCHEMA = "lat double, lng double"
TAIPEI_OFFSET_SECONDS = 8 * 3600


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_point(col) -> Column:
    """struct(lat, lng) from dict text like ``{'lat': 24.1, 'lng': 120.6}``.

    Key order is free and single or double quotes are accepted; null, ``{}``
    or a missing key gives null for both.
    """
    p = F.from_json(_c(col), POINT_SCHEMA, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    ok = p.isNotNull() & p["lat"].isNotNull() & p["lng"].isNotNull()
    return F.struct(F.when(ok, p["lat"]).alias("lat"), F.when(ok, p["lng"]).alias("lng"))


def parse_list(col) -> Column:
    """Items of a Python list repr of strings (quoted items, commas optional)."""
    return F.regexp_extract_all(_c(col), F.lit(r"""['"]([^'"]*)['"]"""), 1)


def newest_review_date(col) -> Column:
    """Calendar date in UTC+8 of the largest epoch-second value; empty gives null."""
    newest = F.array_max(_c(col))
    return F.date_from_unix_date(F.floor((newest + F.lit(TAIPEI_OFFSET_SECONDS)) / F.lit(86400)).cast("int"))


def parse_date(col, formats=("yyyy-MM-dd", "yyyy/MM/dd", "yyyyMMdd")) -> Column:
    """First format that parses the whole text; null when none does."""
    c = F.trim(_c(col))
    strict = {"yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}$", "yyyy/MM/dd": r"^\d{4}/\d{2}/\d{2}$",
              "yyyyMMdd": r"^\d{8}$"}
    out = None
    for fmt in formats:
        guard = c.rlike(strict[fmt]) if fmt in strict else F.lit(True)
        parsed = F.when(guard, F.try_to_date(c, fmt))
        out = parsed if out is None else F.coalesce(out, parsed)
    return out


def parse_timestamp(col, fmt: str = "yyyy/MM/dd HH:mm:ss") -> Column:
    """Text timestamp (no zone) to TIMESTAMP_NTZ; unparsable gives null."""
    return F.try_to_timestamp(_c(col), F.lit(fmt)).cast("timestamp_ntz")


# Fields read from a place-details response ("result" object) and a nearby-search response ("results" list).
PLACE_DETAIL_SCHEMA = (
    "status string, result struct<name string, place_id string, business_status string, formatted_address string, "
    "adr_address string, formatted_phone_number string, opening_hours struct<weekday_text array<string>>, "
    "types array<string>, rating double, user_ratings_total long, "
    "geometry struct<location struct<lat double, lng double>>, url string, website string, "
    "reviews array<struct<time long, text string>>>")
SEARCH_RESULTS_SCHEMA = (
    "status string, results array<struct<name string, place_id string, business_status string, "
    "geometry struct<location struct<lat double, lng double>>>>")


def flatten_place_details(payload_col, name_col, place_id_col) -> Column:
    """struct of the 14 store fields of a place-details response.

    address is formatted_address, else the text of adr_address (tags
    removed); phone loses its spaces; review_times are the reviews' epoch
    seconds. A response that cannot be read, or has no result, gives a row
    with only the requested name and place_id set.
    """
    r = F.from_json(_c(payload_col), PLACE_DETAIL_SCHEMA)["result"]
    adr = F.regexp_replace(r["adr_address"], r"<[^>]*>", "")
    for old, new in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]:
        adr = F.replace(adr, F.lit(old), F.lit(new))
    ok = r.isNotNull()
    return F.struct(
        F.when(ok, r["name"]).otherwise(_c(name_col)).alias("name"),
        _c(place_id_col).alias("place_id"),
        r["business_status"].alias("business_status"),
        F.coalesce(F.nullif(r["formatted_address"], F.lit("")), adr).alias("address"),
        F.replace(r["formatted_phone_number"], F.lit(" "), F.lit("")).alias("phone"),
        r["opening_hours"]["weekday_text"].alias("opening_hours"),
        r["types"].alias("types"),
        r["rating"].alias("rating"),
        r["user_ratings_total"].alias("rating_total"),
        r["geometry"]["location"]["lng"].alias("longitude"),
        r["geometry"]["location"]["lat"].alias("latitude"),
        r["url"].alias("map_url"),
        r["website"].alias("website"),
        F.transform(r["reviews"], lambda v: v["time"]).alias("review_times"))


def flatten_search_results(payload_col) -> Column:
    """array of (name, place_id, buss_status, lat, lng) hits of a nearby-search response; null when unreadable."""
    hits = F.from_json(_c(payload_col), SEARCH_RESULTS_SCHEMA)["results"]
    return F.transform(hits, lambda h: F.struct(
        h["name"].alias("name"), h["place_id"].alias("place_id"), h["business_status"].alias("buss_status"),
        h["geometry"]["location"]["lat"].alias("lat"), h["geometry"]["location"]["lng"].alias("lng")))
