"""Joins against dimensions and fetched details: districts, first matches, latest details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawgrid.functions.text import POSTCODE_CITY, map_codes
from pawgrid.operators.common import broadcast_checked, first_by, last_by


def resolve_location(df: DataFrame, districts: DataFrame, address_col: str = "address") -> DataFrame:
    """Attach loc_id from parsed (city, district) columns; unmatched rows are dropped.

    A null city with district 北區 / 南區 takes its city from the address
    postcode (704/702 臺南市, 404/402 臺中市) or the row is dropped. Matching
    is on (city, district), then on district alone where that name is unique
    among districts. The district dimension is small and size-checked before
    it is broadcast.
    """
    dims = broadcast_checked(districts.select("loc_id", "city", "district"))
    unique = broadcast_checked(
        districts.groupBy("district").agg(F.count(F.lit(1)).alias("_k"), F.min("loc_id").alias("_loc"))
        .filter(F.col("_k") == 1).select(F.col("district").alias("_ud"), "_loc"))
    shared = F.col("district").isin("北區", "南區") & F.col("city").isNull()
    fill = map_codes(F.substring(F.col(address_col), 1, 3), POSTCODE_CITY)
    staged = (df.withColumn("city", F.when(shared, fill).otherwise(F.col("city")))
              .filter(~(shared & fill.isNull())))
    first = staged.join(dims.withColumnRenamed("city", "_c").withColumnRenamed("district", "_d"),
                        (F.col("city") == F.col("_c")) & (F.col("district") == F.col("_d")), "left")
    second = first.join(unique, (F.col("loc_id").isNull()) & (F.col("district") == F.col("_ud")), "left")
    return (second.withColumn("loc_id", F.coalesce(F.col("loc_id"), F.col("_loc")))
            .filter(F.col("loc_id").isNotNull())
            .drop("_c", "_d", "_ud", "_loc"))


def first_lookup_match(details: DataFrame) -> DataFrame:
    """Per register text lookup, the result with the smallest rank, ranked ones first; lookups without results drop."""
    hits = details.filter(F.col("source_query").isNotNull())
    return first_by(hits, ["source_query"], [F.col("result_rank").isNull(), "result_rank"], ["place_id", "name"])


def latest_details(details: DataFrame, key: str = "place_id") -> DataFrame:
    """One detail row per place: the latest fetch."""
    return last_by(details, [key], ["fetched_at"])


def attach_details(places: DataFrame, details: DataFrame, key: str = "place_id") -> DataFrame:
    """Left join the latest details of every place; has_details tells whether one exists."""
    latest = latest_details(details, key).withColumn("_has", F.lit(True))
    return (places.join(latest, key, "left")
            .withColumn("has_details", F.coalesce(F.col("_has"), F.lit(False))).drop("_has"))


def pending_lookups(requests: DataFrame, answered: DataFrame, key: str = "place_id") -> DataFrame:
    """Distinct request keys that have no answer yet (exact, case-sensitive)."""
    wanted = requests.select(key).filter(F.col(key).isNotNull()).distinct()
    return wanted.join(answered.select(key), key, "left_anti")


def attach_category(df: DataFrame, categories: DataFrame, name_col: str = "category") -> DataFrame:
    """Category id from a category name (left join on category_name); the name columns are dropped.

    The category table is a small dimension, broadcast after its size is checked.
    """
    dims = broadcast_checked(categories.select(F.col("category_name").alias("_cname"), "category_id"))
    return df.join(dims, F.col(name_col) == F.col("_cname"), "left").drop("_cname", name_col)


def attach_names(df: DataFrame, districts: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """Put city and district after loc_id, and with ``categories`` the category's name after category_id.

    Ids without a name keep their rows. Both dimensions are small and broadcast after their size is checked.
    """
    named = df.join(broadcast_checked(districts.select("loc_id", "city", "district")), "loc_id", "left")
    after = {"loc_id": ["city", "district"]}
    if categories is not None:
        named = named.join(broadcast_checked(categories.select("category_id", "category_name")), "category_id", "left")
        after["category_id"] = ["category_name"]
    return named.select(*[name for c in df.columns for name in (c, *after.get(c, []))])
