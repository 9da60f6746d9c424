"""Reading the input tables.

Every table is a Parquet dataset ``<root>/<name>.parquet`` (a single file or a
folder of part files). Readers select columns by name so a job only ever scans
what it uses, and Catalyst pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Input schemas, by table name. Columns are matched by name, never by position.
SCHEMAS: dict[str, T.StructType] = {
    "districts": T.StructType([
        T.StructField("loc_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("area", T.DoubleType()),
        T.StructField("population", T.LongType()),
    ]),
    "store_categories": T.StructType([
        T.StructField("category_id", T.IntegerType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("category_eng", T.StringType()),
    ]),
    "regis_daily": T.StructType([
        T.StructField("loc_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("animal", T.IntegerType()),
        T.StructField("regis_count", T.LongType()),
        T.StructField("removal_count", T.LongType()),
        T.StructField("update_date", T.DateType()),
    ]),
    "pet_stores": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("buss_status", T.StringType()),
        T.StructField("loc_id", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("op_hours", T.DoubleType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rating_total", T.LongType()),
        T.StructField("newest_review", T.DateType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("map_url", T.StringType()),
        T.StructField("website", T.StringType()),
        T.StructField("place_id", T.StringType()),
        T.StructField("update_time", T.TimestampNTZType()),
    ]),
    "registry_raw": T.StructType(
        [T.StructField("AreaID", T.IntegerType()), T.StructField("AreaName", T.StringType())]
        + [T.StructField(f, T.LongType()) for f in
           ("fld01", "fld02", "fld03", "fld05", "fld06", "fld04", "fld08", "fld07", "fld10")]
        + [T.StructField("animal", T.StringType()), T.StructField("date", T.StringType()),
           T.StructField("city", T.StringType()), T.StructField("update_date", T.StringType())]
    ),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``; known tables are conformed to their schema."""
    df = spark.read.parquet(table_path(root, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Named access to the tables of one input folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
