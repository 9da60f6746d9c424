"""Tables handed over as files: the store table as CSV, the boarding register as open-data JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pawgrid.sources import files
from pawgrid.sources.store import TableStore
from pawgrid.sources.tables import SCHEMAS, Tables

BOARDING_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in
                                ("legalname", "legaladdress", "busitem", "animaltype", "state_flag")])


def store_csv_handover_job(spark: SparkSession, root: str) -> DataFrame:
    """The store table saved as CSV files, which stay for the next job, and loaded from them again.

    Every run writes a version of its own, so nothing is loaded twice.
    """
    folder = TableStore.for_input(spark, root).new_version("stores_csv")
    files.write_csv(Tables(spark, root).pet_stores, folder)
    return files.read_csv(spark, folder, SCHEMAS["pet_stores"])


def load_boarding_register(spark: SparkSession, path: str, store: TableStore) -> DataFrame:
    """The boarding register from its JSON files, kept as the raw table that hotel curation can read."""
    return store.replace(files.read_json_records(spark, path, BOARDING_SCHEMA).select(*BOARDING_SCHEMA.names),
                         "boarding_register_raw")
