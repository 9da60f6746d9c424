"""Structured Streaming ingest of registration deliveries.

Each micro-batch is parsed like the batch load (quarantine for unparsable
rows) and kept as a delivery of its own in the table of delivered rows. The
district daily totals of every affected date are then computed anew from the
latest row per (area_id, date, animal) over all deliveries. Delivered rows are
never rewritten by a later batch, and a replayed batch replaces only what it
wrote itself, so a stop at any point loses nothing and counts nothing twice. A
delivery that restates a row replaces it; an exact repeat changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pawgrid.operators.common import broadcast_checked
from pawgrid.plans.registry import attach_districts, latest_rows, parse_registry
from pawgrid.sources.store import TableStore
from pawgrid.sources.tables import SCHEMAS, Tables, table_path

DELIVERED = "registry_delivered"
TOTALS = "registry_totals"
QUARANTINE = "registry_stream_quarantine"
TOTALS_SCHEMA = "loc_id string, date date, animal int, regis_count long, removal_count long"
TOTAL_COLUMNS = ["loc_id", "date", "animal", "regis_count", "removal_count"]


def merge_batch(batch: DataFrame, batch_id: int, store: TableStore, districts: DataFrame, source: str = "") -> None:
    """Keep one micro-batch's rows and rewrite the totals of the dates that it touches.

    Each ``source`` has tables of its own.
    """
    delivery = str(batch_id)
    good, bad = parse_registry(batch)
    store.write_partitions(bad.withColumn("delivery", F.lit(delivery)), QUARANTINE + source, ["delivery"])
    tagged = good.withColumn("delivery", F.lit(delivery))
    store.write_partitions(tagged, DELIVERED + source, ["date", "delivery"])

    rows = store.read(DELIVERED + source, tagged.schema)
    dates = rows.filter(F.col("delivery") == delivery).select("date").distinct()
    current = latest_rows(rows.join(broadcast_checked(dates), "date", "left_semi").select(*good.columns))
    totals = (attach_districts(current, districts)
              .groupBy("loc_id", "date", "animal")
              .agg(F.sum("regis_count").alias("regis_count"), F.sum("removal_count").alias("removal_count")))
    # One empty row a date: it replaces the old totals when all rows of the date moved to unknown districts.
    store.write_partitions(totals.unionByName(dates, allowMissingColumns=True), TOTALS + source, ["date"])


def start_ingest(spark: SparkSession, source_dir: str, districts: DataFrame, store: TableStore,
                 pattern: str = "*.parquet", version: str = "", available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest stream over delivery files in ``source_dir`` matching ``pattern``.

    Each ``version`` of the source is a stream of its own, which starts from the first file.
    """
    reader = (spark.readStream.schema(SCHEMAS["registry_raw"]).option("pathGlobFilter", pattern))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_dir)
    # The district table is small and read again by each batch; nothing is cached across batches.
    dims = districts.select("loc_id", "city", "district")
    writer = (stream.writeStream.foreachBatch(lambda df, bid: merge_batch(df, bid, store, dims, version))
              .option("checkpointLocation", store.path(f"_streams/registry_ingest{version}")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_totals(store: TableStore, source: str = "") -> DataFrame:
    return store.read(TOTALS + source, TOTALS_SCHEMA).filter("loc_id is not null").select(*TOTAL_COLUMNS)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def _version(spark: SparkSession, path: str) -> str:
    """Time and length of a file, which change when it is replaced."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
    return f"-{status.getModificationTime()}-{status.getLen()}"


def registry_stream_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the registration table as a stream and return the current district daily totals.

    The table may be one Parquet file or a folder of delivery files; new
    files added to the folder are picked up by the next run.
    """
    store = TableStore.for_input(spark, root)
    table, version = table_path(root, "registry_raw"), ""
    if _is_directory(spark, table):
        q = start_ingest(spark, table, Tables(spark, root).districts, store)
    else:
        # A single file is replaced as a whole, so nothing of its earlier versions counts.
        version = _version(spark, table)
        q = start_ingest(spark, root, Tables(spark, root).districts, store, pattern="registry_raw.parquet",
                         version=version)
    q.awaitTermination()
    # Later runs rewrite the totals in place, so the result is a copy.
    return store.replace(current_totals(store, version), "registry_totals_result")
