"""Relational tables through Spark's JDBC source and sink.

Reads can be split over a numeric column so a large table is scanned by many
tasks; writes either append (a rerun appends again) or replace the table's
rows with a truncate, keeping its definition (types, keys) intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_sql(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
             properties: dict | None = None, partition_column: str | None = None, lower: int | None = None,
             upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """A table or a query result. Give ``partition_column``, bounds and ``partitions`` to read in parallel."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    reader = reader.option("dbtable", table) if table else reader.option("query", query)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()


def append_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Insert the rows; errors are raised, never swallowed."""
    df.write.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {})) \
        .mode("append").save()


def replace_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace all rows of the table, keeping its definition; NaN is written as NULL."""
    cleaned = df
    for f in df.schema.fields:
        if f.dataType.typeName() in ("double", "float"):
            cleaned = cleaned.withColumn(f.name, F.when(~F.isnan(f.name), F.col(f.name)))
    (cleaned.write.format("jdbc").option("url", url).option("dbtable", table).option("truncate", "true")
     .options(**(properties or {})).mode("overwrite").save())
