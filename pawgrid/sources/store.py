"""The table store: where jobs write their result and intermediate tables.

Writing an intermediate table and reading it back is how long jobs cut their
lineage: a lost executor then recomputes from the written table, not from the
raw inputs. The store lives in a shared folder: ``pawgrid.store.dir`` when set,
otherwise the shared folder that ``spark.checkpoint.dir`` names, otherwise the
session's ``spark.sql.warehouse.dir``. Each input folder gets its
own namespace (base name plus a hash of the path), so tables computed from
different inputs never mix.

A table that is replaced as a whole gets a new version folder, and reading it
by name gives the newest complete one. Earlier versions stay, so results that
were returned before can still be read; remove them when no reader is left.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

STORE_CONF = "pawgrid.store.dir"


def _namespace_for(root: str) -> str:
    """Folder name for tables computed from ``root``: its base name plus a short hash of the full path."""
    norm = os.path.normpath(root)
    base = re.sub(r"[^0-9A-Za-z_.-]", "_", os.path.basename(norm) or "default")
    return f"{base}-{hashlib.sha1(norm.encode('utf-8')).hexdigest()[:8]}"


def _rebalanced(df: DataFrame, by: list[str]) -> DataFrame:
    """Rows grouped by partition values before a partitioned write.

    The rebalance hint lets adaptive execution split a partition value that
    holds a large share of the rows over several tasks and merge small ones,
    so each folder gets few, evenly sized files instead of one file per task.
    """
    return df.hint("rebalance", *by)


class TableStore:
    """Parquet tables under ``<base>/<namespace>/<name>``."""

    def __init__(self, spark: SparkSession, base: str, namespace: str = "default"):
        self.spark = spark
        self.base = base.rstrip("/")
        self.namespace = namespace

    @classmethod
    def for_input(cls, spark: SparkSession, root: str) -> "TableStore":
        base = spark.conf.get(STORE_CONF, None) or spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
        return cls(spark, os.path.join(base, "pawgrid"), _namespace_for(root))

    def path(self, name: str) -> str:
        return f"{self.base}/{self.namespace}/{name}"

    def new_version(self, name: str) -> str:
        """A folder for the next version of ``name``, which nothing has written yet."""
        return f"{self.path(name)}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` as a whole and return the written table."""
        version = self.new_version(name)
        df.write.parquet(version)
        return self.spark.read.parquet(version)

    def replace_partitioned(self, df: DataFrame, name: str, by: list[str]) -> DataFrame:
        """Replace table ``name`` as a whole, laid out in folders by ``by``."""
        version = self.new_version(name)
        _rebalanced(df, by).write.partitionBy(*by).parquet(version)
        return self.spark.read.parquet(version)

    def write_partitions(self, df: DataFrame, name: str, by: list[str]) -> None:
        """Overwrite only the partitions present in ``df``; others are kept.

        Dynamic partition overwrite makes a rerun of the same input idempotent.
        """
        (_rebalanced(df, by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*by).parquet(self.path(name)))

    def replace_partitions(self, df: DataFrame, name: str, by: list[str]) -> DataFrame:
        """Overwrite only the partitions present in ``df`` and return the whole table."""
        self.write_partitions(df, name, by)
        return self.read(name)

    def replace_partition(self, df: DataFrame, name: str, **value: str) -> DataFrame:
        """Overwrite the one partition ``value`` with all rows of ``df``, which are written without a shuffle."""
        [(column, text)] = value.items()
        folder = f"{self.path(name)}/{column}={text}"
        df.write.mode("overwrite").parquet(folder)
        return self.spark.read.parquet(folder)

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.path(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Table ``name``, in its newest complete version; with a ``schema``, also while it has no rows."""
        jvm = self.spark.sparkContext._jvm
        done = jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/version-*/_SUCCESS")
        found = done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
        path = max((f.getPath().getParent().toString() for f in found or []), default=self.path(name))
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)
