"""Dense sequential ids, fill-down and grouped positions, computed without a global sort in one task.

``number_rows`` range-partitions the rows by the ordering columns, numbers them
within each partition and adds the partition's offset (a table with one row
per partition). The rows are checkpointed with their number in the partition,
so retried tasks change nothing and the rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawgrid.session import ensure_checkpoint_dir


def number_rows(df: DataFrame, order: Sequence[str], col: str = "position", start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """Add ``col``: 1-based position of each row in ``order`` (ties broken by the other columns)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True))
    # That id is the partition's number, followed by 33 bits for the row's place in it.
    ranged = ranged.withColumn("_pid", F.shiftright("_row", 33))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_off"))
    local = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return (ranged.join(F.broadcast(offsets), "_pid", "left")
            .withColumn(col, (F.coalesce(F.col("_off"), F.lit(0)) + local + F.lit(start)).cast("long"))
            .drop("_row", "_pid", "_off"))


def format_id(prefix: str, number, width: int = 4):
    """prefix + number zero-padded to ``width`` digits; longer numbers are written in full."""
    return F.format_string(f"{prefix}%0{width}d", number.cast("long") if hasattr(number, "cast") else F.lit(number))


def fill_down(df: DataFrame, col: str, partition: Sequence[str], order: Sequence[str], out: str | None = None
              ) -> DataFrame:
    """Each row takes the last non-null ``col`` at or above it within its partition."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out or col, F.last(F.col(col), ignorenulls=True).over(w))


def group_positions(df: DataFrame, group: Sequence[str], order: Sequence[str], col: str = "position") -> DataFrame:
    """1-based position of each row within its group (groups are small, e.g. districts of a city)."""
    return df.withColumn(col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
