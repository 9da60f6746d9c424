"""Helpers shared by the corpus operations."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawgrid.session import ensure_checkpoint_dir

#: One row in four is held out from training, by checksum of its id.
HELD_OUT_FOLDS, HELD_OUT_FOLD = 4, 2


#: Rows handed to Python at a time: texts are long, and workers small.
BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """Keep the session from handing more rows to Python at a time than ``BATCH_ROWS``."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Table ``table`` of the folder ``root``."""
    small_batches(spark)
    return spark.read.parquet(f"{root}/{table}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from the written rows.

    Used where several later steps read the same rows: they are computed once,
    and a lost executor's part is read again instead of recomputed.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
    return df.checkpoint(eager=True)


def held_out(doc_id: Column) -> Column:
    """True for the documents that no model may learn from (null ids are training rows)."""
    fold = F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))


def share(spark: SparkSession, model) -> Callable[[], object]:
    """Broadcast a fitted model of bounded size; the returned function loads it inside a task."""
    small_batches(spark)
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(packed.value)


def collect_counts(counts: DataFrame, columns: list[str], length: int) -> np.ndarray:
    """Counts by ``slot`` below ``length`` as one array for each of ``columns``.

    Each block of slots reaches the driver as one row of bytes.
    """
    block = 1 << 14

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        packed = np.zeros((len(columns), block), dtype=np.float32)
        packed[:, rows["slot"] % block] = rows[columns].to_numpy().T
        return pd.DataFrame({"block": rows["slot"].iloc[:1] // block, "counts": [packed.tobytes()]})

    out = np.zeros((len(columns), -(-length // block) * block), dtype=np.float32)
    blocks = counts.groupBy(F.expr(f"slot div {block}")).applyInPandas(pack, "block long, counts binary")
    for i, packed in collect_blocks(blocks):
        out[:, i * block: (i + 1) * block] = np.frombuffer(packed, dtype=np.float32).reshape(len(columns), -1)
    return out[:, :length]


def collect_blocks(blocks: DataFrame) -> Iterator[tuple[int, memoryview]]:
    """Number and bytes of each row of ``blocks`` (block, counts), whose size is bounded.

    One job brings them all: a job for each partition, as a local iterator
    needs, would cost the driver time and memory for every one of them. As
    Arrow data they pass through Spark's driver without being unpacked there.
    """
    for batch in blocks.select("block", "counts").toArrow().to_batches():
        for block, counts in zip(*batch.columns):
            yield block.as_py(), memoryview(counts.as_buffer())


def sum_arrays(df: DataFrame, tally: Callable[[Iterator[pd.DataFrame]], np.ndarray], length: int,
               dtype: str = "uint32") -> np.ndarray:
    """Sum the arrays of ``length`` numbers that ``tally`` makes of each partition.

    The arrays are shuffled and added in blocks, so neither a task nor the
    driver ever holds more than a few of them.
    """
    small_batches(df.sparkSession)
    block = min(length, 1 << 14)

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = tally(batches).astype(dtype).reshape(-1, block)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pd.DataFrame({"block": used, "sums": [blocks[i].tobytes() for i in used]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(block, dtype=dtype)
        for sums in rows["sums"]:
            total += np.frombuffer(sums, dtype=dtype)
        return pd.DataFrame({"block": rows["block"].iloc[:1], "sums": [total.tobytes()]})

    out = np.zeros((length // block, block), dtype=dtype)
    schema = "block long, sums binary"
    for row in df.mapInPandas(make, schema).groupBy("block").applyInPandas(add, schema).collect():
        out[row["block"]] = np.frombuffer(row["sums"], dtype=dtype)
    return out.ravel()
