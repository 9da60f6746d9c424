"""Folding a stream of scraped text blocks into fixed-width records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold_records(blocks: DataFrame, names: Sequence[str], page_col: str = "page", pos_col: str = "pos",
                 text_col: str = "block") -> DataFrame:
    """Every ``len(names)`` consecutive blocks of a page make one record.

    ``blocks`` holds one row per text block with its page and 0-based
    position in the page. Record ``k`` of a page takes positions
    ``k*width .. k*width+width-1``; the block at offset ``i`` fills field
    ``names[i]``. A short trailing record keeps nulls for its missing fields
    and ``complete`` tells whether all fields were present.

    This is a plain grouped aggregate keyed by (page, record), so partial
    aggregation runs before the shuffle and no page is gathered whole.
    """
    width = len(names)
    record = F.floor(F.col(pos_col) / F.lit(width)).cast("long")
    offset = F.pmod(F.col(pos_col), F.lit(width))
    staged = blocks.select(page_col, record.alias("record_no"), offset.alias("_off"), F.col(text_col).alias("_t"))
    aggs = [F.max(F.when(F.col("_off") == i, F.col("_t"))).alias(n) for i, n in enumerate(names)]
    aggs.append(F.count(F.lit(1)).alias("_blocks"))
    folded = staged.groupBy(page_col, "record_no").agg(*aggs)
    return folded.withColumn("complete", F.col("_blocks") == F.lit(width)).drop("_blocks")
