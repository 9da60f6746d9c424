"""Exact group quantiles with linear interpolation between order statistics.

Spark's ``percentile`` aggregate keeps a value -> count map per group and
merges partial maps, so memory per group is bounded by the number of distinct
values, not rows, and rows are combined before the shuffle. (P75 of 1, 2, 3,
10 is 4.75.) ``percentile_approx`` is not used: the scores need exact values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_quantiles(df: DataFrame, keys: Sequence[str], col: str,
                    qs: dict[str, float]) -> DataFrame:
    """One row per ``keys`` with a column per named quantile of ``col``."""
    names = list(qs)
    arr = F.percentile(F.col(col).cast("double"), [float(qs[n]) for n in names])
    out = df.groupBy(*keys).agg(arr.alias("_q"))
    return out.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def attach_group_quantiles(df: DataFrame, keys: Sequence[str], col: str,
                           qs: dict[str, float]) -> DataFrame:
    """Add group quantiles of ``col`` to every row (aggregate, then join back)."""
    stats = group_quantiles(df, keys, col, qs)
    return df.join(stats, list(keys), "left")
