"""Small shared DataFrame building blocks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawgrid.session import ensure_checkpoint_dir

# Dimension tables (districts, categories, boundary indexes) are broadcast only
# after their row count is checked against this bound; above it the join is
# left to Catalyst and AQE, which measure the shuffled side at run time.
DIMENSION_ROW_LIMIT = 200_000


def broadcast_checked(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for a dimension table whose size has been checked."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, for small results that are read repeatedly."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def dimension_grid(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Every row of ``left`` once for each distinct ``key`` of ``right``.

    Used where the output grain is defined as dimension x dimension (for
    example district x category). The right side's keys are read once as a
    scalar subquery (a sorted array) and exploded onto each left row, so no
    join is planned.
    """
    keys = right.select(F.array_sort(F.collect_set(F.col(key)))).scalar()
    return left.select(*left.columns, F.explode(keys).alias(key))


def attach_scalars(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Put the columns of a one-row global aggregate on every row of ``df``.

    ``stats`` must be an ungrouped aggregate (exactly one row). It is read as
    a scalar subquery, computed once, so the rows of ``df`` are neither
    joined nor shuffled.
    """
    packed = stats.select(F.struct(*[F.col(c) for c in stats.columns])).scalar()
    return df.withColumn("_scalars", packed).select(
        *[F.col(c) for c in df.columns], *[F.col(f"_scalars.{c}").alias(c) for c in stats.columns])


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
             columns: Iterable[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` values.

    Runs as a hash aggregate of ``min(struct(order..., row))``, so rows are
    combined map-side before the shuffle and a key holding a large share of
    all rows never lands in one task as raw rows (unlike a row_number window).
    Ties on ``order`` resolve to the smallest remaining row values.
    """
    cols = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c) for c in cols]).alias("_best")
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def last_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
            columns: Iterable[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` values."""
    cols = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c) for c in cols])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def round_half_even(col: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves to even, on the scaled binary value.

    ``rint(x * 10^p) / 10^p`` matches numpy/pandas rounding of doubles.
    """
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def city_code(loc_id: Column | str = "loc_id") -> Column:
    """City code of a district id: its first three characters."""
    col = F.col(loc_id) if isinstance(loc_id, str) else loc_id
    return F.substring(col, 1, 3)


def conform(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in this order; raise when one is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; have {df.columns}")
    return df.select(*columns)


def drop_strict(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop ``columns``; raise when one is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing columns {missing}")
    return df.drop(*columns)


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position; the name count must match."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def rename_synonyms(df: DataFrame, synonyms: dict[str, str]) -> DataFrame:
    """Rename columns found in ``synonyms`` (source name -> target name)."""
    present = {k: v for k, v in synonyms.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def stamp(df: DataFrame, **values) -> DataFrame:
    """Add constant columns such as a run date or city."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def union_all(*frames: DataFrame) -> DataFrame:
    """Union by column name; columns missing from a frame become null."""
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def union_pairs(frames: Sequence[DataFrame]) -> list[DataFrame]:
    """Union neighbouring frames two by two (first with second, third with fourth, ...), by name.

    Deliveries come as (dog, cat) frames per city in order; each pair becomes one frame.
    An odd last frame has no partner and stays a result of its own.
    """
    pairs = [a.unionByName(b, allowMissingColumns=True) for a, b in zip(frames[0::2], frames[1::2])]
    return pairs + list(frames[2 * len(pairs):])


def preview(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order: a top-n sort, not a full sort."""
    return df.orderBy(*order_by).limit(n)
