"""Row filters and default filling for store and register tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawgrid.functions.text import CLOSURE_WORDS, NO_INFO, has_any, nullify_tokens


def keep_operational(df: DataFrame, col: str = "buss_status") -> DataFrame:
    """Rows whose status is exactly OPERATIONAL."""
    return df.filter(F.col(col) == F.lit("OPERATIONAL"))


def require(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``."""
    return df.dropna(subset=list(cols))


def exclude_keywords(df: DataFrame, col: str = "name", words: Sequence[str] = CLOSURE_WORDS) -> DataFrame:
    """Drop rows whose ``col`` contains any of ``words``; a null value stays."""
    return df.filter(~has_any(col, words))


def licensed_boarding(df: DataFrame) -> DataFrame:
    """Active businesses licensed for boarding (C) and not breeding (A).

    busitem must contain upper-case C and no upper-case A, state_flag must be
    exactly N; null busitem or state_flag drops the row.
    """
    item, flag = F.col("busitem"), F.col("state_flag")
    # A null condition drops the row, so no null guard is needed and the
    # predicates stay simple enough to reach the Parquet scan.
    return df.filter((flag == F.lit("N")) & item.contains("C") & ~item.contains("A"))


def fill_defaults(df: DataFrame, text_cols: Sequence[str] = ("name", "business_status", "address", "phone",
                                                             "website"),
                  zero_cols: Sequence[str] = ("rating", "rating_total"), text_default: str = NO_INFO) -> DataFrame:
    """Null-like text -> null -> ``text_default``; missing ratings and review counts -> 0."""
    out = {c: F.coalesce(nullify_tokens(c), F.lit(text_default)) for c in text_cols if c in df.columns}
    out.update({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in zero_cols
                if c in df.columns})
    return df.withColumns(out)


def drop_summary_rows(df: DataFrame, col: str) -> DataFrame:
    """Drop census rows that are totals or notes: 合計, 總計, or starting with 註 / 說明."""
    t = F.trim(F.col(col))
    bad = t.contains("合計") | t.contains("總計") | t.startswith("註") | t.startswith("說明")
    return df.filter(F.col(col).isNotNull() & ~bad)


def assign_category(df: DataFrame, category_col: str = "category_id", hours_col: str = "op_hours") -> DataFrame:
    """Hospitals (1) open exactly 168 hours a week become the 24-hour category (7)."""
    is24 = (F.col(category_col) == 1) & (F.col(hours_col) == F.lit(168.0))
    return df.withColumn(category_col, F.when(F.coalesce(is24, F.lit(False)), F.lit(7))
                         .otherwise(F.col(category_col)).cast("int"))


def drop_through_marker(df: DataFrame, col: str, marker: str, count: int, partition: Sequence[str],
                        order: Sequence[str]) -> DataFrame:
    """Keep only rows after the ``count``-th row whose ``col`` contains ``marker``, per ``partition``.

    For sheets whose header block ends with a repeated total row (for
    example the second 總計). A running count over each sheet's rows, in
    ``order``, marks the cut; a sheet with fewer markers fails the job by name.
    Sheets are bounded in size, so a window per sheet is small.
    """
    hit = F.coalesce(F.col(col).contains(marker), F.lit(False)).cast("int")
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    seen = F.sum(hit).over(w)
    total = F.sum(hit).over(Window.partitionBy(*partition))
    sheet = F.concat_ws(", ", *[F.col(p).cast("string") for p in partition])
    missing = F.raise_error(F.concat(F.lit(f"fewer than {count} rows with {marker} in "), sheet)).cast("boolean")
    return (df.withColumn("_keep", F.when(total < count, missing).otherwise((seen >= count) & (hit == 0)))
            .filter("_keep").drop("_keep"))
