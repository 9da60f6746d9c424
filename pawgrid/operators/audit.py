"""Data-quality profiling and row audits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawgrid.functions.text import NO_INFO

log = logging.getLogger("pawgrid.audit")

PROFILE_TOKENS = ["nan", "none", "", NO_INFO.lower()]


def column_profile(df: DataFrame, category_col: str = "category_id") -> DataFrame:
    """Null-like counts per column (table order) and row counts per category.

    One scan computes every column's count in a single aggregate; text is
    null-like when trimmed and case-blind it is nan, none, empty or 無此資訊.
    """
    def null_like(f: T.StructField):
        c = F.col(f.name)
        cond = c.isNull()
        if isinstance(f.dataType, T.StringType):
            cond = cond | F.lower(F.trim(c)).isin(PROFILE_TOKENS)
        return F.count_if(cond).alias(f.name)

    counts = df.agg(*[null_like(f) for f in df.schema.fields])
    stacked = counts.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").cast("long").alias("nulls"))
        for f in df.schema.fields])))
    per_cat = (df.groupBy(category_col).agg(F.count(F.lit(1)).alias("nulls"))
               .select(F.concat(F.lit(f"{category_col}="), F.col(category_col).cast("string")).alias("column_name"),
                       F.col("nulls").cast("long")))
    return stacked.unionByName(per_cat)


class RowAudit:
    """Counts rows read, kept and dropped by one step and warns on an unexpected total.

    The counts come from ``observe`` metrics on the same job that writes or
    collects the result, so auditing adds no extra pass over the data.
    """

    def __init__(self, name: str, expected: int | None = None):
        self.name = name
        self.expected = expected
        self._in = None
        self._out = None

    def before(self, df: DataFrame) -> DataFrame:
        self._in = Observation(f"{self.name}_in")
        return df.observe(self._in, F.count(F.lit(1)).alias("rows"))

    def after(self, df: DataFrame) -> DataFrame:
        self._out = Observation(f"{self.name}_out")
        return df.observe(self._out, F.count(F.lit(1)).alias("rows"))

    def report(self) -> dict:
        read = self._in.get["rows"] if self._in else None
        kept = self._out.get["rows"] if self._out else None
        out = {"step": self.name, "read": read, "kept": kept,
               "dropped": None if read is None or kept is None else read - kept}
        if self.expected is not None and kept is not None and kept != self.expected:
            log.warning("%s kept %s rows, expected %s", self.name, kept, self.expected)
            out["warning"] = f"kept {kept} rows, expected {self.expected}"
        log.info("audit %s", out)
        return out
