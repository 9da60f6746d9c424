"""Convenience index (PCI) jobs, ``frame`` and ``view`` profiles.

Each job reads the input tables under ``root``, writes its tables to the table
store (which also cuts the lineage between stages) and returns the written
result. Functions named ``*_job`` take ``(spark, root)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawgrid.operators import scores as S
from pawgrid.operators.lookups import attach_names
from pawgrid.sources.store import TableStore
from pawgrid.sources.tables import Tables


# ---------------------------------------------------------------- frame profile stages


def net_pets_frame_job(spark: SparkSession, root: str) -> DataFrame:
    """Net registered pets per district (registrations minus removals)."""
    return S.net_pets(Tables(spark, root).regis_daily, "frame")


def net_pets_view_job(spark: SparkSession, root: str) -> DataFrame:
    """Registered pets per district with each row's net floored at zero, plus gross."""
    return S.net_pets(Tables(spark, root).regis_daily, "view")


def category_store_stats_frame_job(spark: SparkSession, root: str) -> DataFrame:
    """Store count and mean rating per district and category having stores."""
    return S.category_stats(Tables(spark, root).pet_stores, "frame")


def category_store_stats_view_job(spark: SparkSession, root: str) -> DataFrame:
    """Store count and zero-filled mean rating for every district x listed category."""
    t = Tables(spark, root)
    return S.category_stats(t.pet_stores, "view", t.districts, t.store_categories)


def review_count_prior_job(spark: SparkSession, root: str) -> DataFrame:
    """Review-count prior m per district and category."""
    return S.review_prior(Tables(spark, root).pet_stores)


def _frame_store_scores(t: Tables) -> DataFrame:
    stores = t.pet_stores
    return S.store_scores(stores, S.category_stats(stores, "frame"), S.review_prior(stores), "frame")


def store_scores_frame_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every store (frame profile)."""
    return _frame_store_scores(Tables(spark, root))


def category_raw_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Summed store scores per ten thousand net pets per district and category."""
    t = Tables(spark, root)
    return S.category_raw_scores(_frame_store_scores(t), S.net_pets(t.regis_daily, "frame"), "frame")


def frame_norms(t: Tables) -> DataFrame:
    raw = S.category_raw_scores(_frame_store_scores(t), S.net_pets(t.regis_daily, "frame"), "frame")
    return S.robust_scale(raw)


def robust_scaled_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw category scores scaled to 0.5..9.5 within city and across cities."""
    return frame_norms(Tables(spark, root))


def city_only_index_job(spark: SparkSession, root: str) -> DataFrame:
    """District index from within-city scaled scores only, with ranks."""
    return S.city_only_index(frame_norms(Tables(spark, root)))


# Stored district-category score table: loc_id, category_id, raw, norm_city, norm_all.
CONVENIENCE_SCORE_TABLE = "convenience_score"


def convenience_scores(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Compute and store the store-score and district-category score tables.

    Returns the stored district-category table (loc_id, category_id, raw,
    norm_city, norm_all). Stages are written and read back, so each later
    stage starts from a materialized table.
    """
    t = Tables(spark, root)
    store = store or TableStore.for_input(spark, root)
    scores = store.replace(_frame_store_scores(t), "store_score")
    raw = S.category_raw_scores(scores, S.net_pets(t.regis_daily, "frame"), "frame")
    norms = S.robust_scale(raw)
    category = raw.join(norms, ["loc_id", "category_id"], "inner")
    return store.replace(category, CONVENIENCE_SCORE_TABLE)


def convenience_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-district PCI with ranks; replaces the stored index table as a whole."""
    store = TableStore.for_input(spark, root)
    norms = convenience_scores(spark, root, store)
    return store.replace(S.convenience_index(norms), "convenience_index")


# ---------------------------------------------------------------- view profile


def _view_store_scores(t: Tables) -> DataFrame:
    stores = t.pet_stores
    stats = S.category_stats(stores, "view", t.districts, t.store_categories)
    return S.store_scores(stores, stats, S.review_prior(stores), "view")


def store_scores_view_job(spark: SparkSession, root: str) -> DataFrame:
    """Store scores with clamped hours and zero-filled ratings (view profile)."""
    return _view_store_scores(Tables(spark, root))


def view_norms(t: Tables) -> DataFrame:
    raw = S.category_raw_scores(_view_store_scores(t), S.net_pets(t.regis_daily, "view"), "view")
    return S.robust_scale(raw)


def convenience_index_view_job(spark: SparkSession, root: str) -> DataFrame:
    """Named districts with PCI and ranks in the view profile (missing norms count 0.5, sums rounded first)."""
    t = Tables(spark, root)
    store = TableStore.for_input(spark, root)
    norms = store.replace(view_norms(t), "convenience_score_view")
    return store.replace(attach_names(S.convenience_index_view(norms), t.districts), "convenience_index_view")
