"""Results that jobs returned earlier stay readable after later jobs replace the same tables."""

from pawgrid.operators import lookups
from pawgrid.operators import scores as S
from pawgrid.plans.attraction import attraction_index_job, market_quadrants_job
from pawgrid.plans.convenience import convenience_index_job
from pawgrid.plans.registry import registry_daily_load_job, tables_snapshot_job
from pawgrid.sources.tables import Tables
from pawgrid.streaming.registry_stream import registry_stream_ingest_job


def test_earlier_results_stay_readable(spark, root_small):
    results = [job(spark, root_small) for job in (attraction_index_job, convenience_index_job, market_quadrants_job)]
    assert all(r.collect() for r in results)


def test_earlier_loads_stay_readable(spark, root_small):
    for job in (registry_daily_load_job, tables_snapshot_job, registry_stream_ingest_job):
        first = job(spark, root_small)
        again = job(spark, root_small)
        assert first.count() == again.count() > 0


def test_score_join_leaves_stores_in_place(spark, root_small):
    stores = Tables(spark, root_small).pet_stores
    stats, prior = S.category_stats(stores, "frame"), S.review_prior(stores)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = S.store_scores(stores, stats, prior)._jdf.queryExecution().optimizedPlan().toString()
        physical = S.store_scores(stores, stats, prior)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "strategy=broadcast" in plan
    top = physical.splitlines()[:6]
    assert any("BroadcastHashJoin" in line for line in top) and not any("SortMergeJoin" in line for line in top)


def test_ranked_lookup_results_come_first(spark):
    rows = [("q", None, "a", "A"), ("q", 3, "b", "B"), ("q", 1, "c", "C"), ("r", None, "d", "D")]
    details = spark.createDataFrame(rows, "source_query string, result_rank int, place_id string, name string")
    got = {r.source_query: r.place_id for r in lookups.first_lookup_match(details).collect()}
    assert got == {"q": "c", "r": "d"}
