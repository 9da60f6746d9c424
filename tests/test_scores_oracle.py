"""Scoring jobs checked against independent DuckDB SQL on the mid and odd tables."""

import pytest

from pawgrid.plans import attraction, convenience
from pawgrid.plans import convenience_sql as Q

from .oracle import assert_same, duck

CASES = [
    (convenience.net_pets_frame_job, Q.NET_PETS_FRAME_SQL, ["loc_id"]),
    (convenience.net_pets_view_job, Q.NET_PETS_VIEW_SQL, ["loc_id"]),
    (convenience.category_store_stats_frame_job, Q.CATEGORY_STORE_STATS_FRAME_SQL, ["loc_id", "category_id"]),
    (convenience.category_store_stats_view_job, Q.CATEGORY_STORE_STATS_VIEW_SQL, ["loc_id", "category_id"]),
    (convenience.review_count_prior_job, Q.REVIEW_COUNT_PRIOR_SQL, ["loc_id", "category_id"]),
    (convenience.store_scores_frame_job, Q.STORE_SCORES_FRAME_SQL, ["id"]),
    (convenience.store_scores_view_job, Q.STORE_SCORES_VIEW_SQL, ["id"]),
    (convenience.category_raw_scores_job, Q.CATEGORY_RAW_SCORES_SQL, ["loc_id", "category_id"]),
    (convenience.robust_scaled_scores_job, Q.ROBUST_SCALED_SCORES_SQL, ["loc_id", "category_id"]),
    (convenience.city_only_index_job, Q.CITY_ONLY_INDEX_SQL, ["loc_id"]),
    (convenience.convenience_index_job, Q.CONVENIENCE_INDEX_SQL, ["loc_id"]),
    (attraction.market_potential_job, Q.MARKET_POTENTIAL_SQL, ["loc_id"]),
    (attraction.market_space_job, Q.MARKET_SPACE_SQL, ["loc_id", "category_id"]),
    (attraction.industry_maturity_job, Q.INDUSTRY_MATURITY_SQL, ["loc_id", "category_id"]),
    (attraction.attraction_index_job, Q.ATTRACTION_INDEX_SQL, ["loc_id", "category_id"]),
    (attraction.market_quadrants_job, Q.MARKET_QUADRANTS_SQL, ["loc_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_matches_sql(spark, request, which, job, sql, keys):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root, sql), keys=keys, rtol=1e-9, atol=1e-9)
