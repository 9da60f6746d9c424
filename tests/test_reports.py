"""Reports checked against DuckDB SQL on the mid and odd tables."""

import pytest

from pawgrid.plans import reports
from pawgrid.plans import reports_sql as Q

from .oracle import assert_same, duck

CASES = [
    (reports.top_stores_job, Q.TOP_STORES_SQL, ["loc_id", "category_id", "position"]),
    (reports.registration_trend_job, Q.REGISTRATION_TREND_SQL, ["loc_id", "animal", "month"]),
    (reports.place_lifecycle_job, Q.PLACE_LIFECYCLE_SQL, ["place_id", "keyword"]),
    (reports.register_lookup_reconcile_job, Q.REGISTER_LOOKUP_RECONCILE_SQL, ["query"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_matches_sql(spark, request, which, job, sql, keys):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root, sql), keys=keys)
