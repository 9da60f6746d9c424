"""Physical plans: scans read only the columns a job uses, and simple filters reach the scan."""

import re

from pawgrid.operators import scores as S
from pawgrid.plans import cleaning, registry
from pawgrid.plans.discovery import discover
from pawgrid.sources.tables import Tables


def scans(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [(m.group(1), m.group(2)) for m in re.finditer(
        r"FileScan parquet \[([^\]]*)\].*?PushedFilters: (.*?), ReadSchema", plan)]


def columns(scan_cols):
    return sorted(c.split("#")[0] for c in scan_cols.split(","))


def test_net_pets_reads_three_columns(spark, root_mid):
    [(cols, _)] = scans(S.net_pets(Tables(spark, root_mid).regis_daily))
    assert columns(cols) == ["loc_id", "regis_count", "removal_count"]


def test_discovery_scan_is_pruned(spark, root_mid):
    t = Tables(spark, root_mid)
    hits = [c for c, _ in scans(discover(t.search_hits, t.city_bounds)) if "place_id" in c]
    assert len(hits) == 1
    assert columns(hits[0]) == ["buss_status", "city", "geometry", "keyword", "name", "place_id", "run_date",
                                "update_time"]


def test_filters_reach_the_scan(spark, root_mid):
    [(_, pushed)] = scans(cleaning.first_lookup_match_job(spark, root_mid))
    assert "IsNotNull(source_query)" in pushed
    [(_, pushed)] = scans(cleaning.licensed_boarding_job(spark, root_mid))
    assert "EqualTo(state_flag,N)" in pushed and "StringContains(busitem,C)" in pushed


def test_dimension_joins_are_broadcast(spark, root_mid):
    t = Tables(spark, root_mid)
    out, _ = registry.registry_daily(t.registry_raw, t.districts)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
