"""Spatial jobs against brute-force Python geometry and DuckDB SQL."""

from datetime import datetime

import pytest

from pawgrid.operators import geo
from pawgrid.plans import discovery as D
from pawgrid.plans import discovery_sql as Q

from .geo_reference import bounds_to_python, haversine, strictly_inside
from .oracle import assert_same, duck


@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_grid_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(D.search_grid_points_job(spark, root), duck(root, Q.SEARCH_GRID_POINTS_SQL), keys=["city", "i", "j"])


@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_store_ids_assign_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(D.store_ids_assign_job(spark, root), duck(root, Q.STORE_IDS_ASSIGN_SQL), keys=["id"])


def test_points_within_match_brute_force(spark, root_mid):
    polys = bounds_to_python(spark.read.parquet(f"{root_mid}/city_bounds.parquet").collect())
    grid = D.search_grid_points_job(spark, root_mid).collect()
    expected = {(r.city, r.i, r.j) for r in grid if strictly_inside(r.lng, r.lat, polys[r.city])}
    got = {(r.city, r.i, r.j) for r in D.points_within_city_job(spark, root_mid).collect()}
    assert got == expected and len(got) > 0


def test_holes_edges_and_multipolygons(spark):
    square = [[{"lng": 0.0, "lat": 0.0}, {"lng": 4.0, "lat": 0.0}, {"lng": 4.0, "lat": 4.0},
               {"lng": 0.0, "lat": 4.0}, {"lng": 0.0, "lat": 0.0}],
              [{"lng": 1.0, "lat": 1.0}, {"lng": 2.0, "lat": 1.0}, {"lng": 2.0, "lat": 2.0},
               {"lng": 1.0, "lat": 2.0}, {"lng": 1.0, "lat": 1.0}]]
    island = [[{"lng": 10.0, "lat": 10.0}, {"lng": 11.0, "lat": 10.0}, {"lng": 10.5, "lat": 11.0},
               {"lng": 10.0, "lat": 10.0}]]
    bounds = spark.createDataFrame(
        [("A", "1", [square, island])],
        "name string, code string, polygons array<array<array<struct<lng:double,lat:double>>>>")
    pts = spark.createDataFrame(
        [(1, "A", 3.0, 3.0), (2, "A", 1.5, 1.5), (3, "A", 0.0, 2.0), (4, "A", 10.5, 10.2),
         (5, "A", 5.0, 5.0), (6, "A", None, 1.0), (7, "B", 3.0, 3.0), (8, "A", 4.0, 4.0), (9, "A", 1.0, 1.5)],
        "k int, city string, lng double, lat double")
    idx = geo.boundary_index(bounds, 0.5)
    got = {r.k: r.inside for r in geo.within_boundary(pts, idx, "lat", "lng", "city", 0.5).collect()}
    assert got == {1: True, 2: False, 3: False, 4: True, 5: False, 6: False, 7: False, 8: False, 9: False}


def test_nearby_matches_brute_force(spark, root_mid):
    points = D.points_within_city_job(spark, root_mid).collect()
    stores = spark.read.parquet(f"{root_mid}/pet_stores.parquet").select("id", "latitude", "longitude").collect()
    expected = {}
    for p in points:
        for s in stores:
            if s.latitude is None or s.longitude is None:
                continue
            d = haversine(p.lat, p.lng, s.latitude, s.longitude)
            if d <= 3000.0:
                expected[(p.city, p.i, p.j, s.id)] = d
    got = {(r.city, r.i, r.j, r.id): r.distance_m for r in D.nearby_places_job(spark, root_mid).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-6 for k in got)


def test_nearby_far_north_and_cell_edges(spark):
    # Points near 70 degrees north, where longitude cells are widest, and pairs straddling cell edges.
    points = spark.createDataFrame([("X", 0, 0, 70.0, 10.0), ("X", 0, 1, 0.0, 0.0)],
                                   "city string, i int, j int, lat double, lng double")
    places = spark.createDataFrame(
        [("a", 70.0, 10.07), ("b", 70.0, 10.2), ("c", 70.02, 10.0), ("d", 0.0, 0.0269), ("e", 0.0, -0.0269),
         ("f", 0.027, 0.0), ("g", 0.0, 0.03)], "id string, latitude double, longitude double")
    got = {(r.j, r.id) for r in geo.nearby(points, places, 3000.0).collect()}
    exp = {(p.j, s.id) for p in points.collect() for s in places.collect()
           if haversine(p.lat, p.lng, s.latitude, s.longitude) <= 3000.0}
    assert got == exp


def _reference_discovery(hits, polys):
    """Expected places, plus places whose outcome depends on how ties are picked."""
    import ast

    def ts(s):
        return datetime.strptime(s, "%Y/%m/%d %H:%M:%S")

    def point(h):
        if h.buss_status != "OPERATIONAL" or not h.geometry:
            return None
        try:
            g = ast.literal_eval(h.geometry)
        except (ValueError, SyntaxError):
            return None
        if not isinstance(g, dict) or g.get("lat") is None or g.get("lng") is None:
            return None
        if h.city in polys and strictly_inside(float(g["lng"]), float(g["lat"]), polys[h.city]):
            return float(g["lat"]), float(g["lng"])
        return None

    groups = {}
    for h in hits:
        groups.setdefault((h.city, h.place_id), []).append(h)
    sure, unsure = {}, set()
    for (city, pid), rows in groups.items():
        t0 = min(ts(r.update_time) for r in rows)
        tied = [r for r in rows if ts(r.update_time) == t0]
        outcomes = {point(r) is not None for r in tied}
        if outcomes == {True}:
            sure.setdefault(pid, []).append(t0)
        elif outcomes == {True, False}:
            unsure.add(pid)
    return {pid: min(v) for pid, v in sure.items()}, unsure


@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_discovery_matches_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    polys = bounds_to_python(spark.read.parquet(f"{root}/city_bounds.parquet").collect())
    hits = spark.read.parquet(f"{root}/search_hits.parquet").collect()
    sure, unsure = _reference_discovery(hits, polys)
    got = {r.place_id: r.update_time for r in D.store_discovery_job(spark, root).collect()}
    assert set(sure) <= set(got) <= set(sure) | unsure
    assert all(got[k] == sure[k] for k in sure if k not in unsure)


@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_hits_with_details_latest_fetch(spark, request, which):
    root = request.getfixturevalue(which)
    places = {r.place_id: r.name for r in D.store_discovery_job(spark, root).collect()}
    latest = {}
    for d in spark.read.parquet(f"{root}/place_details.parquet").collect():
        if d.place_id in places and (d.place_id not in latest or d.fetched_at > latest[d.place_id].fetched_at):
            latest[d.place_id] = d
    got = {r.place_id: r for r in D.hits_with_details_job(spark, root).collect()}
    assert set(got) == set(places)
    for pid, r in got.items():
        d = latest.get(pid)
        assert r.name == places[pid] and r.has_details == (d is not None)
        if d is None:
            assert (r.detail_name, r.address, r.rating, r.fetched_at) == (None, None, None, None)
        else:
            assert (r.detail_name, r.address, r.phone, r.rating_total, r.fetched_at) == (
                d.name, d.address, d.phone, d.rating_total, d.fetched_at)


def test_continue_ids(spark):
    existing = spark.createDataFrame([("p1", "sal0007"), ("p2", "sal0012"), ("p3", "res0099")],
                                     "place_id string, id string")
    candidates = spark.createDataFrame([("p9",), ("p1",), ("p3",), ("p5",), ("p5",)], "place_id string")
    got = {r.place_id: r.id for r in D.continue_ids(existing, candidates, "sal").collect()}
    assert got == {"p1": "sal0007", "p2": "sal0012", "p5": "sal0013", "p9": "sal0014"}


def test_assign_ids_order_and_width(spark):
    districts = spark.createDataFrame([("A001", "臺北市", "大安區"), ("B001", "新北市", "板橋區")],
                                      "loc_id string, city string, district string")
    rows = [(f"s{k}", "A001" if k % 2 else "B001", f"pl{k:05d}") for k in range(10050)]
    stores = spark.createDataFrame(rows, "id string, loc_id string, place_id string")
    got = {r.id: r.new_id for r in D.assign_ids(stores, districts, "hp").collect()}
    # 新北市 sorts before 臺北市; place ids sort within a district.
    assert got["s0"] == "hp0001" and got["s2"] == "hp0002"
    assert got["s1"] == "hp5026" and got["s10049"] == "hp10050"
    assert len(set(got.values())) == 10050


def test_coverage_ellipses_are_closed_rings_on_the_radius(spark, root_mid):
    rows = D.coverage_ellipses_job(spark, root_mid).collect()
    inside = D.points_within_city_job(spark, root_mid).count()
    assert len(rows) == inside > 0
    for r in rows[:200]:
        assert abs(r.radius_lat - 3000 / 111000) < 1e-12 and r.radius_lng > r.radius_lat
        ring = r.footprint
        assert len(ring) == 65 and abs(ring[0].lat - ring[-1].lat) < 1e-9 and abs(ring[0].lng - ring[-1].lng) < 1e-9
        for p in ring:
            u = ((p.lat - r.lat) / r.radius_lat) ** 2 + ((p.lng - r.lng) / r.radius_lng) ** 2
            assert abs(u - 1.0) < 1e-9
