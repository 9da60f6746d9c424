"""Nearest places against all distances, and discovered places against their details."""

import numpy as np
import pytest

from pawgrid.operators import geo
from pawgrid.plans import discovery
from pawgrid.sources.tables import Tables

POINTS = "city string, i int, j int, lat double, lng double"
PLACES = "id string, latitude double, longitude double"


def metres(lat, lng, lats, lngs):
    a, b = np.radians(lat), np.radians(lats)
    h = np.sin((b - a) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin(np.radians(np.asarray(lngs) - lng) / 2) ** 2
    return 2 * geo.EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(h, 1)))


def assert_nearest(rows, places, column="nearest"):
    ids = np.array([p[0] for p in places])
    for r in rows:
        d = metres(r.lat, r.lng, np.array([p[1] for p in places]), np.array([p[2] for p in places]))
        assert r[f"{column}_m"] == pytest.approx(d.min(), abs=1e-3)
        assert r[f"{column}_id"] == min(ids[d <= d.min() + 1e-6])


def test_nearest_at_any_distance(spark):
    rng = np.random.default_rng(2)
    points = [("a", i, 0, float(y), float(x)) for i, (y, x) in enumerate(zip(rng.uniform(22, 25, 40),
                                                                            rng.uniform(120, 122, 40)))]
    points += [("pole", 0, 0, 89.9, 10.0), ("line", 0, 0, 10.0, 179.999), ("far", 0, 0, -40.0, -60.0)]
    places = [(f"p{i:04d}", float(y), float(x)) for i, (y, x) in enumerate(
        np.vstack((rng.normal((25, 121.5), 0.05, (400, 2)), rng.uniform((22, 120), (25, 122), (15, 2)))))]
    places += [("east", 10.0, -179.999), ("west", 10.0, 179.9), ("north", 89.9, -170.0), ("twin", *places[-1][1:])]
    df = spark.createDataFrame(points, POINTS)
    got = geo.nearest(df, spark.createDataFrame(places + [("nowhere", None, 121.0)], PLACES)).collect()
    assert len(got) == len(points)
    assert_nearest(got, places)
    one = [("only", -25.0, 10.0)]
    assert_nearest(geo.nearest(df, spark.createDataFrame(one, PLACES)).collect(), one)
    none = geo.nearest(df, spark.createDataFrame([], PLACES)).collect()
    assert len(none) == len(points) and all(r.nearest_id is None and r.nearest_m is None for r in none)


@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_care_access_matches_all_distances(spark, request, which):
    root = request.getfixturevalue(which)
    stores = Tables(spark, root).pet_stores.filter("category_id in (1, 7)").collect()
    around_the_clock = [s for s in stores if s.category_id == 7 or s.op_hours == 168]
    rows = discovery.emergency_care_access_job(spark, root).collect()
    assert len(rows) == discovery.points_within_city_job(spark, root).count() > 0
    assert_nearest(rows, [(s.id, s.latitude, s.longitude) for s in stores], "hospital")
    assert_nearest(rows, [(s.id, s.latitude, s.longitude) for s in around_the_clock], "emergency")


def test_places_and_details_side_by_side(spark):
    found = spark.createDataFrame([("a", " Cat ", 1.0, 2.0), ("b", None, 1.0, 2.0), ("c", "x", 1.0, 2.0),
                                   ("d", None, 3.0, 4.0)],
                                  "place_id string, name string, latitude double, longitude double")
    details = spark.createDataFrame([
        ("a", "Cat", 1.0, 2.0, "OPERATIONAL", 2), ("a", "old", 9.0, 9.0, "CLOSED", 1), ("b", "B", 1.0, None, None, 1),
        ("d", None, 3.0, 4.0, None, 1), ("e", "E", None, None, "CLOSED", 1), ("e", "E", None, None, "CLOSED", 1)],
        "place_id string, name string, latitude double, longitude double, business_status string, fetched_at int")
    rows = {r.place_id: r for r in discovery.reconcile_details(found, details).collect()}
    assert {k: (r.missing, r.name_differs, r.point_differs) for k, r in rows.items()} == {
        "a": (None, False, False), "b": (None, True, True), "c": ("details", None, None), "d": (None, False, False),
        "e": ("discovery", None, None)}
    assert rows["a"].name_filtered == " Cat " and rows["a"].business_status == "OPERATIONAL"
    assert rows["e"].name_checked == "E" and rows["e"].name_filtered is None
