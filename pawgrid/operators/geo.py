"""Geometry on Spark: search grids, point-in-multipolygon and radius search.

Spark has no spatial predicates, so these are expressed with built-in array
functions and equi-joins:

* Point in polygon: boundary edges are bucketed into latitude bands and
  collected per (city, band) into a small index table (its size depends on
  the boundary geometry, never on the data). Points join the index on
  (city, band) with a broadcast hash join and run an even-odd ray cast with
  array lambdas, so the point table is never shuffled.
* Radius search: stores get a (band, cell) key whose cell width guarantees
  that every store within the radius of a point lies in one of the nine
  neighbouring keys of that point. The grid points (bounded by geography) are
  exploded to their nine keys and broadcast; the store table streams through
  a hash join and an exact haversine filter.
* Nearest place: a radius search over one place of each small cell finds the few
  cells that can hold the nearest place of a point, and only their places are
  compared with it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawgrid.operators.common import broadcast_checked
from pawgrid.session import ensure_checkpoint_dir

EARTH_RADIUS_M = 6371000.0
METERS_PER_DEGREE = 111000.0
DEFAULT_BAND_DEG = 0.01
GRID_POINT_LIMIT = 1_000_000   # grid point keys (nine per point) broadcast at most; above, a shuffle join


# ---------------------------------------------------------------- boundaries


def boundary_edges(bounds: DataFrame, name_col: str = "name") -> DataFrame:
    """One row per ring edge: city, poly, ring, is_hole, x1, y1, x2, y2 (x = lng, y = lat).

    The first ring of each polygon is its outer ring, later rings are holes;
    every ring also gets its closing edge (degenerate when already closed).
    """
    polys = bounds.select(F.col(name_col).alias("city"), F.posexplode("polygons").alias("poly", "rings"))
    rings = polys.select("city", "poly", F.posexplode("rings").alias("ring", "pts"))
    edges = rings.select(
        "city", "poly", "ring", (F.col("ring") > 0).alias("is_hole"),
        F.explode(F.transform(F.sequence(F.lit(0), F.size("pts") - 1), lambda k: F.struct(
            F.element_at("pts", k + 1)["lng"].alias("x1"), F.element_at("pts", k + 1)["lat"].alias("y1"),
            F.element_at("pts", F.pmod(k + 1, F.size("pts")) + 1)["lng"].alias("x2"),
            F.element_at("pts", F.pmod(k + 1, F.size("pts")) + 1)["lat"].alias("y2")))).alias("e"))
    return edges.select("city", "poly", "ring", "is_hole", "e.*")


def band_of(lat: Column, band_deg: float) -> Column:
    return F.floor(lat / F.lit(band_deg)).cast("long")


def boundary_index(bounds: DataFrame, band_deg: float = DEFAULT_BAND_DEG, name_col: str = "name") -> DataFrame:
    """(city, band, rings) where rings holds, per ring, the edges crossing that latitude band."""
    e = boundary_edges(bounds, name_col)
    lo, hi = band_of(F.least("y1", "y2"), band_deg), band_of(F.greatest("y1", "y2"), band_deg)
    banded = e.withColumn("band", F.explode(F.sequence(lo, hi)))
    per_ring = banded.groupBy("city", "band", "poly", "ring", "is_hole").agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"))
    return per_ring.groupBy("city", "band").agg(
        F.collect_list(F.struct("poly", "ring", "is_hole", "edges")).alias("rings"))


def _inside_rings(rings: Column, px: Column, py: Column) -> Column:
    """Strictly inside by the even-odd rule: inside an outer ring and no hole of the same polygon."""
    def crosses(e):
        return (((e["y1"] > py) != (e["y2"] > py))
                & (px < (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]))

    def on_edge(e):
        cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
        return ((cross == 0) & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
                & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"])))

    flags = F.transform(rings, lambda r: F.struct(
        r["poly"].alias("poly"), r["is_hole"].alias("hole"),
        (F.pmod(F.size(F.filter(r["edges"], crosses)), F.lit(2)) == 1).alias("odd")))
    touching = F.exists(rings, lambda r: F.exists(r["edges"], on_edge))
    inside = F.exists(flags, lambda f: (~f["hole"]) & f["odd"] & ~F.exists(
        flags, lambda g: (g["poly"] == f["poly"]) & g["hole"] & g["odd"]))
    return (~touching) & inside


def within_boundary(df: DataFrame, index: DataFrame, lat_col: str, lng_col: str, city_col: str = "city",
                    band_deg: float = DEFAULT_BAND_DEG, flag: str = "inside") -> DataFrame:
    """Add boolean ``flag``: the point lies strictly inside its city's multipolygon.

    A missing coordinate or an unknown city gives false. ``index`` comes from
    ``boundary_index`` with the same ``band_deg``.
    """
    idx = broadcast_checked(index.withColumnRenamed("city", "_bcity").withColumnRenamed("band", "_band"))
    lat, lng = F.col(lat_col), F.col(lng_col)
    keyed = df.withColumn("_pband", band_of(lat, band_deg))
    j = keyed.join(idx, (F.col(city_col) == F.col("_bcity")) & (F.col("_pband") == F.col("_band")), "left")
    test = F.when(lat.isNotNull() & lng.isNotNull() & F.col("rings").isNotNull(),
                  _inside_rings(F.col("rings"), lng, lat))
    return j.withColumn(flag, F.coalesce(test, F.lit(False))).drop("_bcity", "_band", "_pband", "rings")


# ---------------------------------------------------------------- search grid


def city_bboxes(bounds: DataFrame, name_col: str = "name") -> DataFrame:
    pts = F.flatten(F.flatten(F.col("polygons")))
    return bounds.select(
        F.col(name_col).alias("city"),
        F.array_min(F.transform(pts, lambda p: p["lat"])).alias("min_lat"),
        F.array_max(F.transform(pts, lambda p: p["lat"])).alias("max_lat"),
        F.array_min(F.transform(pts, lambda p: p["lng"])).alias("min_lng"),
        F.array_max(F.transform(pts, lambda p: p["lng"])).alias("max_lng"))


def search_grid(bounds: DataFrame, step_m: float = 3000.0, name_col: str = "name") -> DataFrame:
    """Regular grid over each city's bounding box (maxima excluded).

    dlat = step/111000, dlng = step/(111000 cos(mid latitude)); point (i, j)
    is (min_lat + i*dlat, min_lng + j*dlng).
    """
    b = city_bboxes(bounds, name_col)
    dlat = F.lit(step_m / METERS_PER_DEGREE)
    dlng = F.lit(step_m) / (F.lit(METERS_PER_DEGREE) * F.cos(F.radians((F.col("min_lat") + F.col("max_lat")) / 2)))
    b = b.withColumns({"dlat": dlat, "dlng": dlng})
    n_i = F.ceil((F.col("max_lat") - F.col("min_lat")) / F.col("dlat")).cast("int")
    n_j = F.ceil((F.col("max_lng") - F.col("min_lng")) / F.col("dlng")).cast("int")
    g = (b.withColumn("i", F.explode(F.sequence(F.lit(0), F.greatest(n_i, F.lit(1)) - 1)))
         .withColumn("j", F.explode(F.sequence(F.lit(0), F.greatest(n_j, F.lit(1)) - 1)))
         .withColumns({"lat": F.col("min_lat") + F.col("i") * F.col("dlat"),
                       "lng": F.col("min_lng") + F.col("j") * F.col("dlng")}))
    g = g.filter((F.col("lat") < F.col("max_lat")) & (F.col("lng") < F.col("max_lng")))
    return g.select("city", F.col("i").cast("int"), F.col("j").cast("int"), "lat", "lng")


def points_within(bounds: DataFrame, step_m: float = 3000.0, band_deg: float = DEFAULT_BAND_DEG) -> DataFrame:
    """Grid points strictly inside their city's boundary."""
    grid = search_grid(bounds, step_m)
    flagged = within_boundary(grid, boundary_index(bounds, band_deg), "lat", "lng", "city", band_deg)
    return flagged.filter("inside").drop("inside")


def coverage_ellipses(points: DataFrame, bounds: DataFrame, radius_m: float = 3000.0,
                      vertices: int = 64) -> DataFrame:
    """Footprint of each search circle in degrees: an ellipse scaled by the city's mid latitude."""
    b = city_bboxes(bounds).select("city", ((F.col("min_lat") + F.col("max_lat")) / 2).alias("mid"))
    rl = F.lit(radius_m / METERS_PER_DEGREE)
    rg = F.lit(radius_m) / (F.lit(METERS_PER_DEGREE) * F.cos(F.radians(F.col("mid"))))
    ring = F.transform(F.sequence(F.lit(0), F.lit(vertices)), lambda k: F.struct(
        (F.col("lng") + rg * F.cos(F.lit(2 * math.pi / vertices) * k)).alias("lng"),
        (F.col("lat") + rl * F.sin(F.lit(2 * math.pi / vertices) * k)).alias("lat")))
    return (points.join(F.broadcast(b), "city", "left")
            .select("city", "i", "j", "lat", "lng", rl.alias("radius_lat"), rg.alias("radius_lng"),
                    ring.alias("footprint")))


# ---------------------------------------------------------------- radius search


def haversine_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def _band_height_deg(radius_m: float) -> float:
    return math.degrees(radius_m / EARTH_RADIUS_M)


def _cell_width_deg(band: Column, radius_m: float) -> Column:
    """Longitude cell width of a band, wide enough for the radius at the band's worst latitude.

    From the haversine formula, d <= r implies sin(|dlng|/2) <= sin(r/2R) / cos(phi_max),
    with phi_max the largest |latitude| of the band and its two neighbours.
    """
    h = _band_height_deg(radius_m)
    edge = F.greatest(F.abs((band - 1) * F.lit(h)), F.abs((band + 2) * F.lit(h)))
    phi = F.radians(F.least(edge, F.lit(90.0)))
    s = F.lit(math.sin(radius_m / (2 * EARTH_RADIUS_M))) / F.cos(phi)
    return F.when(s >= 1, F.lit(360.0)).otherwise(F.degrees(2 * F.asin(s)) * F.lit(1.000001))


def nearby(points: DataFrame, places: DataFrame, radius_m: float = 3000.0, lat: str = "latitude",
           lng: str = "longitude", point_keys=("city", "i", "j")) -> DataFrame:
    """Every (point, place) pair with great-circle distance <= radius_m, with distance_m.

    Overlapping circles repeat places, as overlapping searches do.
    """
    h = _band_height_deg(radius_m)
    pl = places.filter(F.col(lat).isNotNull() & F.col(lng).isNotNull())
    pl = pl.withColumn("_band", F.floor(F.col(lat) / F.lit(h)).cast("long"))
    pl = pl.withColumn("_cell", F.floor(F.col(lng) / _cell_width_deg(F.col("_band"), radius_m)).cast("long"))
    pts = points.select(*point_keys, F.col("lat").alias("_plat"), F.col("lng").alias("_plng"))
    pb = F.floor(F.col("_plat") / F.lit(h)).cast("long")
    pts = pts.withColumn("_band", F.explode(F.array(pb - 1, pb, pb + 1)))
    c = F.floor(F.col("_plng") / _cell_width_deg(F.col("_band"), radius_m)).cast("long")
    pts = pts.withColumn("_cell", F.explode(F.array(c - 1, c, c + 1)))
    j = pl.join(broadcast_checked(pts, GRID_POINT_LIMIT), ["_band", "_cell"], "inner")
    d = haversine_m(F.col("_plat"), F.col("_plng"), F.col(lat), F.col(lng))
    return j.withColumn("distance_m", d).filter(F.col("distance_m") <= F.lit(radius_m)).drop(
        "_band", "_cell", "_plat", "_plng")


# ---------------------------------------------------------------- nearest place

# Width of the cells that places are grouped in, and radius of the first search; each further one reaches
# ``RING_GROWTH`` times as far.
CELL_DEG = 0.02
FIRST_RADIUS_M = 16_000.0
RING_GROWTH = 8
# Two places of a cell are no further apart than one cell's height and width together.
CELL_SPAN_M = 2 * math.radians(CELL_DEG) * EARTH_RADIUS_M
HALF_ROUND_M = math.pi * EARTH_RADIUS_M


def _cells_in_reach(points: DataFrame, cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For every point, the cells that can hold its nearest place: (keys, point, _row, _col).

    One place stands for each cell. Once some of them lie within the searched
    radius, the nearest place is no further than the nearest of them, so it lies in
    a cell whose own place is at most a cell's span further. The radius grows only
    for the points that have no such place yet.
    """
    # Copies a full turn away let the search cross the line where longitudes start anew.
    turned = points.withColumn("_turn", F.explode(F.array(*[F.lit(t) for t in (-360.0, 0.0, 360.0)])))
    left = turned.select(*keys, "lat", (F.col("lng") + F.col("_turn")).alias("lng"))
    radius, out = FIRST_RADIUS_M, None
    while True:
        near = nearby(left, cells, radius, "_lat", "_lng", keys).groupBy(*keys, "_row", "_col").agg(
            F.min("distance_m").alias("_far"))
        least = F.min("_far").over(Window.partitionBy(*keys))
        sure = F.lit(True) if radius >= HALF_ROUND_M else least + CELL_SPAN_M <= radius
        found = near.withColumns({"_sure": sure, "_least": least}).filter(
            F.col("_sure") & (F.col("_far") <= F.col("_least") + CELL_SPAN_M)).select(*keys, "_row", "_col").checkpoint()
        out = found if out is None else out.unionByName(found)
        if radius >= HALF_ROUND_M:
            return out
        left = left.join(found.select(*keys).distinct(), list(keys), "left_anti")
        if left.isEmpty():
            return out
        radius = min(radius * RING_GROWTH, HALF_ROUND_M)


def nearest(points: DataFrame, places: DataFrame, id_col: str = "id", lat: str = "latitude", lng: str = "longitude",
            keys: Sequence[str] = ("city", "i", "j")) -> DataFrame:
    """Each point (keys, lat, lng) with the id and great-circle distance of its nearest place, at any distance.

    Adds ``nearest_id`` and ``nearest_m``, null when there are no places; ties go
    to the smallest id. Places without coordinates are left out. Only places in
    cells that can hold the nearest one are compared with a point, and their
    distances are combined before the shuffle.
    """
    ensure_checkpoint_dir(points.sparkSession)
    known = places.filter(F.col(lat).isNotNull() & F.col(lng).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(lat).alias("_lat"), F.col(lng).alias("_lng"),
        F.floor(F.col(lat) / CELL_DEG).alias("_row"), F.floor(F.col(lng) / CELL_DEG).alias("_col"))
    cells = known.groupBy("_row", "_col").agg(F.min_by(F.struct("_lat", "_lng"), "_id").alias("_place")).select(
        "_row", "_col", "_place.*").checkpoint()
    reach = _cells_in_reach(points, cells, keys).join(points.select(*keys, "lat", "lng"), list(keys))
    pairs = known.join(broadcast_checked(reach, GRID_POINT_LIMIT), ["_row", "_col"])
    metres = haversine_m(F.col("lat"), F.col("lng"), F.col("_lat"), F.col("_lng"))
    best = pairs.groupBy(*keys).agg(F.min(F.struct(metres.alias("m"), F.col("_id").alias("id"))).alias("_best"))
    return points.join(best, list(keys), "left").select(
        *points.columns, F.col("_best.id").alias("nearest_id"), F.col("_best.m").alias("nearest_m"))
