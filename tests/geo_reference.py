"""Plain-Python geometry used as a brute-force reference in tests."""

import math


def on_segment(px, py, x1, y1, x2, y2):
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    return cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2)


def ring_parity(px, py, ring):
    odd = False
    n = len(ring)
    for k in range(n):
        x1, y1 = ring[k]
        x2, y2 = ring[(k + 1) % n]
        if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
            odd = not odd
    return odd


def strictly_inside(px, py, polygons):
    """polygons: list of polygons, each a list of rings of (x, y); first ring outer."""
    if px is None or py is None:
        return False
    for poly in polygons:
        for ring in poly:
            n = len(ring)
            if any(on_segment(px, py, *ring[k], *ring[(k + 1) % n]) for k in range(n)):
                return False
    for poly in polygons:
        if ring_parity(px, py, poly[0]) and not any(ring_parity(px, py, h) for h in poly[1:]):
            return True
    return False


def bounds_to_python(rows):
    return {r["name"]: [[[(p["lng"], p["lat"]) for p in ring] for ring in poly] for poly in r["polygons"]]
            for r in rows}


def haversine(lat1, lng1, lat2, lng2, radius=6371000.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lng2) - math.radians(lng1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * radius * math.asin(math.sqrt(min(a, 1.0)))
