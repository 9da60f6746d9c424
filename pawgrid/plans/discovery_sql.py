"""Independent SQL (DuckDB dialect) stating what the search grid and id jobs return, used to check them."""

SEARCH_GRID_POINTS_SQL = """
WITH pts AS (SELECT name AS city, unnest(flatten(flatten(polygons))) AS p FROM city_bounds),
b AS (SELECT city, min(p.lat) AS min_lat, max(p.lat) AS max_lat, min(p.lng) AS min_lng, max(p.lng) AS max_lng
      FROM pts GROUP BY city),
s AS (SELECT *, 3000 / 111000.0 AS dlat,
             3000 / (111000.0 * cos(radians((min_lat + max_lat) / 2))) AS dlng FROM b),
gi AS (SELECT *, unnest(range(0, CAST(ceil((max_lat - min_lat) / dlat) AS BIGINT))) AS i FROM s),
gj AS (SELECT *, unnest(range(0, CAST(ceil((max_lng - min_lng) / dlng) AS BIGINT))) AS j FROM gi)
SELECT city, CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, min_lat + i * dlat AS lat, min_lng + j * dlng AS lng
FROM gj WHERE min_lat + i * dlat < max_lat AND min_lng + j * dlng < max_lng"""


# Hospitals (category 1) numbered in city, district, place_id order: hp + at least four digits.
STORE_IDS_ASSIGN_SQL = """
SELECT s.id, printf('hp%04d', row_number() OVER (ORDER BY d.city, d.district, s.place_id)) AS new_id
FROM pet_stores s JOIN districts d ON s.loc_id = d.loc_id
WHERE s.category_id = 1"""
