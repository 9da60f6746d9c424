"""Independent SQL (DuckDB dialect) stating what the cleaning jobs return, used to check them."""

from pawgrid.functions.chinese import SIMPLIFIED, TRADITIONAL

# Address normalization: 后 -> 後 except in 后里, character table, then ordered fixes.
_NORMALIZED = f"""replace(replace(replace(replace(replace(replace(replace(replace(replace(
  replace(translate(replace(replace(address, '后里', chr(1)), '后', '後'), '{SIMPLIFIED}', '{TRADITIONAL}'),
          chr(1), '后里'),
  '台灣', '臺灣'), '霧峯', '霧峰'), '中壢市', '中壢區'), '省', ''), '萬裏', '萬里'), '區區', '區'),
  '台南', '臺南'), '台北', '臺北'), '台中', '臺中')"""

NORMALIZE_ADDRESSES_SQL = f"SELECT place_id, fetched_at, {_NORMALIZED} AS address FROM place_details"

# City and district read from the normalized address; pre holds its first three characters.
_CITY_DISTRICT_CTE = f"""
n AS (SELECT place_id, fetched_at, {_NORMALIZED} AS a FROM place_details),
m AS (
  SELECT place_id, fetched_at, substr(a, 1, 3) AS pre,
         nullif(regexp_extract(a, '([^\\d\\s]{{2}}市)([^\\d\\s]{{1,3}}區)', 1), '') AS a_city,
         nullif(regexp_extract(a, '([^\\d\\s]{{2}}市)([^\\d\\s]{{1,3}}區)', 2), '') AS a_dist,
         regexp_matches(a, '([^\\d\\s]{{2}}區)([^\\d\\s]{{2}}市)') AS b_hit,
         nullif(regexp_extract(a, '([^\\d\\s]{{2}}區)([^\\d\\s]{{2}}市)', 1), '') AS b_dist,
         nullif(regexp_extract(a, '([^\\d\\s]{{2}}區)([^\\d\\s]{{2}}市)', 2), '') AS b_city,
         nullif(regexp_extract(a, '灣([^\\d\\s]{{1,2}}區)', 1), '') AS c_dist
  FROM n),
r AS (
  SELECT place_id, fetched_at, pre,
         CASE WHEN b_hit THEN b_city ELSE a_city END AS city,
         coalesce(c_dist, CASE WHEN b_hit THEN b_dist ELSE a_dist END) AS d
  FROM m),
cd AS (
  SELECT place_id, fetched_at, pre, city,
         replace(regexp_replace(replace(d, '路竹', chr(1)), '[路街巷弄段道]', '', 'g'), chr(1), '路竹') AS district
  FROM r)"""

ADDRESS_CITY_DISTRICT_SQL = f"WITH {_CITY_DISTRICT_CTE}\nSELECT place_id, fetched_at, city, district FROM cd"

# Cityless 北區/南區 take their city from the postcode or drop; match on (city, district),
# else on a district name that occurs once; unmatched rows drop.
DISTRICT_ASSIGNMENT_SQL = f"""
WITH {_CITY_DISTRICT_CTE},
s AS (
  SELECT place_id, fetched_at, district,
         (city IS NULL AND district IN ('北區', '南區')) AS shared,
         CASE WHEN city IS NULL AND district IN ('北區', '南區') THEN
              CASE WHEN pre IN ('704', '702') THEN '臺南市' WHEN pre IN ('404', '402') THEN '臺中市' END
              ELSE city END AS city
  FROM cd),
k AS (SELECT * FROM s WHERE NOT (shared AND city IS NULL)),
u AS (SELECT district, min(loc_id) AS loc FROM districts GROUP BY district HAVING count(*) = 1)
SELECT k.place_id, k.fetched_at, coalesce(d.loc_id, u.loc) AS loc_id
FROM k LEFT JOIN districts d ON k.city = d.city AND k.district = d.district
       LEFT JOIN u ON k.district = u.district
WHERE coalesce(d.loc_id, u.loc) IS NOT NULL"""

NORMALIZE_PHONES_SQL = """
WITH d AS (SELECT place_id, fetched_at, nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS p FROM place_details),
e AS (SELECT place_id, fetched_at,
             CASE WHEN length(p) = 9 AND NOT starts_with(p, '0') THEN '0' || p ELSE p END AS p FROM d)
SELECT place_id, fetched_at, CASE WHEN length(p) IN (9, 10) AND starts_with(p, '0') THEN p END AS phone FROM e"""

NEWEST_REVIEW_DATES_SQL = """
SELECT place_id, fetched_at,
       CAST(to_timestamp(list_max(review_times) + 8 * 3600) AT TIME ZONE 'UTC' AS DATE) AS newest_review
FROM place_details"""

PARSE_SEARCH_GEOMETRY_SQL = """
WITH p AS (
  SELECT place_id, update_time,
         TRY_CAST(regexp_extract(geometry, '[''"]lat[''"]\\s*:\\s*(-?[0-9.eE+-]+)', 1) AS DOUBLE) AS lat,
         TRY_CAST(regexp_extract(geometry, '[''"]lng[''"]\\s*:\\s*(-?[0-9.eE+-]+)', 1) AS DOUBLE) AS lng
  FROM search_hits)
SELECT place_id, update_time,
       CASE WHEN lat IS NOT NULL AND lng IS NOT NULL THEN lat END AS lat,
       CASE WHEN lat IS NOT NULL AND lng IS NOT NULL THEN lng END AS lng
FROM p"""

# Closure words: 停業 歇業 暫停營業 暫停服務 停止營業 停止服務.
DROP_CLOSED_NAMES_SQL = """
SELECT * FROM search_hits
WHERE name IS NULL OR NOT regexp_matches(name, '停業|歇業|暫停營業|暫停服務|停止營業|停止服務')"""

LICENSED_BOARDING_SQL = """
SELECT * FROM boarding_register
WHERE contains(busitem, 'C') AND NOT contains(busitem, 'A') AND state_flag = 'N'"""

VET_REGISTER_FIELDS_SQL = """
WITH d AS (SELECT DISTINCT name, license, license_date, vet, tel, address, service FROM vet_register)
SELECT trim(name) AS name,
       nullif(regexp_replace(split_part(license, '：', -1), '\\s', '', 'g'), '') AS license,
       nullif(regexp_replace(split_part(license_date, '：', -1), '\\s', '', 'g'), '') AS license_date,
       nullif(regexp_replace(split_part(vet, '：', -1), '\\s', '', 'g'), '') AS vet,
       nullif(regexp_replace(split_part(tel, '：', -1), '\\s', '', 'g'), '') AS tel,
       nullif(regexp_replace(split_part(address, '：', -1), '\\s', '', 'g'), '') AS address,
       nullif(regexp_replace(split_part(service, '：', -1), '\\s', '', 'g'), '') AS service
FROM d"""

STRIP_ADDRESS_DECORATIONS_SQL = """
SELECT ID, trim(regexp_replace(regexp_replace(regexp_replace(address, '^[0-9]{3,5}', ''),
                                              '\\([^)]*\\)|（[^）]*）', '', 'g'), '^(臺灣|台灣)', '')) AS address
FROM shelter_register"""

FILL_STORE_DEFAULTS_SQL = """
SELECT place_id, fetched_at,
       coalesce(CASE WHEN lower(trim(name)) IN ('nan', 'none', '') THEN NULL ELSE name END, '無此資訊') AS name,
       coalesce(CASE WHEN lower(trim(business_status)) IN ('nan', 'none', '') THEN NULL ELSE business_status END,
                '無此資訊') AS business_status,
       coalesce(CASE WHEN lower(trim(address)) IN ('nan', 'none', '') THEN NULL ELSE address END, '無此資訊') AS address,
       coalesce(CASE WHEN lower(trim(phone)) IN ('nan', 'none', '') THEN NULL ELSE phone END, '無此資訊') AS phone,
       coalesce(CASE WHEN lower(trim(website)) IN ('nan', 'none', '') THEN NULL ELSE website END, '無此資訊') AS website,
       coalesce(rating, 0.0) AS rating, coalesce(rating_total, 0) AS rating_total
FROM place_details"""

ASSIGN_CATEGORY_24H_SQL = """
SELECT id, CAST(CASE WHEN category_id = 1 AND op_hours = 168 THEN 7 ELSE category_id END AS INTEGER) AS category_id
FROM pet_stores"""

PENDING_DETAIL_LOOKUPS_SQL = """
SELECT DISTINCT h.place_id FROM search_hits h
WHERE NOT EXISTS (SELECT 1 FROM place_details d WHERE d.place_id = h.place_id)"""

SEARCH_RUN_SUMMARY_SQL = """
SELECT run_date, city, keyword, CAST(3000 AS INTEGER) AS search_radius, CAST(3000 AS INTEGER) AS step,
       count(DISTINCT (point_lat, point_lng)) AS coord_count, count(*) AS data_count,
       count(DISTINCT place_id) AS place_count
FROM search_hits GROUP BY run_date, city, keyword"""

FIRST_LOOKUP_MATCH_SQL = """
SELECT source_query, place_id, name FROM (
  SELECT source_query, place_id, name,
         row_number() OVER (PARTITION BY source_query
                            ORDER BY result_rank NULLS LAST, place_id NULLS FIRST, name NULLS FIRST) AS rn
  FROM place_details WHERE source_query IS NOT NULL)
WHERE rn = 1"""

# Null-like counts of every store column in table order (text also counts nan, none, empty, 無此資訊),
# then store counts per category.
_PROFILE_TEXT = ["id", "name", "buss_status", "loc_id", "address", "phone", "map_url", "website", "place_id"]
_PROFILE_COLUMNS = ["id", "name", "buss_status", "loc_id", "address", "phone", "op_hours", "category_id", "rating",
                    "rating_total", "newest_review", "longitude", "latitude", "map_url", "website", "place_id",
                    "update_time"]


def _profile_count(c: str) -> str:
    if c in _PROFILE_TEXT:
        cond = f"{c} IS NULL OR lower(trim({c})) IN ('nan', 'none', '', '無此資訊')"
    else:
        cond = f"{c} IS NULL"
    return f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS nulls FROM pet_stores"


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    [_profile_count(c) for c in _PROFILE_COLUMNS]
    + ["SELECT 'category_id=' || CAST(category_id AS VARCHAR) AS column_name, CAST(count(*) AS BIGINT) AS nulls "
       "FROM pet_stores GROUP BY category_id"])

# Weekly open hours: quoted day items; 休息 0, 24 小時營業 24, else comma-separated HH:MM–HH:MM spans
# (en dash or hyphen) summed modulo a day; any unreadable span makes the day 0.
_SPAN_RE = "^([01]?[0-9]|2[0-3]):([0-5][0-9])\\s*[–-]\\s*([01]?[0-9]|2[0-3]):([0-5][0-9])$"
WEEKLY_OPEN_HOURS_SQL = f"""
WITH items AS (
  SELECT place_id, fetched_at,
         regexp_extract_all(coalesce(opening_hours, ''), '[''"]([^''"]*)[''"]', 1) AS its
  FROM place_details),
days AS (
  SELECT place_id, fetched_at,
         list_transform(its, lambda it: CASE WHEN len(string_split(it, ': ')) < 2 THEN NULL
                                        ELSE trim(string_split(it, ': ')[2]) END) AS vals
  FROM items),
hours AS (
  SELECT place_id, fetched_at, list_transform(vals, lambda v:
    CASE WHEN v IS NULL THEN 0.0
         WHEN v = '休息' THEN 0.0
         WHEN v = '24 小時營業' THEN 24.0
         WHEN list_bool_and(list_transform(string_split(v, ','), lambda s: regexp_full_match(trim(s), '{_SPAN_RE}')))
         THEN list_sum(list_transform(string_split(v, ','), lambda s:
                ((CAST(regexp_extract(trim(s), '{_SPAN_RE}', 3) AS INTEGER) * 60
                  + CAST(regexp_extract(trim(s), '{_SPAN_RE}', 4) AS INTEGER)
                  - CAST(regexp_extract(trim(s), '{_SPAN_RE}', 1) AS INTEGER) * 60
                  - CAST(regexp_extract(trim(s), '{_SPAN_RE}', 2) AS INTEGER)) % 1440 + 1440) % 1440)) / 60.0
         ELSE 0.0 END) AS hs
  FROM days)
SELECT place_id, fetched_at, coalesce(list_sum(hs), 0.0) AS op_hours FROM hours"""
