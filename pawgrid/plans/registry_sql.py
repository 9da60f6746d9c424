"""Independent SQL (DuckDB dialect) stating what the registration jobs return, used to check them."""

_LATEST = """p AS (
  SELECT AreaID, AreaName, city AS city_code, fld02, fld03, trim(animal) AS a,
         CAST(coalesce(
           CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_STRPTIME(trim(date), '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(trim(date), '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                THEN TRY_STRPTIME(trim(date), '%Y/%m/%d') END,
           CASE WHEN regexp_full_match(trim(date), '[0-9]{8}') THEN TRY_STRPTIME(trim(date), '%Y%m%d') END) AS DATE) AS d,
         CAST(CASE WHEN regexp_full_match(trim(update_date), '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                   THEN TRY_STRPTIME(trim(update_date), '%Y/%m/%d') END AS DATE) AS u
  FROM registry_raw),
latest AS (
  SELECT * FROM p WHERE d IS NOT NULL AND a IN ('0', '1')
  QUALIFY row_number() OVER (PARTITION BY AreaID, d, a
                             ORDER BY u DESC NULLS LAST, city_code DESC, AreaName DESC, fld02 DESC, fld03 DESC) = 1),
mapped AS (
  SELECT l.*, CASE l.city_code WHEN 'A' THEN '新北市' WHEN 'V' THEN '臺北市' WHEN 'C' THEN '桃園市'
                               WHEN 'S' THEN '臺中市' WHEN 'U' THEN '臺南市' WHEN 'W' THEN '高雄市' END AS city,
         replace(regexp_replace(substr(AreaName, 4), '[※\\s]', '', 'g'), '台', '臺') AS district
  FROM latest l),
daily AS (
  SELECT CAST(m.AreaID AS INTEGER) AS area_id, dd.loc_id, m.d AS date, CAST(m.a AS INTEGER) AS animal,
         m.fld02 AS regis_count, m.fld03 AS removal_count, m.u AS update_date
  FROM mapped m JOIN districts dd ON m.city = dd.city AND m.district = dd.district)"""

REGISTRY_DAILY_LOAD_SQL = f"WITH {_LATEST} SELECT * FROM daily"

REGISTRY_STREAM_INGEST_SQL = f"""WITH {_LATEST}
SELECT loc_id, date, animal, sum(regis_count) AS regis_count, sum(removal_count) AS removal_count
FROM daily GROUP BY loc_id, date, animal"""

REGISTRY_BACKFILL_PLAN_SQL = """
WITH s AS (SELECT CAST(coalesce(max(date) + INTERVAL 1 DAY, DATE '2020-01-01') AS DATE) AS start FROM regis_daily)
SELECT CAST(g.d AS DATE) AS date, cc.c AS city, CAST(aa.a AS INTEGER) AS animal
FROM s, generate_series(CAST(s.start AS TIMESTAMP), CAST(current_date - 1 AS TIMESTAMP), INTERVAL 1 DAY) g(d),
     (VALUES ('A'), ('V'), ('C'), ('S'), ('U'), ('W')) cc(c), (VALUES (0), (1)) aa(a)"""
