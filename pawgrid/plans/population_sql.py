"""Independent SQL (DuckDB dialect) stating what the census jobs return, used to check them."""

_CELLS = """cells AS (
  SELECT replace(sheet, '台', '臺') AS city,
         replace(regexp_replace(district, '[※\\s]', '', 'g'), '台', '臺') AS district,
         coalesce(TRY_CAST(replace(trim(population), ',', '') AS BIGINT), 0) AS population, row_no
  FROM (SELECT DISTINCT ON (sheet, row_no) * FROM population_sheet)
  WHERE row_no >= 4 AND district IS NOT NULL
    AND NOT contains(trim(district), '合計') AND NOT contains(trim(district), '總計')
    AND NOT starts_with(trim(district), '註') AND NOT starts_with(trim(district), '說明'))"""

POPULATION_LOAD_SQL = f"WITH {_CELLS} SELECT city, district, population FROM cells"

# City codes: 新北市 NTP, 臺北市 TPE, 桃園市 TYN, 臺中市 TXG, 臺南市 TNN, 高雄市 KHH.
DISTRICT_IDS_SQL = f"""WITH {_CELLS}
SELECT city, district,
       CASE city WHEN '新北市' THEN 'NTP' WHEN '臺北市' THEN 'TPE' WHEN '桃園市' THEN 'TYN'
                 WHEN '臺中市' THEN 'TXG' WHEN '臺南市' THEN 'TNN' WHEN '高雄市' THEN 'KHH' END
       || lpad(CAST(row_number() OVER (PARTITION BY city ORDER BY row_no, district) AS VARCHAR), 3, '0') AS loc_id
FROM cells"""

DISTRICT_DIMENSION_REFRESH_SQL = f"""WITH {_CELLS}
SELECT d.loc_id, d.city, d.district, d.area, c.population
FROM districts d JOIN cells c ON d.city = c.city AND d.district = c.district"""
