"""DuckDB SQL that states what the reports return, for comparison in tests."""

from pawgrid.plans.cleaning_sql import LICENSED_BOARDING_SQL, VET_REGISTER_FIELDS_SQL
from pawgrid.plans.convenience_sql import STORE_SCORES_FRAME_SQL

TOP_STORES_SQL = f"""
WITH scored AS ({STORE_SCORES_FRAME_SQL}),
ranked AS (
  SELECT p.*, s.store_score, d.city, d.district,
         row_number() OVER (PARTITION BY p.loc_id, p.category_id ORDER BY s.store_score DESC, p.id) AS position
  FROM pet_stores p JOIN scored s ON s.id = p.id JOIN districts d ON d.loc_id = p.loc_id
  WHERE p.buss_status = 'OPERATIONAL' AND s.store_score IS NOT NULL)
SELECT r.loc_id, r.category_id, CAST(r.position AS INTEGER) AS position, r.id, r.city, r.district, c.category_name,
       r.name, r.address, r.phone, r.map_url, r.store_score
FROM ranked r LEFT JOIN store_categories c ON c.category_id = r.category_id
WHERE r.position <= 10"""

REGISTRATION_TREND_SQL = """
WITH m AS (
  SELECT loc_id, animal, CAST(date_trunc('month', date) AS DATE) AS month,
         CAST(sum(regis_count) AS BIGINT) AS registered, CAST(sum(removal_count) AS BIGINT) AS removed
  FROM regis_daily GROUP BY ALL)
SELECT m.loc_id, m.animal, m.month, m.registered, m.removed,
       CAST(sum(m.registered - m.removed) OVER (PARTITION BY m.loc_id, m.animal ORDER BY m.month) AS BIGINT) AS pets,
       m.registered / nullif(CAST(b.registered AS DOUBLE), 0) - 1 AS year_change
FROM m LEFT JOIN m b ON b.loc_id = m.loc_id AND b.animal = m.animal AND b.month = m.month - INTERVAL 12 MONTH"""

PLACE_LIFECYCLE_SQL = """
WITH newest AS (SELECT keyword, max(run_date) AS run_date FROM search_hits GROUP BY keyword),
latest AS (
  SELECT place_id, keyword, min(buss_status) AS buss_status
  FROM (SELECT *, rank() OVER (PARTITION BY place_id, keyword ORDER BY update_time DESC) AS age FROM search_hits)
  WHERE age = 1 GROUP BY place_id, keyword)
SELECT h.place_id, h.keyword,
       (SELECT min(category_id) FROM store_categories c WHERE c.category_name = h.keyword) AS category_id,
       min(h.run_date) AS first_run, max(h.run_date) AS last_run, count(DISTINCT h.run_date) AS runs,
       max(h.run_date) < any_value(n.run_date) AS vanished, any_value(l.buss_status) AS buss_status
FROM search_hits h JOIN newest n ON n.keyword = h.keyword
JOIN latest l ON l.place_id = h.place_id AND l.keyword = h.keyword
GROUP BY h.place_id, h.keyword"""

REGISTER_LOOKUP_RECONCILE_SQL = f"""
WITH vets AS ({VET_REGISTER_FIELDS_SQL}), boarding AS ({LICENSED_BOARDING_SQL}),
texts AS (
  SELECT concat(name, address) AS query, true AS register, NULL AS result_rank, NULL AS place_id FROM vets
  UNION ALL SELECT concat(legalname, legaladdress), true, NULL, NULL FROM boarding
  UNION ALL SELECT source_query, false, result_rank, place_id FROM place_details WHERE source_query IS NOT NULL),
plain AS (SELECT * REPLACE (regexp_replace(query, '[\\s\\pZ]', '', 'g') AS query) FROM texts),
counted AS (
  SELECT query, count(*) FILTER (WHERE register) AS asked, count(*) FILTER (WHERE NOT register) AS results,
         first(place_id ORDER BY result_rank NULLS LAST, place_id) FILTER (WHERE NOT register) AS place_id
  FROM plain WHERE query <> '' GROUP BY query)
SELECT query, CASE WHEN results = 0 THEN 'no_result' WHEN asked = 0 THEN 'no_register' ELSE 'matched' END AS status,
       asked, results, place_id
FROM counted"""
