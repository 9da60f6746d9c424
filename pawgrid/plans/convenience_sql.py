"""Independent SQL (DuckDB dialect) stating what the scoring jobs return, used to check them.

Each constant is a complete query over the input tables registered as views
under their table names. Shared stages are CTE fragments composed below.
"""

# Net pets, frame profile: registrations minus removals per district.
_NET_PETS = """net_pets AS (
  SELECT loc_id, CAST(sum(regis_count) - sum(removal_count) AS BIGINT) AS pets
  FROM regis_daily GROUP BY loc_id)"""

# Store count and mean rating per district and category with stores.
_STATS = """stats AS (
  SELECT loc_id, category_id, count(*) AS n, avg(rating) AS mean_rating
  FROM pet_stores GROUP BY loc_id, category_id)"""

# Review-count prior m.
_PRIOR = """pd AS (
  SELECT loc_id, category_id, count(*) AS n, quantile_cont(rating_total, 0.75) AS p75_district
  FROM pet_stores GROUP BY loc_id, category_id),
pc AS (
  SELECT substr(loc_id, 1, 3) AS city, category_id, quantile_cont(rating_total, 0.75) AS p75_city
  FROM pet_stores GROUP BY 1, 2),
prior AS (
  SELECT pd.loc_id, pd.category_id, pd.n, pd.p75_district, pc.p75_city,
         (pd.n / (pd.n + 30.0)) * pd.p75_district + (1 - pd.n / (pd.n + 30.0)) * pc.p75_city AS m
  FROM pd JOIN pc ON substr(pd.loc_id, 1, 3) = pc.city AND pd.category_id = pc.category_id)"""

_SCORES = """scores AS (
  SELECT s.id, s.loc_id, substr(s.loc_id, 1, 3) AS city_id, s.category_id,
         CASE WHEN s.rating_total + p.m = 0 THEN NULL ELSE
           (s.rating / 5.0 * s.rating_total / (s.rating_total + p.m)
            + st.mean_rating / 5.0 * p.m / (s.rating_total + p.m)) * (0.5 + 0.5 * s.op_hours / 168.0)
         END AS store_score
  FROM pet_stores s
  LEFT JOIN stats st ON s.loc_id = st.loc_id AND s.category_id = st.category_id
  LEFT JOIN prior p ON s.loc_id = p.loc_id AND s.category_id = p.category_id)"""

_RAW = """raw AS (
  SELECT t.loc_id, t.category_id,
         CASE WHEN np.pets IS NULL OR np.pets = 0 THEN 0.0 ELSE t.total / (np.pets / 10000.0) END AS raw
  FROM (SELECT loc_id, category_id, coalesce(sum(store_score), 0.0) AS total
        FROM scores GROUP BY loc_id, category_id) t
  LEFT JOIN net_pets np ON t.loc_id = np.loc_id)"""

_NORMS = """qc AS (
  SELECT substr(loc_id, 1, 3) AS city, category_id,
         quantile_cont(raw, 0.10) AS p10, quantile_cont(raw, 0.90) AS p90
  FROM raw GROUP BY 1, 2),
qa AS (
  SELECT category_id, quantile_cont(raw, 0.10) AS p10, quantile_cont(raw, 0.90) AS p90
  FROM raw GROUP BY 1),
norms AS (
  SELECT r.loc_id, r.category_id,
         round_even(0.5 + 9 * CASE WHEN qc.p90 = qc.p10 THEN 0.0
              ELSE least(greatest((r.raw - qc.p10) / (qc.p90 - qc.p10), 0.0), 1.0) END, 2) AS norm_city,
         round_even(0.5 + 9 * CASE WHEN qa.p90 = qa.p10 THEN 0.0
              ELSE least(greatest((r.raw - qa.p10) / (qa.p90 - qa.p10), 0.0), 1.0) END, 2) AS norm_all
  FROM raw r
  JOIN qc ON substr(r.loc_id, 1, 3) = qc.city AND r.category_id = qc.category_id
  JOIN qa ON r.category_id = qa.category_id)"""

# Category weights: 1 hospital .27, 2 restaurant .09, 3 hotel .11, 4 salon .15,
# 5 supplies .13, 6 shelter .03, 7 24-hour hospital .22.
_WEIGHTS = """weights(category_id, weight) AS (
  VALUES (1, 0.27), (2, 0.09), (3, 0.11), (4, 0.15), (5, 0.13), (6, 0.03), (7, 0.22))"""

_PCI = """pci AS (
  SELECT n.loc_id,
         round_even((0.7 * sum(w.weight * n.norm_city) + 0.3 * sum(w.weight * n.norm_all)) * 10 / 9.5, 2) AS pci
  FROM norms n JOIN weights w ON n.category_id = w.category_id
  GROUP BY n.loc_id)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


NET_PETS_FRAME_SQL = _with(_NET_PETS) + "SELECT loc_id, pets FROM net_pets"

NET_PETS_VIEW_SQL = """
SELECT loc_id,
       CAST(sum(greatest(regis_count - removal_count, 0)) AS BIGINT) AS pets,
       CAST(sum(regis_count) AS BIGINT) AS gross
FROM regis_daily GROUP BY loc_id"""

CATEGORY_STORE_STATS_FRAME_SQL = _with(_STATS) + "SELECT loc_id, category_id, n, mean_rating FROM stats"

CATEGORY_STORE_STATS_VIEW_SQL = """
SELECT d.loc_id, c.category_id, count(s.id) AS n,
       CASE WHEN count(s.id) = 0 THEN 0.0 ELSE avg(coalesce(s.rating, 0.0)) END AS mean_rating
FROM districts d CROSS JOIN store_categories c
LEFT JOIN pet_stores s ON s.loc_id = d.loc_id AND s.category_id = c.category_id
GROUP BY d.loc_id, c.category_id"""

REVIEW_COUNT_PRIOR_SQL = _with(_PRIOR) + "SELECT loc_id, category_id, n, p75_district, p75_city, m FROM prior"

STORE_SCORES_FRAME_SQL = _with(_STATS, _PRIOR, _SCORES) + \
    "SELECT id, loc_id, city_id, category_id, store_score FROM scores"

STORE_SCORES_VIEW_SQL = """
WITH sv AS (
  SELECT d.loc_id, c.category_id,
         CASE WHEN count(s.id) = 0 THEN 0.0 ELSE avg(coalesce(s.rating, 0.0)) END AS mean_rating
  FROM districts d CROSS JOIN store_categories c
  LEFT JOIN pet_stores s ON s.loc_id = d.loc_id AND s.category_id = c.category_id
  GROUP BY d.loc_id, c.category_id),
""" + _PRIOR + """,
parts AS (
  SELECT s.id, s.loc_id, s.category_id,
         coalesce(s.rating, 0.0) AS r, CAST(s.rating_total AS DOUBLE) AS v,
         CASE WHEN s.category_id = 7 THEN 0.0 ELSE p.m END AS m,
         CASE WHEN s.category_id = 7 THEN coalesce(s.rating, 0.0) ELSE sv.mean_rating END AS c,
         least(greatest(coalesce(s.op_hours, 0.0), 0.0), 168.0) AS h
  FROM pet_stores s
  LEFT JOIN sv ON s.loc_id = sv.loc_id AND s.category_id = sv.category_id
  LEFT JOIN prior p ON s.loc_id = p.loc_id AND s.category_id = p.category_id)
SELECT id, loc_id, category_id,
       CASE WHEN v + m = 0 THEN 0.0 ELSE (r / 5.0 * v / (v + m) + c / 5.0 * m / (v + m)) END
         * (0.5 + 0.5 * h / 168.0) AS store_score
FROM parts"""

CATEGORY_RAW_SCORES_SQL = _with(_NET_PETS, _STATS, _PRIOR, _SCORES, _RAW) + \
    "SELECT loc_id, category_id, raw FROM raw"

ROBUST_SCALED_SCORES_SQL = _with(_NET_PETS, _STATS, _PRIOR, _SCORES, _RAW, _NORMS) + \
    "SELECT loc_id, category_id, norm_city, norm_all FROM norms"

CITY_ONLY_INDEX_SQL = _with(_NET_PETS, _STATS, _PRIOR, _SCORES, _RAW, _NORMS, _WEIGHTS) + """,
co AS (
  SELECT n.loc_id, round_even(sum(w.weight * n.norm_city) * 10 / 9.5, 2) AS score
  FROM norms n JOIN weights w ON n.category_id = w.category_id GROUP BY n.loc_id)
SELECT loc_id, score,
       CAST(rank() OVER (PARTITION BY substr(loc_id, 1, 3) ORDER BY score DESC) AS INTEGER) AS rank_city,
       CAST(rank() OVER (ORDER BY score DESC) AS INTEGER) AS rank_all
FROM co"""

CONVENIENCE_INDEX_SQL = _with(_NET_PETS, _STATS, _PRIOR, _SCORES, _RAW, _NORMS, _WEIGHTS, _PCI) + """
SELECT loc_id, pci,
       CAST(rank() OVER (PARTITION BY substr(loc_id, 1, 3) ORDER BY pci DESC) AS INTEGER) AS rank_city,
       CAST(rank() OVER (ORDER BY pci DESC) AS INTEGER) AS rank_all
FROM pci"""

_POTENTIAL = """mpr AS (
  SELECT d.loc_id,
         CASE WHEN np.pets IS NULL OR np.pets < 0 OR d.area = 0 OR d.population = 0 THEN NULL
              ELSE pow((np.pets / d.area) * (1000.0 * np.pets / d.population) * (d.population / d.area), 1.0 / 3)
         END AS raw
  FROM districts d LEFT JOIN net_pets np ON d.loc_id = np.loc_id),
potential AS (
  SELECT loc_id, raw,
         CASE WHEN raw IS NULL THEN NULL WHEN mx = mn THEN 0.0 ELSE (raw - mn) / (mx - mn) END AS potential
  FROM mpr, (SELECT min(raw) AS mn, max(raw) AS mx FROM mpr) g)"""

_SPACE = """dens AS (
  SELECT st.loc_id, st.category_id,
         CASE WHEN np.pets > 0 THEN st.n / (np.pets / 10000.0) END AS density
  FROM stats st LEFT JOIN net_pets np ON st.loc_id = np.loc_id),
space AS (
  SELECT loc_id, category_id, density,
         CASE WHEN density IS NULL THEN NULL WHEN mx = mn THEN 1.0
              ELSE 1 - (density - mn) / (mx - mn) END AS space
  FROM dens, (SELECT min(density) AS mn, max(density) AS mx FROM dens) g)"""

MARKET_POTENTIAL_SQL = _with(_NET_PETS, _POTENTIAL) + "SELECT loc_id, raw, potential FROM potential"

MARKET_SPACE_SQL = _with(_NET_PETS, _STATS, _SPACE) + "SELECT loc_id, category_id, density, space FROM space"

INDUSTRY_MATURITY_SQL = _with(_NET_PETS, _STATS, _PRIOR, _SCORES, _RAW, _NORMS) + \
    "SELECT loc_id, category_id, norm_city / 9.5 AS maturity FROM norms"

_SAI = """sai AS (
  SELECT st.loc_id, st.category_id,
         pow(coalesce(p.potential, 0.0), 0.4) * pow(coalesce(sp.space, 0.0), 0.3)
           * pow(coalesce(n.norm_city / 9.5, 0.0), 0.3) AS sai
  FROM stats st
  LEFT JOIN potential p ON st.loc_id = p.loc_id
  LEFT JOIN space sp ON st.loc_id = sp.loc_id AND st.category_id = sp.category_id
  LEFT JOIN norms n ON st.loc_id = n.loc_id AND st.category_id = n.category_id)"""

ATTRACTION_INDEX_SQL = _with(_NET_PETS, _STATS, _PRIOR, _SCORES, _RAW, _NORMS, _POTENTIAL, _SPACE, _SAI) + \
    "SELECT loc_id, category_id, sai, 10 * sai AS sai10 FROM sai"

MARKET_QUADRANTS_SQL = _with(_NET_PETS, _STATS, _PRIOR, _SCORES, _RAW, _NORMS, _WEIGHTS, _PCI,
                             _POTENTIAL, _SPACE, _SAI) + """,
j AS (
  SELECT pci.loc_id, pci.pci, a.attraction
  FROM pci JOIN (SELECT loc_id, avg(10 * sai) AS attraction FROM sai GROUP BY loc_id) a
    ON pci.loc_id = a.loc_id),
med AS (SELECT quantile_cont(pci, 0.5) AS mp, quantile_cont(attraction, 0.5) AS ma FROM j)
SELECT loc_id, pci, attraction,
       CASE WHEN pci >= mp AND attraction >= ma THEN 'mature'
            WHEN pci >= mp THEN 'saturated'
            WHEN attraction >= ma THEN 'growth'
            ELSE 'low_activity' END AS quadrant
FROM j, med"""
