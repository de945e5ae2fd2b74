"""DuckDB statements of the installation views, used by the tests as an independent check."""

from __future__ import annotations

from fourfold.plans.sql_text import sql_number, sql_strip, sql_tokens

BASES_CTES = f"""raw_b AS (
  SELECT {sql_tokens('geo_point')} AS geo_point, {sql_tokens('geo_shape')} AS geo_shape, objectid_1, objectid,
         {sql_tokens('component')} AS component, {sql_tokens('site_name')} AS site_name, {sql_tokens('joint_base')} AS joint_base,
         {sql_tokens('state_terr')} AS state_terr, {sql_tokens('country')} AS country, {sql_tokens('oper_stat')} AS oper_stat,
         {sql_tokens('perimeter')} AS perimeter, {sql_tokens('area')} AS area, shape_leng, shape_area
  FROM bases
), typed_b AS (
  SELECT objectid_1, objectid, {sql_strip('component')} AS component,
         COALESCE({sql_strip('site_name')}, 'Unknown') AS site_name,
         COALESCE({sql_strip('joint_base')}, 'Not Joint') AS joint_base,
         COALESCE({sql_strip('state_terr')}, 'Unknown') AS state_terr, country,
         COALESCE({sql_strip('oper_stat')}, 'Unknown') AS oper_stat,
         {sql_number("string_split(geo_point, ',')[1]")} AS lat, {sql_number("string_split(geo_point, ',')[2]")} AS lon,
         COALESCE({sql_number('area')}, 0.0) AS area, COALESCE({sql_number('perimeter')}, 0.0) AS perimeter,
         CAST(shape_leng AS DOUBLE) AS shape_leng, CAST(shape_area AS DOUBLE) AS shape_area, geo_shape
  FROM raw_b
), clean_b AS (SELECT * FROM typed_b WHERE lat IS NOT NULL AND lon IS NOT NULL),
mapped_b AS (SELECT b.*, s.code AS state FROM clean_b b JOIN state_codes s ON s.name = b.state_terr)"""

CLEAN_BASES_SQL = "WITH " + BASES_CTES

INGEST_BASES_SQL = CLEAN_BASES_SQL + "\nSELECT * FROM clean_b"

CLASSIFY_BRANCH_SQL = CLEAN_BASES_SQL + """
SELECT objectid_1, component,
       CASE WHEN contains(lower(component), 'army') THEN 'Army' WHEN contains(lower(component), 'navy') THEN 'Navy'
            WHEN contains(lower(component), 'air force') THEN 'Air Force'
            WHEN contains(lower(component), 'marine corps') THEN 'Marine Corps'
            WHEN contains(lower(component), 'joint') THEN 'Joint' ELSE 'Other' END AS branch
FROM clean_b
"""

BASE_POINTS_SQL = CLEAN_BASES_SQL + """
SELECT lat, lon, component, site_name,
       '<b>' || COALESCE(site_name, '') || '</b><br>' || COALESCE(component, '') || '<br>' || COALESCE(state_terr, '')
       || '<br>' || COALESCE(oper_stat, '') AS label
FROM clean_b
"""

BASE_DENSITY_SQL = CLEAN_BASES_SQL + "\nSELECT state, COUNT(*) AS base_count FROM mapped_b GROUP BY state"

BRANCH_STATUS_COUNTS_SQL = CLEAN_BASES_SQL + """
SELECT component, oper_stat, COUNT(*) AS n FROM clean_b WHERE component IS NOT NULL GROUP BY ALL
"""

STATUS_SHARE_SQL = CLEAN_BASES_SQL + """
SELECT oper_stat, COUNT(*) AS n, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS pct FROM clean_b GROUP BY oper_stat
"""

JOINT_BASE_COUNTS_SQL = CLEAN_BASES_SQL + """
SELECT joint_base, component, COUNT(*) AS n FROM clean_b WHERE component IS NOT NULL GROUP BY ALL
"""

BRANCH_STATE_COUNTS_SQL = CLEAN_BASES_SQL + """
SELECT state, component, COUNT(*) AS n FROM mapped_b WHERE component IS NOT NULL GROUP BY ALL
"""

BASE_HIERARCHY_SQL = CLEAN_BASES_SQL + """
, top_s AS (SELECT state_terr FROM clean_b GROUP BY state_terr ORDER BY COUNT(*) DESC, state_terr LIMIT 15),
kept AS (SELECT * FROM clean_b WHERE state_terr IN (SELECT state_terr FROM top_s))
SELECT 'state' AS level, state_terr, NULL AS component, NULL AS site_name, COUNT(*) AS n FROM kept GROUP BY state_terr
UNION ALL
SELECT 'component', state_terr, component, NULL, COUNT(*) FROM kept WHERE component IS NOT NULL GROUP BY state_terr, component
UNION ALL
SELECT 'site', state_terr, component, site_name, COUNT(*) FROM kept WHERE component IS NOT NULL
GROUP BY state_terr, component, site_name
"""


def box_stats_sql(rows_cte: str, group: str, value: str) -> str:
    """Box statistics over a CTE named ``rows`` with columns ``group`` and ``value``."""
    return rows_cte + f"""
, q AS (SELECT {group}, COUNT(*) AS n, quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
               quantile_cont({value}, 0.75) AS q3 FROM rows GROUP BY {group})
SELECT q.{group}, q.n, q.q1, q.median, q.q3,
       MIN(r.{value}) FILTER (WHERE r.{value} >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       MAX(r.{value}) FILTER (WHERE r.{value} <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       COUNT(*) FILTER (WHERE r.{value} < q.q1 - 1.5 * (q.q3 - q.q1) OR r.{value} > q.q3 + 1.5 * (q.q3 - q.q1))
         AS n_outliers
FROM q JOIN rows r ON r.{group} = q.{group}
GROUP BY q.{group}, q.n, q.q1, q.median, q.q3
"""


AREA_BOX_STATS_SQL = box_stats_sql(
    CLEAN_BASES_SQL + "\n, rows AS (SELECT component, area FROM clean_b WHERE area > 0 AND component IS NOT NULL)",
    "component", "area")

TOP_STATE_BRANCHES_SQL = CLEAN_BASES_SQL + """
, rows AS (SELECT * FROM clean_b WHERE component IS NOT NULL),
top_s AS (SELECT state_terr FROM rows GROUP BY state_terr ORDER BY COUNT(*) DESC, state_terr LIMIT 20)
SELECT state_terr, component, COUNT(*) AS n FROM rows WHERE state_terr IN (SELECT state_terr FROM top_s) GROUP BY ALL
"""

BRANCH_PANELS_SQL = CLEAN_BASES_SQL + """
, chosen AS (SELECT DISTINCT component FROM clean_b WHERE component IS NOT NULL ORDER BY component LIMIT 6)
SELECT component, lat, lon, site_name FROM clean_b WHERE component IN (SELECT component FROM chosen)
"""

AREA_PERIMETER_SQL = CLEAN_BASES_SQL + """
SELECT site_name, component, area, perimeter FROM clean_b WHERE area > 0 AND perimeter > 0
"""


NEAREST_INSTALLATIONS_SQL = CLEAN_BASES_SQL + """
, one AS (SELECT DISTINCT objectid_1, site_name, lat, lon FROM clean_b WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
pairs AS (
  SELECT a.objectid_1, a.site_name, b.objectid_1 AS neighbour_id, b.site_name AS neighbour_site,
         2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS distance_km
  FROM one a JOIN one b ON a.objectid_1 <> b.objectid_1)
SELECT objectid_1, site_name, CAST(row_number() OVER (PARTITION BY objectid_1 ORDER BY distance_km, neighbour_id) AS INTEGER) AS rank,
       neighbour_id, neighbour_site, distance_km
FROM pairs QUALIFY rank <= 5
"""
