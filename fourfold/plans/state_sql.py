"""DuckDB statements of the state views, used by the tests as an independent check."""

from __future__ import annotations

from fourfold.plans.base_sql import BASES_CTES
from fourfold.plans.record_sql import CLEAN_RECORDS_CTES
from fourfold.plans.transfer_sql import CLEAN_TRANSFERS_SQL

STATE_PROFILE_CTES = CLEAN_TRANSFERS_SQL + ", " + BASES_CTES + """
, eq AS (SELECT state, SUM(acquisition_value) AS ev, CAST(SUM(quantity) AS BIGINT) AS ec,
                COUNT(DISTINCT agency_name) AS na FROM clean WHERE state IS NOT NULL GROUP BY state),
bs AS (SELECT state, COUNT(DISTINCT site_name) AS bc FROM mapped_b GROUP BY state),
profile AS (
  SELECT COALESCE(eq.state, bs.state) AS state, sc.name AS state_name, COALESCE(sc.region, 'Other') AS region,
         COALESCE(ev, 0.0) AS equipment_value, CAST(COALESCE(ec, 0) AS BIGINT) AS equipment_count,
         CAST(COALESCE(na, 0) AS BIGINT) AS n_agencies, CAST(COALESCE(bc, 0) AS BIGINT) AS base_count
  FROM eq FULL JOIN bs ON eq.state = bs.state LEFT JOIN state_codes sc ON sc.code = COALESCE(eq.state, bs.state)
)"""

STATE_PROFILE_SQL = STATE_PROFILE_CTES + "\nSELECT * FROM profile"

AGENCY_REACH_SQL = STATE_PROFILE_CTES + """
SELECT state, n_agencies, base_count, equipment_value, region FROM profile WHERE n_agencies > 0 AND base_count > 0
"""

_BRANCH_CATEGORY_VALUE = STATE_PROFILE_CTES + """
, pairs AS (SELECT DISTINCT component, state FROM mapped_b
            WHERE component IS NOT NULL AND state IN (SELECT state FROM profile)),
per_state AS (SELECT state, category, SUM(acquisition_value) AS value FROM clean WHERE state IS NOT NULL GROUP BY ALL),
cells AS (SELECT p.component, ps.category, SUM(ps.value) AS value FROM pairs p JOIN per_state ps ON ps.state = p.state
          GROUP BY ALL),
grid AS (SELECT component, unnest((SELECT list(DISTINCT category) FROM clean)) AS category
         FROM (SELECT DISTINCT component FROM pairs)),
bcv AS (SELECT g.component, g.category, COALESCE(cells.value, 0.0) AS value
        FROM grid g LEFT JOIN cells ON cells.component = g.component AND cells.category = g.category)"""

BRANCH_CATEGORY_VALUE_SQL = _BRANCH_CATEGORY_VALUE + "\nSELECT * FROM bcv"

BRANCH_CATEGORY_MATRIX_SQL = _BRANCH_CATEGORY_VALUE + """
, top_c AS (SELECT category FROM bcv GROUP BY category ORDER BY SUM(value) DESC, category LIMIT 10)
SELECT component, category, log10(value + 1) AS log_value FROM bcv WHERE category IN (SELECT category FROM top_c)
"""

YEARLY_VALUE_OVERLAY_SQL = STATE_PROFILE_CTES + """
SELECT CAST(year AS INTEGER) AS year, SUM(acquisition_value) AS value,
       (SELECT CAST(SUM(base_count) AS BIGINT) FROM profile) AS total_bases
FROM clean WHERE year IS NOT NULL AND state IN (SELECT state FROM profile) GROUP BY year
"""

SELECTED_BASE_POINTS_SQL = STATE_PROFILE_CTES + """
SELECT lat, lon, site_name FROM mapped_b WHERE state IN (SELECT state FROM profile)
"""

REGION_PROFILE_SQL = STATE_PROFILE_CTES + """
, r AS (SELECT region, SUM(equipment_value) AS equipment_value, CAST(SUM(equipment_count) AS BIGINT) AS equipment_count,
               CAST(SUM(n_agencies) AS BIGINT) AS n_agencies, CAST(SUM(base_count) AS BIGINT) AS base_count
        FROM profile GROUP BY region)
SELECT region, equipment_value, equipment_count, n_agencies, base_count,
  CASE WHEN MAX(equipment_value) OVER () > 0 THEN 100.0 * equipment_value / MAX(equipment_value) OVER () ELSE 0 END,
  CASE WHEN MAX(equipment_count) OVER () > 0 THEN 100.0 * equipment_count / MAX(equipment_count) OVER () ELSE 0 END,
  CASE WHEN MAX(n_agencies) OVER () > 0 THEN 100.0 * n_agencies / MAX(n_agencies) OVER () ELSE 0 END,
  CASE WHEN MAX(base_count) OVER () > 0 THEN 100.0 * base_count / MAX(base_count) OVER () ELSE 0 END
FROM r
"""

VALUE_TREND_BY_REGION_SQL = STATE_PROFILE_CTES + """
SELECT region, COUNT(*) AS n,
       CASE WHEN var_pop(base_count) > 0 THEN regr_slope(equipment_value, base_count) END AS slope,
       CASE WHEN var_pop(base_count) > 0 THEN regr_intercept(equipment_value, base_count) END AS intercept,
       CASE WHEN var_pop(base_count) > 0 THEN regr_r2(equipment_value, base_count) END AS r2
FROM profile WHERE base_count > 0 AND equipment_value > 0 GROUP BY region
"""

STATE_QUADRANTS_SQL = STATE_PROFILE_CTES + """
, rows AS (SELECT * FROM profile WHERE base_count > 0 AND equipment_value > 0),
m AS (SELECT state, base_count, equipment_value, (SELECT median(base_count) FROM rows) AS mb,
             (SELECT median(equipment_value) FROM rows) AS mv FROM rows)
SELECT state, base_count, equipment_value, mb, mv, base_count >= mb, equipment_value >= mv FROM m
"""

BASES_VS_VALUE_SQL = STATE_PROFILE_CTES + """
, top_s AS (SELECT CAST(row_number() OVER (ORDER BY equipment_value DESC, state) AS INTEGER) AS rank, state,
                   base_count, equipment_value FROM profile QUALIFY rank <= 20)
SELECT rank, state, base_count, equipment_value,
  -100.0 * base_count / (CASE WHEN MAX(base_count) OVER () > 0 THEN MAX(base_count) OVER () ELSE 1 END),
  100.0 * equipment_value / (CASE WHEN MAX(equipment_value) OVER () > 0 THEN MAX(equipment_value) OVER () ELSE 1 END)
FROM top_s
"""

VALUE_PER_BASE_SQL = STATE_PROFILE_CTES + """
SELECT CAST(row_number() OVER (ORDER BY equipment_value / base_count DESC, state) AS INTEGER) AS rank, state,
       equipment_value, base_count, equipment_value / base_count AS value_per_base
FROM profile WHERE base_count > 0 QUALIFY rank <= 25
"""

COMPOSITE_STATE_RANKING_SQL = STATE_PROFILE_CTES + """
, rows AS (SELECT * FROM profile WHERE base_count > 0 OR equipment_value > 0),
scored AS (
  SELECT state,
    CASE WHEN MAX(base_count) OVER () > 0 THEN 100.0 * base_count / MAX(base_count) OVER () ELSE 0 END AS bases_score,
    CASE WHEN MAX(equipment_value) OVER () > 0 THEN 100.0 * equipment_value / MAX(equipment_value) OVER () ELSE 0 END
      AS value_score
  FROM rows)
SELECT CAST(row_number() OVER (ORDER BY (bases_score + value_score) / 2 DESC, state) AS INTEGER) AS rank, state,
       bases_score, value_score, (bases_score + value_score) / 2 AS score
FROM scored QUALIFY rank <= 25
"""


FACET_VALUES_SQL = CLEAN_TRANSFERS_SQL + ", " + BASES_CTES + ", " + CLEAN_RECORDS_CTES + """
, v AS (
  SELECT DISTINCT 'transfers.state' AS facet, state AS value FROM clean WHERE state IS NOT NULL
  UNION SELECT DISTINCT 'transfers.category', category FROM clean WHERE category IS NOT NULL
  UNION SELECT DISTINCT 'bases.component', component FROM clean_b WHERE component IS NOT NULL
  UNION SELECT DISTINCT 'bases.oper_stat', oper_stat FROM clean_b WHERE oper_stat IS NOT NULL
  UNION SELECT DISTINCT 'bases.state_terr', state_terr FROM clean_b WHERE state_terr IS NOT NULL
  UNION SELECT DISTINCT 'bases.joint_base', joint_base FROM clean_b WHERE joint_base IS NOT NULL
  UNION SELECT DISTINCT 'transcriptions.medical_specialty', medical_specialty FROM clean_r
        WHERE medical_specialty IS NOT NULL)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS position FROM v
"""
