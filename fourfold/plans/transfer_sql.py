"""DuckDB statements of the transfer views, used by the tests as an independent check.

Each statement runs over the raw tables registered as views under their own names.
"""

from __future__ import annotations

from fourfold.plans.sql_text import ISO_SQL, sql_number, sql_strip, sql_tokens

CLEAN_TRANSFERS_SQL = f"""
WITH raw_t AS (
  SELECT {sql_tokens('state')} AS state, {sql_tokens('agency_name')} AS agency_name, {sql_tokens('nsn')} AS nsn,
         {sql_tokens('item_name')} AS item_name, {sql_tokens('quantity')} AS quantity, {sql_tokens('ui')} AS ui,
         {sql_tokens('acquisition_value')} AS acquisition_value, {sql_tokens('demil_code')} AS demil_code,
         {sql_tokens('demil_ic')} AS demil_ic, {sql_tokens('ship_date')} AS ship_date, {sql_tokens('station_type')} AS station_type
  FROM transfers
), typed AS (
  SELECT state, {sql_strip('agency_name')} AS agency_name, nsn, item_name,
         COALESCE(TRY_CAST(trunc({sql_number('quantity')}) AS BIGINT), 0) AS quantity, ui,
         COALESCE({sql_number('acquisition_value')}, 0.0) AS acquisition_value,
         {sql_strip("COALESCE(demil_code, 'Unknown')")} AS demil_code,
         {sql_number('demil_ic')} AS demil_ic,
         CASE WHEN regexp_matches({sql_strip('ship_date')}, '{ISO_SQL}')
              THEN TRY_CAST({sql_strip('ship_date')} AS TIMESTAMP) END AS ship_date,
         {sql_strip("COALESCE(station_type, 'Unknown')")} AS station_type
  FROM raw_t
), clean AS (
  SELECT t.state, t.agency_name, t.nsn, t.item_name, t.quantity, t.ui, t.acquisition_value, t.demil_code,
         t.demil_ic, t.ship_date, CAST(year(t.ship_date) AS INTEGER) AS year,
         COALESCE(p.category, 'Other') AS category, t.station_type
  FROM typed t LEFT JOIN nsn_prefixes p ON substr(t.nsn, 1, 2) = p.prefix
)"""

TOP_STATES_IN_YEARS_SQL = CLEAN_TRANSFERS_SQL + """
, totals AS (
  SELECT state, SUM(CASE WHEN year BETWEEN 1996 AND 2000 THEN acquisition_value ELSE 0 END) AS equipment_value
  FROM clean WHERE state IS NOT NULL GROUP BY state
)
SELECT CAST(row_number() OVER (ORDER BY equipment_value DESC, state) AS INTEGER) AS rank, totals.state,
       equipment_value, COALESCE(s.region, 'Other') AS region
FROM totals LEFT JOIN state_codes s ON s.code = totals.state
QUALIFY rank <= 10
"""

INGEST_TRANSFERS_SQL = CLEAN_TRANSFERS_SQL + """
SELECT * FROM clean
"""

STATE_TOTALS_SQL = CLEAN_TRANSFERS_SQL + """
SELECT state, SUM(acquisition_value) AS equipment_value, CAST(SUM(quantity) AS BIGINT) AS equipment_count
FROM clean WHERE state IS NOT NULL GROUP BY state
"""

TOP_STATES_SQL = CLEAN_TRANSFERS_SQL + """
, totals AS (SELECT state, SUM(acquisition_value) AS equipment_value FROM clean WHERE state IS NOT NULL GROUP BY state)
SELECT CAST(row_number() OVER (ORDER BY equipment_value DESC, state) AS INTEGER) AS rank, totals.state,
       equipment_value, COALESCE(s.region, 'Other') AS region
FROM totals LEFT JOIN state_codes s ON s.code = totals.state
QUALIFY rank <= 10
"""

TRANSFER_KPIS_SQL = CLEAN_TRANSFERS_SQL + """
SELECT CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_items, COALESCE(SUM(acquisition_value), 0.0) AS total_value,
       COUNT(DISTINCT agency_name) AS n_agencies, COUNT(DISTINCT state) AS n_states
FROM clean
"""

YEAR_BOUNDS_SQL = CLEAN_TRANSFERS_SQL + """
SELECT CAST(COALESCE(MIN(year), 1990) AS INTEGER) AS min_year, CAST(COALESCE(MAX(year), 2021) AS INTEGER) AS max_year
FROM clean
"""

PER_CAPITA_VALUE_SQL = CLEAN_TRANSFERS_SQL + """
, totals AS (SELECT state, SUM(acquisition_value) AS equipment_value FROM clean WHERE state IS NOT NULL GROUP BY state)
SELECT t.state, t.equipment_value, s.population, t.equipment_value / s.population AS value_per_capita
FROM totals t JOIN state_codes s ON s.code = t.state
"""

YOY_GROWTH_SQL = CLEAN_TRANSFERS_SQL + """
, yearly AS (SELECT year, SUM(acquisition_value) AS value FROM clean WHERE year IS NOT NULL GROUP BY year),
lagged AS (SELECT year, value, lag(value) OVER (ORDER BY year) AS prev_value FROM yearly)
SELECT CAST(year AS INTEGER) AS year, value, prev_value,
       CASE WHEN prev_value <> 0 THEN 100.0 * (value - prev_value) / prev_value END AS growth_pct
FROM lagged WHERE prev_value IS NOT NULL AND NOT (prev_value = 0 AND value = 0)
"""

TOP_ITEMS_SQL = CLEAN_TRANSFERS_SQL + """
, s AS (SELECT item_name, CAST(SUM(quantity) AS BIGINT) AS total_quantity FROM clean
        WHERE item_name IS NOT NULL GROUP BY item_name)
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, item_name) AS INTEGER) AS rank, item_name, total_quantity
FROM s QUALIFY rank <= 15
"""

TOP_AGENCIES_SQL = CLEAN_TRANSFERS_SQL + """
, s AS (SELECT agency_name, SUM(acquisition_value) AS total_value FROM clean
        WHERE agency_name IS NOT NULL GROUP BY agency_name)
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, agency_name) AS INTEGER) AS rank, agency_name, total_value
FROM s QUALIFY rank <= 20
"""

AGENCY_INVENTORY_SQL = CLEAN_TRANSFERS_SQL + """
, s AS (SELECT state, agency_name, category, item_name, CAST(SUM(quantity) AS BIGINT) AS quantity,
               CAST(SUM(CAST(acquisition_value AS DECIMAL(28, 4))) AS DOUBLE) AS value,
               MIN(ship_date) AS first_shipped, MAX(ship_date) AS last_shipped
        FROM clean WHERE state IS NOT NULL AND agency_name IS NOT NULL AND item_name IS NOT NULL GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY state, agency_name ORDER BY value DESC, category, item_name) AS INTEGER) AS value_rank
FROM s
"""

AVG_VALUE_PER_ITEM_SQL = CLEAN_TRANSFERS_SQL + """
, s AS (SELECT state, SUM(acquisition_value) AS total_value, CAST(SUM(quantity) AS BIGINT) AS total_quantity
        FROM clean WHERE state IS NOT NULL GROUP BY state HAVING SUM(quantity) > 0)
SELECT CAST(row_number() OVER (ORDER BY total_value / total_quantity DESC, state) AS INTEGER) AS rank, state,
       total_value, total_quantity, total_value / total_quantity AS avg_value
FROM s QUALIFY rank <= 25
"""

_TIMELINE = CLEAN_TRANSFERS_SQL + """
, dated AS (SELECT * FROM clean WHERE year IS NOT NULL),
top_cats AS (SELECT category FROM dated GROUP BY category ORDER BY SUM(quantity) DESC, category LIMIT 5),
timeline AS (SELECT CAST(year AS INTEGER) AS year, category, CAST(SUM(quantity) AS BIGINT) AS quantity
             FROM dated WHERE category IN (SELECT category FROM top_cats) GROUP BY year, category)
"""

CATEGORY_TIMELINE_SQL = _TIMELINE + """
SELECT year, category, quantity FROM timeline
"""

TIMELINE_SNAPSHOTS_SQL = _TIMELINE + """
SELECT y.year AS as_of_year, t.year, t.category, t.quantity
FROM (SELECT DISTINCT year FROM timeline) y JOIN timeline t ON t.year <= y.year
"""

DEMIL_BREAKDOWN_SQL = CLEAN_TRANSFERS_SQL + """
, top_cats AS (SELECT category FROM clean GROUP BY category ORDER BY SUM(acquisition_value) DESC, category LIMIT 8)
SELECT c.category, COALESCE(d.label, c.demil_code) AS demil_label, SUM(c.acquisition_value) AS value
FROM clean c LEFT JOIN demil_labels d ON d.code = c.demil_code
WHERE c.category IN (SELECT category FROM top_cats)
GROUP BY ALL
"""

_TOP_ITEMS_PER_CATEGORY = CLEAN_TRANSFERS_SQL + """
, s AS (SELECT category, item_name, SUM(acquisition_value) AS value, CAST(SUM(quantity) AS BIGINT) AS quantity
        FROM clean WHERE item_name IS NOT NULL GROUP BY category, item_name HAVING SUM(acquisition_value) > 0),
ranked AS (SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY value DESC, item_name) AS INTEGER)
                  AS rank, item_name, value, quantity FROM s QUALIFY rank <= 10)
"""

TOP_ITEMS_PER_CATEGORY_SQL = _TOP_ITEMS_PER_CATEGORY + """
SELECT * FROM ranked
"""

CATEGORY_VALUE_TREE_SQL = _TOP_ITEMS_PER_CATEGORY + """
SELECT 'item' AS level, category, item_name, value, quantity FROM ranked
UNION ALL
SELECT 'category', category, NULL, SUM(value), CAST(SUM(quantity) AS BIGINT) FROM ranked GROUP BY category
"""


SIMILAR_AGENCY_NAMES_SQL = CLEAN_TRANSFERS_SQL + r"""
, named AS (SELECT state, agency_name AS name, SUM(acquisition_value) AS value,
                   trim(regexp_replace(lower(agency_name), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS form
            FROM clean WHERE state IS NOT NULL AND agency_name IS NOT NULL GROUP BY ALL)
SELECT a.state, a.name AS name_a, b.name AS name_b, CAST(levenshtein(a.form, b.form) AS INTEGER) AS distance, a.value, b.value
FROM named a JOIN named b ON a.state = b.state AND a.name < b.name AND abs(length(a.form) - length(b.form)) <= 2
WHERE levenshtein(a.form, b.form) <= 2
"""
