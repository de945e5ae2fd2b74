"""DuckDB statements of the metric stream results, computed as a batch over the whole table."""

from __future__ import annotations

_KEYED = """
WITH ev AS (SELECT DISTINCT ts, kind, name, labels, value FROM metric_events),
keyed AS (
  SELECT kind, value,
         CASE WHEN labels IS NULL OR cardinality(labels) = 0 THEN name
              ELSE name || '{' || array_to_string(list_transform(list_sort(map_entries(labels)),
                                                                 lambda e: e.key || '=' || e.value), ',') || '}'
         END AS metric_key
  FROM ev)"""

STREAM_METRIC_COUNTERS_SQL = _KEYED + """
SELECT metric_key, SUM(COALESCE(value, 1.0)) AS total FROM keyed WHERE kind = 'counter' GROUP BY metric_key
"""

STREAM_METRIC_SUMMARIES_SQL = _KEYED + """
SELECT metric_key, COUNT(*) AS count, round_even(SUM(value), 6) AS sum, round_even(MIN(value), 6) AS min,
       round_even(greatest(MAX(value), 0.0), 6) AS max, round_even(SUM(value) / COUNT(*), 6) AS mean
FROM keyed WHERE kind = 'summary' AND value IS NOT NULL GROUP BY metric_key
"""

STREAM_METRIC_PERCENTILES_SQL = """
WITH ev AS (SELECT DISTINCT ts, kind, name, labels, value FROM metric_events),
placed AS (
  SELECT name, date_trunc('hour', ts) AS hour, value, COUNT(*) OVER w AS count,
         row_number() OVER (PARTITION BY name, date_trunc('hour', ts) ORDER BY value) AS place
  FROM ev WHERE kind = 'summary' AND value IS NOT NULL WINDOW w AS (PARTITION BY name, date_trunc('hour', ts)))
SELECT name, CAST(hour AS TIMESTAMP) AS hour, count, MAX(value) FILTER (place = ceil(0.5 * count)) AS p50,
       MAX(value) FILTER (place = ceil(0.99 * count)) AS p99
FROM placed GROUP BY ALL
"""
