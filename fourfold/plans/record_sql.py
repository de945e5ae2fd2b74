"""DuckDB statements of the record views, used by the tests as an independent check."""

from __future__ import annotations

from fourfold.plans.sql_text import sql_strip, sql_tokens

CLEAN_RECORDS_CTES = f"""raw_r AS (
  SELECT serial_no, {sql_tokens('description')} AS description, {sql_tokens('medical_specialty')} AS medical_specialty,
         {sql_tokens('sample_name')} AS sample_name, {sql_tokens('transcription')} AS transcription, {sql_tokens('keywords')} AS keywords,
         {sql_tokens('cleaned_transcription')} AS cleaned_transcription
  FROM transcriptions
), clean_r AS (
  SELECT serial_no, description, {sql_strip('medical_specialty')} AS medical_specialty, sample_name, transcription,
         regexp_replace({sql_strip("COALESCE(keywords, '')")}, ',+$', '') AS keywords, cleaned_transcription,
         CAST(COALESCE(length(cleaned_transcription), 0) AS INTEGER) AS transcription_length
  FROM raw_r
)"""

CLEAN_RECORDS_SQL = "WITH " + CLEAN_RECORDS_CTES + f""", stats AS (
  SELECT medical_specialty, COUNT(*) AS volume, AVG(transcription_length) AS avg_complexity
  FROM clean_r WHERE medical_specialty IS NOT NULL GROUP BY medical_specialty
), names AS (
  SELECT DISTINCT lower(medical_specialty) AS name FROM clean_r WHERE medical_specialty IS NOT NULL
), stop_terms AS (
  SELECT name AS term FROM names
  UNION
  SELECT t FROM (SELECT unnest(string_split_regex(name, '[/\\-\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]+')) AS t FROM names)
  WHERE length(t) > 3
), entries AS (
  SELECT serial_no, unnest(string_split(keywords, ',')) AS entry,
         unnest(range(0, len(string_split(keywords, ',')))) AS pos
  FROM clean_r
), keyword_rows AS (
  SELECT serial_no, CAST(pos AS INTEGER) AS pos, lower({sql_strip('entry')}) AS term FROM entries WHERE pos > 0
), keywords_kept AS (
  SELECT * FROM keyword_rows WHERE length(term) BETWEEN 3 AND 40 AND term NOT IN (SELECT term FROM stop_terms)
)"""

INGEST_TRANSCRIPTIONS_SQL = CLEAN_RECORDS_SQL + "\nSELECT * FROM clean_r"

SPECIALTY_STOP_TERMS_SQL = CLEAN_RECORDS_SQL + "\nSELECT term FROM stop_terms"

EXTRACT_KEYWORDS_SQL = CLEAN_RECORDS_SQL + "\nSELECT serial_no, pos, term FROM keywords_kept"

KEYWORD_NETWORK_SQL = CLEAN_RECORDS_SQL + """
, k AS (SELECT DISTINCT serial_no, term FROM keywords_kept),
n AS (SELECT term, COUNT(*) AS n FROM k GROUP BY term),
p AS (SELECT a.term AS term_a, b.term AS term_b, COUNT(*) AS records
      FROM k a JOIN k b ON a.serial_no = b.serial_no AND a.term < b.term GROUP BY ALL)
SELECT term_a, term_b, records, x.n AS records_a, y.n AS records_b
FROM p JOIN n x ON x.term = term_a JOIN n y ON y.term = term_b
"""

SPECIALTY_SIMILARITY_SQL = CLEAN_RECORDS_SQL + """
, s AS (SELECT DISTINCT serial_no, medical_specialty FROM clean_r WHERE medical_specialty IS NOT NULL),
w AS (SELECT medical_specialty AS s, term, COUNT(DISTINCT serial_no) AS w
      FROM keywords_kept JOIN s USING (serial_no) GROUP BY ALL),
n AS (SELECT s, SUM(w * w) AS n FROM w GROUP BY s),
d AS (SELECT a.s AS a, b.s AS b, COUNT(*) AS shared, SUM(a.w * b.w) AS dot
      FROM w a JOIN w b ON a.term = b.term AND a.s < b.s GROUP BY ALL)
SELECT x.s AS specialty_a, y.s AS specialty_b, COALESCE(shared, 0) AS shared_terms,
       COALESCE(dot, 0) / sqrt(x.n::DOUBLE * y.n) AS similarity
FROM n x JOIN n y ON x.s < y.s LEFT JOIN d ON d.a = x.s AND d.b = y.s
"""

TOP_KEYWORDS_SQL = CLEAN_RECORDS_SQL + """
, counts AS (SELECT term, COUNT(*) AS occurrences, MIN(struct_pack(s := serial_no, p := pos)) AS first_seen
             FROM keywords_kept GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, first_seen, term) AS INTEGER) AS rank, term, occurrences
FROM counts QUALIFY rank <= 30
"""

LOOKUP_TRANSCRIPTION_SQL = CLEAN_RECORDS_SQL + """
SELECT DISTINCT serial_no, transcription FROM clean_r WHERE serial_no IN (0, 1, 2, 3, 4)
"""

SPECIALTY_STATS_SQL = CLEAN_RECORDS_SQL + "\nSELECT * FROM stats"

SPECIALTY_PARETO_SQL = CLEAN_RECORDS_SQL + """
, ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY volume DESC, medical_specialty) AS INTEGER) AS rank, medical_specialty,
         volume,
         100.0 * SUM(volume) OVER (ORDER BY volume DESC, medical_specialty ROWS BETWEEN UNBOUNDED PRECEDING
                                   AND CURRENT ROW) / SUM(volume) OVER () AS cum_pct
  FROM stats)
SELECT * FROM ranked WHERE rank <= 20
"""

DEMAND_QUADRANTS_SQL = CLEAN_RECORDS_SQL + """
, m AS (SELECT s.*, (SELECT median(volume) FROM stats) AS mv, (SELECT median(avg_complexity) FROM stats) AS mc
        FROM stats s)
SELECT medical_specialty, volume, avg_complexity, mv, mc,
       CASE WHEN volume >= mv AND avg_complexity >= mc THEN 'High Volume + Complex'
            WHEN volume >= mv THEN 'High Volume' WHEN avg_complexity >= mc THEN 'Complex Cases'
            ELSE 'Low Priority' END AS quadrant
FROM m
"""

RESOURCE_INDEX_SQL = CLEAN_RECORDS_SQL + """
, scored AS (
  SELECT medical_specialty, volume, avg_complexity,
         CASE WHEN MAX(volume) OVER () <> 0 AND MAX(avg_complexity) OVER () <> 0
              THEN 100.0 * (0.5 * volume / MAX(volume) OVER () + 0.5 * avg_complexity / MAX(avg_complexity) OVER ())
         END AS score
  FROM stats)
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, medical_specialty) AS INTEGER) AS rank,
       medical_specialty, volume, avg_complexity, score
FROM scored QUALIFY rank <= 20
"""

LENGTH_BOX_STATS_SQL = CLEAN_RECORDS_SQL + """
, top_s AS (SELECT medical_specialty FROM clean_r WHERE medical_specialty IS NOT NULL GROUP BY medical_specialty
            ORDER BY COUNT(*) DESC, medical_specialty LIMIT 15),
rows AS (SELECT medical_specialty, transcription_length FROM clean_r
         WHERE medical_specialty IN (SELECT medical_specialty FROM top_s)),
q AS (SELECT medical_specialty, COUNT(*) AS n, quantile_cont(transcription_length, 0.25) AS q1,
             quantile_cont(transcription_length, 0.5) AS median, quantile_cont(transcription_length, 0.75) AS q3
      FROM rows GROUP BY medical_specialty)
SELECT q.medical_specialty, q.n, q.q1, q.median, q.q3,
       MIN(r.transcription_length) FILTER (WHERE r.transcription_length >= q.q1 - 1.5 * (q.q3 - q.q1)),
       MAX(r.transcription_length) FILTER (WHERE r.transcription_length <= q.q3 + 1.5 * (q.q3 - q.q1)),
       COUNT(*) FILTER (WHERE r.transcription_length < q.q1 - 1.5 * (q.q3 - q.q1)
                        OR r.transcription_length > q.q3 + 1.5 * (q.q3 - q.q1))
FROM q JOIN rows r ON r.medical_specialty = q.medical_specialty
GROUP BY q.medical_specialty, q.n, q.q1, q.median, q.q3
"""

RECORDS_PAGE_SQL = CLEAN_RECORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY serial_no NULLS FIRST, medical_specialty NULLS FIRST,
                                        sample_name NULLS FIRST, description NULLS FIRST,
                                        transcription_length NULLS FIRST) - 1 AS BIGINT) AS row_pos,
       serial_no, medical_specialty, sample_name, description, transcription_length
FROM clean_r QUALIFY row_pos < 10
"""

_TERMS = "[\\p{L}\\p{M}\\p{Nd}]+"

FULLTEXT_SEARCH_SQL = CLEAN_RECORDS_SQL + f"""
, texts AS (SELECT DISTINCT ON (serial_no) serial_no, medical_specialty, transcription,
                   regexp_extract_all(lower(transcription), '{_TERMS}') AS words
            FROM clean_r WHERE transcription IS NOT NULL),
asked AS (SELECT search, list_distinct(regexp_extract_all(lower(search), '{_TERMS}')) AS terms
          FROM (VALUES ('chest pain'), ('knee replacement'), ('Ménière tinnitus')) AS s(search)),
uses AS (SELECT search, term, serial_no, len(list_filter(words, lambda w: w = term)) AS f
         FROM (SELECT search, unnest(terms) AS term FROM asked), texts),
weights AS (SELECT search, term, ln(1 + ((SELECT COUNT(*) FROM texts) - COUNT(*) + 0.5) / (COUNT(*) + 0.5)) AS rarity
            FROM uses WHERE f > 0 GROUP BY ALL),
scores AS (SELECT search, serial_no,
                  round(SUM(rarity * 2.2 * f / (f + 0.3 + 0.9 * len(words) / (SELECT AVG(len(words)) FROM texts))), 6) AS score
           FROM uses JOIN weights USING (search, term) JOIN texts USING (serial_no) WHERE f > 0 GROUP BY ALL)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, serial_no) AS INTEGER) AS rank, serial_no,
       medical_specialty, score,
       array_to_string(list_transform(regexp_extract_all(transcription, '{_TERMS}|[^\\p{{L}}\\p{{M}}\\p{{Nd}}]+'),
         lambda p: CASE WHEN list_contains(terms, lower(p)) THEN '<mark>' || p || '</mark>' ELSE p END), '') AS highlighted
FROM scores JOIN texts USING (serial_no) JOIN asked USING (search) QUALIFY rank <= 20
"""
