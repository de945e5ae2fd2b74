"""DuckDB statements of the heartbeat views, used by the tests as an independent check."""

from __future__ import annotations

BEATS_SQL = """
WITH raw_h AS (
  SELECT h.*, split_part(source_file, '_', 1) AS dataset, lower(source_file) AS lf,
         CAST(dense_rank() OVER (ORDER BY source_file) - 1 AS BIGINT) AS file_rank
  FROM heartbeats h
), labelled AS (
  SELECT dataset,
         CASE WHEN contains(lf, 'test') OR contains(lf, 'abnormal') THEN 'test'
              WHEN contains(lf, 'train') OR contains(lf, 'normal') THEN 'train' END AS split,
         source_file, line_no, (file_rank << 32) + line_no AS beat_id,
         CASE WHEN dataset = 'ptbdb' THEN (CASE WHEN contains(lf, 'abnormal') THEN 1 WHEN contains(lf, 'normal') THEN 0 END)
              ELSE TRY_CAST(round_even(label, 0) AS INTEGER) END AS label,
         CAST(signal AS DOUBLE[]) AS signal
  FROM raw_h
), beats AS (
  SELECT l.dataset, l.split, l.source_file, l.line_no, l.beat_id, l.label,
         COALESCE(c.class_name, 'Class ' || CAST(l.label AS VARCHAR)) AS class_name, l.signal
  FROM labelled l LEFT JOIN (SELECT DISTINCT dataset, label, class_name FROM beat_classes) c
    ON c.dataset = l.dataset AND c.label = l.label
  WHERE l.label IS NOT NULL
), samples AS (
  SELECT dataset, split, label, beat_id, unnest(signal) AS x, CAST(unnest(range(0, len(signal))) AS INTEGER) AS pos
  FROM beats
)"""

INGEST_HEARTBEATS_SQL = BEATS_SQL + "\nSELECT * FROM beats"

CLASS_DISTRIBUTION_SQL = BEATS_SQL + """
SELECT dataset, split, label, class_name, COUNT(*) AS n FROM beats GROUP BY ALL
"""

CLASS_WAVEFORM_STATS_SQL = BEATS_SQL + """
SELECT dataset, split, label, pos, COUNT(*) AS n, AVG(x) AS mean, stddev_pop(x) AS std,
       AVG(x) - stddev_pop(x) AS lower, AVG(x) + stddev_pop(x) AS upper
FROM samples GROUP BY dataset, split, label, pos
"""

CLASS_SIGNAL_FEATURES_SQL = BEATS_SQL + """
, f AS (
  SELECT dataset, split, label, list_max(signal) AS peak, list_sum(list_transform(signal, lambda x: x * x)) AS energy,
         CASE WHEN len(signal) > 1 THEN list_sum(list_transform(range(1, len(signal)),
              lambda i: CASE WHEN sign(signal[i] - 0.5) <> sign(signal[i + 1] - 0.5) THEN 1 ELSE 0 END)) ELSE 0 END
           AS crossings
  FROM beats)
SELECT dataset, split, label, COUNT(*) AS n, AVG(peak), AVG(energy), AVG(crossings) FROM f GROUP BY ALL
"""

CLASS_CORRELATION_SQL = BEATS_SQL + """
, means AS (SELECT dataset, label, pos, AVG(x) AS m FROM samples GROUP BY ALL)
SELECT a.dataset, a.label AS label_a, b.label AS label_b,
       CASE WHEN stddev_pop(a.m) * stddev_pop(b.m) <> 0
            THEN covar_pop(a.m, b.m) / (stddev_pop(a.m) * stddev_pop(b.m)) END AS correlation
FROM means a JOIN means b ON a.dataset = b.dataset AND a.pos = b.pos
GROUP BY a.dataset, a.label, b.label
"""

SAMPLE_PER_CLASS_SQL = BEATS_SQL + """
SELECT dataset, split, label,
       CAST(row_number() OVER (PARTITION BY dataset, split, label
                               ORDER BY md5('42:class-sample:' || CAST(beat_id AS VARCHAR)), beat_id) - 1 AS INTEGER)
         AS sample_idx, beat_id, signal
FROM beats QUALIFY sample_idx < 50
"""

RESPLIT_PTBDB_SQL = BEATS_SQL + """
SELECT beat_id, label, class_name,
       CASE WHEN row_number() OVER (ORDER BY md5('42:ptbdb-split:' || CAST(beat_id AS VARCHAR)), beat_id) - 1
                 < floor(0.8 * COUNT(*) OVER ()) THEN 'train' ELSE 'test' END AS split
FROM beats WHERE dataset = 'ptbdb'
"""

TRIMMED_BEAT_SAMPLE_SQL = BEATS_SQL + """
SELECT dataset, split, beat_id, label, signal FROM beats
QUALIFY row_number() OVER (PARTITION BY dataset, split, label
                           ORDER BY md5('42:trimmed:' || CAST(beat_id AS VARCHAR)), beat_id) <= 100
"""

SMOOTH_SIGNALS_SQL = BEATS_SQL + """
SELECT beat_id,
  CASE WHEN len(signal) > 0 THEN list_transform(signal, lambda x, i:
    ((((CASE WHEN i - 2 >= 1 THEN signal[i - 2] ELSE 0 END) + (CASE WHEN i - 1 >= 1 THEN signal[i - 1] ELSE 0 END))
      + x + COALESCE(signal[i + 1], 0)) + COALESCE(signal[i + 2], 0)) / 5.0) END AS smoothed
FROM beats
"""

NORMALIZE_SIGNALS_SQL = BEATS_SQL + """
, b AS (SELECT beat_id, signal, list_min(signal) AS lo, list_max(signal) AS hi FROM beats)
SELECT beat_id, CASE WHEN len(signal) = 0 THEN NULL
                     WHEN hi - lo >= 1e-8 THEN list_transform(signal, lambda x: (x - lo) / (hi - lo))
                     ELSE signal END AS normalized
FROM b
"""

BEAT_FILE_LINES_SQL = """
SELECT source_file AS file_name, COUNT(*) AS found FROM heartbeats GROUP BY source_file
"""

PREPARE_BEATS_SQL = BEATS_SQL + """
, t AS (
  SELECT beat_id, signal,
         CASE WHEN signal IS NULL THEN NULL
              WHEN greatest(len(signal) - 15, 0) > 5 THEN list_slice(signal, 16, len(signal) - 5)
              WHEN len(signal) > 15 THEN list_slice(signal, 16, len(signal))
              ELSE CAST([] AS DOUBLE[]) END AS tr
  FROM beats
), n AS (
  SELECT beat_id, tr,
         CASE WHEN len(tr) = 0 THEN tr
              WHEN list_max(tr) - list_min(tr) >= 1e-8
                THEN list_transform(tr, lambda x: (x - list_min(tr)) / (list_max(tr) - list_min(tr)))
              ELSE tr END AS nr
  FROM t
)
SELECT beat_id,
       CASE WHEN len(tr) = 0 THEN tr
            ELSE list_transform(nr, lambda x, i: (((CASE WHEN i - 1 >= 1 THEN nr[i - 1] ELSE 0 END) + x)
                                                  + COALESCE(nr[i + 1], 0)) / 3.0) END AS prepared
FROM n
"""

BEAT_FILE_AUDIT_SQL = """
WITH manifest(file_name, expected) AS (
  VALUES ('mitbih_train.csv', 87554), ('mitbih_test.csv', 21892), ('ptbdb_normal.csv', 4046), ('ptbdb_abnormal.csv', 10506)),
counted AS (
  SELECT m.file_name, CAST(m.expected AS BIGINT) AS expected, COUNT(h.source_file) AS found
  FROM manifest m LEFT JOIN heartbeats h
    ON m.file_name IN (h.source_file, regexp_replace(h.source_file, '\\.part-[0-9]+', ''))
  GROUP BY ALL)
SELECT *, CASE found WHEN 0 THEN 'missing' WHEN expected THEN 'ok' ELSE 'wrong_count' END AS status FROM counted
"""
