"""DuckDB statements that state what the ingest and line-report jobs return.

Each constant states, over the raw tables registered as views under their
own names, what the Spark job of the same name returns.  The tests run both
and compare.  The common pieces (the number grammar and the validity checks)
are CTE fragments shared by the statements.
"""

# Finite decimal number after trimming: sign, digits, optional fraction,
# optional exponent.
_NUM = r"regexp_full_match({x}, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST({x} AS DOUBLE))"
_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _num(x: str) -> str:
    return "(" + _NUM.format(x=x) + ")"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


_TSV = "tsv AS (SELECT dataset, n_features FROM datasets WHERE task IN ('classification', 'regression'))"

_LABELLED = f"""
dl AS (SELECT DISTINCT ON (line_id) * FROM train_lines ORDER BY line_id),
lab AS (
  SELECT dl.*, tsv.n_features AS n,
         list_transform(string_split(dl.line, chr(9)), lambda f: {_trim('f')}) AS fl
  FROM dl LEFT JOIN tsv USING (dataset)
),
labr AS (
  SELECT *,
    CASE
      WHEN n IS NULL THEN 'unknown_dataset'
      WHEN regexp_full_match(line, '\\s*') THEN 'empty'
      WHEN len(fl) <> n + 2 THEN 'wrong_width'
      WHEN len(list_filter(fl[1:n + 1], lambda f: NOT {_num('f')})) > 0
           OR NOT (fl[n + 2] = '' OR {_num('fl[n + 2]')}) THEN 'not_a_number'
    END AS reason
  FROM lab
),
labv AS (
  SELECT line_id, dataset, file_name, ingested_at,
         list_transform(fl[1:n], lambda f: CAST(f AS DOUBLE)) AS features,
         CAST(fl[n + 1] AS DOUBLE) AS label,
         CASE WHEN fl[n + 2] = '' THEN NULL ELSE CAST(fl[n + 2] AS DOUBLE) END AS weight
  FROM labr WHERE reason IS NULL
)"""

_UNLABELLED = f"""
du AS (SELECT DISTINCT ON (line_id) * FROM score_lines ORDER BY line_id),
unl AS (
  SELECT du.*, tsv.n_features AS n,
         list_transform(string_split(du.line, chr(9)), lambda f: {_trim('f')}) AS fl
  FROM du LEFT JOIN tsv USING (dataset)
),
unlr AS (
  SELECT *,
    CASE
      WHEN n IS NULL THEN 'unknown_dataset'
      WHEN regexp_full_match(line, '\\s*') THEN 'empty'
      WHEN len(fl) <> n THEN 'wrong_width'
      WHEN len(list_filter(fl, lambda f: NOT {_num('f')})) > 0 THEN 'not_a_number'
    END AS reason
  FROM unl
)"""

_TOKEN = r"regexp_full_match(t, '[+-]?[0-9]+:[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')"

_LIBSVM = f"""
sel AS (SELECT dataset, n_features FROM datasets WHERE task = 'selection'),
ds AS (SELECT DISTINCT ON (line_id) * FROM libsvm_lines ORDER BY line_id),
lsv AS (
  SELECT ds.*, sel.n_features AS n, {_trim('ds.line')} AS tl
  FROM ds LEFT JOIN sel USING (dataset)
),
lsv2 AS (
  SELECT *, (tl = '' OR starts_with(tl, '#')) AS comment,
         regexp_split_to_array(tl, ' +') AS tok
  FROM lsv
),
lsv3 AS (
  SELECT *, tok[2:] AS pairs,
         list_transform(tok[2:], lambda t: TRY_CAST(split_part(t, ':', 1) AS DOUBLE)) AS ix
  FROM lsv2
),
lsvr AS (
  SELECT *,
    CASE
      WHEN comment THEN NULL
      WHEN n IS NULL THEN 'unknown_dataset'
      WHEN NOT {_num('tok[1]')} THEN 'bad_label'
      WHEN len(list_filter(pairs, lambda t: NOT ({_TOKEN}
               AND isfinite(TRY_CAST(split_part(t, ':', 2) AS DOUBLE))))) > 0 THEN 'bad_token'
      WHEN len(list_filter(ix, lambda i: i < 1 OR i > n)) > 0 THEN 'index_out_of_range'
      WHEN list_sort(list_distinct(ix)) <> ix THEN 'unsorted'
    END AS reason
  FROM lsv3
)"""

INGEST_LABELLED_TSV_SQL = f"""
WITH {_TSV}, {_LABELLED}
SELECT line_id, dataset, file_name, features, label, weight, ingested_at FROM labv
"""

QUARANTINE_LABELLED_LINES_SQL = f"""
WITH {_TSV}, {_LABELLED}
SELECT line_id, dataset, file_name, line, reason FROM labr WHERE reason IS NOT NULL
"""

INGEST_UNLABELLED_TSV_SQL = f"""
WITH {_TSV}, {_UNLABELLED}
SELECT line_id, dataset, file_name,
       list_transform(fl, lambda f: CAST(f AS DOUBLE)) AS features, ingested_at
FROM unlr WHERE reason IS NULL
"""

QUARANTINE_UNLABELLED_LINES_SQL = f"""
WITH {_TSV}, {_UNLABELLED}
SELECT line_id, dataset, file_name, line, reason FROM unlr WHERE reason IS NOT NULL
"""

INGEST_LIBSVM_SQL = f"""
WITH {_LIBSVM}
SELECT line_id, dataset, CAST(tok[1] AS DOUBLE) AS label,
       list_transform(pairs, lambda t: CAST(split_part(t, ':', 1) AS INTEGER) - 1) AS indices,
       list_transform(pairs, lambda t: CAST(split_part(t, ':', 2) AS DOUBLE)) AS vals,
       n AS n_features
FROM lsvr WHERE NOT comment AND reason IS NULL
"""

QUARANTINE_LIBSVM_LINES_SQL = f"""
WITH {_LIBSVM}
SELECT line_id, dataset, file_name, line, reason FROM lsvr WHERE reason IS NOT NULL
"""

SCORED_ROW_COUNTS_SQL = f"""
WITH {_TSV}, {_UNLABELLED}
SELECT dataset,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS n_scored,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS n_rejected
FROM unlr WHERE n IS NOT NULL
GROUP BY dataset
HAVING count(*) FILTER (WHERE reason IS NULL) > 0
"""

DATASET_VALIDATION_REPORT_SQL = f"""
WITH {_TSV}, {_LABELLED}, {_UNLABELLED}, {_LIBSVM},
status AS (
  SELECT 'train_lines' AS source, dataset, line_id, file_name,
         CASE WHEN reason IS NULL THEN 'valid' ELSE 'invalid' END AS s FROM labr
  UNION ALL
  SELECT 'score_lines', dataset, line_id, file_name,
         CASE WHEN reason IS NULL THEN 'valid' ELSE 'invalid' END FROM unlr
  UNION ALL
  SELECT 'libsvm_lines', dataset, line_id, file_name,
         CASE WHEN comment THEN 'comment' WHEN reason IS NULL THEN 'valid' ELSE 'invalid' END FROM lsvr
),
stored AS (
  SELECT 'train_lines' AS source, dataset, count(*) AS n_rows FROM train_lines GROUP BY dataset
  UNION ALL SELECT 'score_lines', dataset, count(*) FROM score_lines GROUP BY dataset
  UNION ALL SELECT 'libsvm_lines', dataset, count(*) FROM libsvm_lines GROUP BY dataset
)
SELECT source, dataset, CAST(n_rows AS BIGINT) AS n_rows,
       CAST(count(*) AS BIGINT) AS n_ids,
       CAST(count(*) FILTER (WHERE s = 'valid') AS BIGINT) AS n_valid,
       CAST(count(*) FILTER (WHERE s = 'comment') AS BIGINT) AS n_comment,
       CAST(count(*) FILTER (WHERE s = 'invalid') AS BIGINT) AS n_invalid,
       CAST(count(*) FILTER (WHERE regexp_matches(file_name, '-retry\\.(tsv|libsvm)$')) AS BIGINT) AS n_retry
FROM status JOIN stored USING (source, dataset)
GROUP BY source, dataset, n_rows
"""

DATASET_WIDTH_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT ON (line_id) * FROM train_lines ORDER BY line_id)
SELECT dataset, CAST(len(string_split(line, chr(9))) AS INTEGER) AS n_fields,
       CAST(count(*) AS BIGINT) AS n_ids, CAST(count(DISTINCT file_name) AS BIGINT) AS n_files
FROM d GROUP BY 1, 2
"""

DEDUPE_REDELIVERED_LINES_SQL = """
WITH d AS (SELECT DISTINCT ON (line_id) * FROM train_lines ORDER BY line_id)
SELECT line_id, dataset, file_name FROM d r
WHERE NOT (
  r.file_name LIKE '%-retry.tsv'
  AND EXISTS (
    SELECT 1 FROM d o
    WHERE o.dataset = r.dataset
      AND o.file_name = regexp_replace(r.file_name, '-retry\\.tsv$', '.tsv')
      AND o.line = r.line
  )
)
"""

LATE_LINES_REPORT_SQL = """
WITH u AS (
  SELECT DISTINCT 'train_lines' AS source, line_id, dataset, file_name, ingested_at FROM train_lines
  UNION ALL SELECT DISTINCT 'score_lines', line_id, dataset, file_name, ingested_at FROM score_lines
  UNION ALL SELECT DISTINCT 'libsvm_lines', line_id, dataset, file_name, ingested_at FROM libsvm_lines
),
f AS (SELECT source, file_name, min(ingested_at) AS start FROM u GROUP BY 1, 2),
d AS (
  SELECT u.source, u.dataset,
         (epoch_us(u.ingested_at) - epoch_us(f.start)) / 3600000000.0 AS delay
  FROM u JOIN f USING (source, file_name)
)
SELECT source, dataset, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE delay > 24) AS BIGINT) AS n_late,
       CAST(coalesce(max(delay), 0) AS DOUBLE) AS max_delay_hours
FROM d GROUP BY 1, 2
"""

TRAINING_SNAPSHOT_AS_OF_SQL = f"""
WITH {_TSV}, {_LABELLED}
SELECT line_id, dataset, features, label, weight FROM labv
WHERE ingested_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
"""

RETRAIN_CHANGED_DATASETS_SQL = f"""
WITH {_TSV}, {_LABELLED}
SELECT t.dataset,
       CAST(count(v.line_id) FILTER (WHERE v.ingested_at < TIMESTAMPTZ '2026-10-01 00:00:00+00') AS BIGINT) AS n_before,
       CAST(count(v.line_id) FILTER (WHERE v.ingested_at >= TIMESTAMPTZ '2026-10-01 00:00:00+00') AS BIGINT) AS n_new,
       count(v.line_id) FILTER (WHERE v.ingested_at >= TIMESTAMPTZ '2026-10-01 00:00:00+00') > 0 AS retrain
FROM tsv t LEFT JOIN labv v USING (dataset)
GROUP BY t.dataset
"""

FEATURE_MOMENTS_SQL = f"""
WITH {_TSV}, {_LABELLED},
cells AS (
  SELECT dataset, CAST(g.i - 1 AS INTEGER) AS feature, features[g.i] AS x
  FROM labv, LATERAL (SELECT unnest(range(1, len(features) + 1)) AS i) g
)
SELECT dataset, feature, CAST(count(*) AS BIGINT) AS n, avg(x) AS mean,
       stddev_pop(x) AS std_pop, stddev_samp(x) AS std_sample,
       min(x) AS min, max(x) AS max
FROM cells GROUP BY 1, 2
"""

LABEL_DICTIONARY_SQL = f"""
WITH {_TSV}, {_LABELLED},
c AS (
  SELECT v.dataset, v.label, count(*) AS n_rows
  FROM labv v JOIN datasets d ON d.dataset = v.dataset AND d.task = 'classification'
  GROUP BY 1, 2
)
SELECT dataset,
       CAST(row_number() OVER (PARTITION BY dataset ORDER BY n_rows DESC, CAST(label AS VARCHAR)) - 1 AS INTEGER) AS label_index,
       label, CAST(n_rows AS BIGINT) AS n_rows
FROM c
"""

ENCODE_LABELS_SQL = f"""
WITH {_TSV}, {_LABELLED},
cls AS (
  SELECT v.* FROM labv v JOIN datasets d ON d.dataset = v.dataset AND d.task = 'classification'
),
c AS (SELECT dataset, label, count(*) AS n_rows FROM cls GROUP BY 1, 2),
dict AS (
  SELECT dataset, label,
         CAST(row_number() OVER (PARTITION BY dataset ORDER BY n_rows DESC, CAST(label AS VARCHAR)) - 1 AS INTEGER) AS label_index
  FROM c
)
SELECT cls.line_id, cls.dataset, cls.label, dict.label_index
FROM cls JOIN dict USING (dataset, label)
"""

LIBSVM_COMMENT_COUNTS_SQL = f"""
WITH {_LIBSVM}
SELECT dataset, count(*) AS n_comment FROM lsvr WHERE comment GROUP BY dataset
"""

MERGE_DAILY_TRAINING_BATCHES_SQL = f"""
WITH {_TSV}, {_LABELLED}
SELECT line_id, dataset, features, label, weight,
       CAST(timezone('UTC', ingested_at) AS DATE) AS first_batch
FROM labv
"""

VALIDATE_MODEL_SPECS_SQL = """
WITH s AS (
  SELECT spec_id, dataset, model_name, params,
         CASE WHEN model_name IN ('logistic_regression', 'decision_tree_classifier', 'naive_bayes',
                                  'random_forest_classifier') THEN 'classification'
              WHEN model_name IN ('linear_regression', 'decision_tree_regressor', 'gbt_regressor',
                                  'random_forest_regressor') THEN 'regression' END AS family,
         trim(params, ' ' || chr(9) || chr(10) || chr(13)) AS p
  FROM model_specs
),
flat AS (
  SELECT spec_id,
    CASE
      WHEN params IS NULL THEN true
      WHEN NOT json_valid(p) THEN false
      WHEN json_type(p) <> 'OBJECT' THEN false
      ELSE len(list_filter(json_keys(p),
             lambda k: json_type(json_extract(p, '$."' || k || '"'))
                       NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR', 'BOOLEAN'))) = 0
    END AS ok
  FROM s
)
SELECT s.spec_id,
  CASE WHEN s.family IS NULL THEN 'unknown_model'
       WHEN d.dataset IS NULL THEN 'unknown_dataset'
       WHEN NOT flat.ok THEN 'bad_json'
       ELSE 'ok' END AS status,
  s.family
FROM s JOIN flat USING (spec_id)
LEFT JOIN (SELECT dataset FROM datasets WHERE task IN ('classification', 'regression')) d USING (dataset)
"""

SCORING_FEATURE_DRIFT_SQL = f"""
WITH {_TSV}, {_LABELLED}, {_UNLABELLED},
cells AS (
  SELECT dataset, unnest(range(len(features))) AS feature, unnest(features) + 0.0 AS x, 1 AS t, 0 AS s FROM labv
  UNION ALL
  SELECT dataset, unnest(range(n)), unnest(list_transform(fl, lambda f: CAST(f AS DOUBLE))) + 0.0, 0, 1
  FROM unlr WHERE reason IS NULL
),
upto AS (
  SELECT dataset, feature, sum(t) OVER upto_x AS t, sum(s) OVER upto_x AS s,
         sum(t) OVER whole AS n_train, sum(s) OVER whole AS n_score
  FROM cells
  WINDOW upto_x AS (PARTITION BY dataset, feature ORDER BY x RANGE UNBOUNDED PRECEDING),
         whole AS (PARTITION BY dataset, feature)
)
SELECT dataset, CAST(feature AS INTEGER) AS feature, CAST(n_train AS BIGINT) AS n_train,
       CAST(n_score AS BIGINT) AS n_score, max(abs(t / n_train - s / n_score)) AS distance
FROM upto WHERE n_train > 0 AND n_score > 0 GROUP BY ALL
"""
