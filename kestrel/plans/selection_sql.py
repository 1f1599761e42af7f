"""DuckDB statements that state what the mutual-information jobs return.

Counts of (feature value, label) over valid LIBSVM rows, with the zero cell of
every position derived from the label counts, give ``I(X;Y)`` in base 2.
"""

from kestrel.plans.ingest_sql import _LIBSVM

_CELLS = f"""
{_LIBSVM},
v AS (
  SELECT line_id, dataset, n AS n_features, CAST(tok[1] AS DOUBLE) AS y, pairs
  FROM lsvr WHERE NOT comment AND reason IS NULL
),
entries AS (
  SELECT dataset, y, CAST(split_part(p, ':', 1) AS INTEGER) - 1 AS j,
         CAST(split_part(p, ':', 2) AS DOUBLE) AS x
  FROM (SELECT dataset, y, unnest(pairs) AS p FROM v)
),
ny AS (SELECT dataset, y, count(*) AS n_y FROM v GROUP BY ALL),
nn AS (SELECT dataset, sum(n_y) AS n FROM ny GROUP BY ALL),
pos AS (
  SELECT s.dataset, s.n_features, unnest(range(s.n_features)) AS j
  FROM sel s WHERE s.dataset IN (SELECT dataset FROM nn)
),
nz AS (SELECT dataset, j, x, y, count(*) AS c FROM entries WHERE x <> 0 GROUP BY ALL),
nzs AS (SELECT dataset, j, y, sum(c) AS s FROM nz GROUP BY ALL),
zc AS (
  SELECT p.dataset, p.j, 0.0 AS x, ny.y, ny.n_y - coalesce(nzs.s, 0) AS c
  FROM pos p JOIN ny USING (dataset) LEFT JOIN nzs ON nzs.dataset = p.dataset AND nzs.j = p.j AND nzs.y = ny.y
),
cells AS (SELECT dataset, j, x, y, c FROM nz UNION ALL SELECT dataset, j, x, y, c FROM zc WHERE c > 0),
cx AS (SELECT dataset, j, x, sum(c) AS c_x FROM cells GROUP BY ALL),
scores AS (
  SELECT cells.dataset, cells.j,
         sum(c / n * log2(c * n / (c_x * n_y))) AS mi,
         sum(-(c / n) * log2(c_x / n)) AS h_feature,
         count(DISTINCT cells.x) AS n_values
  FROM cells JOIN cx USING (dataset, j, x) JOIN ny USING (dataset, y) JOIN nn USING (dataset)
  GROUP BY ALL
),
hy AS (SELECT dataset, sum(-(n_y / n) * log2(n_y / n)) AS h_label FROM ny JOIN nn USING (dataset) GROUP BY ALL)
"""

SELECT_MIM_SQL = f"""
WITH {_CELLS},
ranked AS (
  SELECT s.dataset, s.j, s.mi, p.n_features,
         row_number() OVER (PARTITION BY s.dataset ORDER BY round(s.mi, 9) DESC, s.j) AS rk
  FROM scores s JOIN pos p ON p.dataset = s.dataset AND p.j = s.j
)
SELECT dataset, CAST(rk AS INTEGER) AS rank, CAST(j AS INTEGER) AS feature, mi AS score
FROM ranked WHERE rk <= least(10, n_features)
"""

RELEVANCE_SCORES_SQL = f"""
WITH {_CELLS}
SELECT s.dataset, CAST(s.j AS INTEGER) AS feature, CAST(s.n_values AS BIGINT) AS n_values,
       s.h_feature, hy.h_label, s.mi
FROM scores s JOIN hy USING (dataset)
"""

EMBEDDINGS_SELECT_MIM_SQL = """
WITH e AS (
  SELECT vec_id, CAST(label AS DOUBLE) AS y, embedding FROM embeddings
  WHERE label IS NOT NULL AND embedding IS NOT NULL AND len(embedding) = 64
    AND len(list_filter(embedding, lambda v: v IS NULL OR isnan(v))) = 0
),
cells AS (
  SELECT g.j, CASE WHEN e.embedding[g.j + 1] > 0 THEN 1 ELSE 0 END AS x, e.y, count(*) AS c
  FROM e, (SELECT unnest(range(64)) AS j) g GROUP BY ALL
),
nn AS (SELECT count(*) AS n FROM e),
ny AS (SELECT y, count(*) AS n_y FROM e GROUP BY y),
cx AS (SELECT j, x, sum(c) AS c_x FROM cells GROUP BY ALL),
scores AS (
  SELECT cells.j, sum(c / n * log2(c * n / (c_x * n_y))) AS mi
  FROM cells JOIN cx USING (j, x) JOIN ny USING (y), nn GROUP BY cells.j
),
ranked AS (SELECT j, mi, row_number() OVER (ORDER BY round(mi, 9) DESC, j) AS rk FROM scores)
SELECT 'mim' AS method, CAST(rk AS INTEGER) AS rank, CAST(j AS INTEGER) AS feature, mi AS score
FROM ranked WHERE rk <= 5
"""
