"""DuckDB statements that state what the streaming jobs end with.

Each stream, run over every file of a table, must end with the same table as
a batch job; these statements state that table directly.
"""

from kestrel.plans.ingest_sql import _LABELLED, _TSV, DATASET_VALIDATION_REPORT_SQL
from kestrel.plans.selection_sql import SELECT_MIM_SQL

STREAM_INGEST_LABELLED_TSV_SQL = f"""
WITH {_TSV}, {_LABELLED}
SELECT line_id, dataset, features, label, weight, ingested_at FROM labv
"""

STREAM_LABEL_COUNTS_SQL = f"""
WITH {_TSV}, {_LABELLED}
SELECT v.dataset, v.label, CAST(count(*) AS BIGINT) AS n_rows
FROM labv v JOIN datasets d ON d.dataset = v.dataset AND d.task = 'classification'
GROUP BY ALL
"""

STREAM_VALIDATION_REPORT_SQL = f"""
SELECT source, dataset, n_valid, n_comment, n_invalid
FROM ({DATASET_VALIDATION_REPORT_SQL})
"""

STREAM_SELECT_MIM_SQL = SELECT_MIM_SQL
