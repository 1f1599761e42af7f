"""Selection, request, merge and streaming jobs against DuckDB statements of their results."""

import pytest

from kestrel.plans import batches, ingest, ingest_sql, profiles, requests, selection, selection_sql
from kestrel.streaming import jobs, jobs_sql
from tests.frames import assert_same, duck

CASES = [
    (selection.select_mim, selection_sql.SELECT_MIM_SQL),
    (selection.relevance_scores, selection_sql.RELEVANCE_SCORES_SQL),
    (selection.embeddings_select_mim, selection_sql.EMBEDDINGS_SELECT_MIM_SQL),
    (profiles.scoring_feature_drift, ingest_sql.SCORING_FEATURE_DRIFT_SQL),
    (ingest.libsvm_comment_counts, ingest_sql.LIBSVM_COMMENT_COUNTS_SQL),
    (batches.merge_daily_training_batches, ingest_sql.MERGE_DAILY_TRAINING_BATCHES_SQL),
    (requests.validate_model_specs, ingest_sql.VALIDATE_MODEL_SPECS_SQL),
    (requests.validate_selection_requests, requests.VALIDATE_SELECTION_REQUESTS_SQL),
    (jobs.stream_ingest_labelled_tsv, jobs_sql.STREAM_INGEST_LABELLED_TSV_SQL),
    (jobs.stream_label_counts, jobs_sql.STREAM_LABEL_COUNTS_SQL),
    (jobs.stream_validation_report, jobs_sql.STREAM_VALIDATION_REPORT_SQL),
    (jobs.stream_select_mim, jobs_sql.STREAM_SELECT_MIM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))
