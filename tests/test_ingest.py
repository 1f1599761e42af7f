"""Ingest jobs against DuckDB statements of their results at sf0.01."""

import os

import pytest

from kestrel.plans import ingest, ingest_sql, profiles, training
from tests.frames import assert_same, duck

CASES = [
    (ingest.ingest_labelled_tsv, ingest_sql.INGEST_LABELLED_TSV_SQL),
    (ingest.quarantine_labelled_lines, ingest_sql.QUARANTINE_LABELLED_LINES_SQL),
    (ingest.ingest_unlabelled_tsv, ingest_sql.INGEST_UNLABELLED_TSV_SQL),
    (ingest.quarantine_unlabelled_lines, ingest_sql.QUARANTINE_UNLABELLED_LINES_SQL),
    (ingest.ingest_libsvm, ingest_sql.INGEST_LIBSVM_SQL),
    (ingest.quarantine_libsvm_lines, ingest_sql.QUARANTINE_LIBSVM_LINES_SQL),
    (ingest.dataset_validation_report, ingest_sql.DATASET_VALIDATION_REPORT_SQL),
    (ingest.dataset_width_profile, ingest_sql.DATASET_WIDTH_PROFILE_SQL),
    (ingest.dedupe_redelivered_lines, ingest_sql.DEDUPE_REDELIVERED_LINES_SQL),
    (ingest.late_lines_report, ingest_sql.LATE_LINES_REPORT_SQL),
    (ingest.training_snapshot_as_of, ingest_sql.TRAINING_SNAPSHOT_AS_OF_SQL),
    (training.retrain_changed_datasets, ingest_sql.RETRAIN_CHANGED_DATASETS_SQL),
    (ingest.scored_row_counts, ingest_sql.SCORED_ROW_COUNTS_SQL),
    (profiles.label_dictionary, ingest_sql.LABEL_DICTIONARY_SQL),
    (profiles.encode_labels, ingest_sql.ENCODE_LABELS_SQL),
    (profiles.feature_moments, ingest_sql.FEATURE_MOMENTS_SQL),
    (profiles.embeddings_label_dictionary, profiles.EMBEDDINGS_LABEL_DICTIONARY_SQL),
    (profiles.labels_quality_dictionary, profiles.LABELS_QUALITY_DICTIONARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_odd_tables(spark, data_root, job, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root, "odd")
    assert_same(job(spark, folder), duck(folder, sql))
