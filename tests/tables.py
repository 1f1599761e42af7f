"""Write small landing tables for tests that need a whole folder."""

from __future__ import annotations

import datetime as dt
from itertools import count

START = dt.datetime(2026, 1, 1)
LINES = "line_id bigint, dataset string, file_name string, line string, ingested_at timestamp"


def write_tables(spark, folder: str, datasets=(), train=None, score=None, libsvm=None, specs=()) -> str:
    """``datasets`` has name, task and width; the line tables map datasets to lines, which arrive a minute apart."""
    ids = count(1)
    tables = {
        "datasets": ([(*d, None, START) for d in datasets],
                     "dataset string, task string, n_features int, owner string, created_at timestamp"),
        "model_specs": (list(specs), "spec_id bigint, dataset string, model_name string, params string, requested_at timestamp"),
    }
    for name, lines in (("train_lines", train), ("score_lines", score), ("libsvm_lines", libsvm)):
        rows = [(i := next(ids), ds, f"/landing/{ds}/file", line, START + dt.timedelta(minutes=i))
                for ds, own in (lines or {}).items() for line in own]
        tables[name] = (rows, LINES)
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
