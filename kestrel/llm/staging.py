"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kestrel.session import scratch_path


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new folder and read them back.

    Nothing above is computed twice, and a lost executor costs a read of files
    rather than the work that made them.
    """
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
