"""Staging: materialise an intermediate table in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kestrel.session import remove_at_exit, scratch_path


def stage_by_dataset(rows: DataFrame, name: str) -> DataFrame:
    """Write rows partitioned by ``dataset`` in the scratch folder and read them back.

    Cuts lineage (a lost executor re-reads files rather than replaying the
    parse and de-duplication that produced the rows) and lets each
    per-dataset job prune to its own partition.  Rows are rebalanced by
    dataset first, so each dataset is written by a few tasks instead of a
    file per task and dataset; adaptive execution splits a hot dataset over
    several tasks.  The copy is deleted when the application ends.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, name)
    rebalanced(rows).write.mode("overwrite").partitionBy("dataset").parquet(path)
    remove_at_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


def rebalanced(rows: DataFrame, column: str = "dataset") -> DataFrame:
    """Cluster rows by ``column`` for a partitioned write, splitting skewed values."""
    return rows.hint("rebalance", column)
