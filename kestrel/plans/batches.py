"""Daily training batches merged into one table keyed by line id, resumably.

Batches are the UTC calendar days of ``ingested_at``.  Merging a batch
inserts its valid lines whose id is not in the table yet and leaves present
ids unchanged, so applying days in date order keeps, for every id, the row of
the first day it arrived (``first_batch``).

The table lives in a folder partitioned by ``first_batch``; a small state
table next to it records the last applied day.  Each run removes ids that the
table already holds by an anti-join, reduces the rest to their first day and
appends it, and then moves the mark.  The table itself decides what is
missing, so a stopped run can simply be repeated.  ``max_days`` limits a run to
the first few pending days, which is how an operator applies one day at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.ingest import training_rows
from kestrel.session import output_path, path_exists

TABLE_COLUMNS = ("line_id", "dataset", "features", "label", "weight", "first_batch")


def utc_day(ts):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(micros_per_day)).cast("int"))


def _last_applied(spark: SparkSession, state: str) -> dt.date | None:
    if not path_exists(spark, state):
        return None
    row = spark.read.parquet(state).agg(F.max("last_batch")).first()
    return row[0] if row else None


def apply_daily_batches(spark: SparkSession, rows: DataFrame, table: str,
                        max_days: int | None = None) -> dt.date | None:
    """Merge the daily batches of valid training ``rows`` that ``table`` lacks.

    Rows whose id the table does not hold are appended, whatever their day, so a
    run that stopped half-way loses and repeats nothing, and lines that
    land after their day was applied are merged by the next run.  Rows already
    in the table never change.  Returns the last applied day after the run.
    """
    state = f"{table}/_state"
    data = f"{table}/data"
    done = _last_applied(spark, state)
    pending = rows.withColumn("batch", utc_day(F.col("ingested_at")))
    if path_exists(spark, data):
        pending = pending.join(spark.read.parquet(data).select("line_id"), "line_id", "left_anti")
    days = [r["batch"] for r in pending.select("batch").distinct().orderBy("batch").collect()]
    if not days:
        return done
    if max_days is not None:
        days = days[:max_days]
        pending = pending.where(F.col("batch") <= F.lit(days[-1]))
    first = F.min_by(F.struct("dataset", "features", "label", "weight", "batch"), F.struct("batch", "ingested_at"))
    new = pending.groupBy("line_id").agg(first.alias("row")).select(
        "line_id", "row.dataset", "row.features", "row.label", "row.weight", F.col("row.batch").alias("first_batch"))
    new.write.mode("append").partitionBy("first_batch").parquet(data)
    last = max(days[-1], done) if done else days[-1]
    spark.createDataFrame([(last,)], "last_batch date").write.mode("overwrite").parquet(state)
    return last


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(f"{table}/data").select(*TABLE_COLUMNS)


def merge_daily_training_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every daily batch of valid labelled lines to the merged training table.

    The table folder is stable under the scratch root, so a second run
    resumes after the last applied day and leaves earlier rows unchanged.
    """
    table = output_path(spark, folder, "merged-training")
    apply_daily_batches(spark, training_rows(spark, folder), table)
    return read_merged(spark, table)
