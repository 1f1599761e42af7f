"""Structured Streaming over landing line tables.

A line table arrives as Parquet files in a landing folder; each stream reads
the files of one table (``<table>*.parquet``, or folders of that name) in arrival order, drops lines
already seen (``dropDuplicates`` on ``line_id`` keeps the ids as state, so a
redelivery is caught however late it arrives), and looks datasets up in the
static catalogue by broadcast.

Sinks use ``foreachBatch``: every micro-batch writes its output under
``batch_id=<n>`` with overwrite, so when a restarted query replays the batch
it was working on, the folder is replaced rather than appended to twice.
Together with the checkpoint (offsets and dedup state) that gives
exactly-once tables across stops and restarts.

For very large id sets the state store should be RocksDB
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on
local disk with checkpointed snapshots instead of executor memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.session import output_path, path_exists


FILES_PER_BATCH = 1000

# Part of every job's folder: raise it when a stream's query changes, since old checkpoints can't go on then.
STREAMS_VERSION = 1


def landed_files(spark: SparkSession, landing: str, tables: Sequence[str]) -> dict[str, str]:
    """Every file of the tables in a landing folder, with its size and time."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    out = {}
    for table in tables:
        found = jvm.org.apache.hadoop.fs.Path(f"{landing.rstrip('/')}/{table}*.parquet")
        fs = found.getFileSystem(conf)
        for entry in fs.globStatus(found) or []:
            files = fs.listStatus(entry.getPath()) if entry.isDirectory() else [entry]
            out |= {f.getPath().toString(): f"{f.getLen()} {f.getModificationTime()}" for f in files}
    return out


def stream_root(spark: SparkSession, landing: str, name: str, tables: Sequence[str]) -> str:
    """Where the named stream over a landing folder keeps its checkpoint and output.

    The same folder as before while files are only added, so that a stopped
    job goes on.  A file that was replaced or removed can't be taken out of a
    stream again: the job then starts anew in another folder.
    """
    base = output_path(spark, landing, f"streams-{STREAMS_VERSION}/{name}")
    now = landed_files(spark, landing, tables)
    run = uuid.uuid4().hex[:12]
    if path_exists(spark, f"{base}/inputs"):
        before = spark.read.parquet(f"{base}/inputs").collect()  # a row for each file, as in the stream's own log
        if all(now.get(r["path"]) == r["stamp"] for r in before):
            run = before[0]["run"] if before else run
    rows = [(run, path, stamp) for path, stamp in now.items()]
    spark.createDataFrame(rows, "run string, path string, stamp string").coalesce(1).write.mode("overwrite").parquet(f"{base}/inputs")
    return f"{base}/{run}"


def line_stream(spark: SparkSession, landing: str, table: str,
                max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A streaming DataFrame over one line table in a landing folder.

    Reads everything named ``<table>*.parquet`` there: single files and
    folders of part files alike.  A backlog is worked off in batches of at most
    ``max_files_per_trigger`` files.
    """
    found = f"{landing.rstrip('/')}/{table}*.parquet"
    schema = spark.read.parquet(found).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(found).select("line_id", "dataset", "file_name", "line", "ingested_at")


def new_lines(stream: DataFrame) -> DataFrame:
    """Lines whose id has not been seen before (ids are kept as state)."""
    return stream.dropDuplicates(["line_id"])


def batch_writer(path: str, fmt: str = "parquet"):
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=<n>``."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read back a folder written by :func:`batch_writer`, without ``batch_id``."""
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with ``availableNow`` has drained its input."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
    return query


def start(df: DataFrame, name: str, checkpoint: str, sink, mode: str = "append") -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` sink, processing what is available now."""
    return (
        df.writeStream.queryName(f"{name}_{abs(hash(checkpoint)) % 10**8}")
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )


def keep_latest(path: str):
    """A ``foreachBatch`` function that replaces one table with each batch.

    For aggregates in ``complete`` mode: every batch carries the whole
    result, so the last write is the current state.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(path)

    return write


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (local disk plus checkpointed snapshots).

    The seen-id state of a de-duplicating stream grows with every line ever
    delivered; RocksDB keeps it off the executor heap.  A query restarted
    from an existing checkpoint keeps the provider it was started with.
    """
    spark.conf.set(STATE_PROVIDER, ROCKSDB_STATE)
