"""Session helpers: a scratch folder on shared storage and a local builder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables (staged training rows, stream sinks and checkpoints)
    are written below it so they survive the loss of an executor.  On a
    cluster the setting must name shared storage; only a local session with
    no setting gets a private folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage"
            )
        root = tempfile.mkdtemp(prefix="kestrel-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below :func:`scratch_root`."""
    return f"{scratch_root(spark)}/kestrel-{name}-{uuid.uuid4().hex[:12]}"


def output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Where a job keeps output ``name`` made from the tables in ``folder``.

    The same for every run on that folder, and different for another one.
    """
    return f"{scratch_root(spark)}/{hashlib.sha1(folder.encode()).hexdigest()[:12]}/{name}"


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Have the file system delete a folder of this run when the application ends."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the library expects.

    UTC session time (batches are UTC days), adaptive execution for runtime
    partition coalescing and skew splitting, and no web UI.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("kestrel")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("KESTREL_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


FIT_PARALLELISM_KEY = "spark.kestrel.fitParallelism"


def fit_parallelism(spark: SparkSession) -> int:
    """How many independent model fits to run at once.

    ``spark.kestrel.fitParallelism`` when set; otherwise one concurrent fit
    per eight task slots, between 8 and 32, so a large cluster fits many
    small datasets side by side while each fit stays distributed.
    """
    value = spark.conf.get(FIT_PARALLELISM_KEY, None)
    if value:
        return max(1, int(value))
    return max(8, min(32, spark.sparkContext.defaultParallelism // 8))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
