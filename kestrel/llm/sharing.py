"""Send one small object to every task once, by broadcast."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def share(spark: SparkSession, value) -> Broadcast:
    """Broadcast ``value`` together with its class, which executors need not have."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def received(shared: Broadcast):
    """The shared object, inside a task."""
    return pickle.loads(shared.value)
