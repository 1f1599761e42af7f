"""Checksums over the texts of a group, however long the group is."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joined_sha256(rows: DataFrame, key: str, order: Sequence[str], text: str, separator: str) -> DataFrame:
    """``key, sha256``: the lower-case SHA-256 of each group's texts in order, joined by ``separator``.

    Texts stream through the hash one by one, so a group needs no more memory
    than one batch of rows.  Null texts count as empty.
    """
    kind = rows.schema[key].dataType.simpleString()
    joint = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for group, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if running is None or group != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = group, hashlib.sha256()
                else:
                    running.update(joint)
                running.update((part or "").encode())
            yield result(done, batch.schema.field(0).type)
        if running is not None:
            yield result([(current, running.hexdigest())], batch.schema.field(0).type)

    def result(done: list[tuple], of: pa.DataType) -> pa.RecordBatch:
        return pa.record_batch([pa.array([k for k, _ in done], of), pa.array([d for _, d in done], pa.string())],
                               ["key", "sha256"])

    ordered = rows.repartition(key).sortWithinPartitions(key, *order).select(F.col(key).alias("key"), F.col(text))
    return ordered.mapInArrow(digest, f"key {kind}, sha256 string").withColumnRenamed("key", key)
