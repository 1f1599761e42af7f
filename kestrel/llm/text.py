"""Byte-level text helpers for functions that run inside Spark tasks.

Words are runs of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return), and only A-Z are lower-cased, so
everything here works on UTF-8 bytes without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE_SPACE = b"\t\n\x0b\x0c\r "

LOWER_ASCII = bytes.maketrans(UPPER, UPPER.lower())


def byte_class(members: bytes) -> np.ndarray:
    """A 256-entry table that is true for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


def utf8(column: pa.Array) -> pa.Array:
    """A text column as binary values, with null as empty."""
    return pc.fill_null(column.cast(pa.large_binary()), b"")


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in one array, and where each text begins and ends.

    ``bounds`` has one entry more than the column; text ``i`` is
    ``data[bounds[i]:bounds[i + 1]]``.  Null counts as empty.
    """
    texts = utf8(column)
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def places_between(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set in each stretch ``bounds[i]:bounds[i + 1]``; best for sparse flags."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def in_slices(batches: Iterator[pa.RecordBatch], size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Batches of ``id, text, ...`` rows cut so that each holds about ``size`` bytes of text.

    Arrays with an entry or more for every byte then stay small; a longer text
    comes alone.
    """
    for batch in batches:
        _, bounds = flat_bytes(batch.column(1))
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop
