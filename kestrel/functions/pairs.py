"""Count the value combinations of sparse rows, inside a Spark task.

Shipped with the task by value, so executors need NumPy and PyArrow but not
this package.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Stored entries that are counted together; bounds the memory of a task.
SLICE_ENTRIES = 1_000_000


def codes(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The place of each value among the distinct ones, and those."""
    array = values if isinstance(values, pa.Array) else pa.array(values)
    found = array.dictionary_encode(null_encoding="encode")
    return found.indices.to_numpy().astype(np.int64), found.dictionary


def tally(keys: np.ndarray, n_keys: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys below ``n_keys`` that occur, and how often."""
    if n_keys > 4 * len(keys) + 1024:
        return np.unique(keys, return_counts=True)
    counts = np.bincount(keys, minlength=n_keys)
    found = np.flatnonzero(counts)
    return found, counts[found]


def count_slice(rows: pa.Table, picks: list[int]) -> Iterator[pa.Table]:
    """``s, y, xs, j, x, c`` of one dataset's rows, a table for each pick ``s``."""
    indices, vals = (rows[name].combine_chunks() for name in ("indices", "vals"))
    owner = np.repeat(np.arange(len(rows)), pc.fill_null(pc.list_value_length(indices), 0).to_numpy(zero_copy_only=False))
    j, x = indices.flatten().to_numpy(zero_copy_only=False), vals.flatten().to_numpy(zero_copy_only=False)
    stored = x != 0
    owner, j, x = owner[stored], j[stored].astype(np.int64), x[stored]
    value, values = codes(x)
    cell, cells = codes(j * max(1, len(values)) + value)
    cells = cells.to_numpy()
    label, labels = codes(rows["y"].combine_chunks())
    for s in picks:
        picked = np.zeros(len(rows))
        here = np.flatnonzero(j == s)
        picked[owner[here]] = x[here]
        picked_value, picked_values = codes(picked)
        group, groups = codes(picked_value * len(labels) + label)
        groups, n = groups.to_numpy(), len(groups)
        found, counts = tally(cell * n + group[owner], len(cells) * n)
        # The rows themselves are counted as entries at position -1.
        of_cell, of_group = np.concatenate([found // n, np.full(n, -1)]), np.concatenate([found % n, np.arange(n)])
        is_row = of_cell < 0
        kind = np.append(cells, 0)[of_cell]
        yield pa.table({
            "s": pa.array(np.full(len(of_cell), s, np.int32)),
            "y": labels.take(pa.array(groups[of_group] % len(labels))),
            "xs": picked_values.take(pa.array(groups[of_group] // len(labels))),
            "j": pa.array(np.where(is_row, -1, kind // max(1, len(values))).astype(np.int32)),
            "x": pa.array(np.where(is_row, 0.0, np.append(values.to_numpy(), 0.0)[np.where(is_row, -1, kind % max(1, len(values)))])),
            "c": pa.array(np.concatenate([counts, np.bincount(group, minlength=n)]).astype(np.float64)),
        })


def count_pairs(picks: dict[str, list[int]]) -> Callable:
    """A function that counts ``dataset, s, y, xs, j, x`` over a task's rows ``dataset, y, indices, vals``.

    ``xs`` is a row's value at the picked position ``s``; a combination may
    come several times, with a part of its count each.
    """

    def count(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held)
        for dataset in rows["dataset"].unique().to_pylist():
            if dataset in picks:
                for found in count_slice(rows.filter(pc.equal(rows["dataset"], dataset)), picks[dataset]):
                    yield from found.add_column(0, "dataset", pa.array([dataset] * len(found), pa.string())).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows + len(batch.column("indices").flatten())
            if size >= SLICE_ENTRIES:
                yield from count(held)
                held, size = [], 0
        if held:
            yield from count(held)

    return run


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["count_pairs"]))
