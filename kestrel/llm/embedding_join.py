"""Exact join of embeddings within a cosine similarity, by pivots.

The angle between vectors is a metric, so the triangle inequality can rule out
pairs from their distances to a pivot alone:

* every vector lives in the cell of its nearest pivot, and is also sent to the
  cells whose members may lie within reach of it;
* within a cell, vectors are dealt into shells at least as wide as the reach
  around the pivot, and only neighbouring shells are compared;
* vectors within half the reach of a pivot, its core, are all linked to each
  other and need no comparison, wherever they live, so a large group of near
  copies costs no more than its size.

Cells, shells and their stripes are compared in independent tasks of bounded
size.  Equal vectors are joined as one, with a count.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.sharing import received, share
from kestrel.llm.staging import staged

PIVOTS = 16
PIVOT_SAMPLE = 2000  # vectors among which pivots are chosen
STRIPE_VALUES = 500_000  # numbers in one side of a task's comparison
MARGIN = 1e-6  # radians; far above rounding errors of angles
SHELLS, STRIPES = 512, 2**20  # most of each; with 16 cells, a task's number stays below 2^62


def unit_rows(vectors: list[bytes], width: int) -> np.ndarray:
    """Vectors of length 1 in double precision, one per row."""
    x = np.frombuffer(b"".join(vectors), np.float32 if width == 4 else np.float64).astype(np.float64)
    x = x.reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def valid_vectors(rows: DataFrame) -> DataFrame:
    """``id, same, vector`` of the usable vectors; equal ones share ``same``."""
    width = 4 if "float" in rows.schema["vector"].dataType.simpleString() else 8
    kind = rows.schema["id"].dataType.simpleString()

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, values in zip(batch.column(0), batch.column(1)):
                values = values.values
                if values is None or len(values) == 0 or values.null_count:
                    continue
                x = values.to_numpy() + 0.0  # one zero for both signs
                if np.isfinite(x).all() and x.any():
                    raw = x.astype(np.float32 if width == 4 else np.float64).tobytes()
                    out.append((key.as_py(), hashlib.blake2b(raw, digest_size=16).digest(), raw))
            ids, same, raws = zip(*out) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, batch.schema.field(0).type), pa.array(same, pa.binary()), pa.array(raws, pa.binary())],
                ["id", "same", "vector"])

    return rows.mapInArrow(check, f"id {kind}, same binary, vector binary")


def choose_pivots(sample: np.ndarray, reach: float, n: int = PIVOTS) -> np.ndarray:
    """Vectors with the most others within half the reach, each covering those."""
    near = sample @ sample.T >= math.cos(reach / 2)
    open_, chosen = np.ones(len(sample), dtype=bool), []
    while len(chosen) < n and open_.any():
        best = int(np.argmax(np.where(open_, (near & open_).sum(axis=1), -1)))
        chosen.append(best)
        open_ &= ~near[best]
    return sample[chosen]


@dataclass
class Cells:
    """Pivots, the reach of a link, and how many stripes each shell is dealt into."""

    pivots: np.ndarray
    reach: float
    width: int
    stripes: dict[tuple[int, int, int], int]  # (cell, shell, side) -> stripes

    def places(self, x: np.ndarray) -> Iterator[tuple[int, int, int, bool]]:
        """``(row, cell, shell, home)`` for every cell that a vector takes part in."""
        angle = np.arccos(np.clip(x @ self.pivots.T, -1, 1))
        home = angle.argmin(axis=1)
        own = angle[np.arange(len(x)), home]
        reach = self.reach + MARGIN
        # A pair from two cells meets in the first of them.
        joins = (angle <= own[:, None] + 2 * reach) & (np.arange(len(self.pivots)) < home[:, None])
        joins[np.arange(len(x)), home] = True
        wide = max(reach, math.pi / (SHELLS - 2))  # the farthest vectors are in the last shell but one
        shell = np.maximum(1, np.floor(angle / wide + 0.5)).astype(int)
        shell[angle < self.reach / 2 - MARGIN] = 0
        for row, cell in zip(*np.nonzero(joins)):
            yield int(row), int(cell), int(shell[row, cell]), bool(cell == home[row])

    def units(self, cell: int, shell: int, home: bool, deal: int) -> tuple[list[int], list[int]]:
        """Tasks in which a vector is compared, as a home vector and as any member."""
        left, right = [], []
        for other in (shell - 1, shell, shell + 1):
            if other < 0 or other == shell == 0:
                continue
            if home:
                mine = deal % self.stripes[cell, shell, 0]
                left += [self.unit(cell, shell, mine, other, s) for s in range(self.stripes.get((cell, other, 1), 0))]
            mine = deal % self.stripes[cell, shell, 1]
            right += [self.unit(cell, other, s, shell, mine) for s in range(self.stripes.get((cell, other, 0), 0))]
        return left, right

    @staticmethod
    def unit(cell: int, shell: int, stripe: int, other: int, other_stripe: int) -> int:
        return (((cell * SHELLS + shell) * STRIPES + stripe) * SHELLS + other) * STRIPES + other_stripe


def shell_sizes(vectors: DataFrame, cells: Cells) -> dict[tuple[int, int, int], int]:
    """Members of every shell: side 0 counts home vectors, side 1 all."""
    shared = share(vectors.sparkSession, cells)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = received(shared)
        for batch in batches:
            found = [(cell, shell, side) for _, cell, shell, home in
                     (known.places(unit_rows(batch.column(0).to_pylist(), known.width)) if batch.num_rows else ())
                     for side in ((0, 1) if home else (1,))]
            keys, n = np.unique(np.array(found, dtype=np.int64).reshape(-1, 3), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([*map(pa.array, keys.T.copy()), pa.array(n)], ["cell", "shell", "side", "n"])

    sums = (vectors.select("vector").mapInArrow(count, "cell bigint, shell bigint, side bigint, n bigint")
            .groupBy("cell", "shell", "side").agg(F.sum("n").alias("n")).collect())  # at most pivots x shells x 2 rows
    return {(r["cell"], r["shell"], r["side"]): r["n"] for r in sums}


def compared(table: pa.Table, cosine: float, width: int) -> pa.Table:
    """Link counts of one task's vectors, and a spanning forest of its links."""
    side = table["side"].to_numpy()
    home = table["home"].to_numpy(zero_copy_only=False)
    copies = table["copies"].to_numpy()
    ids = table["id"].to_pylist()
    left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    kind = table.schema.field("id").type
    links, forest = np.zeros(len(ids), dtype=np.int64), []
    if len(left) and len(right):
        raw = table["vector"].to_pylist()
        x, y = (unit_rows([raw[i] for i in part], width) for part in (left, right))
        place = {ids[j]: k for k, j in enumerate(right)}
        label = np.arange(len(right))  # components among the right-hand vectors, by their smallest place
        for at in range(0, len(left), 1024):
            linked = x[at:at + 1024] @ y.T >= cosine
            for k, i in enumerate(left[at:at + 1024]):
                if (own := place.get(ids[i])) is not None:
                    linked[k, own] = False
            links[left[at:at + 1024]] += linked @ copies[right]
            # Home pairs are met from both ends; visitors are met here only.
            links[right] += np.where(home[right], 0, copies[left[at:at + 1024]] @ linked)
            for k in np.flatnonzero(linked.any(axis=1)):
                found = label[linked[k]]
                low = found.min()
                if (found != low).any():
                    label[np.isin(label, found)] = low
                forest.append((ids[left[at + k]], ids[right[low]]))
        forest += [(ids[right[k]], ids[right[low]]) for k, low in enumerate(label) if k != low]
    some = np.flatnonzero(links)
    a = [ids[i] for i in some] + [f[0] for f in forest]
    b = [ids[i] for i in some] + [f[1] for f in forest]
    return pa.table([pa.array(a, kind), pa.array(b, kind), pa.array([*links[some].tolist(), *[0] * len(forest)], pa.int64())],
                    ["a", "b", "n"])


def near_vectors(rows: DataFrame, cosine: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key, n_links, component_id, kept`` for every row.

    Vectors are linked when their cosine, in double precision, is at least
    ``cosine``.  ``n_links`` counts the other rows linked directly, equal ones
    included, and ``component_id`` is the smallest id that links reach.  Null
    vectors, zero vectors and those with null or non-finite components link
    with nothing.  All other vectors must have the same length; if not, a
    ``ValueError`` names a row of the rarest one.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    width = 4 if "float" in rows.schema["vector"].dataType.simpleString() else 8
    kind = rows.schema["id"].dataType.simpleString()
    usable = staged(valid_vectors(rows), "vectors")
    lengths = usable.groupBy((F.length("vector") / width).cast("int").alias("length")).agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("id")).orderBy("n", "length").limit(2).collect()
    if len(lengths) > 1:
        raise ValueError(f"vectors differ in length: that of {key} {lengths[0]['id']} has {lengths[0]['length']} numbers, "
                         f"that of {key} {lengths[1]['id']} has {lengths[1]['length']}")
    groups = usable.groupBy("same").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    vectors = staged(usable.join(groups, ["same", "id"]).dropDuplicates(["same"]), "distinct-vectors")

    sample = [r["vector"] for r in vectors.orderBy(F.xxhash64("same")).select("vector").limit(PIVOT_SAMPLE).collect()]
    if not sample:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    reach = math.acos(cosine)
    pivots = choose_pivots(unit_rows(sample, width), reach)
    cells = Cells(pivots, reach, width, {})
    stripe = max(256, STRIPE_VALUES // pivots.shape[1])
    cells.stripes = {k: -(-n // stripe) for k, n in shell_sizes(vectors, cells).items()}
    shared = share(spark, cells)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = received(shared)
        for batch in batches:
            raw, same = batch.column(1).to_pylist(), batch.column(3).to_pylist()
            cores: list[list[dict]] = [[] for _ in raw]
            targets: list[list[dict]] = [[] for _ in raw]
            for row, cell, shell, home in known.places(unit_rows(raw, known.width)) if raw else ():
                if shell == 0:
                    cores[row].append({"cell": cell, "home": home})
                for side, units in enumerate(known.units(cell, shell, home, int.from_bytes(same[row][:6], "little"))):
                    targets[row] += [{"unit": u, "side": side, "home": home} for u in units]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(cores, pa.list_(pa.struct([("cell", pa.int32()), ("home", pa.bool_())]))),
                 pa.array(targets, pa.list_(pa.struct([("unit", pa.int64()), ("side", pa.int32()), ("home", pa.bool_())])))],
                ["id", "vector", "copies", "cores", "targets"])

    dealt = vectors.select("id", "vector", "copies", "same").mapInArrow(
        deal, f"id {kind}, vector binary, copies bigint, cores array<struct<cell:int, home:boolean>>, "
              "targets array<struct<unit:bigint, side:int, home:boolean>>")
    tasks = dealt.select("id", "vector", "copies", F.explode("targets").alias("t")).select("id", "vector", "copies", "t.*")
    found = staged(tasks.groupBy("unit").applyInArrow(
        lambda t: compared(t, cosine, width), f"a {kind}, b {kind}, n bigint"), "vector-links")

    # All vectors of one core are linked: count them by the core's totals.  Two
    # visitors meet in another cell, so a visitor counts the home vectors only.
    cores = staged(dealt.select("id", "copies", F.explode("cores").alias("c")).select("id", "copies", "c.*"), "vector-cores")
    totals = F.broadcast(cores.groupBy("cell").agg(  # one row a pivot
        F.sum("copies").alias("all"), F.sum(F.when(F.col("home"), F.col("copies"))).alias("at_home"), F.min("id").alias("b")))
    in_core = cores.join(totals, "cell").select(
        F.col("id").alias("a"), "b", F.when(F.col("home"), F.col("all") - F.col("copies")).otherwise(F.col("at_home")).alias("n"))
    found = found.unionByName(in_core)
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    labels = components(found.select("a", "b")).withColumnRenamed("id", "first")
    members = usable.select("id", "same").join(
        vectors.select("same", F.col("id").alias("first"), "copies"), "same").join(counts, "first", "left").join(
        labels, "first", "left").select(
        "id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))
    return rows.select("id").join(members.distinct(), "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))
