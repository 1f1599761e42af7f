"""Join documents whose sets of five-word shingles are alike.

The join is exact: no pair at or above the similarity is lost.  It runs in two
parts.

First, every document finds out which of its shingles other documents have
too.  Shingles travel as packed numbers, one stretch of the hash range to a
group; a shingle that several documents of one batch share travels once.  A
document with too few shared shingles for any link goes no further.

Then the others are put into groups of similar documents.  Rare shingles that
two groups have in common make them a candidate pair.  Within a pair, a
document is compared with the other group's members only if enough of its
shingles lie in the union of that group's shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.staging import staged
from kestrel.llm.text import LOWER_ASCII, WHITE_SPACE, byte_class, flat_bytes

SHINGLE = 5  # words
SIMILAR = (75, 100)  # shared by joint shingles, as a fraction
BATCH_BYTES = 8_000_000  # text whose shingles are handled at once
SLICE_BYTES = 500_000  # text whose words are hashed at once
GROUP_SHINGLES = 400_000  # about how many shingles a group of documents holds

_LOWER = np.frombuffer(LOWER_ASCII, dtype=np.uint8)
_SPACE = byte_class(WHITE_SPACE)
_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_WORD_FACTORS = _rng.integers(0, 2**64, SHINGLE + 1, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2^64
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def scrambled(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash evenly over its range."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, and the number of words before each text."""
    hashes, firsts = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    at = 0
    while at < len(data):
        stop = slice_end(data, bounds, at)
        inner = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, stop, "right")] - at
        found, first = slice_hashes(data[at:stop], inner)
        hashes.append(found)
        firsts.append(first + at)
        at = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), bounds)


def slice_end(data: np.ndarray, bounds: np.ndarray, at: int) -> int:
    """Where a slice of about ``SLICE_BYTES`` ends so that no word lies in two slices."""
    near = at + SLICE_BYTES
    if near >= len(data):
        return len(data)
    spaces = np.flatnonzero(_SPACE[data[at:near]])
    if len(spaces):
        return at + int(spaces[-1]) + 1
    text_end = int(bounds[np.searchsorted(bounds, near)])
    spaces = np.flatnonzero(_SPACE[data[near:text_end]])
    return near + int(spaces[0]) + 1 if len(spaces) else text_end


def slice_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word; takes several 8-byte numbers for each byte."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)  # where a word may begin or end
    edge[bounds] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[data]] * powers(_BASE, len(data)), out=sums[1:])
    hashes = (sums[last + 1] - sums[first]) * powers(_INVERSE, len(data))[first]
    return scrambled(hashes), first


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, end to end, and their bounds.

    A text of fewer than five words has its whole sequence as one shingle.
    """
    words, before = word_hashes(data, bounds)
    counts = np.diff(before)
    n = len(words)
    left = np.repeat(before[1:], counts) - np.arange(n)  # words from here to the text's end
    length = np.minimum(left, SHINGLE)
    total = _WORD_FACTORS[SHINGLE] * length.astype(np.uint64)
    for k in range(min(SHINGLE, n)):
        total[:n - k] += np.where(left[:n - k] > k, words[k:] * _WORD_FACTORS[k], np.uint64(0))
    total = scrambled(total)
    starts = left >= SHINGLE
    starts[before[:-1][(counts > 0) & (counts < SHINGLE)]] = True
    total = total[starts]
    size = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    ends = np.cumsum(size)
    for a, b in zip(ends - size, ends):
        total[a:b].sort()
    fresh = np.ones(len(total), dtype=bool)
    fresh[1:] = total[1:] != total[:-1]
    fresh[(ends - size)[size > 0]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])[np.concatenate([[0], ends])]
    return total[fresh], kept


def needed(size):
    """Shared shingles that a link needs at least, for a set of this size."""
    return -(-size * SIMILAR[0] // SIMILAR[1])


MESSAGE = "part int, batch bigint, kind int, tokens binary, counts binary, docs binary"


def shingle_messages(docs: DataFrame, parts: int) -> DataFrame:
    """What each batch of documents tells each stretch of the hash range.

    Kind 0 holds a stretch's shingles that one document of the batch has, in
    order of documents, with the number for each document.  Kind 1 holds those
    that several have, with how many do; kind 2 keeps, for the batch itself,
    the documents that have them.  Kind 3 describes the documents.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_id = TaskContext.get().partitionId() << 32
        names = ["part", "batch", "kind", "tokens", "counts", "docs"]
        for whole in batches:
            data, bounds = flat_bytes(whole.column(1))
            at = 0
            while at < whole.num_rows:
                stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BATCH_BYTES, "right")) - 1)
                sets, ends = shingle_sets(data[bounds[at]:bounds[stop]], bounds[at:stop + 1] - bounds[at])
                size = np.diff(ends)
                owner = np.repeat(np.arange(len(size), dtype=np.uint32), size)
                part = ((sets >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.uint32)
                token = part.astype(np.uint64) << np.uint64(32) | sets & np.uint64(0xFFFFFFFF)
                order = np.argsort(token, kind="stable")
                sorted_tokens = token[order]
                again = np.zeros(len(order) + 1, dtype=bool)
                again[1:-1] = sorted_tokens[1:] == sorted_tokens[:-1]
                shared = np.zeros(len(order), dtype=bool)
                shared[order] = again[:-1] | again[1:]
                common, n_common = np.unique(token[shared], return_counts=True)
                by_part = np.argsort(part[~shared], kind="stable")
                single, single_owner = token[~shared][by_part], owner[~shared][by_part]
                cuts = np.searchsorted(single >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64))
                common_cuts = np.searchsorted(common >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64))
                ids = whole.column(0).slice(at, stop - at)
                digests = b"".join(hashlib.blake2b(sets[a:b].tobytes(), digest_size=16).digest()
                                   for a, b in zip(ends, ends[1:]))
                sink = pa.BufferOutputStream()
                described = pa.record_batch([ids], ["id"])
                with pa.ipc.new_stream(sink, described.schema) as out:
                    out.write_batch(described)
                rows = [(batch_id % parts, batch_id, 2, token[shared].tobytes(), b"", owner[shared].tobytes()),
                        (batch_id % parts, batch_id, 3, digests, size.astype(np.uint32).tobytes(), sink.getvalue().to_pybytes())]
                for p in np.flatnonzero(np.diff(cuts) | np.diff(common_cuts)).tolist():
                    a, b = cuts[p:p + 2]
                    if b > a:
                        per_doc = np.bincount(single_owner[a:b], minlength=len(size)).astype(np.uint32)
                        rows.append((p, batch_id, 0, single[a:b].astype(np.uint32).tobytes(), per_doc.tobytes(), b""))
                    a, b = common_cuts[p:p + 2]
                    if b > a:
                        rows.append((p, batch_id, 1, common[a:b].astype(np.uint32).tobytes(),
                                     n_common[a:b].astype(np.uint32).tobytes(), b""))
                kinds = [pa.int32(), pa.int64(), pa.int32(), *[pa.binary()] * 3]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                batch_id += 1
                at = stop

    return docs.mapInArrow(send, MESSAGE)


def spread(n: np.ndarray) -> np.ndarray:
    """How common a shingle is, as one byte: eight steps for every doubling."""
    return np.minimum(255, 8 * np.log2(n)).astype(np.uint8)


def answer(table: pa.Table) -> pa.Table:
    """For one stretch of the hash range, tell each batch which shingles others have too.

    Kind 4 answers kind 0 with ``tokens, docs`` and how common each is; kind 5
    answers kind 1 likewise.  Kinds 2 and 3 pass through.
    """
    rows = table.to_pylist()
    asked = [r for r in rows if r["kind"] < 2]
    out = [r for r in rows if r["kind"] >= 2]
    if asked:
        tokens = [np.frombuffer(r["tokens"], np.uint32) for r in asked]
        weights = [np.frombuffer(r["counts"], np.uint32) if r["kind"] else np.ones(len(t), np.uint32)
                   for r, t in zip(asked, tokens)]
        _, place = np.unique(np.concatenate(tokens), return_inverse=True)
        total = np.bincount(place, np.concatenate(weights))[place]
        at = 0
        for r, t in zip(asked, tokens):
            n = total[at:at + len(t)]
            at += len(t)
            found = n > 1
            if not found.any():
                continue
            docs = b""
            if r["kind"] == 0:
                per_doc = np.frombuffer(r["counts"], np.uint32)
                docs = np.repeat(np.arange(len(per_doc), dtype=np.uint32), per_doc)[found].tobytes()
            full = np.uint64(r["part"]) << np.uint64(32) | t[found].astype(np.uint64)
            out.append(r | {"kind": r["kind"] + 4, "tokens": full.tobytes(), "counts": spread(n[found]).tobytes(), "docs": docs})
    return pa.Table.from_pylist(out, table.schema)


def described_documents(table: pa.Table) -> pa.Table:
    """Put one batch's answers together: each document's set size, digest and shared shingles.

    ``shared`` lists the shingles rarest first, and is null for a document
    that has too few of them for any link.
    """
    by_kind: dict[int, list[dict]] = {k: [] for k in (2, 3, 4, 5)}
    for r in table.to_pylist():
        by_kind[r["kind"]].append(r)
    about, own = by_kind[3][0], by_kind[2][0]
    ids = pa.ipc.open_stream(about["docs"]).read_all().column(0).combine_chunks()
    size = np.frombuffer(about["counts"], np.uint32).astype(np.int64)
    join = lambda rows, name, kind: np.frombuffer(b"".join(r[name] for r in rows), kind)
    common, commonness = join(by_kind[5], "tokens", np.uint64), join(by_kind[5], "counts", np.uint8)
    order = np.argsort(common)
    own_tokens = np.frombuffer(own["tokens"], np.uint64)
    own_spread = commonness[order][np.searchsorted(common[order], own_tokens)] if len(own_tokens) else np.zeros(0, np.uint8)
    tokens = np.concatenate([join(by_kind[4], "tokens", np.uint64), own_tokens])
    rarity = np.concatenate([join(by_kind[4], "counts", np.uint8), own_spread])
    owner = np.concatenate([join(by_kind[4], "docs", np.uint32), np.frombuffer(own["docs"], np.uint32)])
    enough = (np.bincount(owner, minlength=len(size)) >= needed(size)) & (size > 0)
    keep = enough[owner]
    tokens, rarity, owner = tokens[keep], rarity[keep], owner[keep]
    order = np.lexsort((tokens, rarity, owner))
    tokens = tokens[order]
    cuts = np.searchsorted(owner[order], np.arange(len(size) + 1))
    shared = [tokens[a:b].tobytes() if e else None for a, b, e in zip(cuts, cuts[1:], enough)]
    digests = [about["tokens"][i:i + 16] for i in range(0, 16 * len(size), 16)]
    return pa.table([ids, pa.array(size), pa.array(digests, pa.binary()), pa.array(shared, pa.binary())],
                    ["id", "n_shingles", "digest", "shared"])


def linked_roots(table: pa.Table) -> pa.Table:
    """Links between the documents of two groups, or of one, as a spanning forest.

    Only documents with enough shingles in the union of the other side's are
    compared with its members.
    """
    side = table["side"].to_numpy()
    size = table["n_shingles"].to_numpy()
    ids = table["id"].to_pylist()
    sets = [np.frombuffer(t, np.uint64) for t in table["shared"].to_pylist()]
    one = not (side == 1).any()
    left = np.flatnonzero(side == 0)
    right = left if one else np.flatnonzero(side == 1)
    root = np.arange(len(ids))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    union = np.unique(np.concatenate([sets[i] for i in right]))
    within = lambda t: union[np.minimum(np.searchsorted(union, t), len(union) - 1)] == t
    left = np.array([i for i in left if within(sets[i]).sum() >= needed(size[i])], dtype=int)
    if len(left) and not one:
        union = np.unique(np.concatenate([sets[i] for i in left]))
        right = np.array([i for i in right if within(sets[i]).sum() >= needed(size[i])], dtype=int)
    if len(left) and len(right):
        tokens = np.concatenate([sets[i] for i in right])
        order = np.argsort(tokens, kind="stable")
        tokens = tokens[order]
        owner = np.repeat(np.arange(len(right)), [len(sets[i]) for i in right])[order]
        for i in left:
            # Count the shingles that this document shares with each member.
            a, b = np.searchsorted(tokens, sets[i], "left"), np.searchsorted(tokens, sets[i], "right")
            n = b - a
            places = np.repeat(a - (np.cumsum(n) - n), n) + np.arange(n.sum())
            both = np.bincount(owner[places], minlength=len(right))
            alike = SIMILAR[1] * both >= SIMILAR[0] * (size[i] + size[right] - both)
            for j in right[alike]:
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    pairs = [(i, r) for i, r in ((i, find(i)) for i in range(len(ids))) if i != r]
    kind = table.schema.field("id").type
    return pa.table([pa.array([ids[i] for i, _ in pairs], kind), pa.array([ids[r] for _, r in pairs], kind)], ["a", "b"])


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id`` for every document.

    Two documents are linked when their shingle sets have at least 75% of
    their joint shingles in common; ``component_id`` is the smallest id that
    can be reached by links.  Words are separated by white space and A-Z are
    lower-cased.  Null and empty texts have no shingles and no links.  Rows
    that repeat an id get one result each, all alike if their texts are; other
    columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    answers = shingle_messages(rows, parts).groupBy("part").applyInArrow(answer, MESSAGE)
    sets = staged(answers.groupBy("batch").applyInArrow(
        described_documents, f"id {kind}, n_shingles bigint, digest binary, shared binary"), "shingle-sets")

    # Equal sets count once from here on, under their smallest id.
    first = sets.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("first"))
    firsts = sets.where("shared IS NOT NULL").join(first, "digest").where("id = first").dropDuplicates(["id"]).select(
        "id", "n_shingles", "shared", F.expr("length(shared) div 8").alias("size"))
    labels = components(group_links(staged(firsts, "shingle-classes")))
    return (
        sets.drop("shared").join(first, "digest", "left")
        .withColumn("first", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("id")))
        .join(labels.withColumnRenamed("id", "first"), "first", "left")
        .select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "first").alias("component_id"))
    )


def group_links(firsts: DataFrame) -> DataFrame:
    """Links ``a, b`` among documents with ``id, n_shingles, shared, size``."""
    kind = firsts.schema["id"].dataType.simpleString()

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The smallest shingle groups similar documents; the rarest ones find other groups.
        for batch in batches:
            sets = [np.frombuffer(t, np.int64) for t in batch.column(2).to_pylist()]
            rare = [t[:len(t) - needed(n) + 1] for t, n in zip(sets, batch.column(1).to_numpy())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([t.min() for t in sets], pa.int64()), pa.array(rare, pa.list_(pa.int64()))],
                ["id", "n_shingles", "shared", "size", "near", "rare"])

    outlined = firsts.mapInArrow(
        outline, f"id {kind}, n_shingles bigint, shared binary, size bigint, near bigint, rare array<bigint>")
    blocks = outlined.groupBy("near").agg(F.ceil(F.sum("size") / GROUP_SHINGLES).alias("blocks"))
    grouped = staged(outlined.join(blocks, "near").withColumn(
        "group", F.xxhash64("near", F.pmod(F.xxhash64("id"), F.col("blocks")))).drop("near", "blocks"), "shingle-groups")
    union = staged(grouped.select("group", F.explode("rare").alias("token")).distinct(), "group-shingles")
    other = union.withColumnRenamed("group", "other")
    pairs = union.join(other, "token").where("group < other").select("group", "other").distinct()
    alone = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("group", F.lit(None).cast("long").alias("other"))
    pairs = staged(pairs.unionByName(alone).withColumn("pair", F.xxhash64("group", "other")), "group-pairs")
    sides = pairs.select("pair", "group", F.lit(0).alias("side")).unionByName(
        pairs.where("other IS NOT NULL").select("pair", F.col("other").alias("group"), F.lit(1).alias("side")))
    members = sides.join(grouped.select("group", "id", "n_shingles", "shared"), "group").drop("group")
    return members.groupBy("pair").applyInArrow(linked_roots, f"a {kind}, b {kind}")
